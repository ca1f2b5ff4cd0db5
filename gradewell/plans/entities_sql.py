"""DuckDB reference queries for hospitals, accounts and sales lines."""

_ADDRESS_WORDS = r"regexp_extract_all(address, '[^\p{Z}\t-\r\x{85}]+')"

REGISTERED_HOSPITALS = f"""
SELECT *, {_ADDRESS_WORDS}[1] || ' ' || {_ADDRESS_WORDS}[2] AS area
FROM hospital_registry WHERE ykiho IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ykiho ORDER BY row_no) = 1
"""

CURRENT_ACCOUNTS = """
SELECT * FROM client_accounts
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC, record_id DESC) = 1
"""

STAFF_GRADES = """
SELECT ykiho, staff_grade FROM client_accounts WHERE ykiho IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ykiho ORDER BY updated_at DESC, record_id DESC) = 1
"""

DISTINCT_SALES_LINES = "SELECT DISTINCT * FROM sales_transactions"


def distinct_concat_sql(column: str) -> str:
    return f"string_agg(DISTINCT {column}, ', ' ORDER BY {column})"
