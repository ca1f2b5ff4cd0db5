"""DuckDB SQL queries for the warehouse data marts."""

from gradewell.plans.entities_sql import CURRENT_ACCOUNTS, distinct_concat_sql
from gradewell.plans.features_sql import DIALYSIS_FLAG, SPECIALIST_COUNTS


def _build_ordered_list_sql(
    name_column: str, value_column: str, sort_column: str
) -> str:
    label_expr = f"{name_column} || '(' || {value_column} || ')'"
    return f"string_agg({label_expr}, ', ' ORDER BY {sort_column} NULLS FIRST, {label_expr})"


HOSPITAL_FEATURE_MART = f"""
SELECT ykiho, hospital_name, doctors_by_subject, equipment_list, nursing_grade_info, total_equip_count,
       has_dialysis_machine, cnt_family_med, cnt_internal_med, cnt_urology, vip_beds, operating_rooms
FROM (SELECT DISTINCT ykiho, display_name AS hospital_name FROM hospital_departments)
LEFT JOIN (SELECT ykiho, {_build_ordered_list_sql("dept_name", "doctors", "dept_code")} AS doctors_by_subject
           FROM hospital_departments GROUP BY ykiho, display_name) USING (ykiho)
LEFT JOIN (SELECT ykiho, {SPECIALIST_COUNTS} FROM hospital_departments GROUP BY ykiho) USING (ykiho)
LEFT JOIN (SELECT ykiho, {_build_ordered_list_sql("equip_name", "units", "equip_code")} AS equipment_list,
                  sum(units)::BIGINT AS total_equip_count, {DIALYSIS_FLAG}
           FROM hospital_equipment GROUP BY ykiho) USING (ykiho)
LEFT JOIN (SELECT ykiho, {_build_ordered_list_sql("ward_name", "nursing_grade", "ward_code")} AS nursing_grade_info
           FROM hospital_nursing GROUP BY ykiho) USING (ykiho)
LEFT JOIN hospital_facilities USING (ykiho)
LEFT JOIN (SELECT ykiho FROM ({CURRENT_ACCOUNTS})) USING (ykiho)
"""

PRODUCT_EQUIPMENT = f"""
SELECT sku, {distinct_concat_sql("equipment_name")} AS compatible_equipments, {distinct_concat_sql("category")}
       AS equipment_category
FROM sku_equipment_matching GROUP BY sku
"""

PRICED_PRODUCTS = f"""
SELECT * FROM (
    SELECT sku, product_name, count(purchase_price) AS priced_lines,
           sum(purchase_price)::DOUBLE / count(purchase_price) AS avg_purchase_price
    FROM sales_transactions GROUP BY ALL
) LEFT JOIN ({PRODUCT_EQUIPMENT}) USING (sku)
"""

PRODUCT_SALES_MART = f"SELECT * EXCLUDE (priced_lines) FROM ({PRICED_PRODUCTS})"


def _build_equipment_status_sql(condition: str) -> str:
    return f"""
    WITH pairs AS (
        SELECT DISTINCT category, equipment_list.equipment_sku, model_name, sku, product_name
        FROM equipment_list JOIN sku_equipment_matching USING (sku) WHERE {condition}
    )
    SELECT *, (SELECT {distinct_concat_sql("model_name")} FROM pairs same WHERE same.sku = pairs.sku) AS model_list,
              (SELECT {distinct_concat_sql("category")} FROM pairs same WHERE same.sku = pairs.sku) AS category_list
    FROM pairs
    """


EQUIPMENT_STATUS_MART = _build_equipment_status_sql(
    "model_name IS NOT NULL OR category <> 'Urinalysis'"
)

EQUIPMENT_STATUS_STRICT = _build_equipment_status_sql(
    "(model_name = 'Legacy_Model_A' AND category = 'Urinalysis') IS NOT TRUE"
)

ANALYSIS_BUNDLE_CATALOG = f"""
SELECT 'Sales_Data' AS table_name, count(*) AS row_count, 4 AS column_count, 1 AS text_columns, 2 AS number_columns
FROM sales_transactions
UNION ALL SELECT 'Hospital_Features', count(*), 12, 6, 6 FROM ({HOSPITAL_FEATURE_MART})
UNION ALL SELECT 'Sales_Mart', count(*), 5, 4, 1 FROM ({PRODUCT_SALES_MART})
UNION ALL SELECT 'Equipment_Status', count(*), 7, 7, 0 FROM ({EQUIPMENT_STATUS_MART})
"""

KEY_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS child_rows,
           count(*) FILTER ({join_key} IS NULL) AS null_key_rows, count({join_key}) FILTER (parents IS NULL) AS orphan_rows,
           count(DISTINCT {join_key}) FILTER (parents IS NULL) AS orphan_keys, count(*) FILTER (parents > 1)
               AS multiplied_rows,
           coalesce(sum(parents), 0)::BIGINT AS matched_pairs
    FROM {child} LEFT JOIN (SELECT {join_key}, count(*) AS parents FROM {parent} GROUP BY ALL) USING ({join_key})
    """
    for child, parent, join_key in (
        ("sales_transactions", "hospital_registry", "ykiho"),
        ("client_accounts", "hospital_registry", "ykiho"),
        ("hospital_departments", "hospital_registry", "ykiho"),
        ("hospital_departments", "hospital_facilities", "ykiho"),
        ("sales_transactions", "sku_equipment_matching", "sku"),
        ("equipment_list", "sku_equipment_matching", "sku"),
        ("client_equipment", "sku_equipment_matching", "equipment_sku"),
    )
)
