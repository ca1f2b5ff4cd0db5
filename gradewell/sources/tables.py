"""The input tables and their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from gradewell.functions.text import quoted
from gradewell.sources import files

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)
DATE, TIME = DateType(), TimestampNTZType()

SCHEMAS: dict[str, dict[str, DataType]] = {
    "sales_transactions": dict(
        line_id=LONG,
        order_id=LONG,
        ykiho=TEXT,
        sales_date=TIME,
        sku=TEXT,
        product_name=TEXT,
        quantity=LONG,
        amount=MONEY,
        purchase_price=MONEY,
        booked_at=TIME,
    ),
    "api_responses": dict(
        response_id=LONG,
        operation=TEXT,
        request_key=TEXT,
        page_no=INT,
        attempt=INT,
        fetched_at=TIME,
        status=INT,
        body=TEXT,
        error_text=TEXT,
    ),
    "hospital_registry": dict(
        row_no=LONG,
        ykiho=TEXT,
        hospital_name=TEXT,
        district=TEXT,
        address=TEXT,
        class_name=TEXT,
    ),
    "hospital_departments": dict(
        ykiho=TEXT,
        display_name=TEXT,
        dept_code=TEXT,
        dept_name=TEXT,
        doctors=LONG,
        specialists=LONG,
    ),
    "hospital_equipment": dict(
        ykiho=TEXT, equip_code=TEXT, equip_name=TEXT, units=LONG
    ),
    "hospital_nursing": dict(
        ykiho=TEXT, ward_code=TEXT, ward_name=TEXT, nursing_grade=TEXT
    ),
    "hospital_facilities": dict(ykiho=TEXT, vip_beds=LONG, operating_rooms=LONG),
    "client_accounts": dict(
        record_id=LONG,
        client_id=LONG,
        client_name=TEXT,
        address=TEXT,
        ykiho=TEXT,
        staff_grade=TEXT,
        updated_at=TIME,
    ),
    "client_equipment": dict(
        asset_id=LONG,
        ykiho=TEXT,
        equipment_sku=TEXT,
        barcode=TEXT,
        category=TEXT,
        installed_on=DATE,
    ),
    "sku_equipment_matching": dict(
        sku=TEXT, equipment_sku=TEXT, equipment_name=TEXT, category=TEXT
    ),
    "equipment_list": dict(
        sku=TEXT, equipment_sku=TEXT, model_name=TEXT, product_name=TEXT
    ),
    "inventory_export": dict(
        row_no=LONG, product_name=TEXT, quantity=LONG, attributes=TEXT
    ),
}

_TYPE_FAMILIES = (NumericType, (DateType, TimestampType, TimestampNTZType))


def declared_schema(table: str, *columns: str) -> StructType:
    """Return the declared schema of an input table, optionally limited to ``columns``."""
    column_types = SCHEMAS[table]
    return StructType(
        [StructField(name, column_types[name]) for name in columns or column_types]
    )


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks the columns {missing}; it has {df.columns}")


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select the declared columns and cast them to their declared types.

    Numeric and temporal columns may arrive as strings; unparseable strings and NaN become null. A code
    column with a numeric type is rejected, because its leading zeros are already lost.
    """
    require_columns(df, schema.names, table)
    select_exprs = []
    for field in schema:
        name, actual, expected = (
            quoted(field.name),
            df.schema[field.name].dataType,
            field.dataType,
        )
        if actual == expected:
            select_exprs.append(name)
        elif actual == TEXT or any(
            isinstance(actual, family) and isinstance(expected, family)
            for family in _TYPE_FAMILIES
        ):
            select_exprs.append(
                f"try_cast({name} AS {expected.simpleString()}) AS {name}"
            )
        else:
            raise ValueError(
                f"{table}.{field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    return df.selectExpr(*select_exprs)


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def open_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a Parquet file or directory without validating its schema."""
    path = table_path(data_dir, table)
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"the input table {table} is missing: nothing at {path}"
        )
    return spark.read.parquet(path)


def read_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns of an input table (all by default) and conform them to its declared schema."""
    return conform_to_schema(
        open_table(spark, data_dir, table), declared_schema(table, *columns), table
    )
