"""Inventory lot pipelines. Each lot's attributes arrive as a JSON array in a single column."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    expr,
    lit,
    make_dt_interval,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from gradewell.functions.attributes import attribute_map
from gradewell.functions.dates import moment, strict_date
from gradewell.operators.columns import clean_column_names, expand_map_column
from gradewell.operators.joins import join_lookup
from gradewell.plans.devices import device_lookups
from gradewell.plans.rfm import ANALYSIS_DATE
from gradewell.sources.csv_files import read_csv, write_csv
from gradewell.sources.responses import read_responses
from gradewell.sources.tables import SCHEMAS, TEXT, open_table, read_table
from gradewell.workspace import (
    checkpoint,
    run_concurrently,
    materialize,
    resolve_output_folder,
    ensure_min_partitions,
)

log = logging.getLogger(__name__)

ATTRIBUTES = "attributes"
EXPIRY_WARNING_DAYS = 90
SALES_RATE_DAYS = 90
UNASSIGNED_REASONS = NO_SKU, SEVERAL_SKUS = "no_sku", "several_skus"
_USUAL_ATTRIBUTES = [
    f"attributes['{name}'] AS {name.lower()}"
    for name in ("Manufacturer", "Expiry", "Storage")
]


def parse_attributes(inventory: DataFrame) -> DataFrame:
    """Convert ``attributes`` from a JSON string or an already parsed array to a map."""
    attributes_json = col(ATTRIBUTES)
    if isinstance(inventory.schema[ATTRIBUTES].dataType, ArrayType):
        attributes_json = to_json(attributes_json, {"ignoreNullFields": "false"})
    return inventory.withColumn(ATTRIBUTES, attribute_map(attributes_json))


def _read_lots(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    return parse_attributes(
        ensure_min_partitions(
            read_table(spark, data_dir, "inventory_export").filter(condition)
        )
    )


def _with_declared_types(inventory: DataFrame) -> DataFrame:
    """Cast any numeric columns present to their schema types. Invalid values become null."""
    numeric_types = {
        name: dtype
        for name, dtype in SCHEMAS["inventory_export"].items()
        if dtype != TEXT
    }
    return inventory.withColumns(
        {
            name: col(name).try_cast(numeric_types[name])
            for name in inventory.columns
            if name in numeric_types
        }
    )


def inventory_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_csv: str | None = None,
) -> DataFrame:
    """Flatten the inventory export's JSON attributes into columns and normalize its column names.

    Writes ``inventory_cleaned`` with one column per attribute. The returned DataFrame has the three standard
    attributes and a list of all attribute names. An export without attributes is written with only its
    column names normalized.
    """
    inventory = (
        read_csv(spark, export_csv)
        if export_csv
        else open_table(spark, data_dir, "inventory_export")
    )
    inventory = clean_column_names(inventory)
    output_path = f"{resolve_output_folder(spark, output_dir)}/inventory_cleaned.csv"
    if ATTRIBUTES not in inventory.columns:
        write_csv(inventory, output_path)
        return _with_declared_types(inventory)
    lots = checkpoint(parse_attributes(ensure_min_partitions(inventory)))
    write_csv(expand_map_column(lots, ATTRIBUTES), output_path)
    attribute_names_expr = (
        "array_join(sort_array(map_keys(attributes)), ', ') AS attribute_names"
    )
    return _with_declared_types(lots).selectExpr(
        "* EXCEPT (attributes)", *_USUAL_ATTRIBUTES, attribute_names_expr
    )


def inventory_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each attribute in the export: lot, non-null and distinct counts, and the most frequent value."""
    entries = _read_lots(spark, data_dir).selectExpr(
        "explode(attributes) AS (attribute_name, value)"
    )
    value_counts = entries.groupBy("attribute_name", "value").count()
    profile = value_counts.groupBy("attribute_name").agg(
        expr("sum(count) AS lots"),
        expr("sum(if(value IS NULL, 0, count)) AS filled_lots"),
        expr("count(value) AS distinct_values"),
        expr(
            "min(struct(-count AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top"
        ),
    )
    return profile.selectExpr(
        "* EXCEPT (top)",
        "top.value AS top_value",
        "coalesce(-top.rarity, 0) AS top_value_lots",
    )


def inventory_expiry_exposure(
    spark: SparkSession, data_dir: str, as_of: str = ANALYSIS_DATE
) -> DataFrame:
    """Aggregate stock on hand by manufacturer, storage method and expiry band."""
    lots = _read_lots(spark, data_dir, "quantity > 0")
    lots = lots.selectExpr("product_name", "quantity", *_USUAL_ATTRIBUTES).withColumn(
        "expiry", strict_date(col("expiry"))
    )
    days_to_expiry = datediff("expiry", lit(as_of).cast("date"))
    expiry_band = (
        when(days_to_expiry < 0, "expired")
        .when(
            days_to_expiry <= EXPIRY_WARNING_DAYS, f"within_{EXPIRY_WARNING_DAYS}_days"
        )
        .when(days_to_expiry > EXPIRY_WARNING_DAYS, "later")
        .otherwise("unknown")
    )
    return lots.groupBy(
        "manufacturer", "storage", expiry_band.alias("expiry_band")
    ).agg(
        expr("count(1) AS lots"),
        expr("sum(quantity) AS units"),
        expr("count(DISTINCT product_name) AS products"),
        expr("min(expiry) AS earliest_expiry"),
    )


def inventory_device_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each lot's manufacturer and storage method against the device record for its barcode."""
    lots = _read_lots(spark, data_dir).selectExpr(
        "row_no", "attributes['Barcode'] AS barcode", *_USUAL_ATTRIBUTES
    )
    lots_with_devices = join_lookup(
        lots.filter("barcode <> ''"),
        device_lookups(read_responses(spark, data_dir)),
        ["barcode"],
    )
    trimmed_equals_sql = "nullif(trim({}), '') = nullif(trim({}), '')".format
    return lots_with_devices.selectExpr(
        "row_no",
        "barcode",
        "coalesce(lookup_result, 'not_requested') AS lookup_result",
        "manufacturer",
        "company_name",
        f"{trimmed_equals_sql('manufacturer', 'company_name')} AS maker_agrees",
        "storage",
        "storage_method",
        f"{trimmed_equals_sql('storage', 'storage_method')} AS storage_agrees",
    )


def lots_with_sku(lots: DataFrame, products: DataFrame) -> DataFrame:
    """Look up each lot's ``sku`` by product name. Unmatched or ambiguous names get a null and a ``reason``."""
    unique_sku = expr("if(min(sku) = max(sku), min(sku), NULL) AS sku")
    sku_lookup = (
        products.dropna()
        .groupBy("product_name")
        .agg(unique_sku, lit(True).alias("is_sold"))
    )
    reason = when(col("is_sold").isNull(), NO_SKU).when(
        col("sku").isNull(), SEVERAL_SKUS
    )
    return (
        join_lookup(lots, sku_lookup, ["product_name"])
        .withColumn("reason", reason)
        .drop("is_sold")
    )


def sold_units(sales: DataFrame, as_of: str, days: int) -> DataFrame:
    """Sum units sold per ``sku`` in the ``days`` before ``as_of``, net of returns, after deduplicating lines."""
    window_end = moment(as_of)
    recent_sales = sales.filter(
        (col("sales_date") >= window_end - make_dt_interval(lit(days)))
        & (col("sales_date") < window_end)
    )
    distinct_lines = recent_sales.select("line_id", "sku", "quantity").distinct()
    return distinct_lines.groupBy("sku").agg(expr("sum(quantity) AS sold_units"))


def installed_units(installed_equipment: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count the installed analysers compatible with each ``sku``, pre-aggregating by model before the join."""
    model_counts = (
        installed_equipment.filter("equipment_sku IS NOT NULL")
        .groupBy("equipment_sku")
        .count()
    )
    compatible_models = join_lookup(
        mapping.select("sku", "equipment_sku").distinct(),
        model_counts,
        ["equipment_sku"],
        "inner",
    )
    return compatible_models.groupBy("sku").agg(expr("sum(count) AS installed_units"))


def inventory_stock_cover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: str = ANALYSIS_DATE,
    days: int = SALES_RATE_DAYS,
) -> DataFrame:
    """Compute days of stock cover per product, with units sold and the count of compatible installed analysers.

    ``cover_days`` is unexpired stock divided by average daily sales over the last ``days``, or null unless
    net sales are positive. The export has product names but no SKUs. Lots whose name matches zero or
    multiple SKUs are aggregated under a null ``sku`` and written to ``unassigned_lots``.
    """
    if days < 1:
        raise ValueError("the sales rate needs at least one day")
    product_names = read_table(
        spark, data_dir, "sales_transactions", "sku", "product_name"
    ).filter("sku IS NOT NULL")
    sales = read_table(
        spark,
        data_dir,
        "sales_transactions",
        "line_id",
        "sales_date",
        "sku",
        "quantity",
    )
    analysers = read_table(spark, data_dir, "client_equipment", "equipment_sku")
    mapping = read_table(
        spark, data_dir, "sku_equipment_matching", "sku", "equipment_sku"
    )
    sales_by_sku = sold_units(sales, as_of, days)
    lots = _read_lots(spark, data_dir, "quantity > 0")
    products, installed_by_sku = run_concurrently(
        spark,
        lambda: checkpoint(product_names.distinct()),
        lambda: installed_units(analysers, mapping),
    )

    is_expired = strict_date(col(ATTRIBUTES)["Expiry"]) < lit(as_of).cast("date")
    lots = lots.select(
        "row_no", "product_name", "quantity", is_expired.alias("is_expired")
    )
    reason_counts = {
        reason: count_if(col("reason") == reason) for reason in UNASSIGNED_REASONS
    }
    enriched_lots = materialize(lots_with_sku(lots, products), **reason_counts)
    unassigned_lots = enriched_lots.frame.filter("sku IS NULL").select(
        "row_no", "product_name", "quantity", "reason"
    )
    write_csv(
        unassigned_lots,
        f"{resolve_output_folder(spark, output_dir)}/unassigned_lots.csv",
    )
    log.info("lots that belong to no single product: %s", enriched_lots.metrics)

    stock = enriched_lots.frame.groupBy("sku").agg(
        expr("sum(quantity) AS stock_units"),
        expr("sum(if(is_expired, 0, quantity)) AS usable_units"),
    )
    demand = (
        products.select("sku")
        .distinct()
        .join(sales_by_sku, "sku", "left")
        .join(installed_by_sku, "sku", "left")
    )
    cover_days_expr = (
        f"if(sold_units > 0, {days}D * usable_units / sold_units, NULL) AS cover_days"
    )
    totals = demand.join(stock, "sku", "full").fillna(0)
    return totals.selectExpr(
        "sku",
        "stock_units",
        "usable_units",
        "sold_units",
        cover_days_expr,
        "installed_units",
    )
