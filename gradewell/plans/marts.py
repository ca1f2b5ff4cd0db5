"""Build the three warehouse data marts and publish them to the analysis bundle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from gradewell.functions.aggregates import distinct_concat, exact_mean, ordered_concat
from gradewell.functions.text import format_count_label
from gradewell.operators.joins import (
    join_lookup,
    join_group_aggregates,
    feature_join,
    repeat_rows,
    tiled_join,
)
from gradewell.operators.picks import count_copies
from gradewell.operators.profiling import audit_joins, table_catalog
from gradewell.plans.entities import read_current_accounts
from gradewell.plans.features import SPECIALTIES, dialysis_flag, specialist_counts
from gradewell.plans.file_ingest import read_standardized_details
from gradewell.plans.rfm import SALES_DATA, read_sales
from gradewell.sources import bundle
from gradewell.sources.responses import DETAIL_TABLES
from gradewell.sources.tables import read_table
from gradewell.workspace import (
    checkpoint,
    run_concurrently,
    materialize,
    resolve_output_folder,
)

BUNDLE = "analysis_bundle"
HOSPITAL_FEATURES = "Hospital_Features"
SALES_MART = "Sales_Mart"
EQUIPMENT_STATUS = "Equipment_Status"
# Skew threshold: a hospital with more feature mart rows than this is split across multiple tasks.
ROWS_PER_HOSPITAL = 10_000

# The analyser model that was retired, and the category it was retired from.
RETIRED_MODEL = "Legacy_Model_A"
RETIRED_CATEGORY = "Urinalysis"

# The joins the marts depend on, as (child table, parent table, join key).
MART_LINKS = (
    ("sales_transactions", "hospital_registry", "ykiho"),
    ("client_accounts", "hospital_registry", "ykiho"),
    ("hospital_departments", "hospital_registry", "ykiho"),
    ("hospital_departments", "hospital_facilities", "ykiho"),
    ("sales_transactions", "sku_equipment_matching", "sku"),
    ("equipment_list", "sku_equipment_matching", "sku"),
    ("client_equipment", "sku_equipment_matching", "equipment_sku"),
)


def _join_hospital_details(
    spine: DataFrame,
    summaries: Sequence[DataFrame],
    facilities: DataFrame,
    staff: DataFrame,
) -> DataFrame:
    """Join hospital summaries to the spine, fanning out per ``staff`` row and per copy of each ``facilities`` row."""
    fanout_factors = staff.selectExpr("ykiho", "1D AS names", "0D AS copies").union(
        facilities.selectExpr("ykiho", "0D", "copies")
    )
    row_estimates = fanout_factors.groupBy("ykiho").agg(
        expr("pow(sum(names), 2) * greatest(sum(copies), 1) AS rows")
    )
    skewed_keys = materialize(
        row_estimates.filter(
            f"rows > {ROWS_PER_HOSPITAL} AND ykiho IS NOT NULL"
        ).select("ykiho")
    )

    def filter_by_skew(df: DataFrame, how: str) -> DataFrame:
        return join_lookup(df, skewed_keys, ["ykiho"], how) if skewed_keys.rows else df

    feature_tables = (
        *summaries,
        filter_by_skew(facilities, "left_anti"),
        filter_by_skew(staff, "left_anti"),
    )
    explode_copies = expr("explode(sequence(1L, coalesce(copies, 1)))")
    non_skewed_rows = feature_join(
        filter_by_skew(spine, "left_anti"), feature_tables, "ykiho"
    ).withColumn("copies", explode_copies)
    if not skewed_keys.rows:
        return non_skewed_rows
    skewed_rows = filter_by_skew(spine, "left_semi")
    for summary in summaries:
        skewed_rows = join_lookup(
            skewed_rows, filter_by_skew(summary, "left_semi"), ["ykiho"]
        )
    skewed_rows = repeat_rows(
        tiled_join(skewed_rows, filter_by_skew(facilities, "left_semi"), "ykiho"),
        expr("coalesce(copies, 1)"),
    )
    return non_skewed_rows.unionByName(
        tiled_join(skewed_rows, filter_by_skew(staff, "left_semi"), "ykiho")
    )


def build_hospital_features(
    departments: DataFrame,
    equipment: DataFrame,
    nursing: DataFrame,
    facilities: DataFrame,
    clients: DataFrame,
) -> DataFrame:
    """Build the warehouse table of hospital staff, equipment, nursing grades and beds.

    The fan-out is intentional: a hospital has one row per combination of display name pair, facility row
    and client account. The few hospitals with very high fan-out use tiled joins to limit skew. Use
    ``build_feature_master`` where one row per hospital is needed.
    """
    doctors_by_subject = ordered_concat(
        format_count_label("dept_name", "doctors"), "dept_code", "copies"
    ).alias("doctors_by_subject")
    staff = count_copies(departments).withColumn(
        "specialists", expr("specialists * copies")
    )
    account_counts = (
        clients.filter("ykiho IS NOT NULL")
        .groupBy("ykiho")
        .agg(expr("count(1) AS accounts"))
    )
    facility_counts = count_copies(facilities.filter("ykiho IS NOT NULL")).join(
        account_counts, "ykiho", "full"
    )
    facility_counts = facility_counts.withColumn(
        "copies", expr("coalesce(accounts, 1) * coalesce(copies, 1)")
    ).drop("accounts")
    staff_by_name, checkpointed_facilities = run_concurrently(
        departments.sparkSession,
        lambda: checkpoint(
            staff.groupBy("ykiho", "display_name").agg(
                doctors_by_subject, *specialist_counts()
            )
        ),
        lambda: checkpoint(facility_counts),
    )

    equipment_by_hospital = count_copies(equipment).groupBy("ykiho")
    nursing_by_hospital = count_copies(nursing).groupBy("ykiho")
    summaries = (
        staff_by_name.groupBy("ykiho").agg(
            *(F.sum(name).alias(name) for name in SPECIALTIES)
        ),
        equipment_by_hospital.agg(
            ordered_concat(
                format_count_label("equip_name", "units"), "equip_code", "copies"
            ).alias("equipment_list"),
            expr("sum(units * copies) AS total_equip_count"),
            dialysis_flag(),
        ),
        nursing_by_hospital.agg(
            ordered_concat(
                format_count_label("ward_name", "nursing_grade"), "ward_code", "copies"
            ).alias("nursing_grade_info")
        ),
    )
    # Rows with a null ykiho bypass the joins: they match nothing and would all shuffle to one partition.
    spine = staff_by_name.selectExpr("ykiho", "display_name AS hospital_name")
    mart = _join_hospital_details(
        spine.filter("ykiho IS NOT NULL"),
        summaries,
        checkpointed_facilities,
        staff_by_name.select("ykiho", "doctors_by_subject"),
    )
    return mart.unionByName(
        spine.filter("ykiho IS NULL"), allowMissingColumns=True
    ).select(
        "ykiho",
        "hospital_name",
        "doctors_by_subject",
        "equipment_list",
        "nursing_grade_info",
        "total_equip_count",
        "has_dialysis_machine",
        *SPECIALTIES,
        "vip_beds",
        "operating_rooms",
    )


def aggregate_product_equipment(mapping: DataFrame) -> DataFrame:
    """Concatenate the distinct compatible analysers and categories for each ``sku`` into two lists."""
    mapping_by_sku = mapping.filter("sku IS NOT NULL").groupBy("sku")
    return mapping_by_sku.agg(
        distinct_concat("equipment_name").alias("compatible_equipments"),
        distinct_concat("category").alias("equipment_category"),
    )


def sales_mart(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute the mean purchase price per SKU and product name, and join the compatible equipment."""
    avg_prices = sales.groupBy("sku", "product_name").agg(
        exact_mean("purchase_price").alias("avg_purchase_price")
    )
    return join_lookup(avg_prices, aggregate_product_equipment(mapping), ["sku"])


def build_equipment_status(
    catalogue: DataFrame, mapping: DataFrame, condition: Column
) -> DataFrame:
    """Return distinct catalogue rows per category matching ``condition``, with each SKU's model and category lists."""
    categorized = join_lookup(
        catalogue.distinct(),
        mapping.select("sku", "category").distinct(),
        ["sku"],
        "inner",
    )
    filtered = categorized.filter(condition).select(
        "category", "equipment_sku", "model_name", "sku", "product_name"
    )
    aggregates = distinct_concat("model_name").alias("model_list"), distinct_concat(
        "category"
    ).alias("category_list")
    return join_group_aggregates(filtered, "sku", *aggregates)


def _load_hospital_features(
    spark: SparkSession, data_dir: str, details_bundle: str | None = None
) -> DataFrame:
    if details_bundle:
        details = read_standardized_details(spark, details_bundle)
    else:
        details = [
            read_table(spark, data_dir, table) for table in DETAIL_TABLES.values()
        ]
    return build_hospital_features(*details, read_current_accounts(spark, data_dir))


def _load_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_table(
        spark, data_dir, "sales_transactions", "sku", "product_name", "purchase_price"
    )
    return sales_mart(
        sales,
        read_table(
            spark,
            data_dir,
            "sku_equipment_matching",
            "sku",
            "equipment_name",
            "category",
        ),
    )


def _load_equipment_status(
    spark: SparkSession, data_dir: str, condition: Column | None = None
) -> DataFrame:
    if condition is None:
        condition = col("model_name").isNotNull() | (
            col("category") != RETIRED_CATEGORY
        )
    mapping = read_table(spark, data_dir, "sku_equipment_matching", "sku", "category")
    return build_equipment_status(
        read_table(spark, data_dir, "equipment_list"), mapping, condition
    )


def _publish_mart(
    mart: DataFrame, output_dir: str | None, table_name: str
) -> DataFrame:
    return bundle.replace_table(
        mart,
        f"{resolve_output_folder(mart.sparkSession, output_dir)}/{BUNDLE}",
        table_name,
    )


def hospital_feature_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    details_bundle: str | None = None,
) -> DataFrame:
    """Rebuild ``Hospital_Features`` in the analysis bundle: staff, equipment, nursing grades and beds.

    Reads the four detail tables from the warehouse, or from a ``details_bundle`` written by ``detail_files_bundle``.
    """
    return _publish_mart(
        _load_hospital_features(spark, data_dir, details_bundle),
        output_dir,
        HOSPITAL_FEATURES,
    )


def product_sales_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``Sales_Mart`` in the analysis bundle: mean purchase prices and compatible equipment."""
    return _publish_mart(_load_sales_mart(spark, data_dir), output_dir, SALES_MART)


def equipment_status_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``Equipment_Status`` in the analysis bundle: the deduplicated equipment master.

    The warehouse filter drops only rows with a null model and a retired or null category, so
    the retired model itself is kept. ``equipment_status_strict`` removes it.
    """
    return _publish_mart(
        _load_equipment_status(spark, data_dir), output_dir, EQUIPMENT_STATUS
    )


def equipment_status_strict(
    spark: SparkSession,
    data_dir: str,
    model: str = RETIRED_MODEL,
    category: str = RETIRED_CATEGORY,
) -> DataFrame:
    """Build the equipment master, excluding only rows that match both ``model`` and ``category``."""
    is_retired = col("model_name").eqNullSafe(model) & col("category").eqNullSafe(
        category
    )
    return _load_equipment_status(spark, data_dir, ~is_retired)


def analysis_bundle_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sales data and the three marts as one bundle, then reload it and return its table catalog."""
    builders = {
        SALES_DATA: lambda: read_sales(spark, data_dir),
        HOSPITAL_FEATURES: lambda: _load_hospital_features(spark, data_dir),
        SALES_MART: lambda: _load_sales_mart(spark, data_dir),
        EQUIPMENT_STATUS: lambda: _load_equipment_status(spark, data_dir),
    }
    bundle_dir = f"{resolve_output_folder(spark, output_dir)}/{BUNDLE}"
    bundle.save_bundle(
        spark,
        dict(zip(builders, run_concurrently(spark, *builders.values()))),
        bundle_dir,
    )
    return table_catalog(bundle.load_bundle(spark, bundle_dir))


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity before building the marts, counting rows their joins would drop or duplicate."""
    child_tables, parent_tables, _ = zip(*MART_LINKS)
    tables = {
        name: read_table(spark, data_dir, name)
        for name in {*child_tables, *parent_tables}
    }
    audit = audit_joins(
        [
            (tables[child], tables[parent], join_key)
            for child, parent, join_key in MART_LINKS
        ]
    )
    child, parent = (
        lit(list(names))[col("link")] for names in (child_tables, parent_tables)
    )
    return audit.select(
        child.alias("child_table"), parent.alias("parent_table"), "*"
    ).drop("link")
