"""Consumable product reports: revenue, buyers and analyser compatibility."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    percentile_approx,
    try_divide,
)

from gradewell.functions.aggregates import distinct_concat, exact_mean, money_sum
from gradewell.functions.dates import moment, month_of
from gradewell.operators.components import connected_components
from gradewell.operators.joins import join_lookup, join_group_aggregates
from gradewell.operators.picks import top_per_key
from gradewell.plans.entities import read_distinct_sales_lines
from gradewell.plans.rfm import ANALYSIS_DATE, read_segments
from gradewell.sources.tables import read_table
from gradewell.workspace import Stored, checkpoint, run_concurrently, materialize

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error under 1%.
SKETCH_BITS = 14


def _read_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    mapping = read_table(
        spark, data_dir, "sku_equipment_matching", "sku", "category"
    ).dropna()
    return mapping.groupBy("sku").agg(collect_set("category").alias("categories"))


def segment_top_products(
    spark: SparkSession, data_dir: str, per_segment: int = 10
) -> DataFrame:
    """Return the top products by revenue in each segment, with their analyser categories."""
    sales = read_table(
        spark, data_dir, "sales_transactions", "ykiho", "sku", "amount"
    ).filter("sku IS NOT NULL")
    purchases = sales.groupBy("ykiho", "sku").agg(expr("sum(amount) AS amount"))
    products = join_lookup(
        purchases, read_segments(spark, data_dir), ["ykiho"], "inner"
    ).groupBy("segment", "sku")
    products = products.agg(
        money_sum("amount").alias("revenue"), expr("count(1) AS buyers")
    )
    top_products = top_per_key(
        products, ["segment"], [desc("revenue"), "sku"], per_segment, "product_rank"
    )
    mapping = read_table(spark, data_dir, "sku_equipment_matching", "sku", "category")
    categories = mapping.groupBy("sku").agg(
        distinct_concat("category").alias("equipment_category")
    )
    return top_products.join(categories, "sku", "left").select(
        "segment", "product_rank", "sku", "revenue", "buyers", "equipment_category"
    )


def equipment_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly revenue to analyser categories, both in full and split evenly across a product's categories."""
    lines = read_distinct_sales_lines(
        spark, data_dir, "sku", "ykiho", "sales_date", "amount"
    )
    lines = lines.filter("sales_date IS NOT NULL AND amount IS NOT NULL")
    allocations = join_lookup(
        lines, _read_product_categories(spark, data_dir), ["sku"]
    ).selectExpr(
        "*",
        "amount / greatest(size(categories), 1) AS share",
        "explode_outer(categories) AS category",
    )
    return allocations.groupBy(
        month_of("sales_date").alias("sales_month"), "category"
    ).agg(
        money_sum("amount").alias("full_revenue"),
        expr("double(sum(share)) AS shared_revenue"),
        expr("count(DISTINCT ykiho) AS buyers"),
    )


def product_monthly_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, margin and mean purchase price for each product."""
    lines = read_distinct_sales_lines(
        spark, data_dir, "sku", "sales_date", "quantity", "amount", "purchase_price"
    ).dropna()
    monthly_metrics = lines.groupBy(
        "sku", month_of("sales_date").alias("sales_month")
    ).agg(
        expr("sum(quantity) AS units"),
        money_sum("amount").alias("revenue"),
        money_sum(expr("amount - quantity * purchase_price"), 38).alias("margin"),
        exact_mean("purchase_price").alias("avg_purchase_price"),
    )
    previous_price = lag("avg_purchase_price").over(
        Window.partitionBy("sku").orderBy("sales_month")
    )
    return monthly_metrics.withColumn(
        "price_ratio", try_divide("avg_purchase_price", previous_price)
    )


def active_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers for each analyser category, per month and over the trailing year.

    Trailing-year counts merge twelve monthly HyperLogLog sketches, so the sales are read and shuffled once.
    """
    sales = read_table(
        spark, data_dir, "sales_transactions", "sku", "ykiho", "sales_date"
    ).dropna()
    purchases = sales.select(
        "sku", "ykiho", month_of("sales_date").alias("sales_month")
    )
    purchases = join_lookup(
        purchases, _read_product_categories(spark, data_dir), ["sku"], "inner"
    )
    monthly_sketches = purchases.withColumn("category", explode("categories")).groupBy(
        "category", "sales_month"
    )
    monthly_sketches = monthly_sketches.agg(
        hll_sketch_agg("ykiho", SKETCH_BITS).alias("buyers")
    )
    trailing_year_window = (
        Window.partitionBy("category")
        .orderBy(expr("year(sales_month) * 12 + month(sales_month)"))
        .rangeBetween(-11, 0)
    )
    return monthly_sketches.select(
        "category",
        "sales_month",
        hll_sketch_estimate("buyers").alias("month_buyers"),
        hll_sketch_estimate(hll_union_agg("buyers").over(trailing_year_window)).alias(
            "year_buyers"
        ),
    )


def product_amount_quartiles_approx(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate line amount quartiles per product, with a relative rank error of at most 1/``accuracy``."""
    sales_by_sku = (
        read_table(spark, data_dir, "sales_transactions", "sku", "amount")
        .dropna()
        .groupBy("sku")
    )
    stats = sales_by_sku.agg(
        expr("count(1) AS n"),
        expr("min(amount) AS min_amount"),
        percentile_approx(
            col("amount").cast("double"), [0.25, 0.5, 0.75], accuracy
        ).alias("quartiles"),
        expr("max(amount) AS max_amount"),
    )
    return stats.selectExpr(
        "sku",
        "n",
        "min_amount",
        *(f"quartiles[{k}] AS q{k + 1}" for k in range(3)),
        "max_amount",
    )


def _filter_supplied_installations(
    installations: DataFrame, compatibility: Stored, purchases: Stored
) -> DataFrame:
    """Return the keys of installations whose owner bought a compatible product.

    Each installation is joined to the smaller of two sets, its analyser's compatible products or its
    owner's purchases, then semi-joined to the other. This limits join fan-out on skewed keys, such as
    a model compatible with every product or an owner who buys every product.
    """
    key_cols = ["ykiho", "equipment_sku"]
    model_side_smaller = col("fitting_products") <= col("bought_products")
    by_model = join_lookup(
        installations.filter(model_side_smaller).select(*key_cols),
        compatibility,
        ["equipment_sku"],
        "inner",
    )
    by_model = join_lookup(by_model, purchases, ["ykiho", "sku"], "left_semi")
    by_owner = join_lookup(
        installations.filter(~model_side_smaller).select(*key_cols),
        purchases,
        ["ykiho"],
        "inner",
    )
    by_owner = join_lookup(
        by_owner, compatibility, ["equipment_sku", "sku"], "left_semi"
    )
    return by_model.unionByName(by_owner).select(*key_cols).distinct()


def consumable_cross_sell_gaps(
    spark: SparkSession, data_dir: str, as_of: str = ANALYSIS_DATE
) -> DataFrame:
    """Find installed analysers whose owner bought no compatible consumable in the last year, and suggest one."""
    end = moment(as_of)
    sales = read_table(
        spark, data_dir, "sales_transactions", "ykiho", "sku", "quantity", "sales_date"
    ).filter("quantity > 0")
    sales = sales.filter(
        (col("sales_date") >= end - expr("INTERVAL 1 YEAR")) & (col("sales_date") < end)
    )
    mapping = read_table(
        spark, data_dir, "sku_equipment_matching", "equipment_sku", "sku"
    )
    purchases, compatibility = run_concurrently(
        spark,
        lambda: materialize(sales.select("ykiho", "sku").dropna().distinct()),
        lambda: materialize(mapping.dropna().distinct()),
    )

    buyer_counts = purchases.frame.groupBy("sku").agg(expr("count(1) AS buyers"))
    models = join_lookup(compatibility.frame, buyer_counts, ["sku"]).groupBy(
        "equipment_sku"
    )
    models = models.agg(
        expr("count(1) AS fitting_products"),
        expr("min(struct(-coalesce(buyers, 0) AS rarity, sku)) AS top"),
    )
    owners = purchases.frame.groupBy("ykiho").agg(expr("count(1) AS bought_products"))
    equipment = read_table(
        spark, data_dir, "client_equipment", "ykiho", "equipment_sku"
    ).dropna()
    installations = equipment.groupBy("ykiho", "equipment_sku").agg(
        expr("count(1) AS installed_units")
    )
    installations = join_lookup(
        join_lookup(installations, models, ["equipment_sku"], "inner"),
        owners,
        ["ykiho"],
    )
    installations = checkpoint(installations)

    supplied = _filter_supplied_installations(installations, compatibility, purchases)
    return installations.join(
        supplied, ["ykiho", "equipment_sku"], "left_anti"
    ).selectExpr(
        "ykiho",
        "equipment_sku",
        "installed_units",
        "fitting_products",
        "top.sku AS suggested_sku",
        "-top.rarity AS suggested_buyers",
    )


def equipment_compatibility_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group analysers into families, the connected components of the shared-consumable graph."""
    mapping = read_table(
        spark, data_dir, "sku_equipment_matching", "equipment_sku", "sku"
    )
    mapping = mapping.filter("equipment_sku IS NOT NULL")
    # Link each consumable's analysers to a hub (the minimum equipment_sku) and count the consumable once, at the hub.
    hubs = mapping.dropna().groupBy("sku").agg(expr("min(equipment_sku) AS other"))
    edges = checkpoint(
        join_lookup(mapping.distinct(), hubs, ["sku"]).selectExpr(
            "equipment_sku AS node", "other"
        )
    )
    models = edges.groupBy("node").agg(expr("count_if(node = other) AS products"))
    models = models.join(connected_components(edges), "node", "left")
    models = models.selectExpr(
        "node AS equipment_sku", "coalesce(component, node) AS family_id", "products"
    )
    size_exprs = expr("count(1) AS family_models"), expr(
        "sum(products) AS family_products"
    )
    return join_group_aggregates(models, "family_id", *size_exprs).drop("products")
