"""Sales targeting: churn risk, growth potential and prospects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count_if,
    datediff,
    desc_nulls_last,
    explode,
    expr,
    lit,
    months_between,
    sequence,
    size,
    sort_array,
    when,
)

from gradewell.functions.aggregates import money_sum
from gradewell.functions.dates import month_of
from gradewell.operators.joins import join_lookup
from gradewell.operators.neighbours import nearest_neighbours
from gradewell.operators.picks import top_per_key
from gradewell.operators.quantiles import exact_quantiles
from gradewell.plans.entities import read_hospitals
from gradewell.plans.features import (
    NUMERIC_FEATURES,
    hospital_feature_master,
    read_dialysis_flags,
)
from gradewell.plans.rfm import (
    ANALYSIS_DATE,
    RISK,
    VIP,
    client_totals,
    client_totals_merge_exprs,
    grade,
    read_graded_clients,
    read_metrics,
    read_sales,
    compute_rfm_metrics,
)
from gradewell.sources.tables import read_table
from gradewell.workspace import Stored, checkpoint, materialize

# A client is overdue once its inactivity exceeds both OVERDUE_DAYS and OVERDUE_GAPS times its median purchase interval.
OVERDUE_DAYS, OVERDUE_GAPS = 30, 3
MIN_PEERS = 5


def churn_risk_clients(
    spark: SparkSession, data_dir: str, as_of: str = ANALYSIS_DATE
) -> DataFrame:
    """Return clients at risk of churn: those in the Risk segment or overdue for a purchase."""
    as_of_date = lit(as_of).cast("date")
    daily_totals = client_totals(
        read_sales(spark, data_dir), col("sales_date").cast("date").alias("day")
    )
    # The array is bounded at one entry per calendar day, regardless of transaction volume.
    purchase_dates = sort_array(
        collect_list(when(col("day") < as_of_date, col("day")))
    ).alias("days")
    gaps_expr = "sort_array(array_compact(transform(days, (day, i) -> datediff(get(days, i + 1), day))))"
    clients = (
        daily_totals.groupBy("ykiho")
        .agg(*client_totals_merge_exprs(), purchase_dates)
        .withColumn("gaps", expr(gaps_expr))
    )
    activity_cols = {
        "purchase_days": size("days").cast("bigint"),
        "days_silent": datediff(as_of_date, array_max("days")),
        "usual_gap": expr(
            "if(size(gaps) > 1, (gaps[(size(gaps) - 1) DIV 2] + gaps[size(gaps) DIV 2]) / 2, NULL)"
        ),
    }
    graded = grade(
        materialize(
            compute_rfm_metrics(
                clients.withColumns(activity_cols).drop("days", "gaps"), as_of
            )
        )
    ).clients
    overdue_expr = f"(days_silent > {OVERDUE_DAYS} AND days_silent > {OVERDUE_GAPS} * usual_gap) IS TRUE AS overdue"
    flagged = graded.selectExpr(
        "ykiho", "segment", "monetary", *activity_cols, overdue_expr
    )
    return flagged.filter(col("overdue") | (col("segment") == RISK))


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyers, revenue and retention for each first-purchase cohort.

    Every cohort has a row for each month up to the latest month with any sale. Months without buyers are zero-filled.
    """
    monthly_totals = client_totals(
        read_sales(spark, data_dir).filter("sales_date IS NOT NULL"),
        month_of("sales_date").alias("month"),
    )
    # Each window partition and each map holds at most one entry per calendar month.
    monthly_totals = monthly_totals.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("ykiho"))
    )
    cohort_totals = monthly_totals.groupBy("cohort_month", "month").agg(
        expr("count(1) AS buyers"), money_sum("monetary", 38).alias("revenue")
    )
    by_month = expr(
        "map_from_entries(collect_list(struct(month, struct(buyers, revenue)))) AS by_month"
    )
    cohorts = materialize(
        cohort_totals.groupBy("cohort_month").agg(
            by_month, F.max("month").alias("last")
        ),
        last=F.max("last"),
    )
    age_months = months_between(
        lit(cohorts.metrics["last"]).cast("date"), "cohort_month"
    ).cast("int")
    month_metrics = "by_month[add_months(cohort_month, months_since)]"
    return cohorts.frame.withColumn(
        "months_since", explode(sequence(lit(0), age_months))
    ).selectExpr(
        "cohort_month",
        "months_since",
        f"coalesce({month_metrics}.buyers, 0) AS buyers",
        f"coalesce({month_metrics}.revenue, cast(0 AS decimal(38,2))) AS revenue",
        f"coalesce({month_metrics}.buyers, 0) / by_month[cohort_month].buyers AS retention",
    )


def _compute_peer_medians(hospitals: Stored, peer_keys: Sequence[str]) -> DataFrame:
    medians = exact_quantiles(
        hospitals.frame, peer_keys, "monetary", 2, largest_group=hospitals.rows
    )
    return medians.selectExpr(
        *peer_keys, "n AS peer_count", "quantiles[1] AS peer_median"
    )


def growth_potential_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients that spend less than half the median of their peer group."""
    hospital_classes = (
        read_hospitals(spark, data_dir).select("ykiho", "class_name").dropna()
    )
    clients = read_graded_clients(spark, data_dir).join(hospital_classes, "ykiho")
    clients = clients.join(read_dialysis_flags(spark, data_dir), "ykiho", "left")
    clients = materialize(
        clients.selectExpr(
            "ykiho",
            "class_name",
            "has_dialysis_machine <=> 'Y' AS has_dialysis",
            "segment",
            "monetary",
        )
    )
    peer_keys = ["class_name", "has_dialysis"]
    with_medians = join_lookup(
        clients.frame,
        _compute_peer_medians(clients, peer_keys).filter(f"peer_count >= {MIN_PEERS}"),
        peer_keys,
        "inner",
    )
    return with_medians.filter("2 * monetary < peer_median").selectExpr(
        *clients.frame.columns,
        "peer_count",
        "double(peer_median) AS peer_median",
        "double(peer_median - monetary) AS shortfall",
    )


def _read_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every registered hospital's features and ``monetary``, which is null for non-buyers."""
    revenue = read_metrics(spark, data_dir).select("ykiho", "monetary")
    return hospital_feature_master(spark, data_dir).join(revenue, "ykiho", "left")


def prospect_hospitals(
    spark: SparkSession, data_dir: str, per_area: int = 10
) -> DataFrame:
    """Return the top non-client hospitals in each area, ranked by the median spend of buyers in their peer group."""
    peer_keys = ["class_name", "has_dialysis_machine"]
    market = materialize(
        _read_market(spark, data_dir).select(
            "ykiho", "hospital_name", "area", "total_doctors", "monetary", *peer_keys
        )
    )
    accounts = read_table(spark, data_dir, "client_accounts", "ykiho").distinct()
    prospects = market.frame.filter("monetary IS NULL AND area IS NOT NULL").join(
        accounts, "ykiho", "left_anti"
    )
    with_medians = join_lookup(
        prospects, _compute_peer_medians(market, peer_keys), peer_keys, null_safe=True
    )
    order_by = [
        desc_nulls_last("peer_median"),
        desc_nulls_last("total_doctors"),
        "ykiho",
    ]
    return top_per_key(
        with_medians, ["area"], order_by, per_area, "prospect_rank"
    ).selectExpr(
        "area",
        "prospect_rank",
        "ykiho",
        "hospital_name",
        "total_doctors",
        "double(peer_median) AS peer_revenue",
    )


def lookalike_clients(
    spark: SparkSession, data_dir: str, neighbours: int = 5
) -> DataFrame:
    """Return each non-buying hospital's nearest neighbours among buyers of the same class, with their revenue."""
    market = (
        _read_market(spark, data_dir)
        .filter("class_name IS NOT NULL")
        .select("ykiho", "class_name", "monetary", *NUMERIC_FEATURES)
    )
    market = checkpoint(market.fillna(0, list(NUMERIC_FEATURES)))
    buyers = market.filter("monetary IS NOT NULL").withColumnsRenamed(
        {"ykiho": "buyer_ykiho", "monetary": "buyer_revenue"}
    )
    prospects = market.filter("monetary IS NULL").drop("monetary")
    nearest_buyers = nearest_neighbours(
        prospects, buyers, "class_name", NUMERIC_FEATURES, "buyer_ykiho", neighbours
    )
    return nearest_buyers.select(
        "ykiho", "neighbour_rank", "buyer_ykiho", "distance", "buyer_revenue"
    )


def area_market_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market penetration and revenue by area and hospital class."""
    market = read_hospitals(spark, data_dir).join(
        read_graded_clients(spark, data_dir), "ykiho", "left"
    )
    return market.groupBy("area", "class_name").agg(
        expr("count(1) AS hospitals"),
        expr("count(monetary) AS buyers"),
        count_if(col("segment") == VIP).alias("vip_buyers"),
        count_if(col("segment") == RISK).alias("risk_buyers"),
        money_sum("monetary", 38).alias("revenue"),
        expr("count(monetary) / count(1) AS penetration"),
    )
