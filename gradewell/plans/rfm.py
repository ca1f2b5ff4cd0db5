"""Client grading by recency, frequency and monetary value (RFM)."""

import logging
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    struct,
    when,
)

from gradewell.functions.aggregates import money_sum
from gradewell.functions.dates import days_since, moment
from gradewell.operators.joins import join_lookup
from gradewell.operators.quantiles import exact_quantiles, quantile_bin
from gradewell.plans.entities import read_hospitals
from gradewell.sources import files
from gradewell.sources.csv_files import write_csv
from gradewell.sources.tables import (
    conform_to_schema,
    declared_schema,
    read_table,
    table_path,
)
from gradewell.workspace import Stored, checkpoint, materialize, resolve_output_folder

log = logging.getLogger(__name__)

ANALYSIS_DATE = "2025-06-30"
SALES_DATA = "Sales_Data"
SALES_SCHEMA = declared_schema(
    "sales_transactions", "ykiho", "sales_date", "amount", "order_id"
)
BINS = 5
METRICS = ("recency", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")

# Minimum total score for each segment, ordered from best to worst.
SEGMENTS = {
    "VIP (최우수)": 13,
    "Loyal (우수)": 9,
    "Potential (잠재)": 5,
    "Risk (이탈위험)": 3,
}
VIP, LOYAL, POTENTIAL, RISK = SEGMENTS


class GradingResult(NamedTuple):
    """Scored clients and the ``exact_quantiles`` row for each metric with non-null values."""

    clients: DataFrame
    edges: dict[str, Row]


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the four sales columns needed for grading from a data folder or a published analysis bundle."""
    published_path = f"{data_dir}/{SALES_DATA}"
    if files.exists(spark, published_path) and not files.exists(
        spark, table_path(data_dir, "sales_transactions")
    ):
        return conform_to_schema(
            spark.read.parquet(published_path), SALES_SCHEMA, SALES_DATA
        )
    return read_table(spark, data_dir, "sales_transactions", *SALES_SCHEMA.names)


def client_totals(sales: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate ``last_sale``, ``frequency`` and ``monetary`` per client, including duplicate rows and returns."""
    sales_by_client = sales.filter("ykiho IS NOT NULL").groupBy("ykiho", *group_cols)
    return sales_by_client.agg(
        expr("max(sales_date) AS last_sale"),
        expr("count(order_id) AS frequency"),
        money_sum("amount").alias("monetary"),
    )


def client_totals_merge_exprs() -> list[Column]:
    """Return the aggregate expressions that merge partial ``client_totals`` results."""
    return [
        expr("max(last_sale) AS last_sale"),
        expr("sum(frequency) AS frequency"),
        money_sum("monetary").alias("monetary"),
    ]


def compute_rfm_metrics(
    totals: DataFrame, as_of: str | Column = ANALYSIS_DATE
) -> DataFrame:
    """Replace ``last_sale`` with ``recency`` in days, which is negative for a sale after ``as_of``."""
    recency = days_since(
        col("last_sale"), moment(as_of) if isinstance(as_of, str) else as_of
    )
    return totals.withColumn("last_sale", recency).withColumnRenamed(
        "last_sale", "recency"
    )


def segment_label(total: Column, labels: Sequence[str] = tuple(SEGMENTS)) -> Column:
    """Map a total score to its segment label. Custom ``labels`` must be ordered from best to worst."""
    return coalesce(
        *(
            when(total >= min_score, label)
            for label, min_score in zip(labels, SEGMENTS.values())
        )
    )


def with_scores(
    clients: DataFrame, inner_edges: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Add the R, F and M scores, their total and the segment. More recent sales score higher."""
    recency_bin, frequency_bin, monetary_bin = (
        quantile_bin(col(metric), inner_edges[metric]) for metric in METRICS
    )
    scored = clients.withColumns(
        dict(zip(SCORES, (BINS + 1 - recency_bin, frequency_bin, monetary_bin)))
    )
    with_total = scored.withColumn("rfm_score", expr(" + ".join(SCORES)))
    return with_total.withColumn("segment", segment_label(col("rfm_score")))


def _compute_metric_quantiles(
    clients: Stored, group_cols: Sequence[str] = ()
) -> DataFrame:
    stack_args = ", ".join(
        f"'{metric}', cast({metric} AS decimal(28,2))" for metric in METRICS
    )
    unpivoted = clients.frame.selectExpr(
        *group_cols, f"stack({len(METRICS)}, {stack_args}) AS (metric, value)"
    )
    return exact_quantiles(
        unpivoted, [*group_cols, "metric"], "value", BINS, largest_group=clients.rows
    )


def _edges_to_literals(edges: Sequence | None) -> list[Column]:
    return [lit(edge) for edge in edges or [None]]


def grade(clients: Stored) -> GradingResult:
    """Score clients against exact quintiles computed over all clients."""
    edges = {row["metric"]: row for row in _compute_metric_quantiles(clients).collect()}
    inner_edges = {
        metric: _edges_to_literals(
            edges[metric]["floors"][1:-1] if metric in edges else None
        )
        for metric in METRICS
    }
    return GradingResult(with_scores(clients.frame, inner_edges), edges)


def grade_within_groups(clients: Stored, group_cols: Sequence[str]) -> DataFrame:
    """Score clients against exact per-group quintiles; null keys form their own group."""
    edge_exprs = (
        expr(f"max(floors) FILTER (WHERE metric = '{metric}') AS {metric}_edges")
        for metric in METRICS
    )
    joined = join_lookup(
        clients.frame,
        _compute_metric_quantiles(clients, group_cols)
        .groupBy(*group_cols)
        .agg(*edge_exprs),
        group_cols,
        null_safe=True,
    )
    inner_edges = {
        metric: [expr(f"{metric}_edges[{k}]") for k in range(1, BINS)]
        for metric in METRICS
    }
    return with_scores(joined, inner_edges).drop(
        *(f"{metric}_edges" for metric in METRICS)
    )


def read_metrics(
    spark: SparkSession, data_dir: str, as_of: str = ANALYSIS_DATE
) -> DataFrame:
    return compute_rfm_metrics(client_totals(read_sales(spark, data_dir)), as_of)


def read_graded_clients(
    spark: SparkSession, data_dir: str, as_of: str = ANALYSIS_DATE
) -> DataFrame:
    """Return the same rows as ``rfm_segments`` for downstream jobs, reading the sales once."""
    return grade(materialize(read_metrics(spark, data_dir, as_of))).clients


def read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``ykiho`` and ``segment`` for clients with a non-null segment."""
    return (
        read_graded_clients(spark, data_dir)
        .filter("recency IS NOT NULL")
        .select("ykiho", "segment")
    )


def publish_grades(
    sales: DataFrame, output_dir: str | None, as_of: str, strict: bool = False
) -> DataFrame:
    """Grade the clients in ``sales``, write ``client_rfm_result`` and log the client count per segment."""
    clients, edges = grade(
        materialize(compute_rfm_metrics(client_totals(sales), as_of))
    )
    for metric, row in edges.items():
        if len(set(row["quantiles"])) <= BINS:
            message = f"{metric} has repeated quintile edges: {[float(edge) for edge in row['quantiles']]}"
            if strict:
                raise ValueError(message)
            log.warning(message)
    segment_counts = Observation()
    observed = clients.observe(
        segment_counts,
        *(count_if(col("segment") == label).alias(label) for label in SEGMENTS),
    )
    write_csv(
        observed,
        f"{resolve_output_folder(sales.sparkSession, output_dir)}/client_rfm_result.csv",
    )
    log.info("clients per segment: %s", segment_counts.get)
    return clients


def rfm_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: str = ANALYSIS_DATE,
    strict: bool = False,
) -> DataFrame:
    """Score every client by recency, frequency and monetary value, and label it VIP, Loyal, Potential or Risk.

    ``data_dir`` may also be the analysis bundle. Writes ``client_rfm_result``. Heavily tied values produce
    duplicate quintile edges and leave some scores unused; this logs a warning, or raises ``ValueError`` if ``strict``.
    """
    return publish_grades(read_sales(spark, data_dir), output_dir, as_of, strict)


def rfm_segments_approx(
    spark: SparkSession, data_dir: str, as_of: str = ANALYSIS_DATE, accuracy: int = 2000
) -> DataFrame:
    """Grade a very large client base with approximate quintiles (rank error at most 1/``accuracy``) to save a pass."""
    clients = checkpoint(read_metrics(spark, data_dir, as_of))
    percentiles = [k / BINS for k in range(1, BINS)]
    edges = clients.agg(
        *(
            percentile_approx(metric, percentiles, accuracy).alias(metric)
            for metric in METRICS
        )
    ).first()
    log.info("estimated quintile edges: %s", edges.asDict())
    return with_scores(
        clients, {metric: _edges_to_literals(edges[metric]) for metric in METRICS}
    )


def segment_distribution(
    spark: SparkSession, data_dir: str, as_of: str = ANALYSIS_DATE
) -> DataFrame:
    """Return each segment's client count and revenue, with its fixed position in the segment chart."""
    segment_structs = (
        struct(
            (-count_if(col("segment") == label)).alias("rarity"),
            lit(chart_order).alias("chart_order"),
            lit(label).alias("segment"),
            money_sum(when(col("segment") == label, col("monetary")), 38).alias(
                "revenue"
            ),
        )
        for chart_order, label in enumerate(SEGMENTS, start=1)
    )
    summary = read_graded_clients(spark, data_dir, as_of).agg(
        array(*segment_structs).alias("bars"), count("segment").alias("clients")
    )
    return summary.selectExpr(
        "clients", "posexplode(sort_array(bars)) AS (place, bar)"
    ).selectExpr(
        "bar.segment",
        "bar.chart_order",
        "-bar.rarity AS client_count",
        "try_divide(-bar.rarity, clients) AS client_share",
        "bar.revenue",
        "place + 1 AS count_rank",
    )


def rfm_quantile_edges(
    spark: SparkSession, data_dir: str, as_of: str = ANALYSIS_DATE
) -> DataFrame:
    """Return the exact bin edges for each score, and flag zero-width bins."""
    clients, edges = grade(materialize(read_metrics(spark, data_dir, as_of)))
    count_exprs = (
        expr(f"count_if({score} = {k}) AS {score}_{k}")
        for score in SCORES
        for k in range(1, BINS + 1)
    )
    bin_structs = []
    for metric, score_name in zip(METRICS, SCORES):
        quantiles = edges[metric]["quantiles"] if metric in edges else [0] * (BINS + 1)
        for k, (lower, upper) in enumerate(pairwise(quantiles), start=1):
            score = BINS + 1 - k if metric == "recency" else k
            bin_structs.append(
                f"struct('{metric}' AS metric, {k} AS bin, {lower}D AS lower_edge, {upper}D AS upper_edge,"
                f" {score} AS score, {score_name}_{score} AS client_count, {lower == upper} AS collapsed)"
            )
    return (
        clients.agg(*count_exprs)
        .selectExpr(f"inline(array({', '.join(bin_structs)}))")
        .filter(col("metric").isin(*edges))
    )


def rfm_within_hospital_class(
    spark: SparkSession, data_dir: str, as_of: str = ANALYSIS_DATE
) -> DataFrame:
    """Grade each client within its hospital class, so that clinics are not compared with large hospitals."""
    overall = read_graded_clients(spark, data_dir, as_of).selectExpr(
        "ykiho", *METRICS, "segment AS overall_segment"
    )
    with_class = overall.join(
        read_hospitals(spark, data_dir).select("ykiho", "class_name"), "ykiho", "left"
    )
    graded = grade_within_groups(materialize(with_class), ["class_name"])
    return graded.select(
        "ykiho", "class_name", *SCORES, "rfm_score", "segment", "overall_segment"
    )
