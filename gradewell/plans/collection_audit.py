"""Audit public API responses and identify the requests to retry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, when

from gradewell.functions.xml_items import parse_xml_page
from gradewell.sources.files import save_table
from gradewell.sources.responses import (
    DETAIL_KINDS,
    RECORD_LIMITS,
    REGISTRY,
    REQUEST_KEY_COLUMNS,
    accepted_body,
    classify_responses,
    explode_items,
    get_latest_first_pages,
    get_latest_responses,
    read_responses,
    with_items,
)
from gradewell.sources.tables import read_table
from gradewell.workspace import checkpoint, resolve_output_folder, ensure_min_partitions

MAX_ATTEMPTS = 3


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every stored response as usable, empty or failed, so failures are not mistaken for empty results."""
    responses = read_responses(spark, data_dir)
    latest = get_latest_responses(responses).selectExpr(
        "response_id", "true AS is_latest"
    )
    classified = classify_responses(ensure_min_partitions(responses)).select(
        "response_id", "operation", "outcome", "item_count"
    )
    return classified.join(latest, "response_id", "left").fillna(False, ["is_latest"])


def detail_request_plan(registry: DataFrame) -> DataFrame:
    """Build one request per registered hospital and detail operation."""
    hospitals = registry.selectExpr("ykiho AS request_key").dropna().distinct()
    return hospitals.withColumn("operation", explode(lit(list(DETAIL_KINDS))))


def detail_retry_worklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Save the detail requests to send when collection resumes, and those that have reached ``max_attempts``."""
    planned_requests = detail_request_plan(
        read_table(spark, data_dir, "hospital_registry", "ykiho")
    )
    latest_outcomes = classify_responses(
        get_latest_first_pages(read_responses(spark, data_dir), *DETAIL_KINDS)
    )
    requests = planned_requests.join(
        latest_outcomes, ["operation", "request_key"], "left"
    ).selectExpr(
        "request_key AS ykiho",
        "operation",
        "coalesce(attempt, 0) AS attempts",
        "coalesce(outcome, 'not_requested') AS last_outcome",
        f"if(coalesce(attempt, 0) < {max_attempts}, 'request', 'give_up') AS next_action",
    )
    incomplete_requests = requests.filter("last_outcome NOT IN ('ok', 'empty')")
    return save_table(
        incomplete_requests,
        f"{resolve_output_folder(spark, output_dir)}/detail_retry_worklist",
    )


def response_record_limits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each operation's record limit and return the requests with truncated results.

    Records count as lost if they exceed the limit, or are reported in the total count but not delivered.
    Records within the limit are saved as ``kept_records``.
    """
    latest = get_latest_responses(
        read_responses(spark, data_dir).filter(col("operation").isin(*RECORD_LIMITS))
    )
    limit_sql = (
        "CASE operation "
        + " ".join(
            f"WHEN '{operation}' THEN {limit}"
            for operation, limit in RECORD_LIMITS.items()
        )
        + " END"
    )
    # A registry page's total_count covers the whole listing, not just that page.
    has_valid_total = (col("operation") != REGISTRY) & col("page.total_count").rlike(
        r"\A[0-9]{1,9}\z"
    )
    pages = latest.withColumn("page", parse_xml_page(accepted_body())).filter(
        "size(page.items) > 0"
    )
    pages = pages.select(
        *REQUEST_KEY_COLUMNS,
        expr(f"slice(page.items, 1, {limit_sql}) AS items"),
        expr("size(page.items) AS items_delivered"),
        when(has_valid_total, expr("try_cast(page.total_count AS int)")).alias(
            "items_announced"
        ),
    )
    pages = checkpoint(pages)
    save_table(
        explode_items(pages.select(*REQUEST_KEY_COLUMNS, "items")),
        f"{resolve_output_folder(spark, output_dir)}/kept_records",
    )
    return pages.selectExpr(
        *REQUEST_KEY_COLUMNS,
        "items_delivered",
        "size(items) AS items_kept",
        "items_announced",
        "greatest(items_delivered, items_announced) - size(items) AS items_lost",
    ).filter("items_lost > 0")


def response_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each operation's XML tags: record count, non-null count, and when each was first and last seen.

    This reveals schema drift: an added or removed tag is an added or removed column in the detail tables.
    """
    records = explode_items(
        with_items(
            ensure_min_partitions(
                read_responses(spark, data_dir).filter("status = 200")
            )
        )
    )
    fields = records.selectExpr(
        "operation", "fetched_at", "explode(item) AS (tag, text)"
    )
    return fields.groupBy("operation", "tag").agg(
        expr("count(1) AS records"),
        expr("count(text) AS filled_records"),
        expr("min(fetched_at) AS first_seen"),
        expr("max(fetched_at) AS last_seen"),
    )
