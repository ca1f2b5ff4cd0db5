"""Build the hospital registry from stored API responses and keep the saved table up to date."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, substring_index, when

from gradewell.operators.joins import join_lookup
from gradewell.operators.picks import first_per_key
from gradewell.sources.csv_files import read_csv, write_csv
from gradewell.sources.responses import (
    REGISTRY,
    classify_responses,
    find_first_missing_page,
    explode_items,
    get_latest_responses,
    read_responses,
    with_items,
)
from gradewell.sources.saved_table import SavedTable
from gradewell.sources.tables import read_table, require_columns
from gradewell.workspace import (
    checkpoint,
    run_concurrently,
    materialize,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

# Maps registry column names to their tags in the API response.
REGISTRY_TAGS = {
    "ykiho": "ykiho",
    "hospital_name": "yadmNm",
    "district": "sgguCdNm",
    "address": "addr",
    "class_name": "clCdNm",
}
HOSPITAL_FIELDS = ("hospital_name", "district", "address", "class_name")
LISTING_ORDER = ("request_key", "page_no", "item_no")
MERGE_ACTIONS = ("inserted", "updated", "unchanged", "retained")
REGISTRY_FILE = "hospital_basic_info.csv"
TERTIARY_CLASS = "01"
PAGE_LIMIT = 10


class RegistryCollection(NamedTuple):
    hospitals: DataFrame
    stops: DataFrame


def collect_registry(
    responses: DataFrame,
    classes: Sequence[str] | None = None,
    max_pages: int | None = None,
) -> RegistryCollection:
    """Return the hospitals before each listing's first pagination gap, and each listing's ``stop_page``."""
    pages = responses.filter(col("operation") == REGISTRY)
    if classes is not None:
        pages = pages.filter(substring_index("request_key", "/", 1).isin(*classes))
    if max_pages is not None:
        pages = pages.withColumn("body", when(col("page_no") <= max_pages, col("body")))
    parsed = with_items(
        get_latest_responses(pages), REGISTRY_TAGS.values(), first_wins=True
    )
    parsed = checkpoint(parsed.select("request_key", "page_no", "items"))
    stop_pages = materialize(
        find_first_missing_page(
            parsed.withColumn("is_good", expr("(size(items) > 0) IS TRUE"))
        )
    )
    valid_pages = join_lookup(parsed, stop_pages, ["request_key"], "inner").filter(
        "page_no >= 1 AND page_no < stop_page"
    )
    field_exprs = (f"item['{tag}'] AS {name}" for name, tag in REGISTRY_TAGS.items())
    return RegistryCollection(
        explode_items(valid_pages).selectExpr(*LISTING_ORDER, *field_exprs),
        stop_pages.frame,
    )


def registry_collect(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classes: Sequence[str] | None = None,
    max_pages: int | None = None,
) -> DataFrame:
    """Parse the stored registry pages into the hospital list.

    Each listing is truncated before its first missing, failed or empty page, since later pages may have
    shifted. Writes the hospitals to ``hospital_basic_info`` and each listing's stop page to ``listing_stops``.
    """
    folder = resolve_output_folder(spark, output_dir)
    hospitals, stop_pages = collect_registry(
        read_responses(spark, data_dir), classes, max_pages
    )
    row_count, listing_count = run_concurrently(
        spark,
        lambda: write_csv(hospitals, f"{folder}/{REGISTRY_FILE}"),
        lambda: write_csv(stop_pages, f"{folder}/listing_stops.csv"),
    )
    log.info(
        "collected %d hospitals from %d listings; listing_stops.csv says where each stopped",
        row_count,
        listing_count,
    )
    return hospitals


def tertiary_hospital_list(
    spark: SparkSession, data_dir: str, classes: Sequence[str] = (TERTIARY_CLASS,)
) -> DataFrame:
    """Return the first listed record for each hospital in ``classes``; other classes are never parsed."""
    records = collect_registry(
        read_responses(spark, data_dir), classes
    ).hospitals.filter("ykiho <> ''")
    first_record = F.min(struct(*LISTING_ORDER, *HOSPITAL_FIELDS)).alias("first")
    hospitals = records.groupBy("ykiho").agg(
        first_record, expr("count(1) AS times_listed")
    )
    return hospitals.select(
        "ykiho", *(f"first.{name}" for name in HOSPITAL_FIELDS), "times_listed"
    )


def registry_paging_audit(
    spark: SparkSession, data_dir: str, max_pages: int = PAGE_LIMIT
) -> DataFrame:
    """Report where and why each listing's pagination stops under ``max_pages``, and count dropped pages and items."""
    responses = get_latest_responses(
        read_responses(spark, data_dir).filter(col("operation") == REGISTRY)
    )
    pages = classify_responses(responses).selectExpr(
        "request_key",
        "page_no",
        "outcome",
        "item_count",
        "outcome = 'ok' AND page_no >= 1 AS is_good",
    )
    pages = checkpoint(pages)
    cutoffs = find_first_missing_page(pages).selectExpr(
        "request_key", f"int(least(stop_page - 1, {max_pages})) AS pages_kept"
    )
    next_outcome = (
        "coalesce(max(outcome) FILTER (WHERE page_no = pages_kept + 1), 'missing')"
    )
    listings = join_lookup(pages, cutoffs, ["request_key"], "inner").groupBy(
        "request_key", "pages_kept"
    )
    return listings.agg(
        expr("sum(if(is_good AND page_no <= pages_kept, item_count, 0)) AS items_kept"),
        expr(
            f"if(pages_kept = {max_pages}, 'page_limit', {next_outcome}) AS stop_reason"
        ),
        expr("count_if(is_good AND page_no > pages_kept) AS pages_lost"),
        expr("sum(if(is_good AND page_no > pages_kept, item_count, 0)) AS items_lost"),
    )


def deduplicate_hospitals(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per hospital, dropping rows with a null or empty ``ykiho``."""
    return first_per_key(df.filter("ykiho <> ''"), ["ykiho"], order_by).select(
        "ykiho", *HOSPITAL_FIELDS
    )


def read_listed_hospitals(spark: SparkSession, registry_csv: str) -> DataFrame:
    """Read the CSV written by ``registry_collect``, keeping the first listed record for each hospital."""
    raw_df = read_csv(spark, registry_csv)
    require_columns(raw_df, [*LISTING_ORDER, *REGISTRY_TAGS], registry_csv)
    typed_df = raw_df.withColumns(
        {name: col(name).cast("int") for name in ("page_no", "item_no")}
    )
    return deduplicate_hospitals(typed_df, LISTING_ORDER)


def _read_saved_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_hospitals(
        read_table(spark, data_dir, "hospital_registry"), ["row_no"]
    )


def _read_collected_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_hospitals(
        collect_registry(read_responses(spark, data_dir)).hospitals, LISTING_ORDER
    )


def _join_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    fields = struct(*HOSPITAL_FIELDS)
    return old.select("ykiho", fields.alias("old")).join(
        new.select("ykiho", fields.alias("new")), "ykiho", "full"
    )


def registry_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hospitals that are new, missing or changed between the saved registry and the latest collection."""
    joined = _join_snapshots(
        _read_saved_hospitals(spark, data_dir),
        _read_collected_hospitals(spark, data_dir),
    )
    changed_fields_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in HOSPITAL_FIELDS
    )
    return joined.filter("NOT (old <=> new)").selectExpr(
        "ykiho",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'missing' ELSE 'changed' END AS change_kind",
        f"if(old IS NULL OR new IS NULL, NULL, concat_ws(', ', {changed_fields_sql})) AS changed_fields",
        "old.hospital_name AS old_name",
        "new.hospital_name AS new_name",
    )


def merge_registry(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``target``, retaining hospitals missing from the source since a page may have failed."""
    action_sql = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'retained'
                     WHEN old = new THEN 'unchanged' ELSE 'updated' END AS merge_action"""
    merged = _join_snapshots(target, source).selectExpr(
        "ykiho", "coalesce(new, old) AS fields", action_sql
    )
    return merged.select("ykiho", "fields.*", "merge_action")


def read_refreshed_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved registry merged with the latest collection."""
    return merge_registry(
        _read_saved_hospitals(spark, data_dir),
        _read_collected_hospitals(spark, data_dir),
    )


def registry_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest collection into the ``hospital_registry`` table, keeping one current row per hospital.

    The first run initialises the table from the saved registry. ``merge_action`` records this run's action per row.
    """
    table = SavedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/hospital_registry"
    )
    if not table.exists:
        table.replace(
            _read_saved_hospitals(spark, data_dir).withColumn(
                "merge_action", lit("retained")
            )
        )
    count_exprs = {
        action: expr(f"count_if(merge_action = '{action}')") for action in MERGE_ACTIONS
    }
    merged = materialize(
        merge_registry(table.read(), _read_collected_hospitals(spark, data_dir)),
        **count_exprs,
    )
    if duplicates := merged.frame.groupBy("ykiho").count().filter("count > 1").take(1):
        raise ValueError(
            f"the merged registry holds {duplicates[0]['ykiho']!r} more than once; nothing was published"
        )
    table.replace(merged.frame)
    log.info("merged the registry: %s", merged.metrics)
    return table.read()
