"""Streaming record linkage between incoming client records and hospitals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from gradewell.operators.name_join import Shortlists
from gradewell.plans.entities import read_hospitals
from gradewell.plans.linking import hospital_shortlists, match_candidates
from gradewell.sources.saved_table import SavedTable
from gradewell.streaming.runner import (
    CATCH_UP,
    Trigger,
    append_once,
    caught_up,
    read_stream,
    start,
)
from gradewell.workspace import checkpoint, run_concurrently, resolve_output_folder

AUTO_LINK_MIN_SCORE = 90


def decide_links(records: DataFrame, top_two_shortlists: Shortlists) -> DataFrame:
    """Auto-link records whose top candidate is untied and meets the score threshold; flag other matches for review."""
    candidates = match_candidates(
        records.select("record_id", "client_name", "address"), top_two_shortlists
    )
    best_matches = candidates.groupBy("record_id").agg(
        expr("min_by(match.ykiho, candidate_rank) AS ykiho"),
        expr("max(score) AS score"),
        expr("count(1) > 1 AND min(score) = max(score) AS is_tied"),
    )
    decision_sql = f"""CASE WHEN score IS NULL THEN 'unmatched'
                        WHEN score >= {AUTO_LINK_MIN_SCORE} AND NOT is_tied THEN 'linked' ELSE 'review' END AS decision"""
    return records.join(best_matches, "record_id", "left").selectExpr(
        "record_id", "client_id", "ykiho", "score", decision_sql
    )


def start_link_stream(
    records: DataFrame,
    hospitals: DataFrame,
    decisions: SavedTable,
    reviews: SavedTable,
    trigger: Trigger = CATCH_UP,
) -> StreamingQuery:
    """Start the record linkage stream, indexing the registry once and reusing the index for every micro-batch."""
    top_two_shortlists = hospital_shortlists(hospitals, size=2, details=())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_decisions = checkpoint(decide_links(batch_df, top_two_shortlists))
        run_concurrently(
            batch_df.sparkSession,
            lambda: append_once(decisions, batch_decisions, batch_id),
            lambda: append_once(
                reviews, batch_decisions.filter("decision = 'review'"), batch_id
            ),
        )

    return start(
        records, "append", f"{decisions.path}/checkpoint", process_batch, trigger
    )


def stream_client_link(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each client record's link decision to ``link_decisions``, and those needing review to ``link_reviews``."""
    folder = resolve_output_folder(spark, output_dir)
    decisions, reviews = (
        SavedTable(spark, f"{folder}/link_{name}") for name in ("decisions", "reviews")
    )
    columns = ("record_id", "client_id", "client_name", "address")
    records = read_stream(spark, data_dir, "client_accounts", decisions.path, *columns)
    return caught_up(
        start_link_stream(records, read_hospitals(spark, data_dir), decisions, reviews),
        decisions,
    )
