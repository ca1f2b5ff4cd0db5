"""Client grades over time: monthly backfills and incremental batch refreshes."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lit,
)

from gradewell.functions.dates import moment, month_of
from gradewell.plans.rfm import (
    ANALYSIS_DATE,
    METRICS,
    client_totals,
    client_totals_merge_exprs,
    grade,
    grade_within_groups,
    read_sales,
    compute_rfm_metrics,
)
from gradewell.sources.files import save_partitions
from gradewell.sources.saved_table import SavedTable
from gradewell.sources.tables import read_table
from gradewell.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

FIRST_SNAPSHOT = "2024-08-01"
LAST_SNAPSHOT = "2025-07-01"
BOOKING_CUTOFFS = ("2025-01-01", "2025-04-01")
GRADE_COLUMNS = ("ykiho", *METRICS, "rfm_score", "segment")


def snapshot_dates(first: str, last: str) -> list[date]:
    """Return the first day of every month from ``first`` to ``last``, inclusive."""
    bounds = [date.fromisoformat(bound) for bound in (first, last)]
    if any(bound.day != 1 for bound in bounds) or bounds[0] > bounds[1]:
        raise ValueError(
            f"snapshots run from the first of one month to the first of a later one, not {first} to {last}"
        )
    start, stop = (bound.year * 12 + bound.month - 1 for bound in bounds)
    return [date(month // 12, month % 12 + 1, 1) for month in range(start, stop + 1)]


def compute_monthly_grades(sales: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute each client's grade at the start of each month, using only earlier sales.

    The sales are read once and pre-aggregated by client and month; only those subtotals are exploded
    across the snapshots they contribute to.
    """
    prior_sales = sales.filter(col("sales_date") < moment(str(dates[-1])))
    effective_from = greatest(
        add_months(month_of("sales_date"), 1), lit(str(dates[0])).cast("date")
    )
    subtotals = client_totals(prior_sales, effective_from.alias("counts_from"))
    month_offsets = f"sequence(0, int(months_between(DATE '{dates[-1]}', counts_from)))"
    snapshots = expr(
        f"explode(transform({month_offsets}, months -> add_months(counts_from, months)))"
    )
    totals = (
        subtotals.withColumn("snapshot_date", snapshots)
        .groupBy("snapshot_date", "ykiho")
        .agg(*client_totals_merge_exprs())
    )
    metrics = materialize(
        compute_rfm_metrics(totals, col("snapshot_date").cast("timestamp_ntz"))
    )
    return grade_within_groups(metrics, ["snapshot_date"]).select(
        "snapshot_date", *GRADE_COLUMNS
    )


def rfm_monthly_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: str = FIRST_SNAPSHOT,
    last: str = LAST_SNAPSHOT,
) -> DataFrame:
    """Backfill monthly client grades into ``rfm_snapshots``, leaving partitions outside the range unchanged."""
    dates = snapshot_dates(first, last)
    grades = compute_monthly_grades(read_sales(spark, data_dir), dates)
    save_partitions(
        grades,
        f"{resolve_output_folder(spark, output_dir)}/rfm_snapshots",
        "snapshot_date",
        dates,
    )
    return grades


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    first: str = FIRST_SNAPSHOT,
    last: str = LAST_SNAPSHOT,
) -> DataFrame:
    """Count month-over-month segment transitions; new clients have a null ``from_segment``."""
    grades = compute_monthly_grades(
        read_sales(spark, data_dir), snapshot_dates(first, last)
    )
    # A client has exactly one row in every snapshot from its first onwards, so lag gives the previous month.
    previous_segment = lag("segment").over(
        Window.partitionBy("ykiho").orderBy("snapshot_date")
    )
    transitions = grades.select(
        "snapshot_date",
        previous_segment.alias("from_segment"),
        col("segment").alias("to_segment"),
    )
    counts = (
        transitions.filter(col("snapshot_date") > first)
        .groupBy(*transitions.columns)
        .agg(expr("count(1) AS client_count"))
    )
    from_segment_total = F.sum("client_count").over(
        Window.partitionBy("snapshot_date", "from_segment")
    )
    return counts.withColumn("from_share", col("client_count") / from_segment_total)


def _regrade(totals: SavedTable, grades: SavedTable, as_of: str) -> None:
    """Recompute stale grades from the totals. ``previous_segment`` is the segment before the current period."""
    target_progress = totals.progress | {"as_of": as_of}
    if not totals.exists or grades.progress == target_progress:
        return
    current = grade(
        materialize(compute_rfm_metrics(totals.read(), as_of))
    ).clients.select(*GRADE_COLUMNS)
    existing = grades.read() if grades.exists else current.limit(0)
    previous_col = (
        "previous_segment"
        if grades.progress.get("period") == target_progress["period"]
        else "segment"
    )
    current = current.join(
        existing.selectExpr("ykiho", f"{previous_col} AS previous_segment"),
        "ykiho",
        "left",
    )
    grades.replace(current, **target_progress)


def apply_sales_batch(
    batch: DataFrame, name: str, output_dir: str, as_of: str = ANALYSIS_DATE, **metadata
) -> DataFrame:
    """Merge a named batch of sales into ``client_totals``, then regrade all clients into ``client_grades``.

    Idempotent: each table records its applied batches along with ``metadata``, so a redelivered batch or
    a run interrupted between the two writes never double-counts. Returns the current grades.
    """
    totals = SavedTable(batch.sparkSession, f"{output_dir}/client_totals", ["ykiho"])
    grades = SavedTable(batch.sparkSession, f"{output_dir}/client_grades")
    _regrade(totals, grades, as_of)
    applied_batches = totals.progress.get("batches", [])
    if name in applied_batches:
        log.info("the sales batch %s was applied before", name)
    else:
        updates = (
            totals.with_saved_rows(materialize(client_totals(batch)))
            .groupBy("ykiho")
            .agg(*client_totals_merge_exprs())
        )
        totals.upsert(
            updates, batches=[*applied_batches, name], **{"period": name} | metadata
        )
        _regrade(totals, grades, as_of)
    return grades.read()


def rfm_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[str] = BOOKING_CUTOFFS,
    as_of: str = ANALYSIS_DATE,
) -> DataFrame:
    """Incrementally refresh client grades for the booking periods split at ``cuts``, never applying a sale twice.

    Later runs resume from the saved ``booked_at`` watermark. For sales before the watermark, only
    ``booked_at`` is read, and a ``ValueError`` is raised if their row count has changed.
    """
    sales = read_table(spark, data_dir, "sales_transactions")
    folder = resolve_output_folder(spark, output_dir)
    totals, cuts = SavedTable(spark, f"{folder}/client_totals"), sorted(
        map(datetime.fromisoformat, cuts)
    )
    progress = {
        "cuts": list(map(str, cuts)),
        "booked_before": str(datetime.min),
        "booked_rows": 0,
    } | totals.progress
    if progress["cuts"] != list(map(str, cuts)):
        raise ValueError(f"{folder} holds other periods, cut at {progress['cuts']}")

    booked_at, watermark = col("booked_at"), datetime.fromisoformat(
        progress["booked_before"]
    )
    count_exprs = (count_if(booked_at < moment(str(end))) for end in (watermark, *cuts))
    max_booked_at, processed_count, *cumulative_counts = sales.agg(
        F.max(booked_at), *count_exprs, count(booked_at)
    ).first()
    if processed_count != progress["booked_rows"]:
        raise ValueError(
            f"{folder} reflects {progress['booked_rows']} sales booked before {watermark}, but now there are {processed_count}; "
            "start again in a new folder"
        )

    upper_bound = (
        max_booked_at + timedelta(microseconds=1) if max_booked_at else watermark
    )
    for period, (end, row_count) in enumerate(
        zip([*cuts, datetime.max], cumulative_counts), start=1
    ):
        if end > watermark:
            start, watermark = watermark, min(end, upper_bound)
            batch = sales.filter(
                (booked_at >= moment(str(start))) & (booked_at < moment(str(watermark)))
            )
            metadata = dict(
                period=period,
                cuts=progress["cuts"],
                booked_before=str(watermark),
                booked_rows=row_count,
            )
            grades = apply_sales_batch(
                batch, f"period {period} before {watermark}", folder, as_of, **metadata
            )
    return grades


def rfm_add_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    name: str,
    as_of: str = ANALYSIS_DATE,
) -> DataFrame:
    """Add the sales in ``data_dir`` to the saved totals as one named batch, and regrade all clients."""
    return apply_sales_batch(
        read_sales(spark, data_dir),
        name,
        resolve_output_folder(spark, output_dir),
        as_of,
    )
