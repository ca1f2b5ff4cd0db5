"""Tests for failure recovery, idempotent reruns and incremental input."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from gradewell.plans import accounts, rfm_history
from gradewell.plans.accounts_sql import CLIENT_MASTER
from gradewell.plans.rfm_history_sql import (
    RFM_INCREMENTAL_REFRESH,
    RFM_MONTHLY_SNAPSHOTS,
)
from gradewell.sources.saved_table import SavedTable
from gradewell.sources.tables import read_table
from gradewell.streaming import sales
from gradewell.streaming.sales_sql import DAILY_SALES, RFM_METRICS
from tests.support.odd_tables import write_table


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that makes a table's second write fail once, just before or just after the commit."""

    def inject_failure(after: bool):
        original_commit = SavedTable._commit
        failed_tables = []

        def flaky_commit(table, *args, **kwargs):
            should_fail = table.exists and not failed_tables
            if should_fail:
                failed_tables.append(table)
            if after or not should_fail:
                original_commit(table, *args, **kwargs)
            if should_fail:
                raise RuntimeError("made-up stop")

        monkeypatch.setattr(SavedTable, "_commit", flaky_commit)

    return inject_failure


@pytest.mark.parametrize(
    "job, expected, after",
    [
        (sales.stream_rfm_metrics, RFM_METRICS, True),
        (sales.stream_daily_sales, DAILY_SALES, True),
        (sales.stream_daily_sales, DAILY_SALES, False),
    ],
    ids=["totals after", "days after", "days before"],
)
def test_failed_sales_stream_resumes_and_ingests_new_files(
    spark, tables, tmp_path, stop_once, job, expected, after
):
    def write_sales_file(part):
        write_table(
            tmp_path / f"sales_transactions.parquet/{part}.parquet",
            "sales_transactions",
            tables["sales_transactions"][part::3],
        )

    write_table(
        tmp_path / "hospital_registry.parquet",
        "hospital_registry",
        tables["hospital_registry"],
    )
    write_sales_file(0)
    write_sales_file(1)
    stop_once(after)
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        job(spark, str(tmp_path), str(tmp_path / "out"))
    write_sales_file(2)
    tables.assert_matches(job(spark, str(tmp_path), str(tmp_path / "out")), expected)


def test_incremental_refresh_is_idempotent_after_failure(
    spark, tables, tmp_path, stop_once
):
    stop_once(after=True)
    with pytest.raises(RuntimeError, match="made-up stop"):
        rfm_history.rfm_incremental_refresh(spark, tables.folder, str(tmp_path))
    for _ in range(2):
        tables.assert_matches(
            rfm_history.rfm_incremental_refresh(spark, tables.folder, str(tmp_path)),
            RFM_INCREMENTAL_REFRESH,
        )
    with pytest.raises(ValueError, match="other periods"):
        rfm_history.rfm_incremental_refresh(
            spark, tables.folder, str(tmp_path), cuts=["2024-01-01"]
        )


@pytest.mark.parametrize(
    "job, expected, refusal",
    [
        (
            rfm_history.rfm_incremental_refresh,
            RFM_INCREMENTAL_REFRESH,
            "start again in a new folder",
        ),
        (sales.stream_rfm_metrics, RFM_METRICS, "changed or removed"),
    ],
    ids=["refresh", "stream"],
)
def test_rerun_ingests_new_sales_and_rejects_deletions(
    spark, sample, tmp_path, job, expected, refusal
):
    def run_job(rows):
        write_table(tmp_path / "sales_transactions.parquet", "sales_transactions", rows)
        return job(spark, str(tmp_path), str(tmp_path / "out"))

    sales_rows = sample["sales_transactions"]
    run_job([row for row in sales_rows if row.booked_at < datetime(2025, 5, 15)])
    sample.assert_matches(run_job(sales_rows), expected)
    with pytest.raises(ValueError, match=refusal):
        run_job(sales_rows[1:])


def test_account_upsert_handles_replays_overlaps_gaps_and_out_of_order_batches(
    spark, tables, tmp_path
):
    records = read_table(spark, tables.folder, "client_accounts")
    master = SavedTable(spark, str(tmp_path), ["client_id"])
    for predicate in ("% 2 = 0", "> 400", "< 200", "< 200", "BETWEEN 100 AND 500"):
        accounts.apply_account_batch(records.filter(f"record_id {predicate}"), master)
    tables.assert_matches(master.read(), CLIENT_MASTER)


def test_recomputing_one_snapshot_preserves_other_partitions(spark, tables, tmp_path):
    def list_other_files():
        return {
            path
            for path in tmp_path.glob("rfm_snapshots/snapshot_date=*/*")
            if "2025-01-01" not in path.parent.name
        }

    columns = rfm_history.rfm_monthly_snapshots(
        spark, tables.folder, str(tmp_path)
    ).columns
    files_before = list_other_files()
    rerun_df = rfm_history.rfm_monthly_snapshots(
        spark, tables.folder, str(tmp_path), "2025-01-01", "2025-01-01"
    )
    assert {row.snapshot_date for row in rerun_df.collect()} <= {
        date(2025, 1, 1)
    } and list_other_files() == files_before
    saved_df = spark.read.schema(rerun_df.schema).parquet(
        str(tmp_path / "rfm_snapshots")
    )
    tables.assert_matches(saved_df.select(*columns), RFM_MONTHLY_SNAPSHOTS)
