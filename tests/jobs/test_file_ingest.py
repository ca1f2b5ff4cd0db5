"""Tests for file ingestion jobs. The malformed files are synthetic."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gradewell.operators.columns import union_batches
from gradewell.plans import devices, file_ingest
from gradewell.sources import bundle
from gradewell.sources.tables import SCHEMAS
from tests.support.checks import assert_rows, get_executed_plan
from tests.support.odd_tables import write_input_tables

SALES_HEADER = ",".join(SCHEMAS["sales_transactions"])


def write_single_response(folder, operation, key, item):
    response = (
        1,
        operation,
        key,
        1,
        1,
        datetime(2025, 6, 1),
        200,
        f"<r><item>{item}</item></r>",
        None,
    )
    return write_input_tables(folder / "tables", api_responses=[response])


def test_sales_csv_load_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        SALES_HEADER.replace("amount,purchase_price", "purchase_price,amount") + "\n"
    )
    with pytest.raises(ValueError, match="the header of"):
        file_ingest.sales_csv_load(spark, str(tmp_path / "sales.csv"))


def test_nothing_is_written_without_detail_files(spark, tmp_path, caplog):
    assert file_ingest.detail_files_bundle(
        spark, str(tmp_path), str(tmp_path)
    ).isEmpty()
    assert "nothing was saved" in caplog.text and not list(tmp_path.iterdir())


def test_record_batches_are_appended_by_column_name(spark, tmp_path):
    spark.sql("SELECT 'H1' AS ykiho, '03' AS eqpCnt").write.parquet(
        str(tmp_path / "in/a")
    )
    spark.sql("SELECT '202506' AS chkYm, 'H2' AS ykiho").write.parquet(
        str(tmp_path / "in/b")
    )
    assert_rows(
        file_ingest.record_batches_append(spark, str(tmp_path / "in")),
        [("H1", "03", None), ("H2", None, "202506")],
    )


def test_batches_are_read_with_one_scan_per_schema(spark, tmp_path):
    for week in range(60):
        (tmp_path / f"week {week}").mkdir()
        pq.write_table(
            pa.table({"n": [week], ("rmk", "RMK", "x")[week % 3]: ["v"]}),
            tmp_path / f"week {week}/0.parquet",
        )
    records = union_batches(bundle.load_by_schema(spark, str(tmp_path)))
    assert get_executed_plan(records).count("FileScan") == 3
    assert_rows(records.filter("rmk = 'v'").select("n"), zip(range(0, 60, 3)))


def test_csv_barcodes_preserve_leading_zeros(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("barcode\n0088\n88\n0088\n")
    folder = write_single_response(
        tmp_path, "udi", "0088", "<mnfcoNm>다솔</mnfcoNm><mdlNm/>"
    )
    result = devices.device_barcode_enrich(
        spark, folder, barcodes_csv=str(tmp_path / "codes.csv")
    )
    assert_rows(
        result,
        [
            ("0088", "found", "다솔", None, "", None),
            ("88", "not_requested", None, None, None, None),
        ],
    )
