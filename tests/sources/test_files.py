from datetime import datetime
from decimal import Decimal

import pytest

from gradewell import workspace
from gradewell.sources import bundle, files, saved_table
from gradewell.sources.csv_files import read_csv, write_csv
from gradewell.sources.saved_table import SavedTable
from gradewell.sources.tables import conform_to_schema, declared_schema, read_table
from tests.support.checks import assert_rows, read_saved_csv
from tests.support.odd_tables import EDGE_CASE_TEXTS


def make_failing_df(spark):
    return spark.range(4).selectExpr(
        "if(id = 3, raise_error('made-up failure'), id) AS id"
    )


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "007",
        "\r",
        "a\r",
        "\n",
        "\\",
        '\\"',
        '""',
        "\t",
        "😀",
        None,
    ]
    rows = (
        [(text, "x") for text in texts]
        + [("x", text) for text in texts]
        + [(None, None)]
    )
    assert write_csv(
        spark.createDataFrame(rows, "`품목 이름` string, other string").coalesce(2),
        str(tmp_path / "t.csv"),
    ) == len(rows)
    reloaded_df = read_csv(spark, str(tmp_path / "t.csv"))
    assert reloaded_df.columns == ["품목 이름", "other"]
    assert_rows(
        reloaded_df, [(first or None, second or None) for first, second in rows]
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_read_csv_handles_mixed_bom_and_line_endings(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_bytes(b"\xef\xbb\xbfcode,n\r\n007,NA\r\n")
    (tmp_path / "b.csv").write_bytes(b'code,n\n"0,8",2\n')
    assert_rows(
        read_csv(spark, str(tmp_path), multiline=multiline).select("code", "n"),
        [("007", "NA"), ("0,8", "2")],
    )


def test_output_is_replaced_only_after_successful_write(spark, tmp_path):
    path = tmp_path / "t.csv"
    write_csv(spark.range(1), str(path))
    with pytest.raises(Exception, match="made-up failure"):
        write_csv(make_failing_df(spark), str(path))
    assert read_saved_csv(path) == (["id"], [("0",)])
    write_csv(spark.range(0), str(path))
    assert read_saved_csv(path) == (["id"], [])
    assert [
        read_saved_csv(backup) for backup in (tmp_path / "_previous").iterdir()
    ] == [(["id"], [("0",)])]


def test_save_table_rolls_back_when_move_from_staging_fails(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "table")
    original_move = files.move
    files.save_table(spark.range(2), path)

    def fail_on_staging_move(spark, source, target):
        if "/_staging/" in source:
            raise OSError("made-up failure")
        original_move(spark, source, target)

    monkeypatch.setattr(files, "move", fail_on_staging_move)
    with pytest.raises(OSError, match="made-up failure"):
        files.save_table(spark.range(5), path)
    assert_rows(spark.read.parquet(path), [(0,), (1,)])


def test_bundle_save_load_and_replace(spark, tmp_path):
    folder = str(tmp_path / "bundle")
    with pytest.raises(FileNotFoundError, match="no bundle"):
        bundle.load_bundle(spark, folder)
    bundle.save_bundle(spark, {"stale": spark.range(1)}, folder)
    assert bundle.save_bundle(
        spark, {"a": spark.range(2), "빈 표": spark.range(0)}, folder
    ) == {"a": 2, "빈 표": 0}
    bundle.replace_table(spark.range(5), folder, "a")
    assert {
        name: df.count() for name, df in bundle.load_bundle(spark, folder).items()
    } == {"a": 5, "빈 표": 0}
    with pytest.raises(ValueError, match="no table 'stale'"):
        bundle.load_table(spark, folder, "stale")


def test_upserts_replace_by_key_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(saved_table, "WRITES_BEFORE_MERGE", 2)
    table = SavedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for version, keys in enumerate([["a", "b", None], ["a"], [None, "c"], [], ["a"]]):
        table.upsert(
            spark.createDataFrame(
                [(key, version) for key in keys], "key string, version int"
            ),
            last=version,
        )
        expected |= dict.fromkeys(keys, version)
        assert_rows(SavedTable(spark, str(tmp_path)).read(), expected.items())
    with pytest.raises(ValueError, match="holds struct"):
        table.upsert(spark.sql("SELECT 'a' AS key, 'text' AS version"))


def test_compaction_preserves_appended_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(saved_table, "WRITES_BEFORE_MERGE", 2)
    for size in range(6):
        SavedTable(spark, str(tmp_path)).append(spark.range(size))
    assert_rows(
        SavedTable(spark, str(tmp_path)).read(),
        [(n,) for size in range(6) for n in range(size)],
    )


def test_failed_write_leaves_rows_and_progress_unchanged(spark, tmp_path):
    SavedTable(spark, str(tmp_path)).append(spark.range(2), batch=1)
    with pytest.raises(Exception, match="made-up failure"):
        SavedTable(spark, str(tmp_path)).append(make_failing_df(spark), batch=2)
    table = SavedTable(spark, str(tmp_path))
    assert (table.read().count(), table.progress) == (2, {"batch": 1})


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = SavedTable(spark, str(tmp_path))
    second_writer = SavedTable(spark, str(tmp_path))
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))


def test_inputs_are_cast_to_declared_schema(spark):
    raw_df = spark.sql(
        "SELECT '03' AS quantity, '-' AS order_id, double('NaN') AS amount,"
        " 1.5D AS purchase_price, DATE '2025-01-02' AS sales_date"
    )
    assert_rows(
        conform_to_schema(
            raw_df, declared_schema("sales_transactions", *raw_df.columns), "sales"
        ),
        [(3, None, None, Decimal("1.5"), datetime(2025, 1, 2))],
    )


def test_invalid_inputs_raise_descriptive_errors(spark, tmp_path):
    schema = declared_schema("hospital_facilities", "ykiho")
    with pytest.raises(FileNotFoundError, match="hospital_registry is missing"):
        read_table(spark, str(tmp_path), "hospital_registry")
    with pytest.raises(ValueError, match=r"beds lacks the columns \['ykiho'\]"):
        conform_to_schema(spark.range(1), schema, "beds")
    with pytest.raises(ValueError, match="beds.ykiho is bigint, not string"):
        conform_to_schema(spark.range(1).toDF("ykiho"), schema, "beds")


def test_scratch_data_is_written_to_configured_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "gradewell.test.folder")
    session = spark.newSession()
    session.conf.set("gradewell.test.folder", str(tmp_path))
    assert workspace.write_scratch(session.range(3)).rows == 3
    assert len(files.list_names(spark, f"{tmp_path}/runs")) == 1


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "gradewell.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        workspace.get_shared_folder(spark)


def test_csv_files_without_multiline_fields_are_split_across_tasks(spark, tmp_path):
    single_line_rows = [(str(number), 'a, "b"') for number in range(3000)]
    (tmp_path / "plain rows.csv").write_text(
        "n,text\n" + "".join(f'{number},"a, ""b"""\n' for number, _ in single_line_rows)
    )
    (tmp_path / "broken rows.csv").write_text(
        "n,text\n" + '5" pipe,"one\ntwo"\n' * 1000
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    rows = (
        read_csv(session, str(tmp_path))
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert_rows(
        [row[:2] for row in rows], single_line_rows + [('5" pipe', "one\ntwo")] * 1000
    )
    assert len({row.task for row in rows if row.n.isdigit()}) > 5


def test_small_upserts_are_compacted_without_full_table_rewrite(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(saved_table, "WRITES_BEFORE_MERGE", 2)
    table = SavedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(100).selectExpr("id", "0 AS version"))
    monkeypatch.setattr(
        table, "replace", lambda df: pytest.fail("the table was rewritten")
    )
    for version in range(1, 5):
        table.upsert(
            spark.range(version, version + 2).selectExpr("id", f"{version} AS version")
        )
    assert_rows(table.read().filter("id < 7"), enumerate([0, 1, 2, 3, 4, 4, 0]))
