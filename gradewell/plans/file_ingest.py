"""Ingestion of CSV exports and record batches produced by upstream tools."""

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit

from gradewell.functions.text import column, parse_count
from gradewell.operators.columns import union_batches, rename_columns
from gradewell.plans.details import DETAIL_FILE_PREFIX
from gradewell.sources import bundle, files
from gradewell.sources.csv_files import read_validated_csv, find_csv_family, read_csv
from gradewell.sources.responses import COUNT_TAGS, DETAIL_TABLES, DETAIL_TAGS
from gradewell.sources.tables import SCHEMAS, declared_schema, require_columns
from gradewell.workspace import run_concurrently, resolve_output_folder

log = logging.getLogger(__name__)

DETAIL_BUNDLE = "hospital_detail_combined"
# Maps the service's XML tags to the standard Korean column headers.
STANDARD_HEADERS = {
    "ykiho": "암호화된 요양기호",
    "yadmNm": "병원명",
    "addr": "주소",
    "clCd": "종별코드",
    "clCdNm": "종별코드명",
    "dgsbjtCdNm": "진료과목코드명",
    "dgsbjtCd": "진료과목코드",
    "ddt": "의사수",
    "mdeptSdrCnt": "전문과목별 전문의 수",
    "grade": "간호등급",
    "gradeNm": "구분 코드명",
}


def sales_csv_load(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Load a sales CSV export into the typed table ``sales_transactions``.

    Rows that fail schema validation are quarantined in ``sales_rejected`` with their raw text and reject reason.
    Each row is written once; the export is rescanned only if there are rejected rows.
    """
    folder = resolve_output_folder(spark, output_dir)
    observation = Observation()
    validated_df = read_validated_csv(
        spark, csv_path, declared_schema("sales_transactions"), multiline=multiline
    )
    observed_df = validated_df.observe(
        observation, expr("count(1) AS rows"), expr("count(reject_reason) AS refused")
    )
    accepted_df = observed_df.filter("reject_reason IS NULL").drop(
        "reject_reason", "raw_text"
    )
    saved_df = files.save_table(accepted_df, f"{folder}/sales_transactions.parquet")
    row_count = observation.get["rows"]
    rejected_count = observation.get["refused"]
    # Use inline() because a filter would be pushed down below the casts and evaluate them again.
    quarantine_expr = "inline(if(reject_reason IS NULL, NULL, array(struct(reject_reason, raw_text))))"
    files.save_table(
        (validated_df if rejected_count else validated_df.limit(0)).selectExpr(
            quarantine_expr
        ),
        f"{folder}/sales_rejected",
    )
    log.info(
        "read %d sales rows: %d accepted, %d rejected",
        row_count,
        row_count - rejected_count,
        rejected_count,
    )
    return saved_df


def _count_column_values(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return value counts for every column of the given string-typed tables."""
    empty_df = spark.range(0).selectExpr(
        "'' AS table_name", "'' AS column_name", "string(NULL) AS cell_value"
    )
    unpivoted_dfs = (
        df.unpivot(
            [], list(map(column, df.columns)), "column_name", "cell_value"
        ).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    return (
        union_batches([empty_df, *unpivoted_dfs])
        .groupBy(*empty_df.columns)
        .agg(expr("count(1) AS row_count"))
    )


def detail_files_bundle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    more_headers: Sequence[str] = (),
) -> DataFrame:
    """Save every ``hospital_detail_*.csv`` in a folder to one bundle, as string columns with standard headers.

    ``more_headers`` adds column mappings of the form ``tag=header``. Unreadable files are logged and
    skipped. Returns the value counts of the saved bundle.
    """
    header_map = STANDARD_HEADERS | dict(
        mapping.split("=", 1) for mapping in more_headers
    )

    def read_standardized_csv(path: str) -> DataFrame | None:
        try:
            return rename_columns(read_csv(spark, path), header_map)
        except (ValueError, Py4JJavaError, PySparkException) as error:
            log.warning(
                "%s is unreadable and was left out: %s",
                path,
                str(error).splitlines()[0],
            )
            return None

    paths = find_csv_family(spark, input_dir, DETAIL_FILE_PREFIX)
    if not paths:
        log.warning(
            "no file in %s matches %s*.csv, so nothing was saved",
            input_dir,
            DETAIL_FILE_PREFIX,
        )
    detail_dfs = run_concurrently(
        spark, *(partial(read_standardized_csv, path) for path in paths.values())
    )
    tables = {name: df for name, df in zip(paths, detail_dfs) if df is not None}
    bundle_dir = f"{resolve_output_folder(spark, output_dir)}/{DETAIL_BUNDLE}"
    saved = bundle.save_bundle(spark, tables, bundle_dir, skip_unreadable=True)
    return _count_column_values(
        spark, bundle.load_bundle(spark, bundle_dir) if saved else {}
    )


def to_warehouse_detail_table(df: DataFrame, kind: str) -> DataFrame:
    """Convert a string-typed detail table with standard headers to its warehouse schema.

    Tags with no source column become null, as do counts that are not plain whole numbers.
    """
    require_columns(df, [STANDARD_HEADERS["ykiho"]], kind)
    tag_by_column = {"ykiho": "ykiho", "display_name": "yadmNm"} | DETAIL_TAGS[kind]

    def to_typed_column(tag: str) -> Column:
        header = STANDARD_HEADERS.get(tag, tag)
        raw_value = column(header) if header in df.columns else lit(None).cast("string")
        return parse_count(raw_value) if tag in COUNT_TAGS else raw_value

    return df.select(
        *(
            to_typed_column(tag_by_column[name]).alias(name)
            for name in SCHEMAS[DETAIL_TABLES[kind]]
        )
    )


def read_standardized_details(
    spark: SparkSession, bundle_dir: str, kinds: Collection[str] | None = None
) -> list[DataFrame]:
    """Read the four warehouse tables from the bundle written by ``detail_files_bundle``.

    Collection writes no table for a detail kind without records, so an empty DataFrame is returned for it.
    ``kinds`` lists those known to have records, whose tables must exist; it defaults to the tables in the bundle.
    """
    kinds = bundle.table_names(spark, bundle_dir) if kinds is None else kinds

    def read_detail_table(kind: str) -> DataFrame:
        if kind in kinds:
            return to_warehouse_detail_table(
                bundle.load_table(spark, bundle_dir, kind), kind
            )
        log.warning("no %s records are read from the bundle %s", kind, bundle_dir)
        return spark.createDataFrame([], declared_schema(DETAIL_TABLES[kind]))

    return run_concurrently(
        spark, *(partial(read_detail_table, kind) for kind in DETAIL_TABLES)
    )


def record_batches_append(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the Parquet batches in a folder by column name and save them as ``appended_records``.

    The schema evolves as the services add tags, so batches differ in column count and order.
    """
    records = union_batches(bundle.load_by_schema(spark, input_dir))
    return files.save_table(
        records, f"{resolve_output_folder(spark, output_dir)}/appended_records"
    )
