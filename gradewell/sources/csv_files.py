"""Read and write spreadsheet-compatible CSV: UTF-8, a header row, and quotes escaped by doubling."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, to_csv, when
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gradewell.functions.text import column
from gradewell.sources import files

log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MALFORMED = "_malformed_line"
_CELL = r'(?:(?:"[^"]*+")++|[^",][^,]*+)?+'
_WHOLE_RECORD = rf"\A{_CELL}(?:,{_CELL})*+\z"
_ONLY_BLANKS = r"\A[\x00-\x20]+\z"


def write_csv(
    df: DataFrame,
    path: str,
    *,
    byte_order_mark: bool = True,
    skip_if_empty: bool = False,
) -> int:
    """Overwrite ``path`` with a folder of CSV part files and return the row count.

    Every part file has the header and, by default, the byte-order mark that spreadsheets need to
    recognise Korean text. With ``skip_if_empty``, an empty DataFrame leaves ``path`` unchanged.
    """
    first_col, *other_cols = df.columns
    output_df = (
        df.toDF(BYTE_ORDER_MARK + first_col, *other_cols) if byte_order_mark else df
    )
    staging = files.make_staging_path(path)
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    row_count = files.write_and_count(
        output_df,
        staging,
        "csv",
        header=True,
        timestampNTZFormat=timestamp_format,
        **DIALECT,
    )
    if row_count or not skip_if_empty:
        files.publish(df.sparkSession, staging, path)
        log.info("saved %d rows to %s", row_count, path)
    return row_count


class _CsvInput:
    """Reader for a CSV file or a folder of CSV files.

    Spark can split a file across tasks only if each line is a record. One parallel scan of the lines
    detects the files that need multiline mode, and only those are read by a single task each.
    """

    def __init__(self, spark: SparkSession, path: str, multiline: bool | None):
        if not files.exists(spark, path):
            raise FileNotFoundError(f"no CSV input at {path}")
        self._spark = spark
        self._path = path
        self._unsplit = []
        if multiline is None:
            line = col("value")
            # Single-line mode would skip whitespace-only records.
            needs_multiline = line.contains('"') & ~line.rlike(
                _WHOLE_RECORD
            ) | line.rlike(_ONLY_BLANKS)
            multiline_files = (
                spark.read.text(path)
                .filter(needs_multiline)
                .select("_metadata.file_path")
                .distinct()
            )
            self._unsplit = [row.file_path for row in multiline_files.collect()]
        self._multiline = bool(multiline or self._unsplit)

    def _scan(self, multiline: bool, schema: StructType | None, **options) -> DataFrame:
        return self._spark.read.options(
            header=True, enforceSchema=False, **DIALECT
        ).csv(self._path, schema, multiLine=multiline, **options)

    def headed(self, infer_types: bool = False) -> DataFrame:
        """Return a DataFrame with column names taken from the CSV header."""
        return self._scan(self._multiline, None, inferSchema=infer_types)

    def read(self, schema: StructType, **options) -> DataFrame:
        if not self._unsplit:
            return self._scan(self._multiline, schema, **options)
        is_multiline_file = col("_metadata.file_path").isin(self._unsplit)
        single_line_df = self._scan(False, schema, **options).filter(~is_multiline_file)
        return (
            self._scan(True, schema, **options)
            .filter(is_multiline_file)
            .union(single_line_df)
        )


def _get_header_without_bom(df: DataFrame) -> list[str]:
    return [name.removeprefix(BYTE_ORDER_MARK) for name in df.columns]


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    infer_types: bool = False,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV, as strings by default so that codes keep their leading zeros; empty fields are null.

    A row with too few or too many fields fails the read. ``multiline`` sets whether fields may contain line
    breaks; by default this is detected per file, so that large splittable files are read in parallel.
    """
    source = _CsvInput(spark, path, multiline)
    header_df = source.headed(infer_types)
    if not header_df.columns:
        raise ValueError(f"{path} has no header")
    return source.read(header_df.schema, mode="FAILFAST").toDF(
        *_get_header_without_bom(header_df)
    )


def _safe_cast(text: Column, field: StructField) -> Column:
    """Cast to the field's type, returning null if the cast would fail, lose decimal places or fill in a partial date."""
    value = text.try_cast(field.dataType)
    if isinstance(field.dataType, DecimalType):
        return when(
            text.rlike(rf"\A *[+-]?[0-9]*(\.[0-9]{{0,{field.dataType.scale}}}0*)? *\z"),
            value,
        )
    if isinstance(field.dataType, (DateType, TimestampNTZType)):
        return when(text.rlike(r"\A *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), value)
    return value


def read_validated_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    null_tokens: Sequence[str] = ("N/A",),
    multiline: bool | None = None,
) -> DataFrame:
    """Return every CSV row cast to ``schema``, with ``reject_reason`` and ``raw_text`` set on invalid rows.

    The header must match the schema's columns in order. Empty fields are null, as are
    ``null_tokens`` in non-string columns.
    """
    source = _CsvInput(spark, path, multiline)
    header_df = source.headed()
    if _get_header_without_bom(header_df) != schema.names:
        raise ValueError(
            f"the header of {path} is {_get_header_without_bom(header_df)}, not {schema.names}"
        )
    string_schema = StructType(
        [StructField(name, StringType()) for name in [*header_df.columns, _MALFORMED]]
    )
    raw_df = source.read(string_schema, columnNameOfCorruptRecord=_MALFORMED).toDF(
        *schema.names, _MALFORMED
    )

    typed_df = raw_df.select(
        struct(*map(column, schema.names)).alias("_cells"),
        _MALFORMED,
        *(_safe_cast(column(field.name), field).alias(field.name) for field in schema),
    )
    reject_reasons = [when(col(_MALFORMED).isNotNull(), "wrong number of cells")]
    for field in schema:
        if not isinstance(field.dataType, StringType):
            cast_failed = column(field.name).isNull() & ~col("_cells")[field.name].isin(
                "", *null_tokens
            )
            reject_reasons.append(
                when(
                    cast_failed, f"{field.name} is not {field.dataType.simpleString()}"
                )
            )
    raw_text = when(
        col("reject_reason").isNotNull(),
        coalesce(_MALFORMED, to_csv("_cells", DIALECT)),
    )
    validated_df = typed_df.withColumn("reject_reason", coalesce(*reject_reasons))
    return validated_df.withColumn("raw_text", raw_text).drop("_cells", _MALFORMED)


def find_csv_family(spark: SparkSession, folder: str, prefix: str) -> dict[str, str]:
    """Return the paths matching ``<prefix>*.csv`` in a folder, keyed by the wildcard part of the name."""
    names = (
        name
        for name in files.list_names(spark, folder)
        if name.startswith(prefix) and name.endswith(".csv")
    )
    return {
        name.removeprefix(prefix).removesuffix(".csv"): f"{folder}/{name}"
        for name in names
    }
