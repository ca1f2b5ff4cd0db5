"""Read and write bundles: folders of named Parquet tables, analogous to the sheets of a workbook."""

import logging
from collections.abc import Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from gradewell.sources import files
from gradewell.workspace import run_concurrently

log = logging.getLogger(__name__)


def save_bundle(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    *,
    skip_unreadable: bool = False,
) -> dict[str, int]:
    """Replace the bundle once all its tables are staged, and return their row counts.

    With ``skip_unreadable``, a table with an unreadable input file is logged and
    skipped. A bundle with no tables is not published.
    """
    staging = files.make_staging_path(folder)

    def stage_table(name: str) -> int | None:
        try:
            row_count = files.write_and_count(tables[name], f"{staging}/_{name}")
        except (Py4JJavaError, PySparkException) as error:
            if not (skip_unreadable and "FAILED_READ_FILE" in str(error)):
                raise
            log.warning(
                "the input of %s is unreadable, so the table was left out", name
            )
            return None
        files.move(spark, f"{staging}/_{name}", f"{staging}/{name}")
        return row_count

    results = run_concurrently(spark, *(partial(stage_table, name) for name in tables))
    row_counts = {
        name: row_count
        for name, row_count in zip(tables, results)
        if row_count is not None
    }
    if row_counts:
        files.publish(spark, staging, folder)
        log.info("saved the bundle %s with the row counts %s", folder, row_counts)
    return row_counts


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a single table in a bundle and return the saved rows."""
    return files.save_table(df, f"{folder}/{name}")


def table_names(spark: SparkSession, folder: str) -> list[str]:
    names = files.list_names(spark, folder)
    if not names:
        raise FileNotFoundError(f"no bundle at {folder}")
    return names


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    names = table_names(spark, folder)
    if name not in names:
        raise ValueError(f"the bundle {folder} has no table {name!r}; it has {names}")
    return spark.read.parquet(f"{folder}/{name}")


def load_bundle(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    names = table_names(spark, folder)
    return dict(
        zip(
            names,
            run_concurrently(
                spark,
                *(partial(spark.read.parquet, f"{folder}/{name}") for name in names),
            ),
        )
    )


def load_by_schema(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read all tables in a folder with one scan per distinct schema, ignoring column order."""
    schema_groups = {}
    for name, df in load_bundle(spark, folder).items():
        schema_groups.setdefault(frozenset(df.dtypes), (df.schema, []))[1].append(
            f"{folder}/{name}"
        )
    return [
        spark.read.schema(schema).parquet(*paths)
        for schema, paths in schema_groups.values()
    ]
