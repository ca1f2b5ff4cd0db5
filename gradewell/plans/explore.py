"""Exploratory analysis for any table: profiling and bivariate statistical tests.

``table`` is an input table or ``.csv`` file in ``data_dir``, or a table in the bundle at ``data_dir``.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gradewell.operators import inference, profiling, quantiles, regression
from gradewell.operators.columns import (
    CATEGORICAL,
    NUMERIC,
    union_batches,
    columns_by_kind,
    require_kind,
    nan_to_null,
)
from gradewell.sources import bundle, files
from gradewell.sources.csv_files import read_csv
from gradewell.sources.tables import open_table, table_path
from gradewell.workspace import resolve_output_folder

PROFILED_TABLES = (
    "sales_transactions",
    "client_accounts",
    "hospital_departments",
    "hospital_facilities",
)


def _load_input_or_bundle_table(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    if table.endswith(".csv"):
        return read_csv(spark, f"{data_dir}/{table}", infer_types=True)
    is_input = files.exists(spark, table_path(data_dir, table))
    return (
        open_table(spark, data_dir, table)
        if is_input
        else bundle.load_table(spark, data_dir, table)
    )


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables in a folder or bundle, with their sizes."""
    return profiling.table_catalog(bundle.load_bundle(spark, data_dir))


def analysis_variable_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """List the categorical and numeric columns available for testing, with their usable row counts."""
    return union_batches(
        profiling.profile_columns(
            _load_input_or_bundle_table(spark, data_dir, table)
        ).select(lit(table).alias("table_name"), "*")
        for table in tables
    )


def level_counts(
    spark: SparkSession, data_dir: str, table: str, category: str
) -> DataFrame:
    """Count the rows per level of a categorical column, most frequent first."""
    df = _load_input_or_bundle_table(spark, data_dir, table)
    require_kind(df, CATEGORICAL, category)
    return profiling.value_counts(df, category)


def chi_square(
    spark: SparkSession,
    data_dir: str,
    table: str,
    first: str,
    second: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a chi-square test of independence on two categorical columns and save ``observed_counts``."""
    result_df, counts_df = inference.chi_square_test(
        _load_input_or_bundle_table(spark, data_dir, table), first, second
    )
    files.save_table(
        counts_df, f"{resolve_output_folder(spark, output_dir)}/observed_counts"
    )
    return result_df


def anova(
    spark: SparkSession, data_dir: str, table: str, group: str, value: str
) -> DataFrame:
    """Run a one-way ANOVA of a numeric column across the levels of a categorical column."""
    return inference.anova_oneway(
        _load_input_or_bundle_table(spark, data_dir, table), group, value
    )


def box_plot(
    spark: SparkSession, data_dir: str, table: str, group: str, value: str
) -> DataFrame:
    """Compute box plot statistics for a numeric column per ``level`` of a categorical column."""
    df = _load_input_or_bundle_table(spark, data_dir, table)
    require_kind(df, CATEGORICAL, group)
    require_kind(df, NUMERIC, value)
    values_df = df.select(
        nan_to_null(df, group).alias("level"), nan_to_null(df, value).alias("value")
    )
    return quantiles.box_plot_summary(values_df, "level", "value")


def correlation(
    spark: SparkSession, data_dir: str, table: str, x: str, y: str
) -> DataFrame:
    """Run a Pearson correlation test on two numeric columns."""
    return inference.pearson_tests(
        _load_input_or_bundle_table(spark, data_dir, table), [(x, y)]
    )


def line_fit(
    spark: SparkSession, data_dir: str, table: str, x: str, y: str, band: bool = False
) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x``, or return its 95% confidence band if ``band`` is set."""
    return (regression.bootstrap_band if band else regression.linear_fit)(
        _load_input_or_bundle_table(spark, data_dir, table), x, y
    )


def line_bands(
    spark: SparkSession,
    data_dir: str,
    table: str,
    pairs: Sequence[str] = (),
    resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Compute regression lines and 95% confidence bands for multiple numeric column pairs in one pass.

    ``pairs`` is a flat list of alternating x and y column names and defaults to all numeric column pairs.
    Pairs that cannot be fitted produce no rows.
    """
    if len(pairs) % 2:
        raise ValueError(
            f"pairs lists an x and a y for each line, but {pairs[-1]!r} has no y"
        )
    df = _load_input_or_bundle_table(spark, data_dir, table)
    column_pairs = (
        zip(pairs[::2], pairs[1::2])
        if pairs
        else combinations(sorted(columns_by_kind(df, NUMERIC)), 2)
    )
    return regression.bootstrap_bands(
        df, list(dict.fromkeys(column_pairs)), resamples=resamples, seed=seed
    )
