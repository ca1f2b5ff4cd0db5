"""Table profiling and referential integrity checks."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import DecimalType

from gradewell.functions.aggregates import exact_mean
from gradewell.functions.text import column
from gradewell.operators.columns import (
    CATEGORICAL,
    NUMERIC,
    column_kind,
    columns_by_kind,
    nan_to_null,
)


def table_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name, row count, and total, text and numeric column counts."""
    entries = (
        table.select(
            lit(name).alias("table_name"),
            expr("count(1) AS row_count"),
            lit(len(table.columns)).alias("column_count"),
            lit(len(columns_by_kind(table, CATEGORICAL))).alias("text_columns"),
            lit(len(columns_by_kind(table, NUMERIC))).alias("number_columns"),
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, entries)


def value_counts(df: DataFrame, col_name: str) -> DataFrame:
    """Count rows per non-null value, sorted by descending frequency."""
    counts = df.filter(column(col_name).isNotNull()).groupBy(column(col_name)).count()
    return counts.orderBy(desc("count"), column(col_name))


def reindex_levels(
    summary: DataFrame, col_name: str, levels: Sequence[str], position_col: str
) -> DataFrame:
    """Reindex ``summary`` to one row per given level, numbered from 1. Missing levels get nulls."""
    levels_df = summary.sparkSession.range(0, 1, 1, 1).select(
        posexplode(lit(list(levels))).alias(position_col, col_name)
    )
    return levels_df.withColumn(position_col, col(position_col) + 1).join(
        summary, col_name, "left"
    )


def _column_stats(df: DataFrame, col_name: str) -> Column:
    data_type = df.schema[col_name].dataType
    values = nan_to_null(df, col_name)
    mean_fn = exact_mean if isinstance(data_type, DecimalType) else avg
    is_numeric = column_kind(data_type) == NUMERIC
    numeric_stats = (
        (agg_fn(values) if is_numeric else lit(None)).cast("double").alias(stat_name)
        for stat_name, agg_fn in (
            ("min_value", F.min),
            ("max_value", F.max),
            ("mean_value", mean_fn),
        )
    )
    return struct(
        lit(col_name).alias("column_name"),
        lit(column_kind(data_type)).alias("kind"),
        count(values).alias("usable_rows"),
        count_if(values.isNull()).alias("missing_rows"),
        *numeric_stats,
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its kind, missing-value count, and cardinality or min, max and mean."""
    stats = df.agg(
        array(*(_column_stats(df, name) for name in df.columns)).alias("figures")
    )
    profile = stats.selectExpr("inline(figures)")
    if categorical_cols := columns_by_kind(df, CATEGORICAL):
        unpivoted = df.select(
            posexplode(array(*map(column, categorical_cols))).alias("place", "text")
        )
        cardinalities = unpivoted.groupBy("place").agg(
            expr("count(DISTINCT text) AS levels")
        )
        cardinalities = cardinalities.select(
            lit(categorical_cols)[col("place")].alias("column_name"), "levels"
        )
        profile = profile.join(cardinalities, "column_name", "left")
    cardinality_expr = (
        f"if(kind = '{CATEGORICAL}', coalesce(levels, 0), NULL)"
        if categorical_cols
        else "bigint(NULL)"
    )
    return profile.selectExpr(
        "column_name",
        "kind",
        "usable_rows",
        "missing_rows",
        f"{cardinality_expr} AS levels",
        "min_value",
        "max_value",
        "mean_value",
    )


def audit_joins(relationships: Sequence[tuple[DataFrame, DataFrame, str]]) -> DataFrame:
    """Count the rows each child-to-parent join would drop or duplicate, without running the join.

    ``relationships`` holds ``(child, parent, key)`` tuples. Returns one row for each, with its index in ``link``.
    """
    key_dfs = [
        table.select(
            lit(index).alias("link"),
            column(key).cast("string").alias("key"),
            lit(is_child).alias("is_child"),
        )
        for index, (child, parent, key) in enumerate(relationships)
        for table, is_child in ((child, True), (parent, False))
    ]
    # A placeholder parent row with a null key affects no counts and ensures a result even if both tables are empty.
    placeholders = (
        key_dfs[0]
        .sparkSession.range(0, len(relationships), 1, 1)
        .selectExpr("int(id)", "string(NULL)", "false")
    )
    key_counts = reduce(DataFrame.union, [*key_dfs, placeholders]).groupBy(
        "link", "key"
    )
    key_counts = key_counts.agg(
        expr("count_if(is_child) AS children"),
        expr("count_if(NOT is_child) AS parents"),
    )
    return key_counts.groupBy("link").agg(
        expr("sum(children) AS child_rows"),
        expr("sum(if(key IS NULL, children, 0)) AS null_key_rows"),
        expr("sum(if(key IS NOT NULL AND parents = 0, children, 0)) AS orphan_rows"),
        expr("count_if(key IS NOT NULL AND parents = 0) AS orphan_keys"),
        expr(
            "sum(if(key IS NOT NULL AND parents > 1, children, 0)) AS multiplied_rows"
        ),
        expr("sum(if(key IS NOT NULL, children * parents, 0)) AS matched_pairs"),
    )
