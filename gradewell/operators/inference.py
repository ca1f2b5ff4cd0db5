"""Chi-square tests, analysis of variance and correlation, for one test or millions at once.

The functions with plural names run one test per value of ``test_keys``. All of them aggregate the
observations to counts and moments first, and an undefined test returns nulls instead of raising.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    try_divide,
    when,
)

from gradewell.functions.significance import (
    chi_square_p_value,
    correlation_direction,
    correlation_strength,
    correlation_p_value,
    f_test_p_value,
    significance_flag,
)
from gradewell.functions.text import column
from gradewell.operators.columns import (
    CATEGORICAL,
    NUMERIC,
    deduplicate_column_names,
    pair_names,
    unpivot_column_pairs,
    require_kind,
    nan_to_null,
)
from gradewell.operators.joins import join_lookup
from gradewell.operators.running import MIN, SLICE, SUM, OrderedRows
from gradewell.workspace import Stored, checkpoint, materialize

log = logging.getLogger(__name__)

LEVELS_PER_TILE = 1024
# Constant grouping column used when running a single test.
_SINGLE_TEST_KEY = "_test"


class ChiSquareTest(NamedTuple):
    result: DataFrame
    counts: DataFrame


def _with_totals(
    df: DataFrame, cells: Stored, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    return join_lookup(
        df,
        cells.narrowed(cells.frame.groupBy(*keys).agg(*map(expr, agg_exprs))),
        keys,
        "inner",
    )


def _ensure_single_row(results: DataFrame, *count_cols: str) -> DataFrame:
    """Return exactly one result row for a single test, even when there were no observations."""
    result_cols = [name for name in results.columns if name != _SINGLE_TEST_KEY]
    single_row_df = results.agg(
        *(F.max(name).alias(name) for name in result_cols)
    ).fillna(0, list(count_cols))
    return single_row_df.withColumn("significant", significance_flag(col("p_value")))


def level_grid(row_levels: DataFrame, column_levels: Stored) -> DataFrame:
    """Cross join row and column levels in evenly sized tiles, for reports that need every combination."""
    num_tiles = max(1, -(-column_levels.rows // LEVELS_PER_TILE))
    tiled_columns = column_levels.frame.withColumn(
        "_tile", expr(f"pmod(xxhash64(*), {num_tiles})")
    )
    replicated_rows = row_levels.withColumn(
        "_tile", expr(f"explode(sequence(0L, {num_tiles - 1}L))")
    )
    if num_tiles > 1:
        replicated_rows = replicated_rows.repartition(*replicated_rows.columns)
    return replicated_rows.join(
        column_levels.narrowed(tiled_columns).join_side(), "_tile"
    ).drop("_tile")


def _cell_counts(
    df: DataFrame, test_keys: Sequence[str], first_col: str, second_col: str
) -> Stored:
    pairs = df.select(
        *test_keys, column(first_col).alias("_row"), column(second_col).alias("_column")
    ).dropna()
    return materialize(
        pairs.groupBy(*test_keys, "_row", "_column").agg(expr("count(1) AS observed")),
        n=F.sum("observed"),
    )


def contingency_table(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Return ``observed``, ``expected`` and ``row_share`` for every pair of levels, including empty cells."""
    require_kind(df, CATEGORICAL, first_col, second_col)
    return _build_dense_contingency_table(
        _cell_counts(df, [], first_col, second_col), first_col, second_col
    )


def _build_dense_contingency_table(
    cells: Stored, first_col: str, second_col: str
) -> DataFrame:
    first_col, second_col = deduplicate_column_names(
        [first_col, second_col], ["observed", "expected", "row_share"]
    )
    row_totals = cells.frame.groupBy("_row").agg(expr("sum(observed) AS row_total"))
    column_totals = materialize(
        cells.frame.groupBy("_column").agg(expr("sum(observed) AS column_total"))
    )
    table = (
        level_grid(row_totals, column_totals)
        .join(cells.join_side(), ["_row", "_column"], "left")
        .fillna(0, ["observed"])
    )
    return table.select(
        col("_row").alias(first_col),
        col("_column").alias(second_col),
        "observed",
        (expr("double(row_total) * column_total") / lit(cells.metrics["n"])).alias(
            "expected"
        ),
        expr("observed / row_total AS row_share"),
    )


def yates_chi_square(
    observed: Column, row_total: Column, column_total: Column, n: Column
) -> Column:
    """Compute the Yates-corrected chi-square of a 2x2 table from any one cell, or 0 if a marginal total is 0."""
    decimal_type = "decimal(19,0)"
    abs_diff = F.abs(
        observed.cast(decimal_type) * n - row_total.cast(decimal_type) * column_total
    ).cast("double")
    margin_product = (
        row_total.cast("double") * (n - row_total) * column_total * (n - column_total)
    )
    return coalesce(
        try_divide(n * greatest(abs_diff - n / 2, lit(0.0)) ** 2, margin_product),
        lit(0.0),
    )


def chi_square_tests(
    df: DataFrame, test_keys: Sequence[str], first_col: str, second_col: str
) -> DataFrame:
    """Run chi-square tests of independence, returning ``n``, ``dof``, ``chi_square`` and ``p_value``.

    Yates' correction applies with one degree of freedom. Empty cells are never materialized: their
    combined contribution is exactly ``n`` minus the expected counts of the non-empty cells.
    """
    return _chi_square(_cell_counts(df, test_keys, first_col, second_col), test_keys)


def _chi_square(cells: Stored, test_keys: Sequence[str]) -> DataFrame:
    table = _with_totals(
        cells.frame,
        cells,
        [*test_keys, "_row"],
        "sum(observed) AS row_total",
        "min(_column) AS row_start",
    )
    table = _with_totals(
        table,
        cells,
        [*test_keys, "_column"],
        "sum(observed) AS column_total",
        "min(_row) AS column_start",
    )
    table = _with_totals(table, cells, test_keys, "sum(observed) AS n")
    table = table.withColumn(
        "margins", expr("cast(row_total AS decimal(19,0)) * column_total")
    )
    sums = table.groupBy(*test_keys, "n").agg(
        expr(
            "(count_if(_column = row_start) - 1) * (count_if(_row = column_start) - 1) AS dof"
        ),
        expr(
            "sum(pow(cast(observed AS decimal(19,0)) * n - margins, 2) / double(margins)) AS filled"
        ),
        expr("double(cast(n AS decimal(19,0)) * n - sum(margins)) AS unfilled"),
        F.max(
            yates_chi_square(*map(col, ("observed", "row_total", "column_total", "n")))
        ).alias("corrected"),
    )
    statistic_expr = "CASE dof WHEN 0 THEN 0D WHEN 1 THEN corrected ELSE (filled + unfilled) / n END AS chi_square"
    results = sums.selectExpr(*test_keys, "n", "dof", statistic_expr)
    return results.withColumn(
        "p_value", chi_square_p_value(col("chi_square"), col("dof"))
    )


def chi_square_test(df: DataFrame, first_col: str, second_col: str) -> ChiSquareTest:
    """Test two categorical columns for independence, returning one result row and the contingency table."""
    require_kind(df, CATEGORICAL, first_col, second_col)
    cells = _cell_counts(
        df.withColumn(_SINGLE_TEST_KEY, lit(1)),
        [_SINGLE_TEST_KEY],
        first_col,
        second_col,
    )
    return ChiSquareTest(
        _ensure_single_row(_chi_square(cells, [_SINGLE_TEST_KEY]), "n"),
        _build_dense_contingency_table(cells, first_col, second_col),
    )


def group_moments(
    df: DataFrame, test_keys: Sequence[str], group_col: str, value_col: str
) -> DataFrame:
    """Compute ``size``, ``mean``, ``squares`` (sum of squared deviations), ``low`` and ``high`` per ``level``."""
    values = df.select(
        *test_keys,
        column(group_col).alias("level"),
        nan_to_null(df, value_col).cast("double").alias("value"),
    )
    moment_exprs = (
        "count(1) AS size",
        "if(min(value) = max(value), min(value), avg(value)) AS mean",
        "if(min(value) = max(value), 0D, var_pop(value) * count(1)) AS squares",
        "min(value) AS low",
        "max(value) AS high",
    )
    return values.dropna().groupBy(*test_keys, "level").agg(*map(expr, moment_exprs))


def f_test(sums: DataFrame, zero_tolerance: float = 0.0) -> DataFrame:
    """Add ``f_statistic`` and ``p_value``, treating a statistic below ``zero_tolerance`` as 0.

    ``sums`` has ``n``, ``group_count``, the sums of squares ``between_groups`` and ``within_groups``,
    and the overall minimum and maximum in ``low`` and ``high``.
    """
    ratio_expr = (
        "(between_groups / (group_count - 1)) / (within_groups / (n - group_count))"
    )
    statistic_expr = f"""CASE WHEN group_count < 2 OR n = group_count OR low = high THEN NULL
                         WHEN within_groups = 0 THEN double('Infinity')
                         WHEN {ratio_expr} < {zero_tolerance!r} THEN 0D
                         ELSE {ratio_expr} END"""
    p_value = f_test_p_value(
        col("f_statistic"), expr("group_count - 1"), expr("n - group_count")
    )
    return sums.withColumn("f_statistic", expr(statistic_expr)).withColumn(
        "p_value", p_value
    )


def _anova(
    moments: Stored, test_keys: Sequence[str], zero_tolerance: float = 0.0
) -> DataFrame:
    with_grand_mean = _with_totals(
        moments.frame, moments, test_keys, "sum(size * mean) / sum(size) AS grand_mean"
    )
    sums = with_grand_mean.groupBy(*test_keys).agg(
        expr("sum(size) AS n"),
        expr("count(1) AS group_count"),
        expr(
            "if(min(mean) = max(mean), 0D, sum(size * pow(mean - grand_mean, 2))) AS between_groups"
        ),
        expr("sum(squares) AS within_groups"),
        expr("min(low) AS low"),
        expr("max(high) AS high"),
    )
    return f_test(sums, zero_tolerance).select(
        *test_keys, "n", "group_count", "f_statistic", "p_value"
    )


def anova_tests(
    df: DataFrame,
    test_keys: Sequence[str],
    group_col: str,
    value_col: str,
    zero_tolerance: float = 0.0,
) -> DataFrame:
    """Run one-way ANOVA tests, returning ``n``, ``group_count``, ``f_statistic`` and ``p_value``."""
    return _anova(
        materialize(group_moments(df, test_keys, group_col, value_col)),
        test_keys,
        zero_tolerance,
    )


def anova_oneway(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Test whether the mean of ``value_col`` differs between the levels of ``group_col``, returning one row."""
    require_kind(df, CATEGORICAL, group_col)
    require_kind(df, NUMERIC, value_col)
    moments = materialize(
        group_moments(
            df.withColumn(_SINGLE_TEST_KEY, lit(1)),
            [_SINGLE_TEST_KEY],
            group_col,
            value_col,
        )
    )
    if moments.rows < 2:
        log.warning(
            "%s has fewer than two groups with a value of %s, so there is nothing to compare",
            group_col,
            value_col,
        )
    return _ensure_single_row(_anova(moments, [_SINGLE_TEST_KEY]), "n", "group_count")


def pairwise_anova(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compare the means of each pair of levels separately, with Bonferroni correction.

    The observations are read once; the pairs are formed from one row of moments per level.
    """
    require_kind(df, CATEGORICAL, group_col)
    require_kind(df, NUMERIC, value_col)
    levels = materialize(
        group_moments(df, [], group_col, value_col).selectExpr("struct(*) AS b")
    )
    pairs = level_grid(levels.frame.toDF("a"), levels).filter("a.level < b.level")
    sums = pairs.selectExpr(
        "a.level AS level_a",
        "b.level AS level_b",
        "a.size AS n_a",
        "b.size AS n_b",
        "a.mean - b.mean AS mean_difference",
        "a.size + b.size AS n",
        "2 AS group_count",
        "pow(a.mean - b.mean, 2) * a.size * b.size / (a.size + b.size) AS between_groups",
        "a.squares + b.squares AS within_groups",
        "least(a.low, b.low) AS low",
        "greatest(a.high, b.high) AS high",
    )
    results = f_test(sums).select(
        "level_a", "level_b", "n_a", "n_b", "mean_difference", "p_value"
    )
    scaled_p_value = col("p_value") * (levels.rows * (levels.rows - 1) // 2)
    adjusted = results.withColumn(
        "p_adjusted", when(scaled_p_value > 1, 1.0).otherwise(scaled_p_value)
    )
    return adjusted.withColumn("significant", significance_flag(col("p_adjusted")))


def with_q_values(results: DataFrame, key: str) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjustment over all tests with a non-null ``p_value``."""
    # Checkpoint first: a recomputed p-value may differ in its last digit and fall into a different slice.
    ordered = OrderedRows(
        checkpoint(results), [], ["p_value", key], tested=count("p_value")
    )
    ranked = ordered.running(
        ordered.frame, "_rank", SUM, expr("if(p_value IS NULL, NULL, 1)")
    )
    scaled_p_value = col("p_value") * ordered.metrics["tested"] / col("_rank")
    adjusted = ordered.running(ranked, "q_value", MIN, scaled_p_value, reverse=True)
    return adjusted.withColumn(
        "q_value", expr("if(p_value IS NULL, NULL, q_value)")
    ).drop(SLICE, "_rank")


def pearson_tests(df: DataFrame, column_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return ``n``, Pearson's ``r``, ``p_value``, ``strength`` and ``direction`` for each pair of numeric columns.

    All pairs are computed in one pass. Missing values are handled by pairwise deletion.
    """
    complete_cases = unpivot_column_pairs(df, column_pairs)
    # One placeholder row per pair keeps pairs with no observations in the result.
    placeholders = df.sparkSession.range(0, len(column_pairs), 1, 1).selectExpr(
        "int(id) AS pair"
    )
    r_expr = "regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x))"
    moments = complete_cases.unionByName(
        placeholders, allowMissingColumns=True
    ).groupBy("pair")
    moments = moments.agg(
        expr("count(x) AS n"),
        expr(
            f"if(min(x) < max(x) AND min(y) < max(y), greatest(least({r_expr}, 1), -1), NULL) AS r"
        ),
    )
    return moments.select(
        *pair_names(column_pairs),
        "n",
        "r",
        correlation_p_value(col("r"), col("n")).alias("p_value"),
        correlation_strength(col("r")).alias("strength"),
        correlation_direction(col("r")).alias("direction"),
    )
