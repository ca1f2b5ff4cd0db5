"""Exact quantiles for groups of any size.

Spark's ``percentile`` merges all distinct values of a group in one buffer. This module first buckets
large inputs by value range. Only the few buckets that contain a target rank are subdivided, until
each is small enough to sort; every other bucket is aggregated into a single weighted row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from gradewell.operators.joins import join_lookup
from gradewell.workspace import materialize

# Maximum number of rows that a single task sorts, per bucket or for an entire small input.
MAX_SORT_ROWS = 250_000
RANGES_PER_DOUBLING = 64
RANGES_PER_SPLIT = 1024


def _with_cumulative_weights(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("_value")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "_through": F.sum("_weight").over(running_window),
            "n": F.sum("_weight").over(full_window),
        }
    )


def _reduce_quantile_candidates(
    rows: DataFrame, keys: Sequence[str], num_bins: int
) -> DataFrame:
    """Reduce each group to a bounded number of weighted rows, preserving the values at the target ranks."""
    contains_rank = " OR ".join(
        f"({k} * (n - 1)) DIV {num_bins} BETWEEN _through - _weight - 1 AND _through - 1"
        for k in range(num_bins + 1)
    )
    log_bucket = f"rint(log2(abs(cast(_value AS double))) * {RANGES_PER_DOUBLING})"
    rows = rows.withColumn(
        "_range",
        struct(*keys, expr("sign(_value) AS _sign"), expr(f"{log_bucket} AS _step")),
    )
    collapsed = None
    while True:
        buckets = rows.groupBy(*keys, "_range").agg(
            expr("min(_value) AS _value"),
            expr("max(_value) AS _high"),
            expr("sum(_weight) AS _weight"),
            expr("count(1) AS _size"),
        )
        if collapsed is not None:
            buckets = buckets.unionByName(collapsed, allowMissingColumns=True)
        buckets = _with_cumulative_weights(buckets, keys).withColumn(
            "_open", expr(f"(_value < _high) IS TRUE AND ({contains_rank})")
        )
        histogram = materialize(
            buckets, largest=expr("coalesce(max(if(_open, _size, 0)), 0)")
        )

        collapsed = histogram.frame.filter("NOT _open").select(
            *keys, "_value", "_weight"
        )
        bounds = histogram.frame.filter("_open").selectExpr(
            "_range", "_value AS _low", "_high"
        )
        rows = join_lookup(rows, histogram.narrowed(bounds), ["_range"], "inner")
        if histogram.metrics["largest"] <= MAX_SORT_ROWS:
            return rows.select(*keys, "_value", "_weight").unionByName(collapsed)
        sub_bucket = f"rint(cast(_value - _low AS double) / cast(_high - _low AS double) * {RANGES_PER_SPLIT}) AS _step"
        rows = rows.withColumn("_range", struct(*keys, "_low", expr(sub_bucket))).drop(
            "_low", "_high"
        )


def exact_quantiles(
    frame: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_bins: int,
    *,
    weight: str | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Compute the quantiles 0, 1/num_bins, ..., 1 of the non-null values in each group.

    Returns the keys, ``n``, the linearly interpolated ``quantiles`` and ``floors``, the observed value
    at or just before each quantile's position. Positions use integer arithmetic, so floating-point
    error cannot move a value across a bin edge. ``weight`` gives each row's frequency.
    ``largest_group`` is an upper bound on the rows per group; it lets small inputs skip the bucketing
    passes, each of which rescans ``frame``.
    """
    rows = frame.select(
        *keys, col(value_col).alias("_value"), expr(f"{weight or '1L'} AS _weight")
    )
    rows = rows.filter("_value IS NOT NULL")
    if largest_group is None or largest_group > MAX_SORT_ROWS:
        rows = _reduce_quantile_candidates(rows, keys, num_bins)

    def order_stats_sql(offset: int) -> str:
        exprs = (
            f"min(if(_through > ({k} * (n - 1) + {offset}) DIV {num_bins}, _value, NULL))"
            for k in range(num_bins + 1)
        )
        return f"array({', '.join(exprs)})"

    order_stats = _with_cumulative_weights(rows, keys).groupBy(*keys, "n")
    order_stats = order_stats.agg(
        expr(f"{order_stats_sql(0)} AS floors"),
        expr(f"{order_stats_sql(num_bins - 1)} AS _ceilings"),
    )
    interpolated = f"if(_ceilings[k] = low, low, low + (_ceilings[k] - low) * int(k * (n - 1) % {num_bins}) / {num_bins})"
    return order_stats.select(
        *keys,
        "n",
        "floors",
        expr(f"transform(floors, (low, k) -> {interpolated}) AS quantiles"),
    )


def quantile_bin(value: Column, inner_edges: Sequence[Column]) -> Column:
    """Return the bin number: 1 plus the number of edges strictly below the value.

    Unlike with ``ntile``, ties always share a bin. For values present in the data, the ``floors`` from
    ``exact_quantiles`` give the same bin as the interpolated edges.
    """
    return sum(((value > edge).cast("int") for edge in inner_edges), lit(1))


def box_plot_summary(frame: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute box plot statistics per group: quartiles, whiskers and outlier count.

    Whiskers extend to the most extreme values within 1.5 times the interquartile range (IQR) of the box.
    """
    counts = frame.dropna(subset=[group_col, value_col]).groupBy(
        group_col, col(value_col).alias("_level")
    )
    counts = materialize(counts.agg(expr("count(1) AS _count")))
    quartiles = exact_quantiles(
        counts.frame,
        [group_col],
        "_level",
        4,
        weight="_count",
        largest_group=counts.rows,
    )
    quartiles = quartiles.selectExpr(
        group_col, "n", *(f"quantiles[{k}] AS q{k}" for k in (1, 2, 3))
    )
    is_inlier = "_level BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
    summary = join_lookup(counts.frame, quartiles, [group_col], "inner").groupBy(
        group_col, "n", "q1", "q2", "q3"
    )
    summary = summary.agg(
        expr(f"least(min(if({is_inlier}, _level, NULL)), q1) AS whisker_low"),
        expr(f"greatest(max(if({is_inlier}, _level, NULL)), q3) AS whisker_high"),
        expr(f"sum(if({is_inlier}, 0, _count)) AS outliers"),
    )
    stat_exprs = (
        f"double({name}) AS {name}"
        for name in ("q1", "q2", "q3", "whisker_low", "whisker_high")
    )
    return summary.selectExpr(group_col, "n", *stat_exprs, "outliers")
