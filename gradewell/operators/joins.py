"""Joins that keep partitions balanced when the larger side has skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
)

from gradewell.workspace import Stored, checkpoint, materialize, estimate_task_count

# A key with more rows than this is salted across several tasks.
ROWS_PER_SALT = 1_000_000
# Caps the broadcast list of hot keys. Any other key holds a tiny share of the rows and is joined unsalted.
MAX_SALTED_KEYS = 100_000
COPIES_PER_CHUNK = 10_000
# Target rows from each side per tile, and approximate output pairs per task.
ROWS_PER_TILE, PAIRS_PER_TASK = 64, 1_000_000


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | Stored,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    The lookup is materialized once and broadcast if it is small. Otherwise, a pass over the
    facts finds the hot keys, whose rows are salted into evenly sized buckets. ``how`` is
    ``left``, ``inner``, ``left_semi`` or ``left_anti``; ``null_safe`` lets null keys match each other.
    """
    stored_lookup = lookup if isinstance(lookup, Stored) else materialize(lookup)
    right, join_keys = stored_lookup.frame, list(keys)
    if null_safe:
        facts = facts.withColumn("_key", struct(*keys))
        right = right.withColumn("_key", struct(*keys)).drop(*keys)
        join_keys = ["_key"]
    joined = (
        facts.join(broadcast(right), join_keys, how)
        if stored_lookup.is_small
        else salted_join(facts, right, join_keys, how)
    )
    return joined.drop("_key") if null_safe else joined


def materialize_key_counts(counts: DataFrame, **metrics: Column) -> Stored:
    """Materialize per-key row counts, recording the maximum ``count`` as the ``largest`` metric."""
    return materialize(counts, largest=expr("coalesce(max(count), 0)"), **metrics)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    *,
    counts: Stored | None = None,
    row_weight: int = 1,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their rows over several tasks.

    Pass ``counts`` to reuse an existing ``materialize_key_counts`` result for ``facts``.
    ``row_weight`` is the cost of one fact row relative to an ordinary row.
    """
    rows_per_salt = max(1, ROWS_PER_SALT // row_weight)
    if counts and counts.metrics["largest"] <= rows_per_salt:
        return facts.join(lookup.hint("merge"), keys, how)
    hot_key_counts = (counts.frame if counts else facts.groupBy(*keys).count()).filter(
        col("count") > rows_per_salt
    )
    salt_counts = hot_key_counts.select(
        struct(*keys).alias("_hot"), ceil(col("count") / rows_per_salt).alias("_salts")
    )
    hot_keys = materialize(
        salt_counts.orderBy(desc("_salts"), "_hot").limit(MAX_SALTED_KEYS)
    )
    if not hot_keys.rows:
        return facts.join(lookup.hint("merge"), keys, how)

    def add_salt_count(df: DataFrame) -> DataFrame:
        return df.join(
            broadcast(hot_keys.frame), struct(*keys) == col("_hot"), "left"
        ).fillna({"_salts": 1})

    # Salting by input partition spreads even exact duplicates, and a retried task assigns the same salts.
    left = (
        add_salt_count(facts)
        .withColumn("_salt", expr("spark_partition_id() % _salts"))
        .drop("_hot", "_salts")
    )
    right = (
        add_salt_count(lookup)
        .withColumn("_salt", expr("explode(sequence(0L, _salts - 1))"))
        .drop("_hot", "_salts")
    )
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that would shuffle a whole group to one task.

    Rows with a null key belong to no group and are dropped.
    """
    checkpointed = checkpoint(df)
    summary = checkpointed.groupBy(key).agg(*aggregates)
    return join_lookup(checkpointed, summary, [key], "inner").select(
        *df.columns, *summary.columns[1:]
    )


def feature_join(
    spine: DataFrame, features: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left-join tables that are already aggregated by ``key``, so that all joins share one partitioning."""
    return reduce(
        lambda joined, feature: joined.join(feature, key, "left"), features, spine
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many left join on non-null keys, distributing each key's output across tasks.

    Adaptive query execution cannot detect this kind of skew, because only the output is large.
    """
    left, right = (
        checkpoint(df.withColumn("_row", monotonically_increasing_id()))
        for df in (left, right)
    )
    key_counts = (
        left.groupBy(key)
        .count()
        .join(right.groupBy(key).agg(expr("count(1) AS partners")), key, "left")
    )
    tile_counts = materialize(
        key_counts.selectExpr(
            key,
            f"ceil(count / {ROWS_PER_TILE}) AS _lefts",
            f"ceil(coalesce(partners, 1) / {ROWS_PER_TILE}) AS _rights",
        ),
        total=expr("coalesce(sum(_lefts * _rights), 0)"),
    )
    num_partitions = max(
        estimate_task_count(left),
        tile_counts.metrics["total"] * ROWS_PER_TILE**2 // PAIRS_PER_TASK,
    )

    def partition_by_tile(
        df: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        tile_exprs = (
            f"pmod(xxhash64(_row), {bucket_col}s) AS {bucket_col}",
            f"explode(sequence(0L, {other_bucket_col}s - 1)) AS {other_bucket_col}",
        )
        tiled = join_lookup(df, tile_counts, [key], "inner").selectExpr(
            f"* EXCEPT (_row, {bucket_col}s)", *tile_exprs
        )
        return tiled.repartition(num_partitions, key, "_left", "_right")

    tiled_right = (
        partition_by_tile(right, "_right", "_left")
        .withColumn("_is_matched", lit(True))
        .hint("merge")
    )
    joined = partition_by_tile(left, "_left", "_right").join(
        tiled_right, [key, "_left", "_right"], "left"
    )
    # When a key has several right-side buckets, hashing may leave one empty. Drop the resulting false non-matches.
    return joined.filter("_is_matched OR _rights = 1").drop(
        "_left", "_right", "_lefts", "_rights", "_is_matched"
    )


def fallback_join(
    facts: DataFrame,
    primary_lookup: DataFrame,
    fallback_lookup: DataFrame,
    key: str,
    fallback_key: str,
) -> DataFrame:
    """Join on ``key``, using the coarser ``fallback_key`` only for unmatched rows whose key is null or empty.

    Both lookups must have unique keys. ``match_level`` names the column that matched, or is ``'none'``.
    """
    has_key = nullif(col(key), lit("")).isNotNull()
    fallback_df = fallback_lookup.withColumnRenamed(
        fallback_key, "_fallback"
    ).withColumn("_coarse_level", lit(fallback_key))
    joined = join_lookup(
        facts, primary_lookup.withColumn("_exact_level", lit(key)), [key]
    )
    joined = joined.withColumn(
        "_fallback", when(~has_key & col("_exact_level").isNull(), col(fallback_key))
    )
    joined = join_lookup(joined, fallback_df, ["_fallback"])
    match_level = coalesce("_exact_level", "_coarse_level", lit("none"))
    return joined.withColumn("match_level", match_level).drop(
        "_exact_level", "_coarse_level", "_fallback"
    )


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times (at least once), generating its copies across multiple tasks."""
    chunks = df.withColumn("_copies", num_copies).withColumn(
        "_start", expr(f"explode(sequence(0L, _copies - 1, {COPIES_PER_CHUNK}L))")
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = chunks.repartition(num_partitions, *chunks.columns)
    copy_index = expr(
        f"explode(sequence(1L, least(_copies - _start, {COPIES_PER_CHUNK}L)))"
    )
    return repartitioned.withColumn("_copy", copy_index).drop(
        "_copies", "_start", "_copy"
    )
