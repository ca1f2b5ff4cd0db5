"""Helpers for adding result columns to DataFrames of any schema with minimal shuffling."""

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from gradewell.functions.text import column
from gradewell.operators.joins import materialize_key_counts, salted_join
from gradewell.workspace import Stored, get_broadcast_threshold

# Approximate join cost of a row containing text, relative to a row containing only ids.
TEXT_ROW_WEIGHT = 50

_BITS_PER_KEY = 64
_WORDS_PER_PAGE = 16
_BITS_PER_PAGE = 64 * _WORDS_PER_PAGE
_BROADCAST_BYTES_PER_PAGE = 200


def text_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(
        (column(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def digest(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash of ``content``, for use as a join or grouping key."""
    # Keep the key non-nullable, or Spark would recompute it for a null filter before each join.
    return coalesce(unhex(substring(sha2(content, 256), 1, 32)), lit(b""))


def task_total(frame: DataFrame, items: float, per_task: int) -> int:
    """Return the number of tasks needed for ``items``, but at least the session's shuffle partition count."""
    return max(
        int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(items / per_task),
    )


def with_result_columns(
    df: DataFrame, results: Column, input_columns: str = "*"
) -> DataFrame:
    """Select ``input_columns`` followed by the fields of the ``results`` struct, which replace same-named columns."""
    temp_column = f"results_{uuid.uuid4().hex}"
    combined = df.select(input_columns, results.alias(temp_column))
    return (
        combined.drop(*combined.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def wrap_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_columns``."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unwrap_rows(df: DataFrame, *results: Column | str) -> DataFrame:
    """Restore the input columns from the ``row`` struct and append ``results``."""
    return (
        with_result_columns(df, struct(*results), "row.*")
        if results
        else df.select("row.*")
    )


def with_group_aggregates(
    df: DataFrame, key: str, *aggregates: str, row_weight: int = 1
) -> DataFrame:
    """Add group ``aggregates`` to each row of a materialized DataFrame, without collecting a group in one task."""
    group_stats = materialize_key_counts(
        df.groupBy(key).agg(expr("count(1) AS count"), *map(expr, aggregates))
    )
    return salted_join(
        df,
        group_stats.frame.drop("count"),
        [key],
        counts=group_stats,
        row_weight=row_weight,
    )


def split_by_bloom_filter(
    df: DataFrame, key: str, lookup: Stored
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``lookup`` and definite non-matches.

    The lookup keys are hashed into a bitmap capped at the broadcast threshold. The false positive
    rate is about 1 in 64, and rises once there are too many keys for that cap.
    """
    max_pages = get_broadcast_threshold(df.sparkSession) // _BROADCAST_BYTES_PER_PAGE
    num_pages = max(
        1, min(max_pages, math.ceil(lookup.rows * _BITS_PER_KEY / _BITS_PER_PAGE))
    )
    slot = f"pmod(xxhash64({key}), {num_pages * _BITS_PER_PAGE}L)"
    position_columns = {
        "_slot": expr(slot),
        "_page": expr(f"{slot} div {_BITS_PER_PAGE}"),
    }
    word = f"int(_slot % {_BITS_PER_PAGE} div 64)"
    bit = "int(_slot % 64)"

    word_exprs = (
        f"bit_or(if({word} = {i}, shiftleft(1L, {bit}), 0L))"
        for i in range(_WORDS_PER_PAGE)
    )
    bitmap = (
        lookup.frame.withColumns(position_columns)
        .groupBy("_page")
        .agg(expr(f"array({', '.join(word_exprs)}) AS _words"))
    )
    probed = df.withColumns(position_columns).join(broadcast(bitmap), "_page", "left")
    is_set = expr(f"bit_get(_words[{word}], {bit}) <=> 1")
    return probed.filter(is_set).select(*df.columns), probed.filter(~is_set).select(
        *df.columns
    )


def sparse_left_join(df: DataFrame, lookup: Stored, key: str) -> DataFrame:
    """Left-join a ``lookup`` that matches only part of ``df``, shuffling only the rows that may match.

    Keys in ``lookup`` must be unique. Each side of the join has its own shuffle, so that
    adaptive query execution can split skewed keys.
    """
    candidates, unmatched = split_by_bloom_filter(df, key, lookup)
    return candidates.join(lookup.frame.hint("merge"), key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
