"""Length-bucketed training batches, with bucket boundaries that minimise padding.

Every sequence is padded to its bucket's upper boundary, so training sees only one padded length per
bucket. Boundaries are computed by dynamic programming over the histogram of sequence lengths.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    rpad,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from gradewell.functions.text import column
from gradewell.llm.arrays import each, map_texts
from gradewell.llm.byte_bpe import ENCODE_SLICE_BYTES, TOKEN_ID_DTYPE, ByteBpe
from gradewell.llm.rows import task_total, text_bytes, unwrap_rows, wrap_rows
from gradewell.operators.joins import join_lookup, materialize_key_counts
from gradewell.operators.running import SLICE, SUM, OrderedRows
from gradewell.workspace import write_scratch

BUCKETS = 16
MAX_LENGTH = 2048
TOKEN_BUDGET = 65_536
ROWS_PER_TASK = 32_000
_CELLS_PER_TASK = 8
_CELL_KEYS = ["bucket", "cell"]


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending upper boundaries that minimise total padding.

    ``histogram`` maps each length to its sequence count. The optimal start of the last bucket is
    non-decreasing in its end, so each additional bucket is solved by divide and conquer.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.array(
        [0, *accumulate(histogram[length] for length in lengths)], np.int64
    )
    costs = cumulative_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(cumulative_counts), np.int64)]
    for _ in range(min(buckets, len(lengths)) - 1):
        prev_costs = costs
        costs = np.zeros_like(cumulative_counts)
        best_starts = np.zeros_like(cumulative_counts)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            min_end, max_end, min_start, max_start = stack.pop()
            if min_end <= max_end:
                end = (min_end + max_end) // 2
                candidate_starts = slice(min_start, min(max_start, end - 1) + 1)
                candidate_costs = (
                    prev_costs[candidate_starts]
                    + (cumulative_counts[end] - cumulative_counts[candidate_starts])
                    * lengths[end - 1]
                )
                best = int(candidate_costs.argmin())
                costs[end], best_starts[end] = candidate_costs[best], min_start + best
                stack += (min_end, end - 1, min_start, min_start + best), (
                    end + 1,
                    max_end,
                    min_start + best,
                    max_start,
                )
        backpointers.append(best_starts)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _lookup_by_bucket(values: Sequence[int]) -> Column:
    return array(*(lit(value).cast("long") for value in values))[col("bucket")]


def _number_rows_in_cells(df: DataFrame, max_cell_size: int) -> DataFrame:
    """Add ``number``, from 1 to each cell's ``count``. Cells skewed by tied rows are split across tasks."""
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*_CELL_KEYS).orderBy("draw"))
        .cast("long")
    )
    if max_cell_size <= ROWS_PER_TASK:
        return df.withColumn("number", row_number)
    is_skewed = col("count") > ROWS_PER_TASK
    skewed_rows = OrderedRows(
        df.filter(is_skewed).withColumn("origin", spark_partition_id()),
        _CELL_KEYS,
        ["draw", "origin"],
    )
    skewed_numbered = skewed_rows.running(
        skewed_rows.frame, "number", SUM, lit(1)
    ).drop("origin", SLICE)
    return (
        df.filter(~is_skewed)
        .withColumn("number", row_number)
        .unionByName(skewed_numbered)
    )


def _rank_within_buckets(df: DataFrame, bucket_sizes: Sequence[int]) -> DataFrame:
    """Add a zero-based ``rank`` per ``bucket``, ordered by ``draw``. Buckets of any size are split into even cells."""
    total_rows = max(1, sum(bucket_sizes))
    num_cells = _CELLS_PER_TASK * task_total(df, total_rows, ROWS_PER_TASK)
    cell_widths = [
        (1 << 62) // max(1, size * num_cells // total_rows) + 1 for size in bucket_sizes
    ]
    with_cells = df.withColumn(
        "cell", call_function("div", col("draw"), _lookup_by_bucket(cell_widths))
    )
    cell_offset = expr(
        "sum(count) OVER (PARTITION BY bucket ORDER BY cell) - count AS earlier"
    )
    offsets = materialize_key_counts(
        with_cells.groupBy(*_CELL_KEYS).count().select("*", cell_offset)
    )
    numbered = _number_rows_in_cells(
        join_lookup(with_cells, offsets, _CELL_KEYS, "inner"),
        offsets.metrics["largest"],
    )
    return numbered.withColumn("rank", expr("earlier + number - 1"))


def batch_by_length(
    sequences: DataFrame,
    key_columns: Sequence[str],
    length_column: str = "n_tokens",
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` to every sequence.

    A batch holds as many padded rows from one bucket as fit in ``token_budget``; only a bucket's last
    batch may be partial. Batch ids and slots are contiguous from 0. Rows are assigned by a hash of
    ``seed`` and ``key_columns``, so the result does not depend on partitioning; any number of rows
    with the same hash get adjacent slots. A null or empty sequence counts as one token, and one that
    exceeds the budget raises ``ValueError``. Empty input returns an empty result, and existing columns
    with the output names are replaced.
    """
    if min(buckets, token_budget) < 1:
        raise ValueError("buckets and token_budget must be positive")
    shuffle_key = shiftrightunsigned(xxhash64(lit(seed), *map(column, key_columns)), 2)
    wrapped = wrap_rows(
        sequences, length=greatest(column(length_column), lit(1)), draw=shuffle_key
    )
    histogram = dict(
        wrapped.groupBy(least("length", lit(token_budget + 1))).count().collect()
    )
    if token_budget + 1 in histogram:
        raise ValueError(
            f"{histogram[token_budget + 1]} sequences exceed the budget of {token_budget} tokens"
        )

    boundaries = optimal_boundaries(histogram, buckets) or [1]
    bucket_counts = Counter()
    for length, count in histogram.items():
        bucket_counts[bisect_left(boundaries, length)] += count
    bucket_sizes = [bucket_counts[bucket] for bucket in range(len(boundaries))]
    capacities = [token_budget // boundary for boundary in boundaries]
    batch_offsets = [
        0,
        *accumulate(
            math.ceil(size / capacity)
            for size, capacity in zip(bucket_sizes, capacities)
        ),
    ]

    cases = " ".join(
        f"WHEN length <= {boundary} THEN {bucket}"
        for bucket, boundary in enumerate(boundaries)
    )
    bucketed = wrapped.withColumn("bucket", expr(f"CASE {cases} END"))
    ranked = _rank_within_buckets(bucketed, bucket_sizes).withColumn(
        "capacity", _lookup_by_bucket(capacities)
    )
    return unwrap_rows(
        ranked,
        "bucket",
        _lookup_by_bucket(boundaries).cast("int").alias("padded_length"),
        (_lookup_by_bucket(batch_offsets) + expr("rank div capacity")).alias(
            "batch_id"
        ),
        expr("int(rank % capacity) AS slot"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    id_column: str = "doc_id",
    text: str = "text",
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Tokenise the documents and assign them to batches without dropping any tokens.

    An end-of-text token, the first id after the vocabulary, is appended to each document, so a null or
    empty text yields only that token. Long documents are split into numbered pieces of ``max_length``.
    Returns one row per piece: the id, ``piece``, ``n_tokens``, the packed ``token_ids`` and the columns
    added by ``batch_by_length``. Rows with null or duplicate ids are packed normally. Empty input
    returns an empty result, and other columns are ignored.
    """
    if not 1 <= max_length <= token_budget:
        raise ValueError("max_length must be positive and within token_budget")
    end_of_text = np.array(tokenizer.size, TOKEN_ID_DTYPE).tobytes()
    bytes_per_piece = max_length * TOKEN_ID_DTYPE.itemsize

    def encode_and_split(texts: pa.BinaryArray) -> pa.ListArray:
        encoded_docs = (ids + end_of_text for ids in each(tokenizer.encode(texts)))
        return pa.array(
            [
                [
                    ids[offset : offset + bytes_per_piece]
                    for offset in range(0, len(ids), bytes_per_piece)
                ]
                for ids in encoded_docs
            ]
        )

    pieces = map_texts(
        encode_and_split, "array<binary>", text_bytes(text), size=ENCODE_SLICE_BYTES
    )
    split_docs = docs.select(column(id_column).alias("id"), pieces.alias("pieces"))
    sequences = split_docs.selectExpr(
        "id", "posexplode(pieces) AS (piece, token_ids)"
    ).selectExpr(
        "id",
        "piece",
        f"int(length(token_ids) div {TOKEN_ID_DTYPE.itemsize}) AS n_tokens",
        "token_ids",
    )
    stored = write_scratch(sequences.withColumn("content", xxhash64("token_ids"))).frame
    batched = batch_by_length(
        stored,
        ["id", "piece", "content"],
        buckets=buckets,
        token_budget=token_budget,
        seed=seed,
    )
    return batched.drop("content").withColumnRenamed("id", id_column)


def build_padded_batches(packed: DataFrame, pad_id: int) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per batch, with ``lengths`` and a packed, padded ``token_ids`` matrix."""
    padded_ids = rpad(
        "token_ids",
        col("padded_length") * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    sorted_rows = sort_array(
        collect_list(struct("slot", "n_tokens", padded_ids.alias("ids")))
    ).alias("rows")
    matrix = array_join(col("rows.ids").cast("array<string>"), "").cast("binary")
    batches = packed.groupBy("batch_id", "padded_length").agg(sorted_rows)
    return batches.select(
        "batch_id",
        "padded_length",
        col("rows.n_tokens").alias("lengths"),
        matrix.alias("token_ids"),
    )
