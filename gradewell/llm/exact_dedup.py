"""Exact deduplication by exchanging Golomb-coded fingerprints (Sanders, Schlag and Müller 2013).

1. Each partition sorts short fingerprints of its texts and sends each fingerprint range to the
   partition that owns it, encoded in two or three bytes per document.
2. The owner replies to each message with a bitmap of the fingerprints it received more than once.
3. Only the flagged documents are duplicate candidates. Only these are shuffled and compared byte
   by byte, so a hash collision adds a little work but never drops a unique document.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from gradewell.functions.text import column
from gradewell.llm.arrays import each
from gradewell.llm.golomb import decode_sorted, encode_sorted
from gradewell.llm.rows import (
    TEXT_ROW_WEIGHT,
    split_by_bloom_filter,
    task_total,
    text_bytes,
    unwrap_rows,
    wrap_rows,
)
from gradewell.operators.joins import salted_join
from gradewell.workspace import Stored, checkpoint, materialize

FINGERPRINTS_PER_TASK = 4_000_000
# Fingerprint bits beyond those needed to number the documents: one in 2**10 unique texts is a false positive.
SPARE_BITS = 10


def _encode_fingerprint_messages(
    owner_width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fingerprints = np.concatenate(
        [np.empty(0, np.int64), *(batch["fingerprint"].to_numpy() for batch in batches)]
    )
    if not len(fingerprints):
        return
    # Two copies are enough to detect a duplicate; the cap stops a hot key from overloading its owner.
    distinct, counts = np.unique(fingerprints, return_counts=True)
    owners, range_offsets = np.divmod(
        np.repeat(distinct, np.minimum(counts, 2)), owner_width
    )
    distinct_owners, starts, sizes = np.unique(
        owners, return_index=True, return_counts=True
    )
    payloads = [
        encode_sorted(range_offsets[start : start + size])
        for start, size in zip(starts, sizes)
    ]
    senders = np.full(len(payloads), TaskContext.get().partitionId())
    yield pa.record_batch(
        {"sender": senders, "owner": distinct_owners, "size": sizes, "code": payloads}
    )


def _decode_fingerprint_messages(messages: pa.RecordBatch) -> list[np.ndarray]:
    return list(map(decode_sorted, each(messages["code"]), each(messages["size"])))


def _build_duplicate_bitmaps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (message_batches := list(batches)):
        return
    messages = pa.concat_batches(message_batches)
    _, inverse_indices, counts = np.unique(
        np.concatenate(_decode_fingerprint_messages(messages)),
        return_inverse=True,
        return_counts=True,
    )
    is_duplicate = (counts > 1)[inverse_indices]
    bounds = [0, *np.cumsum(each(messages["size"]))]
    bitmaps = [
        np.packbits(is_duplicate[start:stop]).tobytes()
        for start, stop in pairwise(bounds)
    ]
    yield messages.select(["sender", "owner"]).append_column(
        "bitmap", pa.array(bitmaps)
    )


def _decode_duplicate_bitmaps(
    owner_width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        duplicates = [
            owner * owner_width
            + range_offsets[
                np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
            ]
            for owner, range_offsets, bitmap in zip(
                each(batch["owner"]),
                _decode_fingerprint_messages(batch),
                each(batch["bitmap"]),
            )
        ]
        yield pa.record_batch({"fingerprint": np.unique(np.concatenate(duplicates))})


def find_duplicate_fingerprints(
    fingerprints: DataFrame, num_rows: int, num_bits: int
) -> Stored:
    """Return the ``fingerprint`` values duplicated among ``num_rows`` rows. Values must be below ``2**num_bits``."""
    num_partitions = task_total(fingerprints, num_rows, FINGERPRINTS_PER_TASK)
    owner_width = -(-(1 << num_bits) // num_partitions)
    # Use no more senders than owners, so messages stay long enough to compress at any corpus size.
    senders = fingerprints.coalesce(num_partitions)
    messages = senders.mapInArrow(
        partial(_encode_fingerprint_messages, owner_width),
        "sender long, owner long, size long, code binary",
    )
    checkpointed_messages = checkpoint(messages)
    messages_by_owner = checkpointed_messages.repartitionById(
        num_partitions, col("owner").cast("int")
    )
    bitmaps = messages_by_owner.mapInArrow(
        _build_duplicate_bitmaps, "sender long, owner long, bitmap binary"
    )
    with_bitmaps = checkpointed_messages.join(
        bitmaps.hint("merge"), ["sender", "owner"]
    )
    return materialize(
        with_bitmaps.mapInArrow(
            partial(_decode_duplicate_bitmaps, owner_width), "fingerprint long"
        )
    )


def _verify_candidates(candidates: DataFrame, text_column: str) -> DataFrame:
    with_row_ids = checkpoint(
        candidates.withColumn("copy", monotonically_increasing_id())
    )
    content = text_bytes(col("row")[text_column])
    groups = with_row_ids.groupBy(content.alias("content")).agg(
        F.max("fingerprint").alias("fingerprint"),
        F.max(struct("id", "copy")).alias("keeper"),
        count("*").alias("group_size"),
    )
    matched = salted_join(
        with_row_ids, groups, ["fingerprint"], row_weight=TEXT_ROW_WEIGHT
    ).filter(content == col("content"))
    return matched.selectExpr(
        "row", "keeper.id AS keep_id", "group_size", "copy = keeper.copy AS kept"
    )


def _resolve_duplicates(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    num_rows = docs.count()
    num_bits = min(62, max(1, num_rows.bit_length() + SPARE_BITS))
    fingerprint = shiftrightunsigned(xxhash64(text_bytes(text_column)), 64 - num_bits)
    fingerprinted = wrap_rows(docs, id=column(id_column), fingerprint=fingerprint)
    # Tasks keep no state between stages, so candidates are looked up by fingerprint rather than by position.
    candidates, unique_docs = split_by_bloom_filter(
        fingerprinted,
        "fingerprint",
        find_duplicate_fingerprints(
            fingerprinted.select("fingerprint"), num_rows, num_bits
        ),
    )
    singletons = unique_docs.selectExpr(
        "row", "id AS keep_id", "1L AS group_size", "true AS kept"
    )
    return _verify_candidates(candidates, text_column).unionByName(singletons)


def mark_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row; among identical texts the largest id is kept.

    Texts are compared in full without normalisation, and a null text equals an empty one. Null ids
    sort lowest. Exactly one row per group is kept, even with tied ids or duplicate rows. Empty input
    gives empty output, and existing columns with the output names are overwritten.
    """
    return unwrap_rows(
        _resolve_duplicates(docs, id_column, text_column),
        "keep_id",
        "group_size",
        "kept",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with their columns unchanged."""
    return unwrap_rows(_resolve_duplicates(docs, id_column, text_column).filter("kept"))
