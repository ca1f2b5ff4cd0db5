"""Exact substring deduplication (Lee et al. 2022) using a distributed merge sort of suffixes.

1. ``anchors`` samples about one suffix in 130 without missing any repeats. Suffixes whose leading
   bytes (the core) are unique in the corpus cannot match and are dropped. Suffixes with identical
   surrounding segments match in full, so only one representative is sorted.
2. Each task sorts its suffixes and sends one front-coded run to each owner (merge partition).
   Partitioning by core hash co-locates all possible matches and needs no range boundaries.
3. Each owner merges its runs with a loser tree and derives the repeats from the common prefixes.

Skewed cores that are too frequent for one partition are handled separately. Their distinct segments
are searched recursively as texts, with longer cores, until each core is rare or spans a whole window.

A byte length cannot guarantee a word count, so word windows can optionally be searched as well:
windows with a repeated core are counted by digest. When only flagging texts that contain a repeat,
it is enough to check the cores of texts in which the suffix sort found none.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    size,
    when,
    xxhash64,
)

from gradewell.functions.text import column
from gradewell.llm.anchors import ANCHORS_TYPE, AnchorFinder
from gradewell.llm.arrays import each, map_texts
from gradewell.llm.rows import (
    sparse_left_join,
    digest,
    split_by_bloom_filter,
    task_total,
    text_bytes,
    unwrap_rows,
    wrap_rows,
)
from gradewell.llm.suffix_runs import (
    Suffix,
    decode_run,
    encode_run,
    merge_runs,
    iter_repeated_spans,
)
from gradewell.llm.word_windows import SEGMENTS_TYPE, window_digests, word_stretches
from gradewell.operators.joins import materialize_key_counts, salted_join
from gradewell.workspace import (
    Stored,
    materialize,
    ensure_min_partitions,
    write_scratch,
)

MIN_LENGTH = 400
MIN_PASSAGE_WORDS = 51
SUFFIXES_PER_SENDER = 100_000
SUFFIXES_PER_OWNER = 200_000
# Maximum number of suffixes with the same core that are sent to one merge partition.
SUFFIXES_PER_CORE = 8192

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_ROWS_PER_BATCH = 10_000


def _iter_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Suffix]]:
    for batch in batches:
        anchors = zip(
            *(
                field.to_numpy().tolist()
                for field in batch["anchors"].flatten().flatten()
            )
        )
        counts = batch["anchors"].value_lengths().to_numpy().tolist()
        for key, text, count in zip(each(batch["key"]), each(batch["text"]), counts):
            for core, start, anchor, stop in islice(anchors, count):
                yield core, Suffix(
                    text[anchor:stop], text[start:anchor][::-1], key, anchor
                )


def _build_sorted_runs(
    owners: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    suffixes = _iter_suffixes(batches)
    while chunk := list(islice(suffixes, SUFFIXES_PER_SENDER)):
        by_owner = defaultdict(list)
        for core, suffix in chunk:
            by_owner[(core >> 16) % owners].append(suffix)
        runs = [encode_run(sorted(run)) for run in by_owner.values()]
        yield pa.record_batch(
            {"owner": pa.array(list(by_owner), pa.int32()), "run": runs}
        )


def _to_record_batches(
    rows: Iterator[tuple], **types: pa.DataType
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=pa.schema(types))


def _find_repeats_in_runs(
    core_length: int, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merged = merge_runs(
        [decode_run(run) for batch in batches for run in each(batch["run"])]
    )
    repeats = iter_repeated_spans(merged, core_length, length)
    return _to_record_batches(
        repeats, key=pa.binary(), start=pa.int32(), stop=pa.int32()
    )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (key, position - len(behind), behind[::-1] + ahead)
        for _, (ahead, behind, key, position) in _iter_suffixes(batches)
    )
    return _to_record_batches(
        rows, source=pa.binary(), shift=pa.int32(), text=pa.binary()
    )


def _with_anchors(
    texts: DataFrame,
    anchors: DataFrame,
    fields: str = "core, start, anchor, stop",
    *,
    every_row: bool = False,
) -> DataFrame:
    """Inner-join texts to their lists of ``anchors``, deduplicating by key unless ``every_row`` is set."""
    # Use collect_set because duplicate rows share a key and each row should get every anchor only once.
    anchors_agg = expr(f"collect_set(struct({fields})) AS anchors")
    anchors_by_key = materialize(anchors.groupBy("key").agg(anchors_agg))
    candidates = split_by_bloom_filter(texts, "key", anchors_by_key)[0]
    return (candidates if every_row else candidates.dropDuplicates(["key"])).join(
        anchors_by_key.frame.hint("merge"), "key"
    )


def _find_frequent_segment_spans(
    anchored: DataFrame, length: int, reach: int
) -> DataFrame:
    segments = anchored.mapInArrow(_stretches, "source binary, shift int, text binary")
    segments = write_scratch(segments.withColumn("key", digest(col("text")))).frame
    spans = _find_repeated_spans(
        ensure_min_partitions(segments.select("key", "text")),
        length,
        max(1, reach // 16),
    )
    spans_with_offsets = segments.drop("text").join(spans.hint("merge"), "key")
    return spans_with_offsets.selectExpr(
        "source AS key", "shift + start AS start", "shift + stop AS stop"
    )


def _deduplicate_segments(anchor_arrays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``first`` location and ``count`` of each segment whose core may repeat, and the spans of duplicates."""
    repeated_cores = materialize(
        anchor_arrays.selectExpr("explode(core) AS core")
        .groupBy("core")
        .count()
        .filter("count > 1")
    )
    anchors = anchor_arrays.selectExpr(
        "key", "inline(arrays_zip(core, content, start, anchor, stop))"
    )
    anchors = split_by_bloom_filter(anchors, "core", repeated_cores)[0]
    aggregations = expr("count(1) AS count"), expr(
        "min(struct(key, start, anchor, stop)) AS first"
    )
    segment_counts = materialize_key_counts(
        anchors.groupBy("core", "content").agg(*aggregations)
    )
    duplicate_keys = segment_counts.frame.filter("count > 1").select("core", "content")
    duplicates = salted_join(
        anchors, duplicate_keys, ["core", "content"], counts=segment_counts
    )
    return segment_counts.frame, duplicates.select("key", "start", "stop")


def _find_repeated_spans(texts: DataFrame, length: int, reach: int) -> DataFrame:
    """Return spans (``key``, ``start``, ``stop``) that together cover exactly the repeated windows of ``texts``."""
    anchors_col = map_texts(
        lambda batch: AnchorFinder(length, reach).find(batch), ANCHORS_TYPE, col("text")
    )
    anchor_arrays = write_scratch(
        texts.select("key", anchors_col.alias("found")).select("key", "found.*")
    ).frame
    cycle_spans = anchor_arrays.selectExpr(
        "key", "inline(arrays_zip(cycle_start, cycle_stop)) AS (start, stop)"
    )
    distinct_segments, duplicate_spans = _deduplicate_segments(anchor_arrays)

    # Skip cores whose segments are all duplicated: their bytes are already covered, so sorting adds nothing.
    core_stats = distinct_segments.groupBy("core").agg(
        expr("count(1) AS count"), expr("min(count) AS fewest_copies")
    )
    is_frequent = col("count") > SUFFIXES_PER_CORE if reach > 1 else lit(False)
    cores = materialize_key_counts(
        core_stats.filter("count > 1 AND fewest_copies = 1").drop("fewest_copies"),
        suffixes=F.sum(when(~is_frequent, col("count"))),
        frequent=count_if(is_frequent),
    )
    candidates = salted_join(
        distinct_segments.select("core", "first.*"), cores.frame, ["core"], counts=cores
    )

    spans = cycle_spans.union(duplicate_spans)
    if cores.metrics["suffixes"]:
        owners = task_total(texts, cores.metrics["suffixes"], SUFFIXES_PER_OWNER)
        anchored = _with_anchors(texts, candidates.filter(~is_frequent))
        runs = anchored.mapInArrow(
            partial(_build_sorted_runs, owners), "owner int, run binary"
        )
        find_repeats = partial(_find_repeats_in_runs, length - reach + 1, length)
        spans = spans.union(
            runs.repartitionById(owners, "owner").mapInArrow(
                find_repeats, "key binary, start int, stop int"
            )
        )
    if cores.metrics["frequent"]:
        spans = spans.union(
            _find_frequent_segment_spans(
                _with_anchors(texts, candidates.filter(is_frequent)), length, reach
            )
        )
    return spans


def _merge_overlapping_spans(sorted_spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans within each list."""
    rows = sorted_spans.value_parent_indices().to_numpy()
    start, stop = (
        rows << 32 | field.to_numpy() for field in sorted_spans.flatten().flatten()
    )
    running_max_stop = np.maximum.accumulate(stop)
    group_starts = np.flatnonzero(start > np.concatenate(([-1], running_max_stop[:-1])))
    bounds = start[group_starts].astype(np.int32), np.maximum.reduceat(
        stop, group_starts
    ).astype(np.int32)
    offsets = np.searchsorted(
        rows[group_starts], np.arange(len(sorted_spans) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(bounds, names=["start", "stop"])
    )


def _merge_spans_by_key(spans: DataFrame, *group_cols: Column) -> DataFrame:
    grouped = spans.groupBy("key", *group_cols).agg(
        expr("sort_array(collect_set(struct(start, stop))) AS spans")
    )
    return grouped.select(
        "key", arrow_udf(_merge_overlapping_spans, _SPANS_TYPE)("spans").alias("spans")
    )


def _hash_word_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        (key, *window)
        for batch in batches
        for key, text, anchors in zip(
            each(batch["key"]), each(batch["text"]), batch["anchors"]
        )
        for window in window_digests(
            text, width, zip(*(field.to_pylist() for field in anchors.values.flatten()))
        )
    )
    return _to_record_batches(
        rows, key=pa.binary(), words=pa.binary(), start=pa.int32(), stop=pa.int32()
    )


def _find_repeated_word_spans(
    texts: DataFrame, width: int, settled: Stored | None = None
) -> DataFrame:
    """Return the span (``key``, ``start``, ``stop``) of each repeated window of ``width`` words.

    Texts that already have ``spans`` in ``settled`` count as occurrences, but their own windows may be omitted.
    """
    segments_col = map_texts(partial(word_stretches, width), SEGMENTS_TYPE, col("text"))
    segment_arrays = write_scratch(
        texts.select("key", segments_col.alias("found"))
    ).frame
    segments = segment_arrays.selectExpr("key", "inline(found)")
    count_agg = expr("sum(1 + int(recurs)) AS count")
    if settled is None:
        core_counts = segments.groupBy("core").agg(count_agg)
    else:
        flagged = sparse_left_join(segment_arrays, settled, "key").selectExpr(
            "spans IS NULL AS wanted", "inline(found)"
        )
        core_counts = (
            flagged.groupBy("core")
            .agg(count_agg, expr("any(wanted) AS wanted"))
            .filter("wanted")
            .drop("wanted")
        )
    cores = materialize_key_counts(core_counts.filter("count > 1"))
    candidates = salted_join(
        split_by_bloom_filter(segments, "core", cores)[0],
        cores.frame,
        ["core"],
        counts=cores,
    )

    anchored = _with_anchors(texts, candidates, "first, last", every_row=True)
    windows = anchored.mapInArrow(
        partial(_hash_word_windows, width),
        "key binary, words binary, start int, stop int",
    )
    windows = write_scratch(windows).frame
    repeated = materialize_key_counts(
        windows.groupBy("words").count().filter("count > 1")
    )
    return salted_join(
        split_by_bloom_filter(windows, "words", repeated)[0],
        repeated.frame,
        ["words"],
        counts=repeated,
    )


def _mark_repeated_spans(
    docs: DataFrame,
    id_column: str,
    text: str,
    min_length: int,
    min_words: int | None = None,
    flag_words: int | None = None,
) -> DataFrame:
    if not 1 <= min_length <= 1 << 20:
        raise ValueError("min_length must be from 1 byte to 1 MiB")
    for name, width in (("min_words", min_words), ("flag_words", flag_words)):
        if width is not None and width < 3:
            raise ValueError(f"{name} must be at least 3")
    # The id only salts the key, so that duplicates of one text are spread across tasks.
    key = digest(
        concat(
            text_bytes(xxhash64(column(id_column)).cast("string")),
            lit(b":"),
            text_bytes(text),
        )
    )
    texts = docs.select(key.alias("key"), text_bytes(text).alias("text"))
    spans = _find_repeated_spans(texts, min_length, reach=max(1, min_length * 16 // 25))
    if min_words is not None:
        # Merge per block first, so that a long text never collects an array with one span per word.
        block_spans = _merge_spans_by_key(
            _find_repeated_word_spans(texts, min_words), expr("start div 65536")
        )
        spans = spans.union(block_spans.selectExpr("key", "inline(spans)"))
    spans_by_key = materialize(_merge_spans_by_key(spans))
    spans_or_empty = coalesce("spans", array().cast(_SPANS_TYPE))
    if flag_words is not None:
        flagged = (
            _find_repeated_word_spans(texts, flag_words, settled=spans_by_key)
            .select("key")
            .distinct()
        )
        spans_by_key = materialize(
            spans_by_key.frame.join(flagged, "key", "full").select(
                "key", spans_or_empty.alias("spans")
            )
        )
    marked = sparse_left_join(wrap_rows(docs, key=key), spans_by_key, "key")
    return marked.select(
        "row",
        spans_or_empty.alias("repeated_spans"),
        expr("spans IS NOT NULL AS has_repeat"),
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_from_text(content: bytes, bounds: list[int]) -> bytes:
        offsets = iter([0, *bounds, len(content)])
        parts = (content[start:stop] for start, stop in zip(offsets, offsets))
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        flat_bounds = np.column_stack(
            [field.to_numpy() for field in span_lists.flatten().flatten()]
        ).ravel()
        by_text = np.split(
            flat_bounds, 2 * np.cumsum(span_lists.value_lengths().to_numpy())[:-1]
        )
        cleaned = [
            remove_from_text(content, bounds.tolist()) if len(bounds) else content
            for content, bounds in zip(each(texts), by_text)
        ]
        return pa.array(cleaned, texts.type)

    # Pass null for texts without spans to avoid serializing them to Python and back.
    content = text_bytes(text)
    cleaned = arrow_udf(remove_from_batch, "binary").asNondeterministic()(
        when(size(spans) > 0, content), spans
    )
    return coalesce(cleaned, content)


def mark_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_length: int = MIN_LENGTH,
    flag_words: int | None = None,
) -> DataFrame:
    """Add ``repeated_spans`` and ``kept_bytes`` (the text with those spans removed).

    Spans are the maximal ranges ``[start, stop)`` of UTF-8 bytes covered by substrings of
    ``min_length`` bytes that also occur elsewhere, in the same text or another. All occurrences
    count, including overlapping ones, so duplicate rows match each other regardless of their ids.
    Texts are searched in full at any length; null is treated as empty, and texts that are too short
    have no spans. Empty input yields empty output. Existing columns with the output names are replaced.

    ``flag_words`` adds ``has_repeat``: whether the text has a span or a repeated sequence of that many
    words, regardless of byte length. It does not affect the spans. The flagged texts are those that
    ``remove_repeated_passages`` modifies when given the same value as ``min_words``.
    """
    kept_bytes = _remove_spans(
        col("row")[text], col("repeated_spans"), whole_characters=False
    )
    marked = _mark_repeated_spans(
        docs, id_column, text, min_length, flag_words=flag_words
    )
    flag_cols = [] if flag_words is None else ["has_repeat"]
    return unwrap_rows(
        marked, "repeated_spans", kept_bytes.alias("kept_bytes"), *flag_cols
    )


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_length: int = MIN_LENGTH,
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by ``mark_repeated_passages``, along with any multi-byte character they split.

    With ``min_words``, also remove every repeated sequence of that many words, regardless of byte
    length. Words are separated by any run of ASCII whitespace; the first and last word may be
    attached to other text by punctuation, as around a quotation.

    All rows are kept, even if their text becomes empty. Null texts and all other columns are unchanged.
    """
    original = col("row")[text]
    cleaned = _remove_spans(
        original, col("repeated_spans"), whole_characters=True
    ).cast("string")
    result = _mark_repeated_spans(
        docs, id_column, text, min_length, min_words
    ).withColumn("left", when(original.isNotNull(), cleaned))
    return unwrap_rows(
        result.select(col("row").withField(f"`{text}`", col("left")).alias("row"))
    )
