"""Format conversations as training sequences, with a loss mask aligned by byte offsets.

Each conversation is rendered in full and encoded once, so its token ids match those the model sees
at inference time. The assistant's text spans are then mapped to tokens by binary search.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from gradewell.functions.text import column
from gradewell.llm.arrays import each, to_list_array
from gradewell.llm.byte_bpe import TOKEN_ID_DTYPE, RANKS_FILE, ByteBpe
from gradewell.operators.joins import join_lookup
from gradewell.operators.running import SUM, OrderedRows
from gradewell.session import set_default_arrow_batch_size
from gradewell.workspace import materialize, estimate_task_count

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>"
SPECIAL_TOKENS = "<|endoftext|>", TURN_START, TEXT_START, TURN_END
# Longer conversations are split at turn boundaries, so no task has to hold one entirely in memory.
PART_CHARS = 1_000_000

_SPECIAL_TOKEN_LOOKAHEAD = (
    rf"(?=\\*(?:{'|'.join(re.escape(token[1:]) for token in SPECIAL_TOKENS)}))"
)
_TO_ESCAPE = re.compile(rf"<{_SPECIAL_TOKEN_LOOKAHEAD}")
_ESCAPED = re.compile(rf"<\\{_SPECIAL_TOKEN_LOOKAHEAD}")
_MARKER_CHARS = len(TURN_START + TEXT_START + TURN_END)
_ROWS_PER_BATCH = 256
_DIGESTS_TYPE = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_tokens long, loss_tokens long"
)

Turn = tuple[str, str]


def escape(text: str) -> str:
    """Insert a backslash after the ``<`` of each special token, including tokens that are already escaped."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


def parse_turns(formatted: str) -> list[Turn]:
    """Parse a rendered conversation back into (role, text) pairs."""
    turns = (
        turn.removeprefix(TURN_START).split(TEXT_START)
        for turn in formatted.split(TURN_END)[:-1]
    )
    return [(unescape(role), unescape(text)) for role, text in turns]


@dataclass(frozen=True)
class ChatFormat:
    """Chat template that renders turns as ``<turn>role<text>text</turn>``, escaping roles and texts.

    The markers are special tokens, so no token crosses a text boundary. The loss mask covers the
    texts of ``learned_roles``, plus their closing marker if ``learn_end`` is set.
    """

    tokenizer: ByteBpe
    learned_roles: Sequence[str] = ("assistant",)
    learn_end: bool = False

    @classmethod
    def load(
        cls, name: str = RANKS_FILE, folder: str | None = None, **options
    ) -> "ChatFormat":
        return cls(ByteBpe.load(name, folder, SPECIAL_TOKENS), **options)

    def render(self, turns: Iterable[Turn]) -> tuple[bytes, list[tuple[int, int]]]:
        """Return the formatted UTF-8 text and the byte spans included in the loss, in ascending order."""
        formatted, loss_spans = bytearray(), []
        for role, text in turns:
            formatted += f"{TURN_START}{escape(role)}{TEXT_START}".encode()
            start = len(formatted)
            formatted += f"{escape(text)}{TURN_END}".encode()
            if role in self.learned_roles:
                loss_spans.append(
                    (start, len(formatted) - (0 if self.learn_end else len(TURN_END)))
                )
        return bytes(formatted), loss_spans

    def _mask(self, ids: np.ndarray, loss_spans: list[tuple[int, int]]) -> np.ndarray:
        token_starts, token_stops = self.tokenizer.offsets(ids)
        span_starts, span_stops = np.array(loss_spans, np.int64).reshape(-1, 2).T
        mask = np.zeros(len(ids), bool)
        for start, stop in zip(
            token_stops.searchsorted(span_starts, "right"),
            token_starts.searchsorted(span_stops),
        ):
            mask[start:stop] = True
        return mask

    def encode(
        self, conversations: Iterable[Iterable[Turn]]
    ) -> list[tuple[str, np.ndarray, np.ndarray]]:
        """Return the formatted text, token ids and loss mask of each conversation."""
        texts, loss_spans = zip(*map(self.render, conversations))
        ids = [
            np.frombuffer(packed_ids, TOKEN_ID_DTYPE)
            for packed_ids in each(self.tokenizer.encode(pa.array(texts)))
        ]
        return list(
            zip(map(bytes.decode, texts), ids, map(self._mask, ids, loss_spans))
        )

    def learned_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode and unescape the tokens selected by the loss mask."""
        token_spans = np.flatnonzero(
            np.diff(mask, prepend=False, append=False)
        ).reshape(-1, 2)
        packed_ids = pa.array(
            [
                ids[start:stop].astype(TOKEN_ID_DTYPE).tobytes()
                for start, stop in token_spans
            ],
            pa.binary(),
        )
        return "".join(
            unescape(text.decode()) for text in each(self.tokenizer.decode(packed_ids))
        )


def _encode_turns(
    turns: DataFrame, keys: list[str], chat_format: ChatFormat, num_partitions: int
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH)
                texts, ids, masks = zip(
                    *chat_format.encode(
                        map(zip, each(rows["role"]), each(rows["text"]))
                    )
                )
                results = {
                    "formatted": texts,
                    "input_ids": to_list_array(ids, np.int32),
                    "loss_mask": to_list_array(masks, bool),
                }
                yield pa.record_batch({key: rows[key] for key in keys} | results)

    set_default_arrow_batch_size()
    sorted_turns = sort_array(
        collect_list(struct("unnumbered", "turn", "role", "text"))
    ).alias("turns")
    # Set the partition count explicitly: encoding is far more expensive than the data size suggests to Spark.
    grouped = turns.repartition(num_partitions, *keys).groupBy(*keys).agg(sorted_turns)
    schema = f"{grouped.select(*keys).schema.toDDL()}, formatted string, input_ids array<int>, loss_mask array<boolean>"
    return grouped.select(*keys, "turns.role", "turns.text").mapInArrow(
        encode_batches, schema
    )


def format_chats(
    turns: DataFrame,
    chat_format: ChatFormat,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Format and tokenise turns into one row per conversation.

    The output has ``conv_id``, ``formatted``, ``input_ids``, ``loss_mask``, ``part`` (0) and ``is_whole``.
    A conversation longer than ``PART_CHARS`` is split into several rows, which concatenate in ``part``
    order to exactly its text, ids and mask. Texts are never truncated. A null role or text is treated as
    empty. Turns are sorted by number, nulls last, with ties broken by role and text; duplicate rows are
    kept. Rows with a null id form one conversation. Empty input gives empty output, and other columns are ignored.
    """
    normalised_turns = turns.select(
        column(conversation).alias("conv_id"),
        column(turn).isNull().alias("unnumbered"),
        column(turn).alias("turn"),
        coalesce(make_valid_utf8(column(role)), lit("")).alias("role"),
        coalesce(make_valid_utf8(column(text)), lit("")).alias("text"),
    )
    turn_chars = length("role") + length("text") + _MARKER_CHARS
    num_partitions = estimate_task_count(normalised_turns)
    conversation_sizes = normalised_turns.groupBy("conv_id").agg(
        F.sum(turn_chars).alias("chars")
    )
    oversized_ids = materialize(
        conversation_sizes.filter(col("chars") > PART_CHARS).select("conv_id")
    )
    unsplit_turns = (
        join_lookup(
            normalised_turns, oversized_ids, ["conv_id"], "left_anti", null_safe=True
        )
        if oversized_ids.rows
        else normalised_turns
    )
    unsplit_chats = _encode_turns(
        unsplit_turns, ["conv_id"], chat_format, num_partitions
    ).withColumns({"part": lit(0), "is_whole": lit(True)})
    if not oversized_ids.rows:
        return unsplit_chats

    turns_to_split = join_lookup(
        normalised_turns, oversized_ids, ["conv_id"], "left_semi", null_safe=True
    )
    ordered = OrderedRows(
        turns_to_split, ["conv_id"], ["unnumbered", "turn", "role", "text"]
    )
    with_running_total = ordered.running(ordered.frame, "so_far", SUM, turn_chars)
    split_turns = with_running_total.withColumn(
        "part", floor((col("so_far") - turn_chars) / PART_CHARS).cast("int")
    )
    return unsplit_chats.unionByName(
        _encode_turns(
            split_turns, ["conv_id", "part"], chat_format, num_partitions
        ).withColumn("is_whole", lit(False))
    )


def _audit_conversation(chat_format: ChatFormat, parts: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = np.zeros(5, np.int64)
    for _, formatted, ids, mask in parts:
        turns, loss_text = parse_turns(formatted), chat_format.learned_text(ids, mask)
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        counts += len(turns), len(loss_text), len(formatted), len(ids), mask.sum()
    n_turns, loss_chars, *sizes = counts.tolist()
    return n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), *sizes


def audit_chats(formatted: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Compute counts and digests from the output of ``format_chats`` to verify its turns and loss masks.

    Per conversation, ``turns_sha256`` hashes every parsed role and text, each followed by a newline, and
    ``loss_sha256`` hashes the text selected by the loss mask. Parts of a split conversation are streamed in order.
    """

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for part in zip(batch["conv_id"], *map(each, batch.columns[1:]))
        )
        results = (
            (conv_id, *_audit_conversation(chat_format, conv_parts))
            for conv_id, conv_parts in groupby(parts, itemgetter(0))
        )
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(values) for values in zip(*rows)], names=column_names
            )

    schema = f"{formatted.select('conv_id').schema.toDDL()}, {_DIGESTS_TYPE}"
    column_names = [
        "conv_id",
        *(field.split()[0] for field in _DIGESTS_TYPE.split(",")),
    ]
    split_chats = (
        formatted.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    unsplit_chats, split_chats = (
        df.select("conv_id", "formatted", "input_ids", "loss_mask").mapInArrow(
            audit_batches, schema
        )
        for df in (formatted.filter("is_whole"), split_chats)
    )
    return unsplit_chats.union(split_chats)
