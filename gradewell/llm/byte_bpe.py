"""Byte-level BPE tokenizer loaded from a ranks file and backed by SentencePiece.

SentencePiece's BPE merges the lowest-ranked adjacent pair when each piece's score is its negated
rank. The model is therefore built directly from the vocabulary, without training: each byte maps to
a placeholder character, each token maps to the piece made of those characters, and normalisation is
disabled. Token ids are packed as little-endian unsigned 32-bit integers.
"""

import base64
import codecs
import os
import re
import struct
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewell.llm.arrays import (
    unflatten_binary,
    each,
    flatten_binary,
    map_texts,
    sizes_to_offsets,
    to_struct_array,
)
from gradewell.llm.rows import text_bytes, with_result_columns

FOLDER_VARIABLE = "TOKENIZER_DIR"
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenisation pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16. tiktoken treats them as other symbols when splitting.
NEWER_UNICODE_RANGES = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODE_SLICE_BYTES = 2 << 20
# Approximate memory limit at which a task clears its cache of encoded words.
MAX_CACHE_BYTES = 96 << 20

_PRE_TOKEN = regex.compile(
    re.sub(
        r"\\p\{[LN]\}",
        lambda match: f"[{match[0]}--[{NEWER_UNICODE_RANGES}]]",
        SPLIT_PATTERN,
    ),
    regex.VERSION1,
)
_ASCII_PRE_TOKEN = regex.compile(SPLIT_PATTERN)
# Words guaranteed to be one pre-token: an optional space, then Latin, Greek or Cyrillic letters, or digits.
_PLAIN_WORD = r"\A ?(?:[^\P{L}\x{500}-\x{10FFFF}]+|[0-9]+)\z"
_FIRST_CHARACTER = 0x100
# No piece contains this character, so merges never cross it and it encodes as the unknown piece.
_SEPARATOR = "|"
_PRE_TOKENS_PER_SENTENCE = 32
_CHARACTER_OF_BYTE = "".join(chr(_FIRST_CHARACTER + byte) for byte in range(256))
_BYTE_OF_CHARACTER = {
    ord(character): byte for byte, character in enumerate(_CHARACTER_OF_BYTE)
}
_BYTES_PER_CACHE_ENTRY = 130
# Lookup table for the UTF-8 lead bytes of all whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: bytes | int | float) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _bytes_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _CHARACTER_OF_BYTE)[0]


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a SentencePiece model in which piece ``n`` is the token of rank ``n``.

    Field numbers come from ``sentencepiece_model.proto``: a model has pieces (1), a trainer spec (2)
    and a normaliser spec (3), and each piece has a text (1), a score (2) and a type (3).
    """
    pieces = (
        _encode_protobuf_field(1, _bytes_to_piece(token).encode())
        + _encode_protobuf_field(2, -float(rank))
        for rank, token in enumerate(tokens)
    )
    unknown_piece = _encode_protobuf_field(1, b"<unk>") + _encode_protobuf_field(3, 2)
    model_type_bpe = _encode_protobuf_field(3, 2)
    whitespace_options = (
        _encode_protobuf_field(3, False)
        + _encode_protobuf_field(4, False)
        + _encode_protobuf_field(5, False)
    )
    normaliser_spec = _encode_protobuf_field(1, b"identity") + whitespace_options
    encoded_pieces = b"".join(
        _encode_protobuf_field(1, piece) for piece in chain(pieces, [unknown_piece])
    )
    return (
        encoded_pieces
        + _encode_protobuf_field(2, model_type_bpe)
        + _encode_protobuf_field(3, normaliser_spec)
    )


def _word_bounds(
    content: np.ndarray,
    text_bounds: np.ndarray,
    special_spans: Sequence[tuple[int, int]],
) -> np.ndarray:
    """Return context-independent pre-token boundaries, so each word can be pre-tokenised separately.

    Boundaries fall at the edges of texts and special tokens, before a space followed by
    non-whitespace, and between an ASCII letter and a following ASCII non-letter.
    """
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[text_bounds] = is_boundary[np.array(special_spans, np.int64)] = True
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_boundary[
        spaces[
            ~(_IS_WHITESPACE_LEAD_BYTE[content[spaces + 1]] | is_boundary[spaces + 1])
        ]
    ] = True
    is_letter = (content | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
    for start, stop in special_spans:
        is_boundary[start + 1 : stop] = False
    return np.flatnonzero(is_boundary)


def _pre_token_bounds(words: pa.BinaryArray) -> np.ndarray:
    """Return the split pattern's match boundaries as byte offsets into the concatenated words."""
    _, word_bounds = flatten_binary(words)
    indices_to_split = np.flatnonzero(
        ~each(pc.match_substring_regex(words.view(pa.string()), _PLAIN_WORD))
    )
    inner_bounds = []
    for word, offset in zip(
        each(words.take(indices_to_split)), word_bounds[indices_to_split].tolist()
    ):
        pattern = _ASCII_PRE_TOKEN if word.isascii() else _PRE_TOKEN
        for pre_token in pattern.findall(word.decode(errors="surrogateescape"))[:-1]:
            offset += len(pre_token.encode(errors="surrogateescape"))
            inner_bounds.append(offset)
    return np.sort(np.concatenate((word_bounds, np.array(inner_bounds, np.int64))))


def _batch_pre_tokens(content: np.ndarray, bounds: np.ndarray) -> list[str]:
    """Map pre-tokens to separator-terminated model characters, batched to reduce per-call overhead."""
    characters = np.insert(
        content + np.uint16(_FIRST_CHARACTER), bounds[1:], ord(_SEPARATOR)
    )
    text = characters.astype("<u2", copy=False).tobytes().decode("utf-16-le")
    starts = (bounds + np.arange(len(bounds)))[:-1:_PRE_TOKENS_PER_SENTENCE].tolist()
    return [text[start:stop] for start, stop in pairwise([*starts, len(text)])]


class ByteBpe:
    """Byte-level BPE tokenizer over a rank-ordered vocabulary, which must include all 256 single bytes.

    Each ``special`` string always encodes as one token. Special token ids start at the vocabulary's ``size``.
    """

    def __init__(self, tokens: Sequence[bytes], special: Sequence[str] = ()):
        if (
            len(set(tokens)) < len(tokens)
            or sum(len(token) == 1 for token in tokens) < 256
            or len(tokens) > 1 << 24
        ):
            raise ValueError(
                "a vocabulary holds all 256 bytes, no token twice, and at most 2**24 tokens"
            )
        self.size = len(tokens)
        self.model = serialise_model(tokens)
        self.special = list(map(str.encode, special))

    @classmethod
    def load(
        cls,
        name: str = RANKS_FILE,
        folder: str | None = None,
        special: Sequence[str] = (),
    ) -> "ByteBpe":
        """Load a file with one Base64 token and its rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``.

        Only the driver needs the file: the model is serialised to the executors with the tasks.
        """
        if not (folder := folder or os.environ.get(FOLDER_VARIABLE)):
            raise ValueError(
                f"name the folder that holds {name}, or set {FOLDER_VARIABLE}"
            )
        lines = map(bytes.split, Path(folder, name).read_bytes().strip().splitlines())
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens_by_rank) != list(range(len(tokens_by_rank))):
            raise ValueError(f"the ranks in {name} must count from 0 without gaps")
        return cls(
            [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))], special
        )

    def __getstate__(self) -> dict:
        return {"size": self.size, "model": self.model, "special": self.special}

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        pieces = self._processor.id_to_piece(list(range(self.size)))
        return pa.array(
            [piece.translate(_BYTE_OF_CHARACTER).encode("latin-1") for piece in pieces]
            + self.special
        )

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        return np.diff(flatten_binary(self._tokens)[1])

    @cached_property
    def _memo(self) -> "_Memo":
        return _Memo(
            {
                token: struct.pack("<I", token_id)
                for token_id, token in enumerate(self.special, self.size)
            }
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        (content, word_bounds), bounds = flatten_binary(words), _pre_token_bounds(words)
        encoded = self._processor.encode(
            _batch_pre_tokens(content, bounds), num_threads=1
        )
        ids = np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE)
        separators = np.flatnonzero(ids == self._processor.unk_id())
        id_bounds = (
            np.concatenate(([0], separators - np.arange(len(separators))))
            * TOKEN_ID_DTYPE.itemsize
        )
        return unflatten_binary(
            np.delete(ids, separators), id_bounds[np.searchsorted(bounds, word_bounds)]
        )

    def _special_spans(
        self, content: np.ndarray, text_bounds: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self.special:
            return []
        find_matches = re.compile(
            b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        ).finditer
        return [
            match.span()
            for bounds in pairwise(text_bounds.tolist())
            for match in find_matches(content.data, *bounds)
        ]

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each text as packed token ids. Each distinct word is tokenised once and then cached."""
        content, text_bounds = flatten_binary(texts)
        word_bounds = _word_bounds(
            content, text_bounds, self._special_spans(content, text_bounds)
        )
        words = unflatten_binary(content, word_bounds).dictionary_encode()
        encoded_words = self._memo.look_up(words.dictionary, self._encode_words)
        ids, id_bounds = flatten_binary(encoded_words.take(words.indices))
        return unflatten_binary(
            ids, id_bounds[np.searchsorted(word_bounds, text_bounds)]
        )

    def offsets(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and stop (exclusive) byte offsets of each token in one text."""
        bounds = sizes_to_offsets(self._token_sizes[ids])
        return bounds[:-1], bounds[1:]

    def decode(self, packed_ids: pa.BinaryArray) -> pa.BinaryArray:
        """Decode each row's packed token ids to bytes."""
        ids, id_bounds = flatten_binary(packed_ids)
        content, token_bounds = flatten_binary(
            self._tokens.take(ids.view(TOKEN_ID_DTYPE))
        )
        return unflatten_binary(
            content, token_bounds[id_bounds // TOKEN_ID_DTYPE.itemsize]
        )


class _Memo:
    """Per-task cache of token ids by word, reset to ``pinned_entries`` once it exceeds ``MAX_CACHE_BYTES``."""

    def __init__(self, pinned_entries: dict[bytes, bytes]):
        self._fixed = pinned_entries
        self._known = dict(pinned_entries)
        self._bytes = 0

    def look_up(
        self, words: pa.BinaryArray, encode: Callable[[pa.BinaryArray], pa.BinaryArray]
    ) -> pa.BinaryArray:
        if self._bytes > MAX_CACHE_BYTES:
            self._known, self._bytes = dict(self._fixed), 0
        keys = each(words)
        cached_ids = pa.array(list(map(self._known.get, keys)), pa.binary())
        if not cached_ids.null_count:
            return cached_ids
        is_cache_miss = cached_ids.is_null()
        encoded = encode(uncached_words := words.filter(is_cache_miss))
        self._known.update(zip(keys[each(is_cache_miss)], each(encoded)))
        self._bytes += (
            uncached_words.nbytes
            + encoded.nbytes
            + _BYTES_PER_CACHE_ENTRY * len(uncached_words)
        )
        return pc.replace_with_mask(cached_ids, is_cache_miss, encoded)


def encode_texts(
    docs: DataFrame,
    tokenizer: ByteBpe,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add packed ``token_ids`` and, with ``round_trip``, the output of ``decode_tokens`` in the same pass.

    Texts are never truncated, and a null or empty text yields no ids. Rows are encoded independently,
    so duplicate rows get identical ids and empty input gives empty output. Existing columns with the
    output names are overwritten.
    """

    def encode_batch(texts: pa.BinaryArray) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        return to_struct_array(
            {"token_ids": ids}
            | ({"decoded": tokenizer.decode(ids)} if round_trip else {})
        )

    schema = "token_ids binary, decoded binary" if round_trip else "token_ids binary"
    return with_result_columns(
        docs,
        map_texts(
            encode_batch, schema, text_bytes(text_column), size=ENCODE_SLICE_BYTES
        ),
    )


def decode_tokens(
    df: DataFrame, tokenizer: ByteBpe, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode the packed ids in ``ids_column`` into ``decoded``. Nulls yield empty bytes; unknown ids raise an error.

    The output is binary rather than string because a truncated sequence may end mid-character.
    """
    return with_result_columns(
        df,
        F.struct(
            map_texts(tokenizer.decode, "binary", text_bytes(ids_column)).alias(
                "decoded"
            )
        ),
    )


def unpack_ids(packed_ids: Column | str) -> Column:
    """Unpack token ids into an integer array. A null yields an empty array."""

    def unpack_batch(batch: pa.BinaryArray) -> pa.ListArray:
        ids, bounds = flatten_binary(batch)
        return pa.ListArray.from_arrays(
            bounds // TOKEN_ID_DTYPE.itemsize, ids.view(TOKEN_ID_DTYPE).astype(np.int32)
        )

    return map_texts(unpack_batch, "array<int>", text_bytes(packed_ids))
