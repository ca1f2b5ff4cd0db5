"""Sliding windows with a fixed word count and a variable byte length.

As in ``anchors``, each window has a content-defined core (a minimizer): the word n-gram with the
smallest hash, excluding the window's first and last word. A window can repeat only if its core does.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from xxhash import xxh3_64_intdigest

from gradewell.llm.anchors import sliding_minimum
from gradewell.llm.arrays import each, sizes_to_offsets, splitmix64_mix, to_struct_array

SEGMENTS_TYPE = "array<struct<core: long, first: int, last: int, recurs: boolean>>"

_HASH_BASE = 0x9E3779B97F4A7C15
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_POSITION_MASK = np.uint64((1 << 32) - 1)
_WORD = re.compile(rb"\S+")
_BARE_WORD = regex.compile(r"\w+(?:['’-]\w+)*")


def _hash_words(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, deterministic across tasks, and the word count of each text."""
    contents = each(texts)
    joined = b" ".join([b"", *contents, b" " * 7])
    content = np.frombuffer(joined, np.uint8)
    is_space = (content == 0x20) | (content >= 0x09) & (content <= 0x0D)
    starts, stops = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T

    # Read words of up to 16 bytes as one or two integers, so only longer words allocate Python objects.
    sizes = stops - starts
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    hashes = uint64_view[starts] & _BYTE_PREFIX_MASKS.take(sizes, mode="clip")
    over_8_bytes = np.flatnonzero(sizes > 8)
    hashes[over_8_bytes] += splitmix64_mix(
        uint64_view[stops[over_8_bytes] - 8]
    ) * sizes[over_8_bytes].astype(np.uint64)
    over_16_bytes = over_8_bytes[sizes[over_8_bytes] > 16]
    long_words = map(
        joined.__getitem__,
        map(slice, starts[over_16_bytes].tolist(), stops[over_16_bytes].tolist()),
    )
    hashes[over_16_bytes] = np.fromiter(
        map(xxh3_64_intdigest, long_words), np.uint64, len(over_16_bytes)
    )
    return splitmix64_mix(hashes), np.diff(
        np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in contents]))
    )


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` values starting at each position, zero-padding past the end."""
    hashes = np.pad(hashes, (0, width - 1))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, step, 1 << 64)) + hashes[step:]
        )
        covered = covered + step
    return hashes


def word_stretches(width: int, texts: pa.BinaryArray) -> pa.ListArray:
    """Return each text's segments: windows ``first`` to ``last`` sharing a ``core``, and whether it ``recurs`` there."""
    (hashes, counts), reach = _hash_words(texts), (width - 1) // 2
    positions = np.arange(len(hashes))
    offsets = sizes_to_offsets(counts)
    starts = np.flatnonzero(positions <= np.repeat(offsets[1:] - width, counts))

    cores = _rolling_hashes(hashes, width - 1 - reach)
    sort_keys = cores & ~_POSITION_MASK | positions.view(np.uint64)
    anchors = (sliding_minimum(sort_keys, reach)[starts + 1] & _POSITION_MASK).view(
        np.int64
    )
    minimizers = cores[anchors].view(np.int64)
    is_segment_start = (np.diff(starts, prepend=-2) > 1) | (
        minimizers != np.roll(minimizers, 1)
    )
    first_indices = np.flatnonzero(is_segment_start)
    last_indices = np.flatnonzero(np.roll(is_segment_start, -1))

    rows = np.searchsorted(offsets[1:], starts[first_indices], "right")
    first, last = (
        (starts[indices] - offsets[rows]).astype(np.int32)
        for indices in (first_indices, last_indices)
    )
    recurs = anchors[first_indices] != anchors[last_indices]
    segments = to_struct_array(
        {
            "core": minimizers[first_indices],
            "first": first,
            "last": last,
            "recurs": recurs,
        }
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32), segments
    )


def _boundary_word_variants(word: bytes, opening: bool) -> set[bytes]:
    """Return a window's first or last word, with and without punctuation and text attached to its outer side."""
    if word.isalnum():
        return {word}
    decoded = word.decode(errors="surrogateescape")
    if matches := list(_BARE_WORD.finditer(decoded)):
        decoded = (
            decoded[matches[-1].start() :] if opening else decoded[: matches[0].end()]
        )
    return {word, decoded.encode(errors="surrogateescape")}


def window_digests(
    text: bytes, width: int, segments: Iterable[tuple[int, int]]
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the SHA-256 digest (first 128 bits) and start and stop byte offsets of each word window in ``segments``."""
    words = text.split()
    starts = [word.start() for word in _WORD.finditer(text)]
    for first, last in segments:
        for i in range(first, last + 1):
            end = i + width - 1
            inner = b" ".join(words[i + 1 : end])
            tails = _boundary_word_variants(words[end], opening=False)
            for head in _boundary_word_variants(words[i], opening=True):
                for tail in tails:
                    digest = hashlib.sha256(b" ".join((head, inner, tail))).digest()[
                        :16
                    ]
                    yield digest, starts[i] + len(words[i]) - len(head), starts[
                        end
                    ] + len(tail)
