"""Batch tokenization that encodes words and word windows (n-grams) as integer arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gradewell.llm.arrays import each, splitmix64_mix


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


class TokenizedWords:
    """Texts tokenized on ASCII whitespace (space and 0x09 to 0x0D); ``fold_case`` lowercases ASCII letters.

    ``codes`` holds each word's index in ``vocabulary``, ``text`` the index of its source text, and
    ``counts`` the number of words in each text.
    """

    def __init__(self, texts: pa.BinaryArray, fold_case: bool = False):
        strings = texts.view(pa.string())
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(strings) if fold_case else strings
        )
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()[is_word].astype(np.int64)
        self.text = pc.list_parent_indices(token_lists).to_numpy()[is_word]
        self.counts = np.bincount(self.text, minlength=len(texts))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.bincount(self.text, values, len(self.counts)).astype(np.int64)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the index of each window's first word. A text with fewer than ``width`` words is one short window."""
        remaining = np.cumsum(self.counts)[self.text] - np.arange(len(self.text))
        return np.flatnonzero(
            (remaining >= width) | (remaining == self.counts[self.text])
        )

    def _window_columns(
        self, values: np.ndarray, starts: np.ndarray, width: int
    ) -> Iterator[np.ndarray]:
        """Yield one array per word offset with each window's value at that offset, or zero past the end of its text."""
        positions = np.arange(len(values)) + self.text * (width - 1)
        padded = np.zeros(len(values) + len(self.counts) * (width - 1), values.dtype)
        padded[positions] = values
        padded_starts = positions[starts]
        return (padded[offset:][padded_starts] for offset in range(width))

    def window_ids(
        self, starts: np.ndarray, width: int, scope: np.ndarray
    ) -> np.ndarray:
        """Return dense ids that are equal if and only if the windows have the same words and ``scope``."""
        bits = len(self.vocabulary).bit_length()
        ids = scope.astype(np.int64)
        for codes in self._window_columns(self.codes + 1, starts, width):
            if int(ids.max(initial=0)).bit_length() + bits > 63:
                ids = _dictionary_encode(ids)
            ids = ids << bits | codes
        return _dictionary_encode(ids)

    def window_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of each window, deterministic across tasks."""
        vocab_bytes = each(self.vocabulary.view(pa.binary()))
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        hashes = np.zeros(len(starts), np.uint64)
        for word_hashes in self._window_columns(
            vocab_hashes[self.codes], starts, width
        ):
            hashes = splitmix64_mix(hashes + word_hashes)
        return hashes.view(np.int64)
