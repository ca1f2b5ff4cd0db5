"""Bottom-k sketches and exact Jaccard comparison of word shingle sets."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    ceil,
    least,
    lit,
    sort_array,
)

from gradewell.llm.arrays import to_list_array, map_texts, to_struct_array
from gradewell.llm.words import TokenizedWords

_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar when their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    A sketch holds the ``sketch_size`` smallest hashes of a set. ``miss_chance`` bounds the false negative
    rate: the probability that the sketch estimate filters out a pair exactly at the threshold.
    """

    width: int = 5
    percent: int = 75
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self):
        if (
            min(self.width, self.sketch_size) < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                f"{self} needs positive sizes, a percentage and a probability"
            )

    def _fewest_matches(self) -> int:
        """Return the minimum number of shared values required in a full union sketch, using the Chernoff bound."""
        size = self.sketch_size
        threshold = self.percent / 100
        if self.percent == 100:
            return size
        for matches in range(1, math.ceil(size * threshold)):
            match_rate = matches / size
            kl_divergence = match_rate * math.log(match_rate / threshold) + (
                1 - match_rate
            ) * math.log((1 - match_rate) / (1 - threshold))
            if size * kl_divergence < -math.log(self.miss_chance):
                return matches
        return math.ceil(size * threshold)

    def required_matches(self, sketch_length: Column) -> Column:
        """Return how many values a sketch of ``sketch_length`` must share with a similar text's sketch."""
        full_set_matches = ceil(sketch_length * self.percent / 100).cast("int")
        return least(full_set_matches, lit(self._fewest_matches()))

    def is_reached(self, intersection_size, first_size, second_size):
        """Check whether the set and intersection sizes meet the Jaccard threshold. Accepts columns or arrays."""
        return 100 * intersection_size >= self.percent * (
            first_size + second_size - intersection_size
        )

    def passes_estimate(self, first: Column, second: Column) -> Column:
        """Check whether enough of the union sketch, a uniform sample of the union, appears in both sketches."""
        union_sketch = F.slice(
            sort_array(array_union(first, second)), 1, self.sketch_size
        )
        matches = array_size(
            array_intersect(union_sketch, array_intersect(first, second))
        )
        return matches >= self.required_matches(array_size(union_sketch))

    def sketch(self, text: Column, whole: bool = False) -> Column:
        """Return a struct of the shingle set's ``size`` and ``sketch``: its smallest hashes, or all of them if ``whole``."""

        def compute_sketches(texts: pa.BinaryArray) -> pa.StructArray:
            words = TokenizedWords(texts, fold_case=True)
            starts = words.window_starts(self.width)
            split_indices = np.searchsorted(
                words.text[starts], np.arange(1, len(texts))
            )
            hash_sets = [
                _sorted_unique(hashes)
                for hashes in np.split(
                    words.window_hashes(starts, self.width), split_indices
                )
            ]
            sketches = (
                hash_sets
                if whole
                else [hash_set[: self.sketch_size] for hash_set in hash_sets]
            )
            return to_struct_array(
                {
                    "size": [len(hash_set) for hash_set in hash_sets],
                    "sketch": to_list_array(sketches, np.int64),
                }
            )

        return map_texts(compute_sketches, "size long, sketch array<long>", text)

    def confirms(self, first: Column, second: Column) -> Column:
        """Check exact Jaccard similarity by comparing words rather than hashes. Both texts must contain words."""

        def verify_pairs(
            first_texts: pa.BinaryArray, second_texts: pa.BinaryArray
        ) -> pa.BooleanArray:
            num_pairs = len(first_texts)
            words = TokenizedWords(
                pa.concat_arrays([first_texts, second_texts]), fold_case=True
            )
            starts = words.window_starts(self.width)
            side, pair_indices = np.divmod(words.text[starts], num_pairs)
            shingles = words.window_ids(starts, self.width, scope=pair_indices)
            is_present = np.zeros((2, len(shingles)), bool)
            pair_by_shingle = np.zeros(len(shingles), np.int64)
            is_present[side, shingles], pair_by_shingle[shingles] = True, pair_indices
            counts = (
                np.bincount(pair_by_shingle[mask], minlength=num_pairs)
                for mask in (is_present.all(axis=0), *is_present)
            )
            return pa.array(self.is_reached(*counts))

        return map_texts(verify_pairs, "boolean", first, second)

    def compare_blocks(
        self, texts: pa.BinaryArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of exact similarity checks between the texts at indices ``left`` and ``right``."""
        words = TokenizedWords(texts, fold_case=True)
        starts = words.window_starts(self.width)
        shingles = words.window_ids(starts, self.width, scope=np.zeros(len(starts)))
        shingle_ids, text_indices = np.divmod(
            _sorted_unique(shingles * len(texts) + words.text[starts]), len(texts)
        )
        set_sizes = np.bincount(text_indices, minlength=len(texts))

        is_shared = np.bincount(shingle_ids) > 1
        column_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        text_indices = text_indices[is_shared[shingle_ids]]
        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        for offset in range(0, num_shared := is_shared.sum(), _SHINGLES_PER_PRODUCT):
            start, stop = np.searchsorted(
                column_indices, [offset, offset + _SHINGLES_PER_PRODUCT]
            )
            incidence_matrix = np.zeros(
                (len(texts), min(_SHINGLES_PER_PRODUCT, num_shared - offset)),
                np.float32,
            )
            incidence_matrix[
                text_indices[start:stop], column_indices[start:stop] - offset
            ] = 1
            intersection_sizes += (
                incidence_matrix[left] @ incidence_matrix[right].T
            ).astype(np.int64)
        return self.is_reached(
            intersection_sizes, set_sizes[left, None], set_sizes[None, right]
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        (sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]])
    )
