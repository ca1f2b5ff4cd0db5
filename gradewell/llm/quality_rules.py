"""Quality rules that reject text whose compression ratio is outside the expected range for prose.

Repetitive text compresses far better than natural language; encoded data and noise compress far worse.
Short prose compresses worse than long prose, so the thresholds depend on length. Fixed-size chunks are
also checked, because a text that is half repetition and half noise has a normal overall ratio.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from gradewell.llm.arrays import each, map_texts, to_struct_array
from gradewell.llm.rows import text_bytes, with_result_columns
from gradewell.llm.text_counts import COUNTS_TYPE, count_text
from gradewell.llm.words import TokenizedWords

# (length in bytes, min ratio, max ratio) for prose, where ratio = compressed size / original size.
PROSE_COMPRESSION_BANDS = (
    (64, 0.60, 1.30),
    (256, 0.42, 0.92),
    (1024, 0.30, 0.75),
    (4096, 0.22, 0.68),
    (65_536, 0.15, 0.62),
)
_VERDICT_TYPE = (
    "base_failed boolean, compression_ratio double, repetitive_share double, incompressible_share double, "
    "reason string, kept boolean"
)


def compression_ratios(texts) -> np.ndarray:
    """Return each byte string's Zstandard frame size divided by its original size, or 1 if it is empty."""
    compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress
    return np.array(
        [len(compress(text)) / len(text) if text else 1.0 for text in texts]
    )


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the word count, repetition and compression checks.

    Compression limits are interpolated between ``bands`` on log length and clamped outside their range.
    A text fails the chunk check if more than ``max_odd_share`` of its chunks are outside the band for ``chunk_bytes``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_COMPRESSION_BANDS
    chunk_bytes: int = 1024
    max_odd_share: float = 0.3

    def limits(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum acceptable compression ratio for each length."""
        band_lengths, *bounds = np.array(sorted(self.bands)).T
        return tuple(
            np.interp(np.log(np.maximum(lengths, 1)), np.log(band_lengths), bound)
            for bound in bounds
        )

    def _odd_chunk_shares(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fractions of repetitive and incompressible chunks in each text.

        The last chunk may overlap the previous one so that all chunks have the same length.
        """
        chunk_size = self.chunk_bytes
        chunks = [
            (row_index, text[min(start, len(text) - chunk_size) : start + chunk_size])
            for row_index, text in enumerate(texts)
            if len(text) > chunk_size
            for start in range(0, len(text), chunk_size)
        ]
        row_indices = np.array([row_index for row_index, _ in chunks], np.int64)
        ratios = compression_ratios(chunk for _, chunk in chunks)
        (min_ratio, max_ratio), chunk_counts = self.limits(chunk_size), np.maximum(
            1, np.bincount(row_indices, minlength=len(texts))
        )
        return tuple(
            np.bincount(row_indices[is_outlier], minlength=len(texts)) / chunk_counts
            for is_outlier in (ratios < min_ratio, ratios > max_ratio)
        )

    def judge(self, texts: pa.BinaryArray) -> pa.StructArray:
        counts = count_text(texts, TokenizedWords(texts))
        contents = each(texts)
        ratio, (min_ratio, max_ratio) = compression_ratios(contents), self.limits(
            np.array([len(text) for text in contents])
        )
        repetitive_share, incompressible_share = self._odd_chunk_shares(contents)
        violations = {
            "too_few_words": counts["n_words"] < self.min_words,
            "repeated_words": 100 * counts["n_repeat_words"]
            > self.max_repeat_percent * counts["n_words"],
            "repetitive": ratio < min_ratio,
            "incompressible": ratio > max_ratio,
            "odd_chunks": repetitive_share + incompressible_share > self.max_odd_share,
        }
        results = {
            "base_failed": violations["too_few_words"] | violations["repeated_words"],
            "compression_ratio": ratio,
            "repetitive_share": repetitive_share,
            "incompressible_share": incompressible_share,
            "reason": pa.array(
                np.select(list(violations.values()), list(violations), None),
                pa.string(),
            ),
            "kept": ~np.any(list(violations.values()), axis=0),
        }
        return to_struct_array(counts | results)


def apply_quality_rules(
    docs: DataFrame, text: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``count_text`` counts, the compression metrics, ``kept`` and the first rejection ``reason``.

    ``base_failed`` flags texts with too few words or too many repeated words, regardless of compression
    ratio; this includes null and empty texts. Texts are never truncated. Rows are evaluated
    independently, so duplicates get the same result and empty input stays empty. A value exactly at a
    threshold passes. Existing columns with the output names are replaced.
    """
    return with_result_columns(
        docs,
        map_texts(rules.judge, f"{COUNTS_TYPE}, {_VERDICT_TYPE}", text_bytes(text)),
    )
