"""Surface features that distinguish prose from low-quality text in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradewell.llm.arrays import each
from gradewell.llm.quality_rules import compression_ratios
from gradewell.llm.text_counts import count_text
from gradewell.llm.words import TokenizedWords

_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "white_space_share": string.whitespace.encode(),
    "stop_and_comma_share": b".,",
    "exclamation_share": b"!?",
    "other_punctuation_share": string.punctuation.encode().translate(None, b".,!?"),
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
FEATURE_NAMES = [
    "words",
    "word_length",
    "words_per_line",
    "symbols_per_word",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_window_share",
    "repeated_line_share",
    "compression_ratio",
    "byte_entropy",
    *_BYTE_CLASSES,
]


def _word_frequency_stats(words: TokenizedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word count and the count of its most frequent word."""
    word_ids = words.window_ids(np.arange(len(words.codes)), 1, scope=words.text)
    occurrences = np.bincount(word_ids)
    text_indices = np.zeros(len(occurrences), np.int64)
    top_word_counts = np.zeros_like(words.counts)
    text_indices[word_ids] = words.text
    np.maximum.at(top_word_counts, text_indices, occurrences)
    return np.bincount(text_indices, minlength=len(words.counts)), top_word_counts


def feature_matrix(texts: pa.BinaryArray) -> np.ndarray:
    """Build a matrix of finite values with one row per text and one column per entry in ``FEATURE_NAMES``."""
    words = TokenizedWords(texts)
    contents = each(texts)
    counts = count_text(texts, words)
    per_word = 1 / np.maximum(1, words.counts)
    per_line = 1 / np.maximum(1, counts["n_lines"])
    histogram = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in contents]
    )
    per_byte = 1 / np.maximum(1, histogram.sum(axis=1))
    byte_probs = histogram * per_byte[:, None]
    distinct_counts, top_word_counts = _word_frequency_stats(words)
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.text, prepend=-1) == 0
    )
    features = {
        "words": words.counts,
        "word_length": counts["word_chars"] * per_word,
        "words_per_line": words.counts * per_line,
        "symbols_per_word": counts["n_symbols"] * per_word,
        "short_word_share": words.total(
            (pc.utf8_length(words.vocabulary).to_numpy() <= 3)[words.codes]
        )
        * per_word,
        "distinct_word_share": distinct_counts * per_word,
        "top_word_share": top_word_counts * per_word,
        "doubled_word_share": words.total(repeats_previous) * per_word,
        "repeated_window_share": counts["n_repeat_words"] * per_word,
        "repeated_line_share": counts["n_dup_lines"] * per_line,
        "compression_ratio": compression_ratios(contents),
        "byte_entropy": -(byte_probs * np.log2(np.where(histogram, byte_probs, 1))).sum(
            axis=1
        ),
        **{
            name: histogram[:, list(byte_values)].sum(axis=1) * per_byte
            for name, byte_values in _BYTE_CLASSES.items()
        },
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])
