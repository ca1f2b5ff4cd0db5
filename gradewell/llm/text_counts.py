"""Per-text counts of words, symbols and repetitions."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradewell.llm.arrays import each
from gradewell.llm.words import TokenizedWords

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3
COUNTS_TYPE = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def _count_lines_and_duplicates(text: bytes) -> tuple[int, int]:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines), len(lines) - len(set(lines))


def _count_words_in_repeated_windows(words: TokenizedWords) -> np.ndarray:
    starts = words.window_starts(REPEAT_WIDTH)
    window_ids = words.window_ids(starts, REPEAT_WIDTH, scope=words.text[starts])
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WIDTH):
        is_covered[repeated_starts + offset] = True
    return words.total(is_covered)


def count_text(texts: pa.BinaryArray, words: TokenizedWords) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS_TYPE`` fields for each text.

    ``word_chars`` counts the code points in words. Lines are split on line feeds and blank lines are
    ignored; a duplicate is a line equal to an earlier one. ``n_repeat_words`` counts the words in
    three-word windows that occur more than once in the text, including the first occurrence.
    """
    contents = each(texts)
    n_lines, n_dup_lines = np.array(
        [_count_lines_and_duplicates(text) for text in contents]
    ).T
    return {
        "n_words": words.counts,
        "word_chars": words.total(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in contents]
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }
