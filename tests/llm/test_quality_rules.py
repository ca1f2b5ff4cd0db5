import base64
import random
from collections import Counter

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from gradewell.llm import jobs
from gradewell.llm.quality_rules import QualityRules, apply_quality_rules
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    read_rows,
    split_into_words,
)
from tests.support.checks import assert_rows

BASE = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_figures(text: str | None) -> tuple:
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def generate_encoded_noise(size: int) -> str:
    """Generate random Base85-encoded data, split into 19-character words."""
    encoded = base64.b85encode(random.Random(size).randbytes(size)).decode()
    return " ".join(encoded[i : i + 19] for i in range(0, size, 19))


@given(st.lists(st.text("aAb é#\n\r\t\x1c\xa0 ", max_size=40), min_size=1, max_size=5))
def test_base_metrics_match_reference(texts):
    results = (
        QualityRules()
        .judge(pa.array([text.encode() for text in texts], pa.binary()))
        .to_pylist()
    )
    assert [tuple(row[name] for name in BASE) for row in results] == list(
        map(base_figures, texts)
    )


def test_rejects_low_quality_text_with_expected_reason(spark):
    cases = [
        *[
            (None, "too_few_words"),
            ("", "too_few_words"),
            (generate_text(1, 49), "too_few_words"),
        ],
        *[
            (generate_text(1, 50), None),
            (generate_text(1, 50), None),
            (generate_text(2, 3000), None),
            (generate_text(3, 60_000), None),
        ],
        *[
            (
                f"{generate_text(4, 25)} {generate_text(5, 50)} {generate_text(4, 25)}",
                None,
            ),
            (
                f"{generate_text(4, 26)} {generate_text(5, 50)} {generate_text(4, 26)}",
                "repeated_words",
            ),
        ],
        (" ".join(f"catalogue-entry-number-{i}" for i in range(400)), "repetitive"),
        (generate_encoded_noise(4000), "incompressible"),
        (f"{generate_encoded_noise(4000)} {'=' * 4000}", "odd_chunks"),
    ]
    rows = apply_quality_rules(
        documents(
            spark,
            [(None, text) for text, _ in cases],
            (*CONFLICTING_COLUMN_NAMES, "kept", "n_words"),
        )
    ).collect()
    assert_extra_columns_preserved(rows)
    assert_rows(
        [(row.text, row.reason, row.kept) for row in rows],
        [(*case, case[1] is None) for case in cases],
    )


def test_compression_ratio_limits_are_lower_for_longer_texts():
    low, high = QualityRules().limits([300, 30_000])
    assert low[0] < 0.8 < high[0] and high[1] < 0.8 and low[1] < 0.25 < low[0]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_job_matches_reference_metrics_and_keeps_high_quality_documents(spark, corpus):
    rows = jobs.compression_verdicts(spark, corpus.folder).collect()
    labels = dict(read_rows(corpus.folder, "labels", "doc_id", "quality"))
    docs = read_rows(corpus.folder, "documents", "doc_id", "text")
    assert_rows(
        [row[:7] for row in rows],
        [(doc_id, *base_figures(text)) for doc_id, text in docs],
    )
    assert not any(row.kept for row in rows if row.base_failed)
    assert all(
        row.kept for row in rows if labels.get(row.doc_id) == 1 and not row.base_failed
    )
