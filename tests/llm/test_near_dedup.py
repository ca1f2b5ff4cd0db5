import math

import pytest
from pyspark.sql.functions import lit

from gradewell.llm import crowds, jobs, near_dedup
from gradewell.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from gradewell.llm.shingles import SimilarityConfig
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    near_groups,
    generate_text,
    read_rows,
)
from tests.support.checks import assert_rows


def make_numbered_words(start: int, stop: int, prefix: str) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_DOCS = [
    *[
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t\n"),
        (5, "Two Words"),
        (6, "two\v\fwords\r\n"),
        (7, "two words more"),
    ],
    *[
        (8, "É is not folded here"),
        (9, "é is not folded here"),
        (10, "no\u00a0break"),
        (11, "no break"),
    ],
    *[
        (12, LONG_TEXT),
        (13, replace_random_words(LONG_TEXT, 1, 900)),
        (14, LONG_TEXT[: len(LONG_TEXT) // 2]),
    ],
    # Sharing 75 of 100 shingles meets the Jaccard threshold; 74 of 100 does not.
    *[
        (15, make_numbered_words(0, 104, "a")),
        (16, make_numbered_words(0, 79, "a")),
        (17, make_numbered_words(0, 104, "b")),
        (18, make_numbered_words(0, 78, "b")),
    ],
    *[
        (19, make_numbered_words(0, 4004, "c")),
        (20, make_numbered_words(0, 3004, "c")),
        (21, make_numbered_words(1001, 4004, "c")),
    ],
    *[
        (22, "go " * 50),
        (23, "GO " * 7),
        (24, generate_text(24, 30)),
        (24, generate_text(24, 30)),
        (24, generate_text("other", 30)),
    ],
    *[
        (None, generate_text(24, 30)),
        (None, generate_text("nobody", 30)),
        (None, generate_text("nobody", 30) + " more"),
        (None, None),
    ],
    *((60 - i, make_numbered_words(12 * i, 12 * i + 104, "chain")) for i in range(12)),
]
BASE = generate_text("base", 300)
QUOTED = generate_text("quoted", 200)
# Variants that match the original, variants that match nothing, and variants that only match another variant.
NEAR_DUPLICATE_TEXTS = [
    BASE,
    *(replace_random_words(BASE, i, 1 + i % 14) for i in range(70)),
    *(replace_random_words(BASE, i, 14) + " end" for i in (13, 27)),
]
SHARED_QUOTE_TEXTS = [f"{QUOTED} {generate_text(i, 10 + 3 * i)}" for i in range(40)]
HIGH_OVERLAP_DOCS = [*enumerate([*NEAR_DUPLICATE_TEXTS, *SHARED_QUOTE_TEXTS], 1000)]


def test_tiled_comparison_finds_pairs_missed_by_hubs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SHORT_LIST", 1)
    monkeypatch.setattr(crowds, "BYTES_PER_BLOCK", 30_000)
    # Random sets from a small vocabulary: every posting list is long, and few members are similar to its hub.
    texts = [
        " ".join(sorted({word[:2] for word in generate_text(i, 12).split()}))
        for i in range(90)
    ]
    expected = near_groups([*enumerate(texts)], width=1, percent=70)
    assert 20 < len({component for *_, component in expected}) < 80
    assert_rows(
        find_near_duplicate_groups(
            documents(spark, [*enumerate(texts)]), likeness=SimilarityConfig(1, 70)
        ),
        expected,
    )


def test_shared_passage_alone_does_not_trigger_tiled_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        crowds,
        "_tiles",
        lambda members: pytest.fail("members were compared pair by pair"),
    )
    rows = [(doc_id, f"{QUOTED} {generate_text(doc_id, 60)}") for doc_id in range(300)]
    assert (
        find_near_duplicate_groups(documents(spark, rows))
        .filter("doc_id = component_id")
        .count()
        == 300
    )


def test_false_negative_rate_at_threshold_is_within_bound(spark):
    min_matches = (
        spark.range(1).select(SimilarityConfig().required_matches(lit(128))).first()[0]
    )
    false_negative_rate = sum(
        math.comb(128, k) * 0.75**k * 0.25 ** (128 - k) for k in range(min_matches)
    )
    assert min_matches > 55 and false_negative_rate < 1e-9


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    deduped_rows = drop_near_duplicates(documents(spark, EDGE_CASE_DOCS)).collect()
    assert_extra_columns_preserved(deduped_rows)
    expected_doc_ids = [
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
        11,
        12,
        14,
        15,
        17,
        18,
        19,
        21,
        22,
        24,
        24,
        49,
        None,
        None,
    ]
    assert_rows([(row.doc_id,) for row in deduped_rows], zip(expected_doc_ids))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_job_matches_all_pairs_reference(spark, corpus):
    expected = near_groups(read_rows(corpus.folder, "documents", "doc_id", "text"))
    assert_rows(
        jobs.near_duplicates(spark, corpus.folder),
        [(*row, row[0] == row[2]) for row in expected],
    )
