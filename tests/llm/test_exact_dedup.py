from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gradewell.llm import jobs, jobs_sql
from gradewell.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    find_duplicate_fingerprints,
)
from gradewell.llm.golomb import decode_sorted, encode_sorted
from gradewell.llm.rows import split_by_bloom_filter
from gradewell.workspace import materialize
from tests.llm.corpora import documents, generate_text
from tests.support.checks import assert_rows

LONG_TEXT = generate_text("long", 150_000)
ROWS = [
    *((doc_id, generate_text(doc_id, 8)) for doc_id in range(100, 300)),
    *((doc_id, "a third of all rows") for doc_id in range(300, 400)),
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Case"),
        (5, "case"),
        (6, "case "),
        (7, "é"),
        (8, "e\u0301"),
    ],
    *[(9, LONG_TEXT), (10, LONG_TEXT), (11, LONG_TEXT + "!")],
    *[
        (12, "twice"),
        (12, "twice"),
        (12, "same id"),
        (None, "twice"),
        (None, "no id"),
        (None, "no id"),
        (-5, "case"),
    ],
]


@given(st.lists(st.integers(0, 2**62) | st.integers(0, 9)))
def test_golomb_codes_round_trip(values):
    values = np.array(sorted(values), np.int64)
    assert decode_sorted(encode_sorted(values), len(values)).tolist() == values.tolist()


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(1).integers(0, 10_000 << 12, 10_000))
    assert 8 * len(encode_sorted(values)) / len(values) < 12 + 1.7


def test_finds_exactly_the_duplicate_fingerprints(spark):
    values = [
        0,
        0,
        4095,
        4095,
        *np.random.default_rng(2).integers(0, 4096, 1500).tolist(),
        *[77] * 700,
    ]
    df = spark.createDataFrame(zip(values), "fingerprint long")
    expected = [(value,) for value, count in Counter(values).items() if count > 1]
    assert_rows(
        find_duplicate_fingerprints(df, len(values), 12).frame.distinct(), expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    lookup_keys = materialize(spark.range(0, 50_000, 100))
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(50_000), "id", lookup_keys
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert (
        set(range(0, 50_000, 100)) <= candidate_ids
        and len(candidate_ids) < 500 + 50_000 / 50
    )
    assert unmatched_df.count() == 50_000 - len(candidate_ids)


def test_dedup_supports_arbitrary_column_names_and_preserves_columns(spark):
    df = spark.createDataFrame(
        [("a", "x", 1), ("b", "x", 2), ("c", None, 3)],
        "`the.id` string, body string, kept int",
    )
    assert_rows(
        drop_exact_duplicates(df, "the.id", "body"), [("b", "x", 2), ("c", None, 3)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_exact_duplicates(documents(spark, [])).filter(col("kept")).collect() == []
    )


def test_job_matches_sql_reference(spark, corpus):
    corpus.assert_matches(
        jobs.exact_duplicates(spark, corpus.folder), jobs_sql.EXACT_DUPLICATES
    )
