import hashlib
import os.path
import re
from collections import Counter
from itertools import pairwise
from string import ascii_letters
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewell.llm import anchors, jobs, suffix_dedup, suffix_runs
from gradewell.llm.anchors import AnchorFinder
from gradewell.llm.suffix_dedup import mark_repeated_passages, remove_repeated_passages
from gradewell.llm.suffix_runs import (
    Suffix,
    decode_run,
    encode_run,
    merge_runs,
    iter_repeated_spans,
)
from gradewell.llm.word_windows import word_stretches
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    remove_byte_spans,
    documents,
    replace_random_words,
    flag_repeated_ngrams,
    generate_text,
    read_rows,
    repeated_spans,
)
from tests.support.checks import assert_rows

PASSAGE = generate_text("passage", 120).encode("ascii", "ignore").decode()
LONG = generate_text("long", 30_000)
OTHER_TEXT = generate_text("other", 200).encode("ascii", "ignore").decode()
ROWS = [
    *[(1, None), (2, ""), (3, "short"), (4, "short")],
    *[
        (5, f"a{OTHER_TEXT[:400]}b"),
        (6, f"c{OTHER_TEXT[:400]}d"),
        (7, f"e{OTHER_TEXT[500:899]}f"),
        (8, f"g{OTHER_TEXT[500:899]}h"),
    ],
    *[
        (9, "z" * 400),
        (10, "y" * 401),
        (11, f"{generate_text(11, 9)}{'ab' * 40_000}{generate_text(12, 9)}"),
        (12, "ba" * 200 + "!"),
    ],
    *[
        (13, LONG),
        (14, replace_random_words(LONG[20_000:150_000], 3, 200)),
        (15, f"{generate_text(15, 90)} and {generate_text(15, 90)}"),
    ],
    *[
        (16, generate_text(16, 99)),
        (16, generate_text(16, 99)),
        (16, generate_text(17, 99)),
        (None, generate_text(18, 99)),
        (None, PASSAGE),
    ],
    *(
        (
            100 + i,
            f"{generate_text(i + 100, i)} {PASSAGE[i % 7 * 9 :]} {generate_text(i + 200, 60 - i)}",
        )
        for i in range(60)
    ),
]
small_texts = st.lists(
    st.text("ab", max_size=70)
    | st.builds(str.__mul__, st.text("abc", max_size=4), st.integers(0, 20))
)


def make_sorted_run(strings):
    return decode_run(
        encode_run([Suffix(value, b"", bytes(16), 0) for value in sorted(strings)])
    )


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=9), max_size=9
    )
)
def test_merged_runs_are_sorted_with_correct_lcp_lengths(runs):
    merged = list(merge_runs([make_sorted_run(run) for run in runs]))
    expected = sorted(value for run in runs for value in run)
    assert [suffix.ahead for _, suffix in merged] == expected
    assert [lcp for lcp, _ in merged] == [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *expected])
    ]


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    runs = [
        list(
            make_sorted_run(
                f"{PASSAGE}{generate_text(100 * run + i, 3)}".encode()
                for i in range(50)
            )
        )
        for run in range(7)
    ]
    original_common_prefix = suffix_runs.common_prefix
    matched_lengths = []

    def common_prefix_spy(first, second, known_length):
        matched_lengths.append(
            original_common_prefix(first, second, known_length) - known_length
        )
        return matched_lengths[-1] + known_length

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    lcp_increase = sum(lcp for lcp, _ in merge_runs(list(map(iter, runs)))) - sum(
        lcp for run in runs for lcp, _ in run
    )
    assert sum(matched_lengths) == lcp_increase


@settings(max_examples=300, deadline=None)
@given(small_texts.filter(len), st.integers(1, 14), st.integers(1, 14))
def test_anchored_suffixes_find_every_repeated_window(texts, length, anchor_window):
    finder = AnchorFinder(length, min(anchor_window, length))
    contents = [text.encode() for text in texts]
    masks = [bytearray(len(content)) for content in contents]
    runs = []
    for i, (content, result) in enumerate(
        zip(contents, finder.find(pa.array(contents)).to_pylist())
    ):
        offsets = zip(result["start"], result["anchor"], result["stop"])
        run = [
            Suffix(content[pos:stop], content[start:pos][::-1], i.to_bytes(16), pos)
            for start, pos, stop in offsets
        ]
        runs.append(decode_run(encode_run(sorted(run))))
        for start, stop in zip(result["cycle_start"], result["cycle_stop"]):
            masks[i][start:stop] = b"x" * (stop - start)
    for key, start, stop in iter_repeated_spans(
        merge_runs(runs), finder.core_length, length
    ):
        masks[int.from_bytes(key)][start:stop] = b"x" * (stop - start)
    assert [
        [match.span() for match in re.finditer(b"x+", mask)] for mask in masks
    ] == repeated_spans(texts, length)


@settings(max_examples=300, deadline=None)
@given(small_texts.filter(len), st.integers(3, 14))
def test_every_repeated_word_ngram_has_a_repeated_core(texts, width):
    spans_by_text = word_stretches(
        width, pa.array([" ".join(text).encode() for text in texts])
    ).to_pylist()
    ngram_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    core_counts = Counter(span["core"] for spans in spans_by_text for span in spans)
    for text, spans in zip(texts, spans_by_text):
        indexed_spans = [
            (i, span) for span in spans for i in range(span["first"], span["last"] + 1)
        ]
        assert [i for i, _ in indexed_spans] == list(range(len(text) - width + 1))
        for i, span in indexed_spans:
            assert (
                ngram_counts[text[i : i + width]] == 1
                or span["recurs"]
                or core_counts[span["core"]] > 1
            )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab\0\x08\x0e\xa0", min_size=1, max_size=20)),
    st.text(" \t\n\v\f\r", min_size=1),
)
def test_core_hashes_are_independent_of_whitespace_and_other_texts(words, whitespace):
    texts = [
        " ".join(words),
        whitespace.join(words),
        "other",
        whitespace.join(["", *words, ""]),
    ]
    (expected,) = word_stretches(5, pa.array([texts[0].encode()])).to_pylist()
    assert word_stretches(
        5, pa.array([text.encode() for text in texts])
    ).to_pylist() == [expected, expected, [], expected]


def test_core_hash_depends_on_every_byte_of_a_word():
    words = {
        ("a" * i + "b").ljust(size, "a")[:size]
        for size in range(1, 30)
        for i in range(size + 1)
    }
    spans_by_text = word_stretches(
        3, pa.array([f"x {word} y".encode() for word in words])
    ).to_pylist()
    assert len({span["core"] for (span,) in spans_by_text}) == len(words)


def test_anchors_are_sparse_even_in_short_period_text():
    results = (
        AnchorFinder(400, 256)
        .find(pa.array([LONG.encode(), b"a" * 200_000, b"the " * 50_000]))
        .to_pylist()
    )
    assert [
        len(row["anchor"]) < limit
        for row, limit in zip(results, (len(LONG.encode()) / 110, 30, 30))
    ] == [True] * 3


def test_short_texts_are_hashed_in_batches_without_changing_anchors(monkeypatch):
    finder = AnchorFinder(400, 256)
    texts = [generate_text(i, 20 + i).encode() for i in range(200)]
    expected = [finder.find(pa.array([text])).to_pylist()[0] for text in texts]
    sliding_minimum_spy = Mock(wraps=anchors.sliding_minimum)
    monkeypatch.setattr(anchors, "sliding_minimum", sliding_minimum_spy)
    assert finder.find(pa.array(texts)).to_pylist() == expected
    assert sliding_minimum_spy.call_count < 10


def test_duplicate_passages_are_sorted_only_once(spark, monkeypatch):
    passage = generate_text("shared", 3000)
    texts = [
        f"{generate_text(i, 80)} {passage} {generate_text(i + 50, 80)}"
        for i in range(30)
    ] + [passage[5000:5450]]
    task_total_spy = Mock(wraps=suffix_dedup.task_total)
    monkeypatch.setattr(suffix_dedup, "task_total", task_total_spy)
    rows = mark_repeated_passages(documents(spark, list(enumerate(texts)))).collect()
    assert_rows(
        [(row.doc_id, tuple(map(tuple, row.repeated_spans))) for row in rows],
        list(enumerate(map(tuple, repeated_spans(texts, 400)))),
    )
    num_sorted_suffixes = task_total_spy.call_args.args[1]
    suffixes_per_copy = len(passage.encode()) / 130
    assert 0 < num_sorted_suffixes < 2 * suffixes_per_copy


def test_removal_preserves_valid_utf8_and_all_rows(spark):
    # The repeated spans start at the second byte of one UTF-8 character and end at the first byte of another.
    rows = [
        (1, "one é-shared-é tail"),
        (2, "two ©-shared-è end"),
        (3, None),
        (4, "©-shared-é"),
        (5, "untouched"),
    ]
    deduped_rows = remove_repeated_passages(
        documents(spark, rows), min_length=10
    ).collect()
    assert_extra_columns_preserved(deduped_rows)
    assert_rows(
        [row[:2] for row in deduped_rows],
        [(1, "one  tail"), (2, "two  end"), (3, None), (4, ""), (5, "untouched")],
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_brute_force_reference(spark, corpus):
    ids, texts = zip(*read_rows(corpus.folder, "documents", "doc_id", "text"))
    expected = []
    for doc_id, text, spans, has_repeated_ngram in zip(
        ids, texts, repeated_spans(texts, 400), flag_repeated_ngrams(texts, 51)
    ):
        size = len((text or "").encode())
        deduped = remove_byte_spans(text, spans)
        has_repeat = bool(spans) or has_repeated_ngram
        expected.append(
            (
                doc_id,
                size,
                size - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
                has_repeat,
            )
        )
    assert_rows(jobs.repeated_passages(spark, corpus.folder), expected)


def test_flagging_skips_ngram_hashing_for_texts_with_repeated_spans(spark, monkeypatch):
    original_write_scratch = suffix_dedup.write_scratch
    scratch_tables = []

    def write_scratch_spy(df):
        scratch_tables.append(original_write_scratch(df))
        return scratch_tables[-1]

    monkeypatch.setattr(suffix_dedup, "write_scratch", write_scratch_spy)
    texts = [generate_text("copied", 3000)] * 5 + [" ".join(ascii_letters[:51])] * 2
    rows = mark_repeated_passages(
        documents(spark, list(enumerate(texts))), flag_words=51
    ).collect()
    assert_extra_columns_preserved(rows)
    assert [row.has_repeat for row in rows] == [True] * 7
    assert [
        table.rows for table in scratch_tables if "words" in table.frame.columns
    ] == [2]
