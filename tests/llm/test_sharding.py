import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gradewell.llm import jobs
from gradewell.llm.sharding import ShardPermutation, assign_shards, write_shards
from tests.llm.corpora import documents, read_rows
from tests.support.checks import assert_rows


def assert_shards_balanced(rows, num_shards: int) -> None:
    assert all(0 <= row.shard < num_shards for row in rows)
    assert sorted(row.slot * num_shards + row.shard for row in rows) == list(
        range(len(rows))
    )


@given(st.integers(1, 1100), st.integers(1, 9), st.integers(-(2**70), 2**70))
def test_permutation_is_bijective_and_round_trips(num_rows, num_shards, seed):
    permutation = ShardPermutation(num_rows, num_shards, seed)
    shard, slot = permutation.place(np.arange(num_rows))
    assert (
        sorted(slot * num_shards + shard)
        == permutation.row_numbers(shard, slot).tolist()
        == list(range(num_rows))
    )


def test_permutation_scales_to_a_trillion_rows_without_lookup_table():
    permutation = ShardPermutation(10**12, 4096)
    row_numbers = np.array([0, 1, 10**12 - 1])
    assert (
        permutation.row_numbers(*permutation.place(row_numbers)).tolist()
        == row_numbers.tolist()
    )
    with pytest.raises(ValueError):
        permutation.place([10**12])


def test_permutation_is_uncorrelated_with_input_order_and_other_seeds():
    first, second = (
        ShardPermutation(20_000, 1, seed).place(np.arange(20_000))[1] for seed in (0, 1)
    )
    correlations = np.corrcoef([np.arange(20_000), first, np.roll(first, 1), second])
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []


def test_shards_are_written_in_blocks_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(50), 2, ["id"]),
        str(tmp_path / "shards"),
        rows_per_file=10,
    )
    (part_file,) = (tmp_path / "shards/shard=1/block=2").glob("*.parquet")
    assert (
        pq.read_table(part_file)["id"].to_pylist()
        == ShardPermutation(50, 2).row_numbers(1, np.arange(20, 25)).tolist()
    )


def test_job_assigns_every_document_to_a_shard(spark, corpus):
    rows = jobs.shuffled_shards(spark, corpus.folder).collect()
    contents = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_rows(corpus.folder, "documents", "doc_id", "text")
    ]
    assert_rows(
        [row[:4] for row in rows],
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "rows")
            for doc_id, text in contents
        ],
    )
    assert_shards_balanced(rows, 8)
