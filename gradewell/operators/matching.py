"""Greedy one-to-one matching."""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from gradewell.operators.joins import join_lookup
from gradewell.operators.picks import first_per_key
from gradewell.workspace import Stored, materialize, write_scratch

PAIRS_PER_TASK = 250_000


def _match_sequentially(
    pairs: DataFrame,
    left_key: str,
    right_key: str,
    block_key: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block = None
        matched_left = set()
        matched_right = set()
        for batch in batches:
            match_mask = []
            for block_id, left_id, right_id in zip(
                *(batch[key].to_pylist() for key in (block_key, left_key, right_key))
            ):
                if block_id != current_block:
                    current_block = block_id
                    matched_left = set()
                    matched_right = set()
                match_mask.append(
                    left_id not in matched_left and right_id not in matched_right
                )
                if match_mask[-1]:
                    matched_left.add(left_id)
                    matched_right.add(right_id)
            yield batch.filter(pa.array(match_mask, pa.bool_()))

    return (
        pairs.repartition(block_key)
        .sortWithinPartitions(block_key, *order_by)
        .mapInArrow(match_partition, pairs.schema)
    )


def greedy_matching(
    pairs: Stored,
    left_key: str,
    right_key: str,
    block_key: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Match pairs greedily in ``order_by`` order, accepting a pair only if both its keys are still unmatched.

    ``order_by`` must have no ties, and each left and right key must belong to a single block.
    A small block is matched in one task. A large block is first reduced by accepting guaranteed
    matches: pairs that rank first for both their keys, and matches among the top-ranked pairs.
    The latter prevent a long chain of dependent pairs from needing one iteration per pair.
    """
    matches, remaining = [], pairs
    while remaining.rows > PAIRS_PER_TASK:
        large_blocks = materialize(
            remaining.frame.groupBy(block_key)
            .count()
            .filter(f"count > {PAIRS_PER_TASK}")
            .select(block_key)
        )
        matches.append(
            _match_sequentially(
                join_lookup(remaining.frame, large_blocks, [block_key], "left_anti"),
                left_key,
                right_key,
                block_key,
                order_by,
            )
        )
        candidates = join_lookup(
            remaining.frame, large_blocks, [block_key], "left_semi"
        )
        best_per_side = [
            first_per_key(candidates, [key], order_by) for key in (left_key, right_key)
        ]
        mutual_best = best_per_side[0].join(
            best_per_side[1], [left_key, right_key], "left_semi"
        )
        top_matches = _match_sequentially(
            candidates.orderBy(*order_by).limit(PAIRS_PER_TASK),
            left_key,
            right_key,
            block_key,
            order_by,
        )
        new_matches = write_scratch(mutual_best.unionByName(top_matches).distinct())
        matches.append(new_matches.frame)
        for key in (left_key, right_key):
            candidates = join_lookup(candidates, new_matches, [key], "left_anti")
        remaining = write_scratch(candidates)
    matches.append(
        _match_sequentially(remaining.frame, left_key, right_key, block_key, order_by)
    )
    return reduce(DataFrame.unionByName, matches).select(*pairs.frame.columns)
