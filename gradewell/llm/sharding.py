"""Deterministic shuffling into shards using a Feistel permutation of row numbers (Black and Rogaway 2002).

A row's shard and slot depend only on its row number, the row count and a seed, and the mapping is
invertible. A reader can therefore locate any row, or resume from any slot, without a lookup table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from gradewell.functions.text import column
from gradewell.llm.arrays import splitmix64_mix
from gradewell.llm.rows import unwrap_rows, wrap_rows
from gradewell.operators.running import SUM, OrderedRows

_ROUNDS = 8


@dataclass(frozen=True)
class ShardPermutation:
    """A permutation of 0 to ``rows`` - 1, distributed round-robin across ``shards``."""

    rows: int
    shards: int
    seed: int = 0

    def _walk(self, values: np.ndarray, backwards: bool) -> np.ndarray:
        """Cycle-walk the Feistel network until all values are in range; its domain is at most four times ``rows``."""
        half_bits = max(1, -(-(self.rows - 1).bit_length() // 2))
        mask = np.uint64((1 << half_bits) - 1)
        seed = splitmix64_mix(np.full(_ROUNDS, self.seed % (1 << 64), np.uint64))
        round_keys = splitmix64_mix(seed + np.arange(1, _ROUNDS + 1, dtype=np.uint64))

        values = np.asarray(values).astype(np.uint64)
        if (values >= self.rows).any():
            raise ValueError(f"there are only {self.rows} rows")
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys[::-1] if backwards else round_keys:
                left, right = right, left ^ splitmix64_mix(right + key) & mask
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.rows]
        return values.astype(np.int64)

    def place(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot for each row number."""
        slots, shards = np.divmod(self._walk(row_numbers, backwards=False), self.shards)
        return shards, slots

    def row_numbers(self, shards: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the row number for each shard and slot; the inverse of ``place``."""
        return self._walk(np.asarray(slots) * self.shards + shards, backwards=True)


def assign_shards(
    df: DataFrame, shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, each contiguous from 0; shard sizes differ by at most one row.

    Rows are numbered by ``order_by``, nulls first, so the result does not depend on partitioning.
    Tied rows, including duplicates, get consecutive numbers in arbitrary order. Other columns are
    not inspected, regardless of size; those with the output names are replaced. Empty input
    returns an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    # Break ties by input partition id so that a heavily skewed key is still numbered across many tasks.
    keyed = wrap_rows(
        df, key=struct(*map(column, order_by)), origin=spark_partition_id()
    )
    ordered = OrderedRows(keyed, [], ["key", "origin"], total=count("*"))
    permutation = ShardPermutation(ordered.metrics["total"], shards, seed)

    def compute_shard_positions(row_numbers: pa.Array) -> pa.Array:
        shard, slot = permutation.place(row_numbers.to_numpy())
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], names=["shard", "slot"]
        )

    with_running_count = ordered.running(ordered.frame, "rows_so_far", SUM, lit(1))
    numbered = with_running_count.selectExpr("row", "rows_so_far - 1 AS row_number")
    sharded = numbered.withColumn(
        "place",
        arrow_udf(compute_shard_positions, "shard int, slot long")("row_number"),
    )
    return unwrap_rows(sharded, "row_number", "place.shard", "place.slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``assign_shards`` output to the new directory ``path``, partitioned as ``shard=<n>/block=<m>`` in slot order.

    Block ``m`` starts at slot ``m * rows_per_file``, so multiple tasks can write one shard in parallel.
    """
    blocks = sharded.withColumn("block", expr(f"slot div {rows_per_file}")).repartition(
        "shard", "block"
    )
    blocks.sortWithinPartitions("shard", "block", "slot").write.partitionBy(
        "shard", "block"
    ).parquet(path)
