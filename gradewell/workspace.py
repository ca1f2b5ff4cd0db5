"""Materialize intermediate results to the cluster's shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from gradewell.functions.text import quoted

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.gradewell.broadcastBytes"
BROADCAST_BYTES = 64 * 1024 * 1024

_checkpoint_setup_lock = threading.Lock()


@cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="gradewell-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_folder()


def resolve_output_folder(spark: SparkSession, requested: str | None = None) -> str:
    """Return the requested folder, defaulting to a unique path under the shared folder."""
    return (
        requested or f"{get_shared_folder(spark).rstrip('/')}/runs/{uuid.uuid4().hex}"
    ).rstrip("/")


@dataclass(frozen=True)
class Stored:
    """A materialized DataFrame, with the size and metrics observed while writing it."""

    frame: DataFrame
    rows: int
    is_small: bool
    metrics: dict[str, Any]

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if its measured size allows, otherwise a sort-merge hint."""
        return self.frame.hint("broadcast" if self.is_small else "merge")

    def narrowed(self, part: DataFrame) -> "Stored":
        """Wrap a subset or aggregate of this table, materializing it only if this table is too large to broadcast."""
        return replace(self, frame=part) if self.is_small else materialize(part)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))


def _build_row_size_sql(schema: StructType) -> str:
    size_exprs = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            size_exprs.append(
                f"coalesce(16 + 9L * array_size({quoted(field.name)}), 0)"
            )
        elif isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size_exprs.append(
                f"coalesce(octet_length(cast({quoted(field.name)} AS string)), 0)"
            )
    return " + ".join(size_exprs)


def _store_with_metrics(
    frame: DataFrame, save: Callable[[DataFrame], DataFrame], metrics: dict[str, Column]
) -> Stored:
    observation = Observation()
    size_metrics = expr("count(1) AS _rows"), expr(
        f"sum({_build_row_size_sql(frame.schema)}) AS _bytes"
    )
    saved_df = save(
        frame.observe(
            observation,
            *size_metrics,
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    stats = dict(observation.get)
    return Stored(
        saved_df,
        stats.pop("_rows"),
        (stats.pop("_bytes") or 0) <= get_broadcast_threshold(frame.sparkSession),
        stats,
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to a reliable checkpoint."""
    spark_context = frame.sparkSession.sparkContext
    with _checkpoint_setup_lock:
        if spark_context.getCheckpointDir() is None:
            spark_context.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


def materialize(frame: DataFrame, **metrics: Column) -> Stored:
    """Checkpoint ``frame``, computing its size and the aggregate ``metrics`` in the same pass."""
    return _store_with_metrics(frame, checkpoint, metrics)


def write_scratch(frame: DataFrame, **metrics: Column) -> Stored:
    """Like ``materialize``, but write to Parquet instead of a checkpoint.

    Use this in iterative algorithms: a checkpoint inherits its plan's size estimate, and self-join
    estimates multiply with every iteration until query planning becomes the bottleneck.
    """
    spark = frame.sparkSession
    path = resolve_output_folder(spark)

    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        observed_df.write.parquet(path, compression="zstd")
        return spark.read.schema(frame.schema).parquet(path)

    return _store_with_metrics(frame, write_and_reload, metrics)


def estimate_task_count(df: DataFrame) -> int:
    """Return a task count for compute-heavy work on a scanned or materialized table; Spark considers only its bytes."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scanned or materialized table to one partition per core, unless it has at least that many."""
    num_partitions = estimate_task_count(df)
    return (
        df
        if df.rdd.getNumPartitions() == num_partitions
        else df.repartition(num_partitions)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that straggler tasks in one do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
