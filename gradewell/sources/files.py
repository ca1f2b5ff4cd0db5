"""Utilities for folders and small files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


class FileVersion(NamedTuple):
    """Size and fingerprint of a file or folder, used for change detection."""

    size: int
    stamp: str


def version(spark: SparkSession, path: str) -> FileVersion:
    """Return the size in bytes and a fingerprint that changes when a file is added, removed or rewritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"nothing at {path}")
    if not (status := fs.getFileStatus(hadoop_path)).isDirectory():
        return FileVersion(
            status.getLen(), f"{status.getLen()}-{status.getModificationTime()}"
        )
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    size, metadata_hash = listing.selectExpr(
        "sum(length)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return FileVersion(size or 0, f"{size}-{metadata_hash}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically; fail if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def _make_unique_sibling_path(path: str, folder: str) -> str:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{folder}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def make_staging_path(path: str) -> str:
    """Return a unique hidden staging path next to ``path``, on the same file system."""
    return _make_unique_sibling_path(path, "_staging")


def archive(spark: SparkSession, path: str) -> str | None:
    """Move ``path``, if it exists, into the sibling ``_previous`` folder for rollback and return the backup path."""
    if not exists(spark, path):
        return None
    move(spark, path, backup_path := _make_unique_sibling_path(path, "_previous"))
    return backup_path


def publish(spark: SparkSession, staging: str, path: str) -> None:
    """Replace ``path`` with the staged output, rolling back if the move fails or is interrupted."""
    backup_path = archive(spark, path)
    try:
        move(spark, staging, path)
    finally:
        if backup_path and not exists(spark, path):
            move(spark, backup_path, path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and publish it to ``path`` if the block succeeds."""
    staging = make_staging_path(path)
    yield staging
    publish(spark, staging, path)


def write_and_count(
    frame: DataFrame, path: str, file_format: str = "parquet", **options
) -> int:
    """Write to a new path and return the row count, computed in the same pass."""
    observation = Observation()
    frame.observe(observation, expr("count(1) AS rows")).write.save(
        path, file_format, **options
    )
    return observation.get["rows"]


def save_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return the saved rows."""
    spark = frame.sparkSession
    with replacing(spark, path) as staging:
        frame.write.parquet(staging)
    return spark.read.schema(frame.schema).parquet(path)


def save_partitions(
    frame: DataFrame, path: str, partition_col: str, dates: Sequence[date]
) -> None:
    """Overwrite the given date partitions, archiving any that no longer have rows."""
    spark = frame.sparkSession
    staging = make_staging_path(path)
    frame.write.partitionBy(partition_col).parquet(staging)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    staged_partitions = list_names(spark, staging)
    for partition_dir in (f"{partition_col}={day}" for day in dates):
        if partition_dir in staged_partitions:
            publish(spark, f"{staging}/{partition_dir}", f"{path}/{partition_dir}")
        else:
            archive(spark, f"{path}/{partition_dir}")
