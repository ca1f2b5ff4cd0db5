"""A Parquet table with atomic commits, so jobs can be interrupted safely at any point.

Every write goes to a new folder and becomes visible only once a small manifest references it, so readers
never see a partial write. The manifest also stores the writer's progress, so a batch and the
record that it was applied are committed together. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.types import StructType

from gradewell.operators.joins import join_lookup
from gradewell.operators.picks import first_per_key
from gradewell.sources import files
from gradewell.workspace import Stored

# Upserts and appends write only their own rows. After this many writes, their small folders are compacted.
WRITES_BEFORE_MERGE = 16


class SavedTable:
    """A versioned table at ``path``; ``upsert`` matches rows on ``keys`` using null-safe equality.

    The keys are saved with the first write, so a reader needs only the path.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = ()):
        self.spark, self.path = spark, path
        self._manifest = dict(version=0, keys=list(keys), progress={}, rows_written=0)
        if manifests := files.list_names(spark, f"{path}/manifests"):
            self._manifest = json.loads(
                files.read_text(spark, f"{path}/manifests/{manifests[-1]}")
            )
        self.keys = self._manifest["keys"]

    @property
    def exists(self) -> bool:
        return self._manifest["version"] > 0

    @property
    def progress(self) -> dict[str, Any]:
        """Progress metadata recorded by committed writes."""
        return self._manifest["progress"]

    @property
    def rows_written(self) -> int:
        """Row count of the last committed write."""
        return self._manifest["rows_written"]

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        if not self.exists:
            raise FileNotFoundError(f"no finished table at {self.path}")
        base_df = self._scan(
            self._manifest["folders"] + self._manifest["appends"], self._schema()
        )
        if not self._manifest["upserts"]:
            return base_df
        upserted_keys = self._upserts().select(struct(*self.keys).alias("_key"))
        latest_upserts = self._newest().drop("_version")
        return base_df.join(
            upserted_keys, struct(*self.keys) == col("_key"), "left_anti"
        ).unionByName(latest_upserts)

    def with_saved_rows(self, batch: Stored) -> DataFrame:
        """Union a batch of partial aggregates with the existing rows for its keys, ready to merge and upsert."""
        if not self.exists:
            return batch.frame
        batch_keys = batch.narrowed(batch.frame.select(*self.keys))
        return batch.frame.unionByName(
            join_lookup(self.read(), batch_keys, self.keys, "left_semi", null_safe=True)
        )

    def replace(self, df: DataFrame, **progress: Any) -> None:
        folder, row_count = self._write(df)
        self._commit(
            row_count,
            progress,
            schema=df.schema.jsonValue(),
            folders=[folder],
            appends=[],
            upserts=[],
        )

    def append(self, df: DataFrame, **progress: Any) -> None:
        if not self.exists:
            return self.replace(df, **progress)
        folders = self._manifest["folders"]
        appends = self._manifest["appends"]
        if len(appends) >= WRITES_BEFORE_MERGE:
            compacted_folder, _ = self._write(self._scan(appends, self._schema()))
            folders = [*folders, compacted_folder]
            appends = []
        folder, row_count = self._write(self._checked(df))
        self._commit(row_count, progress, folders=folders, appends=[*appends, folder])

    def upsert(self, df: DataFrame, **progress: Any) -> None:
        """Insert or replace rows by key; keys must be unique in ``df``."""
        if not self.keys:
            raise ValueError(f"{self.path} needs keys for an upsert")
        if not self.exists:
            return self.replace(df, **progress)
        if len(self._manifest["upserts"]) >= WRITES_BEFORE_MERGE:
            self._merge_upserts()
        folder, row_count = self._write(
            self._checked(df).withColumn("_version", lit(self._manifest["version"] + 1))
        )
        self._commit(row_count, progress, upserts=[*self._manifest["upserts"], folder])

    def _upserts(self) -> DataFrame:
        return self._scan(
            self._manifest["upserts"], self._schema().add("_version", "integer")
        )

    def _newest(self) -> DataFrame:
        return first_per_key(self._upserts(), self.keys, [desc("_version")])

    def _merge_upserts(self) -> None:
        """Compact the upserts, rewriting the whole table only once they reach a quarter of the base row count."""
        if (
            4 * self._upserts().count()
            >= self._scan(self._manifest["folders"], self._schema()).count()
        ):
            return self.replace(self.read())
        folder, row_count = self._write(self._newest())
        self._commit(row_count, {}, upserts=[folder])

    def _schema(self) -> StructType:
        return StructType.fromJson(self._manifest["schema"])

    def _checked(self, df: DataFrame) -> DataFrame:
        expected_schema = self._schema()
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in expected_schema
        }:
            raise ValueError(
                f"{self.path} holds {expected_schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return df

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        )

    def _write(self, df: DataFrame) -> tuple[str, int]:
        folder = uuid.uuid4().hex
        return folder, files.write_and_count(df, f"{self.path}/data/{folder}")

    def _commit(self, row_count: int, progress: dict[str, Any], **changes: Any) -> None:
        version = self._manifest["version"] + 1
        manifest = (
            self._manifest
            | changes
            | dict(
                version=version,
                rows_written=row_count,
                progress=self.progress | progress,
            )
        )
        files.create_text(
            self.spark,
            f"{self.path}/manifests/{version:012d}.json",
            json.dumps(manifest),
        )
        self._manifest = manifest
