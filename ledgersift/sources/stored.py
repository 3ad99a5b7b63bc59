"""Partitioned Parquet tables with crash-safe, partition-level updates."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    desc,
    lit,
    row_number,
    split,
)
from pyspark.sql.types import StructType

from ledgersift.operators.joins import null_safe_join
from ledgersift.sources.files import CommitLog, HadoopPath
from ledgersift.workspace import materialize

_VERSION = "version"


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, overwriting everything at ``path``."""
    _writer(df, partition_col).option("partitionOverwriteMode", "static").parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_col: str, partition_values: Sequence
) -> None:
    """Overwrite only the given partitions with the matching rows of ``df``, emptying those with no matching rows."""
    df = df.where(
        col(partition_col)
        .cast("string")
        .isin([str(value) for value in partition_values])
    )
    _writer(df, partition_col).option("partitionOverwriteMode", "dynamic").parquet(path)
    for empty_partition in {str(value) for value in partition_values}.difference(
        _partition_values(df, partition_col)
    ):
        df.drop(partition_col).limit(0).write.mode("overwrite").parquet(
            f"{path}/{partition_col}={empty_partition}"
        )


def _writer(df: DataFrame, partition_col: str) -> DataFrameWriter:
    """Return a writer that rebalances so small partitions get one file and large ones are split across tasks."""
    return (
        df.hint("rebalance", partition_col)
        .write.partitionBy(partition_col)
        .mode("overwrite")
    )


def _partition_values(df: DataFrame, partition_col: str) -> list[str]:
    return [
        row[0]
        for row in df.select(col(partition_col).cast("string")).distinct().collect()
    ]


class VersionedTable(ABC):
    """A single-writer table that is unique on ``keys`` and partitioned by a non-null date or numeric column.

    An upsert writes its partitions under a new ``version=...`` directory, then commits a manifest that maps each
    partition to its current version. This makes the upsert atomic for readers and reruns.

    An instance deletes the directories it wrote one commit after they are superseded. Directories left by earlier
    runs are never deleted; ``unused_folders`` lists the unreferenced ones.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], partition_col: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.partition = partition_col
        self._root = HadoopPath(spark, path)
        self._manifests = CommitLog(self._root / "_manifests")
        self._own_partitions: dict[str, set[str]] = {}
        self._own_manifests: list[HadoopPath] = []

    def exists(self) -> bool:
        """Return whether ``create`` has completed and committed a manifest."""
        return self._manifests.latest() is not None

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, replacing any existing contents."""
        self._commit(df, df.schema.jsonValue(), {})

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        manifest = self._manifests.latest()
        schema = StructType.fromJson(manifest["schema"])
        versions = manifest["versions"]
        version_dirs = [
            f"{self.path}/{_VERSION}={version}"
            for version in sorted(set(versions.values()))
        ]
        reader = self.spark.read.schema(
            StructType([*schema]).add(_VERSION, "string")
        ).option("basePath", self.path)
        active_partitions = split(
            lit(" ".join(f"{version}/{value}" for value, version in versions.items())),
            " ",
        )
        is_current = array_contains(
            active_partitions, concat_ws("/", _VERSION, self.partition)
        )
        return reader.parquet(*version_dirs).where(is_current).select(*schema.names)

    @abstractmethod
    def upsert(self, updates_df: DataFrame) -> list[str]:
        """Upsert ``updates_df`` by key and return the affected partitions."""

    def unused_folders(self) -> list[str]:
        """List partition directories not in the latest manifest. They are safe to delete while no writer is running."""
        active_dirs = {
            self._folder(version, value)
            for value, version in self._manifests.latest()["versions"].items()
        }
        versions = [
            name.partition("=")[2]
            for name in self._root.names()
            if name.startswith(f"{_VERSION}=")
        ]
        all_dirs = {
            self._folder(version, value)
            for version in versions
            for value in self._partitions_of(version)
        }
        return [
            f"{self.path}/{directory}" for directory in sorted(all_dirs - active_dirs)
        ]

    def _commit(
        self, df: DataFrame, schema: dict, retained_versions: dict[str, str]
    ) -> None:
        version = uuid.uuid4().hex
        write_partitioned(df, f"{self.path}/{_VERSION}={version}", self.partition)
        self._own_partitions[version] = self._partitions_of(version)
        versions = retained_versions | dict.fromkeys(
            self._own_partitions[version], version
        )
        self._own_manifests.append(
            self._manifests.commit({"schema": schema, "versions": versions})
        )
        if len(self._own_manifests) > 2:
            self._own_manifests.pop(0).discard()

    def _discard_own_folders(self, active_versions: dict[str, str]) -> None:
        for version, written_partitions in list(self._own_partitions.items()):
            stale_partitions = {
                value
                for value in written_partitions
                if active_versions.get(value) != version
            }
            if stale_partitions == written_partitions:
                (self._root / f"{_VERSION}={version}").discard()
                del self._own_partitions[version]
                continue
            for value in stale_partitions:
                (self._root / self._folder(version, value)).discard()
                written_partitions.remove(value)

    def _folder(self, version: str, partition_value: str) -> str:
        return f"{_VERSION}={version}/{self.partition}={partition_value}"

    def _partitions_of(self, version: str) -> set[str]:
        names = (self._root / f"{_VERSION}={version}").names()
        return {
            name.partition("=")[2]
            for name in names
            if name.startswith(f"{self.partition}=")
        }


class CopyOnWriteTable(VersionedTable):
    """A table for updates confined to a few partitions, such as recent days. An upsert rewrites each of them once."""

    def upsert(
        self, updates_df: DataFrame, obsolete: DataFrame | None = None
    ) -> list[str]:
        """Upsert ``updates_df`` by key and return the affected partitions.

        The operation is idempotent. ``obsolete`` identifies additional rows to remove, by key and partition: rows that
        were deleted or moved to another partition.
        """
        manifest = self._manifests.latest()
        updates_df = materialize(updates_df)
        key_and_partition_cols = [*self.keys, self.partition]
        deletes_df = updates_df.select(*key_and_partition_cols)
        if obsolete is not None:
            deletes_df = deletes_df.unionByName(
                materialize(obsolete.select(*key_and_partition_cols))
            )
        affected_partitions = _partition_values(deletes_df, self.partition)
        if affected_partitions:
            retained_df = null_safe_join(
                self.read_partitions(affected_partitions),
                deletes_df.select(*self.keys),
                self.keys,
                "left_anti",
            )
            retained_versions = {
                value: manifest["versions"][value]
                for value in manifest["versions"].keys() - affected_partitions
            }
            self._discard_own_folders(manifest["versions"])
            self._commit(
                retained_df.unionByName(updates_df),
                manifest["schema"],
                retained_versions,
            )
        return affected_partitions

    def read_partitions(self, partition_values: Sequence[str]) -> DataFrame:
        """Read the given partitions from the current snapshot."""
        return self.read().where(
            col(self.partition).cast("string").isin(list(partition_values))
        )


class MergeOnReadTable(VersionedTable):
    """A table for updates that are spread across the key space and cannot be confined to a few partitions.

    An upsert appends its rows as a new ``revision``, and reads keep the latest revision per key. The table is
    compacted only when it would exceed ``max_revisions``, which also bounds the number of stored rows per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_revisions: int = 32,
    ) -> None:
        super().__init__(spark, path, keys, "revision")
        self.max_revisions = max_revisions

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, replacing any existing contents."""
        super().create(self._as_revision(df, 0))

    def read(self) -> DataFrame:
        """Read the latest row for each key, including its revision number."""
        return self._latest(super().read())

    def upsert(self, updates_df: DataFrame) -> list[str]:
        """Upsert ``updates_df`` by key and return the revision written."""
        manifest = self._manifests.latest()
        active_versions = manifest["versions"]
        revision = max(map(int, active_versions), default=0) + 1
        df = self._as_revision(updates_df, revision)
        self._discard_own_folders(active_versions)
        if len(active_versions) >= self.max_revisions:
            df = self._as_revision(
                self._latest(super().read().unionByName(df)), revision
            )
            active_versions = {}
        self._commit(df, manifest["schema"], active_versions)
        return [str(revision)]

    def _as_revision(self, df: DataFrame, revision: int) -> DataFrame:
        return df.withColumn(self.partition, lit(revision).cast("long"))

    def _latest(self, df: DataFrame) -> DataFrame:
        revision_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(self.partition))
        )
        return df.withColumn("_age", revision_rank).where("_age = 1").drop("_age")
