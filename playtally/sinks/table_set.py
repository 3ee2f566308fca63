"""Atomic commits across multiple Parquet tables.

Spark commits each write independently, so the tables in a set share one manifest, which lists the folders
of every table and is published after the last write.
"""

from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import files
from playtally.manifests import Manifest

_UNPARTITIONED = ""
_PARTITION_COLUMN = "part"

# Dates outside this range only come from faulty clocks and are clamped to the first or last partition.
_FIRST_DAY = date(2000, 1, 1)
_LAST_DAY = date(2049, 12, 31)


def date_to_partition(date_column: Column) -> Column:
    """Convert a date to its ISO-formatted partition value, clamping it to bound the number of partitions."""
    return (
        F.when(date_column < _FIRST_DAY, _FIRST_DAY)
        .when(date_column > _LAST_DAY, _LAST_DAY)
        .otherwise(date_column)
        .cast("string")
    )


@dataclass(frozen=True)
class Table:
    """A table's name, DDL schema and optional date partition column."""

    name: str
    schema: str
    split_by: str | None = None

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that a small partition is written as one file and a large one as several."""
        return (
            df.hint("rebalance", self.split_by)
            if self.split_by
            else df.hint("rebalance")
        )


class TableSetVersion:
    """A snapshot of a table set at one manifest, plus any uncommitted changes and their ``notes``."""

    def __init__(self, manifest: Manifest):
        self._manifest = manifest
        self._folders: dict[str, dict[str, list[str]]] = manifest.content.get(
            "folders", {}
        )
        self._changed = False
        self.number = manifest.number
        self.progress: dict[str, int] = manifest.content.get("progress", {})
        self.notes: dict[str, Any] = {}

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self._folders

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or only the given partitions (see ``date_to_partition``). A missing table reads as empty."""
        partition_folders = self._folders.get(table.name, {})
        selected_partitions = partition_folders if partitions is None else partitions
        return self._scan(
            table,
            [
                folder
                for partition in selected_partitions
                for folder in partition_folders.get(partition, ())
            ],
        )

    def write_counts(self, table: Table) -> dict[str, int]:
        """Return the number of separate writes that make up each partition of the table."""
        return {
            partition: len(folders)
            for partition, folders in self._folders.get(table.name, {}).items()
        }

    def claim(self, source: str, batch_id: int = 0) -> bool:
        """Mark a source's batch as processed. Return False if this batch or a later one is already recorded."""
        if source in self.progress and self.progress[source] >= batch_id:
            return False
        self.progress[source] = batch_id
        self._changed = True
        return True

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self._partitions_to_change(table)

    def adopt(self, table: Table, path: str) -> None:
        """Initialize an unpartitioned table from existing Parquet files, which are read in place and never modified."""
        self._partitions_to_change(table)[_UNPARTITIONED] = [
            files.qualify_path(self._manifest.spark, path)
        ]

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table."""
        self.create(table)
        for partition, folder in self._write(table, df).items():
            self._add(table, partition, folder)

    def append_routed(self, tables: Iterable[Table], df: DataFrame) -> None:
        """Append each row to the unpartitioned table named in its ``table`` column, in a single pass."""
        table_folders = self._write_parts(
            "routed", df.withColumnRenamed("table", _PARTITION_COLUMN)
        )
        for table in tables:
            self.create(table)
            if table.name in table_folders:
                self._add(table, _UNPARTITIONED, table_folders[table.name])

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._folders[table.name] = {
            partition: [folder] for partition, folder in self._write(table, df).items()
        }
        self._changed = True

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. An unpartitioned table counts as a single partition."""
        partition_folders = self._partitions_to_change(table)
        for partition, folder in self._write(table, df).items():
            partition_folders[partition] = [folder]

    def take_out(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Remove the given partitions from this version and return their rows."""
        partition_folders = self._partitions_to_change(table)
        return self._scan(
            table,
            [
                folder
                for partition in partitions
                for folder in partition_folders.pop(partition)
            ],
        )

    def publish(self) -> None:
        """Commit any pending changes, making them visible to readers."""
        if self._changed:
            self._manifest.publish_next(
                {
                    "folders": self._folders,
                    "progress": self.progress,
                    "notes": self.notes,
                }
            )

    def _partitions_to_change(self, table: Table) -> dict[str, list[str]]:
        self._changed = True
        return self._folders.setdefault(table.name, {})

    def _add(self, table: Table, partition: str, folder: str) -> None:
        self._partitions_to_change(table).setdefault(partition, []).append(folder)

    def _scan(self, table: Table, folders: Iterable[str]) -> DataFrame:
        return self._manifest.spark.read.schema(table.schema).parquet(
            *map(self._path, folders)
        )

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        if table.split_by:
            return self._write_parts(
                table.name,
                df.withColumn(
                    _PARTITION_COLUMN, date_to_partition(F.col(table.split_by))
                ),
            )
        folder = self._manifest.new_folder_name(table.name)
        df.write.parquet(self._path(folder))
        return {_UNPARTITIONED: folder}

    def _write_parts(self, label: str, df: DataFrame) -> dict[str, str]:
        folder = self._manifest.new_folder_name(label)
        df.write.partitionBy(_PARTITION_COLUMN).parquet(self._path(folder))
        names = files.list_names(self._manifest.spark, self._path(folder))
        prefix = f"{_PARTITION_COLUMN}="
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in names
            if name.startswith(prefix)
        }

    def _path(self, folder: str) -> str:
        is_external = ":/" in folder
        return folder if is_external else f"{self._manifest.root}/{folder}"


class TableSet:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def latest(self) -> TableSetVersion:
        """Return the latest committed version. Read multiple tables from one version for a consistent snapshot."""
        return TableSetVersion(Manifest.newest(self.spark, self.root))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or only the given partitions, from the latest committed version."""
        return self.latest().read(table, partitions)

    @contextmanager
    def transaction(self) -> Iterator[TableSetVersion]:
        """Commit all changes made to the yielded version, or none if the block raises."""
        version = self.latest()
        yield version
        version.publish()
