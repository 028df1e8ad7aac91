"""Atomic commits across multiple Parquet tables.

Overwriting a Parquet table in place leaves it empty if the write fails, and two tables cannot be
overwritten atomically. Instead, every write goes to a new folder, and a small numbered JSON commit file,
written last, lists each table's folders. Readers use the latest commit and never see a partial update.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketry.storage.files import Folder, ManagedFolder

_COMMITS = "commits"
_DATA = "data"
_PARTITION = "key_range"


def _commit_file(number: int) -> str:
    return f"{_COMMITS}/{number:012d}.json"


def partition_of(folder: str) -> int:
    """Return the partition number of a table folder, or 0 if the table is unpartitioned."""
    _, separator, number = folder.rpartition(f"/{_PARTITION}=")
    return int(number) if separator else 0


@dataclass
class Version:
    """The manifest of one commit: each table's folders and schema, plus job metadata in `notes`."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def schema(self, table: str) -> StructType:
        """Return the schema that a table was last written with."""
        return StructType.fromJson(self.schemas[table])


class Transaction:
    """The staged writes of a transaction, at most one per table."""

    def __init__(self, data_folder: str):
        self._data_folder = data_folder
        self._schemas: dict[str, dict] = {}
        self._added: dict[str, list[str]] = {}
        self._replaced: dict[str, Collection[int]] = {}
        self.folders: dict[str, ManagedFolder] = {}
        self.notes: dict[str, Any] = {}

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to an unpartitioned table and return a DataFrame over the written files."""
        folder = self._new_folder(table, df)
        df.write.mode("append").parquet(folder.path)
        self._added[table] = [f"{_DATA}/{folder.name}"]
        return df.sparkSession.read.schema(df.schema).parquet(folder.path)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table and return a DataFrame over the written files."""
        self._replaced[table] = {0}
        return self.append(table, df)

    def add_to_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column,
        replacing: Collection[int],
    ) -> None:
        """Append rows to a table's numbered partitions, overwriting the partitions listed in `replacing`."""
        folder = self._new_folder(table, df)
        df.withColumn(_PARTITION, partition_col).write.mode("append").partitionBy(
            _PARTITION
        ).parquet(folder.path)
        self._added[table] = [
            f"{_DATA}/{folder.name}/{name}" for name in folder.names()
        ]
        self._replaced[table] = replacing

    def applied_to(self, base: Version) -> Version:
        """Return the version produced by committing these writes on top of `base`."""
        folders = dict(base.folders)
        for table, added in self._added.items():
            retained = [
                path
                for path in folders.get(table, [])
                if partition_of(path) not in self._replaced.get(table, ())
            ]
            folders[table] = retained + added
        return Version(
            base.number + 1,
            folders,
            base.schemas | self._schemas,
            base.notes | self.notes,
        )

    def _new_folder(self, table: str, df: DataFrame) -> ManagedFolder:
        if table in self.folders or not table.isidentifier():
            raise ValueError(
                f"{table!r} is no valid table name, or was already written in this transaction"
            )
        self._schemas[table] = df.schema.jsonValue()
        self.folders[table] = ManagedFolder(df.sparkSession, self._data_folder, table)
        return self.folders[table]


class TableSet:
    """Named tables under one root folder. Supports a single writer job and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._committing = Lock()
        self._newest_seen = 0
        self._written: list[ManagedFolder] = []

    def version(self, number: int) -> Version:
        """Load a committed version. Version 0 is the empty state before the first commit."""
        return (
            Version(**json.loads(self.root.read_text(_commit_file(number))))
            if number > 0
            else Version()
        )

    def latest(self) -> Version:
        """Return the latest committed version."""
        # List the folder only once, since a long-running stream accumulates many commit files.
        number = self._newest_seen or max(
            (int(name.split(".")[0]) for name in self.root.names(_COMMITS)), default=0
        )
        while self.root.has(_commit_file(number + 1)):
            number += 1
        self._newest_seen = number
        return self.version(number)

    def read(
        self,
        table: str,
        schema: StructType | str | None = None,
        version: Version | None = None,
    ) -> DataFrame:
        """Read a table as of a version (the latest by default). With a schema, a missing table reads as empty."""
        version = version or self.latest()
        if table in version.folders:
            schema = schema or version.schema(table)
        elif schema is None:
            raise LookupError(f"{self.root.path} holds no table {table}")
        return self.spark.read.schema(schema).parquet(
            *(self.root / f for f in version.folders.get(table, []))
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically on exit. If the block raises, delete its staged files."""
        txn = Transaction(self.root / _DATA)
        try:
            yield txn
        except BaseException:
            for folder in txn.folders.values():
                folder.discard()
            raise
        if not txn.folders and not txn.notes:
            return
        with self._committing:
            version = txn.applied_to(self.latest())
            temp_file = f"{_COMMITS}/_{uuid4().hex}"
            self.root.write_text(temp_file, json.dumps(asdict(version)))
            self.root.move(temp_file, _commit_file(version.number))
            self._written += txn.folders.values()

    def superseded(self, keep_versions: int = 1) -> list[str]:
        """List folders not referenced by the last `keep_versions` versions. Older readers may still be using them."""
        in_use = self._in_use(keep_versions)
        return [
            self.root / f"{_DATA}/{name}"
            for name in self.root.names(_DATA)
            if name not in in_use
        ]

    def discard_own_superseded(self, keep_versions: int) -> None:
        """Delete only the superseded folders that were written by this instance."""
        in_use = self._in_use(keep_versions)
        for folder in self._written:
            if folder.name not in in_use:
                folder.discard()
        self._written = [folder for folder in self._written if folder.name in in_use]

    def _in_use(self, keep_versions: int) -> set[str]:
        latest = self.latest()
        versions = [
            latest,
            *(
                self.version(latest.number - offset)
                for offset in range(1, keep_versions)
            ),
        ]
        return {
            path.split("/")[1]
            for version in versions
            for paths in version.folders.values()
            for path in paths
        }
