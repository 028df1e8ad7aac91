"""A keyed merge-on-read table whose update cost scales with micro-batch size rather than table size."""

from collections import Counter
from collections.abc import Callable, Container
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    pmod,
    shiftright,
    to_date,
    unix_date,
)
from pyspark.sql.types import StructType

from basketry.storage.table_set import Transaction, TableSet, partition_of

# Key ranges wrap around at this many partitions, so commit size stays bounded for any key distribution.
_MAX_PARTITIONS = 1024


def id_range_partition(col_name: str) -> Column:
    """Return a partition expression that buckets ids into ranges of 2^26 consecutive values."""
    return shiftright(col_name, 26)


def day_range_partition(col_name: str, days: int = 1) -> Column:
    """Return a partition expression that buckets dates into ranges of `days` days."""
    return floor(unix_date(to_date(col_name)) / days)


@dataclass(frozen=True)
class MergedTable:
    """A Parquet table partitioned by `key_range`, where `merge` combines rows with the same key, e.g. by summing.

    `merge` must preserve its input columns and give the same result regardless of how rows are batched or
    ordered; the default keeps all rows. Each update then only appends its own merged rows as a delta, and
    readers merge the deltas. Once a partition has accumulated `max_portions` deltas, the next update compacts
    it without rewriting the other partitions.
    """

    tables: TableSet
    name: str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    key_range: Column | None = None
    max_portions: int = 36

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Return the merged rows as of the latest commit. With a schema, an unwritten table reads as empty."""
        version = self.tables.latest()
        folders = version.folders.get(self.name, [])
        deltas = self.tables.read(self.name, schema, version)
        return (
            self.merge(deltas)
            if len(set(map(partition_of, folders))) < len(folders)
            else deltas
        )

    def portions(self, near: DataFrame) -> DataFrame:
        """Read unmerged rows from only the partitions that the rows of `near` map to, using its schema."""
        table_exists = self.name in self.tables.latest().folders
        partition_rows = (
            near.select(self._partition()).distinct().collect() if table_exists else []
        )
        return self._stored({partition for (partition,) in partition_rows}, near.schema)

    def update(self, txn: Transaction, changes: DataFrame) -> None:
        """Merge the changes into the table as part of a transaction."""
        delta_counts = Counter(
            map(partition_of, self.tables.latest().folders.get(self.name, []))
        )
        if to_compact := {
            partition
            for partition, count in delta_counts.items()
            if count >= self.max_portions
        }:
            changes = self._stored(to_compact).unionByName(changes)
        txn.add_to_partitions(
            self.name, self.merge(changes), self._partition(), replacing=to_compact
        )

    def _partition(self) -> Column:
        return (
            lit(0)
            if self.key_range is None
            else coalesce(pmod(self.key_range, _MAX_PARTITIONS), lit(0))
        )

    def _stored(
        self, partitions: Container[int], schema: StructType | None = None
    ) -> DataFrame:
        version = self.tables.latest()
        folders = [
            folder
            for folder in version.folders.get(self.name, [])
            if partition_of(folder) in partitions
        ]
        return self.tables.read(
            self.name, schema, replace(version, folders={self.name: folders})
        )
