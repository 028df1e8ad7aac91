"""Snapshot storage: two Parquet tables, sorted by key and replaced atomically."""

from functools import partial
from typing import Any, NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from basketry.operators.partitioning import sort_for_write
from basketry.session import run_concurrently
from basketry.snapshot import TABLES, Snapshot, TableSpec
from basketry.storage import catalog
from basketry.storage.scratch import scratch_path
from basketry.storage.table_set import Transaction, TableSet, Version

DEFAULT_DATABASE = "orders_db"


class RowCounts(NamedTuple):
    """Row counts of the order and order line tables."""

    order_rows: int = 0
    line_rows: int = 0


def unique_database_name() -> str:
    """Generate a database name that no other run uses."""
    return f"trial_{uuid4().hex}"


class Warehouse:
    """The tables `<database>.orders` and `<database>.order_products`, stored under a root folder."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE
    ):
        self.spark = spark
        self.database = database
        self.store = TableSet(spark, root)

    @classmethod
    def trial(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in scratch storage, for running a job without affecting production tables."""
        return cls(spark, scratch_path(spark, "warehouse"), unique_database_name())

    def snapshot(self, version: Version | None = None) -> Snapshot:
        """Read both tables as of a version (the latest by default). The DataFrames are isolated from later loads."""
        version = version or self.store.latest()
        return Snapshot(
            *(self.store.read(spec.name, spec.schema, version) for spec in TABLES)
        )

    def register(self) -> None:
        """Create the database and both tables if they do not exist, and point them at the latest load."""
        root = self.store.root
        folders = self.store.latest().folders
        catalog.create_database(self.spark, self.database, root.path)
        for spec in TABLES:
            (folder,) = folders.get(spec.name, [f"unloaded/{spec.name}"])
            root.create(folder)
            table_name = catalog.qualified(self.database, spec.name)
            catalog.register_external_table(
                self.spark, table_name, spec.schema, root / folder, spec.comment
            )

    def replace(self, snapshot: Snapshot, **metadata: Any) -> RowCounts:
        """Replace both tables atomically. If either write fails, neither table changes."""
        with self.store.transaction() as txn:
            txn.notes.update(metadata)
            written_snapshot = self.write(txn, snapshot)
        self.register()
        return RowCounts(
            *run_concurrently(self.spark, *(df.count for df in written_snapshot))
        )

    def write(self, txn: Transaction, snapshot: Snapshot) -> Snapshot:
        """Write both tables concurrently in the caller's transaction. Call `register` after it commits."""
        writes = (
            partial(self.write_table, txn, spec, df) for spec, df in snapshot.tables()
        )
        return Snapshot(*run_concurrently(self.spark, *writes))

    def write_table(
        self, txn: Transaction, spec: TableSpec, df: DataFrame
    ) -> DataFrame:
        """Write one table sorted by key. Columns are matched to the schema by name; extra columns are dropped."""
        conformed = df.select(*spec.schema.names).to(spec.schema)
        return txn.replace(spec.name, sort_for_write(conformed, spec.sort_key))
