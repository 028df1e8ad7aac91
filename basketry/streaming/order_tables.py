"""Streaming jobs that append or upsert the feed's orders. Both read a stream with `schemas.DELIVERY_SCHEMA`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from basketry.operators.cleaning import clean_orders
from basketry.operators.deliveries import (
    REJECTED_DELIVERIES,
    has_order_id,
    newest_per_order,
)
from basketry.operators.flatten import clean_and_flatten, order_rows
from basketry.snapshot import ORDERS, TABLES, Snapshot
from basketry.storage.scratch import cached
from basketry.storage.table_set import Transaction, TableSet
from basketry.streaming.job import StreamJob
from basketry.storage.merged_table import MergedTable, id_range_partition
from basketry.streaming.novelty import filter_new_deliveries


class AppendOrders(StreamJob):
    """Cleans each delivery and appends it exactly once to the order and order line tables."""

    name = "append_orders"

    def __init__(self, tables: TableSet):
        super().__init__(tables)
        self.stored = {
            spec.name: MergedTable(
                tables, spec.name, key_range=id_range_partition("delivery_id")
            )
            for spec in TABLES
        }

    def apply(self, batch: DataFrame, batch_id: int, txn: Transaction) -> None:
        with cached(
            filter_new_deliveries(batch, self.stored[ORDERS.name])
        ) as new_deliveries:
            for spec, df in clean_and_flatten(
                new_deliveries, col("fetched_at"), carry=["delivery_id"]
            ).tables():
                self.stored[spec.name].update(txn, df)

    def history(self) -> Snapshot:
        """Return both tables, with each row's `delivery_id` and fetch timestamp."""
        version = self.tables.latest()
        return Snapshot(
            *(self.tables.read(spec.name, version=version) for spec in TABLES)
        )

    def result(self) -> DataFrame:
        """Return every stored order row with its features and stored line count."""
        orders, lines = self.history()
        feature_cols = ("order_day_name", "is_first_order", "order_time_category")
        return (
            orders.select(
                "delivery_id", "ingested_at", "order_id", "user_id", *feature_cols
            )
            .join(
                lines.groupBy("delivery_id").agg(count("*").alias("line_rows")),
                "delivery_id",
                "left",
            )
            .fillna(0, ["line_rows"])
        )


class UpsertOrders(StreamJob):
    """Upserts the latest cleaned version of each order. A late-arriving older delivery never overwrites a newer one."""

    name = "upsert_orders"

    def __init__(self, tables: TableSet):
        super().__init__(tables)
        self.newest = MergedTable(
            tables, "newest_orders", newest_per_order, id_range_partition("order_id")
        )
        self.rejected = MergedTable(
            tables, REJECTED_DELIVERIES, lambda df: df.dropDuplicates(["delivery_id"])
        )

    def apply(self, batch: DataFrame, batch_id: int, txn: Transaction) -> None:
        cleaned = clean_orders(batch.filter(has_order_id()))
        orders = order_rows(cleaned, col("fetched_at"), carry=["delivery_id"])
        self.newest.update(txn, orders.withColumnRenamed("ingested_at", "fetched_at"))
        self.rejected.update(txn, batch.filter(~has_order_id()))

    def result(self) -> DataFrame:
        """Return one order table row per order, with its source `delivery_id`."""
        order_cols = (name for name in ORDERS.schema.names if name != "ingested_at")
        return self.newest.read().select(
            *order_cols, "delivery_id", col("fetched_at").alias("ingested_at")
        )
