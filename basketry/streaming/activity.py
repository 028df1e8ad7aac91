"""Streaming metrics with exact distinct counts. Both jobs read a stream with `schemas.DELIVERY_SCHEMA`.

The state store holds one small entry per distinct key rather than a set per group, which avoids skew by
spreading a busy hour or customer across all partitions. Each trigger merges its increments into a stored
result. Late deliveries are always counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, when, window

from basketry.functions.numbers import coalesce_zero, total
from basketry.operators.cleaning import basket_size
from basketry.operators.deliveries import has_order_id
from basketry.storage.table_set import Transaction, TableSet
from basketry.streaming.job import StreamJob
from basketry.storage.merged_table import MergedTable
from basketry.streaming.novelty import track_keys, trigger_time


class HourlyIntake(StreamJob):
    """Monitors the feed by fetch hour: deliveries, replays, distinct orders, and lines kept or dropped."""

    name = "hourly_intake"

    def __init__(self, tables: TableSet):
        super().__init__(tables)
        self.hours = MergedTable(tables, "hourly_intake", self._add_up, max_portions=1)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # One aggregation tracks three kinds of key. The trigger key is always new and counts the micro-batch's rows.
        keys = {
            "trigger": trigger_time(),
            "delivery": col("delivery_id"),
            "order": when(has_order_id(), col("order_id")),
        }
        deliveries = stream.select(
            window("fetched_at", "1 hour")["start"].alias("window_start"),
            basket_size(col("products")).alias("kept"),
            coalesce_zero(array_size("products")).alias("received"),
            *(key.alias(kind) for kind, key in keys.items()),
        )
        unpivoted = deliveries.unpivot(
            ["window_start", "kept", "received"], list(keys), "kind", "key"
        )
        return track_keys(
            unpivoted.filter(col("key").isNotNull()),
            ["window_start", "kind", "key"],
            count("*").alias("rows"),
            F.max("kept").alias("kept"),
            F.max("received").alias("received"),
        )

    def apply(self, batch: DataFrame, batch_id: int, txn: Transaction) -> None:
        kind, kept_lines = col("kind"), col("kept")
        is_delivery = kind == "delivery"
        increments = (
            batch.filter("is_new")
            .groupBy("window_start")
            .agg(
                count_if(is_delivery).alias("deliveries"),
                (
                    total(when(kind == "trigger", col("rows"))) - count_if(is_delivery)
                ).alias("replays"),
                count_if(kind == "order").alias("distinct_orders"),
                total(when(is_delivery, kept_lines)).alias("kept_lines"),
                total(when(is_delivery, col("received") - kept_lines)).alias(
                    "dropped_lines"
                ),
                count_if(is_delivery & (kept_lines == 0)).alias("empty_baskets"),
            )
        )
        self.hours.update(txn, increments)

    def result(self) -> DataFrame:
        """Return one row per hour with deliveries, including the current partial hour."""
        return self.hours.read()

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in counts.columns[1:])
        )


class CustomerActivity(StreamJob):
    """Maintains running aggregates per customer over all deliveries, including superseded ones."""

    name = "customer_activity"
    _EXTREMES = {
        "last_order_number": F.max,
        "largest_basket": F.max,
        "first_seen": F.min,
        "last_seen": F.max,
    }

    def __init__(self, tables: TableSet):
        super().__init__(tables)
        self.customers = MergedTable(tables, "customer_activity", self._combine)

    def prepare(self, stream: DataFrame) -> DataFrame:
        deliveries = stream.filter(col("user_id") > 0).select(
            "user_id",
            when(has_order_id(), col("order_id")).alias("order_id"),
            coalesce_zero("order_number").alias("last_order_number"),
            basket_size(col("products")).alias("largest_basket"),
            col("fetched_at").alias("first_seen"),
            col("fetched_at").alias("last_seen"),
        )
        return track_keys(deliveries, ["user_id", "order_id"], *self._extremes())

    def apply(self, batch: DataFrame, batch_id: int, txn: Transaction) -> None:
        order_increment = (
            (col("is_new") & has_order_id()).cast("bigint").alias("total_orders")
        )
        self.customers.update(
            txn, batch.select("user_id", order_increment, *self._EXTREMES)
        )

    def result(self) -> DataFrame:
        """Return one row per customer."""
        return self.customers.read()

    def _extremes(self) -> list[Column]:
        return [agg_func(name).alias(name) for name, agg_func in self._EXTREMES.items()]

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.sum("total_orders").alias("total_orders"), *self._extremes()
        )
