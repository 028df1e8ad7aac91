"""Streaming sales aggregations. Both jobs read a stream of `schemas.DELIVERY_SCHEMA` and never drop late data."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    max_by,
    struct,
    transform,
    window,
)

from basketry.functions.clock import timestamp_literal
from basketry.functions.features import reorder_flag
from basketry.functions.numbers import coalesce_zero, percent
from basketry.functions.text import default_if_empty, trim_whitespace
from basketry.operators.cleaning import filter_named_lines
from basketry.operators.deliveries import has_order_id, newest_per_order
from basketry.operators.partitioning import broadcast_if_small
from basketry.operators.ranking import top_per_group
from basketry.storage.scratch import cached
from basketry.storage.table_set import Transaction, TableSet
from basketry.streaming.job import StreamJob
from basketry.storage.merged_table import (
    MergedTable,
    day_range_partition,
    id_range_partition,
)
from basketry.streaming.novelty import filter_new_deliveries


def _clean_text_field(line: Column, field_name: str) -> Column:
    return default_if_empty(trim_whitespace(line[field_name])).alias(field_name)


class DepartmentTotals(StreamJob):
    """Maintains volume and reorder rate per department. A corrected order replaces its earlier line items.

    The job stores the contribution of each order's latest delivery. Each trigger reads only the order id
    ranges affected by its micro-batch, retracts those orders' previous contributions and adds the new ones.
    """

    name = "department_totals"
    _COUNTERS = ("total_items", "total_orders", "reordered_items")

    def __init__(self, tables: TableSet):
        super().__init__(tables)
        self.contributions = MergedTable(
            tables,
            "order_contributions",
            newest_per_order,
            id_range_partition("order_id"),
        )
        self.totals = MergedTable(
            tables, "department_totals", self._add_up, max_portions=1
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        def normalize_line(line: Column) -> Column:
            is_reordered = reorder_flag(coalesce_zero(line["reordered"])).alias(
                "is_reordered"
            )
            return struct(_clean_text_field(line, "department"), is_reordered)

        lines = transform(filter_named_lines(col("products")), normalize_line).alias(
            "lines"
        )
        return stream_df.filter(has_order_id()).select(
            "order_id", "fetched_at", "delivery_id", lines
        )

    def apply(self, batch_df: DataFrame, batch_id: int, txn: Transaction) -> None:
        with cached(newest_per_order(batch_df)) as incoming_df:
            self.contributions.update(txn, incoming_df)
            affected_ids_df = broadcast_if_small(incoming_df.select("order_id"))
            previous_df = newest_per_order(
                self.contributions.portions(near=incoming_df).join(
                    affected_ids_df, "order_id", "left_semi"
                )
            )
            updated_df = newest_per_order(incoming_df.union(previous_df))
            self.totals.update(
                txn, self._counted(updated_df, 1).union(self._counted(previous_df, -1))
            )

    def result(self) -> DataFrame:
        """Return the totals and reorder rate for each department that has line items."""
        reorder_rate = percent(col("reordered_items"), col("total_items"), 2)
        return self.totals.read().withColumn("reorder_rate_pct", reorder_rate)

    def _counted(self, orders_df: DataFrame, sign: int) -> DataFrame:
        agg_exprs = (count("*"), lit(1), F.sum("is_reordered"))
        return (
            orders_df.select("order_id", inline("lines"))
            .groupBy("order_id", "department")
            .agg(
                *(
                    (expr * sign).alias(name)
                    for name, expr in zip(self._COUNTERS, agg_exprs)
                )
            )
            .drop("order_id")
        )

    def _add_up(self, deltas_df: DataFrame) -> DataFrame:
        totals_df = deltas_df.groupBy("department").agg(
            *(F.sum(name).alias(name) for name in self._COUNTERS)
        )
        return totals_df.filter(col("total_items") != 0)


class TopProducts(StreamJob):
    """Maintains the top-selling products for each sliding window over fetch time.

    Line items are pre-aggregated once per slide interval (`step`). Each trigger increments those counts and
    re-ranks only the windows that contain its deliveries.
    """

    name = "top_products"
    _PRODUCT = ("product_name", "department")

    def __init__(
        self,
        tables: TableSet,
        length: timedelta = timedelta(hours=1),
        step: timedelta = timedelta(minutes=10),
        limit: int = 10,
    ):
        if length % step:
            raise ValueError("the length of a window must be a whole number of steps")
        super().__init__(tables)
        self.length = length
        self.step = step
        self.limit = limit
        self.seen = MergedTable(
            tables, "counted_deliveries", key_range=id_range_partition("delivery_id")
        )
        sum_per_step = partial(self._add_up, period="step_start")
        self.counts = MergedTable(
            tables, "product_counts", sum_per_step, day_range_partition("step_start")
        )
        self.rankings = MergedTable(
            tables,
            "top_products",
            self._latest_ranking,
            day_range_partition("window_start"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        products = transform(
            filter_named_lines(col("products")),
            lambda line: struct(
                *(_clean_text_field(line, name) for name in self._PRODUCT)
            ),
        )
        step_start = self._window_start("fetched_at", self.step).alias("step_start")
        return stream_df.select("delivery_id", step_start, products.alias("products"))

    def apply(self, batch_df: DataFrame, batch_id: int, txn: Transaction) -> None:
        with cached(batch_df), cached(
            filter_new_deliveries(batch_df, self.seen)
        ) as new_deliveries_df:
            self.seen.update(txn, new_deliveries_df.select("delivery_id"))
            lines_df = new_deliveries_df.select(
                "step_start", inline("products"), lit(1).alias("total_ordered")
            )
            with cached(self._add_up(lines_df, "step_start")) as deltas_df:
                self.counts.update(txn, deltas_df)
                self.rankings.update(
                    txn,
                    self._rank_touched(deltas_df).withColumn("batch_id", lit(batch_id)),
                )

    def result(self) -> DataFrame:
        """Return the current ranking for each window that has line items."""
        return self.rankings.read().drop("batch_id")

    def _window_start(self, time_col: str, length: timedelta) -> Column:
        return window(
            time_col,
            *(
                f"{duration.total_seconds():.0f} seconds"
                for duration in (length, self.step)
            ),
        )["start"]

    def _add_up(self, counts_df: DataFrame, period: str) -> DataFrame:
        return counts_df.groupBy(period, *self._PRODUCT).agg(
            F.sum("total_ordered").alias("total_ordered")
        )

    def _rank_touched(self, deltas_df: DataFrame) -> DataFrame:
        counts_df = deltas_df
        min_start, max_start = deltas_df.agg(
            F.min("step_start"), F.max("step_start")
        ).first()
        if min_start:
            in_range = col("step_start").between(
                timestamp_literal(min_start - self.length),
                timestamp_literal(max_start + self.length),
            )
            steps_per_window = self.length // self.step
            step_starts = array(
                *(
                    col("step_start") + lit(offset * self.step)
                    for offset in range(1 - steps_per_window, steps_per_window)
                )
            )
            neighbor_steps_df = deltas_df.dropDuplicates(["step_start"]).withColumn(
                "step_start", explode(step_starts)
            )
            counts_df = deltas_df.union(
                self.counts.portions(near=neighbor_steps_df).filter(in_range)
            )
        window_start = self._window_start("step_start", self.length).alias(
            "window_start"
        )
        affected_windows_df = (
            deltas_df.select("step_start").distinct().select(window_start)
        )
        windowed_df = counts_df.select(window_start, "*").join(
            broadcast_if_small(affected_windows_df), "window_start", "left_semi"
        )
        totals_df = self._add_up(windowed_df, "window_start")
        order_by = [desc("total_ordered"), *self._PRODUCT]
        return top_per_group(
            totals_df, ["window_start"], order_by, self.limit, "product_rank"
        )

    def _latest_ranking(self, rankings_df: DataFrame) -> DataFrame:
        # Counts only increase, so a window's newer ranking overwrites every rank of an older one.
        latest_entry = max_by(
            struct(*self._PRODUCT, "total_ordered", "batch_id"), "batch_id"
        ).alias("holder")
        key_cols = ("window_start", "product_rank")
        return (
            rankings_df.groupBy(*key_cols)
            .agg(latest_entry)
            .select(*key_cols, "holder.*")
        )
