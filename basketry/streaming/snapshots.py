"""Streaming jobs that continuously overwrite the two snapshot tables."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from basketry.functions.clock import timestamp_literal, utc_now
from basketry.operators.flatten import clean_and_flatten
from basketry.operators.partitioning import repartition_across_cores
from basketry.plans.load import Loader
from basketry.snapshot import Snapshot
from basketry.sources import documents, endpoints
from basketry.sources.staging import StagingFolder
from basketry.storage.merged_table import MergedTable, day_range_partition
from basketry.storage.scratch import cached
from basketry.storage.table_set import Transaction
from basketry.storage.warehouse import Warehouse
from basketry.streaming.job import DEFAULT_INTERVAL, StreamJob

REJECTED_RESPONSES = "rejected_responses"


class RecurringRefresh(StreamJob):
    """Keeps the snapshot in sync with the loadable responses of the latest refresh that has any.

    Reads a stream of `schemas.RESPONSE_SCHEMA`. A refresh may span several triggers: late responses are
    appended if they belong to the current refresh and ignored if they belong to an older one. A completely
    failed refresh leaves the snapshot tables unchanged. Invalid responses go to `rejected_responses`.
    """

    name = "refresh"
    _CURRENT = "refresh.fetched_at"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.store)
        self.warehouse = warehouse
        self.rejected = MergedTable(
            self.tables,
            REJECTED_RESPONSES,
            key_range=day_range_partition("fetched_at", days=32),
        )

    def committed(self) -> None:
        self.warehouse.register()

    def apply(self, batch_df: DataFrame, batch_id: int, txn: Transaction) -> None:
        (latest_ts,) = batch_df.agg(F.max("fetched_at")).first()
        if latest_ts is None:
            return
        # With a backlog, cache only the latest refresh's orders. If that refresh failed, re-read an earlier one.
        is_loadable = documents.is_loadable()
        latest_orders = when(
            col("fetched_at") == timestamp_literal(latest_ts), col("orders")
        )
        with cached(
            documents.judge_responses(repartition_across_cores(batch_df)).withColumn(
                "orders", latest_orders
            )
        ) as validated_df:
            latest_loadable_ts, rejected_count = validated_df.agg(
                F.max(when(is_loadable, col("fetched_at"))), count_if(~is_loadable)
            ).first()
            if rejected_count:
                self.rejected.update(
                    txn, documents.as_rejects(validated_df.filter(~is_loadable))
                )
            if latest_loadable_ts == latest_ts:
                self._bring_up_to_date(validated_df, latest_loadable_ts, txn)
            elif latest_loadable_ts is not None:
                responses_df = batch_df.filter(
                    col("fetched_at") == timestamp_literal(latest_loadable_ts)
                )
                with cached(
                    documents.judge_responses(repartition_across_cores(responses_df))
                ) as fallback_df:
                    self._bring_up_to_date(fallback_df, latest_loadable_ts, txn)

    def _bring_up_to_date(
        self, validated_df: DataFrame, refresh_ts: datetime, txn: Transaction
    ) -> None:
        snapshot_ts_iso = self.tables.latest().notes.get(self._CURRENT)
        snapshot_ts = (
            datetime.fromisoformat(snapshot_ts_iso) if snapshot_ts_iso else datetime.min
        )
        if refresh_ts < snapshot_ts:
            return
        fetched_at = timestamp_literal(refresh_ts)
        orders_df = documents.orders_of(
            validated_df.filter(
                documents.is_loadable() & (col("fetched_at") == fetched_at)
            )
        )
        new_snapshot = clean_and_flatten(orders_df, fetched_at)
        if refresh_ts == snapshot_ts:
            existing_snapshot = Snapshot(
                *(
                    df.filter(col("ingested_at") == fetched_at)
                    for df in self.warehouse.snapshot()
                )
            )
            new_snapshot = new_snapshot.union(existing_snapshot)
        self.warehouse.write(txn, new_snapshot)
        txn.notes[self._CURRENT] = refresh_ts.isoformat()


class PollingRefresh(RecurringRefresh):
    """A recurring refresh that polls the endpoints on every trigger, driven by its own `ticks()` stream."""

    name = "poll"

    def __init__(self, urls: Sequence[str], warehouse: Warehouse, **fetch_options):
        super().__init__(warehouse)
        self.urls = urls
        self.fetch_options = fetch_options

    def ticks(self) -> DataFrame:
        """Return a rate stream that emits one row per trigger."""
        return (
            self.tables.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

    def apply(self, batch_df: DataFrame, batch_id: int, txn: Transaction) -> None:
        responses_df = endpoints.fetch(
            endpoints.build_requests(self.tables.spark, self.urls), **self.fetch_options
        )
        super().apply(responses_df, batch_id, txn)


class ContinuousLoader(StreamJob):
    """Overwrites the snapshot with the files staged since the last load, then drains the staging folder.

    Reads `StagingFolder.arrivals()` and shares its load log and processed-file state with the batch load.
    """

    name = "loader"

    def __init__(self, staging: StagingFolder, warehouse: Warehouse):
        super().__init__(warehouse.store)
        self.loader = Loader(staging, warehouse)

    def apply(self, batch_df: DataFrame, batch_id: int, txn: Transaction) -> None:
        self.loader.load(batch_df, txn, utc_now())

    def committed(self) -> None:
        self.loader.finish()

    def run(
        self,
        stream_df: DataFrame,
        interval: timedelta | None = DEFAULT_INTERVAL,
        *args,
        **options
    ) -> None:
        start_version = self.tables.latest().number
        super().run(stream_df, interval, *args, **options)
        # A catch-up run on this source is a single micro-batch, which may have only replayed the previous one.
        if interval is None and self.tables.latest().number == start_version:
            super().run(stream_df, interval, *args, **options)

    def file_log(self) -> DataFrame:
        """Return the load count and the number of rows written for each file name in the load history."""
        return (
            self.loader.history()
            .groupBy("file_name")
            .agg(
                count_if(documents.is_loadable()).alias("times_loaded"),
                F.sum("order_rows").alias("order_rows"),
                F.sum("line_rows").alias("line_rows"),
            )
        )

    def loaded_files(self) -> DataFrame:
        """Return the `file_log` rows for files that were loaded at least once."""
        return self.file_log().filter(col("times_loaded") > 0)
