"""Base class for streaming jobs: triggers, checkpointing and exactly-once commits per micro-batch."""

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketry.plans.retry import RETRY_DELAY, with_retry
from basketry.session import SMALL_FILE_SETTINGS, with_defaults
from basketry.storage.scratch import scratch_scope
from basketry.storage.table_set import Transaction, TableSet

DEFAULT_INTERVAL = timedelta(minutes=10)

_STREAM_DEFAULTS = {
    # Without this, a cached micro-batch keeps every shuffle partition and writes a small file for each.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Late rows are never dropped, so state grows with every distinct key seen. RocksDB keeps it off-heap,
    # and with changelog checkpointing each trigger uploads only its changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that maintains a set of tables.

    Each trigger's writes are committed atomically with its batch id. When Spark replays the last
    micro-batch after a crash, that id shows whether it was already committed. The checkpoint is stored
    next to the tables, so starting the same job on the same folder resumes it.
    """

    name: ClassVar[str]
    # Superseded data written by the running job is retained for this many commits.
    keep_versions = 12

    def __init__(self, tables: TableSet):
        self.tables = tables

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede `foreachBatch`, including any stateful operators."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int, txn: Transaction) -> None:
        """Write the changes for one micro-batch. Reads from `self.tables` see the data from before this batch.

        Every action recomputes the batch, so a stateful job must consume it exactly once.
        """

    def committed(self) -> None:
        """Hook called after a micro-batch is committed, possibly more than once for the same batch."""

    def start(
        self, stream: DataFrame, interval: timedelta | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start triggering every `interval`, skipping missed triggers. With None, process available data and stop."""
        trigger = (
            {"availableNow": True}
            if interval is None
            else {
                "processingTime": f"{interval // timedelta(milliseconds=1)} milliseconds"
            }
        )
        with with_defaults(stream.sparkSession, _STREAM_DEFAULTS):
            return (
                self.prepare(stream)
                .writeStream.outputMode("update")
                .option(
                    "checkpointLocation", self.tables.root / f"progress/{self.name}"
                )
                .trigger(**trigger)
                .foreachBatch(self._commit_once)
                .start()
            )

    def run(
        self,
        stream: DataFrame,
        interval: timedelta | None = DEFAULT_INTERVAL,
        retries: int = 1,
        retry_delay: timedelta = RETRY_DELAY,
    ) -> None:
        """Start the job and await termination, restarting on failure. The retry limit applies per micro-batch."""
        with with_defaults(stream.sparkSession, SMALL_FILE_SETTINGS):
            with_retry(
                lambda: self.start(stream, interval).awaitTermination(),
                retries,
                retry_delay,
                progress=lambda: self.tables.latest().number,
            )

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self.run(stream, interval=None, retries=0)
        return self

    def _commit_once(self, batch: DataFrame, batch_id: int) -> None:
        metadata_key = f"{self.name}.batch_id"
        last_committed_id = self.tables.latest().notes.get(metadata_key, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the saved progress of {self.name} is older than its tables in {self.tables.root.path}"
            )
        if batch_id == last_committed_id:
            # Already committed, but Spark still has to run the micro-batch to rebuild its state store.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope(self.tables.spark), self.tables.transaction() as txn:
                txn.notes[metadata_key] = batch_id
                self.apply(batch, batch_id, txn)
        self.committed()
        self.tables.discard_own_superseded(self.keep_versions)
