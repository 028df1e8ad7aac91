"""Load job: overwrite both snapshot tables with the pending files in the staging folder."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, count_if, lit, when

from basketry.functions.clock import timestamp_literal, utc_now
from basketry.functions.numbers import total
from basketry.operators.flatten import flatten
from basketry.operators.partitioning import broadcast_if_small, repartition_across_cores
from basketry.session import SMALL_FILE_SETTINGS, with_defaults
from basketry.sources import documents
from basketry.sources.staging import StagingFolder, one_per_name
from basketry.storage.merged_table import MergedTable, day_range_partition
from basketry.storage.scratch import cached, materialize
from basketry.storage.table_set import Transaction
from basketry.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

REPLACED, SKIPPED = "replaced", "skipped"

_TAKEN = "taken_files"
_TAKEN_SCHEMA = "file_name string, stamp string, verdict string"
_LOG_SCHEMA = (
    f"{_TAKEN_SCHEMA}, order_rows bigint, line_rows bigint, loaded_at timestamp_ntz"
)


class LoadReport(NamedTuple):
    """Outcome and counts for one load. A batch counts as one file."""

    outcome: str
    files_found: int
    files_rejected: int
    order_rows: int
    line_rows: int


class BadFileError(ValueError):
    """Raised in strict mode when a staged file cannot be loaded."""

    def __init__(self, file_name: str, verdict: str):
        super().__init__(f"staged file {file_name} cannot be loaded: {verdict}")
        self.file_name, self.verdict = file_name, verdict


class Loader:
    """Loads staged files into a warehouse without loading any file twice.

    The list of processed files is committed in the same transaction as the tables. If a crash or a failed move
    leaves them in the staging folder, the next load recognizes them and moves them out without reloading them.
    """

    def __init__(self, staging: StagingFolder, warehouse: Warehouse):
        self.staging, self.warehouse = staging, warehouse
        self._log = MergedTable(
            warehouse.store,
            "load_log",
            key_range=day_range_partition("loaded_at", days=32),
        )

    def load(
        self,
        pending: DataFrame,
        txn: Transaction,
        loaded_at: datetime,
        strict: bool = False,
    ) -> LoadReport:
        """Write the orders from the pending entries as the new snapshot, within the given transaction."""
        entries = materialize(
            one_per_name(pending).join(self._taken(), ["file_name", "stamp"], "left"),
            "waiting",
        )
        is_new = col("verdict").isNull()
        is_loadable = documents.is_loadable()
        load_time = timestamp_literal(loaded_at)
        if (validated := self.staging.judge(entries.filter(is_new))) is None:
            return LoadReport(SKIPPED, 0, 0, 0, 0)
        with with_defaults(self.warehouse.spark, SMALL_FILE_SETTINGS), cached(
            validated
        ):
            outcomes = (
                _summarize_file_validation(validated)
                .withColumn("loaded_at", load_time)
                .join(entries.drop("verdict"), "file_name")
            )
            processed = txn.replace(
                _TAKEN,
                outcomes.unionByName(entries.filter(~is_new), allowMissingColumns=True),
            )
            new_files = processed.filter(col("loaded_at").isNotNull())
            counts = new_files.agg(
                count("*"),
                count_if(~is_loadable),
                total("order_rows"),
                total("line_rows"),
            ).first()
            report = LoadReport(REPLACED if counts[0] > counts[1] else SKIPPED, *counts)
            bad_files = new_files.filter(~is_loadable).select("file_name", "verdict")
            if report.files_rejected and strict:
                raise BadFileError(*bad_files.orderBy("file_name").first())
            if report.outcome == REPLACED:
                accepted = validated.join(
                    broadcast_if_small(bad_files, report.files_rejected),
                    "file_name",
                    "left_anti",
                )
                self.warehouse.write(
                    txn, flatten(documents.orders_of(accepted), load_time)
                )
        self._log.update(txn, new_files)
        if report.files_rejected:
            self.staging.record_rejects(
                "files", bad_files.withColumn("rejected_at", load_time)
            )
        return report

    def finish(self) -> None:
        """Register the tables and move processed files out of staging. Call after the commit; idempotent."""
        self.warehouse.register()
        if _TAKEN in self.warehouse.store.latest().folders:
            self.staging.retire(self._taken())

    def history(self) -> DataFrame:
        """Return one row for each time a file was loaded or rejected, with its `verdict` and written row counts."""
        return self._log.read(_LOG_SCHEMA)

    def _taken(self) -> DataFrame:
        return self.warehouse.store.read(_TAKEN, _TAKEN_SCHEMA)


def _summarize_file_validation(validated: DataFrame) -> DataFrame:
    """Return the verdict and row counts per file or batch. A file is valid only if all its records are."""
    is_loadable = documents.is_loadable()
    return validated.groupBy("file_name").agg(
        coalesce(F.min(when(~is_loadable, col("verdict"))), lit(documents.OK)).alias(
            "verdict"
        ),
        when(bool_and(is_loadable), total(documents.order_count()))
        .otherwise(0)
        .alias("order_rows"),
        when(bool_and(is_loadable), total(documents.line_count()))
        .otherwise(0)
        .alias("line_rows"),
    )


def load_staged(
    staging_dir: str,
    warehouse: Warehouse,
    loaded_at: datetime | None = None,
    *,
    strict: bool = False,
) -> LoadReport:
    """Overwrite the snapshot with the pending orders, timestamped with `loaded_at` (defaults to now).

    Every file is validated before either table is modified. Invalid files are rejected in full, with a reason;
    in strict mode the first one raises `BadFileError` instead. If no file is loadable the tables are unchanged,
    whereas loading a file with no orders truncates them. Files are moved out of staging only after both tables
    are committed, so a failed load is safe to rerun.
    """
    loader = Loader(StagingFolder(warehouse.spark, staging_dir), warehouse)
    with warehouse.store.transaction() as txn:
        report = loader.load(
            loader.staging.waiting(), txn, loaded_at or utc_now(), strict
        )
    loader.finish()
    if report.outcome == SKIPPED:
        log.warning("nothing to load in %s; the tables keep their rows", staging_dir)
    log.info(
        "load %s: %d files found, %d rejected, %d order rows and %d line rows written",
        *report,
    )
    return report


def validate_files(files: DataFrame) -> DataFrame:
    """Validate (`file_name`, `file_text`) rows as a dry run, returning each verdict and, if valid, shape and counts."""
    is_loadable = documents.is_loadable()
    return documents.judge_files(repartition_across_cores(files)).select(
        "file_name",
        "verdict",
        when(is_loadable, col("shape")).alias("shape"),
        when(is_loadable, documents.order_count()).alias("order_count"),
        when(is_loadable, documents.line_count()).alias("line_count"),
    )
