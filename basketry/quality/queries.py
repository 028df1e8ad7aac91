"""Data quality checks and repairs exposed as queries over a data folder. Repairs are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from basketry.quality import audits, feed, intake, load_checks, repair, unify
from basketry.snapshot import Snapshot
from basketry.sources.datasets import (
    read_deliveries,
    read_lines,
    read_orders,
    read_responses,
    read_snapshot,
    read_staged_files,
    snapshot_paths,
)
from basketry.storage.scratch import scratch_path
from basketry.storage.warehouse import Warehouse


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of the tables' Parquet files, then count their rows and distinct load timestamps."""
    return load_checks.verify_load(
        Snapshot(*map(spark.read.parquet, snapshot_paths(spark, data_dir)))
    )


def preview_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary stored orders with their features, to spot-check a load."""
    return load_checks.preview_orders(read_orders(spark, data_dir))


def preview_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary stored order lines, to spot-check a load."""
    return load_checks.preview_products(read_lines(spark, data_dir))


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's request outcomes and whether it is currently failing."""
    return intake.endpoint_health(read_responses(spark, data_dir))


def document_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and field of every value that gets a response or staged file rejected."""
    return intake.document_faults(
        read_responses(spark, data_dir), read_staged_files(spark, data_dir)
    )


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, whitespace-padded and out-of-range values in each field of the raw feed."""
    return feed.quality_profile(read_deliveries(spark, data_dir))


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order in the feed, with its validity period."""
    return feed.version_history(read_deliveries(spark, data_dir))


def snapshot_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with duplicate rows, conflicting rows, orphan lines or a basket size mismatch."""
    return audits.integrity_audit(*read_snapshot(spark, data_dir))


def reorder_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reorder flag with customers' actual purchase history."""
    return audits.reorder_flag_audit(*read_snapshot(spark, data_dir))


def deduplicate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the duplicates left by repeated loads and return both tables."""
    return repair.deduplicate(
        read_snapshot(spark, data_dir), Warehouse.trial(spark)
    ).stacked()


def merge_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the snapshot and return the merge outcome for each order."""
    snapshot = read_snapshot(spark, data_dir)
    deliveries = read_deliveries(spark, data_dir)
    return repair.merge_deliveries(snapshot, deliveries, Warehouse.trial(spark))


def unify_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the lines with a canonical id and name per product, and return the id mapping."""
    return unify.unify_products(
        read_lines(spark, data_dir), scratch_path(spark, "unified-lines")
    )
