"""Repair a snapshot without a full reload: deduplicate rows and upsert new deliveries."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, xxhash64

from basketry.functions.numbers import total
from basketry.operators.deliveries import (
    REJECTED_DELIVERIES,
    has_order_id,
    newest_per_order,
)
from basketry.operators.flatten import clean_and_flatten
from basketry.operators.partitioning import estimate_in_memory_partitions
from basketry.operators.sifting import sift_by_hash, sift_by_keys
from basketry.session import run_concurrently
from basketry.snapshot import Snapshot, TableSpec
from basketry.storage.scratch import materialize
from basketry.storage.warehouse import Warehouse


def _deduplicate_rows(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Deduplicate a table. Only rows whose hash may be duplicated are shuffled in full and compared exactly."""
    content_columns = [name for name in spec.schema.names if name != "ingested_at"]
    content_hash = xxhash64(*content_columns)
    hashes = rows.select(content_hash.alias("hash")).repartition(
        estimate_in_memory_partitions(rows), "hash"
    )
    duplicate_hashes = materialize(
        hashes.groupBy("hash").count().filter(col("count") > 1).select("hash"),
        "repeated-hashes",
    )
    candidates, unique_rows = sift_by_hash(
        rows.select(*content_columns, "ingested_at"), content_hash, duplicate_hashes
    )
    groups = candidates.repartition(
        estimate_in_memory_partitions(rows, 2 * duplicate_hashes.count()),
        *content_columns
    ).groupBy(*content_columns)
    deduplicated = groups.agg(
        F.max("ingested_at").alias("ingested_at"), count("*").alias("copies")
    )
    return unique_rows.withColumn("copies", lit(1).cast("bigint")).unionByName(
        materialize(deduplicated, spec.name)
    )


def deduplicate(snapshot: Snapshot, target: Warehouse) -> Snapshot:
    """Remove duplicates caused by repeated loads and write the snapshot to `target`.

    Rows that differ only in `ingested_at` collapse into one row with the latest timestamp. Rows that differ in
    any other column are all kept, even if they share an order id. Returns the written rows with a `copies` count.
    """
    dedup_tasks = (
        partial(_deduplicate_rows, spec, df) for spec, df in snapshot.tables()
    )
    deduplicated = Snapshot(*run_concurrently(target.spark, *dedup_tasks))
    target.replace(deduplicated)
    return deduplicated


def merge_deliveries(
    snapshot: Snapshot, deliveries: DataFrame, target: Warehouse
) -> DataFrame:
    """Upsert the latest delivery of each order into the snapshot and write the result to `target`.

    All existing lines of an updated order are deleted, even if its new basket is empty. Deliveries without a valid
    order id are appended to `rejected_deliveries` in the same commit. To merge in place, pass the target's
    own snapshot; the merge is idempotent. Returns the merge outcome for each order.
    """
    valid_deliveries = deliveries.filter(has_order_id())
    latest_deliveries = materialize(
        newest_per_order(valid_deliveries), "newest-deliveries"
    )
    upsert_keys = latest_deliveries.select("order_id")
    unchanged = Snapshot(
        *(sift_by_keys(df, upsert_keys, ["order_id"]).rest for df in snapshot)
    )
    with target.store.transaction() as txn:
        merged = target.write(
            txn,
            unchanged.union(clean_and_flatten(latest_deliveries, col("fetched_at"))),
        )
        txn.append(REJECTED_DELIVERIES, deliveries.filter(~has_order_id()))
    target.register()
    return _summarize_merge_outcomes(snapshot, merged, latest_deliveries)


def _summarize_merge_outcomes(
    original: Snapshot, merged: Snapshot, latest_deliveries: DataFrame
) -> DataFrame:
    """Return one row per order with its merge action ('kept', 'updated' or 'inserted') and post-merge row counts."""
    common_columns = ["order_id", "user_id", "ingested_at"]
    combined = merged.orders.select(*common_columns, lit(1).alias("order_row"))
    for flagged_rows in (
        merged.lines.select(*common_columns, lit(1).alias("line_row"), "reordered"),
        latest_deliveries.select("order_id", lit(True).alias("delivered")),
        *(df.select("order_id", lit(True).alias("was_stored")) for df in original),
    ):
        combined = combined.unionByName(flagged_rows, allowMissingColumns=True)
    action = (
        when(count("delivered") == 0, "kept")
        .when(count("was_stored") > 0, "updated")
        .otherwise("inserted")
    )
    return combined.groupBy("order_id").agg(
        action.alias("action"),
        F.min("user_id").alias("user_id"),
        total("order_row").alias("order_rows"),
        total("line_row").alias("line_rows"),
        count_if(col("reordered") == 1).alias("reordered_lines"),
        F.max("ingested_at").alias("ingested_at"),
    )
