"""Deduplicate keys across micro-batches, with no limit on how late a duplicate can arrive.

Streaming `dropDuplicates` would shuffle every duplicate of a key to one task. Both approaches here use
partial aggregation to combine duplicates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, unix_micros

from basketry.storage.merged_table import MergedTable


def filter_new_deliveries(batch: DataFrame, seen_table: MergedTable) -> DataFrame:
    """Deduplicate a micro-batch by `delivery_id` and drop deliveries already in `seen_table`.

    The caller must add the returned deliveries to that table. This suits wide rows because it avoids a second
    copy in the state store. Ids increase with arrival order, so if the table is partitioned by id range, only
    its latest partitions are scanned.
    """
    min_id, max_id = (
        batch.agg(F.min("delivery_id"), F.max("delivery_id")).fillna(0).first()
    )
    seen_ids = seen_table.portions(near=batch.select("delivery_id")).filter(
        col("delivery_id").between(min_id, max_id)
    )
    return batch.dropDuplicates(["delivery_id"]).join(
        seen_ids, "delivery_id", "left_anti"
    )


def trigger_time() -> Column:
    """Return the micro-batch timestamp in microseconds, which is unique per batch and stable across replays."""
    return unix_micros(current_timestamp())


def track_keys(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream in Spark's state store and emit the keys updated by each trigger.

    `is_new` is true only in the first trigger in which a key appears.
    """
    is_new = (F.min("_trigger") == F.max("_trigger")).alias("is_new")
    return (
        stream.withColumn("_trigger", trigger_time())
        .groupBy(*keys)
        .agg(is_new, *aggregates)
    )
