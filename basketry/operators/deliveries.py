"""Validate and deduplicate feed deliveries, which may repeat an order and arrive out of sequence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

# Quarantine table for deliveries without a valid order id.
REJECTED_DELIVERIES = "rejected_deliveries"


def has_order_id() -> Column:
    """Return true if the delivery has a positive order id, otherwise false (never null)."""
    return coalesce(col("order_id") > 0, lit(False))


def newest_per_order(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each order by `fetched_at`, breaking ties by latest arrival (`delivery_id`).

    Unlike a window, an aggregate allows partial aggregation before the shuffle and also works on a stream.
    """
    fields = struct(*(name for name in deliveries.columns if name != "order_id"))
    latest = max_by(fields, struct("fetched_at", "delivery_id")).alias("newest")
    return deliveries.groupBy("order_id").agg(latest).select("order_id", "newest.*")
