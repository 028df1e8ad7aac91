"""Anchor products (the first added to a cart) and the products most often bought with them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    max_by,
    when,
)

from basketry.mining.baskets import MAX_PACKED_LINES, drop_null_ids
from basketry.operators.grouping import split_by_size
from basketry.operators.joins import join_in_tiles
from basketry.operators.partitioning import broadcast_if_small
from basketry.operators.ranking import top_per_group
from basketry.storage.scratch import materialize

_PAIR_KEY = ["anchor_id", "product_id"]


def _count_with_oversized(
    pairs: DataFrame, oversized: DataFrame, limit: int
) -> DataFrame:
    """Count pairs including oversized baskets, without expanding each anchor's largest basket into pairs.

    That basket adds at most one to any count. The only products it can move into the top results are those that
    co-occur with the anchor elsewhere and its own lowest product ids, so only those candidates are looked up in it.
    """
    items = materialize(
        oversized.select("order_id", "product_id").distinct(), "members"
    )
    anchors = oversized.filter("opens").select(
        "order_id", "group_rows", col("product_id").alias("anchor_id")
    )
    largest = anchors.groupBy("anchor_id").agg(
        max_by("order_id", "group_rows").alias("order_id")
    )
    deferred = materialize(largest, "withheld")
    remaining = anchors.join(deferred, ["anchor_id", "order_id"], "left_anti").drop(
        "group_rows"
    )
    expanded_pairs = pairs.union(
        join_in_tiles(remaining, items, ["order_id"]).select(*_PAIR_KEY)
    )

    min_ids = top_per_group(items, ["order_id"], ["product_id"], limit + 1, "place")
    candidates = (
        deferred.join(min_ids, "order_id")
        .select(*_PAIR_KEY)
        .union(deferred.select("anchor_id", "anchor_id"))
    )
    return (
        expanded_pairs.withColumn("count", lit(1))
        .union(candidates.withColumn("count", lit(0)))
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("count").alias("count"))
        .join(broadcast_if_small(deferred), "anchor_id", "left")
        .join(items.withColumn("held", lit(1)), ["order_id", "product_id"], "left")
        .select(*_PAIR_KEY, (col("count") + coalesce("held", lit(0))).alias("count"))
    )


def top_products_per_anchor(
    lines: DataFrame, limit: int = 3, max_packed_lines: int = MAX_PACKED_LINES
) -> DataFrame:
    """For each anchor, return the `limit` other products that occur most often in carts where it was added first."""
    items = drop_null_ids(lines).select(
        "order_id", "product_id", (col("add_to_cart_order") == 1).alias("opens")
    )
    small, oversized = split_by_size(items, "order_id", max_packed_lines)
    baskets = small.groupBy("order_id").agg(
        collect_set(when(col("opens"), col("product_id"))).alias("anchors"),
        collect_set("product_id").alias("items"),
    )
    anchor_baskets = baskets.select(explode("anchors").alias("anchor_id"), "items")
    pairs = anchor_baskets.select("anchor_id", explode("items").alias("product_id"))
    counts = (
        pairs.groupBy(*_PAIR_KEY).count()
        if oversized is None
        else _count_with_oversized(pairs, oversized, limit)
    )

    # An anchor's self-pair counts the baskets it anchors. Rank it first so that total survives the top-N filter.
    is_self_pair = col("anchor_id") == col("product_id")
    top = top_per_group(
        counts,
        ["anchor_id"],
        [is_self_pair.desc(), desc("count"), "product_id"],
        limit + 1,
        "place",
    )
    top = top.withColumn(
        "anchor_baskets", F.max("count").over(Window.partitionBy("anchor_id"))
    )
    return top.filter(~is_self_pair).select(
        "anchor_id",
        (col("place") - 1).alias("companion_rank"),
        "product_id",
        "anchor_baskets",
        col("count").alias("baskets_together"),
        (col("count") / col("anchor_baskets")).alias("pull_share"),
    )
