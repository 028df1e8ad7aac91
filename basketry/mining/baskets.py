"""Baskets as sets of products, prepared once for the mining jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, sort_array

from basketry.operators.grouping import split_by_size
from basketry.operators.joins import join_in_tiles
from basketry.operators.partitioning import repartition_across_cores
from basketry.storage.scratch import materialize_with_count

MAX_PACKED_LINES = 512


def drop_null_ids(lines: DataFrame) -> DataFrame:
    """Drop lines whose `order_id` or `product_id` is null or 0 (unknown)."""
    return lines.filter((col("order_id") != 0) & (col("product_id") != 0))


class Baskets(NamedTuple):
    """The distinct products of every order. Each basket is in exactly one of `packed` and `oversized`."""

    count: int
    # One row per basket within the size limit, with a sorted `items` array.
    packed: DataFrame
    # (`order_id`, `product_id`, `group_rows`) for the baskets too large for one row; None if there are none.
    oversized: DataFrame | None
    # (`product_id`, `baskets`): the number of baskets containing each product.
    products: DataFrame
    product_count: int


def gather_baskets(
    lines: DataFrame, max_packed_lines: int = MAX_PACKED_LINES
) -> Baskets:
    """Group order lines into baskets. Sizes are counted first so that no array exceeds `max_packed_lines`."""
    small, oversized = split_by_size(
        drop_null_ids(lines).select("order_id", "product_id"),
        "order_id",
        max_packed_lines,
    )
    if oversized is not None:
        # Baskets that were oversized only because of duplicate lines now fit, and are far cheaper to mine packed.
        within_limit, oversized = split_by_size(
            oversized.drop("group_rows"), "order_id", max_packed_lines
        )
        small = small.unionByName(within_limit)
    items = sort_array(collect_set("product_id")).alias("items")
    packed, count = materialize_with_count(
        small.groupBy("order_id").agg(items).select("items"), "baskets"
    )

    occurrences = packed.select(explode("items").alias("product_id"))
    if oversized is not None:
        count += oversized.select("order_id").distinct().count()
        occurrences = occurrences.union(oversized.select("product_id"))
    per_product = occurrences.groupBy("product_id").agg(F.count("*").alias("baskets"))
    return Baskets(
        count,
        repartition_across_cores(packed),
        oversized,
        *materialize_with_count(per_product, "product-baskets")
    )


def count_in_oversized(itemsets: DataFrame, oversized: DataFrame) -> DataFrame:
    """Count the oversized `baskets` containing each itemset, omitting itemsets that occur in none.

    `itemsets` should be materialized and have one column per item.
    """
    *prefix_cols, last_col = itemsets.columns
    items = oversized.select("order_id", "product_id")
    matches = join_in_tiles(itemsets, items.toDF("order_id", last_col), [last_col])
    for col_name in prefix_cols:
        matches = matches.join(
            items.toDF("order_id", col_name), ["order_id", col_name], "left_semi"
        )
    return matches.groupBy(*itemsets.columns).agg(F.count("*").alias("baskets"))
