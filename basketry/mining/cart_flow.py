"""Add-to-cart sequences modeled as a directed graph of products.

An edge links a product to one added to a cart immediately after it, weighted by the number of orders with that
transition. A normal cart has about as many edges as lines. But when many carts were loaded under one order id,
every position holds thousands of products, so that order's edges are stored as bitsets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lead,
    lit,
    struct,
    try_add,
    try_subtract,
)

from basketry.mining.baskets import MAX_PACKED_LINES, drop_null_ids
from basketry.operators.dense_edges import MAX_STEPS, DenseEdges, link_consecutive_steps
from basketry.operators.graphs import page_rank
from basketry.operators.grouping import split_by_size
from basketry.operators.joins import join_in_tiles, join_lookup
from basketry.operators.partitioning import estimate_in_memory_partitions
from basketry.storage.scratch import materialize, materialize_with_count

# An order is stored as bitsets if the number of products per position, averaged over its lines, exceeds this.
DENSE_POSITION_THRESHOLD = 32


def _packed_edges(cart_items: DataFrame) -> DataFrame:
    """Build edges between consecutive positions in small carts. All steps reuse a single shuffle by cart."""
    carts = cart_items.repartition(estimate_in_memory_partitions(cart_items), "group")
    steps = carts.groupBy("group", "step").agg(collect_set("node").alias("nodes"))
    next_step = lead(struct("step", "nodes")).over(
        Window.partitionBy("group").orderBy("step")
    )
    return (
        steps.withColumn("next", next_step)
        .filter(try_subtract("next.step", "step") == 1)
        .select("group", explode("nodes").alias("source"), "next")
        .select("group", "source", explode("next.nodes").alias("target"))
    )


def _oversized_edges(
    cart_items: DataFrame, crowded_position: int
) -> tuple[DataFrame, DenseEdges | None]:
    density = F.sum(F.pow("count", 2)) / F.sum("count")
    orders = cart_items.groupBy("group", "step").count().groupBy("group")
    flagged = orders.agg(
        ((density > crowded_position) & (count("*") <= MAX_STEPS)).alias("crowded")
    )
    dense_orders, dense_count = materialize_with_count(
        flagged.filter("crowded").select("group"), "crowded-orders"
    )
    dense_edges = (
        link_consecutive_steps(join_lookup(cart_items, dense_orders, ["group"]))
        if dense_count
        else None
    )

    long_carts = join_lookup(cart_items, dense_orders, ["group"], "left_anti")
    sources = long_carts.select(
        "group", try_add("step", lit(1)).alias("step"), col("node").alias("source")
    )
    targets = long_carts.withColumnRenamed("node", "target")
    return join_in_tiles(sources, targets, ["group", "step"]).drop("step"), dense_edges


def cart_flow_rank(
    lines: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_packed_lines: int = MAX_PACKED_LINES,
    crowded_position: int = DENSE_POSITION_THRESHOLD,
) -> DataFrame:
    """Score products with PageRank over the graph of add-to-cart transitions."""
    valid_lines = drop_null_ids(lines).filter(col("add_to_cart_order") != 0)
    cart_items = valid_lines.select("order_id", "add_to_cart_order", "product_id").toDF(
        "group", "step", "node"
    )
    small, oversized = split_by_size(cart_items, "group", max_packed_lines)
    transitions = _packed_edges(small).distinct()
    dense_edges = None
    if oversized is not None:
        oversized_transitions, dense_edges = _oversized_edges(
            oversized.drop("group_rows"), crowded_position
        )
        transitions = transitions.unionByName(oversized_transitions.distinct())
    edges = (
        transitions.filter("source <> target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    ranked = page_rank(
        materialize(edges, "cart-edges"),
        iterations,
        damping,
        unused_id=0,
        dense=dense_edges,
    )
    return ranked.withColumnRenamed("node", "product_id")
