"""Graph algorithms built on iterative joins and aggregations. Adjacency lists are never collected into one row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from basketry.operators.dense_edges import DenseEdges
from basketry.operators.partitioning import (
    broadcast_if_small,
    coalesce_by_row_count,
    estimate_shuffle_partitions,
)
from basketry.storage.scratch import cached, materialize

_CHECKPOINT_INTERVAL = 5


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is a leaf (a single edge, to a smaller id) or a root (edges only to larger ids)."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Label each `node` with the smallest id in its `component`, omitting that smallest node itself.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and even a long chain converges in a few iterations.
    """
    endpoints = (
        greatest(source_col, target_col).alias("high"),
        least(source_col, target_col).alias("low"),
    )
    links = edges.filter(col(source_col) != col(target_col)).select(*endpoints)
    link_count = links.count()
    while True:
        # Large star: connect each node's larger neighbours to its minimum neighbour.
        rewired = links.join(_find_min_neighbours(links, "low"), "low", "left")
        rewired = rewired.select(
            "high", coalesce("lowest", "low").alias("low")
        ).distinct()
        links = materialize(coalesce_by_row_count(rewired, link_count), "links")
        if _is_star_forest(links):
            return links.toDF("node", "component")
        # Small star: connect each node and its other smaller neighbours to its minimum neighbour.
        rewired = links.join(_find_min_neighbours(links, "high"), "high")
        node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
        rewired = rewired.select(
            node.alias("high"), col("lowest").alias("low")
        ).distinct()
        links = materialize(coalesce_by_row_count(rewired, link_count), "links")


def _compute_weighted_degrees(edges: DataFrame, dense: DenseEdges | None) -> DataFrame:
    zero = lit(0)
    endpoints = edges.select("target", "weight", zero).union(
        edges.select("source", zero, "weight")
    )
    if dense is not None:
        ones = dense.members.select("node", lit(1.0).alias("amount")).distinct()
        weight = col("amount").cast("bigint")
        endpoints = endpoints.union(
            dense.carry(ones).filter(weight > 0).select("node", weight, zero)
        )
        endpoints = endpoints.union(
            dense.carry(ones, backward=True)
            .filter(weight > 0)
            .select("node", zero, weight)
        )
    return (
        endpoints.toDF("node", "incoming", "outgoing")
        .groupBy("node")
        .agg(
            F.sum("incoming").alias("in_weight"), F.sum("outgoing").alias("out_weight")
        )
    )


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    unused_id: int,
    dense: DenseEdges | None = None,
) -> DataFrame:
    """Compute weighted PageRank over materialized (`source`, `target`, `weight`) edges and optional dense edges.

    Returns (`node`, `in_weight`, `out_weight`, `score`). Scores are initialized uniformly. The score of dangling
    nodes (those without outgoing edges) is redistributed evenly across all nodes. Its total is tracked by a virtual
    node, `unused_id`, which has an edge to every node and receives a copy of every edge into a dangling node. Each
    iteration is then one join and one sum, with no separate pass for that total. The edges are partitioned by
    target once, so iterations do not shuffle them as long as the scores are small enough to broadcast.
    """
    nodes = materialize(_compute_weighted_degrees(edges, dense), "nodes")
    is_dangling = col("out_weight") == 0
    node_count, dangling_count = nodes.agg(count("*"), count_if(is_dangling)).first()
    virtual_node = lit(unused_id).cast("bigint")

    def to_lookup(node_values: DataFrame, join_key: str) -> DataFrame:
        return broadcast_if_small(
            node_values.withColumnRenamed("node", join_key), node_count
        )

    dangling_nodes = nodes.filter(is_dangling).select("node", lit(1.0).alias("amount"))
    edges_to_dangling = edges.join(
        to_lookup(dangling_nodes, "target"), "target", "left_semi"
    ).select("source", "weight")
    if dense is not None:
        edges_to_dangling = edges_to_dangling.union(
            dense.carry(dangling_nodes, backward=True).filter(col("amount") > 0)
        )
    edges_to_virtual = edges_to_dangling.groupBy("source").agg(
        virtual_node.alias("target"), F.sum("weight").alias("weight")
    )
    edges_with_degrees = edges.unionByName(edges_to_virtual).join(
        to_lookup(nodes, "source"), "source"
    )

    initial_score = 1 / max(node_count, 1)
    virtual_node_score = edges.sparkSession.range(1, numPartitions=1).select(
        virtual_node, lit(dangling_count * initial_score)
    )
    scores = nodes.select("node", lit(initial_score).alias("score")).union(
        virtual_node_score
    )
    # The dangling mass and the random jump are both distributed in proportion to the initial scores.
    transitions = (
        edges_with_degrees.select(
            "source", "target", damping * col("weight") / col("out_weight"), lit(0.0)
        )
        .union(
            scores.select(
                virtual_node,
                "node",
                damping * col("score"),
                (1 - damping) * col("score"),
            )
        )
        .toDF("source", "node", "share", "jump")
    )
    with cached(
        transitions.repartition(
            estimate_shuffle_partitions(edges, edges.count()), "node"
        )
    ) as transitions:
        for iteration in range(1, iterations + 1):
            amount = (col("jump") + col("share") * col("score")).alias("amount")
            contributions = transitions.join(
                to_lookup(scores, "source"), "source"
            ).select("node", amount)
            if dense is not None:
                amount_per_edge = (damping * col("score") / col("out_weight")).alias(
                    "amount"
                )
                outgoing_amounts = scores.join(
                    nodes.filter(~is_dangling), "node"
                ).select("node", amount_per_edge)
                contributions = contributions.union(dense.carry(outgoing_amounts))
            scores = contributions.groupBy("node").agg(F.sum("amount").alias("score"))
            if (
                dense is not None
                or iteration % _CHECKPOINT_INTERVAL == 0
                or iteration == iterations
            ):
                scores = materialize(scores, "scores")
    return nodes.join(scores, "node")
