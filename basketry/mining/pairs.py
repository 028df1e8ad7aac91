"""Find products that are frequently bought together."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    struct,
)

from basketry.functions.numbers import coalesce_zero
from basketry.mining.baskets import Baskets
from basketry.operators.graphs import connected_components
from basketry.operators.joins import join_in_tiles, join_lookup
from basketry.operators.partitioning import (
    BROADCAST_ROWS,
    broadcast_if_small,
    estimate_in_memory_partitions,
)
from basketry.operators.ranking import top_per_group
from basketry.storage.scratch import materialize

_PAIR_KEYS = ["product_a", "product_b"]
_MAX_EXCLUDED_BASKETS = 16
# Counting this many pairs takes about as much task memory as holding one basket line.
_PAIRS_PER_LINE = 10


def items_after(position_col: str, items_col: str = "items") -> Column:
    """Return the slice of an array after a zero-based position."""
    return F.slice(items_col, col(position_col) + 2, F.size(items_col))


def _rename_for_pair_side(df: DataFrame, side: str) -> DataFrame:
    """Suffix all columns except `order_id` with `side`, renaming `product_id` to `product_<side>`."""
    renames = {name: f"{name}_{side}" for name in df.columns if name != "order_id"}
    return df.withColumnsRenamed(renames | {"product_id": f"product_{side}"})


def _generate_basket_pairs(baskets: Baskets, frequent_products: DataFrame) -> DataFrame:
    """Generate pairs of frequent products from size-limited baskets, so the number of pairs per line is bounded."""
    can_broadcast = baskets.product_count <= BROADCAST_ROWS

    def prune_infrequent(df: DataFrame, side: str) -> DataFrame:
        return (
            df.join(
                broadcast(_rename_for_pair_side(frequent_products, side)),
                f"product_{side}",
                "left_semi",
            )
            if can_broadcast
            else df
        )

    size = F.size("items").cast("bigint")
    (num_ordered_pairs,) = baskets.packed.agg(F.sum(size * (size - 1))).first()
    packed = baskets.packed.repartition(
        estimate_in_memory_partitions(
            baskets.packed, (num_ordered_pairs or 0) // 2 // _PAIRS_PER_LINE
        )
    )
    left_items = prune_infrequent(
        packed.select("items", posexplode("items").alias("at", "product_a")), "a"
    )
    return prune_infrequent(
        left_items.select("product_a", explode(items_after("at")).alias("product_b")),
        "b",
    ).select(*_PAIR_KEYS)


def _add_oversized_basket_counts(
    pairs: DataFrame, oversized_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Add oversized baskets to the pair counts without enumerating all their pairs.

    Each product is excluded from a few of its largest oversized baskets, always fewer than `min_baskets`. A frequent
    pair therefore still co-occurs in at least its smallest shared basket. The excluded baskets are then checked
    only for these candidate pairs. This is prefix filtering, as in overlap joins, and it is exact.
    """
    max_excluded = min(min_baskets - 1, _MAX_EXCLUDED_BASKETS)
    largest_baskets = top_per_group(
        oversized_items,
        ["product_id"],
        [desc("group_rows"), "order_id"],
        max_excluded,
        "place",
    )
    oversized_items = oversized_items.select("order_id", "product_id")
    prefix_items = materialize(
        oversized_items.join(largest_baskets, ["order_id", "product_id"], "left_anti"),
        "listed-members",
    )
    excluded_baskets = materialize(
        largest_baskets.groupBy("product_id").agg(
            collect_list("order_id").alias("withheld")
        ),
        "withheld",
    )

    prefix_pairs = join_in_tiles(
        _rename_for_pair_side(prefix_items, "a"),
        _rename_for_pair_side(prefix_items, "b"),
        ["order_id"],
    )
    partial_counts = (
        pairs.union(
            prefix_pairs.filter(col("product_a") < col("product_b")).select(*_PAIR_KEYS)
        )
        .groupBy(*_PAIR_KEYS)
        .count()
    )
    for side in "ab":
        partial_counts = partial_counts.join(
            _rename_for_pair_side(excluded_baskets, side), f"product_{side}", "left"
        )
    unchecked_baskets = array_union(
        *(coalesce(f"withheld_{side}", array()) for side in "ab")
    )
    unverified_pairs = partial_counts.select(
        *_PAIR_KEYS, "count", unchecked_baskets.alias("unchecked")
    )
    candidates = materialize(
        unverified_pairs.filter(col("count") + F.size("unchecked") >= min_baskets),
        "candidate-pairs",
    )

    verified_pairs = candidates.select(
        *_PAIR_KEYS, explode("unchecked").alias("order_id")
    )
    for side in "ab":
        verified_pairs = verified_pairs.join(
            _rename_for_pair_side(oversized_items, side),
            ["order_id", f"product_{side}"],
            "left_semi",
        )
    counts = candidates.select(*_PAIR_KEYS, "count").union(
        verified_pairs.select(*_PAIR_KEYS, lit(1))
    )
    return counts.groupBy(*_PAIR_KEYS).agg(F.sum("count").alias("count"))


def find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return (`product_a`, `product_b`, `baskets_both`) for every pair a < b in at least `min_baskets` baskets."""
    frequent_products = baskets.products.filter(col("baskets") >= min_baskets).select(
        "product_id"
    )
    pairs = _generate_basket_pairs(baskets, frequent_products)
    if baskets.oversized is None:
        pair_counts = pairs.groupBy(*_PAIR_KEYS).count()
    else:
        pair_counts = _add_oversized_basket_counts(
            pairs,
            baskets.oversized.join(frequent_products, "product_id", "left_semi"),
            min_baskets,
        )
    return pair_counts.filter(col("count") >= min_baskets).withColumnRenamed(
        "count", "baskets_both"
    )


def pair_affinity(baskets: Baskets, min_baskets: int = 5) -> DataFrame:
    """Compute support, confidence in both directions and lift for every frequent product pair."""
    pairs = find_frequent_pairs(baskets, min_baskets)
    products = broadcast_if_small(baskets.products, baskets.product_count)
    for side in "ab":
        pairs = pairs.join(_rename_for_pair_side(products, side), f"product_{side}")
    count_both, count_a, count_b = (
        col(f"baskets_{suffix}").cast("double") for suffix in ("both", "a", "b")
    )
    return pairs.select(
        *_PAIR_KEYS,
        "baskets_both",
        "baskets_a",
        "baskets_b",
        (count_both / baskets.count).alias("support"),
        (count_both / count_a).alias("confidence_a_to_b"),
        (count_both / count_b).alias("confidence_b_to_a"),
        (count_both * baskets.count / (count_a * count_b)).alias("lift"),
    )


def to_directed_pairs(affinity: DataFrame) -> DataFrame:
    """Expand each `pair_affinity` row into two (`product_id`, `companion_id`) rows, one per direction."""
    directions = (
        struct(
            col(f"product_{src}").alias("product_id"),
            col(f"product_{dst}").alias("companion_id"),
            col(f"baskets_{src}").alias("baskets"),
            col(f"baskets_{dst}").alias("companion_baskets"),
        )
        for src, dst in ("ab", "ba")
    )
    return affinity.select(inline(array(*directions)), "baskets_both", "lift")


def product_communities(
    baskets: Baskets, min_baskets: int = 5, min_overlap: float = 0.1
) -> DataFrame:
    """Group products into communities, the connected components of the co-purchase graph.

    Two products have an edge if they share at least `min_baskets` baskets and the Jaccard similarity of their
    basket sets is at least `min_overlap`. A community is identified by its smallest product id.
    """
    union_size = col("baskets_a") + col("baskets_b") - col("baskets_both")
    strong_pairs = pair_affinity(baskets, min_baskets).filter(
        col("baskets_both") / union_size >= min_overlap
    )
    edges = materialize(strong_pairs.select(*_PAIR_KEYS), "product-links")

    components = connected_components(edges, *_PAIR_KEYS).toDF(
        "product_id", "community_id"
    )
    non_root_counts = components.groupBy("community_id").agg(
        count("*").alias("followers")
    )
    degrees = (
        edges.select(explode(array(*_PAIR_KEYS)).alias("product_id"))
        .groupBy("product_id")
        .count()
    )
    assignments = (
        baskets.products.join(components, "product_id", "left")
        .join(degrees, "product_id", "left")
        .withColumn("community_id", coalesce("community_id", "product_id"))
    )
    return join_lookup(
        assignments,
        materialize(non_root_counts, "community-sizes"),
        ["community_id"],
        "left",
    ).select(
        "product_id",
        "community_id",
        (coalesce_zero("followers") + 1).alias("community_size"),
        coalesce_zero("count").alias("links"),
    )
