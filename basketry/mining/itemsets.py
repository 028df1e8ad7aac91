"""Frequent itemsets and association rules for cross-selling.

Itemsets are extended one product at a time, as in Apriori (Agrawal and Srikant, 1994). Spark's FP-growth is not
used because it cannot limit itemset size: a recurring order of 40 products would make it enumerate 2^40 itemsets.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    count,
    explode,
    posexplode,
)

from basketry.mining.baskets import Baskets, count_in_oversized
from basketry.mining.pairs import items_after, find_frequent_pairs
from basketry.operators.joins import join_in_tiles
from basketry.operators.partitioning import broadcast_if_small
from basketry.storage.scratch import materialize


def _item_columns(size: int) -> list[str]:
    return [f"product_{position}" for position in range(1, size + 1)]


def _prune_by_frequent_subsets(
    candidates: DataFrame, frequent_subsets: DataFrame
) -> DataFrame:
    """Keep candidates for which dropping any one item other than the last gives an itemset in `frequent_subsets`."""
    item_cols = candidates.columns
    for excluded_col in item_cols[:-1]:
        subset_cols = [name for name in item_cols if name != excluded_col]
        candidates = candidates.join(
            frequent_subsets.toDF(*subset_cols), subset_cols, "left_semi"
        )
    return candidates.select(*item_cols)


def _count_candidate_itemsets(
    packed: DataFrame, frequent: list[DataFrame]
) -> DataFrame:
    """Count candidate itemsets of size k + 1, given the `frequent` itemsets of sizes 1 to k.

    Candidates are extended one product at a time within each basket and pruned as soon as their prefix is
    infrequent. Only candidates whose subsets are all frequent reach the shuffle.
    """
    cols = _item_columns(len(frequent) + 1)
    candidates = packed
    for size, level in enumerate(frequent, start=1):
        extended = candidates.select(
            "*", posexplode("items").alias("at", cols[size - 1])
        )
        candidates = (
            extended.join(level, cols[:size], "left_semi")
            .withColumn("items", items_after("at"))
            .drop("at")
        )
    candidates = candidates.select(*cols[:-1], explode("items").alias(cols[-1]))
    return (
        _prune_by_frequent_subsets(candidates, frequent[-1])
        .groupBy(*cols)
        .agg(count("*").alias("baskets"))
    )


def _add_oversized_counts(
    counts: DataFrame, subsets: DataFrame, oversized: DataFrame, min_count: int
) -> DataFrame:
    """Add oversized baskets to the counts by joining candidates to their rows instead of enumerating their itemsets.

    A frequent itemset either occurs in a packed basket, and is already in `counts`, or occurs in at least `min_count`
    oversized baskets. In that case its subsets do too, so a self-join on their common prefix finds it.
    """
    *prefix_cols, prev_col, last_col = item_cols = counts.columns[:-1]
    oversized_count = oversized.select("order_id").distinct().count()
    counts = materialize(
        counts.filter(col("baskets") + oversized_count >= min_count), "counted-sets"
    )
    candidates = counts.select(*item_cols)
    if oversized_count >= min_count:
        frequent = count_in_oversized(subsets, oversized).filter(
            col("baskets") >= min_count
        )
        frequent = materialize(frequent.drop("baskets"), "common-sets")
        joined = join_in_tiles(
            frequent, frequent.withColumnRenamed(prev_col, last_col), prefix_cols
        )
        extra = _prune_by_frequent_subsets(
            joined.filter(col(prev_col) < col(last_col)).select(*item_cols), frequent
        )
        candidates = materialize(candidates.union(extra).distinct(), "candidate-sets")
    combined_counts = counts.union(count_in_oversized(candidates, oversized))
    return combined_counts.groupBy(*item_cols).agg(F.sum("baskets").alias("baskets"))


def _mine_frequent_itemsets(
    baskets: Baskets, min_baskets: int, min_support: float, max_size: int
) -> DataFrame:
    """Return frequent itemsets as (`members`, `baskets`), where `members` is a sorted array of product ids."""
    min_count = max(
        min_baskets, math.ceil(Fraction(str(min_support)) * baskets.count), 1
    )
    levels = [
        baskets.products.filter(col("baskets") >= min_count).toDF(
            *_item_columns(1), "baskets"
        )
    ]
    lookups = []
    while len(levels) < max_size and (itemset_count := levels[-1].count()):
        lookups.append(broadcast_if_small(levels[-1].drop("baskets"), itemset_count))
        if len(levels) == 1:
            candidates = find_frequent_pairs(baskets, min_count).toDF(
                *_item_columns(2), "baskets"
            )
        else:
            candidates = _count_candidate_itemsets(baskets.packed, lookups)
            if baskets.oversized is not None:
                candidates = _add_oversized_counts(
                    candidates, levels[-1].drop("baskets"), baskets.oversized, min_count
                )
        levels.append(
            materialize(candidates.filter(col("baskets") >= min_count), "frequent-sets")
        )
    as_arrays = (
        level.select(array(*level.columns[:-1]).alias("members"), "baskets")
        for level in levels
    )
    return reduce(DataFrame.union, as_arrays)


def _join_item_ids(items_col: str) -> Column:
    return array_join(col(items_col).cast("array<string>"), ",")


def frequent_itemsets(
    baskets: Baskets,
    min_baskets: int = 15,
    min_support: float = 0.001,
    max_size: int = 4,
) -> DataFrame:
    """Return itemsets of up to `max_size` products that meet the `min_baskets` count and `min_support` fraction."""
    return _mine_frequent_itemsets(baskets, min_baskets, min_support, max_size).select(
        _join_item_ids("members").alias("product_ids"),
        F.size("members").alias("set_size"),
        "baskets",
        (col("baskets") / baskets.count).alias("support"),
    )


def association_rules(
    baskets: Baskets,
    min_baskets: int = 15,
    min_support: float = 0.001,
    max_size: int = 4,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Return association rules that meet `min_confidence`, using each item of each frequent itemset as a consequent."""
    itemsets = _mine_frequent_itemsets(baskets, min_baskets, min_support, max_size)
    rules = (
        itemsets.filter(F.size("members") > 1)
        .withColumn("consequent_id", explode("members"))
        .withColumn("antecedent", array_remove("members", col("consequent_id")))
        .join(itemsets.toDF("antecedent", "antecedent_baskets"), "antecedent")
        .join(
            baskets.products.toDF("consequent_id", "consequent_baskets"),
            "consequent_id",
        )
    )
    confidence = col("baskets") / col("antecedent_baskets")
    return rules.filter(confidence >= min_confidence).select(
        _join_item_ids("antecedent").alias("antecedent_ids"),
        "consequent_id",
        "baskets",
        confidence.alias("confidence"),
        (confidence * baskets.count / col("consequent_baskets")).alias("lift"),
    )
