"""Rank rows within groups without sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit

from basketry.operators.partitioning import broadcast_if_small
from basketry.operators.sequences import OrderedGroups, number_block
from basketry.operators.skew import HOT_KEY_THRESHOLD
from basketry.storage.scratch import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the window group limit both before and after the shuffle, so each task shuffles at most
    `limit` rows of a hot group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def rank_by_count(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    item_col: str,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Rank all items in each group by the positive integer `count_col`, descending, then by their numeric id.

    `df` must be materialized. Adds `place` (the 1-based rank), `count_through` (the cumulative count, including the
    current row) and `count_in_all` (the group total). Items with equal counts form a tier and are numbered within
    it. The per-group window processes only one row per tier, and counts that sum to n form at most sqrt(2n) tiers.
    """
    tier_keys = [*keys, count_col]
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tier_total = col(count_col) * col("_size")
    tier_sizes = df.groupBy(*tier_keys).agg(count("*").alias("_size"))
    tiers = materialize(
        tier_sizes.withColumns(
            {
                "_items_above": coalesce(F.sum("_size").over(preceding_window), lit(0)),
                "_count_above": coalesce(
                    F.sum(tier_total).over(preceding_window), lit(0)
                ),
                "count_in_all": F.sum(tier_total).over(group_window),
            }
        ),
        "tiers",
    )
    is_hot = col("_size") >= hot_rows
    tier_count, hot_tier_count = tiers.agg(count("*"), count_if(is_hot)).first()
    hot_tiers = (
        broadcast_if_small(tiers.filter(is_hot).select(*tier_keys), hot_tier_count)
        if hot_tier_count
        else None
    )
    numbered = OrderedGroups(
        tier_keys, [item_col], number_block(item_col), hot_tiers
    ).running_sum(df, "_nth", lit(1))
    return numbered.join(broadcast_if_small(tiers, tier_count), tier_keys).select(
        *df.columns,
        (col("_items_above") + col("_nth")).alias("place"),
        (col("_count_above") + col(count_col) * col("_nth")).alias("count_through"),
        "count_in_all",
    )
