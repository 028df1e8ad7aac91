"""Approximate aggregates from fixed-size sketches, using one scan and a shuffle that does not grow with the data."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    substr,
    substring_index,
    when,
)

from basketry.insights.categories import CATEGORY_COLUMNS, rollup_by_category
from basketry.schemas import ORDER_GAP_COLUMN
from basketry.storage.table_set import TableSet

# 2^14 registers take 16 KB and give a standard error of 0.8%.
_HLL_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 1024
_SUMMARIES_TABLE = "category_summaries"


def _hll_sketch(column: str) -> Column:
    return hll_sketch_agg(column, _HLL_BITS)


def approx_overview(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct counts of orders, customers and products."""
    order_stats = orders.agg(
        count("*").alias("order_rows"),
        hll_sketch_estimate(_hll_sketch("order_id")).alias("approx_orders"),
        hll_sketch_estimate(_hll_sketch("user_id")).alias("approx_users"),
    )
    line_stats = lines.agg(
        count("*").alias("line_rows"),
        hll_sketch_estimate(_hll_sketch("product_id")).alias("approx_products"),
    )
    metric_cols = (
        "order_rows",
        "line_rows",
        "approx_orders",
        "approx_users",
        "approx_products",
    )
    return order_stats.unionByName(line_stats, allowMissingColumns=True).agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )


def store_category_summaries(
    lines: DataFrame, store: TableSet, *, add: bool = False
) -> None:
    """Write line counts and HLL sketches per department and aisle. Append if `add` is set, otherwise overwrite.

    Sketches merge without double counting, so incremental updates never need to rescan earlier lines.
    """
    summaries = lines.groupBy(*CATEGORY_COLUMNS).agg(
        count("*").alias("items"),
        _hll_sketch("order_id").alias("orders"),
        _hll_sketch("user_id").alias("users"),
    )
    with store.transaction() as txn:
        (txn.append if add else txn.replace)(_SUMMARIES_TABLE, summaries)


def estimate_category_reach(store: TableSet) -> DataFrame:
    """Estimate distinct orders and customers per aisle, per department and overall from stored sketches."""
    return rollup_by_category(
        store.read(_SUMMARIES_TABLE),
        total_items=F.sum("items"),
        approx_orders=hll_sketch_estimate(hll_union_agg("orders")),
        approx_users=hll_sketch_estimate(hll_union_agg("users")),
    )


def estimate_basket_quantiles(
    orders: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate basket size and order gap quantiles per time-of-day category. Only positive gaps are included."""
    gap = col(ORDER_GAP_COLUMN)
    measures = orders.select(
        "order_time_category",
        col("total_products").cast("double").alias("basket_size"),
        when(gap > 0, gap).cast("double").alias("gap_days"),
    ).unpivot("order_time_category", ["basket_size", "gap_days"], "measure", "value")
    quantiles = percentile_approx(
        "value", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        measures.filter(col("value").isNotNull())
        .groupBy("measure", "order_time_category")
        .agg(
            count("*").alias("value_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def estimate_best_sellers(
    lines: DataFrame, min_share: float = 0.003, max_error: float = 0.001
) -> DataFrame:
    """Return every product with at least `min_share` of all lines, and none below `min_share - max_error`.

    Each task keeps a frequent-items sketch instead of exact counts for all products. With m counters, the count
    error is at most 3.5 / m of all lines. The sketch is sized for half of `max_error`, and the cutoff is set
    half of `max_error` below `min_share`, which satisfies both bounds.
    """
    cutoff = min_share - max_error / 2
    top_k = math.ceil(1 / (min_share - max_error))
    num_counters = max(math.ceil(3.5 / (max_error / 2)), top_k)
    # The sketch counts strings. Prefix the name's length so the key can be split back into name and department.
    product_key = concat_ws(
        ":", length("product_name").cast("string"), concat("product_name", "department")
    )
    partial_sketches = (
        lines.select(
            product_key.alias("product"),
            (spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(product, {num_counters})").alias("sketch"),
            count("*").alias("lines"),
        )
    )
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("lines").alias("all_lines"),
    )
    top_items = merged_sketch.withColumn(
        "top", expr(f"approx_top_k_estimate(sketch, {top_k})")
    )
    frequent_items = top_items.select("all_lines", inline("top")).filter(
        col("count") >= col("all_lines") * cutoff
    )
    length_prefix = substring_index("item", ":", 1)
    name_start = length(length_prefix) + 2
    name_length = length_prefix.cast("int")
    return frequent_items.select(
        substr("item", name_start, name_length).alias("product_name"),
        substr("item", name_start + name_length).alias("department"),
        col("count").alias("approx_ordered"),
    )
