"""Reports that join orders to their lines.

Results are defined by the inner join on `order_id`, where an order stored k times along with its lines fans out
to k squared rows per line. To avoid that fan-out, each side is pre-aggregated to counts per order and the
counts are multiplied. An order with a million duplicates then contributes a single row to the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
)

from basketry.functions.numbers import percent, round_even
from basketry.reports.counting import count_by
from basketry.reports.orders import order_type

# Loyalty funnel step labels, from the top of the funnel down.
FUNNEL_STEPS = (
    "Total Orders",
    "Repeat Orders",
    "Repeat + Reordered Item",
    "High Loyalty (reorder >50%)",
)
_DAY_KEYS = ["order_dow", "order_day_name"]


def per_order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and reorder metrics per order. Spark prunes unused columns."""
    reorder_aggs = {
        "reorders": F.sum("is_reordered"),
        "has_reorder": bool_or(col("is_reordered") == 1),
    }
    return count_by(lines, ["order_id"], "line_rows", **reorder_aggs)


def _sum_over_joined_rows(column_name: str) -> Column:
    return F.sum(col("order_rows") * col(column_name))


def _join_order_totals(
    orders: DataFrame, lines: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count `order_rows` per order and group, then join the line totals. Orders without lines are dropped."""
    return count_by(orders, ["order_id", *keys], "order_rows").join(
        per_order_totals(lines), "order_id"
    )


def _aggregate_basket_sizes(
    joined: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the order count, joined line count and average basket size per group."""
    return joined.groupBy(*keys).agg(
        count("*").alias("total_orders"),
        _sum_over_joined_rows("line_rows").alias("total_items"),
        round_even(_sum_over_joined_rows("line_rows") / count("*"), 2).alias(
            "avg_basket_size"
        ),
        *extra_aggs,
    )


def _compute_basket_sizes(
    orders: DataFrame, lines: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return _aggregate_basket_sizes(
        _join_order_totals(orders, lines, keys), keys, *extra_aggs
    )


def _aggregate_basket_sizes_by_day(joined: DataFrame) -> DataFrame:
    return (
        _aggregate_basket_sizes(joined, _DAY_KEYS)
        .withColumnRenamed("order_day_name", "day_name")
        .orderBy("order_dow", "day_name")
    )


def basket_size_by_day(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the average basket size per weekday."""
    return _aggregate_basket_sizes_by_day(_join_order_totals(orders, lines, _DAY_KEYS))


def nested_basket_size_by_day(cleaned_orders: DataFrame) -> DataFrame:
    """Compute `basket_size_by_day` from cleaned nested orders, using `total_products` as the line count.

    The orders are scanned once. Even with repeated deliveries, the window has at most one row per order and report row.
    """
    daily_counts = count_by(
        cleaned_orders,
        ["order_id", *_DAY_KEYS],
        "order_rows",
        day_lines=F.sum("total_products"),
    )
    order_totals = daily_counts.withColumn(
        "line_rows", F.sum("day_lines").over(Window.partitionBy("order_id"))
    )
    return _aggregate_basket_sizes_by_day(order_totals.filter(col("line_rows") > 0))


def basket_size_by_time_category(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the average basket size per time-of-day category, largest first."""
    return (
        _compute_basket_sizes(orders, lines, ["order_time_category"])
        .select(col("order_time_category").alias("time_category"), "avg_basket_size")
        .orderBy(desc("avg_basket_size"), "time_category")
    )


def first_vs_repeat_profile(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare first and repeat orders by basket size and reorder rate."""
    reorder_rate = percent(
        _sum_over_joined_rows("reorders"), _sum_over_joined_rows("line_rows"), 2
    ).alias("reorder_rate_pct")
    profile = _compute_basket_sizes(orders, lines, ["is_first_order"], reorder_rate)
    return profile.select(
        order_type(), "total_orders", "avg_basket_size", "reorder_rate_pct"
    )


def first_order_departments(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count first-order lines per department to show what new customers buy."""
    first_orders = count_by(
        orders.filter(col("is_first_order") == 1), ["order_id"], "order_rows"
    )
    return (
        count_by(lines, ["order_id", "department"], "line_rows")
        .join(first_orders, "order_id")
        .groupBy("department")
        .agg(_sum_over_joined_rows("line_rows").alias("total_items"))
        .orderBy(desc("total_items"), "department")
    )


def loyalty_funnel(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count orders at each funnel step, from all orders to repeat orders with mostly reordered products.

    The last step rounds the reorder rate to a whole percentage before comparing, so 51 of 101 lines does not qualify.
    All four steps are computed in one scan of each table.
    """
    order_flags = orders.groupBy("order_id").agg(
        bool_or(col("is_first_order") == 0).alias("is_repeat")
    )
    is_repeat = col("is_repeat")
    is_mostly_reorders = percent(col("reorders"), col("line_rows"), 0) > 50
    step_conditions = (
        lit(True),
        is_repeat,
        is_repeat & col("has_reorder"),
        is_repeat & is_mostly_reorders,
    )
    steps = [
        struct(lit(label).alias("funnel_step"), count_if(condition).alias("total"))
        for label, condition in zip(FUNNEL_STEPS, step_conditions)
    ]
    joined = order_flags.join(per_order_totals(lines), "order_id", "left")
    return joined.agg(array(*steps).alias("steps")).select(inline("steps"))
