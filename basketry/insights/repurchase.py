"""Repurchase intervals: the days between a customer's consecutive purchases of a product.

Orders have no date, so each customer's timeline is rebuilt as a running sum of the gaps between visits. A visit
is one order number. Negative gaps are clamped to 0, and missing visits add no days.

An order id stored under many order numbers is a recurring order: all its products are bought at all its visits.
That cross product is never materialized. Instead, the intervals between visits are counted once and applied to every
product, and each additional purchase of such a product retracts the interval it splits and adds the two subintervals.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from basketry.operators.joins import join_in_tiles, join_lookup
from basketry.operators.medians import compute_weighted_medians
from basketry.operators.sequences import OrderedGroups, number_block
from basketry.operators.skew import HOT_KEY_THRESHOLD, hot_keys
from basketry.schemas import ORDER_GAP_COLUMN
from basketry.storage.scratch import materialize, materialize_with_count

RECURRING_ORDER_VISITS = 32
_ORDER = ["user_id", "order_id"]
_VISIT = ["user_id", "order_number"]
_HABIT = ["user_id", "product_id"]


def _with_visit_day(orders: DataFrame, timeline: OrderedGroups) -> DataFrame:
    """Return one row per order and visit, with the visit's `day` on the customer's timeline."""
    gaps = orders.groupBy(*_VISIT).agg(
        greatest(F.max(ORDER_GAP_COLUMN).cast("double"), lit(0.0)).alias("gap")
    )
    visit_days = timeline.running_sum(gaps, "day", col("gap")).drop("gap")
    return orders.select("order_id", *_VISIT).distinct().join(visit_days, _VISIT)


def _purchases_with_previous_day(
    order_products: DataFrame, dated_orders: DataFrame, timeline: OrderedGroups
) -> DataFrame:
    """Return one row per visit and product, with the day the customer last bought it as `day_before`."""
    purchases = (
        join_in_tiles(order_products, dated_orders, _ORDER).drop("order_id").distinct()
    )
    return replace(timeline, keys=_HABIT).previous(purchases, "day_before", col("day"))


def _with_adjacent_recurring_visits(
    dated_orders: DataFrame, recurring_visits: DataFrame, timeline: OrderedGroups
) -> DataFrame:
    """Add the days of the adjacent recurring visits (`earlier`, `later`), plus `nth` for orders on such a visit."""
    visits = (
        dated_orders.select(*_VISIT)
        .distinct()
        .join(recurring_visits.select(*_VISIT, "nth"), _VISIT, "left")
    )
    indexed_visits = materialize(
        timeline.running_sum(visits, "passed", col("nth").isNotNull().cast("int")),
        "visits",
    )
    for name, offset in (("earlier", 0), ("later", 1)):
        adjacent_visits = recurring_visits.select(
            "user_id", (col("nth") - offset).alias("passed"), col("day").alias(name)
        )
        indexed_visits = join_lookup(
            indexed_visits, adjacent_visits, ["user_id", "passed"], "left"
        )
    return materialize(
        dated_orders.join(indexed_visits.drop("passed"), _VISIT), "placed-orders"
    )


def _intervals_with_recurring_orders(
    order_products: DataFrame,
    dated_orders: DataFrame,
    recurring_orders: DataFrame,
    timeline: OrderedGroups,
) -> DataFrame:
    """Return repurchase intervals with a signed `count`, where a negative count retracts an interval."""
    day = col("day")
    numbered_visits = timeline.running_sum(
        join_lookup(dated_orders, recurring_orders, _ORDER), "nth", lit(1)
    )
    recurring_visits = materialize(
        timeline.previous(numbered_visits, "day_before", day), "regular-visits"
    )
    recurring_products = materialize(
        join_lookup(order_products, recurring_orders, _ORDER)
        .select(*_HABIT)
        .distinct(),
        "staples",
    )
    visit_intervals = recurring_visits.groupBy(
        "user_id", (day - col("day_before")).alias("days")
    ).count()

    enriched_orders = _with_adjacent_recurring_visits(
        dated_orders, recurring_visits, timeline
    )
    purchases = _purchases_with_previous_day(
        join_lookup(order_products, recurring_orders, _ORDER, "left_anti"),
        enriched_orders,
        timeline,
    )
    purchases = purchases.join(
        recurring_products.withColumn("is_staple", lit(True)), _HABIT, "left"
    )
    interval_start, interval_end = (
        when(col("is_staple"), col(name)) for name in ("earlier", "later")
    )
    previous_day = greatest("day_before", interval_start)
    deltas = (
        (day - previous_day, 1),
        (interval_end - day, 1),
        (interval_end - previous_day, -1),
    )
    delta_array = array(
        *(
            struct(days.alias("days"), lit(count).alias("count"))
            for days, count in deltas
        )
    )
    extra_purchases = purchases.filter(col("is_staple").isNull() | col("nth").isNull())
    return extra_purchases.select(*_HABIT, inline(delta_array)).unionByName(
        join_in_tiles(recurring_products, visit_intervals, ["user_id"])
    )


def repurchase_intervals(
    orders: DataFrame,
    lines: DataFrame,
    hot_rows: int = HOT_KEY_THRESHOLD,
    min_recurring_visits: int = RECURRING_ORDER_VISITS,
) -> DataFrame:
    """Return each product's interval count, repeat customer count, and mean and exact median repurchase interval."""
    valid_orders = orders.filter(
        (col("order_id") > 0) & (col("user_id") > 0) & (col("order_number") > 0)
    )
    hot_customers = hot_keys(valid_orders, ["user_id"], hot_rows)
    timeline = OrderedGroups(
        ["user_id"], ["order_number"], number_block("order_number"), hot_customers
    )
    dated_orders = materialize(_with_visit_day(valid_orders, timeline), "dated-orders")
    order_products = lines.filter(col("product_id") != 0).select(*_ORDER, "product_id")
    if hot_keys(order_products, _ORDER, hot_rows) is not None:
        order_products = materialize(order_products.distinct(), "bought")

    candidates = (
        dated_orders.groupBy(*_ORDER)
        .count()
        .filter(col("count") >= max(min_recurring_visits, 2))
    )
    most_frequent = candidates.groupBy("user_id").agg(
        max_by("order_id", "count").alias("order_id")
    )
    recurring_orders, recurring_count = materialize_with_count(
        most_frequent, "standing-orders"
    )
    if recurring_count:
        intervals = _intervals_with_recurring_orders(
            order_products, dated_orders, recurring_orders, timeline
        )
    else:
        interval_days = (col("day") - col("day_before")).alias("days")
        intervals = _purchases_with_previous_day(
            order_products, dated_orders, timeline
        ).select(*_HABIT, interval_days, lit(1).alias("count"))
    return _summarize_intervals(
        materialize(intervals.filter(col("days").isNotNull()), "intervals"), hot_rows
    )


def _summarize_intervals(intervals: DataFrame, hot_rows: int) -> DataFrame:
    count = col("count")
    net_counts = (
        intervals.groupBy("product_id", "days")
        .agg(F.sum(count).alias("count"))
        .filter(count > 0)
    )
    medians = compute_weighted_medians(
        materialize(net_counts, "interval-counts"),
        "product_id",
        "days",
        "median_days",
        hot_rows,
    )
    summary = intervals.groupBy("product_id").agg(
        F.sum(count).alias("intervals"),
        count_distinct("user_id").alias("customers"),
        (F.sum(col("days") * count) / F.sum(count)).alias("mean_days"),
    )
    return summary.join(medians, "product_id")
