"""Reports on the order table: order timing, order frequency and top customers.

Values are used as stored, and an order that was loaded twice counts twice unless a report counts distinct
orders. Several reports use Indonesian column names and labels, which downstream dashboards depend on.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, count_distinct, desc, when

from basketry.functions.features import code_to_label
from basketry.functions.numbers import round_even, total
from basketry.operators.ranking import top_per_group
from basketry.reports.counting import count_by, count_by_descending
from basketry.schemas import ORDER_GAP_COLUMN

# Indonesian names of the weekday numbers 0 to 6, for the one report whose week starts on Sunday.
INDONESIAN_DAY_NAMES = ("Minggu", "Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu")

# Bucket labels for days since the previous order ("hari" means days), keyed by inclusive upper bound.
FIRST_ORDER_LABEL = "First order"
INTERVAL_LABELS = {7: "1-7 hari", 14: "8-14 hari", 30: "15-30 hari"}
LONGEST_INTERVAL_LABEL = "30+ hari"


def order_type() -> Column:
    """Map the stored `is_first_order` flag to its label."""
    return (
        when(col("is_first_order") == 1, "First Order")
        .otherwise("Repeat Order")
        .alias("order_type")
    )


def _count_distinct_orders(orders: DataFrame, *keys: Column) -> DataFrame:
    by_day = orders.groupBy("order_dow", col("order_day_name").alias("day_name"), *keys)
    return by_day.agg(count_distinct("order_id").alias("total_orders"))


def overview(orders: DataFrame) -> DataFrame:
    """Return summary metrics. Despite its name, `total_products_ordered` counts order rows; see `total_items`."""
    return orders.agg(
        count_distinct("order_id").alias("total_orders"),
        count_distinct("user_id").alias("total_users"),
        count("*").alias("total_products_ordered"),
        total("total_products").alias("total_items"),
        round_even(avg("total_products"), 1).alias("avg_products_per_order"),
    )


def orders_by_day(orders: DataFrame) -> DataFrame:
    """Count distinct orders per weekday, sorted by day of week."""
    return (
        _count_distinct_orders(orders)
        .orderBy("order_dow", "day_name")
        .drop("order_dow")
    )


def busiest_days(orders: DataFrame) -> DataFrame:
    """Count order rows per weekday, busiest first."""
    return count_by_descending(orders, ["order_day_name"], "total_orders")


def weekday_distribution(orders: DataFrame) -> DataFrame:
    """Count order rows per weekday number. Unlike `order_day_name`, the labels treat 0 as Sunday."""
    daily_counts = count_by(orders, ["order_dow"], "jumlah_order")
    return daily_counts.select(
        code_to_label(col("order_dow"), INDONESIAN_DAY_NAMES).alias("hari"), "*"
    ).orderBy("order_dow")


def hourly_distribution(orders: DataFrame) -> DataFrame:
    """Count order rows per hour ("jam"); hours without orders are omitted."""
    return count_by(
        orders, [col("order_hour_of_day").alias("jam")], "jumlah_order"
    ).orderBy("jam")


def orders_by_time_category(orders: DataFrame) -> DataFrame:
    """Count order rows per time-of-day category, busiest first."""
    return count_by_descending(orders, ["order_time_category"], "total_orders")


def per_hour_totals(orders: DataFrame) -> DataFrame:
    """Count distinct orders per weekday and hour."""
    return _count_distinct_orders(orders, col("order_hour_of_day").alias("peak_hour"))


def _peak_hour_sort_order() -> list[Column]:
    return [desc("total_orders"), asc("peak_hour"), asc("day_name")]


def peak_hours_as_written(orders: DataFrame, limit: int = 7) -> DataFrame:
    """Return the dashboard's peak-hour panel: hours sorted by weekday, then by descending distinct order count.

    The limit applies to the whole week, so the panel normally shows seven hours from the first day.
    Use `peak_hour_per_day` to get one hour per day.
    """
    return (
        per_hour_totals(orders)
        .orderBy("order_dow", *_peak_hour_sort_order())
        .limit(limit)
        .drop("order_dow")
    )


def peak_hour_per_day(orders: DataFrame) -> DataFrame:
    """Return the hour with the most distinct orders on each weekday, breaking ties by earliest hour."""
    peak_hours = top_per_group(
        per_hour_totals(orders), ["order_dow"], _peak_hour_sort_order(), 1, "place"
    )
    return peak_hours.orderBy("order_dow").drop("order_dow", "place")


def first_vs_repeat(orders: DataFrame) -> DataFrame:
    """Count order rows by order type (first or repeat)."""
    return count_by(orders, ["is_first_order"], "total").select(order_type(), "total")


def order_interval_buckets(orders: DataFrame) -> DataFrame:
    """Count order rows bucketed by days since the previous order, shortest interval first."""
    gap_days = col(ORDER_GAP_COLUMN)
    bucket = when(gap_days == 0, FIRST_ORDER_LABEL)
    for upper_bound, label in INTERVAL_LABELS.items():
        bucket = bucket.when(gap_days <= upper_bound, label)
    return (
        orders.groupBy(
            bucket.otherwise(LONGEST_INTERVAL_LABEL).alias("interval_bucket")
        )
        .agg(count("*").alias("total_orders"), F.min(gap_days).alias("shortest"))
        .orderBy("shortest")
        .drop("shortest")
    )


def basket_size_histogram(orders: DataFrame) -> DataFrame:
    """Count order rows by number of products ("jumlah produk"), including empty baskets."""
    size_counts = count_by(
        orders, [col("total_products").alias("jumlah_produk")], "jumlah_order"
    )
    return size_counts.orderBy("jumlah_produk")


def top_users(orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top customers by order count, with their latest order number, average interval and products bought."""
    return (
        orders.groupBy("user_id")
        .agg(
            count_distinct("order_id").alias("total_order"),
            F.max("order_number").alias("order_terakhir_ke"),
            round_even(avg(ORDER_GAP_COLUMN), 1).alias("rata_hari_antar_order"),
            F.sum("total_products").alias("total_produk_dibeli"),
        )
        .orderBy(desc("total_order"), "user_id")
        .limit(limit)
    )
