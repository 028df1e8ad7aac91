"""Registry of the standard reports, mapping each name to a function that takes a snapshot."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from basketry.reports import baskets, orders, products
from basketry.snapshot import Snapshot

REPORTS: dict[str, Callable[[Snapshot], DataFrame]] = {
    "overview": lambda snapshot: orders.overview(snapshot.orders),
    "orders_by_day": lambda snapshot: orders.orders_by_day(snapshot.orders),
    "busiest_days": lambda snapshot: orders.busiest_days(snapshot.orders),
    "weekday_distribution": lambda snapshot: orders.weekday_distribution(
        snapshot.orders
    ),
    "hourly_distribution": lambda snapshot: orders.hourly_distribution(snapshot.orders),
    "orders_by_time_category": lambda snapshot: orders.orders_by_time_category(
        snapshot.orders
    ),
    "peak_hours_as_written": lambda snapshot: orders.peak_hours_as_written(
        snapshot.orders
    ),
    "peak_hour_per_day": lambda snapshot: orders.peak_hour_per_day(snapshot.orders),
    "first_vs_repeat": lambda snapshot: orders.first_vs_repeat(snapshot.orders),
    "order_interval_buckets": lambda snapshot: orders.order_interval_buckets(
        snapshot.orders
    ),
    "basket_size_histogram": lambda snapshot: orders.basket_size_histogram(
        snapshot.orders
    ),
    "top_users": lambda snapshot: orders.top_users(snapshot.orders),
    "top_products": lambda snapshot: products.top_products(snapshot.lines),
    "top_products_with_reorders": lambda snapshot: products.top_products_with_reorders(
        snapshot.lines
    ),
    "first_in_cart_products": lambda snapshot: products.first_in_cart_products(
        snapshot.lines
    ),
    "top_aisles": lambda snapshot: products.top_aisles(snapshot.lines),
    "department_volume": lambda snapshot: products.department_volume(snapshot.lines),
    "top_departments": lambda snapshot: products.top_departments(snapshot.lines),
    "department_reorder_rate": lambda snapshot: products.department_reorder_rate(
        snapshot.lines
    ),
    "category_reorder_rate": lambda snapshot: products.category_reorder_rate(
        snapshot.lines
    ),
    "department_raw_reorder_rate": lambda snapshot: products.department_raw_reorder_rate(
        snapshot.lines
    ),
    "cart_position_by_department": lambda snapshot: products.cart_position_by_department(
        snapshot.lines
    ),
    "department_profile": lambda snapshot: products.department_profile(snapshot.lines),
    "basket_size_by_day": lambda snapshot: baskets.basket_size_by_day(*snapshot),
    "basket_size_by_time_category": lambda snapshot: baskets.basket_size_by_time_category(
        *snapshot
    ),
    "first_vs_repeat_profile": lambda snapshot: baskets.first_vs_repeat_profile(
        *snapshot
    ),
    "first_order_departments": lambda snapshot: baskets.first_order_departments(
        *snapshot
    ),
    "loyalty_funnel": lambda snapshot: baskets.loyalty_funnel(*snapshot),
}


def get_shared_aggregates(snapshot: Snapshot) -> list[DataFrame]:
    """Return the expensive aggregates shared by several reports. While cached, Spark reuses them across reports."""
    return [
        baskets.per_order_totals(snapshot.lines),
        products.per_department_totals(snapshot.lines),
        orders.per_hour_totals(snapshot.orders),
    ]
