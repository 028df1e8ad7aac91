"""The standard reports as queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from basketry.reports import baskets, orders, products
from basketry.sources.datasets import read_lines, read_orders, read_snapshot


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with order, customer and item counts and the average basket size."""
    return orders.overview(read_orders(spark, data_dir))


def orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per weekday, starting with Saturday."""
    return orders.orders_by_day(read_orders(spark, data_dir))


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per weekday, busiest first."""
    return orders.busiest_days(read_orders(spark, data_dir))


def weekday_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per weekday number, with Indonesian labels."""
    return orders.weekday_distribution(read_orders(spark, data_dir))


def hourly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per hour of day."""
    return orders.hourly_distribution(read_orders(spark, data_dir))


def orders_by_time_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per time-of-day category: morning, afternoon, evening and night."""
    return orders.orders_by_time_category(read_orders(spark, data_dir))


def peak_hours_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's peak-hour panel: the first seven hours by weekday, then by descending order count."""
    return orders.peak_hours_as_written(read_orders(spark, data_dir))


def peak_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour with the most orders on each weekday."""
    return orders.peak_hour_per_day(read_orders(spark, data_dir))


def first_vs_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows by order type (first or repeat)."""
    return orders.first_vs_repeat(read_orders(spark, data_dir))


def order_interval_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows bucketed by days since the previous order."""
    return orders.order_interval_buckets(read_orders(spark, data_dir))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per basket size."""
    return orders.basket_size_histogram(read_orders(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by order count, with their average order interval and products bought."""
    return orders.top_users(read_orders(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by line count."""
    return products.top_products(read_lines(spark, data_dir))


def top_products_with_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by line count, with their aisle and reorder total."""
    return products.top_products_with_reorders(read_lines(spark, data_dir))


def first_in_cart_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products most often added to the cart first."""
    return products.first_in_cart_products(read_lines(spark, data_dir))


def top_aisles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten aisles by line count."""
    return products.top_aisles(read_lines(spark, data_dir))


def department_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per department, highest first."""
    return products.department_volume(read_lines(spark, data_dir))


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten departments by line count, with their distinct order counts."""
    return products.top_departments(read_lines(spark, data_dir))


def department_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reorder rate per department, highest first."""
    return products.department_reorder_rate(read_lines(spark, data_dir))


def category_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reorder rate per department with the dashboard's column names."""
    return products.category_reorder_rate(read_lines(spark, data_dir))


def department_raw_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reorder rate per department, computed from the raw `reordered` flag."""
    return products.department_raw_reorder_rate(read_lines(spark, data_dir))


def cart_position_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average cart position per department, an indicator of planned versus impulse buying."""
    return products.cart_position_by_department(read_lines(spark, data_dir))


def department_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by line count, with their reorder rate and distinct order and product counts."""
    return products.department_profile(read_lines(spark, data_dir))


def basket_size_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average lines per order for each weekday."""
    return baskets.basket_size_by_day(*read_snapshot(spark, data_dir))


def basket_size_by_time_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average lines per order for each time-of-day category."""
    return baskets.basket_size_by_time_category(*read_snapshot(spark, data_dir))


def first_vs_repeat_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first and repeat orders by basket size and reorder rate."""
    return baskets.first_vs_repeat_profile(*read_snapshot(spark, data_dir))


def first_order_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-order lines per department."""
    return baskets.first_order_departments(*read_snapshot(spark, data_dir))


def loyalty_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all orders, repeat orders, repeat orders with a reorder, and repeat orders that are mostly reorders."""
    return baskets.loyalty_funnel(*read_snapshot(spark, data_dir))
