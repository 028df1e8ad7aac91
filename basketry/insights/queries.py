"""Named queries that compute insights from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from basketry.insights import assortment, categories, customers, estimates, repurchase
from basketry.sources.datasets import read_lines, read_orders, read_snapshot
from basketry.storage.scratch import scratch_path
from basketry.storage.table_set import TableSet


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's activity, order frequency, reorder share and preferences."""
    return customers.customer_profiles(*read_snapshot(spark, data_dir))


def loyalty_by_order_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who reached each order number and those who ordered again."""
    return customers.loyalty_by_order_number(read_orders(spark, data_dir))


def product_repurchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mean and median repurchase interval in days."""
    return repurchase.repurchase_intervals(*read_snapshot(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, distinct counts and reorder share per aisle, per department and overall."""
    return categories.category_rollup(read_lines(spark, data_dir))


def top_products_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top ten products and their share of its lines."""
    return categories.top_products_per_department(read_lines(spark, data_dir))


def department_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's sales by weekday and hour."""
    return categories.department_demand_by_hour(*read_snapshot(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most frequent name and category, with the number of variants of each."""
    return assortment.product_catalog(read_lines(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sales rank and ABC class, from core range to long tail."""
    return assortment.abc_classes(read_lines(spark, data_dir))


def approx_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and approximate distinct counts of orders, customers and products."""
    return estimates.approx_overview(*read_snapshot(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per aisle and department from stored sketches."""
    store = TableSet(spark, scratch_path(spark, "summaries"))
    estimates.store_category_summaries(read_lines(spark, data_dir), store)
    return estimates.estimate_category_reach(store)


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of basket size and order gap per time-of-day category."""
    return estimates.estimate_basket_quantiles(read_orders(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with at least 0.3% of all lines, with approximate counts."""
    return estimates.estimate_best_sellers(read_lines(spark, data_dir))
