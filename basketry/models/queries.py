"""Query entry points that run the models on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from basketry.models import (
    departments,
    next_basket,
    order_gap,
    recommendations,
    segments,
    substitutes,
)
from basketry.sources.datasets import read_lines, read_orders, read_snapshot


def predict_next_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each previously purchased product is in a customer's next order."""
    return next_basket.predict_next_basket(*read_snapshot(spark, data_dir))


def recommend_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each customer that they have not bought yet."""
    return recommendations.recommend_new_products(*read_snapshot(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of six segments based on their share of purchases per department."""
    return segments.customer_segments(read_lines(spark, data_dir))


def predict_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual number of days until each held-out order."""
    return order_gap.predict_order_gap(read_orders(spark, data_dir))


def fill_unknown_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing departments from product names."""
    return departments.fill_unknown_departments(read_lines(spark, data_dir))


def product_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five substitutes for each product from the same aisle."""
    return substitutes.product_substitutes(read_lines(spark, data_dir))
