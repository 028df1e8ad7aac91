"""Batch jobs exposed as queries over a data folder. Jobs that write use scratch space and read the result back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketry.operators import cleaning
from basketry.operators.flatten import line_rows, order_rows
from basketry.plans import fetch, layout, load, publish, sql_access
from basketry.plans.refresh import refresh
from basketry.reports import baskets
from basketry.sources.datasets import (
    read_deliveries,
    read_responses,
    read_snapshot,
    read_staged_files,
)
from basketry.storage.scratch import scratch_path
from basketry.storage.warehouse import Warehouse, unique_database_name

# Dry runs use a fixed load timestamp so their output is deterministic.
DRY_RUN_LOAD_TIME = datetime(2025, 3, 5)

# Sales volume and reorder share by department and time of day.
DEPARTMENTS_BY_TIME_OF_DAY_SQL = """
WITH slots AS (
    SELECT order_id, min(order_time_category) AS time_category FROM IDENTIFIER(:orders) GROUP BY order_id
), sold AS (
    SELECT order_id, department, count(*) AS items, sum(is_reordered) AS reordered
    FROM IDENTIFIER(:order_products)
    GROUP BY order_id, department
)
SELECT department, time_category, count(*) AS total_orders, sum(items) AS total_items,
       sum(reordered) / sum(items) AS reorder_share
FROM sold JOIN slots USING (order_id)
GROUP BY department, time_category
ORDER BY department, time_category
"""


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed order fields from every readable response and record the other responses as rejected."""
    return fetch.order_headers(
        read_responses(spark, data_dir), scratch_path(spark, "staging")
    )


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request, order and row counts for each refresh."""
    return fetch.compute_refresh_metrics(read_responses(spark, data_dir))


def refresh_snapshot(
    spark: SparkSession, data_dir: str, loaded_at: datetime = DRY_RUN_LOAD_TIME
) -> DataFrame:
    """Run one refresh on all recorded responses and return both tables."""
    warehouse = Warehouse.trial(spark)
    refresh(
        read_responses(spark, data_dir),
        scratch_path(spark, "staging"),
        warehouse,
        loaded_at,
    )
    return warehouse.snapshot().stacked()


def validate_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which captured staged files are loadable, with the rejection reason for the rest."""
    return load.validate_files(read_staged_files(spark, data_dir))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every delivery in the typed feed and add its derived features."""
    return cleaning.clean_orders(read_deliveries(spark, data_dir).drop("fetched_at"))


def flatten_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and flatten the typed feed's orders into order table rows, timestamped with their fetch time."""
    cleaned = cleaning.clean_orders(read_deliveries(spark, data_dir))
    return order_rows(cleaned, col("fetched_at"), carry=["delivery_id"])


def flatten_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and flatten the typed feed's baskets into line table rows."""
    cleaned = cleaning.clean_lines(read_deliveries(spark, data_dir))
    return line_rows(cleaned, col("fetched_at"), carry=["delivery_id"]).drop(
        "ingested_at"
    )


def feed_to_basket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute basket size per weekday directly from the typed feed, as if it had been loaded first."""
    return baskets.nested_basket_size_by_day(
        cleaning.clean_orders(read_deliveries(spark, data_dir))
    )


def sorted_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the snapshot in sort key order and return each key's row positions."""
    warehouse = Warehouse.trial(spark)
    warehouse.replace(read_snapshot(spark, data_dir))
    return layout.get_key_positions(warehouse.snapshot())


def adhoc_sql(
    spark: SparkSession, data_dir: str, query: str = DEPARTMENTS_BY_TIME_OF_DAY_SQL
) -> DataFrame:
    """Run SQL on the snapshot, binding `:orders` and `:order_products` to the qualified table names."""
    database = unique_database_name()
    sql_access.register_snapshot_views(spark, data_dir, database)
    return sql_access.run_query(
        spark,
        query,
        {name: f"{database}.{name}" for name in ("orders", "order_products")},
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six dashboard panels and return their combined rows."""
    database = unique_database_name()
    sql_access.register_snapshot_views(spark, data_dir, database)
    return publish.combine_dashboard_panels(
        publish.publish_dashboard(spark, scratch_path(spark, "panels"), database)
    )


def publish_report_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each report as a separate table and list the tables."""
    snapshot = read_snapshot(spark, data_dir)
    return publish.publish_reports(
        snapshot, data_dir, scratch_path(spark, "reports"), unique_database_name()
    )
