"""Streaming jobs as queries: each processes a data folder's available input into scratch and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from basketry.sources.datasets import DELIVERIES, RESPONSES, stream_dataset
from basketry.storage.scratch import scratch_path
from basketry.storage.table_set import TableSet
from basketry.storage.warehouse import Warehouse
from basketry.streaming.activity import CustomerActivity, HourlyIntake
from basketry.streaming.order_tables import AppendOrders, UpsertOrders
from basketry.streaming.sales import DepartmentTotals, TopProducts
from basketry.streaming.snapshots import RecurringRefresh


def _run_delivery_stream(spark: SparkSession, data_dir: str, job_class) -> DataFrame:
    job = job_class(TableSet(spark, scratch_path(spark, job_class.name)))
    return job.catch_up(stream_dataset(spark, data_dir, DELIVERIES)).result()


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses and return both tables as of the latest successful refresh."""
    warehouse = Warehouse.trial(spark)
    RecurringRefresh(warehouse).catch_up(stream_dataset(spark, data_dir, RESPONSES))
    return warehouse.snapshot().stacked()


def stream_append_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivery exactly once and return the stored orders with their line counts."""
    return _run_delivery_stream(spark, data_dir, AppendOrders)


def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries and return the latest cleaned version of each order."""
    return _run_delivery_stream(spark, data_dir, UpsertOrders)


def stream_department_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries and return department totals over the latest version of each order."""
    return _run_delivery_stream(spark, data_dir, DepartmentTotals)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries and return the ten best sellers per one-hour window, sliding every ten minutes."""
    return _run_delivery_stream(spark, data_dir, TopProducts)


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries and return hourly delivery, replay, order and line counts."""
    return _run_delivery_stream(spark, data_dir, HourlyIntake)


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries and return activity metrics for each customer."""
    return _run_delivery_stream(spark, data_dir, CustomerActivity)
