"""Post-load validation and previews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from basketry.snapshot import Snapshot


class SchemaMismatchError(ValueError):
    """Raised when a stored table's columns or types do not match its declared schema."""


def check_schemas(snapshot: Snapshot) -> None:
    """Raise `SchemaMismatchError` unless both tables have exactly their twelve declared columns and types."""
    for spec, df in snapshot.tables():
        expected = {
            (field.name, field.dataType.simpleString()) for field in spec.schema
        }
        actual = set(df.dtypes)
        if actual != expected:
            raise SchemaMismatchError(
                f"table {spec.name} lacks {sorted(expected - actual)} and has unexpected {sorted(actual - expected)}"
            )


def verify_load(snapshot: Snapshot) -> DataFrame:
    """Validate the schemas, then count each table's rows and distinct load timestamps. A clean load has just one."""
    check_schemas(snapshot)
    order_stats, line_stats = (
        df.agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("ingested_at").alias("load_times"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        for spec, df in snapshot.tables()
    )
    return order_stats.union(line_stats)


def preview_orders(orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return up to `limit` arbitrary orders with their derived features."""
    feature_cols = ("order_day_name", "order_time_category", "is_first_order")
    return orders.select("order_id", "user_id", *feature_cols, "ingested_at").limit(
        limit
    )


def preview_products(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return up to `limit` arbitrary order lines."""
    return lines.select("order_id", "product_name", "department", "is_reordered").limit(
        limit
    )
