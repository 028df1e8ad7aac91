"""History, train and test splits. The source `eval_set` column marks some customers' last order as train or test."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from basketry.operators.joins import join_lookup
from basketry.schemas import ORDER_GAP_COLUMN

HISTORY, TRAIN, TEST = "history", "train", "test"


def in_split(split: str) -> Column:
    """Return a predicate that matches rows in the given split."""
    return col("split") == split


def split_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate to one row per known customer and order, with split precedence test > train > history."""
    split_labels = [
        when(bool_or(col("eval_set") == split), split) for split in (TEST, TRAIN)
    ]
    return (
        orders.filter((col("user_id") != 0) & (col("order_id") != 0))
        .groupBy("user_id", "order_id")
        .agg(
            coalesce(*split_labels, lit(HISTORY)).alias("split"),
            F.max("order_number").alias("order_number"),
            F.max(ORDER_GAP_COLUMN).cast("double").alias("gap"),
        )
    )


def join_lines_to_split(
    order_splits: DataFrame, lines: DataFrame, *columns: str
) -> DataFrame:
    """Join order lines that have a known product to the materialized output of `split_orders`."""
    join_keys = ["user_id", "order_id"]
    return join_lookup(
        lines.filter(col("product_id") != 0).select(*join_keys, "product_id", *columns),
        order_splits,
        join_keys,
    )
