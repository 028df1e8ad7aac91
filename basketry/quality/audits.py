"""Audits of the stored snapshot."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, struct

from basketry.operators.joins import join_lookup, with_group_aggregate
from basketry.operators.skew import HOT_KEY_THRESHOLD, hot_keys
from basketry.schemas import ORDER_TABLE_SCHEMA
from basketry.storage.scratch import materialize


def integrity_audit(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders left inconsistent by duplicate or partial loads, with a flag for each type of violation.

    `repeated`: multiple order rows. `conflicting`: those rows differ in more than load time. `orphan`: lines
    without an order row. `size_mismatch`: more or fewer lines than declared. `user_conflict`: more than one
    customer. Conflicts are detected by comparing each group's min and max, so each table is shuffled only once.
    """
    content = struct(
        *(
            name
            for name in ORDER_TABLE_SCHEMA.names
            if name not in ("order_id", "ingested_at")
        )
    )
    order_stats = orders.groupBy("order_id").agg(
        count("*").alias("order_rows"),
        F.sum("total_products").alias("declared_lines"),
        F.min(content).alias("least"),
        F.max(content).alias("greatest"),
    )
    line_stats = lines.groupBy("order_id").agg(
        count("*").alias("line_rows"),
        F.min("user_id").alias("least_user"),
        F.max("user_id").alias("greatest_user"),
    )
    count_cols = ["order_rows", "line_rows", "declared_lines"]
    order_rows = col("order_rows")
    flags = {
        "repeated": order_rows > 1,
        "conflicting": ~col("least").eqNullSafe(col("greatest")),
        "orphan": order_rows == 0,
        "size_mismatch": (order_rows > 0) & (col("declared_lines") != col("line_rows")),
        "user_conflict": least("least.user_id", "least_user")
        != greatest("greatest.user_id", "greatest_user"),
    }
    return (
        order_stats.join(line_stats, "order_id", "full")
        .fillna(0, count_cols)
        .select(
            "order_id", *count_cols, *(flag.alias(name) for name, flag in flags.items())
        )
        .filter(reduce(or_, map(col, flags)))
    )


def reorder_flag_audit(
    orders: DataFrame, lines: DataFrame, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Compare the stored reorder flag with each customer's order history and count the results per department.

    A line is "seen" if the customer bought the product in an order with a lower order number. Lines with a
    missing id or without a positive order number cannot be sequenced and are excluded.
    """
    order_keys = ["order_id", "user_id"]
    user_product_keys = ["user_id", "product_id"]
    order_numbers = (
        orders.filter(col("order_number") > 0)
        .groupBy(*order_keys)
        .agg(F.min("order_number").alias("number"))
    )
    valid_lines = lines.filter(
        (col("order_id") != 0) & (col("user_id") != 0) & (col("product_id") != 0)
    )
    purchases = valid_lines.select(
        *order_keys,
        "product_id",
        "department",
        (col("is_reordered") == 1).alias("flagged")
    )
    numbered = join_lookup(
        purchases,
        materialize(order_numbers, "order-numbers"),
        order_keys,
        hot_rows=hot_rows,
    )
    with_first_order = with_group_aggregate(
        numbered,
        user_product_keys,
        "since",
        F.min("number"),
        hot_keys(purchases, user_product_keys, hot_rows),
    )

    is_flagged = col("flagged")
    is_seen = col("number") > col("since")
    return with_first_order.groupBy("department").agg(
        count("*").alias("checked_lines"),
        count_if(is_flagged & is_seen).alias("flagged_seen"),
        count_if(is_flagged & ~is_seen).alias("flagged_unseen"),
        count_if(~is_flagged & is_seen).alias("unflagged_seen"),
        count_if(~is_flagged & ~is_seen).alias("unflagged_unseen"),
    )
