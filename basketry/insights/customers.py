"""Customer profiles and retention."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, grouping, when

from basketry.functions.numbers import coalesce_zero
from basketry.operators.voting import weighted_mode
from basketry.schemas import ORDER_GAP_COLUMN


def _aggregate_by_item_and_choice(
    df: DataFrame, item_col: str, choice_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by (customer, `item_col`) and (customer, `choice_col`) in one scan. Only the latter has `votes` set."""
    grouped = df.filter(col("user_id") != 0).groupingSets(
        [["user_id", item_col], ["user_id", choice_col]],
        "user_id",
        item_col,
        choice_col,
    )
    return grouped.agg(
        when(grouping(choice_col) == 0, count("*")).alias("votes"), *aggregates
    )


def customer_profiles(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Profile each known customer: activity, order frequency, reorder share, and favourite department and time of day.

    Every metric is partially aggregated before the shuffle, so a trade account with a large share of
    all rows does not cause skew. Each table is scanned once.
    """
    votes = col("votes")
    positive_gap = when(col(ORDER_GAP_COLUMN) > 0, col(ORDER_GAP_COLUMN))

    def sum_choice_rows(column: str) -> Column:
        return F.sum(when(votes.isNotNull(), col(column)))

    order_aggs = (
        F.max("order_number").alias("last"),
        F.sum(positive_gap).alias("gap_days"),
        count(positive_gap).alias("gaps"),
    )
    order_stats = _aggregate_by_item_and_choice(
        orders, "order_id", "order_time_category", *order_aggs
    )
    activity = order_stats.groupBy("user_id").agg(
        count_if(votes.isNull()).alias("total_orders"),
        F.max("last").alias("last_order_number"),
        (sum_choice_rows("gap_days") / sum_choice_rows("gaps")).alias("mean_gap_days"),
        weighted_mode("order_time_category", votes).alias("favourite_time_category"),
    )
    line_stats = _aggregate_by_item_and_choice(
        lines, "product_id", "department", F.sum("is_reordered").alias("reorders")
    )
    preferences = line_stats.groupBy("user_id").agg(
        F.sum(votes).alias("total_items"),
        count_if(votes.isNull()).alias("unique_products"),
        (sum_choice_rows("reorders") / F.sum(votes)).alias("reorder_share"),
        weighted_mode("department", votes).alias("favourite_department"),
    )
    return activity.join(preferences, "user_id", "left").fillna(
        0, ["total_items", "unique_products"]
    )


def loyalty_by_order_number(orders: DataFrame) -> DataFrame:
    """Compute the retention curve: of the customers who placed an nth order, how many placed a later one.

    For order numbers above 1, `flagged_first` counts same-day repeats misclassified as first orders. A customer
    is retained at every order except their last, so no window over the customer's history is needed.
    """
    valid_orders = orders.filter((col("user_id") != 0) & (col("order_number") > 0))
    customer_counts = (
        valid_orders.groupBy("user_id", "order_number")
        .agg(bool_or(col("is_first_order") == 1).alias("flagged"))
        .groupBy("order_number")
        .agg(count("*").alias("customers"), count_if("flagged").alias("flagged_first"))
    )
    churn_counts = (
        valid_orders.groupBy("user_id")
        .agg(F.max("order_number").alias("order_number"))
        .groupBy("order_number")
        .count()
    )
    retained = col("customers") - coalesce_zero("count")
    return customer_counts.join(churn_counts, "order_number", "left").select(
        "order_number",
        "customers",
        retained.alias("returned"),
        (retained / col("customers")).alias("return_share"),
        "flagged_first",
    )
