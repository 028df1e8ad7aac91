"""Predict the number of days until a customer's next order."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from basketry.functions.numbers import coalesce_zero
from basketry.models.splits import TEST, in_split, split_orders
from basketry.operators.joins import join_lookup
from basketry.storage.scratch import materialize


def predict_order_gap(orders: DataFrame, prior_weight: float = 0.5) -> DataFrame:
    """Return the actual and predicted gap in days for every test order with a positive gap.

    The prediction is the customer's median gap, which minimises the absolute error, shrunk toward the
    global median with a weight of `prior_weight` orders. A customer without a history gets the global
    median. Medians are approximate, so no customer's full list of gaps is held in memory.
    """
    order_splits = materialize(
        split_orders(orders).filter(col("gap") > 0), "split-orders"
    )
    training_orders = order_splits.filter(~in_split(TEST) & (col("gap") < math.inf))
    median = percentile_approx("gap", 0.5)
    global_median = training_orders.agg(median).first()[0] or 0.0
    gap_stats = materialize(
        training_orders.groupBy("user_id").agg(
            median.alias("median"), count("*").alias("gaps")
        ),
        "rhythms",
    )
    predicted_gap = (
        coalesce_zero(col("median") * col("gaps")) + global_median * prior_weight
    ) / (coalesce_zero("gaps") + prior_weight)
    test_orders = join_lookup(
        order_splits.filter(in_split(TEST)), gap_stats, ["user_id"], "left"
    )
    return test_orders.select(
        "user_id",
        "order_id",
        col("gap").alias("actual_days"),
        predicted_gap.alias("predicted_days"),
    )
