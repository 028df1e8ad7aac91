"""Predict which previously purchased products will be in a customer's next order."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from basketry.models.splits import (
    HISTORY,
    TEST,
    TRAIN,
    in_split,
    join_lines_to_split,
    split_orders,
)
from basketry.operators.joins import join_lookup
from basketry.storage.scratch import materialize

# Prior for the regression: pseudo-observations at these purchase rates, each weighted as this many examples.
_IMAGINED_RATES = (0.05, 0.2, 0.5, 0.8)
_IMAGINED_EXAMPLES = 5
# Smooth each product's repeat rate with a prior of 2 reorders in 20 opportunities.
_PRIOR_REPEATS, _PRIOR_CHANCES = 2, 20


def _build_purchase_history(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per customer and product in their history, with labels from their train and test orders."""
    order_splits = materialize(split_orders(orders), "split-orders")
    history_order_number = when(in_split(HISTORY), col("order_number").cast("double"))
    customers = order_splits.groupBy("user_id").agg(
        count_if(in_split(HISTORY)).alias("orders"),
        F.max(history_order_number).alias("latest_order"),
        *(bool_or(in_split(name)).alias(f"has_{name}") for name in (TRAIN, TEST)),
    )
    purchases = (
        join_lines_to_split(order_splits, lines)
        .groupBy("user_id", "product_id")
        .agg(
            count_distinct(when(in_split(HISTORY), col("order_id"))).alias(
                "times_bought"
            ),
            F.min(history_order_number).alias("first_bought"),
            F.max(history_order_number).alias("last_bought"),
            *(
                bool_or(in_split(name)).cast("int").alias(f"in_{name}")
                for name in (TRAIN, TEST)
            ),
        )
        .filter(col("times_bought") > 0)
    )
    return join_lookup(
        materialize(purchases, "purchases"),
        materialize(customers, "customers"),
        ["user_id"],
    )


def _reorder_opportunities() -> Column:
    """Return the number of orders since the first purchase, each an opportunity to reorder the product."""
    orders_since_first = least(
        col("latest_order") - col("first_bought"), col("orders") - 1
    )
    return greatest(orders_since_first, col("times_bought") - 1)


def _purchase_rate() -> Column:
    return (col("times_bought") - 0.5) / (col("orders") + 1)


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))


def _feature_columns() -> list[Column]:
    orders_since_last = col("latest_order") - col("last_bought")
    return [
        _log_odds(_purchase_rate()),
        _log_odds((col("times_bought") - 0.5) / (_reorder_opportunities() + 2)),
        _log_odds(col("product_repeat_rate")),
        log("orders"),
        log1p(orders_since_last),
        (orders_since_last == 0).cast("double"),
        (col("times_bought") == 1).cast("double"),
    ]


def _assemble_feature_vector(features: list[Column]) -> Column:
    return array_to_vector(array(*features)).alias("features")


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    """Build weighted pseudo-observations for the prior that reorder probability equals the purchase rate."""
    rates = spark.range(1, numPartitions=1).select(
        explode(lit(list(_IMAGINED_RATES))).alias("rate")
    )
    features = [_log_odds(col("rate")), *[lit(0.0)] * (len(_feature_columns()) - 1)]
    weighted_labels = expr(
        f"stack(2, 1, {_IMAGINED_EXAMPLES} * rate, 0, {_IMAGINED_EXAMPLES} * (1 - rate))"
    )
    return rates.select(_assemble_feature_vector(features), weighted_labels)


def predict_next_basket(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Predict the reorder probability of each previously purchased product for every customer with a test order.

    Fits a logistic regression on the customer's purchase frequency and recency and on the product's overall
    repeat rate. Features come from history orders and labels from train orders; test orders supply only
    the `bought` column, against which `probability` can be evaluated.
    """
    histories = materialize(_build_purchase_history(orders, lines), "histories")
    repeat_rate = (F.sum(col("times_bought") - 1) + _PRIOR_REPEATS) / (
        F.sum(_reorder_opportunities()) + _PRIOR_CHANCES
    )
    product_repeat_rates = materialize(
        histories.groupBy("product_id").agg(repeat_rate.alias("product_repeat_rate")),
        "staples",
    )
    examples = join_lookup(histories, product_repeat_rates, ["product_id"]).select(
        "*", _assemble_feature_vector(_feature_columns())
    )

    training = examples.filter("has_train").select(
        "features", "in_train", lit(1.0).alias("weight")
    )
    regression = LogisticRegression(
        labelCol="in_train",
        weightCol="weight",
        probabilityCol="outcomes",
        regParam=0.001,
        tol=1e-4,
    )
    predictions = regression.fit(
        training.union(_build_prior_examples(orders.sparkSession))
    ).transform(examples.filter("has_test"))
    probability = vector_to_array(col("outcomes"))[1]
    return predictions.select(
        "user_id",
        "product_id",
        "times_bought",
        col("in_test").alias("bought"),
        probability.alias("probability"),
    )
