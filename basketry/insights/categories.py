"""Department and aisle analytics: best sellers, reach and hourly demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping,
    lag,
    max_by,
    struct,
    when,
)

from basketry.functions.features import code_to_label
from basketry.operators.grouping import distinct_by_key
from basketry.operators.ranking import top_per_group

CATEGORY_COLUMNS = ("department", "aisle")
ROLLUP_LABEL = "(all)"
ROLLUP_LEVELS = ("aisle", "department", "total")


def rollup_by_category(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate at the aisle, department and grand total levels, with `rollup_level` as the first column."""
    rolled_up = rows.rollup(*CATEGORY_COLUMNS).agg(
        code_to_label(grouping("department") + grouping("aisle"), ROLLUP_LEVELS).alias(
            "rollup_level"
        ),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return rolled_up.fillna(ROLLUP_LABEL, CATEGORY_COLUMNS).select(
        "rollup_level", *CATEGORY_COLUMNS, *aggregates
    )


def _count_distinct_by_level(lines: DataFrame, key: str, output_col: str) -> DataFrame:
    """Count distinct ids at each rollup level. Department and grand totals count an id only in its first aisle."""
    key_categories = distinct_by_key(lines.select(key, *CATEGORY_COLUMNS), key)
    department = struct("department")
    lagged = key_categories.withColumn(
        "previous",
        lag(department).over(Window.partitionBy(key).orderBy(*CATEGORY_COLUMNS)),
    )
    per_aisle = lagged.groupBy(*CATEGORY_COLUMNS).agg(
        count(key).alias("for_aisle"),
        count(when(~col("previous").eqNullSafe(department), col(key))).alias(
            "for_department"
        ),
        count(when(col("previous").isNull(), col(key))).alias("for_total"),
    )
    level_sums = array(*(F.sum(f"for_{level}") for level in ROLLUP_LEVELS))
    return rollup_by_category(
        per_aisle,
        **{output_col: get(level_sums, grouping("department") + grouping("aisle"))},
    )


def category_rollup(lines: DataFrame) -> DataFrame:
    """Compute volume, exact distinct counts and reorder share at each rollup level for drill-down.

    Exact distinct counts are not additive across levels, so the lines are shuffled once by order and once by customer.
    `estimates.estimate_category_reach` gives similar results from stored sketches at a fraction of the cost.
    """
    sales = lines.groupBy(*CATEGORY_COLUMNS, "product_id").agg(
        count("*").alias("items"), F.sum("is_reordered").alias("again")
    )
    metrics = rollup_by_category(
        sales,
        total_items=F.sum("items"),
        unique_products=count_distinct("product_id"),
        reorder_share=F.sum("again") / F.sum("items"),
    )
    for name, key in (("total_orders", "order_id"), ("total_users", "user_id")):
        metrics = metrics.unionByName(
            _count_distinct_by_level(lines, key, name), allowMissingColumns=True
        )
    metric_cols = (
        "total_items",
        "total_orders",
        "total_users",
        "unique_products",
        "reorder_share",
    )
    return metrics.groupBy("rollup_level", *CATEGORY_COLUMNS).agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )


def top_products_per_department(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return each department's top products, grouped by name, with their share of the department's lines."""
    sales = lines.groupBy("department", "product_name").agg(
        count("*").alias("total_ordered")
    )
    top_products = top_per_group(
        sales,
        ["department"],
        [desc("total_ordered"), "product_name"],
        limit,
        "product_rank",
    )
    totals = sales.groupBy("department").agg(
        F.sum("total_ordered").alias("department_total")
    )
    share = (col("total_ordered") / col("department_total")).alias("department_share")
    return top_products.join(totals, "department").select(
        "department", "product_rank", "product_name", "total_ordered", share
    )


def department_demand_by_hour(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate each department's sales by weekday and hour.

    Each order takes the time slot of its most recently ingested row, with ties broken by the earliest slot,
    so duplicate order rows do not fan out the join with its lines.
    """
    slot_cols = ["order_dow", "order_hour_of_day"]
    precedence = struct("ingested_at", *(bitwise_not(name) for name in slot_cols))
    order_slots = (
        orders.filter(col("order_id") != 0)
        .groupBy("order_id")
        .agg(max_by(struct(*slot_cols), precedence).alias("slot"))
        .select("order_id", "slot.*")
    )
    hourly_demand = (
        lines.groupBy("order_id", "department")
        .count()
        .join(order_slots, "order_id")
        .groupBy("department", *slot_cols)
        .agg(F.sum("count").alias("total_items"), count("*").alias("total_orders"))
    )
    # Each window partition holds at most one row per hour of the week.
    department_total = F.sum("total_items").over(Window.partitionBy("department"))
    return hourly_demand.withColumn(
        "department_share", col("total_items") / department_total
    )
