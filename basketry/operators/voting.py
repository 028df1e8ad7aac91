"""Weighted mode per group. Uses aggregates because, unlike windows, they partially aggregate before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when


def weighted_mode(value: Column | str, weight_col: Column) -> Column:
    """Aggregate to the value with the highest weight, breaking ties by smallest value. Null weights are ignored."""
    return min_by(value, when(weight_col.isNotNull(), struct(-weight_col, value)))


def compute_mode_by_key(
    rows: DataFrame,
    key: str,
    value: Column | str,
    weight_col: Column,
    output_col: str,
    **extra_aggs: Column
) -> DataFrame:
    """Sum the weights per key and value, and return each key's weighted mode in `output_col`.

    `extra_aggs` are evaluated over one row per value, with its total weight in the `votes` column.
    """
    candidates = rows.withColumn(
        "candidate", col(value) if isinstance(value, str) else value
    )
    return (
        candidates.groupBy(key, "candidate")
        .agg(F.sum(weight_col).alias("votes"))
        .groupBy(key)
        .agg(
            weighted_mode("candidate", col("votes")).alias(output_col),
            *(extra_aggs[name].alias(name) for name in extra_aggs)
        )
    )
