"""Exact medians for groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, percentile, rint

from basketry.operators.sequences import OrderedGroups
from basketry.operators.skew import HOT_KEY_THRESHOLD, hot_keys

_BLOCKS_PER_UNIT = 1024


def compute_weighted_medians(
    df: DataFrame,
    key: str,
    value_col: str,
    output_col: str,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Compute the median of `value_col` for each `key`, weighted by `count`.

    `df` must be materialized, with one row per key and distinct value, and a positive `count`. For an even number
    of values, the median is the mean of the middle two. Spark's `percentile` holds all distinct values of a group
    in memory, so hot keys use cumulative counts to locate the median instead.
    """
    hot = hot_keys(df, [key], hot_rows)
    unskewed = df if hot is None else df.join(hot, key, "left_anti")
    medians = unskewed.groupBy(key).agg(
        percentile(value_col, 0.5, col("count")).alias(output_col)
    )
    if hot is None:
        return medians

    skewed = df.join(hot, key, "left_semi")
    # asinh is monotonically increasing and stays below 711 for every double, which bounds the number of blocks.
    block = rint(asinh(value_col) * _BLOCKS_PER_UNIT)
    cumulative = OrderedGroups([key], [value_col], block, hot).running_sum(
        skewed, "through", col("count")
    )
    midpoints = skewed.groupBy(key).agg((F.sum("count") / 2).alias("half"))
    median_rows = cumulative.join(midpoints, key).filter(
        col("half").between(col("through") - col("count"), col("through"))
    )
    return medians.unionByName(
        median_rows.groupBy(key).agg(avg(value_col).alias(output_col))
    )
