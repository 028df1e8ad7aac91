"""Segment customers by their share of purchases per department."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
)

from basketry.functions.vectors import sparse_vector
from basketry.session import run_concurrently
from basketry.storage.scratch import cached, materialize, materialize_with_count


def _compute_department_shares(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return each customer's `mix`, a sparse array of department index (`axis`) and `share`, and the feature count."""
    department_counts = materialize(
        lines.filter(col("user_id") != 0).groupBy("user_id", "department").count(),
        "tastes",
    )
    feature_index = row_number().over(Window.orderBy("department")) - 1
    department_indices, num_features = materialize_with_count(
        department_counts.select("department")
        .distinct()
        .withColumn("axis", feature_index),
        "axes",
    )
    counts = sort_array(collect_list(struct("axis", "count"))).alias("counts")
    customers = (
        department_counts.join(department_indices, "department")
        .groupBy("user_id")
        .agg(F.sum("count").alias("total_items"), counts)
    )
    shares = transform(
        "counts",
        lambda entry: struct(
            entry["axis"].alias("axis"),
            (entry["count"] / col("total_items")).alias("share"),
        ),
    )
    return (
        materialize(
            customers.select("user_id", "total_items", shares.alias("mix")), "mixes"
        ),
        num_features,
    )


def customer_segments(
    lines: DataFrame, num_segments: int = 6, num_runs: int = 3
) -> DataFrame:
    """Assign each known customer a zero-based `segment` using k-means, weighting all customers equally.

    K-means finds a local optimum, so it runs concurrently with several seeds and the lowest-cost model is kept.
    """
    shares, num_features = _compute_department_shares(lines)
    shares = shares.withColumn(
        "features", sparse_vector(num_features, col("mix.axis"), col("mix.share"))
    )
    (has_distinct_points,) = shares.agg(F.min("mix") != F.max("mix")).first()
    if not has_distinct_points:
        # Spark's k-means fails on fewer than two distinct points.
        return shares.select("user_id", "total_items", lit(0).alias("segment"))
    with cached(shares.select("features")) as points:
        k_means = partial(
            KMeans, k=num_segments, tol=1e-3, maxIter=30, predictionCol="segment"
        )
        models = run_concurrently(
            lines.sparkSession,
            *(partial(k_means(seed=seed).fit, points) for seed in range(num_runs))
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(shares).select("user_id", "total_items", "segment")
