"""Detect hot keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basketry.operators.partitioning import broadcast_if_small
from basketry.storage.scratch import materialize_with_count

HOT_KEY_THRESHOLD = 50_000
_SAMPLES_PER_HOT_KEY = 100


def hot_keys(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame | None:
    """Return the keys with roughly `hot_rows` or more rows in a materialized DataFrame, or None if there are none.

    Detection is based on a sample. This only affects how a key is processed, never its result.
    """
    min_samples = min(hot_rows, _SAMPLES_PER_HOT_KEY)
    sampled = df.select(*keys).sample(fraction=min_samples / hot_rows, seed=0)
    frequent_keys = sampled.groupBy(*keys).count().filter(col("count") >= min_samples)
    hot, hot_key_count = materialize_with_count(frequent_keys.drop("count"), "hot-keys")
    return broadcast_if_small(hot, hot_key_count) if hot_key_count else None
