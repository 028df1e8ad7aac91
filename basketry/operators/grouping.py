"""Co-locate rows by key and separate the groups that are too large to collect into an array."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from basketry.operators.joins import join_lookup
from basketry.operators.partitioning import estimate_in_memory_partitions
from basketry.operators.skew import HOT_KEY_THRESHOLD, hot_keys
from basketry.storage.scratch import materialize, materialize_with_count


class GroupsBySize(NamedTuple):
    """Rows split by group size."""

    # Rows of the groups within the size limit. Each group can safely be collected into an array.
    small: DataFrame
    # Deduplicated, materialized rows of all other groups, with their `group_rows`; None if there are none.
    oversized: DataFrame | None


def split_by_size(df: DataFrame, key: str, max_rows: int) -> GroupsBySize:
    """Separate the groups with more than `max_rows` rows from a materialized DataFrame, using exact counts."""
    group_sizes = df.groupBy(key).agg(count("*").alias("group_rows"))
    large_groups, large_group_count = materialize_with_count(
        group_sizes.filter(col("group_rows") > max_rows), "large-groups"
    )
    if not large_group_count:
        return GroupsBySize(df, None)
    oversized = materialize(
        join_lookup(df, large_groups, [key]).distinct(), "oversized-groups"
    )
    return GroupsBySize(join_lookup(df, large_groups, [key], "left_anti"), oversized)


def distinct_by_key(
    df: DataFrame, key: str, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Deduplicate a materialized DataFrame and partition it by `key`, so windows over that key need no shuffle.

    Partitions are sized to fit in memory. Only the rows of hot keys are deduplicated before the shuffle, because
    doing so for all keys would hold an entire input split in memory.
    """
    num_partitions = estimate_in_memory_partitions(df)
    hot = hot_keys(df, [key], hot_rows)
    if hot is not None:
        df = df.join(hot, key, "left_anti").union(
            df.join(hot, key, "left_semi").distinct()
        )
    return df.repartition(num_partitions, key).distinct()
