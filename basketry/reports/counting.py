"""Grouped count helpers shared by most reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc


def count_by(
    rows: DataFrame,
    keys: Sequence[str | Column],
    count_alias: str,
    **extra_aggs: Column
) -> DataFrame:
    """Return the row count per group, followed by any additional aggregates."""
    return rows.groupBy(*keys).agg(
        count("*").alias(count_alias),
        *(expr.alias(name) for name, expr in extra_aggs.items())
    )


def count_by_descending(
    rows: DataFrame, keys: Sequence[str], count_alias: str, **extra_aggs: Column
) -> DataFrame:
    """Return `count_by` sorted by descending count. The keys break ties, so applying a limit is deterministic."""
    return count_by(rows, keys, count_alias, **extra_aggs).orderBy(
        desc(count_alias), *keys
    )
