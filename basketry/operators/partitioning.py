"""Helpers for partitioning, broadcasting and avoiding recomputation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, inline, spark_partition_id, struct

# A broadcast table with this many rows and a few numeric columns takes tens of megabytes.
BROADCAST_ROWS = 500_000
_ROWS_PER_TASK = 1_000_000
# A task can sort or group this many basket lines in a few hundred megabytes.
HELD_ROWS = 500_000


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small materialized DataFrame across all cores before expensive per-row work.

    Spark creates input splits by byte size, so a small table's few row groups may all fall into one or two splits.
    A table with more partitions than cores, such as any large one, is returned unchanged, without a shuffle. If
    `keys` are given, the rows are range-partitioned by them.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > num_cores:
        return df
    return (
        df.repartitionByRange(num_cores, *keys) if keys else df.repartition(num_cores)
    )


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and block predicate pushdown, so downstream filters cannot re-evaluate them.

    Spark pushes a filter below a projection by inlining the projection's expressions. It cannot do so with
    the output of a generator, and this one yields exactly one row per input row.
    """
    fields = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(fields)))


def sort_for_write(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort rows so that `keys` ascend both within and across output files.

    The input partition id breaks ties, so a hot key is split across several adjacent files. A retried task
    assigns the same ids.
    """
    partitioned = rows.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *keys, "_origin"
    )
    return partitioned.drop("_origin").sortWithinPartitions(*keys)


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of fixed-width rows if it has at most `BROADCAST_ROWS` rows.

    A larger one falls back to a shuffle join, where adaptive query execution splits the other side's hot keys.
    """
    row_count = df.count() if row_count is None else row_count
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def estimate_shuffle_partitions(rows: DataFrame, row_count: int | None = None) -> int:
    """Return a fixed partition count for a stage whose cost adaptive query execution cannot infer from its input.

    Uses `spark.sql.shuffle.partitions`, capped at the number needed for `row_count` rows if given, with a minimum
    of one partition per core.
    """
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if row_count is not None:
        num_partitions = min(num_partitions, row_count // _ROWS_PER_TASK)
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def estimate_in_memory_partitions(rows: DataFrame, row_count: int | None = None) -> int:
    """Return the partition count needed for each task's rows to fit in memory, with a minimum of one per core.

    Spark sizes tasks by compressed bytes, which may represent many millions of rows. An aggregation that barely
    reduces its input then fills the task's memory and spills, unless the rows are first repartitioned to this count.
    """
    row_count = rows.count() if row_count is None else row_count
    return max(
        math.ceil(row_count / HELD_ROWS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def coalesce_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce shuffle output based on its approximate `row_count` to avoid writing many small files."""
    return df.coalesce(
        max(
            row_count // _ROWS_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
        )
    )
