"""Joins for skewed data, where a single key may account for a large share of the input or output rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from basketry.operators.partitioning import (
    BROADCAST_ROWS,
    broadcast_if_small,
    estimate_shuffle_partitions,
)
from basketry.operators.skew import HOT_KEY_THRESHOLD, hot_keys
from basketry.storage.scratch import materialize, materialize_with_count

TILE_ROWS = 512
_SAMPLES_PER_TILE = 16
# With fewer tiles, the overhead of tiling outweighs the benefit.
_MIN_TILES = 5


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    broadcast_rows: int = BROADCAST_ROWS,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Inner- or left-join to a materialized lookup table with fixed-width rows and unique join keys.

    The lookup is counted and broadcast if it is small. Otherwise the join salts the hot keys.
    """
    if lookup.count() <= broadcast_rows:
        return rows.join(broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, how, hot_rows)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Inner- or left-join to a lookup table with few rows per key. The lookup rows may be of any width.

    The rows of each hot key are salted with their input partition id, and that key's lookup rows are
    replicated for every salt value.
    """
    keys = list(keys)
    hot = hot_keys(rows, keys, hot_rows)
    if hot is None:
        return rows.join(lookup, keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            hot.withColumn("_salts", lit(estimate_shuffle_partitions(rows))),
            keys,
            "left",
        ).fillna(1, ["_salts"])
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    partition_salt = spark_partition_id() % col("_salts")
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    return (
        add_salt(rows, partition_salt)
        .join(add_salt(lookup, all_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    output_col: str,
    aggregate: Column,
    hot: DataFrame | None,
) -> DataFrame:
    """Add a numeric per-group aggregate to each row, using a lookup join for `hot` keys and a window for the rest."""
    keys = list(keys)
    unskewed = rows if hot is None else rows.join(hot, keys, "left_anti")
    windowed = unskewed.withColumn(
        output_col, aggregate.over(Window.partitionBy(*keys))
    )
    if hot is None:
        return windowed
    skewed = rows.join(hot, keys, "left_semi")
    hot_aggregates = materialize(
        skewed.groupBy(*keys).agg(aggregate.alias(output_col)), "hot-groups"
    )
    return windowed.unionByName(join_lookup(skewed, hot_aggregates, keys))


def join_in_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join of two materialized, deduplicated DataFrames.

    Adaptive query execution detects skew from a join's input size, so it misses a key with a few thousand
    rows on each side and millions of matches. Each such key is split into a grid: left rows are hashed to
    grid rows, right rows to grid columns, and each tile of about `tile_rows` squared matches gets its own
    join key. Grid sizes are estimated from a sample, which does not affect the result.
    """
    samples_per_tile = min(tile_rows, _SAMPLES_PER_TILE)

    def sample_keys(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(*keys, lit(side).alias("_side")).sample(
            fraction=samples_per_tile / tile_rows, seed=0
        )

    def estimate_grid_dimension(side: str) -> Column:
        return greatest(
            ceil(count_if(col("_side") == side) / samples_per_tile), lit(1)
        ).alias(side)

    samples = sample_keys(left, "_rows").union(sample_keys(right, "_columns"))
    grid_sizes = samples.groupBy(*keys).agg(
        estimate_grid_dimension("_rows"), estimate_grid_dimension("_columns")
    )
    grids, grid_count = materialize_with_count(
        grid_sizes.filter(col("_rows") * col("_columns") >= _MIN_TILES), "grids"
    )
    if not grid_count:
        return left.join(right, list(keys))

    tile_keys = [*keys, "_row", "_column"]

    def assign_tiles(
        rows: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        with_grid_sizes = rows.join(
            broadcast_if_small(grids, grid_count), list(keys), "left"
        ).fillna(1, ["_rows", "_columns"])
        return with_grid_sizes.select(
            *rows.columns,
            pmod(xxhash64(*rows.columns), col(f"{hashed_axis}s")).alias(hashed_axis),
            explode(sequence(lit(0), col(f"{replicated_axis}s") - 1)).alias(
                replicated_axis
            ),
        ).repartition(estimate_shuffle_partitions(rows), *tile_keys)

    return (
        assign_tiles(left, "_row", "_column")
        .join(assign_tiles(right, "_column", "_row"), tile_keys)
        .drop("_row", "_column")
    )
