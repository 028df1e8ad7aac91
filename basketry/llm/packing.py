"""Pack document pieces into as few training sequences as possible across the whole corpus.

Pieces of equal length are interchangeable, so `packing_plan` needs only a length histogram. Spark ranks the pieces
within each length, and the rank maps each piece to a placement in the plan. Pieces are numbered within their existing
partitions, so a skewed length (say, a third of all pieces) is never shuffled to a single task.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from basketry.llm.packing_plan import (
    NUM_LENGTH_GROUPS,
    SMALL_PIECE_RATIO,
    Placement,
    plan_packing,
)
from basketry.llm.tokens import MAX_SEQUENCE_LENGTH
from basketry.operators.joins import join_lookup
from basketry.operators.partitioning import broadcast_if_small, coalesce_by_row_count
from basketry.storage.scratch import materialize


def _materialize_with_serial_numbers(pieces: DataFrame) -> DataFrame:
    """Materialize the pieces with serial numbers that are consecutive within each (`length`, `shard`) group.

    Each task commits its serial numbers together with its rows, so they stay consistent across task retries.
    """
    sorted_pieces = pieces.select(
        "length", struct("*").alias("piece")
    ).sortWithinPartitions("length")
    id_columns = {
        "shard": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    return materialize(sorted_pieces.withColumns(id_columns), "pieces")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    groups: int = NUM_LENGTH_GROUPS,
    small_share: float = SMALL_PIECE_RATIO,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length`. Each sequence's pieces are contiguous from offset 0.

    Every row, including duplicates, is placed exactly once, and rows of equal length are assigned in read order.
    Existing `sequence_id` and `offset` columns are overwritten; other columns are preserved, including nulls. Empty
    input returns an empty DataFrame. Raises ValueError if a length is null or outside [1, `capacity`].
    """
    numbered_pieces = _materialize_with_serial_numbers(
        pieces.drop("sequence_id", "offset")
    )
    shard_stats = numbered_pieces.groupBy("length", "shard").agg(
        count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("size")
    shard_stats = shard_stats.withColumn(
        "rank_shift", preceding_count - col("first_serial")
    )
    shard_stats = materialize(
        coalesce_by_row_count(shard_stats, numbered_pieces.count()), "stacks"
    )

    plan = plan_packing(
        dict(shard_stats.groupBy("length").sum("size").collect()),
        capacity,
        groups,
        small_share,
    )
    placement_schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    placements = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(
            [placement._asdict() for placement in plan], placement_schema
        )
    )

    placement_rank = col("serial") + col("rank_shift") - col("first_rank")
    return (
        join_lookup(numbered_pieces, shard_stats, ["length", "shard"])
        .join(broadcast_if_small(placements, len(plan)), "length")
        .withColumn("nth", placement_rank)
        .filter(
            (col("nth") >= 0) & (col("nth") < col("sequences") * col("per_sequence"))
        )
        .select(
            "piece.*",
            expr("first_sequence + nth div per_sequence").alias("sequence_id"),
            expr("first_offset + nth % per_sequence * length").alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids`, plus its pieces' `doc_ids` and `offsets` for attention masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids",
                lit(b""),
                lambda acc, token_ids: concat(acc, token_ids),
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
