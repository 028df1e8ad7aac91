"""Dense subgraphs stored as bit-packed adjacency matrices instead of edge rows.

A complete graph of 30,000 nodes takes 900 million edge rows, but only 110 MB as a bit matrix. The matrix
is split into tiles, which Spark distributes across the executors and NumPy multiplies locally.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count_distinct,
    explode,
    pmod,
    struct,
    xxhash64,
)

from basketry.operators.joins import join_lookup
from basketry.operators.partitioning import (
    broadcast_if_small,
    estimate_shuffle_partitions,
)
from basketry.session import register_module_by_value
from basketry.storage.scratch import materialize

register_module_by_value(__name__)

TILE_NODES = 2048
MAX_STEPS = 4096
_TILE_KEYS = ["group", "source_piece", "target_piece"]
_TILE_SCHEMA = "group bigint, source_piece bigint, target_piece bigint, sources array<bigint>, targets array<bigint>, bits binary"


def _build_incidence_matrix(
    nodes: np.ndarray, steps: np.ndarray, shared_steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes and a binary matrix marking the shared steps at which each occurs."""
    unique_nodes, row_indices = np.unique(nodes, return_inverse=True)
    is_shared = np.isin(steps, shared_steps)
    matrix = np.zeros((len(unique_nodes), len(shared_steps)), np.float32)
    matrix[row_indices[is_shared], np.searchsorted(shared_steps, steps[is_shared])] = 1
    return unique_nodes, matrix


def _build_adjacency_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for tile in batch.itertuples():
            shared_steps = np.intersect1d(tile.source_steps + 1, tile.target_steps)
            sources, source_incidence = _build_incidence_matrix(
                tile.source_nodes, tile.source_steps + 1, shared_steps
            )
            targets, target_incidence = _build_incidence_matrix(
                tile.target_nodes, tile.target_steps, shared_steps
            )
            adjacency = (source_incidence @ target_incidence.T > 0) & (
                sources[:, None] != targets
            )
            key = (tile.group, tile.source_piece, tile.target_piece)
            yield pd.DataFrame(
                [(*key, sources, targets, np.packbits(adjacency).tobytes())]
            )


def _multiply_tiles(
    backward: bool, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for tile in batch.itertuples():
            shape = len(tile.sources), len(tile.targets)
            adjacency = np.unpackbits(
                np.frombuffer(tile.bits, np.uint8), count=shape[0] * shape[1]
            ).reshape(shape)
            senders, receivers = (
                (tile.targets, tile.sources)
                if backward
                else (tile.sources, tile.targets)
            )
            vector = np.zeros(len(senders))
            vector[np.searchsorted(senders, tile.nodes)] = tile.amounts
            yield pd.DataFrame(
                {
                    "node": receivers,
                    "amount": np.einsum(
                        "st,t" if backward else "st,s", adjacency, vector
                    ),
                }
            )


class DenseEdges(NamedTuple):
    """Unit-weight edges in materialized adjacency tiles. An edge in several groups counts once per group."""

    tiles: DataFrame
    # (`group`, `piece`, `node`): maps each node to its row and column in the group's tile grid.
    members: DataFrame
    member_count: int

    def carry(self, amounts: DataFrame, backward: bool = False) -> DataFrame:
        """Propagate each `node`'s `amount` along its edges, or in reverse if `backward` is true.

        Returns partial sums per tile, which the caller must aggregate.
        """
        piece_col = "target_piece" if backward else "source_piece"
        vectors = (
            self.members.join(amounts, "node")
            .groupBy("group", col("piece").alias(piece_col))
            .agg(collect_list(struct("node", "amount")).alias("sent"))
            .select(
                "group",
                piece_col,
                col("sent.node").alias("nodes"),
                col("sent.amount").alias("amounts"),
            )
        )
        tiles_with_vectors = self.tiles.join(
            broadcast_if_small(vectors, self.member_count), ["group", piece_col]
        )
        return tiles_with_vectors.mapInPandas(
            partial(_multiply_tiles, backward), "node bigint, amount double"
        )


def link_consecutive_steps(
    node_steps: DataFrame, tile_nodes: int = TILE_NODES
) -> DenseEdges:
    """Build edges from each node to every other node that occurs one step after it in the same group.

    `node_steps` must be materialized, with distinct (`group`, `step`, `node`) rows and at most `MAX_STEPS` steps
    per group.
    """
    piece_counts = node_steps.groupBy("group").agg(
        ceil(count_distinct("node") / tile_nodes).alias("pieces")
    )
    piece_id = pmod(xxhash64("node"), "pieces").alias("piece")
    pieces = materialize(
        join_lookup(node_steps, materialize(piece_counts, "piece-counts"), ["group"])
        .groupBy("group", piece_id)
        .agg(collect_list(struct("node", "step")).alias("placed"))
        .select("group", "piece", "placed.node", "placed.step"),
        "pieces",
    )
    sources, targets = (
        pieces.toDF("group", f"{side}_piece", f"{side}_nodes", f"{side}_steps")
        for side in ("source", "target")
    )
    tiles = sources.join(targets, "group").repartition(
        estimate_shuffle_partitions(node_steps), *_TILE_KEYS
    )
    members = pieces.select(
        "group", "piece", explode(array_distinct("node")).alias("node")
    )
    return DenseEdges(
        materialize(tiles.mapInPandas(_build_adjacency_tiles, _TILE_SCHEMA), "tiles"),
        members,
        members.count(),
    )
