"""Covering locality-sensitive hashing: connects 64-bit fingerprints within a Hamming radius, with no false negatives.

Each bit is assigned a non-zero binary vector of length radius + 1. For every non-zero vector v, one mask selects the
bits whose vector has an odd dot product with v. For any `radius` bits, some v is orthogonal to all their vectors, so
its mask excludes all those bits. Two fingerprints within the radius therefore collide under at least one mask (Pagh,
"Locality-Sensitive Hashing without False Negatives", 2016).

A bucket too large for one task is split recursively on the bits that its mask leaves unset. Each level roughly
halves the number of unset bits n, and a bucket holds at most 2**n distinct fingerprints.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    size,
    sort_array,
)

from basketry.llm.expressions import literal_table
from basketry.operators.skew import hot_keys
from basketry.storage.scratch import materialize

MAX_BUCKET_ROWS = 2_000
_BUCKET_KEY = ["mask", "bucket"]


def _unset_bits(mask: int) -> list[int]:
    return [bit for bit in range(64) if not mask >> bit & 1]


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed masks extending `base_mask`, such that any `radius` of its unset bits stay unset in some mask."""
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    bit_vectors = list(zip(_unset_bits(base_mask), cycle(vectors)))
    return [
        _to_signed_int64(
            base_mask | sum(((u & v).bit_count() & 1) << bit for bit, u in bit_vectors)
        )
        for v in vectors
    ]


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the components of each (`src`, `dst`) edge. `roots` maps each node to its component's lowest index."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _spanning_edges(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root member to its component root, so a bucket has fewer edges than members."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        roots = np.arange(len(members))
        active = np.arange(len(members))
        for offset in range(1, bucket_sizes.max(initial=0)):
            active = active[active + offset < bucket_ends[active]]
            matched = active[
                np.bitwise_count(
                    (members[active] ^ members[active + offset]).view(np.uint64)
                )
                <= radius
            ]
            roots = _union_components(roots, matched, matched + offset)
        is_non_root = roots != np.arange(len(members))
        yield pa.record_batch(
            {"one": members[is_non_root], "other": members[roots[is_non_root]]}
        )


def _assign_buckets(fingerprints: DataFrame) -> DataFrame:
    exploded = fingerprints.select("fingerprint", explode("masks").alias("mask"))
    return exploded.withColumn("bucket", col("fingerprint").bitwiseAND(col("mask")))


def _iter_bounded_buckets(
    fingerprints: DataFrame, radius: int, max_bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield, for each level, the (`mask`, `bucket`, `fingerprint`) rows of buckets that need no further splitting."""
    bucketed = _assign_buckets(
        fingerprints.withColumn(
            "masks", lit(covering_masks(radius)).cast("array<bigint>")
        )
    )
    while (hot_buckets := hot_keys(bucketed, _BUCKET_KEY, max_bucket_rows)) is not None:
        masks = [
            mask
            for (mask,) in hot_buckets.select("mask").distinct().collect()
            if len(_unset_bits(mask)) > radius
        ]
        if not masks:
            break
        hot_buckets = hot_buckets.filter(col("mask").isin(masks))
        yield bucketed.join(hot_buckets, _BUCKET_KEY, "left_anti")
        child_masks = [(mask, covering_masks(radius, mask)) for mask in masks]
        mask_lookup = literal_table(
            bucketed.sparkSession, child_masks, "mask bigint, masks array<bigint>"
        )
        rebucketed = _assign_buckets(
            bucketed.join(hot_buckets, _BUCKET_KEY, "left_semi").join(
                broadcast(mask_lookup), "mask"
            )
        )
        bucketed = materialize(rebucketed.distinct(), "buckets")
    yield bucketed


def near_links(
    fingerprints: DataFrame, radius: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return (`one`, `other`) edges with the same connected components as the graph of all pairs within `radius`.

    The input must be materialized, with distinct `fingerprint` values. `max_bucket_rows` does not affect connectivity.
    """
    levels = [
        bucketed.groupBy(*_BUCKET_KEY).agg(
            sort_array(collect_list("fingerprint")).alias("members")
        )
        for bucketed in _iter_bounded_buckets(fingerprints, radius, max_bucket_rows)
    ]
    candidate_buckets = (
        reduce(DataFrame.union, levels).filter(size("members") > 1).select("members")
    )
    return candidate_buckets.mapInArrow(
        partial(_spanning_edges, radius), "one bigint, other bigint"
    ).distinct()
