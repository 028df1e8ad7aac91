"""Near-duplicate detection with SimHash (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).

Texts are read once, and only fingerprints are shuffled. Fingerprints are deduplicated before the similarity search,
so its cost does not depend on the number of exact duplicates.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, xxhash64
from xxhash import xxh64_intdigest

from basketry.llm.batches import Columns, map_text_column, to_string_array
from basketry.llm.corpus import (
    document_key,
    select_keyed_texts,
    rows_with,
    rows_without,
)
from basketry.llm.covering import MAX_BUCKET_ROWS, near_links
from basketry.operators.graphs import connected_components
from basketry.operators.joins import join_lookup
from basketry.operators.partitioning import coalesce_by_row_count
from basketry.storage.scratch import materialize

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 3
_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_SIZE) -> int:
    """Compute the signed SimHash of UTF-8 text. A bit is set if it is set in over half of the XXH64 shingle hashes.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Every occurrence of a shingle counts. Text with fewer
    than `shingle_words` words forms a single shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> Columns:
        return [
            [
                fingerprint(text, shingle_words)
                for text in to_string_array(texts.cast(pa.large_binary()))
            ]
        ]

    return materialize(
        map_text_column(
            select_keyed_texts(docs), fingerprint_batch, "fingerprint bigint"
        ),
        "fingerprints",
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Group materialized (`doc_id`, `fingerprint`) rows into connected components.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Adds `root` (the component's smallest
    fingerprint), `component_id` (its smallest id) and `component_size`.
    """
    row_count = fingerprints.count()
    vertices = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    vertices = materialize(
        coalesce_by_row_count(vertices, row_count), "fingerprint-classes"
    )
    edges = near_links(vertices.select("fingerprint"), max_distance, bucket_rows)
    edges = materialize(coalesce_by_row_count(edges, row_count), "near-links")
    roots = connected_components(edges, "one", "other").toDF("fingerprint", "root")

    def with_root(df: DataFrame) -> DataFrame:
        return join_lookup(df, roots, ["fingerprint"], "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )

    groups = with_root(vertices).groupBy("root")
    components = groups.agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    duplicate_groups = materialize(
        coalesce_by_row_count(components.filter(col("component_size") > 1), row_count),
        "near-groups",
    )
    return join_lookup(
        with_root(fingerprints), duplicate_groups, ["root"], "left"
    ).withColumns(
        {
            "component_id": coalesce("component_id", "doc_id"),
            "component_size": coalesce("component_size", lit(1)),
        }
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, the `fingerprint` of the full `text`, `component_id` and `component_size` for each row.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Duplicate rows are counted and
    returned individually. Rows with a null id are included, and `component_id` is null only if every id in the
    component is null. Empty input produces empty output. Other columns are not read.
    """
    grouped = group_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    return grouped.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per `find_near_duplicates` component, keeping all columns regardless of name.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by the smallest text hash, then by
    the smallest hash of the whole row.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    row_count = fingerprints.count()
    grouped = group_fingerprints(fingerprints, max_distance).filter(
        col("component_size") > 1
    )
    members = grouped.groupBy("root", "doc_id", "row_key").agg(
        count("*").alias("repeats")
    )
    members = materialize(coalesce_by_row_count(members, row_count), "members")
    canonical_key = min_by(
        "row_key", struct(col("doc_id").isNull(), "doc_id", "row_key")
    ).alias("winner")
    canonical_keys = materialize(
        coalesce_by_row_count(members.groupBy("root").agg(canonical_key), row_count),
        "winners",
    )
    candidates = join_lookup(members, canonical_keys, ["root"])
    is_canonical = col("row_key") == col("winner")
    is_repeated = col("repeats") > 1
    unique_docs = rows_without(docs, candidates.filter(~is_canonical | is_repeated))
    if (tied_keys := candidates.filter(is_canonical & is_repeated)).isEmpty():
        return unique_docs
    tied_rows = rows_with(docs, tied_keys).select(
        document_key(docs).alias("key"), struct("*").alias("row")
    )
    deduplicated = tied_rows.groupBy("key").agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
