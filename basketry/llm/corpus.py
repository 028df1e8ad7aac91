"""Text dataset loading, and the row keys used to join per-document results back to their source rows.

IDs may be null or duplicated, so a row is identified by a composite key of its ID and text. Rows with the same
key get the same result from every operator.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, pmod, struct, xxhash64

from basketry.llm.bloom import BloomFilter, build_bloom_filter
from basketry.llm.expressions import text_or_empty
from basketry.operators.partitioning import BROADCAST_ROWS
from basketry.sources.datasets import dataset_path
from basketry.storage.scratch import materialize_with_count

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
ROW_KEY_TYPE = "struct<id_hash: bigint, content_hash: bigint>"
# Above this many keys, the largest Bloom filter's false positive rate exceeds 1/3 and a second scan does not pay off.
SIEVED_KEYS = 100_000_000


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the datasets in `SCHEMAS`, including any extra columns in its files."""
    return spark.read.parquet(dataset_path(data_dir, name))


def row_key(row_id: Column, content: Column) -> Column:
    """Build a non-null, 16-byte composite key from the hashes of an ID and its content."""
    return struct(
        xxhash64(row_id).alias("id_hash"), xxhash64(content).alias("content_hash")
    )


def document_key(docs: DataFrame) -> Column:
    """Build the row key from the `doc_id` and `text` columns."""
    return row_key(docs["doc_id"], docs["text"])


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id`, `row_key` and a non-null `text`, avoiding name collisions with result columns."""
    return docs.select(
        "doc_id",
        document_key(docs).alias("row_key"),
        text_or_empty("text").alias("text"),
    )


def about(rows: DataFrame, key: Column, size: int, row_count: int) -> DataFrame:
    """Sample roughly `size` of `row_count` rows by key hash, deterministically regardless of storage layout."""
    return rows.filter(pmod(xxhash64(key), max(row_count, 1)) < size)


def _might_match_keys(
    docs: DataFrame, materialized_keys: DataFrame, key_count: int
) -> Column:
    """Build a Bloom filter predicate matching documents in `materialized_keys`, with some false positives."""
    bloom_filter = build_bloom_filter(
        materialized_keys.select(xxhash64("row_key").alias("hash")), key_count
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(tuple(bloom_filter))

    @arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[
            BloomFilter(*broadcast_filter.value).find(hashes.to_numpy().view(np.uint64))
        ] = True
        return pa.array(mask)

    return might_contain(xxhash64(document_key(docs)))


def _filter_by_keys(
    docs: DataFrame, keys: DataFrame, keep_matches: bool, broadcast_rows: int
) -> DataFrame:
    """Semi-join or anti-join documents on their row key.

    Small key sets are broadcast. Larger ones, up to `SIEVED_KEYS`, use a Bloom filter so that only candidate
    matches are shuffled.
    """
    materialized_keys, key_count = materialize_with_count(
        keys.select("row_key"), "row-keys"
    )
    condition = document_key(docs) == materialized_keys["row_key"]
    how = "left_semi" if keep_matches else "left_anti"
    if key_count <= broadcast_rows:
        return docs.join(broadcast(materialized_keys), condition, how)
    if key_count > SIEVED_KEYS:
        return docs.join(materialized_keys, condition, how)
    is_candidate = _might_match_keys(docs, materialized_keys, key_count)
    joined = docs.filter(is_candidate).join(materialized_keys, condition, how)
    return joined if keep_matches else docs.filter(~is_candidate).union(joined)


def rows_with(
    docs: DataFrame, keys: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Keep documents whose `row_key` is in `keys`, preserving all columns. `broadcast_rows` only affects the plan."""
    return _filter_by_keys(docs, keys, True, broadcast_rows)


def rows_without(
    docs: DataFrame, keys: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Drop documents whose `row_key` is in `keys`, preserving all columns. `broadcast_rows` only affects the plan."""
    return _filter_by_keys(docs, keys, False, broadcast_rows)
