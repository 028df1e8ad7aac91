"""Find customers who buy largely the same products, such as two accounts of one household.

An all-pairs comparison is too expensive, so MinHash LSH with banding (Broder, 1997) generates candidate pairs, which
are verified by exact Jaccard similarity. There are no false positives, and the false negative rate is configurable.

Best sellers cause bucket collisions between dissimilar customers, and these grow quadratically with the customer
count. A bitmap of each product set gives an upper bound on the overlap (Sandes, Teodoro and Melo, "Bitmap Filter",
2017), so most dissimilar pairs are pruned in the bucket join and never shuffled. This filter adds no false negatives.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from basketry.operators.joins import join_in_tiles, join_lookup
from basketry.operators.partitioning import estimate_in_memory_partitions
from basketry.storage.scratch import materialize

MAX_PRODUCTS_PER_CHUNK = 4096
_BANDS_PER_ROW = 10
_BITMAP_COLUMNS = [f"bitmap_{word}" for word in range(4)]


def compute_num_bands(
    hashes_per_band: int, min_similarity: float, miss_rate: float
) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most `miss_rate` at the threshold."""
    band_match_prob = min_similarity**hashes_per_band
    return (
        1
        if band_match_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-band_match_prob))
    )


def _chunk_product_sets(lines: DataFrame, piece_products: int) -> DataFrame:
    """Collect each customer's distinct `products`, splitting very large sets into disjoint chunks, one per row."""
    purchases = lines.filter((col("user_id") != 0) & (col("product_id") != 0)).select(
        "user_id", "product_id"
    )
    num_chunks = ceil(approx_count_distinct("product_id", 0.25) / piece_products).alias(
        "pieces"
    )
    large_sets = materialize(
        purchases.groupBy("user_id").agg(num_chunks).filter(col("pieces") > 1),
        "wide-ranges",
    )
    return (
        join_lookup(purchases, large_sets, ["user_id"], "left")
        .groupBy("user_id", pmod(xxhash64("product_id"), "pieces"))
        .agg(collect_set("product_id").alias("products"))
        .select("user_id", "products")
    )


def _bitmap_aggregates() -> list[Column]:
    """Return aggregates that build a bitmap of 64-bit words, in which each distinct `product_id` flips one bit."""
    word_index = pmod(shiftright(xxhash64("product_id"), 6), len(_BITMAP_COLUMNS))
    bit_index = "int(xxhash64(product_id) & 63)"
    masks = (
        when(word_index == i, expr(f"shiftleft(1L, {bit_index})")).otherwise(0)
        for i in range(len(_BITMAP_COLUMNS))
    )
    return [
        bit_xor(mask).alias(name)
        for name, mask in zip(_BITMAP_COLUMNS, masks, strict=True)
    ]


def _jaccard_upper_bound() -> Column:
    """Bound Jaccard similarity: the symmetric difference is at least the Hamming distance and the size difference."""
    hamming_distance = sum(
        bit_count(col(f"{name}_a").bitwiseXOR(col(f"{name}_b")))
        for name in _BITMAP_COLUMNS
    )
    min_symmetric_diff = greatest(
        hamming_distance, F.abs(col("size_a") - col("size_b"))
    )
    total_size = col("size_a") + col("size_b")
    return (total_size - min_symmetric_diff) / (total_size + min_symmetric_diff)


def _fingerprint_product_sets(chunks: DataFrame, min_products: int) -> DataFrame:
    """Return (`user_id`, `size`, `range_id`) and the bitmap. `range_id` is a 128-bit fingerprint of the product set."""
    fingerprint_halves = [
        bit_xor(xxhash64(lit(half), "product_id")).alias(half)
        for half in ("high", "low")
    ]
    return (
        chunks.select("user_id", explode("products").alias("product_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("size"),
            struct(*fingerprint_halves).alias("range_id"),
            *_bitmap_aggregates(),
        )
        .filter(col("size") >= min_products)
    )


def _side(rows: DataFrame, side: str, *join_keys: str) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"{name}_{side}" for name in rows.columns if name not in join_keys}
    )


def _find_shared_buckets(
    product_sets: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Return each customer's shared LSH `buckets`. Most buckets are singletons and cost only a shuffle of two ids."""
    num_band_rows = math.ceil(num_bands / _BANDS_PER_ROW)
    num_partitions = estimate_in_memory_partitions(
        product_sets, product_sets.count() * num_band_rows * _BANDS_PER_ROW
    )
    # Several bands share one aggregation row, because looking up that row costs more than computing a hash.
    seeded_hash = xxhash64("product_id", "band_row")
    signatures = [
        xxhash64(
            *(
                F.min(xxhash64(col("seeded").bitwiseXOR(band * hashes_per_band + i)))
                for i in range(hashes_per_band)
            )
        )
        for band in range(_BANDS_PER_ROW)
    ]
    bucket_entries = (
        product_sets.repartition(num_partitions, "user_id")
        .withColumn("band_row", explode(sequence(lit(1), lit(num_band_rows))))
        .select("user_id", "band_row", explode("products").alias("product_id"))
        .withColumn("seeded", seeded_hash)
        .groupBy("user_id", "band_row")
        .agg(array(*signatures).alias("buckets"))
        .select("user_id", explode("buckets").alias("bucket"))
    )
    return (
        bucket_entries.repartition(num_partitions, "bucket")
        .withColumn("entries", count("*").over(Window.partitionBy("bucket")))
        .filter(col("entries") > 1)
        .groupBy("user_id")
        .agg(collect_list("bucket").alias("buckets"))
    )


def _candidates(
    product_sets: DataFrame, num_bands: int, hashes_per_band: int, min_similarity: float
) -> DataFrame:
    """Return customer pairs that match on all hashes of at least one band and pass the size and bitmap filters."""
    bitmaps = product_sets.select("user_id", "size", *_BITMAP_COLUMNS).distinct()
    shared_buckets = materialize(
        _find_shared_buckets(product_sets, num_bands, hashes_per_band).join(
            bitmaps, "user_id"
        ),
        "buckets",
    )
    buckets = shared_buckets.select(
        *bitmaps.columns, explode("buckets").alias("bucket")
    )
    return (
        join_in_tiles(
            _side(buckets, "a", "bucket"), _side(buckets, "b", "bucket"), ["bucket"]
        )
        .filter(
            (col("user_id_a") < col("user_id_b"))
            & (_jaccard_upper_bound() >= min_similarity)
        )
        .select("user_id_a", "user_id_b")
        .distinct()
    )


def similar_customers(
    lines: DataFrame,
    min_similarity: float = 0.4,
    min_products: int = 5,
    miss_rate: float = 0.03,
    hashes_per_band: int = 4,
    piece_products: int = MAX_PRODUCTS_PER_CHUNK,
) -> DataFrame:
    """Return pairs of customers whose product sets have a Jaccard similarity of at least `min_similarity`.

    A pair right at the threshold is missed with probability `miss_rate`, a more similar one far less often.
    Identical product sets are deduplicated before the search, keeping the smallest user id. The hashing cost per
    customer is independent of the customer count; more `hashes_per_band` raise it but yield fewer false candidates.
    """
    chunks = materialize(_chunk_product_sets(lines, piece_products), "range-pieces")
    fingerprints = materialize(
        _fingerprint_product_sets(chunks, min_products), "customer-ranges"
    )
    distinct_sets = fingerprints.groupBy("range_id", "size", *_BITMAP_COLUMNS).agg(
        F.min("user_id").alias("user_id")
    )
    product_sets = materialize(chunks.join(distinct_sets, "user_id"), "distinct-ranges")

    candidates = _candidates(
        product_sets,
        compute_num_bands(hashes_per_band, min_similarity, miss_rate),
        hashes_per_band,
        min_similarity,
    )
    for side in "ab":
        candidates = candidates.join(_side(product_sets, side), f"user_id_{side}")
    intersection_size = F.sum(size(array_intersect("products_a", "products_b")))
    union_size = col("size_a") + col("size_b") - intersection_size
    similar_sets = (
        candidates.groupBy("range_id_a", "range_id_b", "size_a", "size_b")
        .agg(
            intersection_size.alias("shared_products"),
            (intersection_size / union_size).alias("similarity"),
        )
        .filter(col("similarity") >= min_similarity)
        .drop("size_a", "size_b")
    )
    duplicate_sets = (
        fingerprints.groupBy("range_id", "size").count().filter(col("count") > 1)
    )
    pairs = similar_sets.union(
        duplicate_sets.select("range_id", "range_id", "size", lit(1.0))
    )

    customer_set_ids = fingerprints.select("user_id", "range_id")
    for side in "ab":
        pairs = join_in_tiles(
            materialize(pairs, "similar"),
            _side(customer_set_ids, side),
            [f"range_id_{side}"],
        )
    is_canonical_pair = (col("range_id_a") != col("range_id_b")) | (
        col("user_id_a") < col("user_id_b")
    )
    return pairs.filter(is_canonical_pair).select(
        least("user_id_a", "user_id_b").alias("user_a"),
        greatest("user_id_a", "user_id_b").alias("user_b"),
        "shared_products",
        "similarity",
    )
