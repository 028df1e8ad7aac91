"""Product substitute detection.

Substitutes appear in similar baskets but rarely co-occur: two brands of pasta are both bought with tomato sauce, and
rarely with each other. Each product is therefore represented by a vector of frequently co-purchased products,
weighted by pointwise mutual information as in word-context matrices (Levy and Goldberg, 2014), and compared by cosine
similarity. Most products are too rare to have frequent co-purchases, so each also has a vector of co-purchased aisles.

Every product is compared with all others in its aisle. The pairs are split into tiles, each scored by matrix
multiplication, and a tile emits only the top candidates per product. This avoids generating a row per pair and
distributes a large aisle across many tasks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log,
    map_entries,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    transform_values,
    xxhash64,
)

from basketry.insights.assortment import product_catalog
from basketry.mining.baskets import Baskets, gather_baskets, drop_null_ids
from basketry.mining.pairs import to_directed_pairs, pair_affinity, find_frequent_pairs
from basketry.operators.grouping import distinct_by_key
from basketry.operators.joins import TILE_ROWS, join_lookup
from basketry.operators.partitioning import estimate_shuffle_partitions
from basketry.operators.ranking import top_per_group
from basketry.schemas import UNKNOWN
from basketry.session import run_concurrently, register_module_by_value
from basketry.storage.scratch import materialize

register_module_by_value(__name__)

_PAIR_KEYS = ["product_id", "substitute_id"]
_TILE_KEYS = ["shelf", "block", "rival_block"]
_SCORED_PAIR_SCHEMA = "product_id bigint, substitute_id bigint, shared_companions bigint, context_similarity double, score double"
_AXES_AT_ONCE = 2048
_BLOCK_COMPANIONS = 1_000_000


def _build_copurchase_vectors(
    baskets: Baskets, min_baskets: int, min_lift: float
) -> DataFrame:
    """Build an L2-normalized log-lift vector (`companions`) for each product with frequent co-purchases."""
    pairs = to_directed_pairs(pair_affinity(baskets, min_baskets)).filter(
        col("lift") >= min_lift
    )
    weights = pairs.select(
        "product_id", col("companion_id").alias("key"), log("lift").alias("value")
    )
    norm = sqrt(F.sum(col("value") ** 2)).alias("length")
    vectors = weights.groupBy("product_id").agg(
        collect_list(struct("key", "value")).alias("entries"), norm
    )
    normalized = transform(
        "entries",
        lambda entry: entry.withField("value", entry["value"] / col("length")),
    )
    return vectors.filter(col("length") > 0).select(
        "product_id", normalized.alias("companions")
    )


def _get_basket_products(lines: DataFrame, shelves: DataFrame) -> DataFrame:
    """Return the distinct products of each order.

    `visited` lists the order's shelves. `meets_rival` is true if the order has another product from the same shelf.
    """
    purchases = drop_null_ids(lines).select(
        "order_id", col("product_id").cast("bigint")
    )
    basket_products = distinct_by_key(
        join_lookup(purchases, shelves.drop("known"), ["product_id"]), "order_id"
    )
    window = Window.partitionBy("order_id").orderBy("shelf")
    order_shelves = collect_set("shelf").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    same_shelf_count = F.count("*").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return basket_products.withColumns(
        {"visited": order_shelves, "meets_rival": same_shelf_count > 1}
    )


def _build_aisle_vectors(basket_products: DataFrame) -> DataFrame:
    """Build a unit vector over co-purchased shelves for each product that appears in a multi-product basket."""
    cooccurrences = (
        basket_products.withColumn("visited", explode("visited"))
        .filter((col("visited") != col("shelf")) | col("meets_rival"))
        .groupBy("product_id", "visited")
        .count()
    )
    counts = map_from_entries(
        sort_array(collect_list(struct("visited", "count")))
    ).alias("counts")
    vectors = cooccurrences.groupBy("product_id").agg(
        counts, F.sum("count").alias("evidence")
    )
    normalized = transform_values(
        "counts", lambda _, count: sqrt(count / col("evidence"))
    )
    return vectors.select("product_id", "evidence", normalized.alias("aisles"))


def _in_blocks(products: DataFrame, baskets: Baskets, tile_rows: int) -> DataFrame:
    """Hash each product to a `block` among its shelf's `blocks`, and attach any `oversized` baskets containing it."""
    required_blocks = greatest(
        F.count("*") / tile_rows, F.sum(array_size("companions")) / _BLOCK_COMPANIONS
    )
    block_counts = materialize(
        products.groupBy("shelf").agg(ceil(required_blocks).alias("blocks")),
        "shelf-sizes",
    )
    enriched = join_lookup(products, block_counts, ["shelf"])
    if baskets.oversized is not None:
        basket_vector = collect_list(
            struct(col("order_id").alias("key"), lit(1.0).alias("value"))
        ).alias("oversized")
        enriched = enriched.join(
            baskets.oversized.groupBy("product_id").agg(basket_vector),
            "product_id",
            "left",
        )
    columns = {
        "block": pmod(xxhash64("product_id"), col("blocks")),
        "aisles": map_entries("aisles"),
    }
    return materialize(
        enriched.drop("evidence", "known").withColumns(columns), "blocks"
    )


def _assign_products_to_tiles(product_blocks: DataFrame) -> DataFrame:
    """Replicate each product to every tile in its block's row and, with `is_rival` set, in its block's column."""
    sides = (
        struct(
            col(row).alias("block"),
            col(column).alias("rival_block"),
            lit(is_candidate).alias("is_rival"),
        )
        for row, column, is_candidate in (
            ("own", "other", False),
            ("other", "own", True),
        )
    )
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    replicated = product_blocks.withColumnRenamed("block", "own").withColumn(
        "other", all_blocks
    )
    return replicated.select("*", inline(array(*sides))).drop("own", "other", "blocks")


def _assign_pairs_to_tiles(baskets: Baskets, product_blocks: DataFrame) -> DataFrame:
    """Assign each directed pair from the packed baskets to its tile, with its co-occurrence count (`meetings`)."""
    pair_counts = find_frequent_pairs(baskets._replace(oversized=None), 1)
    directions = (
        struct(
            col(f"product_{source}").alias("product_id"),
            col(f"product_{target}").alias("substitute_id"),
        )
        for source, target in ("ab", "ba")
    )
    pairs = pair_counts.select(
        inline(array(*directions)), col("baskets_both").alias("meetings")
    )
    candidate_blocks = product_blocks.select("product_id", "block").toDF(
        "substitute_id", "rival_block"
    )
    pairs_with_block = join_lookup(
        pairs, product_blocks.select("product_id", "shelf", "block"), ["product_id"]
    )
    return join_lookup(pairs_with_block, candidate_blocks, ["substitute_id"])


def _dot_products(
    left: pa.ChunkedArray, right: pa.ChunkedArray, weighted: bool = True
) -> np.ndarray:
    """Compute pairwise dot products of sparse vectors, or count their shared keys if `weighted` is false.

    Each vector is a list of (`key`, `value`) entries. Null is treated as an empty vector.
    """

    def to_coo(vectors: pa.ListArray) -> list[np.ndarray]:
        return [
            part.to_numpy()
            for part in (vectors.value_parent_indices(), *vectors.flatten().flatten())
        ]

    def to_dense(
        row_count: int,
        column_keys: np.ndarray,
        rows: np.ndarray,
        keys: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        matrix = np.zeros((row_count, len(column_keys)))
        mask = np.isin(keys, column_keys)
        matrix[rows[mask], np.searchsorted(column_keys, keys[mask])] = (
            values[mask] if weighted else 1
        )
        return matrix

    left_coo = to_coo(left.combine_chunks())
    right_coo = to_coo(right.combine_chunks())
    shared_keys = np.intersect1d(left_coo[1], right_coo[1])
    result = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_keys), _AXES_AT_ONCE):
        batch_keys = shared_keys[start : start + _AXES_AT_ONCE]
        result += (
            to_dense(len(left), batch_keys, *left_coo)
            @ to_dense(len(right), batch_keys, *right_coo).T
        )
    return result


def _select_top_substitutes_in_tile(
    limit: int, products: pa.Table, pairs: pa.Table
) -> pa.Table:
    """Score all pairs in a tile and return the top `limit` candidates per product, breaking ties by lowest id."""
    products = products.sort_by("product_id")
    is_candidate = products["is_rival"].to_numpy()
    queries = products.filter(~is_candidate)
    candidates = products.filter(is_candidate)
    query_ids = queries["product_id"].to_numpy()
    candidate_ids = candidates["product_id"].to_numpy()
    pair_indices = query_ids.searchsorted(
        pairs["product_id"].to_numpy()
    ), candidate_ids.searchsorted(pairs["substitute_id"].to_numpy())
    cooccurrences = np.zeros((len(query_ids), len(candidate_ids)))
    np.add.at(cooccurrences, pair_indices, pairs["meetings"].to_numpy())
    if "oversized" in products.column_names:
        cooccurrences = cooccurrences + _dot_products(
            queries["oversized"], candidates["oversized"]
        )
    overlap = cooccurrences / np.minimum.outer(
        queries["baskets"].to_numpy(), candidates["baskets"].to_numpy()
    )
    similarity = (
        sum(
            _dot_products(queries[name], candidates[name])
            for name in ("companions", "aisles")
        )
        / 2
    ).round(9)
    score = np.where(
        (overlap < 1) & (query_ids[:, None] != candidate_ids),
        similarity * (1 - overlap),
        -1,
    )
    top_indices = np.argsort(-score, axis=1, kind="stable")[:, :limit]
    rows, ranks = np.nonzero(np.take_along_axis(score, top_indices, axis=1) >= 0)
    columns = top_indices[rows, ranks]
    shared_counts = _dot_products(
        queries["companions"], candidates["companions"], weighted=False
    ).astype(np.int64)
    metrics = {
        "shared_companions": shared_counts,
        "context_similarity": similarity,
        "score": score,
    }
    top_metrics = {name: matrix[rows, columns] for name, matrix in metrics.items()}
    return pa.table(
        {
            "product_id": query_ids[rows],
            "substitute_id": candidate_ids[columns],
            **top_metrics,
        }
    )


def product_substitutes(
    lines: DataFrame,
    limit: int = 5,
    min_baskets: int = 5,
    min_lift: float = 2.0,
    *,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the top same-aisle substitutes for each product that appears in a multi-product basket.

    A companion shares at least `min_baskets` baskets with a product, with a lift of at least `min_lift`. Each product
    is compared with all others in its aisle, about `tile_rows` at a time; the tile size does not affect the result.
    `context_similarity` is the mean of the companion and aisle cosine similarities. `score` multiplies it by the
    fraction of the rarer product's baskets that do not contain the other, which penalizes complementary products.
    Pairs that always co-occur and products in an unknown aisle are excluded.
    A candidate with a score of 0 is returned only as a fallback, when it ranks first.
    """
    shelf = xxhash64("department", "aisle").alias("shelf")
    is_known_aisle = (col("aisle") != UNKNOWN).alias("known")
    shelves = materialize(
        product_catalog(lines).select("product_id", shelf, is_known_aisle), "shelves"
    )
    basket_products = materialize(_get_basket_products(lines, shelves), "members")

    def compute_sales_and_copurchase_vectors() -> tuple[DataFrame, DataFrame]:
        full_baskets = gather_baskets(lines)
        return full_baskets.products, materialize(
            _build_copurchase_vectors(full_baskets, min_baskets, min_lift), "companions"
        )

    (sales, copurchase_vectors), aisle_vectors, shelf_baskets = run_concurrently(
        lines.sparkSession,
        compute_sales_and_copurchase_vectors,
        lambda: materialize(
            _build_aisle_vectors(basket_products).join(
                shelves.filter("known"), "product_id"
            ),
            "aisle-contexts",
        ),
        # Substitutes always share a shelf, so each order can be split into one small basket per shelf.
        lambda: gather_baskets(
            basket_products.filter("meets_rival").withColumn(
                "order_id", xxhash64("order_id", "shelf")
            )
        ),
    )

    product_blocks = _in_blocks(
        aisle_vectors.join(sales, "product_id").join(
            copurchase_vectors, "product_id", "left"
        ),
        shelf_baskets,
        tile_rows,
    )
    tiled_products, tiled_pairs = (
        df.toDF(*df.columns)
        .repartition(estimate_shuffle_partitions(df), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        for df in (
            _assign_products_to_tiles(product_blocks),
            _assign_pairs_to_tiles(shelf_baskets, product_blocks),
        )
    )
    scored = tiled_products.cogroup(tiled_pairs).applyInArrow(
        partial(_select_top_substitutes_in_tile, limit), _SCORED_PAIR_SCHEMA
    )
    ranked = top_per_group(
        scored,
        ["product_id"],
        [desc("score"), "substitute_id"],
        limit,
        "substitute_rank",
    )
    return ranked.filter((col("score") > 0) | (col("substitute_rank") == 1)).select(
        "product_id",
        "substitute_rank",
        "substitute_id",
        "shared_companions",
        "context_similarity",
        "score",
    )
