"""Recommend products that a customer has not bought yet.

A product's score has two parts. The base score (`appeal`) is its popularity, scaled by the customer's
preference for its department. The co-purchase score (`pull`) measures how often other customers buy it
together with this customer's regular purchases.

The top products are found exactly, without scoring every customer against the whole catalogue. A product with no
co-purchase score cannot outrank a more popular one in its department or, if the customer has never bought from that
department, in any department. So the candidates are the products with a co-purchase score, plus the top unpurchased
ones in the overall popularity ranking and in the rankings of the customer's departments. Each ranking also gives
a lower bound on the scores of the customer's top products, and entries of any ranking below that bound are pruned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from basketry.functions.numbers import coalesce_zero
from basketry.mining.baskets import gather_baskets
from basketry.mining.pairs import to_directed_pairs, pair_affinity
from basketry.models.splits import TEST, in_split, join_lines_to_split, split_orders
from basketry.operators.joins import join_lookup
from basketry.operators.partitioning import (
    broadcast_if_small,
    estimate_in_memory_partitions,
)
from basketry.operators.ranking import rank_by_count, top_per_group
from basketry.operators.voting import compute_mode_by_key
from basketry.session import run_concurrently
from basketry.storage.scratch import materialize

# Smooth each customer's preferences with a prior of this many products in the overall department proportions.
_PRIOR_PRODUCTS = 40
# Only pairs that meet both thresholds contribute to the co-purchase score.
_MIN_CONFIDENCE, _MIN_LIFT = 0.1, 2.0
# Smooth confidence with a prior of this many baskets that contain the product but not its companion.
_PRIOR_BASKETS = 50

_OVERALL_RANKING_ID = 0
_PLACES_PER_ROW = 1024
# Scale lower bounds by this factor so that rounding errors cannot prune a product that ties with the bound.
_ROUNDING_MARGIN = 1 - 1e-9


def _get_purchased_products(
    training_orders: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return each customer's products with `regularity`, the share of their orders that contain the product."""
    order_counts = materialize(
        training_orders.groupBy("user_id").agg(count("*").alias("orders")),
        "order-counts",
    )
    purchase_rate = least(col("count") / col("orders"), lit(1.0)).alias("regularity")
    purchase_counts = join_lookup(
        purchases.groupBy("user_id", "product_id").count(), order_counts, ["user_id"]
    )
    return purchase_counts.select("user_id", "product_id", purchase_rate)


def _rank_products_by_popularity(purchases: DataFrame, owned: DataFrame) -> DataFrame:
    """Rank products by number of `buyers`, both overall and within their department.

    `shelf` is an odd-valued hash of the department, `chart` is the ranking id (overall or `shelf`), `place` the rank.
    """
    departments = compute_mode_by_key(
        purchases, "product_id", "department", lit(1), "department"
    )
    department_keys = departments.select(
        "product_id", xxhash64("department").bitwiseOR(1).alias("shelf")
    )
    products = (
        owned.groupBy("product_id")
        .agg(count("*").alias("buyers"))
        .join(department_keys, "product_id")
    )
    entries = materialize(
        products.withColumn("chart", explode(array("shelf", lit(_OVERALL_RANKING_ID)))),
        "entries",
    )
    return rank_by_count(entries, ["chart"], "buyers", "product_id").select(
        *entries.columns, "place"
    )


def _compute_copurchase_confidence(purchases: DataFrame) -> DataFrame:
    pairs = to_directed_pairs(
        pair_affinity(gather_baskets(purchases)).filter(col("lift") >= _MIN_LIFT)
    )
    confidence = (col("baskets_both") / (col("baskets") + _PRIOR_BASKETS)).alias(
        "confidence"
    )
    return pairs.select("product_id", "companion_id", confidence).filter(
        col("confidence") >= _MIN_CONFIDENCE
    )


def _explode_ranks(rows: DataFrame, max_rank: Column) -> DataFrame:
    """Repeat each row for every `place` from 1 to `max_rank`, exploding in blocks to keep array sizes bounded."""
    block_starts = explode(sequence(lit(1), max_rank, lit(_PLACES_PER_ROW)))
    block = sequence("place", least(col("place") + (_PLACES_PER_ROW - 1), max_rank))
    return rows.withColumn("place", block_starts).withColumn("place", explode(block))


def _sum_buyers_by_department(rankings: DataFrame) -> DataFrame:
    return (
        rankings.filter(col("chart") == _OVERALL_RANKING_ID)
        .groupBy("shelf")
        .agg(F.sum("buyers").alias("shelf_buyers"))
    )


def _compute_customer_preferences(
    owned: DataFrame, rankings: DataFrame, department_totals: DataFrame, prior: float
) -> DataFrame:
    """Return each customer's product `count` per ranking and minimum preference (`leaning`) for any product in it."""
    counts = owned.join(rankings, "product_id").groupBy("user_id", "chart").count()
    preference = (coalesce(col("count") / col("shelf_buyers"), lit(0.0)) + prior).alias(
        "leaning"
    )
    counts_with_totals = counts.join(
        department_totals.withColumnRenamed("shelf", "chart"), "chart", "left"
    )
    return counts_with_totals.select("user_id", "chart", "count", preference)


def _compute_score_lower_bounds(
    preferences: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Return each customer's lower bound (`floor`) on `buyers * leaning`, reached by `limit` unpurchased products."""
    cutoff_entries = preferences.withColumn("place", col("count") + limit).join(
        rankings, ["chart", "place"], "left"
    )
    lower_bound = (
        coalesce(F.max(col("buyers") * col("leaning")), lit(0.0)) * _ROUNDING_MARGIN
    )
    return cutoff_entries.groupBy("user_id").agg(lower_bound.alias("floor"))


def _select_popular_candidates(
    preferences: DataFrame, lower_bounds: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Select the products that could reach a customer's top `limit` on base score alone."""
    # If a customer has bought n products in a ranking, its top n + `limit` include at least `limit` unpurchased ones.
    candidate_ranks = _explode_ranks(
        join_lookup(preferences, lower_bounds, ["user_id"]), col("count") + limit
    )
    meets_lower_bound = col("buyers") * col("leaning") >= col("floor")
    return (
        candidate_ranks.join(rankings, ["chart", "place"])
        .filter(meets_lower_bound)
        .select("user_id", "product_id")
    )


def _candidates(
    owned: DataFrame, popular_candidates: DataFrame, companions: DataFrame
) -> DataFrame:
    """Return each customer's purchased and candidate products, with `times_owned` and a nullable `pull` score.

    Rows are repartitioned by customer before the join with `companions` fans them out, and no later step reshuffles
    them. The result has at most one row per customer and product, regardless of the number of orders.
    """
    num_partitions = estimate_in_memory_partitions(
        owned, owned.count() + owned.join(companions, "product_id").count()
    )
    partitioned = owned.unionByName(
        popular_candidates, allowMissingColumns=True
    ).repartition(num_partitions, "user_id")
    join_flags = when(col("regularity").isNull(), array(lit(False))).otherwise(
        array(lit(False), lit(True))
    )
    return (
        partitioned.withColumn("pulls", explode(join_flags))
        .join(
            companions.withColumn("pulls", lit(True)), ["product_id", "pulls"], "left"
        )
        .groupBy("user_id", coalesce("companion_id", "product_id").alias("product_id"))
        .agg(
            F.sum(col("regularity") * col("confidence")).alias("pull"),
            count(when(~col("pulls"), col("regularity"))).alias("times_owned"),
        )
    )


def _with_base_score(
    candidates: DataFrame,
    rankings: DataFrame,
    department_totals: DataFrame,
    prior: float,
) -> DataFrame:
    """Add `appeal`: the customer's smoothed department share times the product's share of that department."""
    products = rankings.filter(col("chart") == _OVERALL_RANKING_ID).select(
        "product_id", "shelf", "buyers"
    )
    enriched = join_lookup(candidates, products, ["product_id"]).join(
        department_totals, "shelf"
    )
    customer_window = Window.partitionBy("user_id").orderBy("shelf")
    purchased_count = F.sum("times_owned")
    purchased_in_department = purchased_count.over(
        customer_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    total_purchased = purchased_count.over(
        customer_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    preference = purchased_in_department / col("shelf_buyers") + prior
    return enriched.withColumn(
        "appeal", col("buyers") * preference / (total_purchased + _PRIOR_PRODUCTS)
    )


def recommend_new_products(
    orders: DataFrame,
    lines: DataFrame,
    limit: int = 10,
    copurchase_weight: float = 0.04,
) -> DataFrame:
    """Return the top `limit` unpurchased products for each customer. Test orders are held out of training.

    The default `copurchase_weight` comes from a least-squares fit of both parts of the score, computed on history
    orders, to the new products in train orders.
    """
    non_test_orders = (
        split_orders(orders).filter(~in_split(TEST)).select("user_id", "order_id")
    )
    training_orders = materialize(non_test_orders, "known-orders")
    purchases = materialize(
        join_lines_to_split(training_orders, lines, "department"), "purchases"
    )

    def build_owned_and_rankings() -> tuple[DataFrame, DataFrame]:
        purchased_products = materialize(
            _get_purchased_products(training_orders, purchases), "owned"
        )
        return purchased_products, broadcast_if_small(
            materialize(
                _rank_products_by_popularity(purchases, purchased_products), "charts"
            )
        )

    def build_companions() -> DataFrame:
        return broadcast_if_small(
            materialize(_compute_copurchase_confidence(purchases), "companions")
        )

    (owned, rankings), companions = run_concurrently(
        orders.sparkSession, build_owned_and_rankings, build_companions
    )
    prior = _PRIOR_PRODUCTS / max(owned.count(), 1)
    department_totals = broadcast_if_small(
        materialize(_sum_buyers_by_department(rankings), "shelves")
    )
    preferences = materialize(
        _compute_customer_preferences(owned, rankings, department_totals, prior),
        "tastes",
    )
    lower_bounds = materialize(
        _compute_score_lower_bounds(preferences, rankings, limit), "floors"
    )
    all_candidates = _candidates(
        owned,
        _select_popular_candidates(preferences, lower_bounds, rankings, limit),
        companions,
    )
    candidates = _with_base_score(
        all_candidates, rankings, department_totals, prior
    ).filter(col("times_owned") == 0)
    score = (col("appeal") + copurchase_weight * coalesce_zero("pull")).alias("score")
    scored = candidates.select("user_id", "product_id", score)
    top_products = top_per_group(
        scored, ["user_id"], [desc("score"), "product_id"], limit, "rec_rank"
    )
    return top_products.select("user_id", "rec_rank", "product_id", "score")
