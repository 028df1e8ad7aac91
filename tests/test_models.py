"""Models return the expected rows on every dataset, beat their baselines, and do not leak held-out data."""

import math
import random
from collections import Counter, defaultdict
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from basketry import schemas
from basketry.models import (
    departments,
    next_basket,
    order_gap,
    queries,
    recommendations,
    segments,
    substitutes,
)
from basketry.sources.datasets import dataset_path, read_lines, read_snapshot
from basketry.statements import get_statement
from tests.made_up import make_df, line_row, write_data_folder
from tests.support import assert_matches_sql, run_sql, sql_tuples, collect_tuples

SPLITS_SQL = """
WITH split AS (
    SELECT user_id, order_id, bool_or(eval_set = 'test') AS test, NOT bool_or(eval_set IN ('test', 'train')) AS history,
           max(days_since_prior_order)::DOUBLE AS gap
    FROM basket_orders WHERE user_id <> 0 AND order_id <> 0 GROUP BY 1, 2
), bought AS (SELECT * FROM split JOIN basket_lines USING (user_id, order_id) WHERE product_id <> 0)
"""


def perturb_test_orders(orders, lines):
    """Return the snapshot with the order gaps and product IDs of its test orders doubled."""
    held_out = (
        orders.where("eval_set = 'test'")
        .select("user_id", "order_id", lit(1).alias("shift"))
        .distinct()
    )

    def perturb_column(df, column):
        joined = df.join(held_out, ["user_id", "order_id"], "left").fillna(0, ["shift"])
        return joined.withColumn(column, col(column) * (1 + col("shift"))).drop("shift")

    return perturb_column(orders, schemas.ORDER_GAP_COLUMN), perturb_column(
        lines, "product_id"
    )


def test_next_basket_rows_match_sql(spark, any_dir):
    predictions = queries.predict_next_basket(spark, any_dir)
    expected = """
        SELECT user_id, product_id, count(DISTINCT order_id) FILTER (history) AS times_bought,
               bool_or(test)::INT AS bought
        FROM bought WHERE user_id IN (SELECT user_id FROM split WHERE test) GROUP BY ALL HAVING times_bought > 0
    """
    assert_matches_sql(
        predictions.where("probability BETWEEN 0 AND 1").drop("probability"),
        any_dir,
        SPLITS_SQL + expected,
    )


def test_next_basket_is_accurate_without_test_leakage(spark, sample_dir):
    snapshot = read_snapshot(spark, sample_dir)
    original, perturbed = (
        next_basket.predict_next_basket(*tables)
        .orderBy("user_id", "product_id")
        .toPandas()
        for tables in (snapshot, perturb_test_orders(*snapshot))
    )
    n_pos = original.bought.sum()
    auc = (
        original.probability.rank()[original.bought == 1].mean() - (n_pos + 1) / 2
    ) / (len(original) - n_pos)
    assert auc >= 0.8
    assert (
        (original.probability - original.bought) ** 2
    ).mean() < 0.85 * original.bought.var(ddof=0)
    assert perturbed.probability.tolist() == pytest.approx(
        original.probability.tolist(), abs=1e-6
    )


def known_products(data_dir):
    known = defaultdict(set)
    for user_id, product_id in sql_tuples(
        data_dir, SPLITS_SQL + "SELECT user_id, product_id FROM bought WHERE NOT test"
    ):
        known[user_id].add(product_id)
    return known


def test_recommends_up_to_ten_new_products_per_customer(spark, any_dir):
    known = known_products(any_dir)
    all_products = set().union(*known.values())
    recs_by_user = defaultdict(list)
    for user_id, *rec in sorted(
        collect_tuples(queries.recommend_new_products(spark, any_dir))
    ):
        recs_by_user[user_id].append(rec)
    assert set(recs_by_user) == {
        user_id for user_id in known if known[user_id] != all_products
    }
    for user_id, recs in recs_by_user.items():
        ranks, products, scores = map(list, zip(*recs))
        assert ranks == list(range(1, min(10, len(all_products - known[user_id])) + 1))
        assert len(set(products) & (all_products - known[user_id])) == len(ranks)
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)


def test_candidate_pruning_preserves_top_recommendations(spark, odd_dir):
    top_k, all_scored = (
        recommendations.recommend_new_products(*read_snapshot(spark, odd_dir), k)
        for k in (2, 1000)
    )
    assert sorted(collect_tuples(top_k.drop("score"))) == sorted(
        collect_tuples(all_scored.where("rec_rank <= 2").drop("score"))
    )


def test_recommendations_are_personalized_and_beat_popularity_baseline(
    spark, large_dir
):
    """Hits are rare, so distinguishing two recommenders requires the large dataset."""
    recommended = set(
        collect_tuples(
            queries.recommend_new_products(spark, large_dir).select(
                "user_id", "product_id"
            )
        )
    )
    known = known_products(large_dir)
    buyer_counts = Counter(
        product for products in known.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (user, product)
        for user in known
        for product in islice((p for p in popular if p not in known[user]), 10)
    }
    held_out = set(
        sql_tuples(
            large_dir, SPLITS_SQL + "SELECT user_id, product_id FROM bought WHERE test"
        )
    )
    assert len(recommended & held_out) >= 1.1 * len(baseline & held_out)
    assert len({user for user, _ in recommended - baseline}) > 0.8 * len(known)


def test_recommendations_have_no_test_leakage(spark, sample_dir):
    snapshot = read_snapshot(spark, sample_dir)
    original, perturbed = (
        sorted(
            collect_tuples(
                recommendations.recommend_new_products(*tables).drop("score")
            )
        )
        for tables in (snapshot, perturb_test_orders(*snapshot))
    )
    assert original == perturbed


def test_every_customer_gets_a_segment(spark, any_dir):
    result = segments.customer_segments(read_lines(spark, any_dir))
    expected = "SELECT user_id, count(*) AS total_items FROM basket_lines WHERE user_id <> 0 GROUP BY ALL"
    assert_matches_sql(
        result.where("segment BETWEEN 0 AND 5").drop("segment"), any_dir, expected
    )


@pytest.fixture
def many_departments_dir(tmp_path):
    """Write a dataset with six customer groups, each with one main department, and 2,400 rare departments."""
    purchases = {
        user: [f"main {user % 6}"] * 6 + [f"rare {user}", f"rarer {user}"]
        for user in range(1, 1201)
    }
    rows = [
        line_row(user_id=user, department=department)
        for user in purchases
        for department in purchases[user]
    ]
    return write_data_folder(tmp_path, basket_lines=rows)


@pytest.mark.parametrize("data", ["sample_dir", "many_departments_dir"])
def test_segments_have_low_within_cluster_variance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    lines = run_sql(
        data_dir, "SELECT user_id, department FROM basket_lines WHERE user_id <> 0"
    ).to_pandas()
    shares = pd.crosstab(lines.user_id, lines.department, normalize="index").to_numpy()
    labels = (
        queries.customer_segments(spark, data_dir)
        .orderBy("user_id")
        .toPandas()
        .segment.to_numpy()
    )
    assert set(labels) == set(range(6))
    distances = np.stack(
        [
            ((shares - shares[labels == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(6)
        ],
        axis=1,
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        distances[np.arange(len(shares)), labels].sum()
        <= 0.7 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


def test_equal_department_shares_get_same_segment_with_few_customers(spark):
    purchases = {1: "ab", 2: "aabb", 3: "c"}
    rows = [
        line_row(user_id=user, department=department)
        for user in purchases
        for department in purchases[user]
    ]
    labels = dict(
        collect_tuples(
            segments.customer_segments(
                make_df(spark, schemas.LINE_TABLE_SCHEMA, rows)
            ).drop("total_items")
        )
    )
    assert labels[1] == labels[2] != labels[3]


def test_identical_department_shares_form_single_segment(spark):
    lines = make_df(
        spark, schemas.LINE_TABLE_SCHEMA, [line_row(user_id=user) for user in (1, 2, 2)]
    )
    assert sorted(collect_tuples(segments.customer_segments(lines))) == [
        (1, 1, 0),
        (2, 2, 0),
    ]


def test_order_gap_rows_match_sql(spark, any_dir):
    predictions = queries.predict_order_gap(spark, any_dir).where(
        "predicted_days BETWEEN 0 AND 1000"
    )
    expected = (
        "SELECT user_id, order_id, gap AS actual_days FROM split WHERE test AND gap > 0"
    )
    assert_matches_sql(
        predictions.drop("predicted_days"), any_dir, SPLITS_SQL + expected
    )


def test_order_gap_beats_global_median_without_test_leakage(spark, sample_dir):
    snapshot = read_snapshot(spark, sample_dir)
    original, perturbed = (
        order_gap.predict_order_gap(orders).orderBy("user_id", "order_id").toPandas()
        for orders, _ in (snapshot, perturb_test_orders(*snapshot))
    )
    ((median,),) = sql_tuples(
        sample_dir,
        SPLITS_SQL + "SELECT median(gap) FROM split WHERE NOT test AND gap > 0",
    )
    assert (original.predicted_days - original.actual_days).abs().mean() <= 0.9 * (
        median - original.actual_days
    ).abs().mean()
    assert original.predicted_days.tolist() == perturbed.predicted_days.tolist()


def test_department_prediction_rows_match_sql(spark, any_dir):
    expected = """
        WITH names AS (
            SELECT DISTINCT ON (product_id) product_id, product_name
            FROM basket_lines GROUP BY ALL ORDER BY count(*) DESC, 2
        ), known AS (
            SELECT DISTINCT ON (product_id) product_id, department AS known_department
            FROM basket_lines WHERE department <> 'unknown' GROUP BY ALL ORDER BY count(*) DESC, 2
        )
        SELECT * FROM names LEFT JOIN known USING (product_id)
        WHERE product_id > 0 AND (known_department IS NULL OR product_id % 5 = 0)
    """
    predictions = queries.fill_unknown_departments(spark, any_dir).where(
        "predicted_department <> 'unknown'"
    )
    assert_matches_sql(predictions.drop("predicted_department"), any_dir, expected)


def test_department_predictions_are_accurate_on_held_out_products(spark, sample_dir):
    held_out = queries.fill_unknown_departments(spark, sample_dir).toPandas().dropna()
    assert (held_out.predicted_department == held_out.known_department).mean() >= 0.88


def test_department_predictions_are_null_without_training_products(spark):
    lines = make_df(
        spark,
        schemas.LINE_TABLE_SCHEMA,
        [line_row(1, 5), line_row(1, 6, department="unknown")],
    )
    predictions = sorted(collect_tuples(departments.fill_unknown_departments(lines)))
    assert predictions == [(5, "Milk", "dairy", None), (6, "Milk", None, None)]


def test_substitutes_share_context_without_cooccurring(spark):
    penne, fusilli, noodles, sauce, cheese, soy, ginger, filler = range(1, 9)
    aisles = {
        penne: "pasta",
        fusilli: "pasta",
        noodles: "pasta",
        sauce: "toppings",
        cheese: "toppings",
    }
    baskets = [
        [penne, sauce, cheese],
        [fusilli, sauce, cheese],
        [noodles, soy, ginger],
        [filler],
        [filler],
    ] * 6
    rows = [
        line_row(order_id, product, aisle=aisles.get(product, "unknown"))
        for order_id, basket in enumerate(baskets, 1)
        for product in [*basket, 0]
    ]
    result = substitutes.product_substitutes(
        make_df(spark, schemas.LINE_TABLE_SCHEMA, rows * 2)
    )
    fallback = (noodles, 1, penne, 0, 0.0, 0.0)
    assert sorted(collect_tuples(result)) == [
        (penne, 1, fusilli, 2, 1.0, 1.0),
        (fusilli, 1, penne, 2, 1.0, 1.0),
        fallback,
    ]


def make_lines_df(spark, baskets, get_aisle):
    rows = [
        line_row(n, product, aisle=get_aisle(product))
        for n, basket in enumerate(baskets, 1)
        for product in basket
    ]
    return make_df(spark, schemas.LINE_TABLE_SCHEMA, rows)


def test_substitute_score_is_discounted_by_cooccurrence_rate(spark):
    lines = make_lines_df(
        spark,
        [[1, 2, 3]] * 4 + [[1, 3], [2, 3]],
        lambda product: "pasta" if product < 3 else "sauces",
    )
    exclusivity = F.round(col("score") / col("context_similarity"), 9)
    result = substitutes.product_substitutes(lines).select(
        "product_id", "substitute_id", exclusivity
    )
    assert sorted(collect_tuples(result)) == [(1, 2, 0.2), (2, 1, 0.2)]


def test_synthetic_substitutes_rank_first_despite_noise(spark):
    """Products 2n and 2n + 1 are co-purchased with the same items. All pairs share an aisle with 300 other products."""
    rng, baskets = random.Random(0), []
    for _ in range(3000):
        pair_id = rng.randrange(1, 41)
        companions = rng.sample(range(1000 + 4 * pair_id, 1004 + 4 * pair_id), 2)
        baskets.append(
            [
                2 * pair_id + rng.randrange(2),
                *companions,
                *rng.sample(range(100, 400), 3),
            ]
        )
    lines = make_lines_df(
        spark,
        baskets,
        lambda product: "crowded" if product < 1000 else f"other {product % 5}",
    )
    top_ranked = substitutes.product_substitutes(lines).where(
        "substitute_rank = 1 AND product_id < 100"
    )
    assert dict(collect_tuples(top_ranked.select("product_id", "substitute_id"))) == {
        n: n ^ 1 for n in range(2, 82)
    }


@pytest.mark.parametrize("in_small_pieces", [False, True])
def test_substitutes_match_brute_force_search_of_aisle(
    spark, monkeypatch, in_small_pieces
):
    """The aisle's 60 products are too rare to have frequently co-purchased items. Some pairs co-occur, a few always."""
    rng = random.Random(0)
    aisle_products = range(1, 61)
    options = {}
    baskets = [
        rng.sample(aisle_products, rng.randint(1, 3)) + rng.sample(range(100, 400), 3)
        for _ in range(90)
    ]
    baskets.append(rng.sample(aisle_products, 25))
    if in_small_pieces:
        monkeypatch.setattr(
            substitutes,
            "gather_baskets",
            partial(substitutes.gather_baskets, max_packed_lines=2),
        )
        monkeypatch.setattr(substitutes, "_AXES_AT_ONCE", 3)
        options["tile_rows"] = 3

    def get_aisle(product):
        return "crowded" if product in aisle_products else f"other {product % 9}"

    orders = defaultdict(set)
    aisle_counts = defaultdict(Counter)
    for order_id, basket in enumerate(baskets):
        for product in set(basket) & set(aisle_products):
            orders[product].add(order_id)
            aisle_counts[product].update(
                {get_aisle(other) for other in basket if other != product}
            )

    def exclusivity(a, b):
        return 1 - len(orders[a] & orders[b]) / min(len(orders[a]), len(orders[b]))

    def score(a, b):
        overlap = sum(
            math.sqrt(count * aisle_counts[b][aisle])
            for aisle, count in aisle_counts[a].items()
        )
        return round(
            overlap / math.sqrt(aisle_counts[a].total() * aisle_counts[b].total()) / 2,
            9,
        ) * exclusivity(a, b)

    expected = {
        a: sorted((-score(a, b), b) for b in orders if exclusivity(a, b))[:5]
        for a in sorted(orders)
    }
    result = substitutes.product_substitutes(
        make_lines_df(spark, baskets, get_aisle), **options
    ).where("product_id < 100")
    ranked = result.orderBy("product_id", "substitute_rank").select(
        "product_id", "substitute_id", "score"
    )
    assert collect_tuples(ranked) == [
        (a, b, pytest.approx(score(a, b)))
        for a, top_k in expected.items()
        for _, b in top_k
    ]


def test_every_eligible_product_gets_ranked_substitutes(spark, any_dir):
    expected = f"""
        WITH members AS (SELECT DISTINCT order_id, product_id FROM basket_lines WHERE 0 NOT IN (order_id, product_id)),
        shelved AS (
            SELECT product_id, department, aisle, list(order_id) AS orders
            FROM members JOIN ({get_statement("product_catalog")}) USING (product_id)
            JOIN (SELECT order_id, count(*) AS size FROM members GROUP BY ALL) USING (order_id)
            WHERE aisle <> 'unknown' GROUP BY ALL HAVING max(size) > 1
        )
        SELECT DISTINCT a.product_id FROM shelved a JOIN shelved b USING (department, aisle)
        WHERE NOT list_has_all(a.orders, b.orders) AND NOT list_has_all(b.orders, a.orders)
    """
    result = (
        queries.product_substitutes(spark, any_dir)
        .orderBy("product_id", "substitute_rank")
        .toPandas()
    )
    assert set(result.product_id) == {
        product for (product,) in sql_tuples(any_dir, expected)
    }
    assert (result.product_id != result.substitute_id).all()
    assert (
        (0 <= result.score)
        & (result.score <= result.context_similarity)
        & (result.context_similarity <= 1)
    ).all()
    assert all(
        scores.is_monotonic_decreasing and len(scores) <= 5
        for _, scores in result.groupby("product_id").score
    )


def test_substitutes_predict_product_swaps_in_held_out_orders(spark, large_dir):
    """In the competing-brands dataset, customers often reorder a basket with one or two products swapped."""
    path = dataset_path(large_dir, "brand_lines")
    swaps_sql = f"""
        WITH lines AS (SELECT DISTINCT * FROM '{path}' WHERE 0 NOT IN (order_id, product_id)),
        added AS (
            FROM lines a ANTI JOIN lines b ON b.order_id = a.previous_order_id AND b.product_id = a.product_id
            WHERE a.eval_set = 'test' QUALIFY count(*) OVER (PARTITION BY a.order_id) <= 2
        )
        SELECT gone.product_id, added.product_id
        FROM added JOIN lines gone ON gone.order_id = added.previous_order_id AND gone.aisle = added.aisle
        ANTI JOIN lines kept ON kept.order_id = added.order_id AND kept.product_id = gone.product_id
    """
    prior_lines = (
        spark.read.parquet(path)
        .where("eval_set = 'prior'")
        .withColumn("product_name", lit(""))
    )
    predictions = set(
        collect_tuples(
            substitutes.product_substitutes(prior_lines).select(
                "product_id", "substitute_id"
            )
        )
    )
    assert (
        np.mean([swap in predictions for swap in sql_tuples(large_dir, swaps_sql)])
        > 0.5
    )
