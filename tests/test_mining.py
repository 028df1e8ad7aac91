"""Mining jobs checked against brute-force results on small synthetic inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from basketry import schemas
from basketry.mining import itemsets, lookalikes
from basketry.mining.baskets import gather_baskets
from basketry.operators.graphs import connected_components
from basketry.sources.datasets import read_lines
from tests.made_up import make_df, line_row
from tests.support import sql_tuples, collect_tuples


def test_connected_components_of_chain_cycle_and_star(spark):
    nodes = random.Random(0).sample(range(-1000, 1000), 600)
    chain = nodes[:400]
    cycle = nodes[400:500]
    star = nodes[500:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((star[0], node) for node in star),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long"), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, cycle, star)
        for node in component
        if node != min(component)
    ]
    assert sorted(collect_tuples(components_df)) == sorted(expected)


@pytest.mark.parametrize(
    ("min_baskets", "min_share", "max_size"), [(3, 0.0, 5), (1, 0.07, 3), (2, 0.0, 1)]
)
def test_frequent_itemsets_with_custom_thresholds(
    spark, min_baskets, min_share, max_size
):
    rng = random.Random(0)
    baskets = [
        rng.choices([-1, 2, 3, 5, 9, 10, 11, 100, 2**40], k=rng.randrange(1, 12))
        for _ in range(100)
    ]
    rows = [
        line_row(order_id, product)
        for order_id, basket in enumerate(baskets, 1)
        for product in [*basket, 0]
    ]
    grouped_baskets = gather_baskets(
        make_df(spark, schemas.LINE_TABLE_SCHEMA, rows), max_packed_lines=9
    )
    itemsets_df = itemsets.frequent_itemsets(
        grouped_baskets, min_baskets, min_share, max_size
    )
    counts = Counter(
        ",".join(map(str, itemset))
        for basket in baskets
        for size in range(1, max_size + 1)
        for itemset in combinations(sorted(set(basket)), size)
    )
    min_support = max(min_baskets, round(min_share * 100))
    assert sorted(
        collect_tuples(itemsets_df.select("product_ids", "baskets"))
    ) == sorted(c for c in counts.items() if c[1] >= min_support)


def assert_finds_similar_customers(actual, purchases):
    product_sets = defaultdict(set)
    for user_id, product_id in purchases:
        if user_id and product_id:
            product_sets[user_id].add(product_id)
    scored_pairs = (
        (
            a,
            b,
            len(product_sets[a] & product_sets[b]),
            len(product_sets[a] & product_sets[b])
            / len(product_sets[a] | product_sets[b]),
        )
        for a, b in combinations(
            sorted(user for user in product_sets if len(product_sets[user]) >= 5), 2
        )
    )
    expected = {pair for pair in scored_pairs if pair[-1] >= 0.4}
    assert len(actual) == len(set(actual))
    assert set(actual) <= expected
    assert len(expected) - len(actual) <= 0.03 * len(expected)


def test_similar_customers(spark, any_dir):
    actual = collect_tuples(lookalikes.similar_customers(read_lines(spark, any_dir)))
    assert_finds_similar_customers(
        actual, sql_tuples(any_dir, "SELECT user_id, product_id FROM basket_lines")
    )


def test_similar_customers_with_identical_and_chunked_product_sets(spark):
    product_sets = {user: range(1, 8) for user in range(60)} | {
        user: range(2, 10) for user in range(60, 90)
    }
    product_sets |= {
        100: range(100, 400),
        -100: range(200, 500),
        101: range(4),
        102: range(4),
    }
    purchases = [
        (user, product)
        for user, products in product_sets.items()
        for product in products
    ]
    lines = make_df(
        spark,
        schemas.LINE_TABLE_SCHEMA,
        [line_row(1, product, user_id=user) for user, product in purchases * 2],
    )
    assert_finds_similar_customers(
        collect_tuples(lookalikes.similar_customers(lines, piece_products=50)),
        purchases,
    )
