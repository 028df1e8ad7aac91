"""Skew-handling code paths, forced by low thresholds, give the same results as the reference implementations."""

import random
import time
from collections import Counter
from functools import partial
from itertools import accumulate
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)

from basketry import schemas
from basketry.insights.repurchase import repurchase_intervals
from basketry.mining import anchors, cart_flow, itemsets, pairs
from basketry.mining.baskets import gather_baskets
from basketry.models import recommendations
from basketry.models.departments import fill_unknown_departments
from basketry.operators.dense_edges import link_consecutive_steps
from basketry.operators.joins import join_in_tiles, join_lookup
from basketry.operators.medians import compute_weighted_medians
from basketry.operators.ranking import rank_by_count
from basketry.operators.sequences import OrderedGroups
from basketry.operators.skew import hot_keys
from basketry.quality.audits import reorder_flag_audit
from basketry.quality.feed import version_history
from basketry.reports.baskets import basket_size_by_day
from basketry.sources.datasets import read_deliveries, read_lines, read_snapshot
from basketry.statements import get_statement
from tests.made_up import make_df, line_row, order_row, write_data_folder
from tests.support import assert_matches_sql, physical_plan, settings, collect_tuples

LOW_THRESHOLD_QUERIES = {
    "order_version_history": lambda *args: version_history(
        read_deliveries(*args), hot_rows=3
    ),
    "product_repurchase_interval": lambda *args: repurchase_intervals(
        *read_snapshot(*args), hot_rows=10
    ),
    "product_pair_affinity": lambda *args: pairs.pair_affinity(
        gather_baskets(read_lines(*args), 7)
    ),
    "frequent_itemsets": lambda *args: itemsets.frequent_itemsets(
        gather_baskets(read_lines(*args), 7)
    ),
    "anchor_product_pull": lambda *args: anchors.top_products_per_anchor(
        read_lines(*args), max_packed_lines=7
    ),
    "reorder_flag_audit": lambda *args: reorder_flag_audit(
        *read_snapshot(*args), hot_rows=10
    ),
}


@pytest.mark.parametrize("name", LOW_THRESHOLD_QUERIES)
def test_query_with_low_thresholds_matches_sql(spark, odd_dir, name):
    assert_matches_sql(
        LOW_THRESHOLD_QUERIES[name](spark, odd_dir), odd_dir, get_statement(name)
    )


def test_salting_does_not_change_department_predictions(spark, sample_dir):
    lines = read_lines(spark, sample_dir)
    salted_df = fill_unknown_departments(lines, hot_rows=2)
    assert "_salt" in physical_plan(salted_df)
    assert Counter(collect_tuples(salted_df)) == Counter(
        collect_tuples(fill_unknown_departments(lines))
    )


def test_salting_customers_does_not_change_recommendations(spark, odd_dir, monkeypatch):
    def build_recommendations():
        return recommendations.recommend_new_products(
            *read_snapshot(spark, odd_dir)
        ).orderBy("user_id", "rec_rank")

    unsalted_rows = collect_tuples(build_recommendations())
    monkeypatch.setattr(
        recommendations,
        "join_lookup",
        partial(join_lookup, broadcast_rows=0, hot_rows=3),
    )
    monkeypatch.setattr(recommendations, "_PLACES_PER_ROW", 3)
    salted_df = build_recommendations()
    assert unsalted_rows and "_salt" in physical_plan(salted_df)
    assert collect_tuples(salted_df) == [
        pytest.approx(row, rel=0, abs=1e-12) for row in unsalted_rows
    ]


def test_cart_flow_combines_short_long_and_dense_carts(spark, tmp_path):
    rng = random.Random(0)
    short_carts = [
        (order_id, step, rng.randrange(1, 40))
        for order_id in range(10, 40)
        for step in range(1, 5)
    ]
    long_cart = [(1, step, rng.randrange(20, 70)) for step in range(1, 60)]
    dense_carts = [
        (order_id, rng.randrange(1, 5), rng.randrange(1, 120))
        for order_id in (2, 3)
        for _ in range(90)
    ]
    lines = [
        line_row(o, p, add_to_cart_order=step)
        for o, step, p in [*short_carts, *long_cart, *dense_carts, (2, 99, 999)]
    ]
    data_dir = write_data_folder(tmp_path, basket_lines=lines)
    ranked_df = cart_flow.cart_flow_rank(
        read_lines(spark, data_dir), max_packed_lines=7, crowded_position=3
    )
    assert_matches_sql(ranked_df, data_dir, get_statement("cart_flow_rank"))


@pytest.mark.parametrize(
    ("hot_rows", "standing_visits"), [(10, 3), (1000, 3), (1000, 1000)]
)
def test_repurchase_intervals_with_multiple_order_numbers_per_order(
    spark, tmp_path, hot_rows, standing_visits
):
    rng = random.Random(0)
    orders, lines = [], []
    for user_id in (1, 2, 3):
        for order_id in range(1, 25):
            for _ in range(
                {(1, 1): 15, (1, 2): 6, (2, 7): 3}.get((user_id, order_id), 1)
            ):
                timing = {
                    "order_number": rng.randrange(1, 40) * 5000,
                    schemas.ORDER_GAP_COLUMN: rng.choice([-1, 0, 0.1, 3, 7]),
                }
                orders.append(order_row(order_id, user_id=user_id, **timing))
            lines += [
                line_row(order_id, rng.randrange(30), user_id=user_id)
                for _ in range(12)
            ]
    data_dir = write_data_folder(
        tmp_path, basket_orders=orders, basket_lines=[*lines, line_row(1, 99)]
    )
    intervals_df = repurchase_intervals(
        *read_snapshot(spark, data_dir), hot_rows, standing_visits
    )
    assert_matches_sql(
        intervals_df, data_dir, get_statement("product_repurchase_interval")
    )


def test_dense_edges_propagate_amounts_across_tiles(spark):
    rng = random.Random(0)
    steps = {
        (rng.randrange(2), rng.randrange(-2, 9), rng.randrange(-5, 50))
        for _ in range(150)
    }
    edges = {
        (g, a, b)
        for g, step_a, a in steps
        for h, step_b, b in steps
        if g == h and step_b == step_a + 1 and a != b
    }
    dense_edges = link_consecutive_steps(
        spark.createDataFrame(list(steps), "group long, step long, node long"), 8
    )
    amounts = spark.range(20).select(
        col("id").alias("node"), (col("id") + 0.5).alias("amount")
    )
    for backward in (False, True):
        expected = Counter()
        for src, dst in ((b, a) if backward else (a, b) for _, a, b in edges):
            expected[dst] += src + 0.5 if 0 <= src < 20 else 0
        propagated_df = (
            dense_edges.carry(amounts, backward).groupBy("node").sum("amount")
        )
        assert Counter(dict(collect_tuples(propagated_df))) == expected


def test_anchor_seen_only_in_oversized_basket_returns_lowest_product_ids(spark):
    """Cross joining all anchors with all products would produce ten billion rows."""
    lines = spark.range(1, 100_001).selectExpr(
        "1L AS order_id", "id AS product_id", "1L AS add_to_cart_order"
    )
    top_products = (
        anchors.top_products_per_anchor(lines)
        .filter(col("anchor_id").isin(2, 500))
        .select("anchor_id", "product_id")
    )
    assert sorted(collect_tuples(top_products)) == [
        (2, 1),
        (2, 3),
        (2, 4),
        (500, 1),
        (500, 2),
        (500, 3),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_too_large_to_broadcast_is_salted(spark, how):
    key = when(col("id") % 4 < 3, col("id") % 2).when(col("id") < 7000, col("id"))
    df = spark.range(8000, numPartitions=8).withColumn("key", key)
    lookup_df = spark.range(0, 8000, 3).selectExpr("id AS key", "-id AS found")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = join_lookup(
            df, lookup_df, ["key"], how, broadcast_rows=10, hot_rows=500
        )
        joined_rows = collect_tuples(joined_df.withColumn("task", spark_partition_id()))
    assert Counter(row[:-1] for row in joined_rows) == Counter(
        collect_tuples(df.join(lookup_df, "key", how))
    )
    assert (
        len(
            {
                row[-1]
                for row in joined_rows
                if row[0] == (1 if how == "left_anti" else 0)
            }
        )
        > 3
    )


def test_running_sum_and_lag_cross_block_boundaries(spark):
    rng = random.Random(0)
    sizes = {"hot": 200, "warm": 25, "cold": 4}
    groups = {
        key: sorted(rng.sample(range(-300, 300), size)) for key, size in sizes.items()
    }
    df = spark.createDataFrame(
        [(key, pos) for key, positions in groups.items() for pos in positions],
        "key string, at int",
    )
    hot_keys_df = hot_keys(df, ["key"], 20)
    assert sorted(collect_tuples(hot_keys_df)) == [("hot",), ("warm",)]
    ordered_groups = OrderedGroups(["key"], ["at"], shiftright("at", 4), hot_keys_df)
    result = ordered_groups.previous(
        ordered_groups.running_sum(df, "sum", col("at")), "before", col("at")
    )
    expected = {
        (key, *values)
        for key, positions in groups.items()
        for values in zip(positions, accumulate(positions), [None, *positions])
    }
    assert Counter(
        collect_tuples(result.select("key", "at", "sum", "before"))
    ) == Counter(expected)


@pytest.mark.parametrize("hot_rows", [1, 6, 1000])
def test_medians_are_exact(spark, hot_rows):
    rng = random.Random(0)
    groups = {
        size: [rng.choice([0.0, 1.0, -2.5, 1e300, rng.random()]) for _ in range(size)]
        for size in range(1, 30)
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key int, value double",
    )
    actual = dict(
        collect_tuples(
            compute_weighted_medians(
                df.groupBy("key", "value").count(), "key", "value", "median", hot_rows
            )
        )
    )
    assert actual == pytest.approx(
        {key: median(values) for key, values in groups.items()}
    )


def test_ranking_splits_large_tie_group(spark):
    rng = random.Random(0)
    counts = {
        item: rng.choice([1, 1, 1, 2, rng.randrange(1, 50)])
        for item in rng.sample(range(-(10**5), 10**5), 300)
    }
    df = spark.createDataFrame(list(counts.items()), "item long, n long")
    ranked_df = rank_by_count(df, [], "n", "item", hot_rows=20)
    items = sorted(counts, key=lambda item: (-counts[item], item))
    expected = list(
        zip(range(1, 301), items, accumulate(counts[item] for item in items))
    )
    assert (
        sorted(collect_tuples(ranked_df.select("place", "item", "count_through")))
        == expected
    )


def test_tiled_join_distributes_hot_key_across_tasks(spark):
    key = when(col("id") < 3000, 0).otherwise(col("id")).alias("key")
    left, right = (
        spark.range(4000).select(key, col("id").alias(name)) for name in ("a", "b")
    )
    joined_df = join_in_tiles(left, right, ["key"], tile_rows=256)
    task_stats = collect_tuples(
        joined_df.groupBy(spark_partition_id()).agg(
            count("*"), F.sum(col("a") * col("b"))
        )
    )
    assert sum(row_count for _, row_count, _ in task_stats) == 3000**2 + 1000
    assert sum(total for *_, total in task_stats) == sum(range(3000)) ** 2 + sum(
        n * n for n in range(3000, 4000)
    )
    assert max(row_count for _, row_count, _ in task_stats) < 3000**2 / 3


def test_duplicates_on_both_sides_do_not_cause_join_explosion(spark):
    orders, lines = (
        make_df(spark, schema, [row] * 1000).withColumn(
            "copy", explode(sequence(lit(1), lit(1000)))
        )
        for schema, row in (
            (schemas.ORDER_TABLE_SCHEMA, order_row()),
            (schemas.LINE_TABLE_SCHEMA, line_row()),
        )
    )
    assert collect_tuples(basket_size_by_day(orders, lines)) == [
        (0, "Saturday", 1, 10**12, 1e12)
    ]


def test_oversized_basket_pairs_are_not_enumerated(spark):
    """Enumerating the pairs would produce five billion rows. Each product is also in four baskets with one neighbour."""
    products = spark.range(2, 100_002).select(col("id").alias("product_id"))
    repeated_products = products.select(
        "product_id", explode(sequence(lit(0), lit(3))).alias("copy")
    )
    lines = repeated_products.select(
        "product_id", (shiftright("product_id", 1) * 4 + col("copy")).alias("order_id")
    )
    pairs_df = pairs.find_frequent_pairs(
        gather_baskets(lines.union(products.withColumn("order_id", lit(1)))), 5
    )
    assert collect_tuples(
        pairs_df.groupBy(col("product_b") - col("product_a"), "baskets_both").count()
    ) == [(1, 5, 50_000)]


def test_oversized_basket_is_not_traversed_for_larger_itemsets(spark):
    """Traversal would take 200 million steps. Each of the 20,000 products is also in two four-product baskets."""
    products = spark.range(4, 20_004).select(col("id").alias("product_id"))
    small_baskets = products.selectExpr(
        "product_id",
        "explode(array(product_id div 4 * 2, product_id div 4 * 2 + 1)) order_id",
    )
    start_time = time.monotonic()
    itemsets_df = itemsets.frequent_itemsets(
        gather_baskets(small_baskets.union(products.withColumn("order_id", lit(1)))),
        3,
        0.0,
    )
    itemset_counts = sorted(
        collect_tuples(itemsets_df.groupBy("set_size", "baskets").count())
    )
    assert itemset_counts == [
        (1, 3, 20_000),
        (2, 3, 30_000),
        (3, 3, 20_000),
        (4, 3, 5_000),
    ]
    assert time.monotonic() - start_time < 90
