"""Tests for the physical plan properties that the library relies on to scale."""

import random
import re

import pytest

from basketry.insights import queries as insights
from basketry.mining import cart_flow, lookalikes
from basketry.plans import queries as plans
from basketry.reports import queries as reports
from basketry.reports.library import REPORTS, get_shared_aggregates
from basketry.reports.products import per_product_sales, build_sales_reports
from basketry.sources.datasets import read_lines, read_snapshot
from basketry.storage.scratch import cached, materialize
from tests.support import physical_plan, settings, collect_tuples


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_forced_broadcasts(spark, sample_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(REPORTS[name](read_snapshot(spark, sample_dir)))
    assert "partial_" in plan
    assert not any(node in plan for node in ("Python", "Cartesian", "Broadcast"))


@pytest.mark.parametrize("query", [plans.clean_orders, plans.flatten_order_lines])
def test_cleaning_and_flattening_do_not_shuffle(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    assert not any(node in plan for node in ("Exchange", "Python"))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(reports.first_in_cart_products(spark, sample_dir))
    assert "EqualTo(add_to_cart_order,1)" in plan
    assert (
        "struct<product_name:string,department:string,add_to_cart_order:bigint>" in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_loyalty_funnel_scans_each_table_once(spark, sample_dir):
    assert (
        physical_plan(reports.loyalty_funnel(spark, sample_dir)).count("FileScan") == 2
    )


def test_customer_profiles_scan_each_table_once_and_join_without_extra_shuffle(
    spark, sample_dir
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(insights.customer_profiles(spark, sample_dir))
    assert plan.count("FileScan") == 2 and plan.count("Exchange") == 4


def test_basket_report_scans_feed_once(spark, sample_dir):
    plan = physical_plan(plans.feed_to_basket_report(spark, sample_dir))
    assert plan.count("FileScan") == 1 and plan.index("Window") < plan.rindex(
        "partial_count"
    )


def test_sales_panels_reuse_cached_aggregate_and_match_reports(spark, sample_dir):
    snapshot = read_snapshot(spark, sample_dir)
    sales = per_product_sales(snapshot.lines)
    expected = {
        name: REPORTS[name](snapshot).collect() for name in build_sales_reports(sales)
    }
    with cached(sales):
        for name, report in build_sales_reports(sales).items():
            assert "InMemoryTableScan" in physical_plan(report)
            assert report.collect() == expected[name]


def test_window_group_limit_applies_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in physical_plan(
        insights.top_products_per_department(spark, sample_dir)
    )


def test_cached_shared_aggregates_replace_line_table_scan(spark, sample_dir):
    snapshot = read_snapshot(spark, sample_dir)
    per_order, per_department, _ = get_shared_aggregates(snapshot)
    assert "product_id" not in physical_plan(REPORTS["top_departments"](snapshot))
    with cached(per_order), cached(per_department):
        for name in (
            "loyalty_funnel",
            "first_vs_repeat_profile",
            "top_departments",
            "department_profile",
        ):
            assert "InMemoryTableScan" in physical_plan(REPORTS[name](snapshot))


def test_rollup_expands_only_preaggregated_rows(spark, sample_dir):
    nodes = physical_plan(insights.category_rollup(spark, sample_dir)).splitlines()
    expand_children = [
        child for node, child in zip(nodes, nodes[1:]) if "Expand" in node
    ]
    assert len(expand_children) == 3 and all(
        "HashAggregate" in node for node in expand_children
    )


def test_best_seller_sketches_are_merged_in_two_stages(spark, sample_dir):
    plan = physical_plan(insights.approx_best_sellers(spark, sample_dir))
    assert plan.index("partial_approx_top_k_combine") < plan.index(
        "hashpartitioning(group"
    )


def test_cart_flow_shuffles_once_and_pairs_only_adjacent_positions(spark, sample_dir):
    positions = read_lines(spark, sample_dir).selectExpr(
        "order_id group", "add_to_cart_order step", "product_id node"
    )
    plan = physical_plan(cart_flow._packed_edges(positions).distinct())
    assert plan.count("Exchange") == 1
    assert plan.rindex("Generate") < plan.index("lead(")


def test_bucket_join_prunes_customer_pairs_sharing_only_best_sellers(spark):
    """At similarity 1/7, about 28,000 pairs share a bucket. The bitmap is only a bound, so a few pass the filter."""
    rng = random.Random(0)
    product_sets = [
        (user, [1, 2, 3, *rng.sample(range(10, 30_000), 9)]) for user in range(1, 1001)
    ]
    product_sets.append((1001, [*product_sets[0][1], 4]))
    sets_df = spark.createDataFrame(
        product_sets, "user_id bigint, products array<bigint>"
    )
    fingerprints = materialize(
        sets_df.join(lookalikes._fingerprint_product_sets(sets_df, 5), "user_id"),
        "ranges",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        candidates = lookalikes._candidates(
            fingerprints, lookalikes.compute_num_bands(4, 0.4, 0.03), 4, 0.4
        )
        (join_node,) = (
            node for node in physical_plan(candidates).splitlines() if "Join" in node
        )
    assert "SortMergeJoin [bucket" in join_node and "bit_count" in join_node
    candidate_pairs = collect_tuples(candidates)
    assert (1, 1001) in candidate_pairs and len(candidate_pairs) < 28
