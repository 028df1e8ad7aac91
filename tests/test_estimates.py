"""Every estimate stays within its stated error bound of the exact result."""

from bisect import bisect_left, bisect_right

import pytest

from basketry.insights import estimates, queries
from basketry.sources.datasets import read_lines
from basketry.statements import get_statement
from basketry.storage.table_set import TableSet
from tests.support import sql_tuples, collect_tuples


def about(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def assert_reach_matches_exact(estimated_df, data_dir):
    expected = {
        row[:4]: about(row[4:6])
        for row in sql_tuples(data_dir, get_statement("category_rollup"))
    }
    assert {row[:4]: row[4:] for row in collect_tuples(estimated_df)} == expected


def test_approx_overview_is_within_tolerance(spark, any_dir):
    (order_counts,) = sql_tuples(
        any_dir,
        "SELECT count(*), count(DISTINCT order_id), count(DISTINCT user_id) FROM basket_orders",
    )
    (line_counts,) = sql_tuples(
        any_dir, "SELECT count(*), count(DISTINCT product_id) FROM basket_lines"
    )
    (row,) = collect_tuples(queries.approx_overview(spark, any_dir))
    assert row == (
        order_counts[0],
        line_counts[0],
        about(order_counts[1]),
        about(order_counts[2]),
        about(line_counts[1]),
    )


def test_approx_category_reach_is_within_tolerance(spark, any_dir):
    assert_reach_matches_exact(queries.approx_category_reach(spark, any_dir), any_dir)


def test_summaries_merge_across_incremental_loads(spark, sample_dir, tmp_path):
    store = TableSet(spark, str(tmp_path))
    for predicate in ("reordered = 0", "reordered <> 0"):
        estimates.store_category_summaries(
            read_lines(spark, sample_dir).filter(predicate), store, add=True
        )
    assert_reach_matches_exact(estimates.estimate_category_reach(store), sample_dir)


def test_approx_quantiles_are_within_rank_error(spark, any_dir):
    sorted_values_sql = """
        SELECT measure, order_time_category, list(value::DOUBLE ORDER BY value) FROM (
            SELECT 'basket_size' AS measure, order_time_category, total_products AS value FROM basket_orders
            UNION ALL
            SELECT 'gap_days', order_time_category, days_since_prior_order AS gap FROM basket_orders WHERE gap > 0
        ) GROUP BY ALL
    """
    groups = {row[:2]: row[2] for row in sql_tuples(any_dir, sorted_values_sql)}
    rows = collect_tuples(queries.approx_basket_quantiles(spark, any_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in rows:
        values = groups[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.001) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.001) * len(values) - 1
            )


@pytest.mark.parametrize(("share", "error"), [(0.003, 0.001), (0.012, 0.01)])
def test_best_seller_estimates_are_within_error_bound(spark, any_dir, share, error):
    counts = sql_tuples(
        any_dir,
        "SELECT product_name, department, count(*) FROM basket_lines GROUP BY ALL",
    )
    exact_counts = {row[:2]: row[2] for row in counts}
    total_lines = sum(row[2] for row in counts)
    estimated_df = estimates.estimate_best_sellers(
        read_lines(spark, any_dir).repartition(3), share, error
    )
    estimated_counts = {row[:2]: row[2] for row in collect_tuples(estimated_df)}
    assert {
        product
        for product, count in exact_counts.items()
        if count >= share * total_lines
    } <= set(estimated_counts)
    for product, estimate in estimated_counts.items():
        assert exact_counts[product] >= (share - error) * total_lines
        assert abs(estimate - exact_counts[product]) <= error * total_lines
