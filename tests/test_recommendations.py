"""The recommender prunes its candidates and scores them without an extra shuffle."""

import pytest

from basketry import schemas
from basketry.models import recommendations
from basketry.sources.datasets import read_snapshot
from tests.made_up import make_df, line_row, order_row
from tests.support import physical_plan, collect_tuples


def test_prunes_candidates_from_low_scoring_departments(spark, monkeypatch):
    candidate_dfs = []
    original_candidates = recommendations._candidates

    def record_candidates(*args):
        candidate_dfs.append(original_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(recommendations, "_candidates", record_candidates)
    purchases = [(user, product) for user in range(3, 23) for product in range(1, 6)]
    purchases += [
        (2, 100 * department + offset)
        for department in range(1, 9)
        for offset in range(1, 6)
    ]
    purchases += [(1, 100 * department + 1) for department in range(9)]
    lines = [
        line_row(user, product, user_id=user, department=f"d{product // 100}")
        for user, product in purchases
    ]
    orders = [order_row(user, user_id=user) for user in range(1, 23)]
    tables = make_df(spark, schemas.ORDER_TABLE_SCHEMA, orders), make_df(
        spark, schemas.LINE_TABLE_SCHEMA, lines
    )
    result = recommendations.recommend_new_products(*tables, limit=3).filter(
        "user_id = 1"
    )
    expected_score = pytest.approx(20 * (1 / 101 + 40 / len(purchases)) / (9 + 40))
    assert sorted(collect_tuples(result)) == [
        (1, rank, rank + 1, expected_score) for rank in (1, 2, 3)
    ]
    assert candidate_dfs[0].filter("user_id = 1 AND times_owned = 0").count() == 3


def test_candidates_are_not_shuffled_between_scoring_and_ranking(spark, sample_dir):
    plan = physical_plan(
        recommendations.recommend_new_products(*read_snapshot(spark, sample_dir))
    )
    assert "Exchange" not in plan[: plan.index("partial_sum((regularity")]
