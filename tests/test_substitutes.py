"""Intermediate tables in the substitute search scale with the number of products, not product pairs."""

import pytest

from basketry import schemas
from basketry.mining.baskets import gather_baskets
from basketry.models import substitutes
from basketry.storage.scratch import materialize
from tests.made_up import make_df, line_row
from tests.support import collect_tuples


@pytest.mark.parametrize("block_companions", [None, 25])
def test_candidate_pairs_with_shared_context_are_not_materialized(
    spark, monkeypatch, block_companions
):
    row_counts = []

    def materialize_and_record_count(df, label):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(substitutes, "materialize", materialize_and_record_count)
    if block_companions:
        monkeypatch.setattr(substitutes, "_BLOCK_COMPANIONS", block_companions)
    rows = [line_row(pasta, pasta, aisle="pasta") for pasta in range(1, 61)]
    rows += [
        line_row(order_id, 900 if order_id <= 60 else 901, aisle="sauces")
        for order_id in range(1, 181)
    ]
    result = substitutes.product_substitutes(
        make_df(spark, schemas.LINE_TABLE_SCHEMA, rows), limit=1, min_baskets=1
    )
    assert sorted(collect_tuples(result)) == [
        (pasta, 1, 2 if pasta == 1 else 1, 1, 1.0, 1.0) for pasta in range(1, 61)
    ]
    assert max(row_counts) <= len(rows)


def test_duplicate_lines_do_not_count_toward_basket_size_limit(spark):
    rows = [(1, product) for product in (1, 2, 3)] * 4 + [
        (2, product) for product in range(1, 7)
    ]
    baskets = gather_baskets(
        spark.createDataFrame(rows, "order_id bigint, product_id bigint"),
        max_packed_lines=5,
    )
    assert baskets.count == 2 and collect_tuples(baskets.packed) == [([1, 2, 3],)]
    assert set(collect_tuples(baskets.oversized.select("order_id"))) == {(2,)}
