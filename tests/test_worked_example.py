"""End-to-end tests from API response to reports, using five orders with hand-calculated results."""

import pytest
from pyspark.sql.functions import lit

from basketry import schemas
from basketry.functions.numbers import round_even
from basketry.functions.text import WHITESPACE
from basketry.plans.refresh import refresh
from basketry.reports import baskets, orders
from basketry.reports.library import REPORTS
from basketry.storage.warehouse import Warehouse
from tests.made_up import (
    make_orders_json,
    make_df,
    line_row,
    order_row,
    raw_line,
    raw_order,
    response,
)
from tests.support import collect_tuples

PRODUCTS = {
    "milk": {"product_id": 10, "product_name": " Milk ", "department": "dairy"},
    "apple": {"product_id": 20, "product_name": "Apple", "department": "produce"},
    "salt": {
        "product_id": 30,
        "product_name": "Salt",
        "aisle": None,
        "department": "  ",
    },
    "nameless": {"product_name": "\t"},
}


def order(
    order_id,
    user_id,
    order_number,
    weekday,
    hour,
    days_since_prior,
    **reordered_by_product
):
    lines = [
        raw_line(**PRODUCTS[product], add_to_cart_order=position, reordered=reordered)
        for position, (product, reordered) in enumerate(
            reordered_by_product.items(), start=1
        )
    ]
    time_fields = {
        "order_dow": weekday,
        "order_hour_of_day": hour,
        "days_since_prior_order": days_since_prior,
    }
    return raw_order(
        order_id, *lines, user_id=user_id, order_number=order_number, **time_fields
    )


ANSWER = make_orders_json(
    order(1, 1, 1, 0, 5, None, milk=0, nameless=0, apple=0),
    order(2, 1, 2, 1, 12, 7, milk=1, apple=1, salt=0),
    order(3, 1, 3, 1, 21, 0, milk=1),
    order(4, 2, 5, 6, 17, 30, apple=1, milk=2),
    order(5, 2, 6, 9, None, 31),
)

EXPECTED = {
    "overview": [(5, 2, 5, 8, 1.6)],
    "orders_by_day": [("Saturday", 1), ("Sunday", 2), ("Friday", 1), ("unknown", 1)],
    "weekday_distribution": [
        ("Minggu", 0, 1),
        ("Senin", 1, 2),
        ("Sabtu", 6, 1),
        (None, 9, 1),
    ],
    "orders_by_time_category": [
        ("night", 2),
        ("afternoon", 1),
        ("evening", 1),
        ("morning", 1),
    ],
    "order_interval_buckets": [
        ("First order", 2),
        ("1-7 hari", 1),
        ("15-30 hari", 1),
        ("30+ hari", 1),
    ],
    "basket_size_histogram": [(0, 1), (1, 1), (2, 2), (3, 1)],
    "top_users": [(1, 3, 3, 2.3, 6), (2, 2, 6, 30.5, 2)],
    "top_products": [
        ("Milk", "dairy", 4),
        ("Apple", "produce", 3),
        ("Salt", "unknown", 1),
    ],
    "category_reorder_rate": [
        ("produce", 3, 2, 66.67),
        ("dairy", 4, 2, 50.0),
        ("unknown", 1, 0, 0.0),
    ],
    "department_raw_reorder_rate": [
        ("dairy", 4, 4, 100.0),
        ("produce", 3, 2, 66.7),
        ("unknown", 1, 0, 0.0),
    ],
    "cart_position_by_department": [
        ("dairy", 4, 1.25),
        ("produce", 3, 2.0),
        ("unknown", 1, 3.0),
    ],
    "department_profile": [
        (1, "dairy", 4, 50.0, 4, 1),
        (2, "produce", 3, 66.7, 3, 1),
        (3, "unknown", 1, 0.0, 1, 1),
    ],
    "basket_size_by_day": [
        (0, "Saturday", 1, 2, 2.0),
        (1, "Sunday", 2, 4, 2.0),
        (6, "Friday", 1, 2, 2.0),
    ],
    "first_order_departments": [("dairy", 2), ("produce", 1)],
    "loyalty_funnel": list(zip(baskets.FUNNEL_STEPS, (5, 3, 2, 1))),
}


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    warehouse = Warehouse.trial(spark)
    refresh(
        make_df(spark, schemas.RESPONSE_SCHEMA, [response(1, ANSWER)]),
        str(tmp_path_factory.mktemp("staging")),
        warehouse,
    )
    return warehouse.snapshot()


@pytest.mark.parametrize("report", EXPECTED)
def test_report_matches_expected_rows(snapshot, report):
    assert collect_tuples(REPORTS[report](snapshot)) == EXPECTED[report]


def test_same_day_repeat_counts_as_first_order(snapshot):
    assert sorted(collect_tuples(orders.first_vs_repeat(snapshot.orders))) == [
        ("First Order", 2),
        ("Repeat Order", 3),
    ]
    profile_rows = sorted(collect_tuples(baskets.first_vs_repeat_profile(*snapshot)))
    assert profile_rows == [
        ("First Order", 2, 1.5, 33.33),
        ("Repeat Order", 2, 2.5, 60.0),
    ]


def test_duplicate_batch_quadruples_joined_lines_but_leaves_funnel_unchanged(snapshot):
    duplicated_snapshot = snapshot.union(snapshot)
    assert {
        row[-1]
        for row in collect_tuples(baskets.basket_size_by_day(*duplicated_snapshot))
    } == {8.0}
    assert (
        collect_tuples(baskets.loyalty_funnel(*duplicated_snapshot))
        == EXPECTED["loyalty_funnel"]
    )


@pytest.mark.parametrize(
    ("reorders", "size", "loyal"), [(50, 99, 1), (51, 101, 0), (101, 200, 0)]
)
def test_loyalty_funnel_applies_threshold_to_rounded_reorder_rate(
    spark, reorders, size, loyal
):
    lines_df = make_df(
        spark,
        schemas.LINE_TABLE_SCHEMA,
        [line_row(is_reordered=int(i < reorders)) for i in range(size)],
    )
    assert (
        collect_tuples(
            baskets.loyalty_funnel(
                make_df(spark, schemas.ORDER_TABLE_SCHEMA, [order_row()]), lines_df
            )
        )[-1][1]
        == loyal
    )


def test_round_even_scales_double_then_rounds_half_to_even(spark):
    rounded_df = spark.range(1).select(
        *(round_even(lit(value), 2) for value in (4.125, 4.375, 1.015))
    )
    assert tuple(rounded_df.first()) == (4.12, 4.38, 1.01)


def test_whitespace_matches_python_isspace():
    assert WHITESPACE == "".join(
        chr(code_point) for code_point in range(0x110000) if chr(code_point).isspace()
    )
