"""Small cases covering ties, duplicates and gaps, with expected results computed by hand rather than with SQL."""

import json
from datetime import timedelta

import pytest

from basketry.cli import all_queries
from basketry.schemas import ORDER_GAP_COLUMN
from tests.made_up import (
    START,
    delivery,
    make_orders_json,
    line_row,
    order_row,
    raw_line,
    raw_order,
    response,
    write_data_folder,
)
from tests.support import collect_tuples

LATER = START + timedelta(minutes=10)
PEAK_HOUR_ORDERS = [
    *(
        order_row(order_id, order_hour_of_day=hour)
        for order_id, hour in [(1, 10), (2, 10), (3, 8), (4, 8), (5, 7), (5, 7), (5, 7)]
    ),
    *(order_row(n, order_hour_of_day=n) for n in range(11, 16)),
    *(
        order_row(order_id, order_dow=9, order_day_name="unknown")
        for order_id in (20, 21, 22)
    ),
]
BASKETS = [[1, 2]] * 15 + [[1]] * 45 + [[3]] * 20
RESPONSES = [
    response(1, make_orders_json(raw_order(1, raw_line(), raw_line(" ")))),
    response(2, make_orders_json(raw_order(2, raw_line(reordered=256)))),
    response(3, make_orders_json(raw_order(3), raw_order("3.7"))),
    response(4, make_orders_json(raw_order(4)), minute=10, status_code=400),
]

# Maps each query name to (input datasets, expected rows).
CASES = {
    "peak_hours_as_written": (
        {"basket_orders": PEAK_HOUR_ORDERS},
        [
            ("Saturday", 8, 2),
            ("Saturday", 10, 2),
            *(("Saturday", hour, 1) for hour in (7, 11, 12, 13, 14)),
        ],
    ),
    "peak_hour_per_day": (
        {"basket_orders": PEAK_HOUR_ORDERS},
        [("Saturday", 8, 2), ("unknown", 9, 3)],
    ),
    "customer_profiles": (
        {
            "basket_orders": [
                *[order_row(1, order_time_category="night", **{ORDER_GAP_COLUMN: 3})]
                * 2,
                *(
                    order_row(n, order_number=n, **{ORDER_GAP_COLUMN: gap})
                    for n, gap in [(2, 0), (5, 9)]
                ),
                order_row(6, user_id=2, **{ORDER_GAP_COLUMN: -1}),
                order_row(7, user_id=0),
            ],
            "basket_lines": [
                line_row(1, department="b", is_reordered=1),
                line_row(99, department="a"),
            ],
        },
        [
            (1, 3, 5, 5.0, "morning", 2, 1, 0.5, "a"),
            (2, 1, 1, None, "morning", 0, 0, None, None),
        ],
    ),
    "loyalty_by_order_number": (
        {
            "basket_orders": [
                order_row(
                    user_id=user_id, order_number=order_number, is_first_order=is_first
                )
                for user_id, order_number, is_first in [
                    (1, 1, 1),
                    (1, 1, 0),
                    (1, 4, 1),
                    (2, 1, 0),
                    (2, 0, 0),
                    (0, 1, 1),
                ]
            ]
        },
        [(1, 2, 1, 0.5, 1), (4, 1, 0, 0.0, 1)],
    ),
    "product_catalog": (
        {
            "basket_lines": [
                *[line_row(1, 1, product_name="milk", aisle="unknown")] * 2,
                line_row(1, 1, aisle="shelf"),
                line_row(1, 1),
                line_row(1, 2, department="unknown"),
            ]
        },
        [
            (1, "Milk", "dairy", "cooler", 4, 2, 2),
            (2, "Milk", "unknown", "unknown", 1, 1, 0),
        ],
    ),
    "product_abc_classes": (
        {
            "basket_lines": [
                line_row(1, product_id) for product_id in [*[9] * 16, 5, 5, 3, 2, 0]
            ]
        },
        [
            (9, 16, 1, 0.8, "A"),
            (5, 2, 2, 0.9, "B"),
            (2, 1, 3, 0.95, "B"),
            (3, 1, 4, 1.0, "C"),
        ],
    ),
    "department_demand_by_hour": (
        {
            "basket_orders": [
                order_row(1, order_dow=day, ingested_at=LATER) for day in (5, 3)
            ]
            + [order_row(1), order_row(2)],
            "basket_lines": [line_row(order_id) for order_id in (1, 1, 1, 2, 3)],
        },
        [("dairy", 3, 9, 3, 1, 0.75), ("dairy", 0, 9, 1, 1, 0.25)],
    ),
    "snapshot_integrity_audit": (
        {
            "basket_orders": [
                *map(order_row, (1, 2, 3)),
                order_row(2, ingested_at=LATER),
                order_row(3, user_id=2),
            ],
            "basket_lines": [line_row(order_id) for order_id in (1, 2, 2, 3, 4)],
        },
        [
            (2, 2, 2, 2, True, False, False, False, False),
            (3, 2, 1, 2, True, True, False, True, True),
            (4, 0, 1, 0, False, False, True, False, False),
        ],
    ),
    "reorder_flag_audit": (
        {
            "basket_orders": [
                order_row(1),
                order_row(1, order_number=9),
                order_row(2, order_number=2),
            ],
            "basket_lines": [
                line_row(order_id, product_id, is_reordered=flag)
                for order_id, product_id, flag in [
                    (1, 7, 0),
                    (1, 7, 1),
                    (2, 7, 1),
                    (2, 7, 0),
                    (2, 8, 0),
                    (3, 7, 1),
                ]
            ],
        },
        [("dairy", 5, 1, 1, 1, 2)],
    ),
    "order_version_history": (
        {
            "raw_orders": [
                delivery(delivery_id, minute, raw_order(user_id=user_id))
                for delivery_id, minute, user_id in [
                    (1, 10, 1),
                    (2, 0, 1),
                    (3, 0, 1),
                    (3, 0, 1),
                    (4, 0, None),
                ]
            ]
        },
        [
            (1, 1, 2, START, START, 2),
            (1, 2, 4, START, LATER, 1),
            (1, 3, 1, LATER, None, 1),
        ],
    ),
    "product_repurchase_interval": (
        {
            "basket_orders": [
                order_row(n, order_number=n, **{ORDER_GAP_COLUMN: gap})
                for n, gap in [(1, 5), (2, 3), (4, 4), (5, -2), (6, 2)]
            ],
            "basket_lines": [line_row(order_id) for order_id in (1, 4, 4, 5, 6)],
        },
        [(10, 3, 1, 3.0, 2.0)],
    ),
    "association_rules": (
        {
            "basket_lines": [
                line_row(order_id, product_id)
                for order_id, basket in enumerate(BASKETS, start=1)
                for product_id in basket
            ]
        },
        [("1", 2, 15, 0.25, 4 / 3), ("2", 1, 15, 1.0, 4 / 3)],
    ),
    "cart_flow_rank": (
        {
            "basket_lines": [
                line_row(1, product_id, add_to_cart_order=position)
                for position, product_id in [(1, 7), (2, 8), (3, 7), (4, 8), (6, 9)]
            ]
        },
        [(7, 1, 1, 0.5), (8, 1, 1, 0.5)],
    ),
    "feed_quality_profile": (
        {
            "raw_orders": [
                delivery(
                    1,
                    0,
                    raw_order(
                        -1,
                        None,
                        raw_line(" Milk", aisle="\xa0", reordered=2),
                        order_dow=7,
                    ),
                ),
                *[delivery(2, 0, raw_order(None, eval_set="", order_hour_of_day=23))]
                * 2,
            ]
        },
        [
            *(
                (name, 3, 0, 0, 0, 0)
                for name in (
                    "user_id",
                    "order_number",
                    "order_hour_of_day",
                    ORDER_GAP_COLUMN,
                )
            ),
            *(
                (name, 1, 0, 0, 0, 0)
                for name in ("product_id", "aisle_id", "department_id", "department")
            ),
            ("order_id", 3, 2, 0, 0, 1),
            ("order_dow", 3, 0, 0, 0, 1),
            ("eval_set", 3, 0, 2, 0, 0),
            ("products", 3, 0, 2, 0, 0),
            ("product_name", 1, 0, 0, 1, 0),
            ("aisle", 1, 0, 1, 0, 0),
            ("add_to_cart_order", 1, 0, 0, 0, 0),
            ("reordered", 1, 0, 0, 0, 1),
        ],
    ),
    "load_metrics": (
        {"api_responses": RESPONSES},
        [(START, 3, 0, 1, 1, 1, 2, 3, 1, 1), (LATER, 1, 1, 0, 0, 0, 0, 0, 0, 0)],
    ),
    "endpoint_health": (
        {"api_responses": RESPONSES},
        [("https://shop.invalid/orders", 4, 1, 0, 1, 0, 1, 1, 1, START, True)],
    ),
    "document_faults": (
        {
            "api_responses": RESPONSES,
            "staged_files": [
                {
                    "file_name": "a.json",
                    "written_at": START,
                    "file_text": json.dumps([{"user_id": -1}]),
                }
            ],
        },
        [
            ("response", "2", 1, 1, "reordered", "out_of_range"),
            ("response", "3", 2, None, "order_id", "bad_value"),
            ("staged_file", "a.json", 1, None, "user_id", "out_of_range"),
        ],
    ),
    "unify_products": (
        {
            "basket_lines": [
                line_row(1, product_id, product_name=name)
                for product_id, name in [
                    (5, " Crème"),
                    (4, "CRE\u0300ME"),
                    (4, "tea"),
                    (6, "Tea "),
                    (6, "Tea"),
                ]
            ]
            + [
                line_row(1, product_id, product_name="Unknown")
                for product_id in (0, 1, 2)
            ]
        },
        [
            (4, 4, "Tea", 2, 5),
            (5, 4, "Tea", 1, 5),
            (6, 4, "Tea", 2, 5),
            *((n, n, "unknown", 1, 1) for n in (1, 2)),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(spark, tmp_path, name):
    datasets, expected = CASES[name]
    actual = collect_tuples(
        all_queries()[name](spark, write_data_folder(tmp_path, **datasets))
    )

    def normalize_rows(rows):
        rounded = [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]
        return rounded if name.startswith("peak_") else sorted(rounded, key=repr)

    assert normalize_rows(actual) == normalize_rows(expected)
