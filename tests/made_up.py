"""Synthetic test data: row factories and generators for small edge-case datasets."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketry.sources import datasets

# DST starts on this date in the test time zone: clocks skip from 02:00 to 03:00.
START = datetime(2025, 3, 9, 1, 30)


def raw_line(product_name="Milk", **fields) -> dict:
    line = {
        "product_id": 10,
        "product_name": product_name,
        "aisle_id": 1,
        "aisle": "cooler",
        "department_id": 2,
    }
    return (
        line | {"department": "dairy", "add_to_cart_order": 1, "reordered": 0} | fields
    )


def raw_order(order_id=1, *lines, **fields) -> dict:
    order = {
        "order_id": order_id,
        "user_id": 1,
        "order_number": 1,
        "order_dow": 0,
        "order_hour_of_day": 9,
    }
    return (
        order
        | {"days_since_prior_order": 7.0, "eval_set": "prior", "products": list(lines)}
        | fields
    )


def delivery(delivery_id: int, minute: int, order: dict) -> dict:
    return {
        "delivery_id": delivery_id,
        "fetched_at": START + timedelta(minutes=minute),
    } | order


def make_orders_json(*orders) -> str:
    return json.dumps({"orders": list(orders)}, ensure_ascii=False)


def response(
    response_id: int, body: str | None, minute: int = 0, status_code: int | None = 200
) -> dict:
    return {
        "response_id": response_id,
        "fetched_at": START + timedelta(minutes=minute),
        "endpoint_url": "https://shop.invalid/orders",
        "status_code": status_code,
        "body": body,
    }


def order_row(order_id=1, **fields) -> dict:
    features = {
        "order_day_name": "Saturday",
        "is_first_order": 0,
        "order_time_category": "morning",
    }
    return (
        raw_order(order_id)
        | features
        | {"total_products": 1, "ingested_at": START}
        | fields
    )


def line_row(order_id=1, product_id=10, **fields) -> dict:
    ids = {"order_id": order_id, "user_id": 1, "product_id": product_id}
    return raw_line() | ids | {"is_reordered": 0, "ingested_at": START} | fields


def table(schema: StructType, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows) -> DataFrame:
    return spark.createDataFrame(table(schema, rows), schema)


def write_data_folder(data_dir: Path, **rows: list[dict]) -> str:
    """Write each dataset as Parquet and return the directory path. Omitted datasets are written empty."""
    for name, schema in datasets.SCHEMAS.items():
        pq.write_table(
            table(schema, rows.get(name, [])),
            datasets.dataset_path(str(data_dir), name),
        )
    return str(data_dir)


_NAMES = [
    "Milk",
    "MILK",
    " Milk\xa0",
    "Crème",
    "Crème",
    "豆腐 🌱",
    "Ａpple",
    '9" Pie: 2\\1',
    "​",
    "a\nb",
]
_BLANKS = [None, "", " ", "\t　", "\x1c\x85"]
_CATEGORIES = ["dairy", "dairy", "produce", "Produce", " bakery ", "unknown", "(all)"]


def _make_edge_case_snapshot(rng: random.Random) -> tuple[list[dict], list[dict]]:
    """Generate a skewed snapshot: one customer has a third of the orders and one order a third of the lines."""
    choice = rng.choice
    orders, lines = [], []
    for order_id in [0, -5, 2**32 - 1, *range(1, 240)]:
        user_id = choice([7, 7, 7, 7, 0, -1, *rng.sample(range(10, 30), 6)])
        header = {
            "user_id": user_id,
            "order_number": choice([0, 2**32 - 1, *range(1, 20)]),
        }
        for _ in range(choice([0, 1, 1, 1, 1, 1, 2, 3]) if order_id != 1 else 30):
            if "order_dow" not in header or rng.random() < 0.3:
                header |= {
                    "order_dow": choice([0, 0, 1, 5, 6, 9, -1]),
                    "order_day_name": choice(
                        ["Saturday", "Saturday", "Sunday", "unknown"]
                    ),
                    "order_hour_of_day": choice([*range(8, 14), 0, 99]),
                    "days_since_prior_order": choice(
                        [0.0, -1.0, 0.5, 7.0, 7.5, 14.0, 30.0, 30.5, 2.1]
                    ),
                    "eval_set": choice(
                        ["prior"] * 8 + ["train", "test", " train ", "Test"]
                    ),
                    "total_products": rng.randrange(9),
                    "is_first_order": choice([0, 0, 0, 1, 2]),
                    "order_time_category": choice(
                        ["morning", "night", "unknown", "Night"]
                    ),
                }
            orders.append(
                order_row(
                    order_id,
                    ingested_at=START + timedelta(minutes=choice([0, 10])),
                    **header,
                )
            )
        for position in range(choice([0, 1, 4, 6, 8, 12]) if order_id != 1 else 700):
            product_id = choice(
                [0, -3, 2**32 - 1, *[*range(1, 6)] * 6, *rng.sample(range(6, 60), 9)]
            )
            line = line_row(
                order_id,
                product_id,
                user_id=user_id if rng.random() < 0.97 else 99,
                product_name=_NAMES[(product_id + choice([0, 0, 1])) % len(_NAMES)],
                department=_CATEGORIES[
                    (product_id + choice([0, 0, 1])) % len(_CATEGORIES)
                ],
                aisle=choice(["cooler", "cooler", "shelf", "unknown"]),
                add_to_cart_order=choice([position % 12 + 1] * 6 + [0, 1, -1]),
                reordered=choice([0, 1, 1, 2]),
                is_reordered=choice([0, 1]),
            )
            lines += [
                line | {"ingested_at": START + timedelta(minutes=copy_index)}
                for copy_index in range(choice([1] * 9 + [2]))
            ]
    return orders, lines


def _make_edge_case_order(rng: random.Random) -> dict:
    choice = rng.choice

    def make_line() -> dict:
        return raw_line(
            choice(_NAMES * 2 + _BLANKS),
            product_id=choice([None, *range(1, 9)]),
            aisle=choice(["cooler", " shelf", *_BLANKS]),
            department=choice(_CATEGORIES + _BLANKS),
            add_to_cart_order=choice([None, 1, 2, 3]),
            reordered=choice([None, 0, 1, 1, 2] * 20 + [300]),
        )

    return raw_order(
        choice([None, 0, *[1] * 12, *rng.sample(range(200, 280), 24)] * 2 + [-1]),
        *(make_line() for _ in range(rng.randrange(5))),
        user_id=choice([None, 0, 7, 7, 7, 11, 12, 13, 14]),
        order_number=choice([None, 1, 2, 3, 40]),
        order_dow=choice([None, *range(8)]),
        order_hour_of_day=choice([None, 4, 5, 11, 12, 16, 17, 20, 21, 24]),
        days_since_prior_order=choice([None, 0.0, -1.0, 0.1, 7.0, 1e-60]),
        eval_set=choice([None, "", "prior", " train "]),
    )


def make_edge_case_deliveries(rng: random.Random) -> list[dict]:
    """Generate replays, unchanged and changed redeliveries, late-arriving rows and nulls in all nullable fields."""
    rows, order = [], _make_edge_case_order(rng)
    for index in range(1, 200):
        if rng.random() < 0.8:
            order = _make_edge_case_order(rng)
            order["products"] = rng.choice(
                [order["products"]] * 6 + [None, [None, *order["products"]]]
            )
        minute = (index // 10 - rng.choice([0, 0, 0, 9])) * 10 + rng.choice(
            [0, 0, 0, 3]
        )
        rows += [delivery(index * 9001, minute, order)] * (
            60 if index == 50 else rng.choice([1, 1, 1, 2])
        )
    return rng.sample(rows, len(rows))


def make_edge_case_documents(rng: random.Random) -> list[str]:
    """Generate loosely typed JSON payloads, some deliberately malformed."""
    payloads = [
        "",
        "17",
        "null",
        "{}",
        "[]",
        "[3]",
        '{"orders":null}',
        '{"orders":[]}',
        "<p>Down</p>",
        '{"orders":[{',
    ]
    mixed_type_values = [
        "7",
        " 7 ",
        "+7",
        3.7,
        -0.5,
        True,
        False,
        [],
        {},
        "",
        "3.7",
        "abc",
        [2],
        256,
        2**32,
    ]
    for _ in range(70):
        orders = [_make_edge_case_order(rng) for _ in range(rng.randrange(1, 4))]
        record = rng.choice([orders[0], *orders[0]["products"]])
        if rng.random() < 0.6:
            key = rng.choice(list(record))
            record[key] = rng.choice(mixed_type_values)
        record.pop(rng.choice(list(record)))
        payloads.append(
            make_orders_json(*orders)
            if rng.random() < 0.8
            else json.dumps(orders, indent=2)
        )
    return payloads + payloads[-3:]


def make_edge_case_datasets(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    orders, lines = _make_edge_case_snapshot(rng)
    payloads = make_edge_case_documents(rng)
    bodies = [None, *payloads]
    status_codes = [200] * 12 + [204, 399, 400, 503, None]
    suffixes = [".json"] * 12 + [".JSON", ".json.tmp", " 100%+é.json"]
    return {
        datasets.ORDERS: orders,
        datasets.LINES: lines,
        datasets.DELIVERIES: make_edge_case_deliveries(rng),
        datasets.RESPONSES: [
            *(
                response(index, body, rng.randrange(6) * 10, rng.choice(status_codes))
                for index, body in enumerate(bodies)
            ),
            response(1000, make_orders_json(raw_order()), minute=90, status_code=500),
        ],
        datasets.STAGED_FILES: [
            {
                "file_name": f"orders_{index}{rng.choice(suffixes)}",
                "written_at": START + timedelta(hours=index % 20),
                "file_text": payload,
            }
            for index, payload in enumerate(payloads)
        ],
    }
