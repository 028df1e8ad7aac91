"""Lenient JSON parsing: example cases, and generated documents checked against a pure Python reference parser."""

import json
import re
import time

import pytest
from hypothesis import strategies as st
from pyspark.sql.types import ArrayType

from basketry import schemas
from basketry.plans.load import validate_files
from tests import made_up


def test_large_document_is_fully_parsed_in_linear_time(spark):
    def time_validation(order_count):
        text = json.dumps(
            [
                {"order_id": order_id, "eval_set": "x" * 200}
                for order_id in range(order_count)
            ]
        )
        files = made_up.make_df(
            spark,
            schemas.STAGED_FILE_SCHEMA,
            [{"file_name": "long.json", "file_text": text}],
        )
        start_time = time.monotonic()
        assert tuple(validate_files(files).first()) == (
            "long.json",
            "ok",
            "array",
            order_count,
            0,
        )
        return time.monotonic() - start_time

    assert 30 * time_validation(10_000) > time_validation(100_000)


UNREADABLE = None
EDGE_CASE_VALUES = [
    None,
    True,
    False,
    0,
    0.0,
    "",
    [],
    {},
    [1],
    {"a": 1},
    "x",
    "NaN",
    "1d",
    " 8",
    "2.5",
    -1,
    300,
]


def read_value(value, data_type, is_staged):
    if data_type == schemas.DOUBLE and not is_staged and value in ("", [], {}):
        return UNREADABLE
    if not value:
        return "" if data_type == schemas.TEXT else 0
    if data_type == schemas.TEXT:
        return value if isinstance(value, str) else UNREADABLE
    pattern, convert = (
        (r" *-?\d+(\.\d+)? *", float)
        if data_type == schemas.DOUBLE
        else (r" *[+-]?\d+ *", int)
    )
    is_numeric = isinstance(value, int | float) or (
        isinstance(value, str) and re.fullmatch(pattern, value)
    )
    return convert(value) if is_numeric else UNREADABLE


def read_records(items, schema, is_staged, errors):
    if not (isinstance(items, list) and all(isinstance(item, dict) for item in items)):
        errors.add("malformed")
        return []
    records = []
    for item in items:
        record, record_errors = {}, set()
        for field in schema:
            if isinstance(field.dataType, ArrayType):
                record[field.name] = read_records(
                    item.get(field.name, []),
                    field.dataType.elementType,
                    is_staged,
                    errors,
                )
                continue
            record[field.name] = value = read_value(
                item.get(field.name), field.dataType, is_staged
            )
            if value is UNREADABLE:
                record_errors.add("bad_value")
            elif (
                field.dataType in schemas.MAX_STORED_VALUES
                and not 0 <= value <= schemas.MAX_STORED_VALUES[field.dataType]
            ):
                record_errors.add("out_of_range")
        name = record.get("product_name", "an order")
        if is_staged or name is UNREADABLE or name.strip():
            errors |= record_errors
        records.append(record)
    return records


def records_strategy(schema):
    edge_cases = st.sampled_from(EDGE_CASE_VALUES)
    strategies_by_type = {
        schemas.TEXT: st.text(max_size=3),
        schemas.DOUBLE: st.floats(-9, 99),
    }

    def value_strategy(data_type):
        typical = (
            records_strategy(data_type.elementType)
            if isinstance(data_type, ArrayType)
            else strategies_by_type.get(data_type, st.integers(0, 255))
        )
        return st.integers(0, 9).flatmap(lambda n: edge_cases if n == 5 else typical)

    return st.lists(
        st.fixed_dictionaries(
            {}, optional={f.name: value_strategy(f.dataType) for f in schema}
        ),
        max_size=2,
    )
