"""Flatten nested orders into the order table and the line table.

Flattening fills in missing values but never trims, drops or recomputes anything. An order that skipped
cleaning is stored as is, with its features defaulting to 0 or 'unknown'.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline
from pyspark.sql.types import StructField

from basketry.functions.numbers import coalesce_zero
from basketry.functions.text import default_if_empty
from basketry.operators.cleaning import clean_lines, clean_orders
from basketry.schemas import (
    DEFAULT_EVAL_SET,
    LINE_TABLE_SCHEMA,
    ORDER_TABLE_SCHEMA,
    TEXT,
    UNKNOWN,
)
from basketry.snapshot import Snapshot


def _stored(field: StructField, ingested_at: Column) -> Column:
    if field.name == "ingested_at":
        value = ingested_at
    elif field.dataType == TEXT:
        value = default_if_empty(
            col(field.name), DEFAULT_EVAL_SET if field.name == "eval_set" else UNKNOWN
        )
    else:
        value = coalesce_zero(field.name).cast(field.dataType.simpleString())
    return value.alias(field.name)


def order_rows(
    orders: DataFrame, ingested_at: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Project nested orders onto the order table schema, with the `carry` passthrough columns first."""
    return orders.select(
        *carry, *(_stored(field, ingested_at) for field in ORDER_TABLE_SCHEMA)
    )


def line_rows(
    lines: DataFrame, ingested_at: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Project exploded lines onto the line table schema. Each line must include its order's id columns."""
    return lines.select(
        *carry, *(_stored(field, ingested_at) for field in LINE_TABLE_SCHEMA)
    )


def flatten(orders: DataFrame, ingested_at: Column) -> Snapshot:
    """Build the order and line tables from staged orders. An empty basket produces an order row but no line rows."""
    return Snapshot(
        order_rows(orders, ingested_at),
        line_rows(orders.select("*", inline("products")), ingested_at),
    )


def clean_and_flatten(
    raw_orders: DataFrame, ingested_at: Column, carry: Sequence[str] = ()
) -> Snapshot:
    """Build the order and line tables from raw orders, as if they had been cleaned, staged and loaded."""
    return Snapshot(
        order_rows(clean_orders(raw_orders), ingested_at, carry),
        line_rows(clean_lines(raw_orders), ingested_at, carry),
    )
