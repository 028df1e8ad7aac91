"""Clean nested orders and derive their features in a single projection, with no shuffle or Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, size, struct, transform

from basketry.functions import features
from basketry.functions.numbers import coalesce_zero
from basketry.functions.text import is_not_blank, default_if_empty, trim_whitespace
from basketry.schemas import (
    CLEAN_ORDER_SCHEMA,
    DEFAULT_EVAL_SET,
    ORDER_GAP_COLUMN,
    RAW_LINE_SCHEMA,
    RAW_ORDER_SCHEMA,
    TEXT,
)

_NUMERIC_ORDER_COLUMNS = (
    "order_id",
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    ORDER_GAP_COLUMN,
)


def is_named(line: Column) -> Column:
    """Return true if the line has a non-blank product name, otherwise false or null."""
    return is_not_blank(line["product_name"])


def filter_named_lines(products: Column) -> Column:
    """Keep the lines that have a product name, preserving their order. A null basket is treated as empty."""
    return F.filter(coalesce(products, array()), is_named)


def basket_size(products: Column) -> Column:
    """Count the lines in a basket that have a product name."""
    return size(filter_named_lines(products)).cast("bigint")


def _clean_line_fields(line: Column) -> list[Column]:
    # Defaults are applied before trimming, so a whitespace-only category stays empty until the line is stored.
    values = {
        field.name: (
            trim_whitespace(default_if_empty(line[field.name]))
            if field.dataType == TEXT
            else coalesce_zero(line[field.name])
        )
        for field in RAW_LINE_SCHEMA
    }
    values["is_reordered"] = features.reorder_flag(values["reordered"])
    return [value.alias(name) for name, value in values.items()]


def clean_fields(order: Column | DataFrame) -> list[Column]:
    """Build the `CLEAN_ORDER_SCHEMA` columns from a raw order, given as a struct column or a DataFrame."""
    values = {name: coalesce_zero(order[name]) for name in _NUMERIC_ORDER_COLUMNS}
    values |= {
        "eval_set": default_if_empty(order["eval_set"], DEFAULT_EVAL_SET),
        "total_products": basket_size(order["products"]),
        "order_day_name": features.day_name(values["order_dow"]),
        "is_first_order": features.first_order_flag(values[ORDER_GAP_COLUMN]),
        "order_time_category": features.time_category(values["order_hour_of_day"]),
        "products": transform(
            filter_named_lines(order["products"]),
            lambda line: struct(*_clean_line_fields(line)),
        ),
    }
    return [values[name].alias(name) for name in CLEAN_ORDER_SCHEMA.names]


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Clean each raw order: fill in defaults, drop lines without a product name and add derived features.

    Columns outside the order schemas, such as `delivery_id`, are passed through as the leading columns.
    """
    passthrough_cols = [
        name
        for name in raw_orders.columns
        if name not in {*RAW_ORDER_SCHEMA.names, *CLEAN_ORDER_SCHEMA.names}
    ]
    return raw_orders.select(*passthrough_cols, *clean_fields(raw_orders))


def clean_lines(raw_orders: DataFrame) -> DataFrame:
    """Return one cleaned row per line with a product name, with the unchanged order columns first.

    This is equivalent to cleaning the baskets and then exploding them, but benefits from code generation, which
    Spark does not apply inside higher-order array functions.
    """
    line = col("_line")
    lines = raw_orders.withColumn("_line", explode("products")).filter(is_named(line))
    return lines.select(*raw_orders.drop("products").columns, *_clean_line_fields(line))
