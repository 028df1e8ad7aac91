"""Column expressions shared by the text operators."""

import json
from collections.abc import Callable, Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, StructType


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with the replacement character."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_non_empty(text: Column, pattern: str) -> Column:
    """Split text on a regex pattern and drop empty strings."""
    return array_remove(split(text, pattern), "")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once wherever the optimiser moves the expression.

    Otherwise, an expression captured by an array function's lambda is re-evaluated for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def sequence_from_one(stop: Column) -> Column:
    """Return the integers from 1 to `stop` inclusive, or an empty array if `stop` is less than 1."""
    return when(stop >= 1, sequence(lit(1), stop)).otherwise(array().cast("array<int>"))


def word_ngrams(words: Column, n: Column | int) -> Column:
    """Return all word n-grams, joined by spaces. `words` should be a materialized column or a value from `bind`."""
    return transform(
        sequence_from_one(size(words) - n + 1),
        lambda start: array_join(F.slice(words, start, n), " "),
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a small parameter table in the query plan, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )
