"""Helpers for comparing Spark results with DuckDB SQL and inspecting query plans."""

import math
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from basketry.sources import datasets


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in datasets.SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{datasets.dataset_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sql_tuples(data_dir: str, sql: str) -> list[tuple]:
    return collect_tuples(run_sql(data_dir, sql))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _columns(table: pa.Table) -> list[tuple]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else field.type)
        for field in table.schema
    ]


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the SQL result. If `ordered`, also check row order."""
    tables = result_df.toArrow(), run_sql(data_dir, sql)
    assert _columns(tables[0]) == _columns(
        tables[1]
    ), f"{tables[0].schema}\n!=\n{tables[1].schema}"
    actual, expected = (
        (
            collect_tuples(table)
            if ordered
            else sorted(collect_tuples(table), key=_sort_key)
        )
        for table in tables
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
