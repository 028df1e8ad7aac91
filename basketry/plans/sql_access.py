"""The snapshot for analysts who write SQL: `<database>.orders` and `<database>.order_products`."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from basketry.snapshot import TABLES, Snapshot
from basketry.sources.datasets import snapshot_paths
from basketry.storage import catalog
from basketry.storage.scratch import scratch_path
from basketry.storage.warehouse import DEFAULT_DATABASE

_ROUND_EVEN_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION round_even(value DOUBLE, places INT) RETURNS DOUBLE
COMMENT 'Rounds half to even, as the reports do'
RETURN rint(value * pow(10, places)) / pow(10, places)
"""


def register_snapshot_views(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE
) -> None:
    """Register a data folder's snapshot as views named after the tables. Loads use `Warehouse.register` instead."""
    catalog.create_database(spark, database, scratch_path(spark, "database"))
    for spec, location in zip(TABLES, snapshot_paths(spark, data_dir), strict=True):
        catalog.create_view(
            spark, catalog.qualified(database, spec.name), spec.schema.names, location
        )


def read_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> Snapshot:
    """Read both tables from the catalog. Names are resolved eagerly, so a later load does not affect the result."""
    return Snapshot(
        *(spark.table(catalog.qualified(database, spec.name)) for spec in TABLES)
    )


def run_query(
    spark: SparkSession, query: str, parameters: dict[str, Any] | None = None
) -> DataFrame:
    """Run an ad hoc query, with support for `:name` parameters and the `round_even(value, places)` function.

    The SQL is wrapped in parentheses, where Spark accepts only queries, so an accidental DROP or INSERT is
    rejected instead of modifying a published table.
    """
    if "round_even" in query.lower():
        spark.sql(_ROUND_EVEN_DDL)
    return spark.sql(f"({query.strip().rstrip(';')}\n)", args=parameters)
