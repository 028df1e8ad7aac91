"""The order and line tables that every load writes and every report reads."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from basketry.schemas import LINE_TABLE_SCHEMA, ORDER_TABLE_SCHEMA


class TableSpec(NamedTuple):
    """The name, schema, sort key and comment of a snapshot table."""

    name: str
    schema: StructType
    sort_key: tuple[str, str]
    comment: str


ORDERS = TableSpec(
    "orders", ORDER_TABLE_SCHEMA, ("user_id", "order_id"), "One row per loaded order"
)
LINES = TableSpec(
    "order_products",
    LINE_TABLE_SCHEMA,
    ("order_id", "product_id"),
    "One row per basket line",
)
TABLES = (ORDERS, LINES)


class Snapshot(NamedTuple):
    """The order table and the line table, as of one load."""

    orders: DataFrame
    lines: DataFrame

    def tables(self) -> list[tuple[TableSpec, DataFrame]]:
        """Return a (spec, DataFrame) pair for each table."""
        return list(zip(TABLES, self))

    def union(self, other: "Snapshot") -> "Snapshot":
        """Union each table with the corresponding table in `other`."""
        return Snapshot(
            self.orders.unionByName(other.orders), self.lines.unionByName(other.lines)
        )

    def stacked(self) -> DataFrame:
        """Union both tables into one DataFrame with a `table_name` column, filling missing columns with null."""
        orders, lines = (
            df.withColumn("table_name", lit(spec.name)) for spec, df in self.tables()
        )
        order_columns = [
            name for name in ORDER_TABLE_SCHEMA.names if name != "ingested_at"
        ]
        line_columns = [
            name for name in self.lines.columns if name not in order_columns
        ]
        return orders.unionByName(lines, allowMissingColumns=True).select(
            "table_name", *order_columns, *line_columns
        )
