"""Register stored tables in the Spark SQL catalog under database-qualified names."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

_NOW_IN_UTC = "convert_timezone('UTC', localtimestamp())"


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(*parts: str) -> str:
    """Return a backtick-quoted, dot-separated identifier that is safe to interpolate into SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _column_definition(field: StructField) -> str:
    definition = f"{qualified(field.name)} {field.dataType.simpleString()}"
    if field.name == "ingested_at":
        definition += f" DEFAULT {_NOW_IN_UTC}"
    if comment := field.metadata.get("comment"):
        definition += f" COMMENT {_quote_string_literal(comment)}"
    return definition


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {qualified(database)} LOCATION {_quote_string_literal(location)}"
    )


def register_external_table(
    spark: SparkSession, name: str, schema: StructType, location: str, comment: str
) -> None:
    """Create an external Parquet table under a qualified name, or update its location if it already exists."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_string_literal(location)}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(map(_column_definition, schema))}) "
            f"USING parquet COMMENT {_quote_string_literal(comment)} LOCATION {_quote_string_literal(location)}"
        )


def create_view(
    spark: SparkSession, name: str, columns: list[str], location: str
) -> None:
    """Create or replace a read-only view, under a qualified name, over the Parquet files at `location`."""
    source = qualified("parquet", location)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(map(qualified, columns))} FROM {source}"
    )
