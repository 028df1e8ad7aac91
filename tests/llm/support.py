"""Helpers for testing the text operators on small DataFrames. All text is synthetic."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketry.sources.datasets import dataset_path
from tests.support import collect_tuples

DOCS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ba ko mi tu ren sol vi dak lo pe shi gar".split()


def make_clean_text(seed: int, num_words: int = 80) -> str:
    """Generate text that passes every quality rule and shares no phrase with text from another seed."""
    rng = random.Random(seed)
    words = (
        (
            rng.choice(["the", "of", "and"])
            if i % 5 == 0
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for i in range(num_words)
    )
    return " ".join(words)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("extra") for name in [*column_names.split(), "a.b"]}
    )


def sorted_rows(rows) -> list[tuple]:
    """Sort rows for order-independent comparison, preserving duplicates and nulls."""
    return sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=repr)


def query_rows(data_dir: str, sql: str, *datasets: str) -> list[tuple]:
    """Run a DuckDB query over the named datasets in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for name in datasets:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{dataset_path(data_dir, name)}'"
            )
        return connection.sql(sql).fetchall()
