"""Inspect the physical file layout of the stored tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, regexp_extract

from basketry.snapshot import Snapshot, TableSpec

# Spark part-file names contain the writing task's number and a per-task file counter.
_PART_FILE_PATTERN = r"^part-(\d+)-.*[-.]c(\d+)\."


def _runs(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Return the row index range for each value of the leading sort column in each file."""
    lead_col, minor_col = spec.sort_key
    indexed = df.select(
        lead_col, minor_col, "_metadata.file_name", "_metadata.row_index"
    )
    return indexed.groupBy(
        lit(spec.name).alias("table_name"), "file_name", col(lead_col).alias("lead_key")
    ).agg(
        count("*").alias("row_count"),
        F.min("row_index").alias("first_index"),
        F.max("row_index").alias("last_index"),
        min_by(minor_col, "row_index").alias("first_minor_key"),
        max_by(minor_col, "row_index").alias("last_minor_key"),
    )


def get_key_positions(snapshot: Snapshot) -> DataFrame:
    """Return the 1-based row range of each customer in the order table and each order in the line table.

    Positions come from file metadata rather than from re-sorting, so they show whether a key's rows are
    physically contiguous. The only window function runs over one row per file.
    """
    order_ranges, line_ranges = (_runs(spec, df) for spec, df in snapshot.tables())
    key_ranges = order_ranges.unionByName(line_ranges)
    file_sequence = [
        regexp_extract("file_name", _PART_FILE_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    ]
    cumulative_rows = F.sum("file_rows").over(
        Window.partitionBy("table_name").orderBy(*file_sequence, "file_name")
    )
    file_offsets = (
        key_ranges.groupBy("table_name", "file_name")
        .agg(F.sum("row_count").alias("file_rows"))
        .select(
            "table_name",
            "file_name",
            (cumulative_rows - col("file_rows") + 1).alias("file_start"),
        )
    )
    file_start = col("file_start")
    return (
        key_ranges.join(file_offsets, ["table_name", "file_name"])
        .groupBy("table_name", "lead_key")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min(file_start + col("first_index")).alias("first_position"),
            F.max(file_start + col("last_index")).alias("last_position"),
            min_by("first_minor_key", file_start).alias("first_minor_key"),
            max_by("last_minor_key", file_start).alias("last_minor_key"),
        )
    )
