"""Assortment analytics: the product catalog and ABC classification by sales volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from basketry.operators.ranking import rank_by_count
from basketry.operators.voting import compute_mode_by_key
from basketry.schemas import UNKNOWN
from basketry.storage.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative percentage of lines of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_CLASS = "C"


def product_catalog(lines: DataFrame) -> DataFrame:
    """Return each product's most frequent name and category, with the number of variants of each.

    Only lines with both a known department and a known aisle count toward the category.
    """
    valid_lines = lines.filter(col("product_id") != 0)
    frequencies = valid_lines.groupBy(
        "product_id", "product_name", "department", "aisle"
    ).count()
    count = col("count")
    num_variants = F.count("votes")
    name_aggs = {"line_count": F.sum("votes"), "name_variants": num_variants}
    names = compute_mode_by_key(
        frequencies, "product_id", "product_name", count, "product_name", **name_aggs
    )
    known_count = when(
        (col("department") != UNKNOWN) & (col("aisle") != UNKNOWN), count
    )
    category = struct("department", "aisle")
    categories = compute_mode_by_key(
        frequencies,
        "product_id",
        category,
        known_count,
        "category",
        category_variants=num_variants,
    )
    return (
        names.join(categories, "product_id")
        .select(
            "product_id",
            "product_name",
            "category.*",
            "line_count",
            "name_variants",
            "category_variants",
        )
        .fillna(UNKNOWN, ["department", "aisle"])
    )


def abc_classes(lines: DataFrame) -> DataFrame:
    """Rank products by lines sold and classify them by cumulative share, from core range (A) to long tail (C)."""
    sales = (
        lines.filter(col("product_id") != 0)
        .groupBy("product_id")
        .agg(F.count("*").alias("total_ordered"))
    )
    ranked = rank_by_count(
        materialize(sales, "sales"), [], "total_ordered", "product_id"
    )
    running_total = col("count_through")
    grand_total = col("count_in_all")
    preceding_total = running_total - col("total_ordered")
    cases = [
        when(preceding_total * 100 < grand_total * threshold, name)
        for name, threshold in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "product_id",
        "total_ordered",
        col("place").alias("sales_rank"),
        (running_total / grand_total).alias("cumulative_share"),
        coalesce(*cases, lit(DEFAULT_CLASS)).alias("abc_class"),
    )
