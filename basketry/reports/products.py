"""Reports on the line table: sales volume and reorder rates.

Lines have no quantity, so "sold" means a line count. Products are grouped by name, not by id.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, row_number

from basketry.functions.numbers import percent, round_even
from basketry.reports.counting import count_by, count_by_descending

_PRODUCT = ["product_name", "department"]
_CATEGORY_COLUMNS = (
    "product_category",
    "total_items_purchased",
    "total_reordered",
    "reorder_rate_pct",
)


def _aggregate_sales(
    lines: DataFrame, keys: list[str], reorder_column: str = "is_reordered"
) -> DataFrame:
    return count_by(lines, keys, "total_items", reordered_items=F.sum(reorder_column))


def _sum_sales_by_department(sales: DataFrame) -> DataFrame:
    return sales.groupBy("department").agg(
        *(F.sum(name).alias(name) for name in ("total_items", "reordered_items"))
    )


def _get_best_sellers(sales: DataFrame, limit: int) -> DataFrame:
    counts = sales.select(*_PRODUCT, col("total_items").alias("total_ordered"))
    return counts.orderBy(desc("total_ordered"), *_PRODUCT).limit(limit)


def _get_department_volumes(department_sales: DataFrame) -> DataFrame:
    counts = department_sales.select(
        "department", col("total_items").alias("total_products_sold")
    )
    return counts.orderBy(desc("total_products_sold"), "department")


def _compute_reorder_rates(department_sales: DataFrame, places: int = 2) -> DataFrame:
    rate = percent(col("reordered_items"), col("total_items"), places)
    return department_sales.withColumn("reorder_rate_pct", rate).orderBy(
        desc("reorder_rate_pct"), "department"
    )


def per_product_sales(lines: DataFrame) -> DataFrame:
    """Aggregate `total_items` and `reordered_items` by product name and department."""
    return _aggregate_sales(lines, _PRODUCT)


def build_sales_reports(sales: DataFrame, limit: int = 10) -> dict[str, DataFrame]:
    """Build three reports, keyed by name, from `per_product_sales` so they can share one scan of the lines."""
    department_sales = _sum_sales_by_department(sales)
    return {
        "top_products": _get_best_sellers(sales, limit),
        "department_volume": _get_department_volumes(department_sales),
        "category_reorder_rate": _compute_reorder_rates(department_sales).toDF(
            *_CATEGORY_COLUMNS
        ),
    }


def top_products(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most ordered products."""
    return _get_best_sellers(per_product_sales(lines), limit)


def top_products_with_reorders(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most ordered products with their aisle and the sum of the raw `reordered` flag."""
    keys = ["product_name", "department", "aisle"]
    return count_by_descending(
        lines, keys, "frekuensi_dipesan", total_reorder=F.sum("reordered")
    ).limit(limit)


def first_in_cart_products(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the products most often added to the cart first."""
    first_lines = lines.filter(col("add_to_cart_order") == 1)
    return count_by_descending(
        first_lines, ["product_name", "department"], "times_added_first"
    ).limit(limit)


def top_aisles(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top aisles by line count. An aisle name shared by two departments counts as two aisles."""
    return count_by_descending(lines, ["aisle", "department"], "total_items").limit(
        limit
    )


def department_volume(lines: DataFrame) -> DataFrame:
    """Count lines sold per department, highest first."""
    return _get_department_volumes(_aggregate_sales(lines, ["department"]))


def per_department_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines, reorder rate and distinct orders and products per department. Spark prunes unused columns."""
    return count_by(
        lines,
        ["department"],
        "total_items",
        reorder_rate_pct=percent(F.sum("is_reordered"), count("*"), 1),
        total_orders=count_distinct("order_id"),
        unique_products=count_distinct("product_id"),
    )


def top_departments(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top departments by line count, with their distinct order counts."""
    department_totals = per_department_totals(lines).select(
        "department", "total_items", "total_orders"
    )
    top_totals = department_totals.orderBy(desc("total_items"), "department").limit(
        limit
    )
    return top_totals.toDF("department", "total_items_ordered", "jumlah_order")


def department_reorder_rate(lines: DataFrame) -> DataFrame:
    """Return the percentage of each department's lines that are reorders, highest first."""
    return _compute_reorder_rates(_aggregate_sales(lines, ["department"]))


def category_reorder_rate(lines: DataFrame) -> DataFrame:
    """Return `department_reorder_rate` with the dashboard's column names."""
    return department_reorder_rate(lines).toDF(*_CATEGORY_COLUMNS)


def department_raw_reorder_rate(lines: DataFrame) -> DataFrame:
    """Compute the reorder rate from the raw `reordered` flag. The flag can exceed 1, so the rate can exceed 100."""
    output_columns = (
        "department",
        "total_ordered",
        "total_reordered",
        "reorder_rate_pct",
    )
    return _compute_reorder_rates(
        _aggregate_sales(lines, ["department"], "reordered"), places=1
    ).toDF(*output_columns)


def cart_position_by_department(lines: DataFrame) -> DataFrame:
    """Return the average cart position per department. Planned purchases are added early, impulse purchases late."""
    avg_position = round_even(avg("add_to_cart_order"), 2)
    department_stats = count_by(
        lines, ["department"], "total_items", avg_cart_position=avg_position
    )
    return department_stats.orderBy("avg_cart_position", "department")


def department_profile(lines: DataFrame) -> DataFrame:
    """Rank departments by line count, with their reorder rate and distinct order and product counts."""
    # The unpartitioned window processes only one row per department.
    rank = row_number().over(Window.orderBy(desc("total_items"), "department"))
    return (
        per_department_totals(lines)
        .select(rank.cast("bigint").alias("dept_rank"), "*")
        .orderBy("dept_rank")
    )
