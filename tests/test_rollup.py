"""The category rollup scales its partition count with the input, keeping partition size bounded."""

import math
import re

from basketry.insights.categories import category_rollup
from basketry.operators import partitioning
from basketry.operators.grouping import distinct_by_key
from basketry.sources.datasets import read_lines
from basketry.statements import get_statement
from tests.support import assert_matches_sql, physical_plan, collect_tuples


def test_orders_and_customers_are_each_shuffled_once_into_bounded_partitions(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(partitioning, "HELD_ROWS", 2000)
    lines = read_lines(spark, sample_dir)
    num_partitions = max(
        math.ceil(lines.count() / 2000), spark.sparkContext.defaultParallelism
    )
    rollup_df = category_rollup(lines)
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*(order_id|user_id).*, (\d+)\)",
        physical_plan(rollup_df),
    )
    assert shuffles == [
        ("order_id", str(num_partitions)),
        ("user_id", str(num_partitions)),
    ]
    assert_matches_sql(rollup_df, sample_dir, get_statement("category_rollup"))


def test_preaggregating_hot_keys_preserves_distinct_rows(spark):
    key_expr = "CASE WHEN id < 2000 THEN 1 WHEN id < 2900 THEN id % 300 END AS key"
    df = spark.range(3000).selectExpr(key_expr, "id % 7 AS part")
    result = collect_tuples(distinct_by_key(df, "key", hot_rows=100))
    assert len(result) == len(set(result)) and set(result) == set(collect_tuples(df))
