"""Cart flow scales to more order lines by adding tasks, keeping the rows per task bounded."""

from pyspark.sql.functions import spark_partition_id

from basketry.mining import cart_flow
from basketry.operators import partitioning
from tests.support import collect_tuples


def test_rows_per_task_stay_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "HELD_ROWS", 1000)
    for line_count in (10_000, 40_000):
        steps_df = spark.range(line_count).selectExpr(
            "id DIV 5 AS group", "id % 5 AS step", "id % 97 AS node"
        )
        rows_per_task = dict(
            collect_tuples(
                cart_flow._packed_edges(steps_df).groupBy(spark_partition_id()).count()
            )
        )
        assert (
            sum(rows_per_task.values()) == line_count * 4 // 5
            and max(rows_per_task.values()) < 1200
        )
