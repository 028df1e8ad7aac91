"""Deduplication shuffles only the rows that may have duplicates."""

from basketry.quality import repair
from basketry.sources.datasets import read_snapshot
from basketry.storage.scratch import materialize


def test_unique_lines_skip_aggregation_and_materialization(
    spark, sample_dir, warehouse, monkeypatch
):
    materialized = {}

    def materialize_spy(df, label):
        materialized[label] = table = materialize(df, label)
        return table

    monkeypatch.setattr(repair, "materialize", materialize_spy)
    lines = repair.deduplicate(read_snapshot(spark, sample_dir), warehouse).lines
    assert (
        materialized["order_products"].filter("copies = 1").count()
        < lines.count() / 100
    )
