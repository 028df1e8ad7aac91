"""Tests that filtering documents by key selects the same rows under every join strategy."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from basketry.llm import bloom, corpus
from basketry.storage.scratch import materialize
from tests.llm.support import (
    DOCS_SCHEMA,
    sorted_rows,
    make_clean_text,
    with_extra_columns,
)
from tests.support import physical_plan, settings


@pytest.fixture(scope="module")
def many_docs(spark):
    return materialize(
        spark.range(200_000).selectExpr(
            "id AS doc_id", "concat('text ', id % 7) AS text"
        ),
        "docs",
    )


@pytest.mark.parametrize(
    ("broadcast_rows", "sieved_keys"), [(99, 99), (-1, 99), (-1, -1)]
)
def test_join_strategies_agree_on_edge_case_rows(
    spark, monkeypatch, broadcast_rows, sieved_keys
):
    monkeypatch.setattr(corpus, "SIEVED_KEYS", sieved_keys)
    matched_rows = [
        (1, "a"),
        (1, "a"),
        (None, "b"),
        (2, None),
        (3, make_clean_text(0, 20_000)),
    ]
    unmatched_rows = [(1, "b"), (None, None), (None, "a"), (2, ""), (4, "a"), (4, "a")]
    docs_df = with_extra_columns(
        spark.createDataFrame(matched_rows + unmatched_rows, DOCS_SCHEMA),
        "row_key hash",
    )
    keys_df = corpus.select_keyed_texts(
        spark.createDataFrame(matched_rows, DOCS_SCHEMA)
    )
    for filter_fn, expected in (
        (corpus.rows_with, matched_rows),
        (corpus.rows_without, unmatched_rows),
    ):
        result_df = filter_fn(docs_df, keys_df, broadcast_rows)
        assert result_df.dtypes == docs_df.dtypes and sorted_rows(
            result_df.select("doc_id", "text")
        ) == sorted_rows(expected)
    assert corpus.rows_without(
        docs_df, keys_df.limit(0), broadcast_rows
    ).count() == len(matched_rows + unmatched_rows)


def test_only_bloom_filter_matches_are_shuffled(spark, many_docs, monkeypatch):
    """Four bits per key gives a false positive rate of about 15%, and the join must retain those rows."""
    monkeypatch.setattr(bloom, "_MAX_ADDRESS_BITS", 18)
    keys_df = corpus.select_keyed_texts(many_docs.filter("doc_id % 3 = 0"))
    unmatched_df = many_docs.filter("doc_id % 3 > 0")
    false_positive_count = unmatched_df.filter(
        corpus._might_match_keys(unmatched_df, keys_df, keys_df.count())
    ).count()
    assert 0.1 < false_positive_count / unmatched_df.count() < 0.2
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = corpus.rows_without(many_docs, keys_df, broadcast_rows=0)
        unshuffled_plan, shuffled_plan = physical_plan(result_df).split("SortMergeJoin")
        totals = [
            df.agg(count("*"), F.sum("doc_id")).first()
            for df in (result_df, unmatched_df)
        ]
    assert totals[0] == totals[1]
    assert "FileScan" in unshuffled_plan and "Exchange" not in unshuffled_plan
    assert (
        shuffled_plan.index("Exchange")
        < shuffled_plan.index("ArrowEvalPython")
        < shuffled_plan.index("FileScan")
    )
