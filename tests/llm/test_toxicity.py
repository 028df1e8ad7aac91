"""The toxic text in these tests is synthetic."""

import numpy as np
import pytest

from basketry.llm.corpus import read_dataset
from basketry.llm.label_model import fit_label_model
from basketry.llm.queries import toxicity_scores
from basketry.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    DOCS_SCHEMA,
    documents,
    make_clean_text,
    with_extra_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
XFAIL_GARBLED_RECALL = pytest.mark.xfail(
    reason="recall is 0.93: some garbled documents are labelled toxic although the garbling took all their insults",
    raises=AssertionError,
)


@pytest.fixture(scope="module")
def held_out(spark, large_dir):
    return (
        toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(read_dataset(spark, large_dir, "labels"), "doc_id")
    )


@pytest.mark.parametrize(
    "among",
    [
        pytest.param("quality = 1", id="legible"),
        pytest.param("true", id="all", marks=XFAIL_GARBLED_RECALL),
    ],
)
def test_held_out_precision_and_recall_meet_thresholds(held_out, among):
    scored_df = held_out.filter(among)
    true_positives, predicted_positives, actual_positives = scored_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.95 * predicted_positives
        and true_positives >= 0.95 * actual_positives > 50
    )


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.25
    vote_rates = np.array([[0.02, 0.05, 0.03, 0.04, 0.3], [0.7, 0.6, 0.5, 0.8, 0.5]])
    independent_votes = (
        rng.random((len(true_labels), 5)) < vote_rates[true_labels.astype(int)]
    )
    all_votes = np.column_stack(
        [
            independent_votes,
            independent_votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02),
        ]
    )
    vote_patterns, counts = np.unique(all_votes, axis=0, return_counts=True)
    model = fit_label_model(vote_patterns, counts, np.full(len(vote_patterns), np.nan))
    assert abs(model.prior - 0.25) < 0.03
    assert model.parents[5] == 4 or model.parents[4] == 5
    true_accuracies = true_labels @ all_votes.astype(int) / all_votes.sum(axis=0)
    assert np.allclose(
        model.accuracies(vote_patterns, counts), true_accuracies, atol=0.05
    )


def test_classifier_learns_term_not_covered_by_labelling_functions(spark):
    insults = ["idiot and loser", "stupid trash", "pathetic scum"]
    toxic_texts = [
        f"{make_clean_text(n, 30)} {insults[n % 3]} zorblax {make_clean_text(-n, 30)}"
        for n in range(1, 61)
    ]
    train_df = documents(
        spark, [*toxic_texts, *(make_clean_text(n) for n in range(100, 400))]
    )
    model = fit_toxicity_model(train_df, spark.createDataFrame([], LABELS_SCHEMA))
    test_df = documents(
        spark, [f"zorblax {make_clean_text(500, 30)} zorblax", make_clean_text(501)]
    )
    slang_score, clean_score = (
        row.score for row in score_toxicity(test_df, model).orderBy("doc_id").collect()
    )
    assert slang_score > 0.3 > clean_score


def test_training_and_scoring_handle_edge_cases(spark):
    rows = [
        (
            n,
            (
                f"{make_clean_text(n)} you stupid worthless idiot"
                if n % 5 == 0
                else make_clean_text(n)
            ),
        )
        for n in range(100)
    ]
    rows += [
        (100, None),
        (101, ""),
        (None, make_clean_text(200)),
        (102, make_clean_text(201, 100_000)),
        *[(103, "stupid idiot")] * 2,
    ]
    docs_df = with_extra_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "score target votes toxic row_key"
    )
    labels_df = spark.createDataFrame(
        [(0, 1), (0, 1), (5, 1), (5, 0), (1, 0), (2, None), (None, 1), (999, 1)],
        LABELS_SCHEMA,
    )
    scored_rows = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels_df)
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert sorted(row.doc_id for row in scored_rows if row.score >= 0.3) == [
        *range(0, 100, 5),
        103,
        103,
    ]


def test_model_trained_on_empty_corpus_predicts_low_toxicity(spark):
    empty_df = spark.createDataFrame([], DOCS_SCHEMA)
    model = fit_toxicity_model(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_toxicity(empty_df, model).isEmpty()
    assert (
        score_toxicity(documents(spark, [make_clean_text(0)]), model).first().score
        < 0.3
    )
