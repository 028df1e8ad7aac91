"""Toxicity scoring with weak supervision.

1. Lexicon and pattern voters (labeling functions) vote on every document. Some lexicons are built in; others are
   induced from the available labels, which extends coverage to slang and other languages.
2. A label model, fitted to the votes on all documents, maps each vote pattern to a probability.
3. A logistic regression on word features is trained on these soft labels and scores each text by its words alone.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    greatest,
    least,
    length,
    lit,
    log,
    posexplode,
    struct,
    xxhash64,
)

from basketry.functions.vectors import sparse_vector
from basketry.llm.batches import Columns, map_text_column, map_batches
from basketry.llm.corpus import about, select_keyed_texts
from basketry.llm.expressions import literal_table, text_or_empty
from basketry.llm.label_model import LabelModel, fit_label_model
from basketry.llm.voters import VOTERS, LexiconVoter, Voter, find_lexicon_matches
from basketry.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    HASH_MULTIPLIER,
    shingle_hashes,
    split_words,
)
from basketry.operators.partitioning import broadcast_if_small, coalesce_by_row_count
from basketry.storage.scratch import cached, materialize

MAX_LABELLED_ROWS = 100_000
MAX_TRAINING_ROWS = 100_000
MAX_LEXICON_WORDS = 20_000
# The label model collects one row per vote pattern to the driver; this limit allows at most 2^18 patterns.
MAX_VOTERS = 18

_SIGNATURE_HASHES, _SIGNATURE_WORDS = 4, 5
_MAX_WORD_LENGTH = 64
# Thresholds on the log-likelihood ratio (natural log) of a word's toxicity rate against the base rate.
_SOME_EVIDENCE, _STRONG_EVIDENCE = 4.0, 12.0
_DENSITY_THRESHOLD = 0.004
_SMOOTHING_WORDS = 50
_POOLED_FEATURES = 3


class Lexicon(NamedTuple):
    """Words associated with toxic documents, with each word's log-likelihood ratio in `evidence`."""

    words: list[str]
    evidence: np.ndarray

    def voters(self) -> list[LexiconVoter]:
        strong_words = [
            word
            for word, evidence in zip(*self, strict=True)
            if evidence >= _STRONG_EVIDENCE
        ]
        return [
            LexiconVoter("induced_strong", strong_words),
            LexiconVoter("induced_strong_twice", strong_words, min_distinct=2),
            LexiconVoter(
                "induced_strong_dense", strong_words, min_share=_DENSITY_THRESHOLD
            ),
            LexiconVoter(
                "induced_dense",
                self.words,
                min_distinct=2,
                min_share=_DENSITY_THRESHOLD,
            ),
        ]

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse feature matrix in COO format (text, feature, value), sorted by text and feature.

        Three pooled features come first and let rare words share weights: the evidence-weighted frequency and
        distinct count of all lexicon words, and the text length. One frequency feature per word follows.
        """
        words = split_words(texts, ALPHANUMERIC_TRANSLATION)
        text_idx, word_idx, counts = find_lexicon_matches(words, self.words)
        frequency_pct = 100 * counts / (words.counts() + _SMOOTHING_WORDS)[text_idx]
        evidence_weights = self.evidence[word_idx] / (
            self.evidence[word_idx] + _STRONG_EVIDENCE
        )
        pooled = [
            np.sqrt(
                np.bincount(text_idx, evidence_weights * frequency_pct, len(texts))
            ),
            np.log1p(np.bincount(text_idx, evidence_weights, len(texts))),
            np.log1p(words.counts() / 1000),
        ]
        rows = np.concatenate(
            [np.tile(np.arange(len(texts)), _POOLED_FEATURES), text_idx]
        )
        columns = np.concatenate(
            [
                np.repeat(np.arange(_POOLED_FEATURES), len(texts)),
                word_idx + _POOLED_FEATURES,
            ]
        )
        order = np.argsort(rows, kind="stable")
        return (
            rows[order],
            columns[order],
            np.concatenate([*pooled, np.sqrt(frequency_pct)])[order],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier, with its label model and per-voter accuracies kept for inspection."""

    lexicon: Lexicon
    weights: np.ndarray
    intercept: float
    label_model: LabelModel
    voter_accuracies: dict[str, float]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, values = self.lexicon.features(texts)
        log_odds = self.intercept + np.bincount(
            rows, self.weights[columns] * values, len(texts)
        )
        return (1 + np.tanh(log_odds / 2)) / 2


def _minhash_signatures(texts: pa.Array) -> Columns:
    """Compute a MinHash signature per text. Texts shorter than one shingle use the sum of their word hashes."""
    words = split_words(texts, ALPHANUMERIC_TRANSLATION)
    word_hashes = words.hashes()
    multipliers = np.cumprod(np.full(_SIGNATURE_HASHES, HASH_MULTIPLIER))[:, None]

    def minhash(doc: np.ndarray) -> np.ndarray:
        shingles = (
            shingle_hashes(doc, _SIGNATURE_WORDS)
            if len(doc) >= _SIGNATURE_WORDS
            else doc.sum(keepdims=True)
        )
        return ((shingles + multipliers) * multipliers).min(axis=1).view(np.int64)

    return [[minhash(word_hashes[start:end]) for start, end in pairwise(words.bounds)]]


def _deduplicate_examples(examples: DataFrame, max_rows: int) -> DataFrame:
    """Drop near-duplicates, returning `row_key` and `target` of examples that rank first in all their MinHash buckets.

    Without this, every word of a heavily duplicated toxic document would appear toxic.
    """
    hashed = map_text_column(
        examples.select("row_key", "target", "text"),
        _minhash_signatures,
        "signature array<bigint>",
    )
    buckets = hashed.select(
        struct("row_key", "target").alias("example"), posexplode("signature")
    )
    first_per_bucket = buckets.groupBy("pos", "col").agg(
        F.min("example").alias("example")
    )
    deduplicated = (
        first_per_bucket.groupBy("example")
        .count()
        .filter(col("count") == _SIGNATURE_HASHES)
    )
    return materialize(
        coalesce_by_row_count(deduplicated.select("example.*"), max_rows), "examples"
    )


def _compute_word_counts(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"], ALPHANUMERIC_TRANSLATION)
    stride = max(len(words.vocabulary), 1)
    pairs = np.sort(
        np.repeat(np.arange(len(batch)), words.counts()) * stride + words.codes
    )
    text_idx, codes = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], stride)
    return [
        words.vocabulary,
        np.bincount(codes),
        np.bincount(codes, batch["target"].to_numpy()[text_idx]),
    ]


def _induce_lexicon(texts: DataFrame, targets: DataFrame, max_words: int) -> Lexicon:
    """Select words that occur mostly in toxic documents, using a likelihood-ratio test against the base rate."""
    base_rate = min(max(targets.agg(avg("target")).first()[0] or 0, 0.01), 0.99)
    examples = texts.join(broadcast_if_small(targets), "row_key").select(
        "target", "text"
    )
    batch_counts = map_batches(
        examples, _compute_word_counts, "word string, n bigint, toxic double"
    )
    totals = batch_counts.groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    rate = least(greatest(col("toxic") / col("n"), lit(1e-9)), lit(1 - 1e-9))
    llr = col("n") * (
        rate * log(rate / base_rate) + (1 - rate) * log((1 - rate) / (1 - base_rate))
    )
    is_predictive = (
        (rate > (1 + base_rate) / 2) & (llr >= _SOME_EVIDENCE) & (col("n") > 1)
    )
    scored = totals.filter(is_predictive & (length("word") <= _MAX_WORD_LENGTH)).select(
        "word", llr.alias("evidence")
    )
    top_words = scored.orderBy(desc("evidence"), "word").limit(max_words).collect()
    return Lexicon(
        [row.word for row in top_words], np.array([row.evidence for row in top_words])
    )


def _sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample at most `size` rows. Downsample first so that tasks do not each send `size` rows to a single task."""
    downsampled = about(df, col(key), size, df.count()).distinct()
    return broadcast_if_small(
        materialize(downsampled.orderBy(xxhash64(key), key).limit(size), "sample")
    )


def _apply_voters(voters: Sequence[Voter], texts: pa.Array) -> Columns:
    words = split_words(texts, ALPHANUMERIC_TRANSLATION)
    return [
        sum(
            voter.vote(texts, words).astype(np.int64) << bit
            for bit, voter in enumerate(voters)
        )
    ]


def _aggregate_votes(
    votes_df: DataFrame, voters: Sequence[Voter]
) -> tuple[LabelModel, dict[str, float], DataFrame]:
    """Return a label model fitted to (`votes`, `target`), voter accuracies, and a posterior `target` per `votes`."""
    pattern_counts = votes_df.groupBy("votes", "target").count().toArrow()
    sorted_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("target", "ascending")]
    )
    patterns, targets, counts = (column.to_numpy() for column in sorted_counts.columns)
    votes = (patterns[:, None] >> np.arange(len(voters)) & 1).astype(bool)
    model = fit_label_model(votes, counts, targets)
    accuracies = dict(
        zip(
            (voter.name for voter in voters),
            model.accuracies(votes, counts).tolist(),
            strict=True,
        )
    )
    posteriors = dict(
        zip(patterns.tolist(), model.posterior(votes).tolist(), strict=True)
    )
    posteriors_df = literal_table(
        votes_df.sparkSession, posteriors.items(), "votes bigint, target double"
    )
    return model, accuracies, broadcast_if_small(posteriors_df, len(posteriors))


def _build_sparse_features(lexicon: Lexicon, texts: pa.Array) -> Columns:
    rows, columns, values = lexicon.features(texts)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return [
        pa.ListArray.from_arrays(offsets, columns.astype(np.int32)),
        pa.ListArray.from_arrays(offsets, values),
    ]


def _fit_classifier(examples: DataFrame, lexicon: Lexicon) -> tuple[np.ndarray, float]:
    """Fit a logistic regression, weighting each example as toxic by `target` and as clean by `1 - target`.

    Two synthetic examples, a clean one without lexicon words and a toxic one with many, keep the fit well defined
    when the corpus is empty or has only one class.
    """
    schema = "indices array<int>, values array<double>"
    features = map_text_column(
        examples.select("target", "text"),
        partial(_build_sparse_features, lexicon),
        schema,
    )
    synthetic = literal_table(
        examples.sparkSession,
        [(0, [], []), (1, [0, 1], [2, 2])],
        f"target double, {schema}",
    )
    num_features = len(lexicon.words) + _POOLED_FEATURES
    weighted = materialize(features.union(synthetic), "features").select(
        sparse_vector(num_features, col("indices"), col("values")).alias("features"),
        expr("stack(2, 1D, target, 0D, 1 - target) AS (label, weight)"),
    )
    with cached(weighted.filter(col("weight") > 0)) as train_df:
        regression = LogisticRegression(
            weightCol="weight",
            regParam=0.5 / train_df.count(),
            standardization=False,
            maxIter=40,
            family="binomial",
        )
        model = regression.fit(train_df)
    return model.coefficients.toArray(), model.intercept


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = VOTERS,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_words: int = MAX_LEXICON_WORDS,
) -> ToxicityModel:
    """Fit a model to documents (`doc_id`, `text`) and `labels` (`doc_id`, `toxic`), which may be partial or empty.

    Lexicons are induced from at most `max_labelled_rows` labels, and the classifier is fitted to at most
    `max_training_rows` soft labels. Both samples are hash-based, and each yields its `max_words` most predictive words.
    The votes and the label model cover all documents.

    Labels with a null id or value are ignored, and multiple labels for one id are averaged. Texts are deduplicated
    within each sample. If there are no documents, or none shows signs of toxicity, the model scores everything low.
    """
    texts = select_keyed_texts(docs)
    valid_labels = labels.select("doc_id", col("toxic").cast("double")).dropna()
    gold = _sample(
        valid_labels.groupBy("doc_id").agg(avg("toxic").alias("target")),
        "doc_id",
        max_labelled_rows,
    )
    labelled = _deduplicate_examples(texts.join(gold, "doc_id"), max_labelled_rows)
    voters = [*voters, *_induce_lexicon(texts, labelled, max_words).voters()]
    if len(voters) > MAX_VOTERS:
        raise ValueError(
            f"the label model takes at most {MAX_VOTERS} voters, the induced ones included"
        )

    votes_df = materialize(
        map_text_column(texts, partial(_apply_voters, voters), "votes bigint"), "votes"
    )
    label_model, accuracies, posteriors = _aggregate_votes(
        votes_df.join(gold, "doc_id", "left"), voters
    )

    soft_labels = votes_df.join(posteriors, "votes").select("row_key", "target")
    examples = texts.join(_sample(soft_labels, "row_key", max_training_rows), "row_key")
    targets = _deduplicate_examples(examples, max_training_rows)
    lexicon = _induce_lexicon(texts, targets, max_words)
    weights, intercept = _fit_classifier(
        texts.join(broadcast_if_small(targets), "row_key"), lexicon
    )
    return ToxicityModel(lexicon, weights, intercept, label_model, accuracies)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` from 0 to 1 for each row, based only on its full `text`.

    Null text is scored as an empty string. Rows are scored independently, so null ids and duplicate rows are
    preserved, and empty input gives empty output. Other columns are not read.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    return map_text_column(texts, lambda batch: [model.scores(batch)], "score double")
