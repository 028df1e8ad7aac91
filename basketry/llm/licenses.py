"""License detection: a classifier predicts each paragraph's license families, and template matching verifies them.

The classifier is a multinomial logistic regression on word unigrams and bigrams. It has one class per family plus an
unknown class, which is trained on paragraphs sampled from the corpus and calibrated on held-out examples. A paragraph
may declare several licenses, so it is classified both as a whole and as passages: its sentences, lines and clauses.
A prediction is accepted only if the passage also matches most of one of that family's templates.

Scanning uses only built-in Spark functions. Texts are not shuffled, and broadcast size depends only on the templates.
"""

from collections.abc import Callable, Mapping
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    array_union,
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    exists,
    exp,
    explode,
    explode_outer,
    flatten,
    inline,
    length,
    lit,
    log,
    lower,
    min_by,
    pmod,
    posexplode,
    regexp_extract,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from basketry.llm.corpus import about, document_key, select_keyed_texts
from basketry.llm.expressions import (
    bind,
    literal_table,
    sequence_from_one,
    split_non_empty,
)
from basketry.llm.license_texts import (
    LICENSE_FAMILIES,
    UNKNOWN,
    LicenseFamily,
    templates,
    generate_training_texts,
)
from basketry.llm.stop_words import ENGLISH_STOP_WORDS
from basketry.operators.partitioning import with_columns_no_pushdown
from basketry.storage.scratch import cached, materialize

BACKGROUND_PARAGRAPHS = 5_000
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7

# Paragraphs end at a sentence-ending line or a blank line, so line-wrapped notices are not split.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*+\n)"
_SENTENCE_END = r"\s(?<=[.!?]\s)"
_CLAUSE_END = r"(?i)[,;/|&]|\b(?:and|or)\b|\n[ \t]*+[*-]\s"
# Matches everything up to and including the phrase that introduces a license name or a list of names.
_NOTICE_PREFIX = (
    r"(?is)\A.*?\b(?:under(?:\s++the\s++terms\s++of)?\b|governed\s++by\b|licen[cs]e(?:-identifier)?:)"
    r"(?:\s++(?:both|either)(?:\s++of)?\b)?"
)
# Maximum length of the prefix prepended to each name in a list. Longer than the prefix of any template.
_NOTICE_PREFIX_CHARS = 80
_NON_WORD_CHAR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\xBF\x{2000}-\x{206F}]"
# Each successive variant of a training text drops an additional `_DROPOUT_STEP` percent of its n-grams.
_VARIANTS, _DROPOUT_STEP = 4, 15
_HOLDOUT_MODULUS = 5
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_LOGIT_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


class LicenseModel(NamedTuple):
    """A calibrated classifier and the templates used to verify its predictions. Class 0 is the unknown class."""

    classes: list[str]
    vocabulary: list[str]
    # One row per class and one column per n-gram.
    weights: np.ndarray
    intercepts: np.ndarray
    # Columns (`family`, `template`). Each template is an array of n-grams with weights that sum to 1.
    templates: DataFrame


def _words(text: Column) -> Column:
    return transform(split_non_empty(text, _NON_WORD_CHAR), lambda word: lower(word))


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams, excluding those made up entirely of English stop words."""

    def is_content_word(word: Column) -> Column:
        return ~word.isin(*ENGLISH_STOP_WORDS)

    bigram_end_indices = F.filter(
        sequence_from_one(size(words) - 1),
        lambda i: is_content_word(words[i - 1]) | is_content_word(words[i]),
    )
    bigrams = transform(
        bigram_end_indices, lambda i: concat_ws(" ", words[i - 1], words[i])
    )
    return array_union(F.filter(words, is_content_word), bigrams)


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).select(
        "row_key", posexplode(split("text", _PARAGRAPH_END)).alias("paragraph", "text")
    )


def _unigrams(vocabulary: list[str]) -> list[str]:
    return [ngram for ngram in vocabulary if " " not in ngram]


def _in_vocabulary_ngrams(text: Column, vocabulary: list[str]) -> Column:
    """Return the text's in-vocabulary n-grams. Each must contain a vocabulary unigram, so most texts short-circuit."""
    unigrams = _unigrams(vocabulary)

    def match_vocabulary(words: Column) -> Column:
        matched_ngrams = F.filter(
            _extract_ngrams(words), lambda ngram: ngram.isin(vocabulary)
        )
        return when(
            exists(words, lambda word: word.isin(unigrams)), matched_ngrams
        ).otherwise(array())

    return bind(_words(text), match_vocabulary)


def _flat_map_distinct(texts: Column, split_fn: Callable[[Column], Column]) -> Column:
    return array_distinct(flatten(transform(texts, split_fn)))


def _split_clauses(text: Column) -> Column:
    """Return the text's clauses plus each listed name with its notice prefix: "under A or B" also yields "under B"."""

    def expand_name_list(prefix: Column) -> Column:
        trimmed_prefix = right(
            element_at(split(prefix, _CLAUSE_END), -1), lit(_NOTICE_PREFIX_CHARS)
        )
        names = split(substr(text, length(prefix) + 1), _CLAUSE_END)
        prefixed_names = bind(
            trimmed_prefix,
            lambda words: transform(names, lambda name: concat_ws(" ", words, name)),
        )
        return when(prefix != "", prefixed_names).otherwise(array())

    return concat(
        split(text, _CLAUSE_END),
        bind(regexp_extract(text, _NOTICE_PREFIX, 0), expand_name_list),
    )


def _extract_passages(paragraphs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Explode each paragraph that contains a vocabulary word into passages.

    `passage` 0 is the full paragraph, followed by its sentences, then its lines and clauses, flagged as fragments.
    """
    text = col("text")
    unigrams = _unigrams(vocabulary)
    candidates = paragraphs.filter(
        exists(_words(text), lambda word: word.isin(unigrams))
    )
    with_sentences = with_columns_no_pushdown(
        candidates, sentences=split(text, _SENTENCE_END)
    )
    lines = _flat_map_distinct(
        col("sentences"), lambda sentence: split(sentence, r"\n")
    )
    fragments = concat(
        lines, _flat_map_distinct(array_union("sentences", lines), _split_clauses)
    )
    full_passages = array_union(array(text), "sentences")
    with_passages = with_columns_no_pushdown(
        with_sentences,
        wholes=size(full_passages),
        passages=array_union(full_passages, fragments),
    )
    passages = with_passages.select(
        "row_key",
        "paragraph",
        "wholes",
        posexplode("passages").alias("passage", "text"),
    )
    return passages.withColumn("is_fragment", col("passage") >= col("wholes")).drop(
        "wholes"
    )


def _build_template_table(
    spark: SparkSession, families: Mapping[str, LicenseFamily]
) -> DataFrame:
    """Build n-gram templates, down-weighting n-grams shared across families so license names outweigh their context."""
    texts = literal_table(spark, templates(families), "family string, text string")
    ngrams = texts.select(
        "*", explode(bind(_words(col("text")), _extract_ngrams)).alias("ngram")
    )
    weighted = ngrams.withColumn(
        "weight", size(collect_set("family").over(Window.partitionBy("ngram"))) ** -0.5
    )
    normalized = weighted.withColumn(
        "share",
        col("weight") / F.sum("weight").over(Window.partitionBy("family", "text")),
    )
    grouped = normalized.groupBy("family", "text").agg(
        collect_list(struct("ngram", "share")).alias("template")
    )
    return materialize(
        grouped.select("family", sort_array("template").alias("template")).coalesce(1),
        "templates",
    )


def _similarity(ngrams: Column, template: Column) -> Column:
    def add_matched_weight(acc: Column, entry: Column) -> Column:
        return acc + when(
            array_contains(ngrams, entry["ngram"]), entry["share"]
        ).otherwise(0.0)

    return F.round(aggregate(template, lit(0.0), add_matched_weight), 6)


def _sample_negative_examples(
    docs: DataFrame, template_table: DataFrame, vocabulary: list[str], sample_size: int
) -> DataFrame:
    """Sample corpus paragraphs as examples of the unknown class, excluding those similar to a template.

    Documents are downsampled first. With only a limit, every task would send a full-size sample to a single task.
    """
    paragraphs = _split_paragraphs(
        about(docs, document_key(docs), sample_size, docs.count())
    )
    sample = (
        paragraphs.withColumn("example", xxhash64("row_key", "paragraph"))
        .orderBy("example")
        .limit(sample_size)
    )
    featurized = sample.select(
        "example", _in_vocabulary_ngrams(col("text"), vocabulary).alias("ngrams")
    )
    candidates = materialize(featurized.distinct(), "background")
    template_weights = template_table.select(
        xxhash64("template").alias("template_id"), inline("template")
    )
    matched = candidates.select("example", explode("ngrams").alias("ngram")).join(
        broadcast(template_weights), "ngram"
    )
    similarities = matched.groupBy("example", "template_id").agg(
        F.sum("share").alias("similarity")
    )
    negatives = candidates.join(
        similarities.filter(col("similarity") >= MIN_SIMILARITY), "example", "left_anti"
    )
    return negatives.withColumn("family", lit(UNKNOWN))


def _build_notice_examples(
    spark: SparkSession, families: Mapping[str, LicenseFamily], vocabulary: list[str]
) -> DataFrame:
    """Featurize each training text, adding variants with n-gram dropout and noise words to simulate rewording."""
    indexed_texts = [
        (example_id, *labeled_text)
        for example_id, labeled_text in enumerate(generate_training_texts(families))
    ]
    texts = literal_table(
        spark, indexed_texts, "example bigint, family string, text string"
    )
    variants = texts.select(
        "*", explode(sequence(lit(0), lit(_VARIANTS))).alias("variant")
    )

    def should_keep(ngram: Column) -> Column:
        return pmod(xxhash64(ngram, "example", "variant"), 100) >= _DROPOUT_STEP * col(
            "variant"
        )

    def sample_noise_word(seed: Column) -> Column:
        return lit(unigrams)[pmod(F.hash(seed, "example", "variant"), len(unigrams))]

    unigrams = _unigrams(vocabulary)
    retained_ngrams = F.filter(
        _in_vocabulary_ngrams(col("text"), vocabulary), should_keep
    )
    ngrams = array_union(
        retained_ngrams, transform(sequence_from_one(col("variant")), sample_noise_word)
    )
    return variants.select("example", ngrams.alias("ngrams"), "family")


def _log_sum_exp(logits: Column) -> Column:
    def shifted_log_sum_exp(max_logit: Column) -> Column:
        return max_logit + log(
            aggregate(logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit))
        )

    return bind(array_max(logits), shifted_log_sum_exp)


def _calibrate(held_out: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class logit shift that minimize log loss on (`label`, `logits`) rows."""
    grid = [
        struct(lit(temperature).alias("temperature"), lit(shift).alias("shift"))
        for temperature, shift in product(_TEMPERATURES, _UNKNOWN_LOGIT_SHIFTS)
    ]

    def adjust_logit(logit: Column, index: Column) -> Column:
        return (logit + when(index == 0, col("shift")).otherwise(0.0)) / col(
            "temperature"
        )

    loss = bind(
        transform("logits", adjust_logit),
        lambda logits: _log_sum_exp(logits) - logits[col("label")],
    )
    trials = held_out.select("label", "logits", inline(array(*grid)))
    losses = trials.groupBy("temperature", "shift").agg(avg(loss).alias("loss"))
    return losses.orderBy("loss", "temperature", "shift").first()[:2]


def fit_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
) -> LicenseModel:
    """Train on the families' notices and a hash-based sample of up to `background_paragraphs` paragraphs from `docs`."""
    spark = docs.sparkSession
    classes = [UNKNOWN, *families]
    template_table = _build_template_table(spark, families)
    vocabulary = sorted(
        {
            ngram
            for (ngram,) in template_table.select(explode("template.ngram")).collect()
        }
    )
    examples = _build_notice_examples(spark, families, vocabulary).unionByName(
        _sample_negative_examples(
            docs, template_table, vocabulary, background_paragraphs
        )
    )
    label = array_position(lit(classes), col("family")).cast("int") - 1
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "ngrams", "features")
    is_held_out = pmod(xxhash64("example"), _HOLDOUT_MODULUS) == 0
    with cached(
        vectorizer.transform(
            materialize(examples.withColumn("label", label), "notices").coalesce(1)
        )
    ) as dataset:
        lr = LogisticRegression(
            family="multinomial", regParam=2e-5, standardization=False, maxIter=40
        )
        lr_model = lr.fit(dataset.filter(~is_held_out))
        held_out = lr_model.transform(dataset.filter(is_held_out)).withColumn(
            "logits", vector_to_array("rawPrediction")
        )
        temperature, shift = _calibrate(held_out)
    intercepts = lr_model.interceptVector.toArray() + shift * (
        np.arange(len(classes)) == 0
    )
    weights = lr_model.coefficientMatrix.toArray()
    return LicenseModel(
        classes,
        vocabulary,
        weights / temperature,
        intercepts / temperature,
        template_table,
    )


def _classify(passages: DataFrame, model: LicenseModel) -> DataFrame:
    """Predict the most likely `family` and its `probability` for each passage with an in-vocabulary n-gram."""
    ngram_weights = zip(
        model.vocabulary, model.weights.T.round(6).tolist(), strict=True
    )
    weights = literal_table(
        passages.sparkSession, ngram_weights, "ngram string, weights array<double>"
    )
    exploded_ngrams = explode_outer(
        _in_vocabulary_ngrams(col("text"), model.vocabulary)
    ).alias("ngram")
    passage_keys = ["row_key", "paragraph", "passage", "is_fragment"]
    passage_features = (
        passages.select(*passage_keys, exploded_ngrams)
        .join(broadcast(materialize(weights, "weights")), "ngram")
        .groupBy(*passage_keys)
        .agg(sort_array(collect_set(struct("ngram", "weights"))).alias("features"))
    )

    def add_vectors(acc: Column, class_weights: Column) -> Column:
        return zip_with(acc, class_weights, lambda x, y: x + y)

    scored = passage_features.withColumn(
        "logits",
        aggregate("features.weights", lit(model.intercepts.tolist()), add_vectors),
    )
    max_logit = array_max("logits")
    return scored.select(
        *passage_keys,
        col("features.ngram").alias("ngrams"),
        element_at(
            lit(model.classes), array_position("logits", max_logit).cast("int")
        ).alias("family"),
        F.round(exp(max_logit - _log_sum_exp(col("logits"))), 6).alias("probability"),
    )


def _group_templates_by_family(template_table: DataFrame) -> DataFrame:
    """Return one row per family with its `templates` and `marks`, the n-grams unique to that family."""
    family_ngrams = template_table.select(
        "family", explode("template.ngram").alias("ngram")
    ).distinct()
    exclusive_ngrams = family_ngrams.withColumn(
        "users", count("*").over(Window.partitionBy("ngram"))
    ).filter(col("users") == 1)
    exclusive_by_family = exclusive_ngrams.groupBy("family").agg(
        collect_list("ngram").alias("marks")
    )
    templates_by_family = template_table.groupBy("family").agg(
        collect_list("template").alias("templates")
    )
    return templates_by_family.join(exclusive_by_family, "family", "left")


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's `doc_id`, the sorted `licenses` declared anywhere in its `text`, and the supporting `notices`.

    Each notice has a zero-based `paragraph` index, `family`, calibrated `probability` and `similarity` to the closest
    template. A paragraph yields one notice per family declared by its full text or any sentence, line or clause, with
    scores from the first matching passage. A line or clause may be only part of another family's name, so it must also
    contain an n-gram unique to the predicted family. Ties are broken by the model's class order.

    Null or empty text yields no notices. Rows with null or duplicate ids are each scanned on their own text. Empty
    input returns an empty DataFrame. Other columns are not read.
    """
    passages = _extract_passages(_split_paragraphs(docs), model.vocabulary)
    predictions = _classify(passages, model).filter(
        col("probability") >= min_probability
    )
    similarity = array_max(
        transform("templates", lambda template: _similarity(col("ngrams"), template))
    )
    with_similarity = with_columns_no_pushdown(
        predictions.join(
            broadcast(_group_templates_by_family(model.templates)), "family"
        ),
        similarity=similarity,
    )
    is_unambiguous = ~col("is_fragment") | arrays_overlap("ngrams", "marks")
    verified = with_similarity.filter(
        (col("similarity") >= min_similarity) & is_unambiguous
    )
    notice = min_by(
        struct("paragraph", "family", "probability", "similarity"), "passage"
    ).alias("notice")
    paragraph_notices = verified.groupBy("row_key", "paragraph", "family").agg(notice)
    doc_notices = paragraph_notices.groupBy("row_key").agg(
        sort_array(collect_list("notice")).alias("notices")
    )
    notices = coalesce("notices", array())
    return (
        docs.select("doc_id", document_key(docs).alias("row_key"))
        .join(doc_notices, "row_key", "left")
        .select(
            "doc_id",
            sort_array(array_distinct(notices["family"])).alias("licenses"),
            notices.alias("notices"),
        )
    )
