"""Predict a department from the product name for products that were only ever loaded under 'unknown'."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    when,
)

from basketry.operators.joins import join_salted
from basketry.operators.skew import HOT_KEY_THRESHOLD
from basketry.operators.voting import compute_mode_by_key, weighted_mode
from basketry.schemas import UNKNOWN
from basketry.storage.scratch import materialize

_SMOOTHING = 0.5


def _words() -> Column:
    tokens = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return explode(array_distinct(tokens)).alias("word")


def labelled_products(lines: DataFrame) -> DataFrame:
    """Return each product's most frequent name and its most frequent known department, if any."""
    variant_counts = (
        lines.filter(col("product_id") > 0)
        .groupBy("product_id", "product_name", "department")
        .count()
    )
    known_count = when(col("department") != UNKNOWN, col("count"))
    names = compute_mode_by_key(
        variant_counts, "product_id", "product_name", col("count"), "product_name"
    )
    return names.join(
        compute_mode_by_key(
            variant_counts, "product_id", "department", known_count, "known_department"
        ),
        "product_id",
    )


def classify_names(
    examples: DataFrame, names: DataFrame, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return a `predicted_department` per distinct `product_name`, using multinomial naive Bayes over its words.

    The model is a table of word counts and scoring is a join, so the vocabulary can be of any size. A name is scored
    only against departments whose examples share a word with it, falling back to the largest department if none do.
    Words and departments with at least `hot_rows` names are salted to spread them across tasks.
    """
    training_words = examples.select("known_department", _words())
    word_counts = materialize(
        training_words.groupBy("word", "known_department").count(), "word-counts"
    )
    vocab_size = word_counts.select("word").distinct().count()
    department_sizes = examples.groupBy("known_department").agg(
        count("*").alias("products")
    )
    largest_department = department_sizes.agg(
        weighted_mode("known_department", col("products"))
    ).scalar()
    department_stats = (
        word_counts.groupBy("known_department")
        .agg(F.sum("count").alias("words"))
        .join(department_sizes, "known_department")
    )

    names = names.select("product_name").distinct()
    name_words = materialize(names.select("product_name", _words()), "name-words")
    matches = join_salted(name_words, word_counts, ["word"], hot_rows=hot_rows)
    word_scores = matches.groupBy("product_name", "known_department").agg(
        F.sum(log1p(col("count") / _SMOOTHING)).alias("evidence")
    )
    matched_word_counts = matches.groupBy("product_name").agg(
        count_distinct("word").alias("length")
    )
    score = (
        log("products")
        + col("evidence")
        - col("length") * log(col("words") + _SMOOTHING * vocab_size)
    )
    predictions = (
        join_salted(
            materialize(word_scores, "evidence"),
            department_stats,
            ["known_department"],
            hot_rows=hot_rows,
        )
        .join(matched_word_counts, "product_name")
        .groupBy("product_name")
        .agg(weighted_mode("known_department", F.round(score, 9)).alias("winner"))
    )
    return names.join(predictions, "product_name", "left").select(
        "product_name",
        coalesce("winner", largest_department).alias("predicted_department"),
    )


def fill_unknown_departments(
    lines: DataFrame, holdout_every: int = 5, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Predict a department for every product without one.

    Products whose id is divisible by `holdout_every` are held out of training and also get a prediction,
    alongside their `known_department`, so accuracy can be measured on every run.
    """
    products = materialize(labelled_products(lines), "labelled-products")
    needs_prediction = col("known_department").isNull() | (
        col("product_id") % holdout_every == 0
    )
    predictions = classify_names(
        products.filter(~needs_prediction), products.filter(needs_prediction), hot_rows
    )
    classified_products = join_salted(
        products.filter(needs_prediction),
        predictions,
        ["product_name"],
        hot_rows=hot_rows,
    )
    return classified_products.select(*products.columns, "predicted_department")
