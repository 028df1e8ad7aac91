"""Queries that run the text operators on a data directory and return one summary row per document, page or piece."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    sort_array,
    transform,
)

from basketry.llm.chat import format_turns, summarize_round_trip
from basketry.llm.corpus import read_dataset
from basketry.llm.decontamination import find_contamination
from basketry.llm.expressions import text_or_empty
from basketry.llm.licenses import fit_license_model, scan_licenses
from basketry.llm.main_text import extract_main_text
from basketry.llm.packing import pack_pieces
from basketry.llm.personal_data import PII_KINDS, find_personal_data
from basketry.llm.quality import BASE_RULES, evaluate_quality
from basketry.llm.simhash import find_near_duplicates
from basketry.llm.tokens import tokenize_and_split
from basketry.llm.toxicity import fit_toxicity_model, score_toxicity
from basketry.llm.urls import ALLOW, BLOCK, UrlRule, evaluate_urls, extract_path
from basketry.operators.joins import join_lookup
from basketry.operators.partitioning import repartition_across_cores
from basketry.storage.scratch import materialize

TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(read_dataset(spark, data_dir, "documents"))


def _join_with_commas(values: Column | str) -> Column:
    return array_join(values, ",")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and hash the ids of the matched items."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_dataset(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(
            _join_with_commas(sort_array(col("item_ids").cast("array<string>"))), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, whether it is too short or repetitive, and the overall result."""
    return evaluate_quality(read_dataset(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", lit([rule.name for rule in BASE_RULES])).alias(
            "base_failed"
        ),
        "kept",
        _join_with_commas("broken_rules").alias("broken_rules"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return digests of the round-trip result."""
    return summarize_round_trip(format_turns(turns))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII spans, plus a list of all its PII spans."""

    def format_spans(spans: Column | str) -> Column:
        return _join_with_commas(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            )
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span["disguised"])
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for a quarter of the ids are held out for model evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity_model(
        docs, read_dataset(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its character count."""
    texts = extract_main_text(
        repartition_across_cores(read_dataset(spark, data_dir, "pages"))
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families each document declares and the minimum confidence scores across its notices."""
    docs = read_dataset(spark, data_dir, "documents")
    return scan_licenses(docs, fit_license_model(docs)).select(
        "doc_id",
        _join_with_commas("licenses").alias("licenses"),
        size("notices").cast("bigint").alias("n_notices"),
        array_min("notices.probability").alias("min_probability"),
        array_min("notices.similarity").alias("min_similarity"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked.

    A trailing number in the URL path is the `doc_id` used to join to the labels. A page is bad if its document is
    labelled toxic or low quality, and unlabelled if no label matches.
    """
    pages = read_dataset(spark, data_dir, "pages")
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    labels = (
        read_dataset(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    url_doc_id = regexp_extract(
        extract_path(text_or_empty("url")), r"/([0-9]+)(?:/|\.html?)?\z", 1
    ).try_cast("bigint")
    url_labels = join_lookup(
        pages.select("url", url_doc_id.alias("doc_id")),
        materialize(labels, "labels"),
        ["doc_id"],
    )
    return evaluate_urls(pages, url_labels, URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3 per edge)."""
    groups = find_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces and add a CRC-32 checksum of each piece's token ids.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    return tokenize_and_split(docs, str(tokenizer_file), END_OF_DOCUMENT).withColumn(
        "ids_crc32", crc32("token_ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return the position of each piece."""
    return pack_pieces(
        checksummed_pieces(_read_documents(spark, data_dir)).drop("token_ids")
    )
