import random
import re
from collections import Counter

from basketry.llm.quality import QualityRule, drop_low_quality, evaluate_quality
from basketry.llm.queries import document_quality
from tests.llm.support import (
    DOCS_SCHEMA,
    sorted_rows,
    documents,
    make_clean_text,
    query_rows,
    with_extra_columns,
)
from tests.support import physical_plan

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def brute_force_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_query_matches_brute_force_and_labels(spark, sample_dir):
    quality_df = document_quality(spark, sample_dir)
    doc_rows = query_rows(sample_dir, "SELECT doc_id, text FROM documents", "documents")
    assert sorted_rows(quality_df.select(METRIC_COLUMNS)) == sorted_rows(
        [brute_force_metrics(*row) for row in doc_rows]
    )
    rows_by_id = {row.doc_id: row for row in quality_df.collect()}
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows_by_id.values()
    )
    for doc_id, quality in query_rows(
        sample_dir, "SELECT doc_id, quality FROM labels", "labels"
    ):
        assert rows_by_id[doc_id].kept == (
            quality == 1 and not rows_by_id[doc_id].base_failed
        )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "a",
        "b",
        "a!",
        "1",
        "\x01",
        "😀",
        "\u00a0",
        "#",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
    ]
    rows = list(
        enumerate(
            "".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)
        )
    )
    rows += [
        (None, None),
        (None, ""),
        (0, " \n \n"),
        (1, "a a a a"),
        (1, "a a a a"),
        (2, make_clean_text(0, 100_000)),
    ]
    quality_df = evaluate_quality(
        with_extra_columns(spark.createDataFrame(rows, DOCS_SCHEMA), "n_words kept")
    )
    assert sorted_rows(quality_df.select(METRIC_COLUMNS)) == sorted_rows(
        [brute_force_metrics(*row) for row in rows]
    )
    assert evaluate_quality(spark.createDataFrame([], DOCS_SCHEMA)).isEmpty()


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [make_clean_text(seed, 10) for seed in range(10)]
    cases = {
        "": make_clean_text(0, 50),
        "length": make_clean_text(0, 49),
        "repeated_phrases": f"{make_clean_text(0, 40)} {make_clean_text(0, 40)}",
        "word_length": " ".join(
            word * 2 if len(word) > 3 else word for word in make_clean_text(0).split()
        ),
        "symbols": make_clean_text(0).replace("a", "#"),
        "stop_words": re.sub(r"\b(the|of|and) ", "", make_clean_text(0)),
        "repeated_lines": make_clean_text(0) + "\nok" * 5,
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    results = (
        evaluate_quality(documents(spark, cases.values())).orderBy("doc_id").collect()
    )
    assert [(",".join(row.broken_rules), row.kept) for row in results] == [
        (name, not name) for name in cases
    ]


def test_filter_preserves_columns_and_accepts_custom_rules(spark):
    docs_df = with_extra_columns(
        documents(spark, [make_clean_text(0), "too short", None]),
        "kept n_words broken_rules",
    )
    assert sorted_rows(drop_low_quality(docs_df)) == sorted_rows(
        docs_df.where("doc_id = 0")
    )
    assert sorted_rows(
        drop_low_quality(docs_df, [QualityRule("brief", "n_words", at_most=2)])
    ) == sorted_rows(docs_df.where("doc_id > 0"))


def test_physical_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        physical_plan(document_quality(spark, sample_dir)),
    )
