import random
import re

import pytest

from basketry.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from basketry.llm.queries import benchmark_contamination
from basketry.statements import get_statement
from tests.llm.support import (
    DOCS_SCHEMA,
    sorted_rows,
    documents,
    make_clean_text,
    query_rows,
    with_extra_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(docs, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def assert_matches_brute_force(spark, docs, items, **options):
    docs_df = with_extra_columns(
        spark.createDataFrame(docs, DOCS_SCHEMA), "row_key n_words item_id token length"
    )
    result_df = find_contamination(
        docs_df, spark.createDataFrame(items, ITEMS_SCHEMA), **options
    )
    assert sorted_rows(result_df.select(RESULT_COLUMNS)) == sorted_rows(
        list(brute_force_contamination(docs, items))
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = query_rows(
        sample_dir, get_statement("benchmark_contamination"), "documents", "benchmark"
    )
    assert any(row[-1] for row in expected)
    assert sorted_rows(benchmark_contamination(spark, sample_dir)) == sorted_rows(
        expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_matches_brute_force_on_small_vocabulary(spark, broadcast_bytes):
    rng = random.Random(1)

    def make_random_text(num_words):
        return "".join(
            rng.choice(["a", "A", "a", "É"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(num_words)
        )

    items = list(
        enumerate(
            make_random_text(num_words)
            for num_words in (4, 5, 6, 9, 12, 13, 14, 30, 90)
        )
    )
    docs = list(
        enumerate(
            [
                *(make_random_text(rng.randrange(200)) for _ in range(40)),
                *(text for _, text in items),
            ]
        )
    )
    assert_matches_brute_force(spark, docs, items, broadcast_bytes=broadcast_bytes)


def test_handles_edge_case_rows(spark):
    item = make_clean_text(0, 30)
    items = [
        (1, item),
        (1, item),
        (10, item),
        (None, make_clean_text(1, 20)),
        (2, None),
        (3, "?!"),
        (4, "Solo"),
    ]
    docs = [
        (1, None),
        (2, ""),
        (None, item),
        (None, make_clean_text(2)),
        (3, item),
        (3, item),
        (3, make_clean_text(1, 20)),
        (4, "SOLO!"),
    ]
    docs += [
        (5, f"{make_clean_text(3, 60_000)} {item}"),
        (6, " ".join([item] * 300)),
        (7, " ".join(item.split()[:12])),
    ]
    assert_matches_brute_force(spark, docs, items)


def test_ngrams_do_not_span_documents(spark):
    words = make_clean_text(0, 13).split()
    docs_df = documents(spark, [" ".join(words[:6]), " ".join(words[6:])]).coalesce(1)
    result_df = find_contamination(
        docs_df, spark.createDataFrame([(0, " ".join(words))], ITEMS_SCHEMA)
    )
    assert sorted_rows(result_df.select("n_hit")) == [(0,), (0,)]


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], [(0, make_clean_text(0))])
    assert_matches_brute_force(spark, [(0, make_clean_text(0))], [])


def test_partial_containment_tolerates_changed_first_or_last_word(spark):
    words = make_clean_text(0, 13).split()
    docs_df = documents(
        spark, [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in (0, 6, 12)]
    )
    benchmark_df = spark.createDataFrame([(0, " ".join(words))], ITEMS_SCHEMA)
    result_df = find_contamination(
        docs_df, benchmark_df, OverlapRule(min_containment=0.8)
    )
    assert sorted_rows(result_df.select("doc_id", "n_hit")) == [
        (0, 13),
        (1, 0),
        (2, 13),
    ]


def test_drops_at_exactly_five_percent_overlap_and_preserves_columns(spark):
    item = make_clean_text(0, 13)
    docs_df = with_extra_columns(
        documents(
            spark,
            [
                f"{item} {make_clean_text(1, 247)}",
                f"{item} {make_clean_text(1, 248)}",
                None,
            ],
        ),
        "row_key",
    )
    result_df = drop_contaminated(
        docs_df, spark.createDataFrame([(0, item)], ITEMS_SCHEMA)
    )
    assert result_df.columns == docs_df.columns
    assert sorted_rows(result_df) == sorted_rows(docs_df.filter("doc_id > 0"))
