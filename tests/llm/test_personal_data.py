"""All addresses and numbers in these tests are synthetic or reserved for documentation."""

import re
import time
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm.deobfuscation import TRANSDUCERS
from basketry.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    find_spans,
    redact_personal_data,
)
from basketry.llm.queries import personal_data_spans
from tests.llm.support import (
    DOCS_SCHEMA,
    sorted_rows,
    documents,
    make_clean_text,
    query_rows,
    with_extra_columns,
)

OBFUSCATED_PII_CASES = [
    ("email", "jo.doe [at] example [dot] com"),
    ("email", "jo(at)example(.)org"),
    ("email", "jo at example dot com"),
    ("email", "jo AT example.com"),
    ("email", "jo.58 at mail2.example.com"),
    ("email", "jo dot doe arroba example punto es"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", "j\u043ehn@ex\u0430mple.com"),
    ("email", "jo\u200b@\u200bexample.com"),
    ("email", "jo  [at]  example  [dot]  com"),
    ("email", "j o @ e x a m p l e . c o m"),
    ("email", "&#106;&#111;&#64;example&#x2E;co&#109;"),
    ("card", "4lll 1111 1111 111I"),
    ("phone", "+1 2O2 555 O143"),
    ("phone", "plus one two zero two triple five zero one double four"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("card", "four one one one 1111 1111 1111"),
    ("card", "𝟒𝟏𝟏𝟏 ١١١١ 1111–1111"),
    ("phone", "plus one two zero two five five five zero one four three"),
    ("phone", "＋1 (202) fünf fünf fünf-0143"),
]
FRAGMENTS = [
    *"aZ19.@+-_ ()é",
    "255",
    "256",
    "a@b.c",
    "4111111111111111",
    "1.2.3.4",
    "+1 202",
]
FRAGMENTS += [
    " at ",
    " AT ",
    " dot ",
    " point ",
    "[at]",
    "com",
    "two",
    "un",
    " plus ",
    "１",
    "\u200b",
]
FRAGMENTS += ["O", "l", " @ ", "&#64;", "&#x2e;", "&#9999999;", "double ", "Triple-"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (m.start(), i, m.end())
        for i, (pattern, is_valid) in enumerate(rules)
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return [(PII_KINDS[i], start, end) for start, i, end in sorted(spans)]


def test_query_matches_reference_spans(spark, sample_dir):
    expected = []
    for doc_id, text in query_rows(
        sample_dir, "SELECT doc_id, text FROM documents", "documents"
    ):
        spans = reference_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert sorted_rows(personal_data_spans(spark, sample_dir)) == sorted_rows(expected)


@settings(max_examples=500, deadline=None)
@given(TEXT_STRATEGY)
def test_unobfuscated_spans_match_reference(text):
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == reference_pii_spans(text)


@settings(max_examples=500, deadline=None)
@given(TEXT_STRATEGY)
def test_transducer_only_edits_text_matching_its_cue_regex(text):
    for transducer in TRANSDUCERS:
        assert (
            not list(transducer.edits(text))
            or pc.match_substring_regex(pa.scalar(text), transducer.cue).as_py()
        )


def test_obfuscated_spans_map_to_original_offsets(spark):
    prefix = "😀 ﬁrst ｗｒｉｔｅ to: "
    spans_df = find_personal_data(
        documents(
            spark, [f"{prefix}{text}, please" for _, text in OBFUSCATED_PII_CASES]
        )
    ).orderBy("doc_id")
    for (kind, text), row in zip(OBFUSCATED_PII_CASES, spans_df.collect(), strict=True):
        assert [tuple(span) for span in row.spans if span.disguised] == [
            (kind, len(prefix), len(prefix + text), True)
        ]


@pytest.mark.parametrize(
    "text",
    [
        *(
            "on sale at example.com",
            "look at the dot com",
            "at some point in time",
            "5 @ 3.50",
            "one two three",
        ),
        *(
            "Привет",
            "a 10l can of H2O",
            "she threw a double six",
            "w e l c o m e . h o m e",
            "it&#39;s",
        ),
    ],
)
def test_ordinary_text_has_no_spans(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "1 ",
        "+1 ",
        "a@",
        "@a.",
        "one ",
        " at a",
        " dot ",
        "１",
        " ",
        "l",
        "1l ",
        "a @ ",
        "&#49;",
    ],
)
def test_repetitive_text_takes_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 5


def test_detection_and_redaction_handle_edge_cases(spark):
    long_text = make_clean_text(0, 100_000)
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (None, "jo@example.com", "[EMAIL]", 1),
        *[(3, "a 4111111111111111@example.com b 192.0.2.1", "a [EMAIL] b [IP]", 3)] * 2,
        (4, f"{long_text} jo [at] example [dot] com", f"{long_text} [EMAIL]", 1),
    ]
    docs_df = with_extra_columns(
        spark.createDataFrame([case[:2] for case in cases], DOCS_SCHEMA), "spans"
    )
    assert sorted_rows(
        find_personal_data(docs_df).selectExpr("doc_id", "size(spans)")
    ) == sorted_rows([case[::3] for case in cases])
    assert sorted_rows(redact_personal_data(docs_df)) == sorted_rows(
        [(*case[::2], "extra", "extra") for case in cases]
    )
    assert (
        find_personal_data(docs_df.limit(0)).isEmpty()
        and redact_personal_data(docs_df.limit(0)).isEmpty()
    )
