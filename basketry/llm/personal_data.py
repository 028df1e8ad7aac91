"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text, and again after normalisation by the `deobfuscation` transducers. Matches found
only in the second pass are mapped back to source offsets. Processing takes linear time and requires no shuffle.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from basketry.llm.batches import (
    map_text_column,
    set_default_batch_size,
    to_string_array,
)
from basketry.llm.deobfuscation import TRANSDUCERS, RewrittenText, Transducer
from basketry.llm.expressions import text_or_empty

_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
_AT_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_ALPHABETIC_TLD = re.compile(r"\.[A-Za-z]{2,}\Z")
# The lookbehind prevents the match from being retried at every position in a long run of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match at code point offsets [`start`, `end`). `disguised` marks matches found only after normalisation."""

    kind: str
    start: int
    end: int
    disguised: bool


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans. Match the host first, then scan backwards for the local part, so no word is scanned twice."""
    position = 0
    for host in _AT_HOST.finditer(text):
        start = position + len(
            text[position : host.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < host.start():
            yield start, host.end()
        position = host.end() if start < host.start() else host.start()


def _find_ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield match.span()


def _passes_luhn(card_digits: Sequence[int]) -> bool:
    return (
        sum(card_digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    ) % 10 == 0


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        card_digits = [int(char) for char in match[0] if char.isdigit()]
        if 12 <= len(card_digits) <= 19 and _passes_luhn(card_digits):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 9 <= sum(map(str.isdigit, match[0])) <= 15
    )


_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
PII_KINDS = tuple(_DETECTORS)


def _normalise(text: str, transducers: Sequence[Transducer]) -> list[RewrittenText]:
    steps = []
    for transducer in transducers:
        if (step := RewrittenText(text, transducer.edits(text))).text != text:
            steps.append(step)
            text = step.text
    return steps


def _find_obfuscated_spans(
    kind: str, steps: list[RewrittenText], plain_spans: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield source spans for matches in the normalised text, skipping any inside a plain span of the same kind."""
    normalised = steps[-1].text
    for start, end in _DETECTORS[kind](normalised):
        if kind == "email" and not _ALPHABETIC_TLD.search(normalised, start, end):
            continue
        for step in reversed(steps):
            start, end = step.source_span(start, end)
        index = bisect_right(plain_spans, start, key=lambda span: span[0])
        if index == 0 or plain_spans[index - 1][1] < end:
            yield start, end


def find_spans(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> list[Span]:
    """Return all PII spans in the text, sorted by start, kind (in `PII_KINDS` order) and end. Spans may overlap."""
    steps, spans = _normalise(text, transducers), []
    for kind, detect in _DETECTORS.items():
        plain_spans = list(detect(text))
        spans += (Span(kind, *span, False) for span in plain_spans)
        if steps:
            spans += (
                Span(kind, *span, True)
                for span in _find_obfuscated_spans(kind, steps, plain_spans)
            )
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder such as [EMAIL]. Overlapping spans share the first span's placeholder."""
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += text[position : span.start], f"[{span.kind.upper()}]"
        position = max(position, span.end)
    return "".join(parts) + text[position:]


def _find_spans_in_batch(
    texts: pa.Array, transducers: Sequence[Transducer]
) -> list[list[Span]]:
    """Find PII spans per text, using vectorised regex prefilters to skip unnecessary detection and normalisation."""
    candidate_mask = to_string_array(pc.match_substring_regex(texts, "[0-9@]"))
    cue_mask = to_string_array(
        pc.match_substring_regex(
            texts, "|".join(transducer.cue for transducer in transducers)
        )
    )
    return [
        (
            find_spans(text.as_py(), transducers if has_cue else ())
            if is_candidate or has_cue
            else []
        )
        for text, is_candidate, has_cue in zip(
            texts, candidate_mask, cue_mask, strict=True
        )
    ]


def find_personal_data(
    docs: DataFrame, transducers: Sequence[Transducer] = TRANSDUCERS
) -> DataFrame:
    """Return `doc_id` and the PII `spans` (`kind`, `start`, `end`, `disguised`) found in each row's full `text`.

    Null or empty text has no spans. Rows are processed independently, so null ids and duplicate rows are preserved,
    and empty input produces empty output. Other columns are not read.
    """
    return map_text_column(
        docs.select("doc_id", text_or_empty("text").alias("text")),
        lambda texts: [_find_spans_in_batch(texts, transducers)],
        "spans array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>",
    )


def redact_personal_data(
    docs: DataFrame, transducers: Sequence[Transducer] = TRANSDUCERS
) -> DataFrame:
    """Replace the spans that `find_personal_data` detects in `text` with placeholders, keeping all rows.

    Null text stays null. All other columns are unchanged, regardless of their names.
    """

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(
            to_string_array(texts),
            _find_spans_in_batch(texts.fill_null(""), transducers),
            strict=True,
        )
        return pa.array(
            [
                redact(text, spans) if spans else text
                for text, spans in texts_with_spans
            ],
            texts.type,
        )

    set_default_batch_size(docs.sparkSession)
    return docs.withColumn(
        "text", redact_batch(make_valid_utf8(col("text").cast("string")))
    )
