"""Quality rules: thresholds on length and on symbol, stop-word and line ratios, compiled into a single projection.

Only built-in expressions are used, so there is no shuffle and no Python on the executors. A text of n words takes
O(n log n) time. The rules follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat,
    concat_ws,
    flatten,
    inline,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from basketry.llm.expressions import (
    bind,
    sequence_from_one,
    text_or_empty,
    split_non_empty,
)
from basketry.llm.stop_words import STOP_WORDS

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOLS = "[#*$%&|<>]+"
_BULLET_START = r"\A[ \t]*+[-*•‣◦▪] "
_REPEAT_NGRAM_SIZE = 3


class QualityRule(NamedTuple):
    """Inclusive bounds on the metric `measure`, or on its ratio to the metric `per`. A 0/0 ratio passes."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, metrics: Column) -> Column:
        """Return a boolean column that is true where the metrics struct violates this rule."""
        value = metrics[self.measure]
        scale = metrics[self.per] if self.per else lit(1)
        too_low = lit(False) if self.at_least is None else value < scale * self.at_least
        too_high = lit(False) if self.at_most is None else value > scale * self.at_most
        return too_low | too_high


BASE_RULES = (
    QualityRule("length", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)

RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Each n-gram is suffixed with its position, then the array is sorted so that duplicates are adjacent.
    """

    def build_indexed_ngram(position: Column) -> Column:
        return concat_ws(
            " ",
            *(words[position + offset] for offset in range(-1, _REPEAT_NGRAM_SIZE - 1)),
            position.cast("string"),
        )

    def count_covered_words(indexed_ngrams: Column, ngrams: Column) -> Column:
        def get_positions(index: Column) -> Column:
            start = substring_index(indexed_ngrams[index], " ", -1).cast("int")
            return sequence(start, start + (_REPEAT_NGRAM_SIZE - 1))

        repeat_indices = F.filter(
            sequence_from_one(size(ngrams) - 1),
            lambda index: ngrams[index] == ngrams[index - 1],
        )
        positions = transform(
            repeat_indices,
            lambda index: concat(get_positions(index - 1), get_positions(index)),
        )
        return size(array_distinct(flatten(positions)))

    def count_from_sorted(indexed_ngrams: Column) -> Column:
        ngrams_expr = transform(
            indexed_ngrams,
            lambda entry: substring_index(entry, " ", _REPEAT_NGRAM_SIZE),
        )
        return bind(
            ngrams_expr, lambda ngrams: count_covered_words(indexed_ngrams, ngrams)
        )

    return bind(
        sort_array(
            transform(
                sequence_from_one(size(words) - (_REPEAT_NGRAM_SIZE - 1)),
                build_indexed_ngram,
            )
        ),
        count_from_sorted,
    )


def compute_text_metrics(
    text: Column, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return a struct of the metrics rules can reference. Words split on ASCII whitespace; blank lines are ignored."""
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def ends_with_ellipsis(line: Column) -> Column:
        return line.endswith("...") | line.endswith("…")

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": octet_length(text)
            - octet_length(regexp_replace(text, _SYMBOLS, "")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_START))
            ),
            "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    words_expr = split_non_empty(text, f"[{_WHITESPACE}]")
    lines_expr = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
    )
    return bind(
        words_expr,
        lambda words: bind(lines_expr, lambda lines: build_metrics(words, lines)),
    )


def broken_rules(metrics: Column, rules: Sequence[QualityRule]) -> Column:
    """Return the names of the rules that the metrics struct violates, in the order of `rules`."""
    names = array(*(when(rule.is_broken(metrics), rule.name) for rule in rules))
    return array_compact(names.cast("array<string>"))


def _evaluate_rules(rules: Sequence[QualityRule], stop_words: Sequence[str]) -> Column:
    def add_rule_results(metrics: Column) -> Column:
        violations = broken_rules(metrics, rules)
        return metrics.withField("broken_rules", violations).withField(
            "kept", size(violations) == 0
        )

    return bind(
        compute_text_metrics(text_or_empty("text"), stop_words), add_rule_results
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, metrics for the full `text`, `broken_rules` and a `kept` flag for each row.

    Null text is treated as empty, so all its metrics are 0. Bounds are inclusive. Rows are processed independently,
    so null ids and duplicate rows are preserved, and empty input produces empty output. Other columns are not read.
    """
    return docs.select("doc_id", inline(array(_evaluate_rules(rules, stop_words))))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`. All columns are unchanged, regardless of their names."""
    return docs.filter(_evaluate_rules(rules, stop_words)["kept"])
