"""Benchmark decontamination: a prefix-filtered set similarity join between benchmark windows and documents.

A window is a set of word shingles with their offsets. A document containing `needed` of its n shingles must contain
at least one of any n - needed + 1 of them. Only that prefix, in ascending corpus frequency, is joined with the
document shingles (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins", 2006). Each match
determines a candidate window position. Candidates are pruned by the positional and length filters, and the rest
are verified against the actual words.

The corpus is scanned once and never shuffled: a Bloom filter of the benchmark shingles first reduces each document
to its candidate passages for the join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    flatten,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from basketry.llm.batches import Columns, map_text_column, map_batches, to_string_array
from basketry.llm.bloom import BloomFilter, build_bloom_filter
from basketry.llm.corpus import select_keyed_texts, rows_without
from basketry.llm.expressions import (
    ascii_lower,
    bind,
    sequence_from_one,
    text_or_empty,
    word_ngrams,
    split_non_empty,
)
from basketry.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    NON_ALPHANUMERIC_PATTERN,
    TokenizedTexts,
    shingle_hashes,
    split_words,
)
from basketry.operators.joins import join_in_tiles, join_lookup
from basketry.operators.partitioning import coalesce_by_row_count
from basketry.storage.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 256
# Maximum window start positions per passage, which bounds the size of the joined rows.
_STARTS_PER_PASSAGE = 64


@dataclass(frozen=True)
class OverlapRule:
    """Benchmark overlap criteria. Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased."""

    # Consecutive words per window. A shorter item forms a single window.
    window_words: int = 13
    shingle_words: int = 5
    # Fraction of a window's shingles that must match at their offsets. 1 requires an exact match.
    min_containment: float = 1.0
    # A document is contaminated if matched windows cover at least this percentage of its words.
    min_hit_percent: float = 5

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "windows and shingles need a word, and containment must lie in (0, 1]"
            )

    def shingles(self, words: Column, length: Column) -> Column:
        """Build the shingles of `words` for comparison with windows of `length` words."""
        return word_ngrams(words, least(length, lit(self.shingle_words)))

    def needed(self, window: Column) -> Column:
        """Return the minimum number of the window's shingles that must match."""
        return F.ceil(size(window) * self.min_containment).cast("int")


def _item_shingle_hashes(rule: OverlapRule, items: pa.RecordBatch) -> Columns:
    """Return each shingle's hash and its item's window length, which is also the hash seed."""
    words = split_words(items["text"], ALPHANUMERIC_TRANSLATION)
    word_hashes = words.hashes()
    lengths = np.clip(words.counts(), 1, rule.window_words)
    hashes = [
        shingle_hashes(
            word_hashes[start:end], min(length, rule.shingle_words), seed=length
        )
        for (start, end), length in zip(pairwise(words.bounds), lengths, strict=True)
    ]
    return [
        np.concatenate(hashes).view(np.int64),
        np.repeat(lengths, list(map(len, hashes))),
    ]


def _find_candidate_runs(
    words: TokenizedTexts,
    word_hashes: np.ndarray,
    length: int,
    rule: OverlapRule,
    bloom_filter: BloomFilter,
) -> Iterator[tuple[int, int, int]]:
    """Yield (text index, first start, last start) for each run of window starts with enough Bloom filter hits."""
    shingle_width = min(length, rule.shingle_words)
    offsets = np.arange(length - shingle_width + 1)
    hit_positions = bloom_filter.find(
        shingle_hashes(word_hashes, shingle_width, seed=length)
    )
    starts, hit_counts = np.unique(hit_positions[:, None] - offsets, return_counts=True)
    starts = starts[
        (starts >= 0) & (hit_counts >= ceil(len(offsets) * rule.min_containment))
    ]
    starts = starts[starts + length <= words.bounds[words.owners(starts) + 1]]
    text_indices = words.owners(starts)
    is_run_start = (np.diff(starts, prepend=-2) > 1) | (
        (starts - words.bounds[text_indices]) % _STARTS_PER_PASSAGE == 0
    )
    for run_start, run_end in pairwise([*np.flatnonzero(is_run_start), len(starts)]):
        yield text_indices[run_start], starts[run_start], starts[run_end - 1]


def _extract_candidate_passages(
    texts: pa.Array,
    lengths: Sequence[int],
    rule: OverlapRule,
    bloom_filter: BloomFilter,
) -> Columns:
    words = split_words(texts, ALPHANUMERIC_TRANSLATION)
    word_hashes = words.hashes()
    passages = [[] for _ in range(len(texts))]
    for length in lengths:
        for text_index, first_start, last_start in _find_candidate_runs(
            words, word_hashes, length, rule, bloom_filter
        ):
            passage_words = to_string_array(
                words.vocabulary.take(words.codes[first_start : last_start + length])
            )
            passages[text_index].append(
                (length, first_start - words.bounds[text_index], passage_words)
            )
    return [words.counts(), passages]


def _prefilter_documents(
    docs: DataFrame,
    bloom_filter: BloomFilter,
    lengths: Sequence[int],
    rule: OverlapRule,
) -> DataFrame:
    """Return each row's `n_words` and the candidate `passages` that may contain a window of a given `length`."""
    # Broadcast a plain tuple so executors can unpickle it without having the library installed.
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(tuple(bloom_filter))
    return map_text_column(
        select_keyed_texts(docs),
        lambda texts: _extract_candidate_passages(
            texts, lengths, rule, BloomFilter(*broadcast_filter.value)
        ),
        "n_words bigint, passages array<struct<length: int, start: bigint, words: array<string>>>",
    )


def _document_tokens(prefiltered: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode passages into one `token` per shingle, with its `nearby` context shingles, of which `lead` precede it."""
    context_size = max(rule.window_words - rule.shingle_words, 0)
    n_preceding = least("place", lit(context_size))
    return (
        prefiltered.select("row_key", inline("passages"))
        .select(
            "row_key",
            "length",
            "start",
            rule.shingles(col("words"), col("length")).alias("shingles"),
        )
        .select("*", posexplode("shingles").alias("place", "shingle"))
        .select(
            "row_key",
            xxhash64("length", "shingle").alias("token"),
            (col("start") + col("place")).alias("position"),
            n_preceding.alias("lead"),
            F.slice(
                "shingles",
                col("place") - n_preceding + 1,
                n_preceding + context_size + 1,
            ).alias("nearby"),
        )
    )


def _build_benchmark_windows(items: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each item's distinct windows, with `length` in words and `window` as an ordered array of shingles."""

    def build_windows(words: Column) -> Column:
        length = greatest(least(size(words), lit(rule.window_words)), lit(1))

        def build_window(start: Column) -> Column:
            window = rule.shingles(F.slice(words, start, length), length)
            return struct(length.alias("length"), window.alias("window"))

        return transform(sequence_from_one(size(words) - length + 1), build_window)

    item_words = split_non_empty(ascii_lower(col("text")), NON_ALPHANUMERIC_PATTERN)
    return items.select("item_id", inline(bind(item_words, build_windows))).distinct()


def _prefix_tokens(
    windows: DataFrame, frequencies: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Select each window's rarest tokens and their `offset`, just enough that every match contains at least one."""
    tokens = windows.select("*", posexplode("window").alias("offset", "shingle"))
    with_frequency = join_lookup(
        tokens.withColumn("token", xxhash64("length", "shingle")),
        frequencies,
        ["token"],
        "left",
    )
    sorted_tokens = sort_array(collect_list(struct("frequency", "token", "offset")))
    prefix = F.slice(sorted_tokens, 1, size("window") - rule.needed(col("window")) + 1)
    prefixes = (
        with_frequency.fillna(0, ["frequency"])
        .groupBy(*windows.columns)
        .agg(prefix.alias("prefix"))
    )
    return (
        prefixes.select(*windows.columns, inline("prefix"))
        .filter(col("frequency") > 0)
        .drop("frequency")
    )


def _find_window_matches(
    document_tokens: DataFrame,
    prefixes: DataFrame,
    rule: OverlapRule,
    broadcast_bytes: int,
) -> DataFrame:
    row_bytes = octet_length(concat_ws(" ", "window")) + _ROW_OVERHEAD_BYTES
    if (prefixes.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes:
        candidates = document_tokens.join(broadcast(prefixes), "token")
    else:
        candidates = join_in_tiles(document_tokens, prefixes, ["token"])
    window_start = col("lead") - col("offset")
    within_bounds = (window_start >= 0) & (
        window_start + size("window") <= size("nearby")
    )
    shingle_matches = zip_with(
        F.slice("nearby", window_start + 1, size("window")),
        "window",
        lambda x, y: x == y,
    )
    is_contained = size(array_remove(shingle_matches, False)) >= rule.needed(
        col("window")
    )
    return candidates.filter(when(within_bounds, is_contained)).select(
        "row_key", "item_id", (col("position") - col("offset")).alias("start"), "length"
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, broadcast_bytes: int
) -> DataFrame:
    items = benchmark.select("item_id", text_or_empty("text").alias("text"))
    hashes = map_batches(
        items.select("text"),
        partial(_item_shingle_hashes, rule),
        "hash bigint, length int",
    )
    shingle_count, lengths = hashes.agg(count("*"), collect_set("length")).first()
    prefiltered = materialize(
        _prefilter_documents(
            docs, build_bloom_filter(hashes, shingle_count), lengths, rule
        ),
        "passages",
    )

    tokens = _document_tokens(prefiltered, rule)
    frequencies = tokens.groupBy("token").agg(count("*").alias("frequency"))
    frequencies = materialize(
        coalesce_by_row_count(frequencies, shingle_count), "rarity"
    )
    prefixes = _prefix_tokens(_build_benchmark_windows(items, rule), frequencies, rule)
    prefixes = materialize(
        coalesce_by_row_count(prefixes, shingle_count * rule.window_words), "prefixes"
    )
    matches = (
        _find_window_matches(tokens, prefixes, rule, broadcast_bytes)
        .groupBy("row_key")
        .agg(
            collect_set(struct("start", "length")).alias("hits"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    hit_positions = flatten(
        transform(
            "hits", lambda hit: sequence(hit["start"], hit["start"] + hit["length"] - 1)
        )
    )
    n_hit = col("n_hit")
    return (
        prefiltered.drop("passages")
        .join(matches, "row_key", "left")
        .withColumns(
            {name: sort_array(coalesce(name, array())) for name in ("hits", "item_ids")}
        )
        .withColumn("n_hit", size(array_distinct(hit_positions)).cast("bigint"))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= rule.min_hit_percent * col("n_words")),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find overlaps between full documents (`doc_id`, `text`) and full benchmark items (`item_id`, `text`).

    Each output row has `doc_id`, `n_words`, the matched windows as `hits` (zero-based `start` and `length`, in words),
    their sorted `item_ids`, the number of words they cover as `n_hit`, and `contaminated`.

    Null or empty text produces no words, hits or windows. Rows with null or duplicate IDs are each evaluated on
    their own text. Duplicate items count once; an item with a null ID produces hits but is omitted from `item_ids`.
    An empty benchmark flags nothing, and an empty corpus produces empty output. Other columns are ignored.
    """
    return _compute_overlaps(docs, benchmark, rule, broadcast_bytes).drop("row_key")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all input columns regardless of their names."""
    return rows_without(
        docs,
        _compute_overlaps(docs, benchmark, rule, MAX_BROADCAST_BYTES).filter(
            "contaminated"
        ),
    )
