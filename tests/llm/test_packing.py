import os
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketry.llm.packing import assemble_sequences, pack_pieces
from basketry.llm.packing_plan import build_linear_groups, plan_packing
from basketry.llm.queries import TOKENIZER_NAME, packed_pieces
from basketry.llm.tokens import WordCache, tokenize_and_split
from tests.llm.support import (
    DOCS_SCHEMA,
    sorted_rows,
    documents,
    make_clean_text,
    query_rows,
    with_extra_columns,
)


def tokenizer_file(name=TOKENIZER_NAME):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_chunks(rows, capacity, tokenizer_name=TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), capacity):
            chunk = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, start // capacity, start, len(chunk), chunk.tobytes()


def count_gapless_sequences(placements, capacity):
    sequences = {}
    for sequence_id, offset, length in sorted(placements):
        sequences.setdefault(sequence_id, []).append((offset, length))
    for chunks in sequences.values():
        *expected_offsets, end = accumulate((length for _, length in chunks), initial=0)
        assert [offset for offset, _ in chunks] == expected_offsets and end <= capacity
    return len(sequences)


def count_planned_sequences(plan):
    return max(entry.first_sequence + entry.sequences for entry in plan)


def test_query_matches_reference_tokens_with_minimal_padding(spark, sample_dir):
    chunks = list(
        reference_token_chunks(
            query_rows(sample_dir, "SELECT doc_id, text FROM documents", "documents"),
            4096,
        )
    )
    rows = packed_pieces(spark, sample_dir).collect()
    assert sorted_rows([tuple(row[:5]) for row in rows]) == sorted_rows(
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    )
    num_sequences = count_gapless_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 4096
    )
    assert num_sequences <= 1.01 * sum(row.length for row in rows) / 4096


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_tokenization_matches_reference_on_edge_cases(spark, name):
    rng = random.Random(0)
    fragments = [
        *"aΣİ1'. \n\t\x1c\x85\u00a0\u0301😀",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "Word",
    ]
    fragments += [*"ÉßJ\u030c×,!#)"]
    rows = list(
        enumerate(
            "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)
        )
    )
    rows += [
        (None, None),
        (None, ""),
        (0, "a " * 31),
        (0, "a " * 32),
        (0, "a " * 32),
        (1, make_clean_text(0, 30_000)),
    ]
    docs_df = with_extra_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "piece length start"
    )
    assert sorted_rows(
        tokenize_and_split(docs_df, tokenizer_file(name), 1, 32)
    ) == sorted_rows(list(reference_token_chunks(rows, 32, name)))


@pytest.mark.parametrize("max_words", [0, 50, 100_000])
def test_word_cache_encodes_correctly_when_full(max_words):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    cache = WordCache(max_words)
    assert WordCache.suits(tokenizer)
    for text in (
        "",
        make_clean_text(0).title(),
        make_clean_text(1),
        f"{make_clean_text(0)}!",
    ):
        (token_ids,) = cache.encode(tokenizer, pa.array([text]))
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40), max_size=30),
    st.integers(1, 12),
)
def test_plan_assigns_each_chunk_exactly_once(length_counts, num_groups):
    ranks, placements = [], []
    for entry in plan_packing(length_counts, 60, num_groups):
        for index in range(entry.sequences * entry.per_sequence):
            sequence, slot = divmod(index, entry.per_sequence)
            ranks.append((entry.length, entry.first_rank + index))
            placements.append(
                (
                    entry.first_sequence + sequence,
                    entry.first_offset + slot * entry.length,
                    entry.length,
                )
            )
    assert sorted(ranks) == sorted(
        (length, rank)
        for length, count in length_counts.items()
        for rank in range(count)
    )
    count_gapless_sequences(placements, 60)


def test_groups_have_equal_cardinality_and_round_up():
    groups = build_linear_groups({9: 1, 8: 3, 7: 1, 5: 4}, 3)
    assert {size: list(members) for size, members in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 1), (7, 1), (5, 1)],
        5: [(5, 3)],
    }


def test_configuration_packing_finds_optimum_missed_by_best_fit():
    length_counts = {44: 10**9, 28: 2 * 10**9}
    assert (
        count_planned_sequences(
            plan_packing(length_counts, 100, groups=3, small_share=0.25)
        )
        == 10**9
    )
    assert (
        count_planned_sequences(plan_packing(length_counts, 100, small_share=1))
        > 1.16 * 10**9
    )


def test_packing_handles_skewed_lengths_and_column_name_collisions(spark):
    lengths = [7] * 3_000 + [
        random.Random(seed).randint(1, 100) for seed in range(2_000)
    ]
    chunks_df = spark.createDataFrame(
        [(None, length) for length in lengths], "doc_id bigint, length int"
    )
    packed_df = pack_pieces(
        with_extra_columns(chunks_df, "shard serial piece nth offset"), capacity=100
    )
    assert packed_df.columns == [
        "doc_id",
        "length",
        "shard",
        "serial",
        "piece",
        "nth",
        "a.b",
        "sequence_id",
        "offset",
    ]
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    assert Counter(row.length for row in placements) == Counter(lengths)
    assert count_gapless_sequences(placements, 100) <= 1.02 * sum(lengths) / 100
    assert pack_pieces(chunks_df.limit(0)).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 101])
def test_invalid_length_raises_value_error(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(spark.createDataFrame([(length,)], "length int"), capacity=100)


def test_sequences_contain_each_chunk_at_its_offset(spark):
    docs_df = documents(spark, [make_clean_text(n, n) for n in range(40)])
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, tokenizer_file(), 1, 64), capacity=64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.token_ids[4 * chunk.offset :].startswith(chunk.token_ids)
        assert (chunk.doc_id, chunk.offset) in zip(
            sequence.doc_ids, sequence.offsets, strict=True
        )
