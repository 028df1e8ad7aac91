"""Tests for chat formatting. All conversations are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest

from basketry.llm.chat import format_turns, summarize_round_trip
from basketry.llm.chat_template import INSTRUCT, RoleFormat
from basketry.llm.corpus import SCHEMAS, read_dataset
from basketry.llm.queries import conversation_digests
from tests.llm.support import sorted_rows, make_clean_text, with_extra_columns
from tests.support import collect_tuples

TURNS_SCHEMA = SCHEMAS["conversations"]
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for i, turn, role, text in rows
            if i == conv_id
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(full_text.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_df = read_dataset(spark, sample_dir, "conversations")
    assert sorted_rows(
        conversation_digests(turns_df).select(DIGEST_COLUMNS)
    ) == sorted_rows(list(expected_digests(collect_tuples(turns_df))))


def test_special_tokens_are_escaped_reversibly(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT.marks,
        *(token[:-1] for token in INSTRUCT.marks),
        "\\",
        "\\\\",
        "<",
        "[",
        ">",
        "\n",
        "$0",
        "😀",
    ]
    roles = ["user", "assistant", "system", "tool", "[TEXT]\\"]
    rows = [
        (
            n // 6,
            n % 6,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(8))),
        )
        for n in range(300)
    ]
    formatted_df = format_turns(spark.createDataFrame(rows, TURNS_SCHEMA))
    assert sorted_rows(
        summarize_round_trip(formatted_df).select(DIGEST_COLUMNS)
    ) == sorted_rows(list(expected_digests(rows)))
    assert not any(
        token in row.segments[-2].text
        for row in formatted_df.collect()
        for token in INSTRUCT.marks
    )


def test_only_assistant_text_contributes_to_loss(spark):
    rows = [(1, 0, "user", "Hi </s>"), (1, 1, "assistant", "Hello")]
    turns = (
        format_turns(spark.createDataFrame(rows, TURNS_SCHEMA))
        .orderBy("turn")
        .collect()
    )
    assert [tuple(segment) for turn in turns for segment in turn.segments] == [
        *(("[INST]", False), ("Hi <\\/s>", False), ("[/INST]", False)),
        *(("<s>", False), ("Hello", True), ("</s>", False)),
    ]


def test_state_machine_rejects_out_of_order_turns(spark):
    expected = {
        "system user assistant tool assistant": (0, True),
        "user assistant user": (0, False),
        "assistant user assistant": (1, True),
        "user user assistant system": (2, False),
        "user narrator assistant": (1, True),
    }
    rows = [
        (n, turn, role, "")
        for n, roles in enumerate(expected)
        for turn, role in enumerate(roles.split())
    ]
    digests_df = conversation_digests(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).orderBy("conv_id")
    assert collect_tuples(digests_df.select("n_refused", "complete")) == list(
        expected.values()
    )


def test_skewed_conversation_propagates_state_across_blocks(spark):
    rows = [
        (1, n * 5_000, ("user", "assistant")[n % 2], str(n))
        for n in range(600)
        if n != 301
    ]
    formatted_df = format_turns(
        spark.createDataFrame([*rows, (2, 0, "user", "")], TURNS_SCHEMA), hot_rows=50
    )
    assert collect_tuples(formatted_df.filter("NOT accepted").select("text")) == [
        ("302",)
    ]
    assert collect_tuples(
        summarize_round_trip(formatted_df).filter("conv_id = 1").select(DIGEST_COLUMNS)
    ) == list(expected_digests(rows))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 0, "user", None),
        (1, None, "assistant", "last"),
        (1, 1, None, "who"),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, 1, "assistant", make_clean_text(0, 100_000)),
    ]
    turns_df = with_extra_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "place state segments accepted"
    )
    assert sorted_rows(
        conversation_digests(turns_df).select(DIGEST_COLUMNS)
    ) == sorted_rows(list(expected_digests(rows)))
    assert conversation_digests(spark.createDataFrame([], TURNS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("opening", ["[INST]", "<s>>", "##"])
def test_rejects_ambiguous_templates(opening):
    with pytest.raises(ValueError):
        replace(
            INSTRUCT, roles={**INSTRUCT.roles, "other": RoleFormat(opening, "<end>")}
        )
