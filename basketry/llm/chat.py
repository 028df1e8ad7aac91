"""Chat formatting: a state machine validates the role order, and a template renders each turn as segments.

Turns stay one per row, so conversations of any length are never aggregated. Validation needs only the previous
turn's state; a conversation too long for one task is split into blocks, with that state carried across them.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketry.llm.batches import set_default_batch_size
from basketry.llm.chat_template import INSTRUCT, START, UNKNOWN, ChatTemplate
from basketry.llm.expressions import text_or_empty
from basketry.operators.sequences import OrderedGroups, number_block
from basketry.operators.skew import HOT_KEY_THRESHOLD, hot_keys

_NULL_TURN_POSITION = 2**63 - 1
_TURN_ORDER = ["place", "role", "text"]
_BATCH_SIZE = 256
_SUMMARY_SCHEMA = """n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,
    n_refused bigint, complete boolean"""


def _build_segments(template: ChatTemplate) -> Column:
    def make_segment(text: Column | str, loss: bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(loss).alias("loss"))

    role = col("role")
    text = template.escape(col("text"))
    before_name, before_text, after_text = template.other_role
    segments = array(
        *map(
            make_segment,
            (before_name, template.escape(role), before_text, text, after_text),
        )
    )
    for name, fmt in template.roles.items():
        role_segments = array(
            make_segment(fmt.opening),
            make_segment(text, fmt.learn_text),
            make_segment(fmt.closing, fmt.learn_closing),
        )
        segments = when(role == name, role_segments).otherwise(segments)
    return segments


def _is_valid_transition(template: ChatTemplate, state: Column) -> Column:
    is_valid = lit(False)
    for from_state, allowed_roles in template.transitions.items():
        is_valid |= (state == from_state) & col("role").isin(*allowed_roles)
    return is_valid


def _with_turn_position(turns: DataFrame) -> DataFrame:
    return turns.withColumn(
        "place", coalesce(col("turn").cast("bigint"), lit(_NULL_TURN_POSITION))
    )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return `conv_id`, `turn`, `role`, `text`, `segments` (`text`, `loss`), `accepted` and `state` for each turn.

    `accepted` flags whether the role is a valid transition, and `state` is the resulting state. Rejected turns
    are still formatted, so the caller can decide what to drop.

    Turns are ordered by `turn` (nulls last), role and text. A null role or text is treated as empty. An unknown
    role is rendered by name, rejected and excluded from the loss. Duplicate rows count as separate turns. Rows
    with a null `conv_id` form one conversation. Text is never truncated, empty input produces empty output, and
    other columns are ignored.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    state = when(col("role").isin(*template.roles), col("role")).otherwise(UNKNOWN)
    hot_conv_ids = hot_keys(normalized, ["conv_id"], hot_rows)
    conversations = OrderedGroups(
        ["conv_id"], _TURN_ORDER, number_block("place"), hot_conv_ids
    )
    return conversations.previous(
        _with_turn_position(normalized), "state_before", state
    ).select(
        *normalized.columns,
        _build_segments(template).alias("segments"),
        _is_valid_transition(template, coalesce("state_before", lit(START))).alias(
            "accepted"
        ),
        state.alias("state"),
    )


def _iter_chunks(rows: Iterable) -> Iterator[list]:
    rows = iter(rows)
    while chunk := list(islice(rows, _BATCH_SIZE)):
        yield chunk


def _summary(template: ChatTemplate, turns: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_rejected = 0
    state = START
    for chunk in _iter_chunks(turns):
        segments = [segment for turn in chunk for segment in turn["segments"]]
        formatted = "".join(segment["text"] for segment in segments)
        loss_text = template.unescape(
            "".join(segment["text"] for segment in segments if segment["loss"])
        )
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
        n_rejected += sum(not turn["accepted"] for turn in chunk)
        state = chunk[-1]["state"]
    is_complete = state in template.final_states
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_rejected,
        is_complete,
    )


def _summarize_conversations(
    template: ChatTemplate, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    turns = (turn for batch in batches for turn in batch.to_pylist())
    summaries = (
        (conv_id, *_summary(template, group))
        for conv_id, group in groupby(turns, itemgetter("conv_id"))
    )
    for chunk in _iter_chunks(summaries):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


def summarize_round_trip(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse the output of `format_turns` and checksum each conversation to verify that formatting is lossless.

    `turns_sha256` covers the role, newline, text and newline of every parsed turn. `loss_sha256` and `loss_chars`
    cover the unescaped text of the segments flagged `loss`. `complete` is true if the last state is a final state.
    SHA-256 is sequential, so each conversation streams through a single task in constant memory.
    """
    set_default_batch_size(formatted.sparkSession)
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_SUMMARY_SCHEMA)]
    )
    ordered = (
        _with_turn_position(formatted)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", *_TURN_ORDER)
    )
    turns = ordered.select("conv_id", "segments", "accepted", "state")
    return turns.mapInArrow(
        partial(_summarize_conversations, template, to_arrow_schema(schema)), schema
    )
