"""Fetch job: parse endpoint responses into cleaned nested orders and stage one JSON batch per refresh."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    size,
    struct,
    transform,
    when,
)

from basketry.functions.clock import format_compact_timestamp
from basketry.functions.numbers import total
from basketry.functions.text import default_if_empty
from basketry.operators.cleaning import basket_size, clean_fields
from basketry.operators.partitioning import repartition_across_cores
from basketry.schemas import DEFAULT_EVAL_SET, RAW_ORDER_SCHEMA
from basketry.sources import documents
from basketry.sources.endpoints import FetchError
from basketry.sources.staging import StagingFolder
from basketry.storage.scratch import cached, materialize

log = logging.getLogger(__name__)


class FetchReport(NamedTuple):
    """Counts and staged batch paths from one run of the fetch job."""

    orders_received: int
    orders_cleaned: int
    responses_rejected: int
    batch_paths: list[str]


def batch_name(fetched_at: Column) -> Column:
    """Build the batch name for a refresh, such as `orders_20250304_101000`."""
    return concat(lit("orders_"), format_compact_timestamp(fetched_at))


def stage_responses(
    responses: DataFrame,
    staging_dir: str,
    *,
    check_ranges: bool = False,
    strict: bool = False,
) -> FetchReport:
    """Clean and stage the orders from all valid responses, one batch per `fetched_at`.

    An entire response is rejected, and recorded with the reason, if its request failed or its body cannot be
    parsed. With `check_ranges`, it is also rejected if it contains a number the tables cannot store. In strict
    mode, any rejection raises `FetchError` and nothing is staged. A refresh whose accepted responses contain no
    orders still gets a batch, because an empty batch truncates the tables. A late-arriving response is added
    to the pending batch for its refresh.
    """
    staging = StagingFolder(responses.sparkSession, staging_dir)
    is_accepted = documents.is_loadable() if check_ranges else documents.is_readable()
    with cached(
        documents.judge_responses(
            repartition_across_cores(responses, "fetched_at", "response_id")
        )
    ) as validated:
        counts = validated.agg(
            total(when(documents.is_readable(), documents.order_count())),
            total(when(is_accepted, documents.order_count())),
            count_if(~is_accepted).alias("rejected"),
        ).first()
        if counts.rejected:
            staging.record_rejects("responses", validated.filter(~is_accepted))
            if strict:
                raise FetchError(
                    f"{counts.rejected} responses were rejected; see the records in {staging_dir}"
                )
        envelopes = validated.filter(is_accepted).select(
            batch_name(col("fetched_at")).alias("batch_name"),
            concat_ws(" ", "response_id", "endpoint_url").alias("origin"),
            transform("orders", lambda order: struct(*clean_fields(order))).alias(
                "orders"
            ),
        )
        report = FetchReport(*counts, staging.stage(envelopes))
    log.info(
        "received %d orders, cleaned %d, rejected %d responses, staged %s", *report
    )
    return report


def order_headers(responses: DataFrame, staging_dir: str) -> DataFrame:
    """Return one typed row per order in the readable responses, with its position and raw line count.

    Unreadable responses are recorded as rejected in the staging folder.
    """

    def build_header(order: Column, index: Column) -> Column:
        fields = {"order_pos": index + 1} | {
            name: order[name] for name in RAW_ORDER_SCHEMA.names
        }
        fields["eval_set"] = default_if_empty(fields["eval_set"], DEFAULT_EVAL_SET)
        fields["raw_lines"] = size(fields.pop("products")).cast("bigint")
        return struct(*(value.alias(name) for name, value in fields.items()))

    validated = documents.judge_responses(repartition_across_cores(responses))
    validated = materialize(
        validated.withColumn("orders", transform("orders", build_header)),
        "order-headers",
    )
    is_readable = documents.is_readable()
    StagingFolder(responses.sparkSession, staging_dir).record_rejects(
        "responses", validated.filter(~is_readable)
    )
    return documents.orders_of(validated.filter(is_readable), "response_id")


def compute_refresh_metrics(responses: DataFrame) -> DataFrame:
    """Count request outcomes, received orders and lines, and resulting table rows for each refresh."""
    verdict = col("verdict")
    is_readable = documents.is_readable()
    is_loadable = documents.is_loadable()
    return (
        documents.judge_responses(repartition_across_cores(responses))
        .groupBy("fetched_at")
        .agg(
            count("*").alias("requests"),
            count_if(verdict.isin(documents.NO_ANSWER, documents.HTTP_ERROR)).alias(
                "failed"
            ),
            count_if(
                verdict.isin(
                    documents.TOO_LARGE, documents.MALFORMED, documents.BAD_VALUE
                )
            ).alias("unreadable"),
            count_if(verdict == documents.OUT_OF_RANGE).alias("out_of_range"),
            count_if(is_loadable).alias("loaded"),
            total(when(is_readable, documents.order_count())).alias("orders_received"),
            total(when(is_readable, documents.line_count())).alias("lines_received"),
            total(when(is_loadable, documents.order_count())).alias("order_rows"),
            total(when(is_loadable, documents.line_count(basket_size))).alias(
                "line_rows"
            ),
        )
    )
