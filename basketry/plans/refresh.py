"""End-to-end refresh: stage the endpoint responses, then load them to overwrite the snapshot."""

from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from basketry.plans.fetch import FetchReport, stage_responses
from basketry.plans.load import LoadReport, load_staged
from basketry.plans.retry import RETRY_DELAY, with_retry
from basketry.storage.warehouse import Warehouse


class RefreshReport(NamedTuple):
    """Metrics from the fetch and load steps."""

    fetch: FetchReport
    load: LoadReport


def refresh(
    responses: DataFrame,
    staging_dir: str,
    warehouse: Warehouse,
    loaded_at: datetime | None = None,
    *,
    strict: bool = False,
    retries: int = 0,
    retry_delay: timedelta = RETRY_DELAY,
) -> RefreshReport:
    """Stage the valid responses and, if staging succeeds, load them. Each step is retried independently.

    Ranges are checked during staging, so a response the tables cannot store is rejected at the response level,
    with its URL and body recorded. In strict mode, one such response or one invalid file fails the refresh.
    """
    stage = partial(
        stage_responses, responses, staging_dir, check_ranges=True, strict=strict
    )
    load = partial(load_staged, staging_dir, warehouse, loaded_at, strict=strict)
    return RefreshReport(
        with_retry(stage, retries, retry_delay), with_retry(load, retries, retry_delay)
    )
