"""Job-level retries for failures that persist after Spark's own task retries."""

import logging
import time
from collections.abc import Callable
from datetime import timedelta
from typing import TypeVar

log = logging.getLogger(__name__)

T = TypeVar("T")

RETRY_DELAY = timedelta(minutes=2)


def with_retry(
    job: Callable[[], T],
    retries: int = 1,
    delay: timedelta = RETRY_DELAY,
    progress: Callable[[], int] = lambda: 0,
) -> T:
    """Run an idempotent job with retries, logging each retried failure and re-raising the final one.

    A multi-step job can report its current step through `progress`; failing at a new step resets the retry count.
    """
    last_failed_step, failures = None, 0
    while True:
        try:
            return job()
        except Exception as error:
            step = progress()
            failures = failures + 1 if step == last_failed_step else 1
            last_failed_step = step
            if failures > retries:
                raise
            log.error(
                "attempt %d of %d failed, trying again in %s: %s",
                failures,
                retries + 1,
                delay,
                error,
            )
        time.sleep(delay.total_seconds())
