"""Spark source that fetches order endpoints concurrently on the executors."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from datetime import datetime
from http.client import HTTPException, IncompleteRead
from itertools import islice
from threading import Thread
from time import monotonic
from urllib import request
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha2, when
from pyspark.sql.types import StructType

from basketry.functions.clock import timestamp_literal, utc_now
from basketry.operators.partitioning import repartition_across_cores
from basketry.schemas import RESPONSE_SCHEMA
from basketry.session import register_module_by_value
from basketry.sources.documents import request_failure
from basketry.storage.scratch import materialize

register_module_by_value(__name__)

TIMEOUT_SECONDS = 30.0
_READ_BYTES = 1 << 20


class FetchError(RuntimeError):
    """Raised in strict mode when a request fails or its response is unusable."""


def _http_get(
    opener: request.OpenerDirector, url: str | None, timeout: float
) -> tuple[int | None, bytes | None]:
    deadline = monotonic() + timeout
    try:
        with opener.open(url or "", timeout=timeout) as response:
            chunks = []
            # The socket timeout only covers idle connections; the deadline also aborts slowly streamed responses.
            while chunk := response.read1(_READ_BYTES):
                if monotonic() > deadline:
                    raise TimeoutError(url)
                chunks.append(chunk)
            if missing_bytes := getattr(response, "length", None):
                raise IncompleteRead(b"", missing_bytes)
            return response.status or 200, b"".join(chunks)
    except HTTPError as error:
        error.close()
        return error.code, None
    except (OSError, HTTPException, ValueError):
        return None, None


def _fetch_with_deadline(
    opener: request.OpenerDirector, url: str | None, timeout: float
) -> tuple[int | None, bytes | None]:
    """Return the status and body of a GET request, or (None, None) if no complete response arrives in time.

    The socket timeout resets with every byte received, so the request runs in a daemon thread that can be abandoned.
    """
    future = Future()

    def run_request() -> None:
        try:
            future.set_result(_http_get(opener, url, timeout))
        except Exception as error:
            future.set_exception(error)

    Thread(target=run_request, daemon=True).start()
    return future.result() if wait([future], timeout).done else (None, None)


def build_requests(
    spark: SparkSession, urls: Iterable[str], fetched_at: datetime | None = None
) -> DataFrame:
    """Build the requests for one refresh: one row per URL, with a `response_id` and a shared `fetched_at`."""
    urls = pa.array(list(urls), pa.string())
    url_table = pa.table(
        {
            "response_id": pa.array(range(1, len(urls) + 1), pa.int64()),
            "endpoint_url": urls,
        }
    )
    fetched_at_col = timestamp_literal(fetched_at or utc_now()).alias("fetched_at")
    return spark.createDataFrame(url_table).select(
        "response_id", fetched_at_col, "endpoint_url"
    )


def fetch(
    requests: DataFrame,
    *,
    strict: bool = False,
    timeout: float = TIMEOUT_SECONDS,
    per_task: int = 8,
    make_opener: Callable[[], request.OpenerDirector] = request.build_opener,
) -> DataFrame:
    """Fetch every `endpoint_url` and return the requests with `status_code` and `body` columns added.

    Each task runs up to `per_task` concurrent requests and buffers at most that many bodies. A request that
    fails or times out gets a null status without affecting the others. In strict mode, failures and error
    statuses raise `FetchError` instead. Use `make_opener` to configure proxies, credentials or additional
    URL schemes.

    Responses are materialized to scratch storage before being returned. Endpoints are nondeterministic,
    so neither a second action nor a lost executor may trigger a refetch.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = make_opener()
        with ThreadPoolExecutor(per_task) as pool:
            for batch in batches:
                pending_urls, in_flight = enumerate(batch["endpoint_url"]), {}
                while True:
                    for row_index, url in islice(
                        pending_urls, per_task - len(in_flight)
                    ):
                        in_flight[
                            pool.submit(
                                _fetch_with_deadline, opener, url.as_py(), timeout
                            )
                        ] = row_index
                    if not (
                        completed := list(
                            wait(in_flight, return_when=FIRST_COMPLETED).done
                        )
                    ):
                        break
                    statuses, bodies = zip(*(future.result() for future in completed))
                    completed_requests = batch.take(
                        [in_flight.pop(future) for future in completed]
                    )
                    with_status = completed_requests.append_column(
                        "status_code", pa.array(statuses, pa.int32())
                    )
                    yield with_status.append_column(
                        "body", pa.array(bodies, pa.binary())
                    )

    schema = StructType([*requests.schema, RESPONSE_SCHEMA["status_code"]]).add(
        "body", "binary"
    )
    raw_responses = repartition_across_cores(requests).mapInArrow(
        fetch_partition, schema
    )
    responses = materialize(
        raw_responses.withColumn("body", col("body").cast("string")), "responses"
    )
    if strict:
        failure_reason = request_failure(col("status_code"))
        if (
            failed_row := responses.filter(failure_reason.isNotNull())
            .select("endpoint_url", "status_code")
            .first()
        ):
            raise FetchError(
                f"{failed_row.endpoint_url}: {failed_row.status_code or 'no answer'}"
            )
    return responses


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return the outcome of each request, plus the body size and SHA-256 for successful ones."""
    failure_reason = request_failure(col("status_code"))
    body = when(failure_reason.isNull(), coalesce("body", lit("")).cast("binary"))
    return responses.select(
        "response_id",
        coalesce(failure_reason, lit("fetched")).alias("outcome"),
        octet_length(body).cast("bigint").alias("body_bytes"),
        sha2(body, 256).alias("body_sha256"),
    )
