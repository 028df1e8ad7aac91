"""Endpoint fetching, tested with local files and a fake URL scheme. No network connections are opened."""

import time
from email.message import Message
from io import BytesIO
from urllib import request
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from basketry import schemas
from basketry.session import register_module_by_value
from basketry.sources import endpoints
from tests.support import collect_tuples

register_module_by_value(__name__)


class SlowResponse(BytesIO):
    def read1(self, size=-1):
        time.sleep(0.05)
        return b" "


class TruncatedResponse(BytesIO):
    length = 100


class FaultyHandler(request.BaseHandler):
    def test_open(self, req):
        if req.selector == "silent":
            raise TimeoutError(f"no answer in {req.timeout} seconds")
        if req.selector == "slow-headers":
            time.sleep(60)
        if req.selector == "busy":
            raise HTTPError(req.full_url, 503, "busy", Message(), BytesIO(b"{}"))
        return addinfourl(
            {"trickle": SlowResponse, "cut": TruncatedResponse}[req.selector](b"{"),
            Message(),
            req.full_url,
            200,
        )


def fetch(spark, urls, **options):
    requests = endpoints.build_requests(spark, urls)
    return endpoints.fetch(
        requests, make_opener=lambda: request.build_opener(FaultyHandler), **options
    )


def test_failed_request_does_not_affect_other_requests(spark, tmp_path):
    body = "豆腐\r\n" * 400_000
    (tmp_path / "orders").write_bytes(body.encode())
    urls = [
        (tmp_path / "orders").as_uri(),
        "test:busy",
        "test:silent",
        "test:trickle",
        "test:cut",
        "no address",
    ]
    responses = fetch(spark, urls, timeout=2)
    assert responses.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.RESPONSE_SCHEMA
    ]
    response_rows = collect_tuples(
        responses.orderBy("response_id").select("status_code", "body")
    )
    assert response_rows == [(200, body), (503, None), *[(None, None)] * 4]
    outcomes = [
        row[1:3]
        for row in sorted(collect_tuples(endpoints.summarize_responses(responses)))
    ]
    assert outcomes == [
        ("fetched", len(body.encode())),
        ("http_error", None),
        *[("no_answer", None)] * 4,
    ]


def test_endpoints_are_fetched_only_once(spark, tmp_path):
    (tmp_path / "orders").write_text("first")
    responses = fetch(spark, [(tmp_path / "orders").as_uri()])
    (tmp_path / "orders").write_text("second")
    assert responses.first().body == "first"


@pytest.mark.parametrize("url", ["test:busy", "test:silent"])
def test_strict_mode_error_includes_failed_url(spark, url):
    with pytest.raises(endpoints.FetchError, match=url):
        fetch(spark, ["data:,{}", url], strict=True)


def test_timeout_applies_while_waiting_for_headers(spark):
    start_time = time.monotonic()
    responses = fetch(
        spark, ["test:slow-headers", *["data:,{}"] * 40], timeout=1, per_task=2
    )
    assert [row.status_code for row in responses.orderBy("response_id").collect()] == [
        None,
        *[200] * 40,
    ]
    assert time.monotonic() - start_time < 30
