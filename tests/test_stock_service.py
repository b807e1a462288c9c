"""Test the live stock feed using in-process mock transports. All credentials are fake."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
from datetime import date

import pytest

from tests.support import as_multiset, get_file_mtimes
from tillhouse.plans.bronze import fetch_feed
from tillhouse.quality.feed_audit import feed_reliability
from tillhouse.runtime.frames import create_literal_df
from tillhouse.sources.stock_client import (
    LoginError,
    Reply,
    Request,
    StockClient,
    send_over_http,
)
from tillhouse.sources.stock_service import (
    ArchivingFeed,
    RawResponseStore,
    StockService,
)
from tillhouse.storage.lake import Lake

GOOD, EMPTY, DOWN, CUT_OFF = DAYS = [date(2021, 5, day) for day in (5, 6, 7, 8)]


def client(transport, password="made-up-secret"):
    return StockClient(
        "https://stock.example/",
        "loader",
        password,
        retry_pause_seconds=0,
        transport=transport,
    )


def strict_service():
    """Return a mock transport that validates each request against the API protocol."""

    def handle_request(request):
        if (request.method, request.url) == ("POST", "https://stock.example/auth"):
            is_authenticated = request.body == {
                "username": "loader",
                "password": "made-up-secret",
            }
            return [
                (
                    Reply(200, '{"access_token": "made-up-token"}')
                    if is_authenticated
                    else Reply(401, "")
                )
            ]
        assert (request.method, request.url) == (
            "GET",
            "https://stock.example/out_of_stock",
        )
        assert request.headers == {"Authorization": "jwt made-up-token"}
        record = {
            "date": request.body["date"],
            "product_id": request.body.get("store_id", 0) * 10,
        }
        overrides_by_date = {
            "2021-05-06": Reply(200, "[]"),
            "2021-05-07": Reply(503, "<html>Back soon</html>"),
            "2021-05-08": Reply(200, '[{"product_id": 1}, {"pro'),
        }
        return [
            overrides_by_date.get(
                request.body["date"], Reply(200, json.dumps([record] * 2, indent=4))
            )
        ]

    return handle_request


def test_fetch_queries_each_store_and_writes_only_dates_with_records(
    spark, root, caplog
):
    stores_df = create_literal_df(spark, [(1,), (2,), (2,), (None,)], "store_id int")
    lake = Lake(spark, root)
    ingested_df = fetch_feed(
        lake, StockService(client(strict_service()), stores_df), DAYS
    )
    assert as_multiset(
        ingested_df.select("run_date", "store_id", "product_id")
    ) == as_multiset([(GOOD, 1, 10), (GOOD, 2, 20)] * 2)
    assert lake.bronze.dates("out_of_stock") == [GOOD]
    assert f"failed stock replies with status 503: {DOWN} (4)" in caplog.text
    assert f"malformed stock replies with status 200: {CUT_OFF} (2)" in caplog.text
    assert "made-up" not in caplog.text + repr(client(strict_service()))


def test_raw_responses_are_archived_for_reporting(spark, root):
    feed = ArchivingFeed(StockService(client(strict_service())), RawResponseStore(root))
    for dates in ([GOOD, DOWN], [DOWN]):
        fetch_feed(Lake(spark, root), feed, dates)
    report_df = feed_reliability(spark, RawResponseStore(root))
    expected = [(GOOD, 1, 1), (EMPTY, 0, 0), (DOWN, 4, 0)]
    assert as_multiset(
        report_df.select("request_date", "replies", "answered")
    ) == as_multiset(expected)


def test_fetch_supports_chain_wide_request_with_custom_date_format(spark, root):
    service = StockService(client(strict_service()), date_format="yyyy-dd-MM")
    ingested_df = fetch_feed(Lake(spark, root), service, [date(2021, 4, 30)])
    assert as_multiset(ingested_df.select("store_id", "date")) == as_multiset(
        [(None, "2021-30-04")] * 2
    )


@pytest.mark.parametrize(
    "answer",
    [
        Reply(401, "no"),
        Reply(None, None),
        Reply(200, "{}"),
        Reply(200, "[]"),
        Reply(200, "<html>"),
    ],
)
def test_failed_login_writes_nothing(spark, root, answer):
    with pytest.raises(LoginError):
        fetch_feed(
            Lake(spark, root), StockService(client(lambda request: [answer])), DAYS
        )
    assert not get_file_mtimes(root)


def test_expired_token_is_refreshed(spark, root):
    login_requests = []

    def handle_request(request):
        if request.method == "POST":
            login_requests.append(request)
            return [
                Reply(200, json.dumps({"access_token": f"token-{len(login_requests)}"}))
            ]
        is_expired = request.headers["Authorization"] == "jwt token-1"
        return [Reply(401, "{}") if is_expired else Reply(200, '{"product_id": 3}')]

    assert (
        fetch_feed(
            Lake(spark, root), StockService(client(handle_request)), [GOOD]
        ).count()
        == 1
    )


def test_http_transport_sends_json_body_and_reports_failures(monkeypatch):
    class Response(io.BytesIO):
        status = 200

    http_error = urllib.error.HTTPError("", 503, "", None, io.BytesIO(b"down"))
    outcomes = [Response(b"[]"), http_error, TimeoutError()]
    calls = []

    def mock_urlopen(req, timeout):
        calls.append(
            (req.get_method(), req.data, req.get_header("Authorization"), timeout)
        )
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    request = Request(
        "GET", "https://stock.example", {"Authorization": "jwt t"}, {"date": "d"}, 5
    )
    responses = [response for _ in range(3) for response in send_over_http(request)]
    assert responses == [Reply(200, "[]"), Reply(503, "down"), Reply(None, None)]
    assert calls[0] == ("GET", b'{"date": "d"}', "jwt t", 5)
