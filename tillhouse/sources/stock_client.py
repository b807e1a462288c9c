"""HTTP client for the stock service, used within a single Spark task.

The module is pickled by value with the task, so executors don't need the package installed.
"""

from __future__ import annotations

import http.client
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle

# Flush buffered responses to Spark once their bodies total this many characters.
CHARACTERS_PER_BATCH = 8_000_000

RESPONSE_SCHEMA = pa.schema(
    [
        ("reply_id", pa.int64()),
        ("store_id", pa.int64()),
        ("request_date", pa.date32()),
        ("fetched_at", pa.timestamp("us")),
        ("status", pa.int32()),
        ("body", pa.string()),
    ]
)


class LoginError(RuntimeError):
    """Login to the stock service failed or returned no access token."""


@dataclass(frozen=True)
class Request:
    method: str
    url: str
    headers: dict[str, str] = field(repr=False)
    body: dict[str, Any] = field(repr=False)
    timeout_seconds: float


@dataclass(frozen=True)
class Reply:
    """An HTTP response. The status is None after a connection error or timeout."""

    status: int | None
    body: str | None
    reply_id: int | None = None
    fetched_at: datetime | None = None


Transport = Callable[[Request], Iterable[Reply]]


def send_over_http(request: Request) -> list[Reply]:
    """Send one HTTP request with a JSON body, even for GET. This is the default transport."""
    http_request = urllib.request.Request(
        request.url, json.dumps(request.body).encode(), method=request.method
    )
    for name, value in {"Content-Type": "application/json", **request.headers}.items():
        # A redirect must not leak the token to another host.
        http_request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(
            http_request, timeout=request.timeout_seconds
        ) as response:
            return [
                Reply(response.status, response.read().decode("utf-8-sig", "replace"))
            ]
    except urllib.error.HTTPError as error:
        return [Reply(error.code, error.read().decode("utf-8-sig", "replace"))]
    except (OSError, http.client.HTTPException):
        return [Reply(None, None)]


@dataclass(frozen=True)
class StockClient:
    """Stock service client with configurable endpoints, credentials, timeout and retries."""

    base_url: str
    username: str = field(repr=False)
    password: str = field(repr=False)
    auth_endpoint: str = "auth"
    data_endpoint: str = "out_of_stock"
    timeout_seconds: float = 60
    retries: int = 1
    retry_pause_seconds: float = 1
    transport: Transport = field(default=send_over_http, repr=False)

    def log_in(self) -> str:
        """Exchange the username and password for an access token."""
        credentials = {"username": self.username, "password": self.password}
        response = self._send("POST", self.auth_endpoint, {}, credentials)[-1]
        if response.status is None or not 200 <= response.status < 300:
            raise LoginError(
                f"login to the stock service failed with status {response.status}"
            )
        try:
            token = json.loads(response.body)["access_token"]
        except (TypeError, ValueError, KeyError):
            token = None
        if not token:
            raise LoginError(
                "the stock service accepted the login but gave no access token"
            )
        return token

    def fetch(
        self, token: str, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Request each `request_date` and `store_id`; yield all responses, including failures."""
        for batch in batches:
            buffer, buffered_chars = [], 0
            for request_row in batch.to_pylist():
                token, responses = self._ask(token, request_row)
                buffer += responses
                buffered_chars += sum(
                    len(response["body"] or "") for response in responses
                )
                if buffered_chars >= CHARACTERS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, RESPONSE_SCHEMA)
                    buffer, buffered_chars = [], 0
            yield pa.RecordBatch.from_pylist(buffer, RESPONSE_SCHEMA)

    def _ask(
        self, token: str, request_row: dict[str, Any]
    ) -> tuple[str, list[dict[str, Any]]]:
        body = {"date": request_row["date_text"]}
        if request_row["store_id"] is not None:
            body["store_id"] = request_row["store_id"]
        rows = []
        for retries_left in range(self.retries, -1, -1):
            responses = self._send(
                "GET", self.data_endpoint, {"Authorization": f"jwt {token}"}, body
            )
            now = datetime.now(UTC).replace(tzinfo=None)
            for response in responses:
                rows.append(
                    {
                        **request_row,
                        **vars(response),
                        "fetched_at": response.fetched_at or now,
                    }
                )
            statuses = {response.status for response in responses}
            if not retries_left or not responses or 200 in statuses:
                break
            time.sleep(self.retry_pause_seconds)
            if 401 in statuses:
                token = self.log_in()
        return token, rows

    def _send(
        self, method: str, endpoint: str, headers: dict[str, str], body: dict[str, Any]
    ) -> list[Reply]:
        url = f"{self.base_url.rstrip('/')}/{endpoint}"
        return list(
            self.transport(Request(method, url, headers, body, self.timeout_seconds))
        )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
