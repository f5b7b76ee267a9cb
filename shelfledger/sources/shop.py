"""Shop clients and the rate-limited request loop that runs inside a Spark task."""

from __future__ import annotations

import datetime as dt
import time
import urllib.request
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Any, NamedTuple, Protocol
from urllib.error import HTTPError

Request = Mapping[str, Any]

# Error value for a replayed request that has no recorded response.
UNRECORDED = "unrecorded"


class Response(NamedTuple):
    """The result of a request. If no response was received, only ``error`` is set."""

    status_code: int | None
    body: str | None
    error: str | None = None
    fetch_id: int | None = None
    """The original fetch id, if the response is replayed from a recording."""

    @property
    def is_worth_retrying(self) -> bool:
        """Whether the failure may be transient: no response, throttling, a server error or a clearly truncated body."""
        status = self.status_code
        if status == HTTPStatus.OK:
            return not (self.body or "").rstrip().endswith("}")
        return (
            status is None
            or status == HTTPStatus.TOO_MANY_REQUESTS
            or status >= HTTPStatus.INTERNAL_SERVER_ERROR
        )


class ShopClient(Protocol):
    """Interface for fetching responses on an executor."""

    may_answer_differently: bool
    """Whether retrying a request can return a different response."""

    def fetch(self, feed: str, request: Request, attempt: int) -> Response:
        """Send one request. An exception is treated as no response."""


@dataclass(frozen=True)
class HttpClient:
    """The live shop. Each feed has a URL with the placeholders ``{listing_id}`` or ``{product_id}``, and ``{page}``."""

    urls: Mapping[str, str]
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 10.0

    may_answer_differently = True

    def fetch(self, feed: str, request: Request, attempt: int) -> Response:
        http_request = urllib.request.Request(
            self.urls[feed].format_map(request), headers=dict(self.headers)
        )
        try:
            response = urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            )
        except HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode(
                response.headers.get_content_charset("utf-8"), errors="replace"
            )
            # Responses from a file-based mirror of the shop have no status code.
            return Response(response.status or HTTPStatus.OK.value, body)


@dataclass(frozen=True)
class ReplayClient:
    """Client that replays a request's ``recorded`` response. If there is none, the result has no status or body."""

    may_answer_differently = False

    def fetch(self, feed: str, request: Request, attempt: int) -> Response:
        if not (recorded := request["recorded"]):
            return Response(None, None, UNRECORDED)
        return Response(
            **recorded, error="timed out" if recorded["status_code"] is None else None
        )


@dataclass(frozen=True)
class Pace:
    """Global rate limit for a crawl: ``batch_size`` requests between pauses, regardless of cluster size.

    Each batch is split across ``lanes`` parallel tasks to hide request latency. A request is sent up to ``attempts``
    times. Responses are saved after about every ``save_every`` requests per lane, which bounds the work lost when an
    executor fails. If it is None, they are saved only at the end of a step.
    """

    batch_size: int = 10
    pause_seconds: float = 5.0
    lanes: int = 5
    attempts: int = 3
    save_every: int | None = 1000

    @property
    def shares(self) -> list[int]:
        """Number of requests each lane sends per batch. The counts are all positive and sum to ``batch_size``."""
        return [
            len(range(lane, self.batch_size, self.lanes))
            for lane in range(min(self.lanes, self.batch_size))
        ]


def fetch_rate_limited(
    client: ShopClient,
    feed: str,
    requests: Iterable[Request],
    rate_limit: Pace,
    lane: int = 0,
    num_sent: int = 0,
) -> Iterator[dict[str, Any]]:
    """Send one lane's requests, yielding a row per attempt. Retries count towards the rate limit.

    The last batch is also followed by a pause, because the lane's next requests may start immediately. ``num_sent`` is
    the number of earlier attempts in this lane.
    """
    lane_batch_size = rate_limit.shares[lane]
    for request in requests:
        for attempt in range(1, rate_limit.attempts + 1):
            completed_batches, batch_offset = divmod(num_sent, lane_batch_size)
            if rate_limit.pause_seconds and completed_batches and not batch_offset:
                time.sleep(rate_limit.pause_seconds)
            response = _try_fetch(client, feed, request, attempt)
            yield {
                **request,
                **response._asdict(),
                "landed_at": dt.datetime.now(dt.UTC).replace(tzinfo=None),
                "attempt": attempt,
                "sent_before": num_sent,
                "batch": completed_batches + 1,
                "paused_seconds": completed_batches * rate_limit.pause_seconds,
            }
            num_sent += 1
            if not (client.may_answer_differently and response.is_worth_retrying):
                break
    if rate_limit.pause_seconds and num_sent:
        time.sleep(rate_limit.pause_seconds)


def _try_fetch(
    client: ShopClient, feed: str, request: Request, attempt: int
) -> Response:
    try:
        return client.fetch(feed, request, attempt)
    except Exception as exc:
        return Response(None, None, f"{type(exc).__name__}: {exc}")
