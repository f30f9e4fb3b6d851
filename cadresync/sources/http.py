"""The HTTP calls that one task makes.

This module is sent to the executors by value and imports nothing else from the package, so a
cluster needs only `requests` installed.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime

import pyarrow as pa
import requests
from pyspark import TaskContext

RESPONSE_SCHEMA = pa.schema(
    [
        ("attempts", pa.int32()),
        ("fetched_at", pa.timestamp("us")),
        ("http_status", pa.int32()),
        ("body", pa.string()),
        ("error", pa.string()),
    ]
)

_RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class HttpSettings:
    """How to call the services.

    `requests_per_second` is the rate of the whole cluster, retries included; it is shared equally
    by `connections` tasks. A retry waits `backoff_seconds`, doubled each time, or as long as a
    Retry-After header asks. No try is started after `stop_at`; its request stays pending.
    """

    credentials: tuple[str, str] | None = field(default=None, repr=False)
    requests_per_second: float = 1.0
    connections: int = 4
    timeout_seconds: float = 120.0
    backoff_seconds: float = 0.0
    stop_at: datetime | None = None
    open_session: Callable[[], requests.Session] = requests.Session

    def __post_init__(self) -> None:
        if self.requests_per_second <= 0 or self.connections < 1:
            raise ValueError(
                "the request rate and the number of connections must be positive"
            )


class RateLimiter:
    """Keeps calls at least `interval` seconds apart. Time spent on a call counts toward the gap."""

    def __init__(self, interval: float, first_wait: float = 0.0) -> None:
        self._interval = interval
        self._next_call = time.monotonic() + first_wait

    def seconds_to_wait(self) -> float:
        return max(0.0, self._next_call - time.monotonic())

    def wait(self) -> None:
        time.sleep(self.seconds_to_wait())
        self._next_call = time.monotonic() + self._interval

    def hold_off(self, seconds: float) -> None:
        self._next_call = max(self._next_call, time.monotonic() + seconds)


@dataclass(frozen=True)
class BatchFetcher:
    """Replaces the `request` column of Arrow batches with the columns of `RESPONSE_SCHEMA`."""

    settings: HttpSettings
    headers: Mapping[str, str]
    retries: int
    transient_statuses: tuple[int, ...]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = 1 / self.settings.requests_per_second
        task = TaskContext.get()
        pacer = RateLimiter(
            slot * self.settings.connections, slot * task.partitionId() if task else 0.0
        )
        with self.settings.open_session() as session:
            for batch in batches:
                for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    asked = batch.slice(start, _RESPONSES_PER_BATCH)
                    answers = []
                    for request in asked["request"].to_pylist():
                        answer = self._request(session, pacer, **request)
                        if answer is None:
                            break
                        answers.append(answer)
                    keys = asked.drop_columns(["request"]).slice(0, len(answers))
                    responses = pa.RecordBatch.from_pylist(answers, RESPONSE_SCHEMA)
                    names = keys.schema.names + responses.schema.names
                    yield pa.RecordBatch.from_arrays(
                        keys.columns + responses.columns, names
                    )

    def _too_late(self, pacer: RateLimiter) -> bool:
        stop_at = self.settings.stop_at
        return (
            stop_at is not None
            and time.time() + pacer.seconds_to_wait() >= stop_at.timestamp()
        )

    def _request(
        self,
        session: requests.Session,
        pacer: RateLimiter,
        url: str,
        payload: str | None,
    ) -> dict | None:
        """The try on which the request ends, or None if the stop comes first."""
        for retry in range(self.retries + 1):
            if self._too_late(pacer):
                return None
            pacer.wait()
            answer, requested_wait = self._try(session, url, payload)
            if (
                "error" not in answer
                and answer["http_status"] not in self.transient_statuses
            ):
                break
            pacer.hold_off(
                max(requested_wait, self.settings.backoff_seconds * 2**retry)
            )
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        return {**answer, "attempts": retry + 1, "fetched_at": now}

    def _try(
        self, session: requests.Session, url: str, payload: str | None
    ) -> tuple[dict, float]:
        """One attempt's result, and how long the service asked to be left alone after it."""
        try:
            response = session.request(
                "GET" if payload is None else "POST",
                url,
                data=None if payload is None else payload.encode(),
                headers=self.headers,
                auth=self.settings.credentials,
                timeout=self.settings.timeout_seconds,
            )
        except requests.RequestException as error:
            # The message may quote the address, so only the kind of failure is kept.
            return {"error": type(error).__name__}, 0.0
        if "charset" not in response.headers.get("Content-Type", "").lower():
            response.encoding = "utf-8-sig"
        wait = _parse_retry_after(response.headers.get("Retry-After", ""))
        return {"http_status": response.status_code, "body": response.text}, wait


def _parse_retry_after(retry_after: str) -> float:
    """The seconds that a Retry-After header asks for, as a number or as a date; 0 if it cannot be read."""
    if retry_after.isdecimal():
        return float(retry_after)
    try:
        return parsedate_to_datetime(retry_after).timestamp() - time.time()
    except ValueError:
        return 0.0
