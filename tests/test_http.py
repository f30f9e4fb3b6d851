"""Tests for the live HTTP client, using a scripted transport. No sockets are opened."""

from __future__ import annotations

import base64
import io
import sys
from datetime import datetime
from functools import partial
from itertools import pairwise
from urllib.parse import urlsplit

import pyarrow as pa
import pytest
import requests
from pyspark import cloudpickle

from cadresync.plans.crawl import crawl
from cadresync.sources import http
from cadresync.sources.live import LiveClient
from cadresync.sources.services import SERVICES, TRANSIENT_STATUSES, Endpoint
from tests.support import (
    to_multiset,
    build_employee_body,
    create_dataframe,
    build_office_body,
    get_physical_plan,
    build_training_body,
)

# Dummy credentials for tests only.
CREDENTIALS = ("someone", "not-a-real-password")

ENDPOINTS = {
    service.name: Endpoint(f"https://hr.invalid/{service.name}", "urn:test")
    for service in SERVICES
}


class ScriptedTransport(requests.adapters.BaseAdapter):
    """Transport that returns the next (status, body, headers) for each URL. A None status raises ConnectionError."""

    def __init__(self, responses_by_url: dict[str, list[tuple]]) -> None:
        super().__init__()
        self.answers = responses_by_url
        self.calls = []

    def send(self, request, timeout=None, **_):
        self.calls.append((http.time.monotonic(), request, timeout))
        status, body, headers = self.answers[request.url].pop(0)
        if status is None:
            raise requests.ConnectionError(request.url)
        response = requests.Response()
        response.status_code, response.raw = status, io.BytesIO(body.encode())
        response.headers.update(headers)
        return response

    def close(self) -> None:
        self.answers.clear()


class AuthCheckingTransport(ScriptedTransport):
    """Transport that rejects requests unless they authenticate with the service name and the test password."""

    def send(self, request, **kwargs):
        credentials = base64.b64decode(
            request.headers["Authorization"].split()[1]
        ).decode()
        if credentials != f"{urlsplit(request.url).path[1:]}:{CREDENTIALS[1]}":
            raise PermissionError(request.url)
        return super().send(request, **kwargs)


def session_over(script: ScriptedTransport) -> requests.Session:
    session = requests.Session()
    session.mount("https://", script)
    return session


class FakeClock:
    """Fake `time` module whose clock advances only when `sleep` is called."""

    now = 0.0

    def sleep(self, seconds: float) -> None:
        self.now += seconds

    def monotonic(self) -> float:
        return self.now

    time = monotonic


@pytest.fixture
def call(monkeypatch):
    """Provide a function that runs a task with one request per status list and returns its rows and HTTP calls."""
    monkeypatch.setattr(http, "time", FakeClock())

    def run_task(*status_sequences: list, headers: dict | None = None, **settings):
        responses_by_url = {
            f"https://hr.invalid/{index}": [
                (status, "é", headers or {}) for status in statuses
            ]
            for index, statuses in enumerate(status_sequences)
        }
        transport = ScriptedTransport(responses_by_url)
        settings = http.HttpSettings(
            CREDENTIALS, open_session=partial(session_over, transport), **settings
        )
        batch = pa.RecordBatch.from_pylist(
            [
                {"key": url, "request": {"url": url, "payload": None}}
                for url in responses_by_url
            ]
        )
        batches = http.BatchFetcher(settings, {}, 3, TRANSIENT_STATUSES)(iter([batch]))
        return pa.Table.from_batches(batches).to_pylist(), transport.calls

    return run_task


def test_retries_only_transient_failures_up_to_three_times(call):
    rows, _ = call(
        [503, 429, 200], [503] * 5, [404, 200], [None, 200], [500, None, None, None]
    )
    assert [
        (row["attempts"], row["http_status"], row["body"], row["error"]) for row in rows
    ] == [
        (3, 200, "é", None),
        (4, 503, "é", None),
        (1, 404, "é", None),
        (2, 200, "é", None),
        (4, None, None, "ConnectionError"),
    ]


def test_every_call_is_authenticated_and_has_a_timeout(call):
    _, calls = call([503, 200])
    auth_and_timeouts = [
        (request.headers["Authorization"].split()[0], timeout)
        for _, request, timeout in calls
    ]
    assert auth_and_timeouts == [("Basic", 120)] * 2
    assert CREDENTIALS[1] not in repr(
        LiveClient(ENDPOINTS, http.HttpSettings(CREDENTIALS))
    )


def test_per_task_rate_limit_includes_retries(call):
    _, calls = call([200], [503, 200], [200], requests_per_second=2, connections=10)
    assert [time for time, *_ in calls] == [0, 5, 10, 15]


def test_retries_back_off_and_respect_retry_after(call):
    _, calls = call(
        [429] * 4, headers={"Retry-After": "15"}, backoff_seconds=10, connections=1
    )
    assert [current[0] - previous[0] for previous, current in pairwise(calls)] == [
        15,
        20,
        40,
    ]


@pytest.mark.parametrize("an_hour", ["3600", "Thu, 01 Jan 1970 01:00:00 GMT"])
def test_respects_long_retry_after(call, an_hour):
    _, calls = call([429, 200], headers={"Retry-After": an_hour})
    assert [time for time, *_ in calls] == [0, 3600]


def test_retry_due_after_stop_time_leaves_request_pending(call):
    rows, calls = call(
        [200],
        [429, 200],
        [200],
        headers={"Retry-After": "900"},
        stop_at=datetime.fromtimestamp(600),
    )
    assert (len(rows), len(calls)) == (1, 2)


def test_no_request_starts_after_stop_time(call):
    rows, calls = call(
        *[[200]] * 100, stop_at=datetime.fromtimestamp(2.5), connections=1
    )
    assert (len(rows), [time for time, *_ in calls]) == (3, [0, 1, 2])


def test_live_crawl_traverses_all_levels_with_per_service_credentials(spark, run):
    employee_body = build_employee_body(
        {"kode_kantor": "0 7", "nip": "1"}, {"kode_kantor": "0 7", "nip": "2"}
    )
    training_body = build_training_body({"kursus": "É"})
    transport = AuthCheckingTransport(
        {
            "https://hr.invalid/offices": [(200, build_office_body("0 7", "0 7"), {})],
            "https://hr.invalid/employees?kode_kantor=0+7": [(200, employee_body, {})],
            "https://hr.invalid/training?kode_kantor=0+7&nip=1": [
                (503, "", {}),
                (200, training_body, {}),
            ],
            "https://hr.invalid/training?kode_kantor=0+7&nip=2": [(None, "", {})] * 4,
        }
    )
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    settings = http.HttpSettings(
        CREDENTIALS, 1000, 2, open_session=partial(session_over, transport)
    )
    client = LiveClient(
        ENDPOINTS, settings, {name: (name, CREDENTIALS[1]) for name in ENDPOINTS}
    )
    units_df = create_dataframe(spark, [(9, "01")], "unit_seq long, kode_unit string")
    result = crawl(units_df, client, run)
    assert to_multiset(
        result.records_by_path().select("unit_seq", "office_pos", "kursus")
    ) == to_multiset([(9, 0, "É"), (9, 1, "É")])
    failures_df = (
        run.quarantine_table("requests")
        .read()
        .select("request_key", "reason", "attempts", "error")
    )
    assert to_multiset(failures_df) == to_multiset(
        [("0 7/2", "exhausted", 4, "ConnectionError")]
    )
    assert CREDENTIALS[1] not in get_physical_plan(
        client.fetch(SERVICES[0], units_df)
    ) + repr(client)
    assert CREDENTIALS[1] not in str(
        [responses_df.collect() for responses_df in result.responses.values()]
    )
