"""Tests for crawling, using synthetic recorded responses."""

from __future__ import annotations

from datetime import datetime

import pytest

from cadresync.errors import CadresyncError, UnfinishedCrawlError
from cadresync.plans.crawl import crawl
from cadresync.queries import crawls
from cadresync.queries.options import Options
from cadresync.queries.steps.fetching import scan_records_inferred
from cadresync.schemas import UNITS
from cadresync.sources.recorded import RecordedClient
from cadresync.sources.services import EMPLOYEE_SERVICE, SERVICES, TRAINING_SERVICE
from tests.support import (
    to_multiset,
    build_employee_body,
    build_office_body,
    build_training_body,
)


class SpyClient:
    """Client wrapper that records each fetch's employee numbers and optionally fails after a set number of fetches."""

    def __init__(self, client, fetches_before_crash: int | None = None) -> None:
        self.client = client
        self.fetches_before_crash = fetches_before_crash
        self.fetches: list[list[str]] = []

    def fetch(self, service, requests_df):
        if len(self.fetches) == self.fetches_before_crash:
            raise ConnectionAbortedError
        self.fetches.append([row.nip for row in requests_df.collect()])
        return self.client.fetch(service, requests_df)

    def asked(self) -> list[str]:
        return sorted(nip for fetch in self.fetches for nip in fetch)


def build_training_attempts(**statuses_by_nip: list) -> list[dict]:
    return [
        {
            "kode_kantor": "7",
            "nip": nip,
            "http_status": status,
            "body": build_training_body({}),
        }
        for nip, statuses in statuses_by_nip.items()
        for status in statuses
    ]


def test_duplicate_key_is_requested_once_and_yields_rows_per_path(dataset, run):
    data = dataset(
        unit_list=[{"kode_unit": code} for code in ("01", None, "1", "01")],
        office_responses=[
            {
                "kode_unit": "01",
                "http_status": 500,
                "body": build_office_body("7", "", "7"),
            },
            {"kode_unit": "01", "body": build_office_body("never")},
        ],
        employee_responses=[
            {"kode_kantor": "7", "body": build_employee_body({"nip": "a"})}
        ],
    )
    result = crawl(data.read(UNITS), RecordedClient(data), run, SERVICES[:2])
    assert to_multiset(
        result.records_by_path().select("unit_seq", "office_pos")
    ) == to_multiset([(1, 0), (1, 2), (4, 0), (4, 2)])
    assert to_multiset(
        result.records(EMPLOYEE_SERVICE).select("nip", "paths", "position")
    ) == to_multiset([("a", 4, [4, 2, 0])])
    failures_df = (
        run.quarantine_table("requests")
        .read()
        .select("source", "request_key", "reason", "attempts")
    )
    assert to_multiset(failures_df) == to_multiset([("offices", "1", "no_body", 0)])


def test_retry_policy_selects_final_response(spark, dataset):
    attempts = build_training_attempts(
        a=[503, None, 200, 200], b=[429] * 4 + [200], c=[404, 200], d=[500]
    )
    data = dataset(training_responses=attempts)
    retry_log_df = crawls.fetch_training_retries(spark, data.folder).drop("kode_kantor")
    assert to_multiset(retry_log_df) == to_multiset(
        [
            ("a", 3, 3, 200, "found", 1),
            ("b", 4, 8, 429, "exhausted", 0),
            ("c", 1, 10, 404, "found", 1),
            ("d", 1, 12, 500, "exhausted", 0),
        ]
    )


def test_fetch_resumes_after_crash_without_refetching_landed_responses(dataset, run):
    successful_nips = [f"n{number}" for number in range(9)]
    client = RecordedClient(
        dataset(
            training_responses=build_training_attempts(
                **dict.fromkeys(successful_nips, [200]), down=[503]
            )
        )
    )
    keys_df = client.keys(TRAINING_SERVICE)
    landing = run.landing(TRAINING_SERVICE)
    crash_spy = SpyClient(client, 2)
    resume_spy = SpyClient(client)
    rerun_spy = SpyClient(client)
    with pytest.raises(ConnectionAbortedError):
        landing.fetch(keys_df, crash_spy, commit_every=3)
    landing.fetch(keys_df, resume_spy)
    landing.fetch(keys_df, rerun_spy)
    assert crash_spy.asked() and len(resume_spy.asked()) > 1
    assert (
        sorted(nip for nip in crash_spy.asked() + resume_spy.asked() if nip != "down")
        == successful_nips
    )
    assert rerun_spy.asked() == ["down"]
    assert sorted(row.nip for row in landing.read().collect()) == [
        "down",
        *successful_nips,
    ]


def test_resumed_crawl_recomputes_paths_for_landed_responses(dataset, run):
    def run_crawl(last_unit_response: dict, employee_responses: list[dict]):
        data = dataset(
            unit_list=[{"kode_unit": "01"}, {"kode_unit": "02"}],
            office_responses=[
                {"kode_unit": "01", "body": build_office_body("7")},
                {"kode_unit": "02", **last_unit_response},
            ],
            employee_responses=employee_responses,
        )
        result = crawl(data.read(UNITS), RecordedClient(data), run, SERVICES[:2])
        return to_multiset(
            result.records(EMPLOYEE_SERVICE).select("nip", "paths", "position")
        )

    initial_responses = [
        {"kode_kantor": "7", "body": build_employee_body({"nip": "a"})}
    ]
    assert run_crawl({"http_status": 503}, initial_responses) == to_multiset(
        [("a", 1, [1, 0, 0])]
    )
    assert run_crawl({"body": build_office_body("7")}, []) == to_multiset(
        [("a", 2, [2, 0, 0])]
    )


def test_each_rerun_retries_failed_keys_from_next_attempt(spark, dataset, run):
    employee_body = build_employee_body(
        *({"kode_kantor": "7", "nip": nip} for nip in "abc")
    )
    data = dataset(
        unit_list=[{"kode_unit": "01"}],
        office_responses=[
            {"kode_unit": "01", "http_status": 503, "body": build_office_body()},
            {"kode_unit": "01", "http_status": 500, "body": build_office_body("7")},
        ],
        employee_responses=[{"kode_kantor": "7", "body": employee_body}],
        training_responses=build_training_attempts(
            a=[200, 200], b=[429] * 4 + [200], c=[None]
        ),
    )
    records_df = crawls.resume_dependent_crawl(
        spark, data.folder, Options(folder=run.folder)
    )
    assert to_multiset(
        records_df.select("employee_pos", "response_id", "run")
    ) == to_multiset([(0, 1, 2), (1, 7, 3)])
    assert to_multiset(
        run.quarantine_table("requests").read().select("request_key")
    ) == to_multiset([("7/c",)])
    assert run.landing(TRAINING_SERVICE).history().filter("nip = 'a'").count() == 1


def test_reruns_do_not_rescan_response_logs(spark, dataset, configure, written_plans):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    data = dataset(
        unit_list=[{"kode_unit": "01"}],
        office_responses=[{"kode_unit": "01", "body": build_office_body("7")}],
        employee_responses=[
            {
                "kode_kantor": "7",
                "body": build_employee_body({"kode_kantor": "7", "nip": "a"}),
            }
        ],
        training_responses=build_training_attempts(a=[503] * 8 + [200]),
    )
    assert to_multiset(
        crawls.resume_dependent_crawl(spark, data.folder).select("response_id", "run")
    ) == to_multiset([(9, 3)])
    assert sum(TRAINING_SERVICE.log.name in plan for plan in written_plans) == 2


def test_reruns_preserve_duplicate_paths_and_skip_null_keys_and_empty_bodies(
    spark, dataset, run
):
    employee_body = build_employee_body(
        *({"kode_kantor": "7", "nip": nip} for nip in ("a", None, "a", "unlogged"))
    )
    data = dataset(
        unit_list=[{"kode_unit": code} for code in ("01", None, "01")],
        office_responses=[{"kode_unit": "01", "body": build_office_body("7", "", "8")}],
        employee_responses=[
            *[{"response_id": 1, "kode_kantor": "7", "http_status": None}] * 2,
            {"kode_kantor": "7", "body": employee_body},
            {"kode_kantor": "8", "body": ""},
        ],
        training_responses=build_training_attempts(a=[200], unreached=[503, 200]),
    )
    records_df = crawls.resume_dependent_crawl(
        spark, data.folder, Options(folder=run.folder)
    )
    assert to_multiset(
        records_df.select("unit_seq", "employee_pos", "run")
    ) == to_multiset([(1, 0, 2), (1, 2, 2), (3, 0, 2), (3, 2, 2)])
    assert to_multiset(
        run.quarantine_table("requests").read().select("request_key")
    ) == to_multiset([("8",), ("7/unlogged",)])


def test_pending_keys_shrink_on_resume_and_are_cleared_without_file_scan(
    dataset, run, written_plans
):
    fetch_times = {code: datetime(2023, 12, 31, int(code)) for code in "123"}
    data = dataset(
        unit_list=[{"kode_unit": code} for code in "1233"],
        office_responses=[
            {"kode_unit": code, "fetched_at": fetched_at, "body": build_office_body()}
            for code, fetched_at in fetch_times.items()
        ],
    )
    for pending_codes in ("23", "3"):
        with pytest.raises(
            UnfinishedCrawlError, match=f"{len(pending_codes)} keys pending"
        ):
            crawl(
                data.read(UNITS),
                RecordedClient(data, fetch_times[pending_codes[0]]),
                run,
                SERVICES[:1],
            )
        assert to_multiset(run.table("pending").read()) == to_multiset(
            ("offices", code) for code in pending_codes
        )
    crawl(data.read(UNITS), RecordedClient(data), run, SERVICES[:1])
    assert run.table("pending").read().isEmpty()
    assert "FileScan" not in written_plans[-1]


def test_fetch_cannot_resume_with_different_fields(dataset, run):
    client = RecordedClient(
        dataset(training_responses=build_training_attempts(a=[200]))
    )
    keys_df = client.keys(TRAINING_SERVICE)
    run.landing(TRAINING_SERVICE).fetch(keys_df, client)
    run.landing(TRAINING_SERVICE).fetch(keys_df, client, commit_every=5)
    with pytest.raises(CadresyncError, match="other fields"):
        run.landing(TRAINING_SERVICE.with_fields("nip", "nilai")).fetch(keys_df, client)


def test_stop_time_only_affects_run_number(spark, dataset):
    data = dataset(training_responses=build_training_attempts(a=[503, 200], b=[503]))
    for stop_at, expected_run in (
        (datetime(2023, 12, 31), 2),
        (datetime(2023, 12, 31, 0, 0, 1), 1),
    ):
        resumed_df = crawls.resume_training_fetch(spark, data.folder, stop_at=stop_at)
        assert to_multiset(resumed_df) == to_multiset(
            [("7", "a", expected_run, 2, 1), ("7", "b", 2, None, 0)]
        )


def test_undeclared_fields_pass_through_with_original_names(spark, dataset):
    batches = [
        [{"nip": "1", "Nama": "A", "nama": " ", "unit": "x"}],
        [{"a.b`c": 2.5, "response_id": "own"}, None],
    ]
    data = dataset(
        employee_responses=[
            {"kode_kantor": "7", "body": build_employee_body(*batch)}
            for batch in batches
        ]
    )
    field_values_df = crawls.union_employee_batches(spark, data.folder)
    fields = ("kode", "Nama", "nama", "a.b`c", "response_id")
    assert to_multiset(field_values_df.groupBy("field").count()) == to_multiset(
        (field, 3) for field in fields
    )
    expected = [
        (1, 0, "kode", "1"),
        (1, 0, "Nama", "A"),
        (2, 0, "a.b`c", "2.5"),
        (2, 0, "response_id", "own"),
    ]
    assert to_multiset(field_values_df.dropna()) == to_multiset(expected)


def test_infers_schema_from_responses(spark, dataset, run):
    body = build_employee_body(
        {"nip": "007", "Email": "A"}, {"anak": 2, "email": "b", "record_pos": "own"}
    )
    data = dataset(employee_responses=[{"kode_kantor": "7", "body": body}])
    records_df = run.save("records", scan_records_inferred(spark, data.folder))
    assert records_df.columns == [
        "response_id",
        "record_pos",
        "Email_",
        "anak",
        "email",
        "nip",
        "record_pos_",
    ]
    assert to_multiset(records_df) == to_multiset(
        [(1, 0, "A", None, None, "007", None), (1, 1, None, "2", "b", None, "own")]
    )


def test_source_kode_field_does_not_collide_with_renamed_nip(spark, dataset):
    data = dataset(
        employee_responses=[
            {
                "kode_kantor": "7",
                "body": build_employee_body({"nip": "1", "kode": "own"}),
            }
        ]
    )
    assert to_multiset(
        crawls.union_employee_batches(spark, data.folder)
    ) == to_multiset([(1, 0, "kode", "1"), (1, 0, "kode_", "own")])
