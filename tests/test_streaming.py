"""Tests for streaming jobs with late-arriving data, restarts and crashes, using synthetic records."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cadresync.plans.loads import EMPLOYEE_QUARANTINE
from cadresync.plans.participants import LookupTables
from cadresync.schemas import (
    COURSES,
    EMPLOYEE_FEED,
    EMPLOYEES,
    SESSIONS,
    TRAINING_FEED,
    TRAINING_RESPONSES,
)
from cadresync.sources.dataset import Dataset
from cadresync.sources.services import TRAINING_SERVICE
from cadresync.sources.versioned import VersionedTable
from cadresync.sources.warehouse import Warehouse
from cadresync.streaming import loads, views
from cadresync.streaming.inbox import read_inbox
from tests.support import to_multiset, create_dataframe, to_arrow, build_training_body

OCTOBER, NOVEMBER, DECEMBER = (datetime(2023, month, 1) for month in (10, 11, 12))


class StreamingHarness:
    """Manage one inbox directory per table and run streaming jobs on its files."""

    def __init__(self, spark, folder) -> None:
        self._spark = spark
        self._folder = folder
        self._files = count()
        self.checkpoint = str(folder / "checkpoint")

    def stream(self, table):
        (self._folder / table.name).mkdir()
        return read_inbox(self._spark, str(self._folder / table.name), table)

    def put(self, table, *rows: dict) -> None:
        pq.write_table(
            to_arrow(table, rows),
            self._folder / table.name / f"{next(self._files)}.parquet",
        )

    def run(self, job) -> None:
        job.drain(self.checkpoint)

    def run_with_replay(self, job) -> None:
        """Crash after the batch is written but before the checkpoint commit, then restart to replay it."""

        def apply_and_crash(batch_df, marker):
            job.apply(batch_df, marker)
            raise OSError("crash")

        self.run_after_crash(replace(job, apply=apply_and_crash), job)

    def run_with_half_a_batch_first(self, job) -> None:
        """Crash after the batch is committed to one table but before the next, then restart."""
        original_publish = VersionedTable.publish

        def publish_and_crash(table, version):
            original_publish(table, version)
            raise OSError("crash")

        def apply_with_partial_commit(batch_df, marker):
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(VersionedTable, "publish", publish_and_crash)
                job.apply(batch_df, marker)

        self.run_after_crash(replace(job, apply=apply_with_partial_commit), job)

    def run_after_crash(self, failing_job, job) -> None:
        with pytest.raises(StreamingQueryException, match="crash"):
            self.run(failing_job)
        self.run(job)


@pytest.fixture
def inboxes(spark, tmp_path) -> StreamingHarness:
    return StreamingHarness(spark, tmp_path)


def test_late_record_does_not_overwrite_newer_record(spark, inboxes, run):
    warehouse = Warehouse(spark, f"{run.folder}/warehouse")
    job = loads.employee_upsert(inboxes.stream(EMPLOYEE_FEED), warehouse, run)
    inboxes.put(
        EMPLOYEE_FEED,
        {"nip": "b", "nama": "New", "pulled_at": DECEMBER},
        {"nip": "c", "pulled_at": OCTOBER},
    )
    inboxes.run(job)
    late_rows = [
        {"seq": 10 + i, "nip": nip, "nama": "Late", "pulled_at": NOVEMBER}
        for i, nip in enumerate("abc ")
    ]
    inboxes.put(EMPLOYEE_FEED, *late_rows)
    inboxes.run_with_replay(job)
    employees_df = warehouse.read(EMPLOYEES).select("id", "kode", "nama", "source_seq")
    assert to_multiset(employees_df) == to_multiset(
        [(1, "b", "New", 1), (2, "c", "Late", 12), (3, "a", "Late", 10)]
    )
    assert to_multiset(
        run.quarantine_table(EMPLOYEE_QUARANTINE).read().select("seq", "reason")
    ) == to_multiset([(13, "no_nip")])


def test_small_batch_avoids_full_table_rewrite_and_join(
    spark, inboxes, run, written_plans
):
    warehouse = Warehouse(spark, f"{run.folder}/warehouse")
    job = loads.employee_upsert(inboxes.stream(EMPLOYEE_FEED), warehouse, run)
    inboxes.put(EMPLOYEE_FEED, *({"nip": str(i), "nama": "Old"} for i in range(1000)))
    inboxes.run(job)
    written_plans.clear()
    inboxes.put(EMPLOYEE_FEED, {"seq": 2000, "nip": "7", "nama": "New"})
    inboxes.run(job)
    [scan] = re.findall("FileScan.*_revision.*", "".join(written_plans))
    assert "EqualTo(kode,7)" in scan
    versioned_table = warehouse.versions(EMPLOYEES)
    assert versioned_table.read_added(versioned_table.latest()).count() == 1

    expected_counts = to_multiset([("Old", 999), ("New", 1)])
    assert (
        to_multiset(
            Dataset(spark, warehouse.folder).read(EMPLOYEES).groupBy("nama").count()
        )
        == expected_counts
    )
    warehouse.insert_missing(
        EMPLOYEES, create_dataframe(spark, [("7",)], "kode string")
    )
    assert (
        to_multiset(warehouse.read(EMPLOYEES).groupBy("nama").count())
        == expected_counts
    )


def test_clock_sets_last_updated_per_batch(spark, inboxes, run):
    warehouse = Warehouse(spark, f"{run.folder}/warehouse")
    job = loads.employee_upsert(
        inboxes.stream(EMPLOYEE_FEED), warehouse, run, clock=[DECEMBER, NOVEMBER].pop
    )
    for nip in "ab":
        inboxes.put(EMPLOYEE_FEED, {"nip": nip})
        inboxes.run(job)
    last_updated_df = warehouse.read(EMPLOYEES).select("kode", "last_updated")
    assert to_multiset(last_updated_df) == to_multiset(
        [("a", "2023-11-01"), ("b", "2023-12-01")]
    )


def test_course_ids_are_stable_across_batches(spark, inboxes, run):
    warehouse = Warehouse(spark, f"{run.folder}/warehouse")
    job = loads.training_insert(inboxes.stream(TRAINING_RESPONSES), warehouse, run)
    inboxes.put(
        TRAINING_RESPONSES,
        {"body": build_training_body({"kursus": "Safety"})},
        {"body": "<html>"},
    )
    inboxes.run_with_half_a_batch_first(job)
    next_body = build_training_body(
        {"kursus": "1Safety"}, {"kursus": "Safety", "tahun": 2020}, {"kursus": "Audit"}
    )
    inboxes.put(TRAINING_RESPONSES, {"response_id": 3, "body": next_body})
    inboxes.run_with_replay(job)
    assert to_multiset(warehouse.read(COURSES)) == to_multiset(
        [(1, "Safety", "API"), (2, "Audit", "API")]
    )
    sessions_df = warehouse.read(SESSIONS).select("id", "diklat_id", "tahun")
    assert to_multiset(sessions_df) == to_multiset(
        [(1, 1, None), (2, 1, "2020"), (3, 2, None)]
    )
    quarantined_df = (
        run.quarantine_table("responses").read().select("response_id", "reason", "body")
    )
    assert to_multiset(quarantined_df) == to_multiset([(2, "malformed", "<html>")])


def test_deduplicates_records_across_batches_and_restarts(spark, inboxes, run):
    view = views.CleanTraining(spark, run.folder)
    job = view.job(inboxes.stream(TRAINING_FEED))
    inboxes.put(
        TRAINING_FEED, {"nip": "1", "sektor": "A"}, {"nip": "1", "sektor": "B"}, {}
    )
    inboxes.run_with_replay(job)
    inboxes.put(
        TRAINING_FEED,
        {"nip": "1", "kursus": " "},
        {"nip": ""},
        {"nip": "1 ", "pulled_at": OCTOBER},
    )
    inboxes.run(job)
    assert to_multiset(view.read().select("nip")) == to_multiset(
        [("1",), ("1 ",), (None,)]
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_response_is_counted_once_in_its_event_time_window(spark, inboxes, run):
    view = views.FetchHealth(spark, run.folder)
    job = view.job(inboxes.stream(TRAINING_RESPONSES), TRAINING_SERVICE)
    next_window = OCTOBER + timedelta(minutes=10)
    inboxes.put(
        TRAINING_RESPONSES,
        {"fetched_at": OCTOBER, "http_status": 429},
        {"fetched_at": next_window},
    )
    inboxes.run(job)
    inboxes.put(
        TRAINING_RESPONSES,
        {
            "fetched_at": next_window - timedelta.resolution,
            "body": build_training_body({}, {}),
        },
    )
    inboxes.run_with_replay(job)
    assert to_multiset(view.read()) == to_multiset(
        [(OCTOBER, 2, 1, 1, 1, 2, 0.5), (next_window, 1, 0, 0, 0, 0, 0.0)]
    )


def test_session_headcount_counts_distinct_participants(spark, inboxes, run, dataset):
    source = dataset(
        pegawai=[{"kode": "1"}, {"kode": "2"}],
        diklat=[{"kursus": "Audit"}],
        data_diklat=[{"diklat_id": 1}],
    )
    view = views.SessionHeadcounts(spark, run.folder)
    job = view.job(inboxes.stream(TRAINING_FEED), LookupTables.read(source))
    first_row = {"nip": "1", "kursus": "Audit", "pulled_at": NOVEMBER}
    inboxes.put(
        TRAINING_FEED,
        first_row,
        first_row,
        {"nip": "unknown", "kursus": "Audit", "pulled_at": DECEMBER},
    )
    inboxes.run_with_half_a_batch_first(job)
    assert to_multiset(view.read()) == to_multiset([(1, 1, 0, NOVEMBER)])
    late_row = {"kursus": "2Audit", "pulled_at": OCTOBER}
    inboxes.put(
        TRAINING_FEED,
        {**late_row, "nip": "1", "keterangan": "C-1"},
        {**late_row, "nip": "2"},
    )
    inboxes.run_with_replay(job)
    assert to_multiset(view.read()) == to_multiset([(1, 2, 1, NOVEMBER)])


def test_late_pull_updates_or_retracts_transfer(spark, inboxes, run):
    def write_employee_rows(*rows):
        inboxes.put(
            EMPLOYEE_FEED,
            *(
                dict(zip(("seq", "nip", "pulled_at", "kode_kantor"), row))
                for row in rows
            ),
        )

    view = views.Transfers(spark, run.folder)
    job = view.job(inboxes.stream(EMPLOYEE_FEED))
    write_employee_rows(
        *(
            (seq, nip, day, office)
            for nip in "abc"
            for seq, day, office in [(1, OCTOBER, "7"), (2, DECEMBER, "8")]
        )
    )
    inboxes.run(job)
    assert to_multiset(view.read()) == to_multiset(
        (nip, DECEMBER.date(), OCTOBER.date(), "7", "8") for nip in "abc"
    )
    write_employee_rows(
        (3, "a", NOVEMBER, "8"), (4, "b", OCTOBER, "8"), (5, "c", DECEMBER, " ")
    )
    inboxes.run_with_replay(job)
    expected = [
        ("a", NOVEMBER.date(), OCTOBER.date(), "7", "8"),
        ("c", DECEMBER.date(), OCTOBER.date(), "7", "8"),
    ]
    assert to_multiset(view.read()) == to_multiset(expected)
    changelog = VersionedTable(spark, run.folder)
    rewritten_df = changelog.read_added(changelog.latest()).selectExpr(
        "nip", "month(pull_date)"
    )
    assert to_multiset(rewritten_df) == to_multiset(
        [("a", 11), ("a", 12), ("b", 10), ("b", 12)]
    )


def test_feed_join_matches_regardless_of_arrival_order(spark, inboxes, run):
    def build_row(seq, nip, pulled_at):
        return {"seq": seq, "nip": nip, "pulled_at": pulled_at}

    day = timedelta(days=1)
    microsecond = timedelta.resolution
    view = views.FeedMatches(spark, run.folder)
    job = view.job(inboxes.stream(TRAINING_FEED), inboxes.stream(EMPLOYEE_FEED))
    inboxes.put(TRAINING_FEED, build_row(1, "a", NOVEMBER), build_row(2, " ", NOVEMBER))
    inboxes.put(
        EMPLOYEE_FEED, build_row(11, "b", OCTOBER), build_row(12, " ", NOVEMBER)
    )
    inboxes.run(job)
    assert to_multiset(
        view.read().select("training_seq", "employee_seq")
    ) == to_multiset([(1, None), (2, None)])
    inboxes.put(
        TRAINING_FEED,
        build_row(3, "b", OCTOBER + day),
        build_row(4, "b", OCTOBER + day + microsecond),
    )
    employee_rows = [
        build_row(13, "a", NOVEMBER),
        build_row(14, "a", NOVEMBER + microsecond),
        build_row(15, "a", NOVEMBER - day),
    ]
    inboxes.put(EMPLOYEE_FEED, *employee_rows)
    inboxes.run_with_half_a_batch_first(job)
    expected = [(1, 13), (1, 15), (2, None), (3, 11), (4, None)]
    assert to_multiset(
        view.read().select("training_seq", "employee_seq")
    ) == to_multiset(expected)
