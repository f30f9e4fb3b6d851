"""Tests for the load jobs, using synthetic records and hand-computed expected results."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField

from cadresync.errors import DataQualityError
from cadresync.plans import loads
from cadresync.plans.backfill import backfill_employees, with_backfill_counts
from cadresync.plans.repair import merge_duplicates
from cadresync.plans.sync import Scope, sync
from cadresync.queries.loads import repair_misfiled_sessions
from cadresync.queries.options import Options
from cadresync.queries.syncs import sync_employees, sync_employees_all_fields
from cadresync.schemas import (
    COURSES,
    EMPLOYEE_FEED,
    EMPLOYEES,
    PARTICIPANTS,
    SESSIONS,
    STORED_TABLES,
    TRAINING_FEED,
    UNITS,
)
from cadresync.sources.recorded import RecordedClient
from cadresync.sources.warehouse import Warehouse
from tests.support import to_multiset, build_employee_body, build_sample_organisation

TRAINING_CASE = {
    "diklat": [{"id": 10, "kursus": "Audit"}],
    "pegawai": [{"kode": "001"}, {"kode": "002"}, {"kode": "003"}],
    "training_feed": [
        dict(
            zip(
                (
                    "nip",
                    "kursus",
                    "mulai",
                    "selesai",
                    "tahun",
                    "lama",
                    "lokasi",
                    "keterangan",
                ),
                values,
            )
        )
        for values in [
            ("001", "1Audit", "2020-02-27", "2020-03-02", "2020", "40", "Bogor", "C-1"),
            ("001", "1Audit", "2020-02-27", "2020-03-02", "2020", "40", "Bogor", "C-1"),
            ("002", "2Audit", "2020-02-27", "2020-03-02", "2020", "32", "Bogor", ""),
            ("002", "Safety", "0000-00-00", "2021-05-01", "2021", "8", " ", "C-2"),
            ("003", " ", "2021-06-01", "2021-06-01", "2021", "8", "Bali", "C-3"),
            ("999", "Audit", "2021-06-01", "2021-06-01", "2021", "8", "Bali", "C-4"),
        ]
    ],
}


@pytest.fixture
def seeded(spark, tmp_path):
    return lambda data: Warehouse(spark, str(tmp_path / "warehouse")).seed(data)


def assert_training_case_is_loaded(warehouse) -> None:
    assert to_multiset(warehouse.read(COURSES)) == to_multiset(
        [(10, "Audit", None), (11, "Safety", "API")]
    )
    assert to_multiset(warehouse.read(SESSIONS)) == to_multiset(
        [
            (1, 10, datetime(2020, 2, 27), datetime(2020, 3, 2), "2020", "Bogor", 4),
            (2, 10, datetime(2021, 6, 1), datetime(2021, 6, 1), "2021", "Bali", 0),
            (3, 11, None, datetime(2021, 5, 1), "2021", None, None),
        ]
    )
    assert to_multiset(warehouse.read(PARTICIPANTS)) == to_multiset(
        (employee_id, session_id, "2024-01-01", "LULUS", certificate)
        for employee_id, session_id, certificate in [
            (1, 1, "C-1"),
            (2, 1, None),
            (2, 3, "C-2"),
        ]
    )


def test_training_load_populates_courses_sessions_and_participants_idempotently(
    dataset, seeded, run
):
    data = dataset(**TRAINING_CASE)
    warehouse = seeded(data)
    for run_name in ("first", "second"):
        loads.load_training_tables(
            data.read(TRAINING_FEED),
            warehouse,
            replace(run, folder=f"{run.folder}-{run_name}"),
        )
        assert_training_case_is_loaded(warehouse)


def test_interrupted_load_resumes_without_rewriting_published_tables(
    dataset, seeded, run
):
    def interrupt_on_sessions(table, written_df):
        if table == SESSIONS:
            assert written_df.count() == 3
            raise KeyboardInterrupt

    data = dataset(**TRAINING_CASE)
    warehouse = seeded(data)
    with pytest.raises(KeyboardInterrupt):
        loads.load_training_tables(
            data.read(TRAINING_FEED),
            replace(warehouse, audit=interrupt_on_sessions),
            run,
        )
    courses_version = warehouse.versions(COURSES).latest()
    assert (warehouse.read(COURSES).count(), warehouse.read(SESSIONS).count()) == (2, 0)

    loads.load_training_tables(data.read(TRAINING_FEED), warehouse, run)
    assert warehouse.versions(COURSES).latest() == courses_version
    assert_training_case_is_loaded(warehouse)


def assert_organisation_is_loaded(warehouse) -> None:
    assert to_multiset(warehouse.read(EMPLOYEES)) == to_multiset(
        [
            (5, "001", None, None, None, 2, 23, "ASN", "2024-01-01"),
            (6, "left", "Leaver", None, None, None, None, None, None),
            (7, "002", "O'Neil", None, None, None, 0, "ASN", "2024-01-01"),
        ]
    )
    assert to_multiset(warehouse.read(COURSES)) == to_multiset([(1, "Audit", "API")])
    assert to_multiset(warehouse.read(SESSIONS)) == to_multiset(
        [(1, 1, None, None, "2020", None, None)]
    )
    assert to_multiset(warehouse.read(PARTICIPANTS)) == to_multiset(
        [(7, 1, "2024-01-01", "LULUS", "not passed")]
    )


def test_sync_links_new_employee_to_new_course_in_one_run(dataset, seeded, run):
    data = dataset(**build_sample_organisation())
    warehouse = seeded(data)
    for _ in range(2):
        sync(data.read(UNITS), RecordedClient(data), warehouse, run)
        assert_organisation_is_loaded(warehouse)
        quarantined_df = (
            run.quarantine_table(loads.EMPLOYEE_QUARANTINE)
            .read()
            .select("nip", "reason")
        )
        assert to_multiset(quarantined_df) == to_multiset(
            [(" ", "no_nip"), ("001", "invalid_tmt_cpns")]
        )


@pytest.mark.parametrize(
    ("changes", "message"), [({}, "1 value"), ({"office_responses": []}, "1 no_body")]
)
def test_strict_sync_fails_before_writing_any_table(
    dataset, seeded, run, changes, message
):
    data = dataset(**build_sample_organisation() | changes)
    warehouse = seeded(data)
    with pytest.raises(DataQualityError, match=message):
        sync(
            data.read(UNITS), RecordedClient(data), warehouse, replace(run, strict=True)
        )
    assert {warehouse.versions(table).latest().number for table in STORED_TABLES} == {1}


def test_extra_field_is_loaded_after_column_is_added(dataset, seeded, run):
    data = dataset(employee_feed=[{"nip": "1"}], pegawai=[{"kode": "1"}, {"kode": "2"}])
    warehouse = seeded(data)
    warehouse.add_columns(EMPLOYEES, [StructField("pendidikan", StringType())])
    loads.load_employees(
        data.read(EMPLOYEE_FEED).withColumn("pendidikan", lit("S1")), warehouse, run
    )
    assert to_multiset(
        warehouse.read(EMPLOYEES).select("kode", "pendidikan")
    ) == to_multiset([("1", "S1"), ("2", None)])


def test_sync_adds_and_retains_columns_for_undeclared_fields(spark, dataset, run):
    def sync_and_read_extra_fields(run_name: str, **fields) -> dict:
        responses = [
            {"kode_kantor": "7", "body": build_employee_body({"nip": "001", **fields})}
        ]
        data = dataset(
            **build_sample_organisation() | {"employee_responses": responses}
        )
        current_run = replace(run, folder=f"{run.folder}/{run_name}")
        sync(
            data.read(UNITS),
            RecordedClient(data),
            warehouse,
            current_run,
            Scope.EMPLOYEES,
        )
        row = warehouse.read(EMPLOYEES).first().asDict()
        assert row["status"] == "ASN"
        return {
            name: value
            for name, value in row.items()
            if name not in EMPLOYEES.schema.names
        }

    warehouse = Warehouse(spark, f"{run.folder}/warehouse")
    non_conflicting_fields = {
        "tempatLahir": "a",
        "NIK": "b",
        "no-hp": "c",
        "a.b`c": "d",
        "Email": "e",
    }
    first_result = sync_and_read_extra_fields(
        "first", **non_conflicting_fields, status="own", kode="k", Nama=" ", _matched=2
    )
    assert first_result == {
        **non_conflicting_fields,
        "status_": "own",
        "kode_": "k",
        "Nama_": None,
        "field_matched": "2",
    }
    assert sync_and_read_extra_fields(
        "second", email="f", Email="g"
    ) == first_result | {"Email": "g", "email_": "f"}


def test_extra_fields_do_not_affect_declared_columns(spark, data_dir):
    baseline_df = sync_employees(spark, data_dir)
    assert to_multiset(
        sync_employees_all_fields(spark, data_dir).select(baseline_df.columns)
    ) == to_multiset(baseline_df)


def test_backfill_writes_one_version_per_pull_and_resumes_after_latest(
    dataset, seeded, run
):
    october = datetime(2023, 10, 1, 23)
    november = datetime(2023, 11, 1)
    data = dataset(
        employee_feed=[
            {
                "nip": "b",
                "nama": "Later",
                "tmt_cpns": "2020-10-15",
                "pulled_at": november,
            },
            {"nip": "a", "pulled_at": november},
            {
                "nip": "b",
                "nama": "Earlier",
                "tmt_cpns": "2020-10-15",
                "pulled_at": october,
            },
        ],
        pegawai=[{"kode": "untouched"}],
    )
    warehouse = seeded(data)
    feed_df = data.read(EMPLOYEE_FEED)
    assert backfill_employees(
        feed_df.filter("month(pulled_at) = 10"), warehouse, run
    ) == [date(2023, 10, 1)]
    assert backfill_employees(feed_df, warehouse, run) == [date(2023, 11, 1)]
    assert backfill_employees(feed_df, warehouse, run) == []

    versions = warehouse.versions(EMPLOYEES)
    columns = ("id", "nama", "masa_kerja", "last_updated")
    snapshots = [
        to_multiset(versions.read(version).filter("kode = 'b'").select(*columns))
        for version in versions.history()
    ]
    assert snapshots == [
        to_multiset([]),
        to_multiset([(2, "Earlier", 2, "2023-10-01")]),
        to_multiset([(2, "Later", 3, "2023-11-01")]),
    ]
    assert to_multiset(
        with_backfill_counts(warehouse).select("id", "runs")
    ) == to_multiset([(1, 0), (2, 2), (3, 1)])


def test_invalid_changes_are_quarantined_without_affecting_valid_changes(
    dataset, seeded, run
):
    changes = [
        ("1", "Good"),
        ("1", "x" * 101),
        ("2", "First"),
        ("2 ", "Padded"),
        ("2", "😀" * 100),
        ("3", " "),
    ]
    data = dataset(
        employee_feed=[{"nip": nip, "nama": name} for nip, name in changes],
        pegawai=[
            {"kode": "1", "status": "kept"},
            {"kode": "1"},
            {"kode": "3", "nama": "Stays"},
        ],
    )
    warehouse = seeded(data)
    for _ in range(2):
        loads.apply_employee_changes(data.read(EMPLOYEE_FEED), warehouse, run)
        assert to_multiset(
            warehouse.read(EMPLOYEES).select("id", "kode", "nama", "status")
        ) == to_multiset(
            [
                (1, "1", "Good", "kept"),
                (2, "1", "Good", None),
                (3, "3", "Stays", None),
                (4, "2", "😀" * 100, None),
            ]
        )
        rejected_df = (
            run.quarantine_table("employee_changes").read().select("seq", "reason")
        )
        assert to_multiset(rejected_df) == to_multiset(
            [(2, "long_name"), (4, "bad_kode"), (6, "no_name")]
        )


def test_merging_duplicate_courses_cascades_to_sessions(spark, dataset, run):
    data = dataset(
        pegawai=[{"kode": "1"}, {"kode": "1"}, {}, {}],
        diklat=[{"kursus": "Audit"}, {"kursus": "Audit"}],
        data_diklat=[{"diklat_id": 2}, {"diklat_id": 1}, {}, {}],
        peserta_diklat=[
            *({"pegawai_id": n, "data_diklat_id": n} for n in (1, 2)),
            {"pegawai_id": 9},
        ],
    )
    warehouse = Warehouse(spark, f"{run.folder}/repaired")
    merge_duplicates(data, warehouse, run)
    assert to_multiset(warehouse.read(EMPLOYEES).select("id")) == to_multiset(
        [(1,), (3,), (4,)]
    )
    assert to_multiset(
        warehouse.read(SESSIONS).select("id", "diklat_id")
    ) == to_multiset([(1, 1), (3, None), (4, None)])
    participants_df = warehouse.read(PARTICIPANTS).select(
        "pegawai_id", "data_diklat_id", "merged_rows"
    )
    assert to_multiset(participants_df) == to_multiset([(1, 1, 2), (9, None, 1)])
    for table in (EMPLOYEES, COURSES, SESSIONS):
        assert to_multiset(run.table(f"merged_ids/{table.name}").read()) == to_multiset(
            [(2, 1)]
        )


def test_repair_reassigns_only_sessions_with_one_candidate_course(spark, dataset, run):
    attendances = [("Audit", "2020"), ("Audit", "2021"), ("Safety", "2021")]
    data = dataset(
        diklat=[{"id": 10, "kursus": "Audit"}, {"id": 100, "kursus": "Safety"}],
        data_diklat=[
            {"diklat_id": 1, "tahun": year} for year in ("2020", "2021", "2022")
        ],
        training_feed=[{"kursus": name, "tahun": year} for name, year in attendances],
    )
    repaired_df = repair_misfiled_sessions(
        spark, data.folder, Options(folder=run.folder)
    )
    assert to_multiset(repaired_df.select("id", "diklat_id", "action")) == to_multiset(
        [(1, 10, "update"), (2, 1, "keep"), (3, 1, "keep")]
    )
    assert to_multiset(run.quarantine_table("sessions").read()) == to_multiset(
        [(2, "several_candidates")]
    )
