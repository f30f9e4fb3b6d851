"""Tests for reports and audits on small synthetic datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import datetime

import pytest

from cadresync.errors import DataQualityError
from cadresync.plans.loads import EMPLOYEE_QUARANTINE
from cadresync.queries.catalog import run_query
from cadresync.queries.options import Options
from tests.support import to_multiset, build_employee_body, build_sample_organisation

OCTOBER, NOVEMBER, DECEMBER = (datetime(2023, month, 1) for month in (10, 11, 12))


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


STORED_TABLES = {
    "instansi": rows("id kode", (1, 7), (2, 7), (3, 8)),
    "pegawai": rows(
        "id kode instansi_id nama",
        (1, "a", 1, "Ani"),
        (2, "b", 1),
        (3, "b", 2),
        (4, "d", 9),
        (5, None),
    ),
    "diklat": rows("id kursus", (1, "Audit"), (2, "Safety")),
    "data_diklat": rows(
        "id diklat_id tanggal_mulai",
        (1, 1, datetime(2020, 12, 31)),
        (2, 1, datetime(2021, 1, 1)),
        (3, 2, datetime(2021, 1, 11)),
        (4, 9, None),
    ),
    "peserta_diklat": rows(
        "pegawai_id data_diklat_id status",
        *(
            (*ids, "LULUS")
            for ids in [(1, 1), (1, 2), (1, 2), (1, 3), (2, 1), (2, 3), (4, 3), (8, 3)]
        ),
        (3, 2, "failed"),
    ),
    "employee_feed": rows(
        "nip pulled_at kode_unit kode_kantor tmt_cpns nama",
        ("a", OCTOBER, "01", "7", None, "Ani"),
        ("a", NOVEMBER, "01", "8", None, " "),
        ("b", OCTOBER, "01", "7", "2020-01-01", None),
        ("c", DECEMBER, None, "007", "never", "Cici"),
        ("a", DECEMBER, "01", "7", "1990-01-01", "ANI"),
    ),
    "training_feed": rows(
        "nip kursus mulai selesai",
        ("b", "1Audit", "2021-01-01"),
        ("a", " "),
        ("a", "Law"),
        ("a", "Audit", "2022-02-02", "2022-02-05"),
        (" ", "Audit", "2021-01-01"),
        ("z", "Audit", "2021-01-01"),
    ),
    "employee_responses": rows(
        "kode_kantor body",
        ("7", build_employee_body({"nip": 1, "x": None}, {"nip": ""})),
        ("8", build_employee_body({"nip": "3"})),
    ),
}

EXPECTED_RESULTS = {
    "agency_training_coverage": [
        (1, 7, 2, 2, 3, 1.0),
        (2, 7, 1, 0, 0, 0.0),
        (3, 8, 0, 0, 0, None),
        (None, None, 2, 1, 1, 0.5),
    ],
    "course_yearly_activity": [
        (1, 2020, "Audit", 1, 2, 2, 2),
        (1, 2021, "Audit", 1, 1, 1, -1),
        (2, 2021, "Safety", 1, 3, 3, 3),
    ],
    "top_courses_per_agency": [
        (1, 1, 1, "Audit", 2, 0),
        (1, 2, 2, "Safety", 2, 0),
        (9, 1, 2, "Safety", 1, 0),
    ],
    "course_progressions": [(1, 1, 1, 1, 1.0, 1 / 3), (1, 2, 2, 2, 10.5, 2 / 3)],
    "headcount_tenure_rollup": [
        ("office", "01", "7", 2, 0, 1, 18.5),
        ("office", None, "007", 1, 1, 0, None),
        ("unit", "01", None, 2, 0, 1, 18.5),
        ("unit", None, None, 1, 1, 0, None),
        ("all", None, None, 3, 1, 1, 18.5),
    ],
    "employee_office_history": [
        ("a", 1, "7", None, OCTOBER.date(), NOVEMBER.date(), 1),
        ("a", 2, "8", None, NOVEMBER.date(), DECEMBER.date(), 1),
        ("a", 3, "7", None, DECEMBER.date(), None, 1),
        ("b", 1, "7", None, OCTOBER.date(), None, 1),
        ("c", 1, "007", None, DECEMBER.date(), None, 1),
    ],
    "employees_missing_from_source": [
        (2, "b", 1, OCTOBER.date(), 2),
        (3, "b", 2, OCTOBER.date(), 2),
        (4, "d", 9, None, 3),
        (5, None, None, None, 3),
    ],
    "reconcile_office_headcounts": [("7", 2, 1, 0, 1), ("007", 0, 0, 1, 0)],
    "audit_references": [
        ("pegawai", "instansi_id", 9, 1),
        ("pegawai", "instansi_id", None, 1),
        ("data_diklat", "diklat_id", 9, 1),
        ("peserta_diklat", "pegawai_id", 8, 1),
    ],
    "audit_duplicate_keys": [
        ("instansi", 1, 1, 2),
        ("instansi", 2, 1, 2),
        ("pegawai", 2, 2, 2),
        ("pegawai", 3, 2, 2),
    ],
    "plan_employee_changes": [
        ("a", 1, "update", "nama,instansi_id"),
        ("b", 2, "update", "instansi_id"),
        ("b", 3, "update", ""),
        ("c", None, "insert", None),
    ],
    "audit_employee_load": [
        (1, "nama", "Ani", "ANI"),
        *((employee_id, "instansi_id", "1", "2") for employee_id in (1, 2)),
        *(
            (employee_id, "masa_kerja", None, years)
            for employee_id, years in [(1, "33"), (2, "4"), (3, "4")]
        ),
        *((employee_id, "status", None, "ASN") for employee_id in (1, 2, 3)),
    ],
    "explain_unresolved_training": [
        (2, "a", None, "no_course"),
        (3, "a", "Law", "unknown_course"),
        (4, "a", "Audit", "unknown_session"),
        (5, None, "Audit", "no_employee"),
        (6, "z", "Audit", "unknown_employee"),
    ],
    "upsert_sessions_by_course": [
        *(
            (
                session_id,
                1,
                datetime(2022, 2, 2),
                datetime(2022, 2, 5),
                None,
                None,
                3,
                "update",
            )
            for session_id in (1, 2)
        ),
        (3, 2, datetime(2021, 1, 11), None, None, None, None, "keep"),
        (4, 9, None, None, None, None, None, "keep"),
    ],
    "infer_employee_fields": [("nip", 3, 0, 3, 1, 2), ("x", 1, 2, 0, 0, 1)],
}


@pytest.fixture
def query(spark, dataset, run):
    """Return a function that runs a named query on the given tables, writing to `run.folder`."""

    def execute_query(name: str, tables: dict, **options):
        return run_query(
            name, spark, dataset(**tables).folder, Options(folder=run.folder, **options)
        )

    return execute_query


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(query, name):
    assert to_multiset(query(name, STORED_TABLES)) == to_multiset(
        EXPECTED_RESULTS[name]
    )


def test_profile_feeds_computes_column_statistics(query):
    profile_df = (
        query("profile_feeds", STORED_TABLES)
        .filter("column_name = 'nama'")
        .drop("table_name", "column_name")
    )
    assert to_multiset(profile_df) == to_multiset(
        [
            (OCTOBER.date(), 2, 1, 0, 1, 3, "Ani", 1),
            (NOVEMBER.date(), 1, 0, 1, 0, None, None, 0),
            (DECEMBER.date(), 2, 0, 0, 2, 4, "ANI", 1),
        ]
    )


def test_invalid_start_date_is_quarantined_or_raises_in_strict_mode(query, run):
    assert to_multiset(
        query("parse_timestamp_strict", STORED_TABLES).select("seq")
    ) == to_multiset([(1,), (2,), (3,), (5,)])
    quarantined_df = run.quarantine_table(EMPLOYEE_QUARANTINE).read()
    assert to_multiset(quarantined_df.select("seq", "reason")) == to_multiset(
        [(4, "invalid_tmt_cpns")]
    )
    with pytest.raises(DataQualityError, match="1 format"):
        query("parse_timestamp_strict", STORED_TABLES, strict=True)


def test_verify_participant_links_reports_each_status(query):
    links = [
        (2, 1, "not passed"),
        (2, 1, "not passed"),
        (2, 1, None),
        (2, 2, None),
        (1, 1, None),
        (9, 1),
        (2, None),
    ]
    tables = build_sample_organisation() | {
        "pegawai": rows("kode", ("001",), ("002",)),
        "diklat": rows("kursus", ("Audit",)),
        "data_diklat": rows("diklat_id tahun", (1, "2020"), (1, "2021")),
        "peserta_diklat": rows(
            "pegawai_id data_diklat_id sertifikat_kompetensi", *links
        ),
    }
    assert to_multiset(query("verify_participant_links", tables)) == to_multiset(
        [
            (2, 1, "not passed", 2, "confirmed", 1),
            (2, 1, None, 1, "other_certificate", 1),
            (2, 2, None, 1, "unmatched", 0),
            (1, 1, None, 1, "unverified", 0),
            (9, 1, None, 1, "broken", 0),
            (2, None, None, 1, "broken", 0),
        ]
    )


def test_typed_load_commits_valid_rows_and_reports_rejects(query, run):
    long_name, long_location = "é" * 256, "x" * 101
    records = [
        ("Audit", "02019"),
        ("Audit", "2019"),
        ("Audit", "2020"),
        ("Law", "NaN", long_location),
        (long_name, "NaN"),
    ]
    tables = {
        "diklat": rows("kursus", ("Audit",), (long_name,)),
        "data_diklat": rows("diklat_id tahun", (1, "2019"), (2, None), (1, "2019.0")),
        "training_feed": rows(
            "kursus tahun lokasi", *records, ("Audit", None, long_location)
        ),
    }
    result_df = query("load_training_with_rejects", tables).select(
        "id", "kursus", "tahun", "action", "refused_column"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (1, "Audit", "2019", "update", None),
            (2, None, None, "keep", None),
            (4, "Audit", "2020", "insert", None),
            (None, "Law", "NaN", "reject", "tahun"),
            (None, long_name, "NaN", "reject", "kursus"),
            (None, "Audit", None, "reject", "tempat"),
        ]
    )
    assert to_multiset(
        run.table("typed/diklat").read().select("id", "kursus")
    ) == to_multiset([(1, "Audit"), (3, "Law")])
    expected_quarantined = {
        "left_behind/data_diklat": "2019.0",
        "left_behind/diklat": long_name,
        "refused/diklat": long_name,
    }
    for table_name, value in expected_quarantined.items():
        assert to_multiset(
            run.quarantine_table(table_name).read().select("refused_value")
        ) == to_multiset([(value,)])
