"""Tests for the command-line interface, using synthetic records."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from cadresync import cli
from cadresync.queries.catalog import all_queries
from cadresync.schemas import EMPLOYEE_FEED, EMPLOYEES, PARTICIPANTS
from cadresync.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    build_employee_body,
    build_office_body,
    build_sample_organisation,
    to_arrow,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_all_queries(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_sync_prints_summary_and_writes_queryable_warehouse(dataset, tmp_path, capsys):
    data = dataset(**build_sample_organisation())
    warehouse_dir = str(tmp_path / "warehouse")
    assert (
        cli.main(
            ["sync", data.folder, "--warehouse", warehouse_dir, "--as-of", "2030-01-01"]
        )
        == 0
    )
    summary = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert ["pegawai", "quarantined", "2"] in summary and [
        "peserta_diklat",
        "insert",
        "1",
    ] in summary

    assert (
        cli.main(
            [
                "run",
                "export_employee_transcripts",
                warehouse_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    result = pq.read_table(tmp_path / "result", columns=["kode", "latest_course"])
    assert to_multiset(result) == to_multiset(
        [("001", None), ("left", None), ("002", "Audit")]
    )


def test_sync_rerun_loads_missing_responses(spark, dataset, tmp_path):
    tables = build_sample_organisation()
    successful_responses = [
        {
            "kode_kantor": "7",
            "body": build_employee_body({"nip": "009", "pendidikan": "S1"}),
        }
    ]
    options = ["--only", "employees", "--units", "01", "--further-fields", "pendidikan"]
    path_args = [
        "--warehouse",
        f"{tmp_path}/warehouse",
        "--run-folder",
        f"{tmp_path}/run",
    ]
    for responses in ([{"kode_kantor": "7", "http_status": 503}], successful_responses):
        data = dataset(**tables | {"unit_list": [], "employee_responses": responses})
        assert cli.main(["sync", data.folder, *options, *path_args]) == 0
    employees_df = Warehouse(spark, f"{tmp_path}/warehouse").read(EMPLOYEES)
    assert to_multiset(employees_df.select("kode", "pendidikan")) == to_multiset(
        [("001", None), ("left", None), ("009", "S1")]
    )


def test_stopped_sync_leaves_tables_unchanged_until_resumed(
    spark, dataset, run, capsys
):
    def build_response(office: str, hour: int, name: str) -> dict:
        body = build_employee_body({"nip": "1", "nama": name})
        return {
            "kode_kantor": office,
            "fetched_at": datetime(2023, 12, 31, hour),
            "body": body,
        }

    data = dataset(
        unit_list=[{"kode_unit": "01"}],
        office_responses=[{"kode_unit": "01", "body": build_office_body("7", "8")}],
        employee_responses=[
            build_response("7", 1, "Outdated"),
            build_response("8", 3, "Current"),
        ],
        pegawai=[{"kode": "1", "nama": "Stored"}],
    )
    warehouse = Warehouse(spark, f"{run.folder}/warehouse")
    command = [
        "sync",
        data.folder,
        "--only",
        "employees",
        "--warehouse",
        warehouse.folder,
        "--run-folder",
        run.folder,
    ]
    assert cli.main([*command, "--stop-at", "2023-12-31T02:00"]) == 1
    assert "1 keys pending" in capsys.readouterr().err
    assert to_multiset(run.table("pending").read()) == to_multiset(
        [("employees", None, "8")]
    )
    assert warehouse.read(EMPLOYEES).first().nama == "Stored"
    assert cli.main(command) == 0
    assert (
        warehouse.read(EMPLOYEES).first().nama == "Current"
        and run.table("pending").read().isEmpty()
    )


def test_requests_can_be_retried_after_auth_failure(spark, dataset, run):
    tables = build_sample_organisation()
    auth_failure_data = dataset(
        **tables
        | {
            "employee_responses": [
                {"kode_kantor": "7", "http_status": 401, "body": "<html>"}
            ]
        }
    )
    options = [
        "--only",
        "employees",
        "--warehouse",
        f"{run.folder}/warehouse",
        "--run-folder",
        run.folder,
    ]
    assert cli.main(["sync", auth_failure_data.folder, *options]) == 0
    assert (
        cli.main(
            ["sync", dataset(**tables).folder, *options, "--ask-again", "malformed"]
        )
        == 0
    )
    assert (
        Warehouse(spark, f"{run.folder}/warehouse")
        .read(EMPLOYEES)
        .filter("kode = '002'")
        .count()
        == 1
    )


def test_sync_fails_without_dataset_or_endpoints(tmp_path, capsys):
    assert cli.main(["sync", "--warehouse", str(tmp_path), "--units", "01"]) == 1
    assert "--endpoints" in capsys.readouterr().err


def test_landed_feeds_are_backfilled_loaded_and_compacted(
    spark, dataset, tmp_path, capsys
):
    data = dataset(
        employee_feed=[{"nip": "1"}], training_feed=[{"nip": "1", "kursus": "Audit"}]
    )
    assert cli.main(["backfill", data.folder, "--warehouse", str(tmp_path)]) == 0
    assert capsys.readouterr().out == "applied the pull of 2023-12-01\n"
    assert (
        cli.main(
            ["load", data.folder, "--warehouse", str(tmp_path), "--as-of", "2030-01-01"]
        )
        == 0
    )
    assert cli.main(["compact", str(tmp_path)]) == 0
    unused_folders = capsys.readouterr().out.splitlines()
    participants_df = Warehouse(spark, str(tmp_path)).read_with_actions(PARTICIPANTS)
    assert to_multiset(participants_df) == to_multiset(
        [(1, 1, "2030-01-01", "LULUS", None, "insert")]
    )
    [file] = participants_df.inputFiles()
    assert unused_folders and not any(folder in file for folder in unused_folders)


def test_stream_processes_available_files_and_stops(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        to_arrow(EMPLOYEE_FEED, [{"nip": "1"}]), tmp_path / "inbox" / "pull.parquet"
    )
    path_args = [
        f"{tmp_path}/inbox",
        "--warehouse",
        f"{tmp_path}/warehouse",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    assert cli.main(["stream", "employees", *path_args, "--as-of", "2030-01-01"]) == 0
    employees_df = Warehouse(spark, f"{tmp_path}/warehouse").read(EMPLOYEES)
    assert to_multiset(
        employees_df.select("id", "kode", "last_updated")
    ) == to_multiset([(1, "1", "2030-01-01")])


def test_validation_failure_prints_error_and_exits_nonzero(dataset, capsys):
    data = dataset(employee_feed=[{"tmt_cpns": "01/02/2003"}])
    assert cli.main(["run", "validate_service_dates", data.folder, "--strict"]) == 1
    assert "starts of service cannot be read: 1 format" in capsys.readouterr().err
