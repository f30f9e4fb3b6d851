"""Tests for scratch space, versioned tables, the warehouse and JSON Lines I/O, using synthetic data."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from cadresync.concurrency import run_concurrently
from cadresync.errors import (
    CadresyncError,
    ConcurrentWriteError,
    DataQualityError,
    MissingColumnsError,
    MissingTableError,
)
from cadresync.schemas import COURSES, EMPLOYEE_FEED
from cadresync.sources import versioned
from cadresync.sources.dataset import Dataset
from cadresync.sources.json_lines import append_new_lines, read_json_lines
from cadresync.sources.versioned import CommitMarker, VersionedTable
from cadresync.sources.warehouse import Warehouse
from cadresync.workspace import ScratchSpace, get_checkpoint_dir
from tests.support import to_multiset, create_dataframe


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "table"))


def create_courses_df(spark, *names: str):
    return create_dataframe(spark, [(name,) for name in names], "kursus string")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        file = Path(
            scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(CadresyncError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_dataset_raises_on_missing_column(spark, tmp_path):
    spark.createDataFrame([], EMPLOYEE_FEED.schema).drop("nama").write.parquet(
        f"{tmp_path}/employee_feed.parquet"
    )
    with pytest.raises(MissingColumnsError, match="employee_feed lacks nama"):
        Dataset(spark, str(tmp_path)).read(EMPLOYEE_FEED)


def test_dataset_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(MissingTableError, match="no table employee_feed"):
        Dataset(spark, str(tmp_path)).read(EMPLOYEE_FEED)


def test_readers_see_only_published_versions(spark, table):
    table.replace(spark.range(1))
    snapshot_df = table.read()
    staged_version = table.stage(spark.range(5), table.latest())
    assert table.read().count() == 1
    table.publish(staged_version)
    assert (snapshot_df.count(), table.read().count()) == (1, 5)


def test_second_publish_from_same_base_version_raises_conflict(spark, table):
    first, second = (table.stage(spark.range(size), table.latest()) for size in (1, 2))
    table.publish(first)
    with pytest.raises(ConcurrentWriteError):
        table.publish(second)
    assert table.read().count() == 1


def test_append_with_commit_marker_is_idempotent_across_compaction(spark, table):
    for marker in (
        CommitMarker("a", 0),
        CommitMarker("a", 1),
        CommitMarker("b", 0),
        CommitMarker("a", 1),
    ):
        table.append(spark.range(1), marker)
    assert table.unused_folders() == []
    table.compact()
    table.append(spark.range(1), CommitMarker("a", 0))
    assert (
        table.read().count(),
        len(table.latest().folders),
        len(table.unused_folders()),
    ) == (3, 1, 3)


def test_appends_trigger_auto_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MOST_FOLDERS", 3)
    for i in range(4):
        table.append(spark.range(i, i + 1))
    assert to_multiset(table.read()) == to_multiset(spark.range(4))
    assert len(table.latest().folders) == 2


def test_compaction_between_inserts_preserves_ids_and_actions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MOST_FOLDERS", 2)
    warehouse = Warehouse(spark, str(tmp_path))
    for name in "CBA":
        warehouse.insert_missing(COURSES, create_courses_df(spark, name))
    expected = [
        (1, "C", None, "keep"),
        (2, "B", None, "keep"),
        (3, "A", None, "insert"),
    ]
    assert to_multiset(warehouse.read_with_actions(COURSES)) == to_multiset(expected)
    assert len(warehouse.versions(COURSES).latest().folders) == 2


def test_inserts_preserve_existing_files_and_skip_dangling_ids(
    spark, dataset, tmp_path
):
    source = dataset(
        diklat=[{"id": 10, "kursus": "Audit"}], data_diklat=[{"diklat_id": 50}]
    )
    warehouse = Warehouse(spark, str(tmp_path)).seed(source)
    warehouse.insert_missing(
        COURSES, create_courses_df(spark, "Safety", "Audit", "O'Neil's \"A\"")
    )
    expected = [
        (10, "Audit", None, "keep"),
        (51, "O'Neil's \"A\"", None, "insert"),
        (52, "Safety", None, "insert"),
    ]
    assert to_multiset(warehouse.read_with_actions(COURSES)) == to_multiset(expected)
    existing_files = set(warehouse.read(COURSES).inputFiles())
    assert all(warehouse.folder in file for file in existing_files)
    assert source.read(COURSES).count() == 1

    warehouse.insert_missing(COURSES, create_courses_df(spark, "Safety"))
    assert existing_files <= set(warehouse.read(COURSES).inputFiles())
    assert to_multiset(warehouse.read_with_actions(COURSES)) == to_multiset(
        (*row[:3], "keep") for row in expected
    )
    assert to_multiset(Dataset(spark, warehouse.folder).read(COURSES)) == to_multiset(
        row[:3] for row in expected
    )


def test_failed_audit_blocks_publish(spark, tmp_path):
    def check_at_most_one_insert(_table, staged_df):
        if staged_df.filter("action = 'insert'").count() > 1:
            raise DataQualityError("too many new courses")

    warehouse = replace(Warehouse(spark, str(tmp_path)), audit=check_at_most_one_insert)
    warehouse.insert_missing(COURSES, create_courses_df(spark, "A"))
    with pytest.raises(DataQualityError):
        warehouse.insert_missing(COURSES, create_courses_df(spark, "B", "C"))
    assert to_multiset(warehouse.read(COURSES)) == to_multiset([(1, "A", None)])


def test_insert_rejects_column_not_in_table_schema(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="extra"):
        Warehouse(spark, str(tmp_path)).insert_missing(
            COURSES, create_courses_df(spark, "A").selectExpr("*", "1 AS extra")
        )


def test_json_lines_append_preserves_values_and_skips_duplicates(spark, tmp_path):
    rows = [(1, None, None), (2, "", None), (3, " ", 2020), (4, '007 "a"\r\n 😀', 2021)]
    df = create_dataframe(spark, rows, "id int, v string, year int")
    folder = tmp_path / "archive"
    for batch_df in (df.filter("id < 3"), df, df):
        append_new_lines(batch_df, str(folder), ["id"], split_by=["year"])
    assert to_multiset(read_json_lines(spark, str(folder), df.schema)) == to_multiset(
        rows
    )
    assert len(list(folder.glob("year=*"))) == 3


def test_json_lines_without_schema_reads_all_fields_as_strings(spark, tmp_path):
    (tmp_path / "records.json").write_text(
        '{"nip": "007"}\n{"nip": 8, "surel": "a@kantor.invalid"}\n'
    )
    assert to_multiset(read_json_lines(spark, str(tmp_path))) == to_multiset(
        [("007", None), ("8", "a@kantor.invalid")]
    )
