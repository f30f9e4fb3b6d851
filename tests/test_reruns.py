"""Idempotency tests: rerunning a job or retrying its tasks must produce the same tables."""

from __future__ import annotations

import pytest

from cadresync.queries.catalog import all_queries
from cadresync.queries.options import Options
from tests.odd_tables import generate_edge_case_tables
from tests.support import to_multiset

WRITING_JOBS = (
    "sync_employees",
    "sync_training",
    "sync_participants",
    "append_new_employees",
    "backfill_employee_pulls",
    "insert_new_courses",
    "upsert_sessions",
    "load_training_with_rejects",
    "repair_misfiled_sessions",
    "land_training_archive",
    "export_employee_transcripts",
    "stream_upsert_employees",
)


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_rerun_in_same_folder_is_idempotent(spark, dataset, run, name):
    data = dataset(**generate_edge_case_tables(seed=3))
    options = Options(folder=run.folder)
    first_run_rows = to_multiset(
        all_queries()[name](spark, data.folder, options).drop("action")
    )
    rerun_df = all_queries()[name](spark, data.folder, options)
    assert to_multiset(rerun_df.drop("action")) == first_run_rows
    assert (
        "action" not in rerun_df.columns
        or rerun_df.filter("action = 'insert'").isEmpty()
    )
