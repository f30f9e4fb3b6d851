"""Backfill missed employee loads from previously landed pulls."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from cadresync.operators.columns import union_by_name
from cadresync.operators.merge import ACTION, KEEP
from cadresync.plans.loads import load_employees
from cadresync.plans.pulls import pull_dates, filter_by_pull_date
from cadresync.plans.run import Run
from cadresync.schemas import EMPLOYEES
from cadresync.sources.versioned import CommitMarker
from cadresync.sources.warehouse import Warehouse

_WRITER = "employee-backfill"


def backfill_employees(feed: DataFrame, warehouse: Warehouse, run: Run) -> list[date]:
    """Load each pull newer than the last one applied, oldest first, and return the loaded dates.

    A pull is one calendar day of `pulled_at`. Each is loaded as a run as of the start of that day and
    commits one table version. The version records the date, so a restart resumes from the next pull.
    """
    latest_version = warehouse.versions(EMPLOYEES).latest()
    pending_dates = [
        day
        for day in pull_dates(feed)
        if not latest_version.includes(_commit_marker(day))
    ]
    for day in pending_dates:
        daily_run = replace(
            run,
            folder=f"{run.folder}/pulls/{day}",
            as_of=datetime.combine(day, time.min),
        )
        load_employees(
            filter_by_pull_date(feed, day),
            warehouse.once(_commit_marker(day)),
            daily_run,
        )
    return pending_dates


def with_backfill_counts(warehouse: Warehouse) -> DataFrame:
    """Return the employee rows with `runs`, the number of backfilled pulls that wrote each row."""
    version_by_pull = {}
    for version in warehouse.versions(EMPLOYEES).history():
        if _WRITER in version.marks:
            version_by_pull.setdefault(version.marks[_WRITER], version)
    employees = warehouse.read(EMPLOYEES)
    if not version_by_pull:
        return employees.withColumn("runs", lit(0).cast("long"))
    actions = union_by_name(
        warehouse.read_with_actions(EMPLOYEES, version)
        for version in version_by_pull.values()
    )
    counts = actions.groupBy("id").agg(count_if(col(ACTION) != KEEP).alias("runs"))
    return employees.join(counts, "id", "left").fillna(0, "runs")


def _commit_marker(day: date) -> CommitMarker:
    return CommitMarker(_WRITER, day.toordinal())
