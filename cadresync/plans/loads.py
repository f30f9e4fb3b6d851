"""Idempotent loads of raw records into the target tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from cadresync.concurrency import run_concurrently
from cadresync.operators.columns import column_names
from cadresync.operators.dedupe import first_occurrences, latest_per_key
from cadresync.operators.fitting import split_unfit
from cadresync.operators.merge import ACTION
from cadresync.operators.rules import REASON, require_no_rejects, split_valid_rejected
from cadresync.plans.employees import (
    ARRIVAL_ORDER,
    validate_changes,
    build_latest_employee_rows,
    require_valid_service_dates,
    validate_records,
)
from cadresync.plans.participants import (
    LookupTables,
    distinct_attendances,
    build_participant_rows,
)
from cadresync.plans.responses import FIELD
from cadresync.plans.run import Run
from cadresync.plans.training import (
    SESSION_NATURAL_KEY,
    build_course_rows,
    distinct_named_sessions,
    build_session_rows,
    to_attendances,
)
from cadresync.schemas import (
    AGENCIES,
    COURSES,
    EMPLOYEE_FIELDS,
    EMPLOYEES,
    PARTICIPANTS,
    PERSONAL_FIELDS,
    SESSIONS,
)
from cadresync.sources.target import Target
from cadresync.sources.warehouse import Warehouse
from cadresync.workspace import ScratchSpace

# Quarantine tables for employee records and sessions that cannot be loaded.
EMPLOYEE_QUARANTINE = "employee_records"
SESSION_QUARANTINE = "sessions"

# Ingestion metadata columns, used to order records and never written to the target.
ARRIVAL_COLUMNS = ("seq", "pulled_at", "paths", "position")

_RESERVED_COLUMNS = {
    *EMPLOYEE_FIELDS,
    *EMPLOYEES.schema.names,
    *ARRIVAL_COLUMNS,
    ACTION,
    REASON,
}


def map_extra_columns(
    fields: Iterable[str], stored_schema: StructType
) -> dict[str, str]:
    """Map each undeclared field to an employee column name, preserving existing mappings in `stored_schema`."""
    extra_fields = set(fields).difference(EMPLOYEE_FIELDS)
    column_by_field = {
        column.metadata[FIELD]: column.name
        for column in stored_schema
        if FIELD in column.metadata
    }
    name_by_lowercase = {name.lower(): name for name in stored_schema.names}
    for field, name in column_names(
        extra_fields - column_by_field.keys(),
        [*_RESERVED_COLUMNS, *column_by_field.values()],
    ).items():
        column_by_field[field] = name_by_lowercase.get(name.lower(), name)
    return {field: column_by_field[field] for field in sorted(extra_fields)}


def load_employees(
    records: DataFrame, target: Target, run: Run, order: Sequence[str] = ARRIVAL_ORDER
) -> None:
    """Upsert each employee's latest valid record by the `order` columns, and quarantine invalid records.

    Undeclared fields are also loaded, so the target table must have columns for them.
    """
    if run.strict:
        require_valid_service_dates(records)
    valid_df, rejected_df = validate_records(records)
    employees = build_latest_employee_rows(
        valid_df, target.read(AGENCIES), run.as_of, order
    )
    run_concurrently(
        run.spark,
        lambda: run.quarantine(EMPLOYEE_QUARANTINE, rejected_df),
        lambda: target.upsert(EMPLOYEES, employees.drop(*ARRIVAL_COLUMNS)),
    )


def load_training(
    records: DataFrame, target: Target, run: Run, *, refresh_sessions: bool = True
) -> None:
    """Insert new courses from the records, then their sessions using the newly assigned course ids.

    Existing sessions that appear in the records have their duration recomputed, unless `refresh_sessions`
    is false. A session is quarantined if any of its values, or its course name, does not fit the target schema.
    """
    _load_sessions(to_attendances(records), target, run, refresh_sessions)


def load_participants(records: DataFrame, target: Target, run: Run) -> None:
    """Insert the records' new links between existing employees and sessions."""
    _load_links(to_attendances(records), target, run, drop_repeats=True)


def load_attendances(
    records: DataFrame, target: Target, run: Run, *prerequisites: Callable[[], None]
) -> None:
    """Run the equivalent of `load_training` then `load_participants`, cleaning the records only once.

    The participant load's `prerequisites`, such as the employee load, run concurrently with the training load.
    """
    with ScratchSpace(run.spark) as scratch:

        def clean_and_load() -> DataFrame:
            attendances = scratch.keep(distinct_attendances(to_attendances(records)))
            _load_sessions(attendances, target, run, refresh=True)
            return attendances

        cleaned_df, *_ = run_concurrently(run.spark, clean_and_load, *prerequisites)
        _load_links(cleaned_df, target, run)


def load_training_tables(records: DataFrame, warehouse: Warehouse, run: Run) -> None:
    """Load courses, sessions and participants. A restarted run skips tables it has already committed."""
    load_attendances(records, warehouse.once(run.mark), run)


def load_sessions_by_course(records: DataFrame, warehouse: Warehouse) -> None:
    """Load sessions like the legacy loader, using only the course as the merge key. For comparisons only.

    If a course already has sessions, none are inserted: its last distinct session by `seq` overwrites
    them all. Unlike the other loads, this one is not idempotent.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        sessions = first_occurrences(
            to_attendances(records, "seq"), SESSION_NATURAL_KEY, "seq"
        )
        source_df = scratch.keep(build_session_rows(sessions, warehouse.read(COURSES)))
        latest_df = latest_per_key(source_df, ["diklat_id"], ["seq"])
        warehouse.merge(
            SESSIONS,
            updates=latest_df.drop("seq"),
            inserts=source_df.drop("seq"),
            keys=["diklat_id"],
        )


def apply_employee_changes(records: DataFrame, target: Target, run: Run) -> DataFrame:
    """Apply each record as a change in `seq` order, and return a change log with each outcome.

    A change that violates a table constraint is quarantined without affecting the others. Every
    change sets the same columns, so only the latest valid change per employee is written.
    """
    outcome = when(col(REASON).isNull(), "applied").otherwise("rejected")
    change_log = run.save(
        "change_log",
        validate_changes(records, target.read(EMPLOYEES)).withColumn(
            "outcome", outcome
        ),
    )
    valid_df, rejected_df = split_valid_rejected(change_log)
    run.quarantine("employee_changes", rejected_df)
    latest_df = latest_per_key(
        valid_df.select("seq", "kode", *PERSONAL_FIELDS), ["kode"], ARRIVAL_ORDER
    )
    target.upsert(EMPLOYEES, latest_df.drop("seq"))
    return change_log


def _load_sessions(
    attendances: DataFrame, target: Target, run: Run, refresh: bool
) -> None:
    target_schema = StructType(
        [target.definition(COURSES)["kursus"], *target.definition(SESSIONS)]
    )
    with ScratchSpace(run.spark) as scratch:
        sessions = scratch.keep(distinct_named_sessions(attendances))
        valid_df, rejected_df = split_unfit(sessions, target_schema)
        if rejected_df is not None:
            rejected_df = run.quarantine(SESSION_QUARANTINE, rejected_df)
            if run.strict:
                require_no_rejects(rejected_df, "sessions do not fit the target")
        target.insert_missing(COURSES, build_course_rows(sessions, run.source_label))
        write = target.upsert if refresh else target.insert_missing
        write(SESSIONS, build_session_rows(valid_df, target.read(COURSES)))


def _load_links(
    attendances: DataFrame, target: Target, run: Run, *, drop_repeats: bool = False
) -> None:
    participants = build_participant_rows(
        attendances, LookupTables.read(target), run.as_of, drop_repeats=drop_repeats
    )
    target.insert_missing(PARTICIPANTS, participants)
