"""Jobs that load the landed records into file-based or database copies of the stored tables."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructField, VarcharType

from cadresync.analytics.reports import course_totals, rows_per_course_name
from cadresync.errors import DataQualityError
from cadresync.functions.dates import date_stamp
from cadresync.operators.columns import union_by_name
from cadresync.operators.joins import lookup_join
from cadresync.operators.merge import ACTION, REJECT, UPDATE, changed_cells
from cadresync.operators.rules import REASON
from cadresync.plans import loads
from cadresync.plans.backfill import backfill_employees, with_backfill_counts
from cadresync.plans.employees import get_latest_records, with_load_metadata
from cadresync.plans.participants import build_session_catalog
from cadresync.plans.repair import merge_duplicates, reassign_sessions
from cadresync.plans.training import SESSION_NATURAL_KEY, course_ids, session_days
from cadresync.queries import audits, transforms
from cadresync.queries.options import DEFAULTS, Options, create_seeded_warehouse
from cadresync.schemas import (
    AGENCIES,
    COURSES,
    EMPLOYEE_FEED,
    EMPLOYEES,
    PARTICIPANTS,
    PERSONAL_FIELDS,
    SESSIONS,
    TRAINING_FEED,
    Table,
)
from cadresync.sources.database import private_database
from cadresync.sources.dataset import Dataset
from cadresync.sources.typed import TypedWarehouse

# Columns that a typed target restricts to a narrower type than an unbounded string.
TYPED_COLUMNS = {
    COURSES.name: [StructField("kursus", VarcharType(255))],
    SESSIONS.name: [
        StructField("tahun", IntegerType()),
        StructField("tempat", VarcharType(100)),
    ],
}


def backfill_employee_pulls(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Apply each landed pull to the employee table in date order, and count the runs that wrote each row."""
    dataset = Dataset(spark, data_dir)
    run = options.run(spark)
    warehouse = create_seeded_warehouse(dataset, run, AGENCIES, EMPLOYEES, PARTICIPANTS)
    backfill_employees(dataset.read(EMPLOYEE_FEED), warehouse, run)
    return with_backfill_counts(warehouse)


def audit_employee_load(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Load the landed employee records, and list every stored value that the load overwrote."""
    dataset = Dataset(spark, data_dir)
    run = options.run(spark)
    warehouse = create_seeded_warehouse(dataset, run, AGENCIES, EMPLOYEES, PARTICIPANTS)
    before = warehouse.read(EMPLOYEES)
    loads.load_employees(dataset.read(EMPLOYEE_FEED), warehouse, run)
    return changed_cells(before, warehouse.read(EMPLOYEES).drop("last_updated"), "id")


def update_known_employees(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Update the personal fields of existing employees without inserting new rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(dataset, options.run(spark), EMPLOYEES)
    latest = get_latest_records(dataset.read(EMPLOYEE_FEED), PERSONAL_FIELDS)
    warehouse.update(
        EMPLOYEES, latest.withColumn("last_updated", date_stamp(options.as_of))
    )
    return (
        warehouse.read_with_actions(EMPLOYEES)
        .withColumn("updated", col(ACTION) == UPDATE)
        .drop(ACTION)
    )


def append_new_employees(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Append new employees without rewriting existing rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(
        dataset, options.run(spark), EMPLOYEES, PARTICIPANTS
    )
    latest = get_latest_records(dataset.read(EMPLOYEE_FEED), PERSONAL_FIELDS)
    warehouse.insert_missing(EMPLOYEES, with_load_metadata(latest, options.as_of))
    return warehouse.read_with_actions(EMPLOYEES)


def apply_changes_with_rejects(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Apply every employee record as a change, and log which were applied and why others were not."""
    dataset = Dataset(spark, data_dir)
    run = options.run(spark)
    warehouse = create_seeded_warehouse(dataset, run, EMPLOYEES, PARTICIPANTS)
    change_log = loads.apply_employee_changes(
        dataset.read(EMPLOYEE_FEED), warehouse, run
    )
    return change_log.select("seq", "kode", ACTION, "outcome", REASON)


def insert_new_courses(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Insert new course names into the course table, with deterministic ids."""
    warehouse = create_seeded_warehouse(
        Dataset(spark, data_dir), options.run(spark), COURSES
    )
    warehouse.insert_missing(
        COURSES, transforms.build_courses(spark, data_dir, options)
    )
    return warehouse.read_with_actions(COURSES)


def upsert_sessions(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Upsert the sessions of existing courses on their five-column key."""
    warehouse = create_seeded_warehouse(
        Dataset(spark, data_dir), options.run(spark), SESSIONS, PARTICIPANTS
    )
    warehouse.upsert(SESSIONS, transforms.build_sessions(spark, data_dir))
    return warehouse.read_with_actions(SESSIONS)


def upsert_sessions_by_course(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Upsert the sessions on course id alone, reproducing the legacy loader for comparison."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(
        dataset, options.run(spark), COURSES, SESSIONS, PARTICIPANTS
    )
    loads.load_sessions_by_course(dataset.read(TRAINING_FEED), warehouse)
    return warehouse.read_with_actions(SESSIONS)


def sync_participants(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Insert missing links between existing employees and sessions into the participant table."""
    dataset = Dataset(spark, data_dir)
    run = options.run(spark)
    warehouse = create_seeded_warehouse(
        dataset, run, EMPLOYEES, COURSES, SESSIONS, PARTICIPANTS
    )
    loads.load_participants(dataset.read(TRAINING_FEED), warehouse, run)
    return warehouse.read_with_actions(PARTICIPANTS)


def sync_training_restart(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Interrupt a three-table load before it publishes the sessions, restart it, and count rows per course name."""
    dataset = Dataset(spark, data_dir)
    run = options.run(spark)
    feed = dataset.read(TRAINING_FEED)
    warehouse = create_seeded_warehouse(
        dataset, run, EMPLOYEES, COURSES, SESSIONS, PARTICIPANTS
    )
    with suppress(DataQualityError):
        loads.load_training_tables(
            feed, replace(warehouse, audit=_fail_on_sessions), run
        )
    loads.load_training_tables(feed, warehouse, run)
    return rows_per_course_name(*map(warehouse.read, (COURSES, SESSIONS, PARTICIPANTS)))


def load_training_with_rejects(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Load courses and sessions into typed tables, and return every session, including rejected ones."""
    dataset = Dataset(spark, data_dir)
    run = options.run(spark)
    target = TypedWarehouse(
        spark,
        f"{run.folder}/typed",
        origin=dataset,
        narrowed=TYPED_COLUMNS,
        quarantine=run.quarantine,
    )
    for table in (COURSES, SESSIONS):
        target.copy(table)
    loads.load_training(dataset.read(TRAINING_FEED), target, run)
    written = lookup_join(
        target.read_with_actions(SESSIONS),
        course_ids(target.read(COURSES)),
        ["diklat_id"],
        "left",
    )
    quarantined = run.quarantine_table(loads.SESSION_QUARANTINE).read()
    rejected = quarantined.withColumns(
        {"lama_pelatihan": session_days(), ACTION: lit(REJECT)}
    )
    return union_by_name(
        [written.withColumn("tahun", col("tahun").cast("string")), rejected]
    ).select(
        "id",
        "diklat_id",
        *SESSION_NATURAL_KEY,
        "lama_pelatihan",
        ACTION,
        "refused_column",
    )


def merge_duplicate_records(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Merge duplicate employees, courses and sessions, and return the participants with remapped foreign keys."""
    dataset = Dataset(spark, data_dir)
    run = options.run(spark)
    warehouse = create_seeded_warehouse(dataset, run)
    merge_duplicates(dataset, warehouse, run)
    return warehouse.read(PARTICIPANTS)


def repair_misfiled_sessions(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Reassign sessions with a truncated course id to the correct course, where the match is unambiguous."""
    run = options.run(spark)
    warehouse = create_seeded_warehouse(Dataset(spark, data_dir), run, SESSIONS)
    reassign_sessions(audits.find_misfiled_sessions(spark, data_dir), warehouse, run)
    return warehouse.read_with_actions(SESSIONS)


def sync_employees_database(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Upsert the employee records into an in-process database, and return its employee table."""
    dataset = Dataset(spark, data_dir)
    run = options.run(spark)
    with private_database(spark, dataset, [AGENCIES, EMPLOYEES]) as database:
        loads.load_employees(dataset.read(EMPLOYEE_FEED), database, run)
        return run.save("employees", database.read(EMPLOYEES))


def sync_training_database(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Load courses and sessions into an in-process database, and return session and day totals per course."""
    dataset = Dataset(spark, data_dir)
    run = options.run(spark)
    with private_database(spark, dataset, [COURSES, SESSIONS]) as database:
        loads.load_training(dataset.read(TRAINING_FEED), database, run)
        return run.save(
            "course_totals",
            course_totals(database.read(COURSES), database.read(SESSIONS)),
        )


def read_session_catalog(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Read sessions and their course names from an in-process database, using the feed's field names."""
    with private_database(
        spark, Dataset(spark, data_dir), [COURSES, SESSIONS]
    ) as database:
        catalog = build_session_catalog(database.read(SESSIONS), database.read(COURSES))
        return options.run(spark).save("session_catalog", catalog)


def _fail_on_sessions(table: Table, _written: DataFrame) -> None:
    if table == SESSIONS:
        raise DataQualityError("the sessions are held back to rehearse a restart")
