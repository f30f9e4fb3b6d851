"""End-to-end sync jobs that load recorded service responses into copies of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cadresync.operators.joins import lookup_join
from cadresync.operators.merge import ACTION, INSERT
from cadresync.plans.participants import LookupTables
from cadresync.plans.sync import Scope, summarize, sync
from cadresync.queries.options import DEFAULTS, Options, create_seeded_warehouse
from cadresync.schemas import (
    AGENCIES,
    COURSES,
    EMPLOYEES,
    PARTICIPANTS,
    SESSION_DETAILS,
    SESSIONS,
    STORED_TABLES,
    UNITS,
)
from cadresync.sources.dataset import Dataset
from cadresync.sources.recorded import RecordedClient


def sync_employees(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Crawl units, offices and employees, upsert the employee table, and return each row with its merge action."""
    dataset = Dataset(spark, data_dir)
    run = options.run(spark)
    warehouse = create_seeded_warehouse(dataset, run, AGENCIES, EMPLOYEES, PARTICIPANTS)
    sync(
        dataset.read(UNITS),
        RecordedClient(dataset),
        warehouse,
        run,
        Scope.EMPLOYEES,
        further_fields=(),
    )
    return warehouse.read_with_actions(EMPLOYEES)


def sync_employees_all_fields(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Run the employee sync with schema evolution, adding a column for each undeclared field observed."""
    dataset = Dataset(spark, data_dir)
    run = options.run(spark)
    warehouse = create_seeded_warehouse(dataset, run, AGENCIES, EMPLOYEES, PARTICIPANTS)
    sync(dataset.read(UNITS), RecordedClient(dataset), warehouse, run, Scope.EMPLOYEES)
    return warehouse.read_with_actions(EMPLOYEES)


def sync_training(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Crawl down to the training records, load courses and sessions, and return all sessions."""
    dataset = Dataset(spark, data_dir)
    run = options.run(spark)
    warehouse = create_seeded_warehouse(dataset, run, COURSES, SESSIONS, PARTICIPANTS)
    sync(dataset.read(UNITS), RecordedClient(dataset), warehouse, run, Scope.TRAINING)
    courses = warehouse.read(COURSES).withColumnRenamed("id", "diklat_id")
    sessions = lookup_join(
        warehouse.read_with_actions(SESSIONS), courses, ["diklat_id"], "left"
    )
    return sessions.select(
        "id",
        "diklat_id",
        "kursus",
        "sumber_data",
        *SESSION_DETAILS,
        "lama_pelatihan",
        ACTION,
    )


def sync_all_tables(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Load all four tables from one crawl and return the new participants with employee and session details."""
    dataset = Dataset(spark, data_dir)
    run = options.run(spark)
    warehouse = create_seeded_warehouse(dataset, run, *STORED_TABLES)
    sync(
        dataset.read(UNITS), RecordedClient(dataset), warehouse, run, further_fields=()
    )
    lookups = LookupTables.read(warehouse)
    new_participants = (
        warehouse.read_with_actions(PARTICIPANTS)
        .filter(col(ACTION) == INSERT)
        .drop(ACTION)
    )
    employees = lookups.employees.selectExpr("id AS pegawai_id", "kode", "masa_kerja")
    return lookup_join(
        lookup_join(new_participants, employees, ["pegawai_id"]),
        lookups.session_ids(),
        ["data_diklat_id"],
    )


def sync_run_summary(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Run the employee and training jobs on one crawl and return per-stage counts."""
    dataset = Dataset(spark, data_dir)
    run = options.run(spark)
    warehouse = create_seeded_warehouse(dataset, run, *STORED_TABLES)
    scope = Scope.EMPLOYEES | Scope.TRAINING
    crawl_result = sync(
        dataset.read(UNITS),
        RecordedClient(dataset),
        warehouse,
        run,
        scope,
        further_fields=(),
    )
    return summarize(crawl_result, warehouse, run, scope)
