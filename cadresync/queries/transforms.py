"""Queries that transform the landed records without writing to the target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cadresync.functions.text import repair_float_key
from cadresync.operators.joins import absent_from
from cadresync.operators.numbering import add_row_numbers
from cadresync.operators.rules import REASON
from cadresync.plans import employees, participants, training
from cadresync.plans.loads import EMPLOYEE_QUARANTINE
from cadresync.queries.options import DEFAULTS, Options
from cadresync.schemas import (
    AGENCIES,
    COURSES,
    EMPLOYEE_FEED,
    EMPLOYEES,
    SESSIONS,
    TRAINING_FEED,
)
from cadresync.sources.dataset import Dataset


def build_employees(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Build employee table rows with agency and years of service, quarantining invalid records."""
    feed, agencies = Dataset(spark, data_dir).read_all(EMPLOYEE_FEED, AGENCIES)
    valid_records, invalid_records = employees.validate_records(
        feed, require_number=False
    )
    options.run(spark).quarantine(EMPLOYEE_QUARANTINE, invalid_records)
    return employees.build_employee_rows(
        valid_records.drop("pulled_at"), agencies, options.as_of
    )


def validate_service_dates(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the unparseable service start dates. In strict mode, raise if there are any."""
    feed = Dataset(spark, data_dir).read(EMPLOYEE_FEED)
    if options.strict:
        employees.require_valid_service_dates(feed)
    return employees.find_invalid_service_dates(feed).select(
        "seq", "nip", "tmt_cpns", REASON
    )


def plan_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the employee merge and return its inserts and updates, with the columns that would change."""
    return employees.plan_changes(
        *Dataset(spark, data_dir).read_all(EMPLOYEE_FEED, AGENCIES, EMPLOYEES)
    )


def clean_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates, blank values and the group and sector columns from the training records."""
    return training.clean_records(Dataset(spark, data_dir).read(TRAINING_FEED))


def parse_training_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training record's parsed dates and duration, with a fallback for day-first dates."""
    parsed_records = training.recover_dates(
        Dataset(spark, data_dir).read(TRAINING_FEED)
    )
    return parsed_records.select(
        "seq", "tanggal_mulai", "tanggal_selesai", "lama_pelatihan", "recovered"
    )


def repair_float_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each training record's year key: '2019.0' becomes '2019' and 'NaN' becomes null."""
    feed = Dataset(spark, data_dir).read(TRAINING_FEED)
    year_keys = feed.select(
        "seq", "tahun", repair_float_key(col("tahun")).alias("year_key")
    )
    return year_keys.withColumn("repaired", ~col("year_key").eqNullSafe(col("tahun")))


def build_courses(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Build one row per distinct course in the training records."""
    attendances = training.to_attendances(Dataset(spark, data_dir).read(TRAINING_FEED))
    return training.build_course_rows(attendances, options.source_label)


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per distinct session in the training records, for stored courses only."""
    feed, courses = Dataset(spark, data_dir).read_all(TRAINING_FEED, COURSES)
    return training.build_session_rows(
        training.distinct_named_sessions(training.to_attendances(feed)), courses
    )


def assign_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to new sessions, starting after the maximum stored id."""
    stored_sessions = Dataset(spark, data_dir).read(SESSIONS)
    new_sessions = absent_from(
        build_sessions(spark, data_dir).select(*SESSIONS.key),
        stored_sessions,
        SESSIONS.key,
    )
    max_id = stored_sessions.agg(F.max("id")).first()[0] or 0
    return add_row_numbers(new_sessions, SESSIONS.key, "id", after=max_id).select(
        "id", *SESSIONS.key
    )


def build_participants(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Build deduplicated participant rows from the training records, linking stored employees and sessions."""
    dataset = Dataset(spark, data_dir)
    attendances = training.to_attendances(dataset.read(TRAINING_FEED))
    lookups = participants.LookupTables.read(dataset)
    return participants.build_participant_rows(
        attendances, lookups, options.as_of, drop_repeats=True
    )


def explain_unresolved_training(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Quarantine the training records that the participant load would drop, with the reason."""
    dataset = Dataset(spark, data_dir)
    attendances = training.to_attendances(dataset.read(TRAINING_FEED), "seq")
    unresolved = participants.find_unresolved_attendances(
        attendances, participants.LookupTables.read(dataset)
    )
    return (
        options.run(spark)
        .quarantine("training_records", unresolved)
        .select("seq", "nip", "kursus", REASON)
    )
