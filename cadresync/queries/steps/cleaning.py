"""Queries that apply individual cleaning steps to the landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cadresync.functions import dates, text
from cadresync.operators import columns
from cadresync.operators.dedupe import first_occurrences
from cadresync.plans import employees, training
from cadresync.plans.loads import EMPLOYEE_QUARANTINE
from cadresync.queries.options import DEFAULTS, Options
from cadresync.schemas import (
    AGENCIES,
    EMPLOYEE_FEED,
    EMPLOYEES,
    POSTING_FIELDS,
    SESSIONS,
    TRAINING_FEED,
    TRAINING_FIELDS,
)
from cadresync.sources.dataset import Dataset


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw training records, keeping the first occurrence."""
    return first_occurrences(
        _read_training_feed(spark, data_dir), TRAINING_FIELDS, "seq"
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw course names."""
    return _read_training_feed(spark, data_dir).select("kursus").distinct()


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blank strings in the employee records with null."""
    return columns.missing_to_null(_read_employee_feed(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the posting fields, which are not stored, from the employee records."""
    return columns.drop_columns(_read_employee_feed(spark, data_dir), *POSTING_FIELDS)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned training records with columns renamed to match the target tables."""
    return training.to_attendances(_read_training_feed(spark, data_dir), "seq")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the session's natural key from each training record."""
    return rename_columns(spark, data_dir).select("seq", *training.SESSION_NATURAL_KEY)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop training records that contain any null after cleaning."""
    return rename_columns(spark, data_dir).dropna()


def strip_leading_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training record's raw and normalized course name."""
    return _read_training_feed(spark, data_dir).select(
        "seq", "kursus", training.normalize_course_name(col("kursus")).alias("name")
    )


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each training record's year to a double, converting the feed's 'NaN' to null."""
    years = _read_training_feed(spark, data_dir).select(
        "seq", col("tahun").try_cast("double").alias("year")
    )
    return columns.missing_to_null(years)


def format_id_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each training record's year as an integer string, e.g. '2019.0' as '2019'."""
    return _read_training_feed(spark, data_dir).select(
        "seq", "tahun", text.repair_float_key(col("tahun")).alias("year_key")
    )


def cast_keys_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric agency codes to strings so that they can be joined to office codes."""
    return employees.agency_codes(Dataset(spark, data_dir).read(AGENCIES))


def parse_timestamp_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training record's raw start date and its parsed timestamp, null if unparseable."""
    start_ts = dates.parse_timestamp(col("mulai"))
    return _read_training_feed(spark, data_dir).select(
        "seq", "mulai", start_ts.alias("tanggal_mulai")
    )


def parse_timestamp_strict(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Parse service start dates. Records with unparseable dates are quarantined, or raise in strict mode."""
    feed = _read_employee_feed(spark, data_dir)
    if options.strict:
        employees.require_valid_service_dates(feed)
    valid_records, invalid_records = employees.validate_records(
        feed, require_number=False
    )
    options.run(spark).quarantine(EMPLOYEE_QUARANTINE, invalid_records)
    return valid_records.select(
        "seq", "tmt_cpns", dates.parse_timestamp(col("tmt_cpns")).alias("started")
    )


def duration_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's stored duration and the duration computed from its dates."""
    sessions = Dataset(spark, data_dir).read(SESSIONS)
    return sessions.select(
        "id", "lama_pelatihan", training.session_days().alias("days")
    )


def tenure_years(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute each employee record's fractional years of service; null if the start date is unknown."""
    tenure = dates.years_until(dates.parse_timestamp(col("tmt_cpns")), options.as_of)
    return _read_employee_feed(spark, data_dir).select(
        "seq", "tmt_cpns", tenure.alias("service")
    )


def fill_and_truncate(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute each employee record's years of service in stored form: truncated, and 0 if unknown."""
    tenure = employees.years_of_service(col("tmt_cpns"), options.as_of)
    return _read_employee_feed(spark, data_dir).select(
        "seq", "tmt_cpns", tenure.alias("masa_kerja")
    )


def add_constant_column(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return each employee's stored status and the status that a load would overwrite it with."""
    stored_employees = (
        Dataset(spark, data_dir)
        .read(EMPLOYEES)
        .selectExpr("id", "status AS stored_status")
    )
    return employees.with_load_metadata(stored_employees, options.as_of).drop(
        "last_updated"
    )


def stamp_run_date(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return each employee's stored `last_updated` date and the date that a load would set."""
    stored_employees = (
        Dataset(spark, data_dir)
        .read(EMPLOYEES)
        .selectExpr("id", "last_updated AS stored_last_updated")
    )
    return employees.with_load_metadata(stored_employees, options.as_of).drop("status")


def _read_employee_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read(EMPLOYEE_FEED)


def _read_training_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read(TRAINING_FEED)
