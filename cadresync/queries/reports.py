"""Exact and approximate reports on training and headcount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadresync.analytics import reports, sketches
from cadresync.operators.columns import union_by_name
from cadresync.queries.options import DEFAULTS, Options
from cadresync.schemas import (
    AGENCIES,
    COURSES,
    EMPLOYEE_FEED,
    EMPLOYEES,
    PARTICIPANTS,
    SESSIONS,
    TRAINING_FEED,
)
from cadresync.sources.dataset import Dataset
from cadresync.sources.json_lines import append_new_lines, read_json_lines

COVERAGE_YEARS = 3


def export_employee_transcripts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write one JSON transcript per employee, with sessions in chronological order, and return summaries."""
    participants, employees, sessions, courses = _read_training_tables(spark, data_dir)
    transcripts = reports.transcripts(
        reports.passes_of(participants, employees, sessions), employees, courses
    )
    output_dir = f"{options.run(spark).folder}/transcripts"
    append_new_lines(transcripts, output_dir, ["pegawai_id"])
    return read_json_lines(spark, output_dir, transcripts.schema).selectExpr(
        "pegawai_id",
        "kode",
        "sessions.data_diklat_id AS session_ids",
        "courses",
        "total_days",
        "latest_course",
    )


def agency_training_coverage(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the share of each agency's employees who passed any training in the last three calendar years."""
    dataset = Dataset(spark, data_dir)
    participants, employees, sessions, agencies = dataset.read_all(
        PARTICIPANTS, EMPLOYEES, SESSIONS, AGENCIES
    )
    years = range(options.as_of.year - COVERAGE_YEARS, options.as_of.year)
    return reports.training_coverage(
        reports.passes_of(participants, employees, sessions), employees, agencies, years
    )


def course_yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, passes and trainees per course and year, with the year-over-year change."""
    participants, employees, sessions, courses = _read_training_tables(spark, data_dir)
    return reports.yearly_activity(
        reports.passes_of(participants, employees, sessions), sessions, courses
    )


def top_courses_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's top three courses by employees who passed, with the number who have not."""
    participants, employees, sessions, courses = _read_training_tables(spark, data_dir)
    return reports.top_courses(
        reports.passes_of(participants, employees, sessions), employees, courses
    )


def course_progressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitions between consecutively passed courses and the time between them."""
    tables = Dataset(spark, data_dir).read_all(PARTICIPANTS, EMPLOYEES, SESSIONS)
    return reports.progressions(reports.passes_of(*tables))


def headcount_tenure_rollup(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Roll up headcount and years of service by office, by unit and overall."""
    return reports.headcount_rollup(
        Dataset(spark, data_dir).read(EMPLOYEE_FEED), options.as_of
    )


def approx_trainees_per_course(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Save a compact sketch per pull and course, and estimate distinct trainees from the sketches alone."""
    trainee_sketches = sketches.build_trainee_sketches(
        Dataset(spark, data_dir).read(TRAINING_FEED)
    )
    return sketches.estimate_distinct_trainees(
        options.run(spark).save("trainee_sketches", trainee_sketches)
    )


def approx_tenure_quantiles(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate the quartiles and 95th percentile of years of service per pay grade."""
    return sketches.compute_service_quantiles(
        Dataset(spark, data_dir).read(EMPLOYEE_FEED), options.as_of
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courses, venues, offices and units that make up at least 1% of a feed, with approximate counts."""
    training_feed, employee_feed = Dataset(spark, data_dir).read_all(
        TRAINING_FEED, EMPLOYEE_FEED
    )
    return union_by_name(
        [
            sketches.find_frequent_values(training_feed, ["kursus", "lokasi"]),
            sketches.find_frequent_values(employee_feed, ["kode_kantor", "kode_unit"]),
        ]
    )


def _read_training_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return Dataset(spark, data_dir).read_all(PARTICIPANTS, EMPLOYEES, SESSIONS, COURSES)
