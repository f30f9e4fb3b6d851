"""Queries that resolve landed records to ids in the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadresync.operators.joins import absent_from, lookup_join, semi_join
from cadresync.plans.employees import agency_codes, get_latest_records, with_agency
from cadresync.plans.participants import LookupTables, build_session_catalog
from cadresync.plans.training import course_ids, to_attendances
from cadresync.schemas import (
    AGENCIES,
    COURSES,
    EMPLOYEE_FEED,
    EMPLOYEES,
    PERSONAL_FIELDS,
    SESSIONS,
    TRAINING_FEED,
)
from cadresync.sources.dataset import Dataset


def join_agency_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join employee records to agencies on office code, keeping all matches."""
    feed, agencies = Dataset(spark, data_dir).read_all(EMPLOYEE_FEED, AGENCIES)
    return with_agency(feed.select("seq", "nip", "kode_kantor"), agency_codes(agencies))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee records whose office code matches an agency."""
    return join_agency_lookup(spark, data_dir).dropna(subset="instansi_id")


def join_course_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join training records to stored courses on course name, keeping all matches."""
    feed, courses = Dataset(spark, data_dir).read_all(TRAINING_FEED, COURSES)
    return lookup_join(
        to_attendances(feed, "seq").select("seq", "kursus"),
        course_ids(courses),
        ["kursus"],
    )


def join_session_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join stored sessions to their course names, using the feed's field names."""
    return build_session_catalog(*Dataset(spark, data_dir).read_all(SESSIONS, COURSES))


def join_session_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join training records to stored sessions on course, dates, year and venue, keeping all matches."""
    dataset = Dataset(spark, data_dir)
    attendances = to_attendances(dataset.read(TRAINING_FEED), "seq")
    return (
        LookupTables.read(dataset)
        .with_session(attendances)
        .select("seq", "data_diklat_id")
    )


def join_employee_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join training records to stored employees on employee number, keeping all matches."""
    dataset = Dataset(spark, data_dir)
    attendances = to_attendances(dataset.read(TRAINING_FEED), "seq")
    return (
        LookupTables.read(dataset)
        .with_employee(attendances)
        .select("seq", "nip", "pegawai_id")
    )


def join_semi_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest personal fields of existing employees, which a load would update."""
    feed, employees = Dataset(spark, data_dir).read_all(EMPLOYEE_FEED, EMPLOYEES)
    return semi_join(
        get_latest_records(feed, PERSONAL_FIELDS), employees, EMPLOYEES.key
    )


def join_anti_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest personal fields of new employees, which a load would insert."""
    feed, employees = Dataset(spark, data_dir).read_all(EMPLOYEE_FEED, EMPLOYEES)
    return absent_from(
        get_latest_records(feed, PERSONAL_FIELDS), employees, EMPLOYEES.key
    )
