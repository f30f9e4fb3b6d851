"""Data quality checks on the stored tables and feeds, and change history derived from the pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cadresync.analytics import audits, feeds, links
from cadresync.operators.columns import union_by_name
from cadresync.plans.crawl import crawl
from cadresync.plans.participants import LookupTables
from cadresync.plans.training import distinct_named_sessions, to_attendances
from cadresync.queries.options import DEFAULTS, Options
from cadresync.schemas import (
    AGENCIES,
    COURSES,
    EMPLOYEE_FEED,
    EMPLOYEES,
    PARTICIPANTS,
    SESSIONS,
    TRAINING_FEED,
    UNITS,
)
from cadresync.sources.dataset import Dataset
from cadresync.sources.recorded import RecordedClient


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the stored tables."""
    return audits.find_orphaned_foreign_keys(Dataset(spark, data_dir))


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows with duplicate lookup keys, which cause join fan-out during loads."""
    return audits.find_duplicate_keys(Dataset(spark, data_dir))


def find_misfiled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sessions whose course id appears to have had its trailing zeros truncated."""
    feed, courses, sessions = Dataset(spark, data_dir).read_all(
        TRAINING_FEED, COURSES, SESSIONS
    )
    return audits.find_sessions_with_truncated_course_ids(
        distinct_named_sessions(to_attendances(feed)), courses, sessions
    )


def employees_missing_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored employees who are missing from the latest pull. Loads never delete them."""
    return audits.find_missing_from_latest_pull(
        *Dataset(spark, data_dir).read_all(EMPLOYEE_FEED, EMPLOYEES)
    )


def verify_participant_links(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Crawl the current training histories, classify every stored participant link, and save the results."""
    dataset = Dataset(spark, data_dir)
    run = options.run(spark)
    result = crawl(dataset.read(UNITS), RecordedClient(dataset), run)
    return run.save(
        "link_verdicts",
        links.classify_links(
            dataset.read(PARTICIPANTS), result, LookupTables.read(dataset)
        ),
    )


def reconcile_office_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each office's employees in the latest pull, in the stored table and in both."""
    return audits.compute_office_headcounts(
        *Dataset(spark, data_dir).read_all(EMPLOYEE_FEED, AGENCIES, EMPLOYEES)
    )


def overlapping_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who are linked to two sessions with overlapping dates."""
    return audits.find_double_bookings(
        *Dataset(spark, data_dir).read_all(PARTICIPANTS, SESSIONS)
    )


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text field of both feeds per pull, to detect source problems before loading."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        feeds.profile_feed(dataset.read(feed)).select(
            lit(feed.name).alias("table_name"), "*"
        )
        for feed in (EMPLOYEE_FEED, TRAINING_FEED)
    )


def training_pull_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training records added or removed since each employee's previous pull."""
    return feeds.detect_training_changes(Dataset(spark, data_dir).read(TRAINING_FEED))


def employee_office_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each employee's periods of unchanged office and grade, a history that the upsert overwrites."""
    return feeds.build_office_periods(Dataset(spark, data_dir).read(EMPLOYEE_FEED))
