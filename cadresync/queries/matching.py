"""Entity resolution for offices, courses and people that appear under multiple codes or spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadresync.analytics import matching
from cadresync.plans.training import to_attendances
from cadresync.schemas import AGENCIES, COURSES, EMPLOYEE_FEED, EMPLOYEES, TRAINING_FEED
from cadresync.sources.dataset import Dataset


def resolve_office_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former office code through all renumberings to its current code and agency."""
    return matching.office_successors(
        *Dataset(spark, data_dir).read_all(EMPLOYEE_FEED, AGENCIES)
    )


def cluster_course_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster course names transitively by case differences and typos, with one canonical spelling per cluster."""
    return matching.group_spelling_variants(
        Dataset(spark, data_dir).read(TRAINING_FEED)
    )


def link_employee_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored employee rows that refer to the same person, across different employee numbers and spellings."""
    return matching.assign_person_ids(Dataset(spark, data_dir).read(EMPLOYEES))


def suggest_course_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fuzzy matches among the stored courses for each new course name."""
    feed, courses = Dataset(spark, data_dir).read_all(TRAINING_FEED, COURSES)
    return matching.course_suggestions(to_attendances(feed), courses)
