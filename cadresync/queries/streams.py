"""Streaming jobs replayed over the landed tables, with a stop and restart between micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cadresync.operators.joins import absent_from, with_match_flag, lookup_join
from cadresync.plans.participants import LookupTables
from cadresync.plans.run import Run
from cadresync.plans.training import course_ids
from cadresync.queries.options import DEFAULTS, Options, create_seeded_warehouse
from cadresync.schemas import (
    AGENCIES,
    ATTENDANCE_FIELDS,
    COURSES,
    EMPLOYEE_FEED,
    EMPLOYEES,
    PARTICIPANTS,
    SESSION_DETAILS,
    SESSIONS,
    TRAINING_FEED,
    TRAINING_RESPONSES,
)
from cadresync.sources.dataset import Dataset
from cadresync.sources.services import TRAINING_SERVICE
from cadresync.streaming import loads, views
from cadresync.streaming.inbox import Replay

# A record's arrival order, pull time and employee number. Listings also include the office code.
_ARRIVAL_COLUMNS = ("seq", "pulled_at", "nip")
_LISTING_COLUMNS = (*_ARRIVAL_COLUMNS, "kode_kantor")


def stream_upsert_employees(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Upsert into the employee table from a stream that may contain late-arriving records."""
    dataset, run, replay = _prepare(spark, data_dir, options)
    warehouse = create_seeded_warehouse(dataset, run, AGENCIES, EMPLOYEES, PARTICIPANTS)
    replay.run(loads.employee_upsert(replay.stream(EMPLOYEE_FEED), warehouse, run))
    return warehouse.read(EMPLOYEES).drop("source_pulled_at")


def stream_sync_training(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Load courses and sessions from the raw response stream and return the inserted sessions."""
    dataset, run, replay = _prepare(spark, data_dir, options)
    warehouse = create_seeded_warehouse(dataset, run, COURSES, SESSIONS, PARTICIPANTS)
    replay.run(loads.training_insert(replay.stream(TRAINING_RESPONSES), warehouse, run))
    new_sessions = absent_from(warehouse.read(SESSIONS), dataset.read(SESSIONS), ["id"])
    courses = with_match_flag(
        course_ids(warehouse.read(COURSES)),
        course_ids(dataset.read(COURSES)),
        ["diklat_id"],
        "old",
    )
    return lookup_join(new_sessions, courses, ["diklat_id"]).select(
        "id",
        "diklat_id",
        "kursus",
        (~col("old")).alias("new_course"),
        *SESSION_DETAILS,
        "lama_pelatihan",
    )


def stream_clean_training(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Clean and deduplicate the training stream, emitting each distinct record exactly once."""
    _, run, replay = _prepare(spark, data_dir, options)
    view = views.CleanTraining(spark, f"{run.folder}/clean_training")
    replay.run(view.job(replay.stream(TRAINING_FEED, *ATTENDANCE_FIELDS)))
    return view.read()


def stream_participants(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Maintain a running headcount per stored session from the training stream."""
    dataset, run, replay = _prepare(spark, data_dir, options)
    view = views.SessionHeadcounts(spark, f"{run.folder}/session_headcounts")
    replay.run(
        view.job(
            replay.stream(TRAINING_FEED, "pulled_at", *ATTENDANCE_FIELDS),
            LookupTables.read(dataset),
        )
    )
    return view.read()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Count the training service's responses, failures and records per ten-minute window."""
    _, run, replay = _prepare(spark, data_dir, options)
    view = views.FetchHealth(spark, f"{run.folder}/fetch_health")
    replay.run(view.job(replay.stream(TRAINING_RESPONSES), TRAINING_SERVICE))
    return view.read()


def stream_employee_transfers(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Maintain a report of transfers between offices, correcting it when a pull arrives out of order."""
    _, run, replay = _prepare(spark, data_dir, options)
    view = views.Transfers(spark, f"{run.folder}/transfers")
    replay.run(view.job(replay.stream(EMPLOYEE_FEED, *_LISTING_COLUMNS)))
    return view.read()


def stream_match_feeds(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Join each streamed training record to the streamed office listings that triggered its fetch."""
    _, run, replay = _prepare(spark, data_dir, options)
    view = views.FeedMatches(spark, f"{run.folder}/feed_matches")
    replay.run(
        view.job(
            replay.stream(TRAINING_FEED, *_ARRIVAL_COLUMNS),
            replay.stream(EMPLOYEE_FEED, *_LISTING_COLUMNS),
        )
    )
    return view.read()


def _prepare(
    spark: SparkSession, data_dir: str, options: Options
) -> tuple[Dataset, Run, Replay]:
    dataset = Dataset(spark, data_dir)
    run = options.run(spark)
    return dataset, run, Replay(dataset, f"{run.folder}/replay")
