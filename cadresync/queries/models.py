"""Machine learning queries. Each saves its evaluation output to the run directory."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cadresync.learning import durations, recommendations, sectors, segments
from cadresync.plans.run import Run
from cadresync.plans.training import to_attendances
from cadresync.queries.options import DEFAULTS, Options
from cadresync.schemas import COURSES, SESSIONS, TRAINING_FEED
from cadresync.sources.dataset import Dataset

_log = logging.getLogger(__name__)


def classify_course_sector(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Predict each course's sector from its name, including unlabeled courses."""
    run = options.run(spark)
    courses = sectors.label_courses(Dataset(spark, data_dir).read(TRAINING_FEED))
    predictions = run.save("course_sectors", sectors.predict_sectors(courses))
    _report_metrics(
        run, "course_sectors", sectors.evaluate_sector_predictions(predictions)
    )
    return predictions


def estimate_session_duration(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULTS,
    first_test_year: int = 2021,
) -> DataFrame:
    """Predict each session's duration in days, including sessions with missing or reversed dates."""
    run = options.run(spark)
    sessions = durations.label_sessions(
        *Dataset(spark, data_dir).read_all(SESSIONS, COURSES), first_test_year
    )
    estimates = durations.predict_durations(sessions).select(
        "id", "days", "split", "predicted_days"
    )
    predictions = run.save("session_durations", estimates)
    _report_metrics(
        run, "session_durations", durations.evaluate_duration_predictions(predictions)
    )
    return predictions


def recommend_courses(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULTS,
    cutoff: datetime = datetime(2022, 1, 1),
    places: int = 5,
) -> DataFrame:
    """Recommend new courses for each employee based on training history before `cutoff`."""
    run = options.run(spark)
    attendances = to_attendances(Dataset(spark, data_dir).read(TRAINING_FEED))
    history, holdout = recommendations.split_history(attendances, cutoff)
    candidates = recommendations.generate_candidates(history, places)
    recommended = run.save(
        "recommendations",
        recommendations.select_top_courses(candidates, "score", places),
    )
    popularity_baseline = recommendations.select_top_courses(
        candidates, "takers", places
    )
    _report_metrics(
        run,
        "recommendations",
        recommendations.count_hits(recommended, popularity_baseline, holdout),
    )
    return recommended


def segment_employees_by_training(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULTS,
    segment_count: int = 6,
) -> DataFrame:
    """Segment employees by the distribution of their training across sectors."""
    sector_counts = segments.count_courses_by_sector(
        Dataset(spark, data_dir).read(TRAINING_FEED)
    )
    profiles = segments.build_segment_profiles(sector_counts, segment_count)
    centroids = options.run(spark).save(
        "segments", segments.compute_segment_means(profiles)
    )
    return segments.compute_distances_to_means(profiles, centroids)


def _report_metrics(run: Run, model_name: str, metrics: DataFrame) -> None:
    _log.info(
        "%s: %s",
        model_name,
        run.save(f"evaluation/{model_name}", metrics).first().asDict(),
    )
