"""Session duration prediction from earlier sessions of the same course and kind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, get, median, when, year

from cadresync.functions.text import words
from cadresync.learning.splits import TEST, TRAIN, assign_split
from cadresync.operators.joins import lookup_join
from cadresync.plans.training import course_ids, session_days
from cadresync.workspace import materialize

# Shrinkage strength: with this many sessions, a group's median has the same weight as the prior estimate.
_PRIOR_SESSIONS = 3


def label_sessions(
    sessions: DataFrame, courses: DataFrame, first_test_year: int
) -> DataFrame:
    """Return each session's duration in `days` (null for missing or invalid dates), `split` and `kind`.

    `kind` is the first word of the course name, which identifies the course type: seminar,
    workshop, leadership course and so on.
    """
    durations = lookup_join(
        sessions, course_ids(courses), ["diklat_id"], "left"
    ).withColumn("days", session_days())
    return durations.withColumn("days", when(col("days") >= 0, col("days"))).select(
        "id",
        "days",
        assign_split(col("days"), year("tanggal_mulai") >= first_test_year).alias(
            "split"
        ),
        get(words(col("kursus")), 0).alias("kind"),
        "diklat_id",
    )


def predict_durations(sessions: DataFrame) -> DataFrame:
    """Add `predicted_days`, which is null if the training set is empty.

    The global training median is blended with the median of the session's kind and then of its
    course, giving larger groups more weight. Medians minimise the absolute error and are robust
    to outliers such as sessions with a mistyped year.
    """
    sessions = materialize(sessions)
    train = sessions.filter(col("split") == TRAIN)
    predictions = sessions.withColumn(
        "predicted_days", train.agg(median("days")).scalar()
    )
    for group_key in ("kind", "diklat_id"):
        weight = count("*") / (count("*") + _PRIOR_SESSIONS)
        medians = train.groupBy(group_key).agg(
            median("days").alias("median"), weight.alias("trust")
        )
        blended_days = expr(
            "coalesce(trust * median + (1 - trust) * predicted_days, predicted_days)"
        )
        predictions = lookup_join(predictions, medians, [group_key], "left").withColumn(
            "predicted_days", blended_days
        )
        predictions = predictions.drop("median", "trust")
    return predictions


def evaluate_duration_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the test set mean absolute `error` of the model and of a training median baseline."""
    train_median = (
        predictions.filter(col("split") == TRAIN).agg(median("days")).scalar()
    )
    return predictions.filter(col("split") == TEST).agg(
        count("*").alias("test_rows"),
        avg(F.abs(col("days") - col("predicted_days"))).alias("error"),
        avg(F.abs(col("days") - train_median)).alias("baseline_error"),
    )
