"""Sector classification of courses from the words in their names."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, length, lit

from cadresync.functions.text import (
    blank_to_null,
    has_text,
    strip_leading_digits,
    words,
)
from cadresync.learning.splits import TEST, TRAIN, assign_split
from cadresync.operators.dedupe import most_frequent_per_key
from cadresync.workspace import materialize

_HOLDOUT_MODULUS = 5
_SMOOTHING = 0.1

# Number of hashed word features. The model stores 128 KB of weights per label.
WORD_FEATURES = 2**14


def label_courses(feed: DataFrame) -> DataFrame:
    """Return each course name with its most frequently entered sector as `label`, and its `split`.

    The split is based on the name's length, so it stays stable as the feed grows.
    """
    records = feed.select(
        strip_leading_digits(col("kursus")).alias("kursus"),
        blank_to_null(col("sektor")).alias("label"),
    )
    courses = most_frequent_per_key(
        records.filter(has_text(col("kursus"))), ["kursus"], "label"
    )
    return courses.withColumn(
        "split", assign_split(col("label"), length("kursus") % _HOLDOUT_MODULUS == 0)
    )


def predict_sectors(courses: DataFrame) -> DataFrame:
    """Fit bag-of-words naive Bayes on the training set and add `predicted`, which is null if that set is empty."""
    tokenized = materialize(courses).withColumn("words", words(col("kursus")))
    train = tokenized.filter(col("split") == TRAIN)
    label_indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    ).fit(train)
    if not label_indexer.labels:
        return courses.withColumn("predicted", lit(None).cast("string"))
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=WORD_FEATURES,
            binary=True,
        ),
        NaiveBayes(labelCol="class", smoothing=_SMOOTHING),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(label_indexer.transform(train))
    return model.transform(tokenized).select(*courses.columns, "predicted")


def evaluate_sector_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the test set `accuracy` of the model and of a training majority class baseline."""
    train = predictions.filter(col("split") == TRAIN)
    majority_label = most_frequent_per_key(train, [], "label").scalar()
    return predictions.filter(col("split") == TEST).agg(
        count("*").alias("test_rows"),
        avg(col("label").eqNullSafe(col("predicted")).cast("int")).alias("accuracy"),
        avg(col("label").eqNullSafe(majority_label).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
