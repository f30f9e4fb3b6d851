"""Tests for model quality on held-out data and for invariants that must hold on any input."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean, median
from string import digits

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cadresync.learning import durations, recommendations, sectors
from cadresync.queries import models
from cadresync.queries.options import Options
from cadresync.schemas import COURSES, SESSIONS, TRAINING_FEED
from cadresync.sources.dataset import Dataset
from tests.support import (
    to_multiset,
    filled,
    create_dataframe,
    read_rows,
    parse_valid_timestamp,
)


def test_sector_classifier_outperforms_majority_class_baseline(spark, sample_dir, run):
    rows = models.classify_course_sector(
        spark, sample_dir, Options(folder=run.folder)
    ).collect()
    train_label_counts = Counter(row.label for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = mean(row.predicted == row.label for row in test_rows)
    baseline_accuracy = mean(
        row.label
        == min(
            train_label_counts, key=lambda label: (-train_label_counts[label], label)
        )
        for row in test_rows
    )
    assert {row.predicted for row in rows} <= train_label_counts.keys()
    assert accuracy >= baseline_accuracy + 0.5
    assert to_multiset(run.table("evaluation/course_sectors").read()) == to_multiset(
        [(len(test_rows), accuracy, baseline_accuracy)]
    )


def test_assigns_course_labels_and_splits(spark, dataset):
    sectors_by_course = {
        "1Kapal": ["LAUT"],
        "Kapal": ["DARAT"],
        "Rel": ["REL", " ", None],
        "?": [""],
        "12": ["X"],
    }
    data = dataset(
        training_feed=[
            {"kursus": name, "sektor": sector}
            for name in sectors_by_course
            for sector in sectors_by_course[name]
        ]
    )
    assert to_multiset(
        models.classify_course_sector(spark, data.folder)
    ) == to_multiset(
        [
            ("Kapal", "DARAT", "test", "REL"),
            ("Rel", "REL", "train", "REL"),
            ("?", None, "unlabelled", "REL"),
        ]
    )


def test_duration_model_outperforms_median_baseline(spark, sample_dir, run):
    rows = models.estimate_session_duration(
        spark, sample_dir, Options(folder=run.folder)
    ).collect()
    median_days = median(row.days for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    mae = mean(abs(row.days - row.predicted_days) for row in test_rows)
    baseline_mae = mean(abs(row.days - median_days) for row in test_rows)
    assert mae <= 0.5 * baseline_mae
    assert run.table("evaluation/session_durations").read().first() == pytest.approx(
        (len(test_rows), mae, baseline_mae)
    )


def test_every_session_has_label_split_and_predicted_duration(spark, data_dir):
    expected = []
    for session in read_rows(data_dir, SESSIONS):
        start = session["tanggal_mulai"]
        end = session["tanggal_selesai"]
        days = (end - start).days if start and end and start <= end else None
        split = (
            "unlabelled" if days is None else "test" if start.year >= 2021 else "train"
        )
        expected.append((session["id"], days, split))
    rows = models.estimate_session_duration(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert all(0 <= row.predicted_days < math.inf for row in rows)


def test_held_out_labels_and_partitioning_do_not_affect_predictions(spark, sample_dir):
    feed_df, sessions_df, courses_df = Dataset(spark, sample_dir).read_all(
        TRAINING_FEED, SESSIONS, COURSES
    )
    cases = [
        (sectors.predict_sectors, sectors.label_courses(feed_df), "label", "OTHER"),
        (
            durations.predict_durations,
            durations.label_sessions(sessions_df, courses_df, 2021),
            "days",
            999,
        ),
    ]
    for predict, df, label_col, wrong_label in cases:
        relabelled_df = df.withColumn(
            label_col,
            when(col("split") == "test", wrong_label).otherwise(col(label_col)),
        )
        assert to_multiset(predict(df).drop(label_col)) == to_multiset(
            predict(relabelled_df.repartition(5)).drop(label_col)
        )


def test_predictions_are_null_when_train_split_is_empty(spark, dataset):
    start = datetime(2022, 1, 1)
    data = dataset(
        training_feed=[{"kursus": "Kapal", "sektor": "LAUT"}],
        data_diklat=[{"tanggal_mulai": start, "tanggal_selesai": start + timedelta(2)}],
    )
    assert to_multiset(
        models.classify_course_sector(spark, data.folder)
    ) == to_multiset([("Kapal", "LAUT", "test", None)])
    assert to_multiset(
        models.estimate_session_duration(spark, data.folder)
    ) == to_multiset([(1, 2, "test", None)])


def test_recommendations_exclude_attended_courses_and_outperform_popularity_baseline(
    spark, sample_dir, run
):
    history = defaultdict(set)
    held_out = defaultdict(set)
    for row in read_rows(sample_dir, TRAINING_FEED):
        start, name = parse_valid_timestamp(row["mulai"]), (row["kursus"] or "").lstrip(
            digits
        )
        if start and filled(name) and filled(row["nip"]):
            (history if start.year < 2022 else held_out)[row["nip"]].add(name)
    attendee_counts = Counter(name for names in history.values() for name in names)
    popular_courses = sorted(
        attendee_counts, key=lambda name: (-attendee_counts[name], name)
    )

    recommendations_by_nip = defaultdict(list)
    for row in sorted(
        models.recommend_courses(
            spark, sample_dir, Options(folder=run.folder)
        ).collect()
    ):
        recommendations_by_nip[row.nip].append(row)
    assert recommendations_by_nip.keys() == history.keys()
    hits = baseline_hits = 0
    for nip, rows in recommendations_by_nip.items():
        names, scores = {row.kursus for row in rows}, [row.score for row in rows]
        assert [row.place for row in rows] == [1, 2, 3, 4, 5] and scores == sorted(
            scores, reverse=True
        )
        assert len(names) == 5 and names <= attendee_counts.keys() - history[nip]
        hits += bool(names & held_out[nip])
        baseline_hits += bool(
            held_out[nip].intersection(
                [name for name in popular_courses if name not in history[nip]][:5]
            )
        )
    assert hits > 1.1 * baseline_hits
    assert to_multiset(run.table("evaluation/recommendations").read()) == to_multiset(
        [(hits, baseline_hits)]
    )


def test_recommends_remaining_courses_for_long_histories_deterministically(spark):
    rng = random.Random(5)
    courses = [f"course {i}" for i in range(70)]
    history = {
        f"took {size}": set(rng.sample(courses, size))
        for size in (70, 69, 67, 65, 48, 16, 11, 1)
    }
    history_df = create_dataframe(
        spark,
        [(nip, name) for nip, names in history.items() for name in names],
        "nip string, kursus string",
    )
    first_result, second_result = (
        recommendations.select_top_courses(
            recommendations.generate_candidates(df, 5), "score", 5
        ).collect()
        for df in (history_df, history_df.repartition(5))
    )
    assert sorted(first_result) == sorted(second_result)
    for nip, names in history.items():
        assert len(
            {row.kursus for row in first_result if row.nip == nip} - names
        ) == min(5, len(courses) - len(names))
    assert len(first_result) == sum(
        min(5, len(courses) - len(names)) for names in history.values()
    )


def test_segments_have_low_inertia_and_correct_centroid_distances(spark, data_dir, run):
    records = {
        (row["nip"], row["sektor"], row["kursus"], row["mulai"])
        for row in read_rows(data_dir, TRAINING_FEED)
    }
    counts = Counter(
        (nip, sector) for nip, sector, *_ in records if filled(nip) and filled(sector)
    )
    sector_names = sorted({sector for _, sector in counts})
    rows = sorted(
        models.segment_employees_by_training(
            spark, data_dir, Options(folder=run.folder)
        ).collect()
    )
    assert [row.nip for row in rows] == sorted({nip for nip, _ in counts})

    profiles = np.array(
        [
            [counts[row.nip, sector] / row.records for sector in sector_names]
            for row in rows
        ]
    )
    assignments = np.array([row.segment for row in rows])
    assert set(assignments) == set(range(6)) and np.allclose(profiles.sum(axis=1), 1)
    centroids = np.array(
        [profiles[assignments == segment_id].mean(axis=0) for segment_id in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]
    assert np.allclose([row.distance for row in rows], assigned_distances, atol=1e-9)
    assert (assigned_distances**2).sum() <= 0.55 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    for summary in run.table("segments").read().collect():
        assert summary.employees == (assignments == summary.segment).sum()
        assert summary.mean_share == pytest.approx(
            centroids[summary.segment, sector_names.index(summary.sektor)]
        )
    assert (
        sorted(models.segment_employees_by_training(spark, data_dir).collect()) == rows
    )


def test_assigns_one_segment_per_profile_when_profiles_are_fewer_than_k(spark, dataset):
    records = [
        ("a", "LAUT", "x"),
        ("b", "LAUT", "x"),
        ("b", "LAUT", "y"),
        ("c", "REL", "x"),
        ("d", " ", "x"),
    ]
    data = dataset(
        training_feed=[
            dict(zip(("nip", "sektor", "kursus"), record)) for record in records
        ]
    )
    a, b, c = sorted(models.segment_employees_by_training(spark, data.folder).collect())
    assert a.segment == b.segment != c.segment
    assert [(row.records, row.distance) for row in (a, b, c)] == [
        (1, 0),
        (2, 0),
        (1, 0),
    ]


def test_rare_sectors_distinguish_profiles_at_high_sector_cardinality(spark, dataset):
    common_records = [
        {"nip": "all", "sektor": f"S{i}", "kursus": name}
        for i in range(63)
        for name in "xy"
    ]
    data = dataset(
        training_feed=[
            *common_records,
            *({"nip": nip, "sektor": f"only {nip}"} for nip in "abcd"),
        ]
    )
    rows = models.segment_employees_by_training(spark, data.folder).collect()
    assert sorted((row.segment, row.distance) for row in rows) == [
        (segment, 0) for segment in range(5)
    ]


def test_segmentation_recovers_clusters_at_high_sector_cardinality(spark, dataset):
    records = [
        {"nip": f"{group}-{member}", "sektor": f"S{group}-{sector}"}
        for group in range(6)
        for member in range(5)
        for sector in range(34)
        if sector != member
    ]
    rows = models.segment_employees_by_training(
        spark, dataset(training_feed=records).folder
    ).collect()
    assert (
        len({(row.nip[0], row.segment) for row in rows})
        == len({row.segment for row in rows})
        == 6
    )


def test_classifier_feature_count_is_independent_of_label_count(spark, monkeypatch):
    feature_counts = []
    original_hashing_tf = sectors.HashingTF

    def hashing_tf_spy(**kwargs):
        feature_counts.append(kwargs["numFeatures"])
        return original_hashing_tf(**kwargs)

    monkeypatch.setattr(sectors, "HashingTF", hashing_tf_spy)
    for num_labels in (5, 500):
        courses_df = spark.range(num_labels).selectExpr(
            "'Audit' AS kursus", "string(id) AS label", "'train' AS split"
        )
        sectors.predict_sectors(courses_df)
    assert feature_counts == [sectors.WORD_FEATURES] * 2
