"""Tests that compare sketches and fuzzy matches with exact results computed in plain Python."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from string import digits

from cadresync.queries import matching, reports
from cadresync.schemas import COURSES, EMPLOYEE_FEED, TRAINING_FEED
from tests.support import (
    AS_OF,
    to_multiset,
    filled,
    lowercase_ascii,
    find_connected_components,
    is_within_one_edit,
    read_rows,
    trigram_similarity,
    parse_valid_timestamp,
)


def test_distinct_trainee_estimates_are_within_tolerance(spark, data_dir):
    trainees_by_course = defaultdict(list)
    for row in read_rows(data_dir, TRAINING_FEED):
        if filled(row["nip"]) and filled(row["kursus"]):
            for name in (row["kursus"].lstrip(digits), None):
                trainees_by_course[name].append(row["nip"])
    estimates = reports.approx_trainees_per_course(spark, data_dir).collect()
    assert to_multiset((row.kursus, row.records) for row in estimates) == to_multiset(
        (k, len(v)) for k, v in trainees_by_course.items()
    )
    for row in estimates:
        exact_count = len(set(trainees_by_course[row.kursus]))
        assert abs(row.trainees - exact_count) <= max(1, 0.05 * exact_count)


def test_tenure_quantiles_are_within_rank_tolerance(spark, data_dir):
    sorted_rows = sorted(
        read_rows(data_dir, EMPLOYEE_FEED),
        key=lambda row: (row["pulled_at"], row["seq"]),
    )
    tenures_by_grade = defaultdict(list)
    for row in {row["nip"]: row for row in sorted_rows if filled(row["nip"])}.values():
        if start := parse_valid_timestamp(row["tmt_cpns"]):
            tenures_by_grade[filled(row["golongan"])].append(
                (AS_OF - start).total_seconds() / 31_556_952
            )
    estimates = reports.approx_tenure_quantiles(spark, data_dir).collect()
    assert to_multiset(
        (row.golongan, row.employees) for row in estimates
    ) == to_multiset((k, len(v)) for k, v in tenures_by_grade.items())
    for row in estimates:
        tenures = sorted(tenures_by_grade[row.golongan])
        tolerance = 0.01 * row.employees + 1
        for percentile in (25, 50, 75, 95):
            estimate = row[f"p{percentile}"]
            target_rank = percentile / 100 * row.employees
            assert estimate in tenures
            assert (
                bisect_left(tenures, estimate) + 1 - tolerance
                <= target_rank
                <= bisect_right(tenures, estimate) + tolerance
            )


def assert_heavy_hitters_are_found(spark, folder: str) -> None:
    heavy_hitters = reports.approx_heavy_keys(spark, folder).collect()
    for table, columns in (
        (TRAINING_FEED, ("kursus", "lokasi")),
        (EMPLOYEE_FEED, ("kode_kantor", "kode_unit")),
    ):
        for column in columns:
            counts = Counter(
                row[column] for row in read_rows(folder, table) if filled(row[column])
            )
            total, rows = counts.total(), [
                row for row in heavy_hitters if row.column_name == column
            ]
            assert {value for value, n in counts.items() if n >= 0.01 * total} <= {
                row.value for row in rows
            }
            for row in rows:
                assert row.total == total and counts[row.value] >= 0.005 * total
                assert abs(row.estimate - counts[row.value]) <= 0.005 * total


def test_finds_heavy_hitters(spark, data_dir):
    assert_heavy_hitters_are_found(spark, data_dir)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, dataset):
    names = (
        ["just heavy"] * 500
        + ["just light"] * 249
        + [f"rare {number}" for number in range(49_251)]
    )
    assert_heavy_hitters_are_found(
        spark, dataset(training_feed=[{"kursus": name} for name in names]).folder
    )


def test_spelling_clusters_match_brute_force_comparison(spark, data_dir):
    course_names = (
        row["kursus"].lstrip(digits)
        for row in read_rows(data_dir, TRAINING_FEED)
        if row["kursus"]
    )
    name_counts = Counter(filter(filled, course_names))
    edges = [
        (a, b)
        for a, b in combinations(name_counts, 2)
        if is_within_one_edit(lowercase_ascii(a), lowercase_ascii(b))
    ]
    expected = [
        (
            name,
            name_counts[name],
            min(cluster, key=lambda member: (-name_counts[member], member)),
            len(cluster),
        )
        for cluster in find_connected_components(name_counts, edges)
        for name in cluster
    ]
    assert to_multiset(
        matching.cluster_course_spellings(spark, data_dir)
    ) == to_multiset(expected)


def test_course_suggestions_have_no_false_positives_and_high_recall(spark, data_dir):
    existing_courses = [
        row for row in read_rows(data_dir, COURSES) if row["kursus"] is not None
    ]
    feed_names = {
        row["kursus"].lstrip(digits)
        for row in read_rows(data_dir, TRAINING_FEED)
        if filled(row["kursus"])
    }
    scored_pairs = (
        (
            name,
            row["id"],
            row["kursus"],
            trigram_similarity(lowercase_ascii(name), lowercase_ascii(row["kursus"])),
        )
        for name in feed_names - {row["kursus"] for row in existing_courses}
        for row in existing_courses
    )
    expected = to_multiset(pair for pair in scored_pairs if pair[-1] >= 0.8)
    actual = to_multiset(matching.suggest_course_matches(spark, data_dir))
    assert not actual - expected
    assert len(expected - actual) <= math.ceil(0.02 * len(expected))
