"""Tests that compare each query expressible in SQL with its reference statement in DuckDB."""

from __future__ import annotations

import random
import re
from datetime import timedelta

import pytest

from cadresync.queries.catalog import all_queries
from cadresync.queries.statements import WITHOUT_IDS, build_statement
from tests.support import AS_OF, to_multiset, connect_duckdb, get_physical_plan

UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|CollectLimit"
)


def assert_query_matches_its_sql(spark, data_dir: str, query_name: str) -> None:
    result_df = all_queries()[query_name](spark, data_dir)
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, get_physical_plan(result_df))
    actual = result_df.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(build_statement(query_name)).to_arrow_table()
    if query_name in WITHOUT_IDS:
        assert len(set(actual["id"].drop_null().to_pylist())) == actual.num_rows
        actual = actual.select(
            [
                column
                for column in actual.column_names
                if column not in ("id", "diklat_id")
            ]
        )
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)


def test_training_pull_delta_matches_sql_over_years_of_daily_pulls(spark, dataset):
    rng = random.Random(7)
    records = [
        {"nip": nip, "kursus": name, "pulled_at": AS_OF - timedelta(days_ago)}
        for days_ago in range(800)
        for nip, name, probability in [
            ("1", "always", 1),
            ("1", "mostly", 0.9),
            ("2", "often", 0.5),
            ("2", "rarely", 0.05),
        ]
        if rng.random() < probability
    ]
    assert_query_matches_its_sql(
        spark, dataset(training_feed=records).folder, "training_pull_delta"
    )
