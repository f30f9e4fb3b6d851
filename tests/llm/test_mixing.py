"""Tests for weighted source mixing on synthetic data."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col

from cadresync.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_dataframe, get_physical_plan

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def inverse_poisson(probability: float, rate: float) -> int:
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_poisson_quantile_is_exact_for_small_and_large_rates(spark):
    cases = list(
        product(
            [1e-9, 0.03, 0.37, 0.5, 0.91, 0.999999],
            [0.0, 0.01, 1.0, 7.5, 499.0, 501.0, 20_000.0],
        )
    )
    result_df = create_dataframe(spark, cases, "u double, rate double").withColumn(
        "n", poisson_quantile(col("u"), col("rate"))
    )
    assert to_multiset(result_df) == to_multiset(
        (*case, inverse_poisson(*case)) for case in cases
    )


def test_mixture_matches_weights_and_order_is_independent_of_partitioning(
    spark, configure
):
    sources = (
        ["hot"] * 6000
        + ["small"] * 500
        + [None] * 500
        + ["unlisted"] * 999
        + ["single"]
    )
    docs_df = create_dataframe(
        spark,
        [(doc_id, "abc", source) for doc_id, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )
    rates_df = compute_source_rates(
        docs_df, {"hot": 4, "small": 3, None: 2, "single": 1, "absent": 5}, epochs=2
    )
    mixture_df = mix_sources(docs_df, rates_df)
    rows = mixture_df.collect()
    expected = {"hot": 6400, "small": 4800, None: 3200, "single": 1600}
    assert Counter(row.source for row in rows) == pytest.approx(expected, rel=0.08)
    assert Counter(row.source for row in rows[:4000])["single"] == pytest.approx(
        400, rel=0.2
    )
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    copy_counts = Counter(row.doc_id for row in rows)
    assert {(row.doc_id, row.copy) for row in rows} == {
        (doc_id, n) for doc_id, total in copy_counts.items() for n in range(total)
    }
    assert "Python" not in get_physical_plan(mixture_df)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert mix_sources(docs_df.repartition(5), rates_df).collect() == rows
    assert mix_sources(docs_df, rates_df, seed=1).collect() != rows


def test_default_weight_is_proportional_to_square_root_of_source_size(spark):
    docs_df = create_dataframe(
        spark, [(1, "x" * 8, "a"), (2, None, None)], DOCUMENT_SCHEMA
    )
    assert to_multiset(compute_source_rates(docs_df)) == to_multiset(
        [("a", 9, 0.75, 7.5 / 9), (None, 1, 0.25, 2.5)]
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = create_dataframe(
        spark,
        [(None, None, None), (1, "", "a"), (1, "", "a"), (2, "x" * 1_000_000, "a")],
        DOCUMENT_SCHEMA,
    )
    rates_df = create_dataframe(
        spark, [(None, 9.0), ("a", 9.0)], "source string, rate double"
    )
    rows = (
        mix_sources(with_conflicting_columns(docs_df, "copy", "copies"), rates_df)
        .drop("text")
        .collect()
    )
    assert Counter(row.doc_id for row in rows if row.copy == 0) == {None: 1, 1: 2, 2: 1}
    assert_conflicting_columns_preserved(rows)
    assert mix_sources(
        docs_df.limit(0), compute_source_rates(docs_df.limit(0))
    ).isEmpty()
    assert mix_sources(docs_df, compute_source_rates(docs_df, {})).isEmpty()
    with pytest.raises(ValueError):
        compute_source_rates(docs_df, {"a": -1})
