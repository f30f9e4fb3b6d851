"""Tests for the quality classifier: boosted trees, text statistics and accuracy on held-out labels."""

from __future__ import annotations

import random
import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cadresync.llm.boosting import fit_forest
from cadresync.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from cadresync.llm.queries import quality_scores
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_dataframe

LABEL_SCHEMA = "doc_id long, quality int"


def test_forest_learns_feature_interaction_and_matches_naive_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (rows[:, 0] * rows[:, 1] > 0).astype(int)
    forest = fit_forest(rows[:2500], labels[:2500])
    scores = forest.probabilities(rows[2500:])
    assert np.mean((scores > 0.5) == labels[2500:]) > 0.95
    n_internal_nodes = forest.features.shape[1]
    for row, score in zip(rows[2500:2520], scores):
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < n_internal_nodes:
                node = 2 * node + 1 + (row[features[node]] > thresholds[node])
            margin += leaves[node - n_internal_nodes]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_statistics_for_short_and_empty_texts():
    actual = text_statistics(pa.array(["", "A b c.\na b c.", ""]))
    expected = {
        "bytes": 13,
        "words": 6,
        "lines": 2,
        "repeated_word_share": 0.5,
        "repeated_triple_share": 0.25,
    }
    expected |= {
        "upper_case_share": 1 / 13,
        "finished_line_share": 1,
        "repeated_line_share": 0,
    }
    assert {name: actual[name][1] for name in expected} == pytest.approx(expected)
    assert not any(values[0] or values[2] for values in actual.values())


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    rows = quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    assert (
        mean(predicted == labels[doc_id] for doc_id, predicted in held_out.items())
        >= 0.95
    )

    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ (doc_id in held_out)}
        for doc_id, label in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(read_sample_rows(sample_dir, "documents")[::-1]),
        tmp_path / "documents.parquet",
    )
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(rows)


def test_drops_low_quality_documents_and_scores_edge_case_rows(spark):
    rng = random.Random(7)
    texts = [
        (" " if doc_id % 2 else "### ").join(random_words(rng, 40))
        for doc_id in range(200)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(150)] + [
        (1, 1),
        (151, None),
        (None, 1),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts), "score", "quality")
    model = fit_quality_model(
        docs_df, create_dataframe(spark, labels, LABEL_SCHEMA), max_rows=100
    )
    retained_rows = drop_low_quality(docs_df, model).collect()
    assert (
        sorted(row.doc_id for row in retained_rows) == list(range(1, 200, 2))
        and retained_rows[0].score == "own"
    )
    assert_conflicting_columns_preserved(retained_rows)
    scores = [
        row.score
        for row in sorted(
            score_quality(
                make_documents(spark, [None, "", "é " * 10**6]), model
            ).collect()
        )
    ]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_score_defaults_to_one_half_without_labels(spark):
    docs_df = make_documents(spark, ["some text"])
    model = fit_quality_model(
        docs_df.limit(0), create_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert score_quality(docs_df, model).first().score == 0.5
    assert score_quality(docs_df.limit(0), model).isEmpty()
