"""Tests for the attention language model and the unigram baseline."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from cadresync.llm.attention import Network
from cadresync.llm.language_model import TrainingConfig, fit_language_model, score_texts
from cadresync.llm.queries import language_model_scores
from cadresync.llm.unigrams import compute_unigram_scores
from cadresync.llm.words import normalize_texts
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_dataframe

TINY_NETWORK = Network(inputs=7, width=4, hidden=5, classes=3, stride=3)


def expected_baseline_scores(
    texts: list[str | None], training_texts: list[str | None]
) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    freqs_per_text = [[counts[token] for token in tokenize(text)] for text in texts]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            total,
            sum(math.log10((freq + 0.5) / smoothed_total) for freq in freqs),
        )
        for freqs in freqs_per_text
    ]


def encode_documents(spark, vocabulary, texts):
    return make_documents(spark, texts).withColumn(
        "token_ids", vocabulary.token_ids(spark)
    )


def make_long_range_texts(num_texts: int) -> list[str]:
    """Generate texts where each sentence's first word determines its fourth, which a bigram model cannot capture."""
    rng = random.Random(11)
    sentences = [
        " red like a rose.",
        " green like a leaf.",
        " blue like a lake.",
        " black like a crow.",
    ]
    return ["".join(rng.choices(sentences, k=20)) for _ in range(num_texts)]


@pytest.fixture(scope="module")
def echo_model(spark, vocabulary):
    texts = make_long_range_texts(600)
    return fit_language_model(
        encode_documents(spark, vocabulary, texts),
        vocabulary,
        TrainingConfig(averagings=2, min_tokens=10**6),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, len(TINY_NETWORK.initial_weights(np.ones(3), 0)))
    windows = rng.integers(0, 7, (5, 6))
    targets = rng.integers(-1, 3, (5, 3))

    def compute_loss(perturbed_weights: np.ndarray) -> float:
        return (
            -TINY_NETWORK.log_probabilities(perturbed_weights, windows, targets)[
                targets >= 0
            ].sum()
            / targets.size
        )

    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert TINY_NETWORK.gradient(weights, windows, targets) == pytest.approx(
        np.array(numerical_gradient), abs=1e-6
    )


def test_log_probabilities_are_stable_for_extreme_logits_in_float32():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 3, len(TINY_NETWORK.initial_weights(np.ones(3), 0)))
    windows = rng.integers(0, 7, (5, 6))
    targets = rng.integers(0, 3, (5, 3))
    expected = TINY_NETWORK.log_probabilities(weights, windows, targets)
    assert expected.min() < -100
    assert TINY_NETWORK.log_probabilities(
        weights.astype(np.float32), windows, targets
    ) == pytest.approx(expected, 1e-3, 1e-2)


def test_attention_learns_long_range_dependency(vocabulary, echo_model):
    token_ids, offsets = vocabulary.encode(
        pa.array([" red like a rose", " blue like a rose"])
    )
    scores = echo_model.token_scores(token_ids, offsets)
    assert scores[3] > math.log10(0.8) and scores[8] < math.log10(0.1)


def test_data_parallel_training_converges_with_many_partitions(spark, vocabulary):
    training_df = encode_documents(
        spark, vocabulary, make_long_range_texts(20_000)
    ).repartition(64)
    model = fit_language_model(
        training_df, vocabulary, TrainingConfig(averagings=2, min_tokens=800_000)
    )
    scores = model.token_scores(*vocabulary.encode(pa.array([" red like a rose"])))
    assert scores[3] > math.log10(0.8)


def test_token_score_depends_only_on_preceding_tokens_in_same_document(
    vocabulary, echo_model
):
    token_ids = np.random.default_rng(1).integers(0, vocabulary.end_id, 100)
    full_scores = echo_model.token_scores(token_ids, np.array([0, 100]))
    for length in (1, 16, 17, 75):
        batched_scores = echo_model.token_scores(
            np.append(token_ids[::-1], token_ids[:length]),
            np.array([0, 100, 100 + length]),
        )
        assert batched_scores[100:] == pytest.approx(full_scores[:length], abs=1e-3)


def test_next_token_probabilities_sum_to_one(vocabulary, echo_model):
    vocab_size = vocabulary.end_id + 1
    token_ids = np.column_stack(
        [np.full(vocab_size, 290), np.arange(vocab_size)]
    ).ravel()
    assert (
        10 ** echo_model.token_scores(token_ids, 2 * np.arange(vocab_size + 1))[1::2]
    ).sum() == pytest.approx(1, abs=1e-4)


def test_untrained_model_scores_each_token_once_with_uniform_probability(
    spark, vocabulary
):
    model = fit_language_model(
        encode_documents(spark, vocabulary, []),
        vocabulary,
        replace(TrainingConfig(), averagings=1),
    )
    docs = with_conflicting_columns(
        encode_documents(spark, vocabulary, [None, "", " a" * 700_000]), "score"
    )
    rows = sorted(score_texts(docs, model).drop("text", "token_ids").collect())
    uniform_log_prob = -math.log10(vocabulary.end_id + 1)
    assert [row.score / uniform_log_prob for row in rows] == pytest.approx(
        [1, 1, 700_001], rel=1e-7
    )
    assert_conflicting_columns_preserved(rows)
    assert (
        score_texts(create_dataframe(spark, [(None,)], "token_ids binary"), model)
        .first()
        .score
        is None
    )


def test_words_only_encoding_matches_baseline_normalization(spark, vocabulary):
    texts = [
        None,
        "",
        " \t\r\n",
        "One  TWO\nÉ\xa0x",
        "\x0bone two\x0cÉ\xa0X ",
        "A" * 40_000,
    ]
    rows = (
        make_documents(spark, texts)
        .select("doc_id", vocabulary.token_ids(spark, words_only=True))
        .collect()
    )
    decoded_texts = [
        text
        for _, token_ids in sorted(rows)
        for text in vocabulary.decode(np.frombuffer(token_ids, vocabulary.dtype))
    ]
    assert decoded_texts == [
        "",
        "",
        "",
        " one two É\xa0x",
        " one two É\xa0x",
        " " + "a" * 40_000,
    ]
    assert len(normalize_texts(pa.array([], pa.string()))) == 0


@pytest.mark.parametrize(
    ("trained_on", "max_broadcast_words"), [(40, 1000), (40, 10), (0, 10)]
)
def test_baseline_is_exact_regardless_of_broadcast_limit(
    spark, trained_on, max_broadcast_words
):
    rng = random.Random(12)
    words = [*random_words(rng, 300), "É", "Ab", "aB", "a\xa0b"]
    texts = [
        None,
        "",
        *(
            " \t".join(rng.choices(words, range(1, 305), k=rng.randint(0, 30)))
            for _ in range(60)
        ),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "n_tokens")
    training_df = docs.filter(f"doc_id < {trained_on}")
    rows = sorted(
        compute_unigram_scores(
            docs.union(docs), training_df, max_broadcast_words=max_broadcast_words
        ).collect()
    )
    assert np.allclose(
        [row[-4:] for row in rows],
        np.repeat(expected_baseline_scores(texts, texts[:trained_on]), 2, axis=0),
    )
    assert_conflicting_columns_preserved(rows)


def test_query_outperforms_subword_unigram_model_on_held_out_documents(
    spark, vocabulary, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = language_model_scores(spark, sample_dir).collect()
    assert sorted((row.doc_id, row.held_out) for row in rows) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 1) for doc_id in sorted(texts)
    ]
    training_texts, held_out_texts = (
        [texts[row.doc_id] for row in rows if row.held_out == is_held_out]
        for is_held_out in (False, True)
    )
    assert np.allclose(
        [row[2:6] for row in rows],
        expected_baseline_scores([texts[row.doc_id] for row in rows], training_texts),
        rtol=1e-12,
    )
    counts = (
        np.bincount(vocabulary.encode(normalize_texts(pa.array(training_texts)))[0])
        + 0.01
    )
    unigram_score = np.log10(counts / counts.sum())[
        vocabulary.encode(normalize_texts(pa.array(held_out_texts)))[0]
    ].sum()
    assert 0 > sum(row.score for row in rows if row.held_out) > 0.85 * unigram_score
