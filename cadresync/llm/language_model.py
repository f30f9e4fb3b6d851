"""Train a small self-attention language model on a full corpus and use it to score texts.

The network predicts the class of the next subword. Within a class, a subword's probability is proportional
to its corpus frequency (Goodman, 2001). This gives a normalised distribution over the full vocabulary at the
cost of a small softmax. Subwords are clustered into classes by the subwords that precede them.

Training uses local SGD: in each step, every task trains a replica of the weights on its own partition, and
Spark averages the replicas. No text or tokens are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, posexplode, xxhash64

from cadresync.llm.attention import Adam, Network
from cadresync.llm.subwords import Vocabulary
from cadresync.llm.tasks import (
    lengths_to_bounds,
    make_chunked_udf,
    map_partitions,
    chunk_slices,
    unpack,
)
from cadresync.llm.words import sum_segments

_CONTEXT_BUCKETS = 64
_SMOOTHING = 0.01
_CLUSTERING_ITERATIONS = 15
_BATCH_WINDOWS = 240


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for language model training.

    Documents are split across `averagings` steps, so every token is used for training. Averaging many
    undertrained replicas gives an undertrained model, so there is at most one replica per `min_tokens`
    tokens. A smaller corpus is trained on for multiple epochs, up to `max_epochs`.
    """

    network: Network = Network()
    averagings: int = 6
    learning_rate: float = 0.02
    min_tokens: int = 3_000_000
    max_epochs: int = 30
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A network, its weights, and lookups from token id to input row, class and within-class log probability."""

    network: Network
    weights: np.ndarray
    dtype: np.dtype
    input_rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    def windows(
        self, token_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build overlapping input windows and their target classes. Each text is left-padded with end tokens."""
        stride = self.network.stride
        pad_row = self.input_rows[-1]
        window_bounds = lengths_to_bounds(-(-np.diff(bounds) // stride))
        padding = -np.diff(bounds) % stride
        token_mask = np.repeat(
            np.tile([True, False], len(padding)),
            np.column_stack([np.diff(bounds), padding]).ravel(),
        )
        inputs, targets = (
            np.full((window_bounds[-1], stride), fill_value, np.int32)
            for fill_value in (pad_row, -1)
        )
        inputs.reshape(-1)[token_mask] = self.input_rows.take(np.roll(token_ids, 1))
        targets.reshape(-1)[token_mask] = self.classes.take(token_ids)
        inputs[window_bounds[:-1], 0] = pad_row
        previous_inputs = np.roll(inputs, 1, axis=0)
        previous_inputs[window_bounds[:-1]] = pad_row
        return np.hstack([previous_inputs, inputs]), targets

    def token_scores(self, token_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens in its text."""
        windows, targets = self.windows(token_ids, bounds)
        scores = np.empty(targets.shape, np.float32)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            scores[batch] = self.network.log_probabilities(
                self.weights, windows[batch], targets[batch]
            )
        return (scores[targets >= 0] + self.log_shares.take(token_ids)) / math.log(10)


def fit_language_model(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    config: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a language model on the `token_ids` column produced by `Vocabulary.token_ids`.

    `encoded_df` is scanned several times, so it should be materialized. Rows are not deduplicated, and empty
    input gives a uniform distribution. The weights are deterministic for the same files, splits and seed.
    """
    encoded_df = encoded_df.select("token_ids").dropna()
    context_counts = _count_contexts(encoded_df, vocabulary)
    model = _init_model(context_counts, vocabulary.dtype, config)
    num_tokens = max(context_counts.sum(), 1)
    epochs = min(math.ceil(config.min_tokens / num_tokens), config.max_epochs)
    coalesced_df = encoded_df.coalesce(
        min(math.ceil(num_tokens / max(config.min_tokens, 1)), 2**31 - 1)
    )
    assigned_step = pmod(xxhash64("token_ids"), lit(config.averagings))
    for step in range(config.averagings):
        broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)
        learning_rate = config.learning_rate * (1 - step / config.averagings)
        train = partial(
            _train_replica,
            shared=broadcast_model,
            rate=learning_rate,
            epochs=max(epochs, 1),
            seed=config.seed + step,
        )
        replicas_df = map_partitions(
            coalesced_df.filter(assigned_step == step),
            train,
            "tokens long, weights array<float>",
        )
        model = replace(model, weights=_average_weights(replicas_df, model.weights))
        broadcast_model.destroy()
    return model


def score_texts(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `score`, the log10 probability of `token_ids` including the end token. Null input gives a null score."""
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def score_chunk(packed_ids: pa.Array) -> pa.Array:
        token_ids, bounds = unpack(packed_ids.drop_null(), broadcast_model.value.dtype)
        null_mask = packed_ids.is_null().to_numpy(zero_copy_only=False)
        scores = np.zeros(len(packed_ids))
        scores[~null_mask] = sum_segments(
            broadcast_model.value.token_scores(token_ids, bounds), bounds
        )
        return pa.array(scores, mask=null_mask)

    return encoded_df.withColumn(
        "score",
        make_chunked_udf(encoded_df.sparkSession, score_chunk, "double")("token_ids"),
    )


def _count_contexts(encoded_df: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Count tokens by context bucket (previous id modulo the bucket count). The vocabulary bounds the result size."""
    dtype = vocabulary.dtype
    num_cells = (vocabulary.end_id + 1) * _CONTEXT_BUCKETS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for token_ids, _ in _iter_token_chunks(batches, dtype):
            np.add.at(
                counts,
                token_ids.astype(np.intp) * _CONTEXT_BUCKETS
                + np.roll(token_ids, 1) % _CONTEXT_BUCKETS,
                1,
            )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch([nonzero_cells, counts[nonzero_cells]], ["cell", "count"])

    cell_counts = (
        map_partitions(encoded_df, count_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(
        cell_counts[0].to_numpy(), cell_counts[1].to_numpy(), num_cells
    ).reshape(-1, _CONTEXT_BUCKETS)


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield from (unpack(batch[0][chunk], dtype) for chunk in chunk_slices(batch[0]))


def _init_model(
    context_counts: np.ndarray, dtype: np.dtype, config: TrainingConfig
) -> LanguageModel:
    """Initialise the model to the unigram distribution. Rare tokens share the input row of their class."""
    network = config.network
    token_counts = context_counts.sum(axis=1) + _SMOOTHING
    ids_by_frequency = np.argsort(-token_counts, kind="stable")
    classes = _cluster_tokens(context_counts, ids_by_frequency, network.classes)
    input_rows = classes.copy()
    frequent_ids = ids_by_frequency[: network.inputs - network.classes - 1]
    input_rows[frequent_ids] = network.classes + 1 + np.arange(len(frequent_ids))
    input_rows[-1] = network.classes
    class_counts = np.bincount(classes, token_counts, network.classes)
    weights = network.initial_weights(class_counts / token_counts.sum(), config.seed)
    return LanguageModel(
        network,
        weights,
        dtype,
        input_rows,
        classes,
        np.log(token_counts / class_counts[classes]),
    )


def _cluster_tokens(
    context_counts: np.ndarray, ids_by_frequency: np.ndarray, num_classes: int
) -> np.ndarray:
    """Assign each token to the class that maximises its context likelihood. The most frequent tokens seed the classes."""
    classes = np.empty(len(context_counts), np.int32)
    classes[ids_by_frequency] = np.arange(len(context_counts)) % num_classes
    seed_ids = ids_by_frequency[:num_classes]
    other_ids = ids_by_frequency[
        num_classes : np.count_nonzero(context_counts.any(axis=1))
    ]
    class_contexts = context_counts[seed_ids] + 1.0
    for _ in range(_CLUSTERING_ITERATIONS):
        classes[other_ids] = (
            context_counts[other_ids]
            @ np.log(class_contexts.T / class_contexts.sum(axis=1))
        ).argmax(axis=1)
        class_contexts = context_counts[seed_ids] + 1.0
        np.add.at(class_contexts, classes[other_ids], context_counts[other_ids])
    return classes


def _train_replica(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    rate: float,
    epochs: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    rng = np.random.default_rng(seed)
    optimiser, num_tokens = Adam(model.weights), 0
    for token_ids, bounds in _iter_token_chunks(batches, model.dtype):
        windows, targets = model.windows(token_ids, bounds)
        num_tokens += len(token_ids)
        for _ in range(epochs):
            for batch in np.array_split(
                rng.permutation(len(windows)), math.ceil(len(windows) / _BATCH_WINDOWS)
            ):
                optimiser.step(
                    model.network.gradient(
                        optimiser.weights, windows[batch], targets[batch]
                    ),
                    rate,
                )
    if num_tokens:
        yield pa.record_batch({"tokens": [num_tokens], "weights": [optimiser.weights]})


def _average_weights(
    replicas_df: DataFrame, fallback_weights: np.ndarray
) -> np.ndarray:
    """Average the replicas, weighted by token count. Return `fallback_weights` if there are none."""
    exploded_df = replicas_df.select(
        "tokens", posexplode("weights").alias("place", "weight")
    )
    weighted_mean = F.sum(col("weight").cast("double") * col("tokens")) / F.sum(
        "tokens"
    )
    means = (
        exploded_df.groupBy("place")
        .agg(weighted_mean.alias("mean"))
        .toArrow()
        .sort_by("place")
    )
    return (
        means["mean"].to_numpy().astype(np.float32) if len(means) else fallback_weights
    )
