"""A word-level unigram model over the full corpus vocabulary, used as the baseline for language model scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)

from cadresync.llm.tables import lean_scratch
from cadresync.llm.tasks import (
    make_chunked_udf,
    map_partitions,
    chunk_slices,
    sanitized_text,
)
from cadresync.llm.words import TokenizedTexts, sum_segments
from cadresync.operators.columns import quoted
from cadresync.operators.joins import lookup_join
from cadresync.workspace import materialize

_SMOOTHING = 0.5
_END_TOKEN = 0


def compute_unigram_scores(
    docs: DataFrame, train_df: DataFrame, *, max_broadcast_words: int = 1 << 19
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known` (tokens seen in `train_df`), `train_tokens` and `base_score`.

    Each text is split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Given N
    training tokens, V of them distinct, a token seen c times adds log10((c + 0.5) / (N + 0.5 * (V + 1)))
    to the score, so an empty training set gives scores of 0. Words are compared by their 64-bit hashes.

    Up to `max_broadcast_words` of the most frequent words are broadcast for lookup in each task. The rest
    are joined; none of them is frequent in the training data, which avoids join skew.
    """
    spark = docs.sparkSession
    output_cols = "n_tokens", "n_known", "train_tokens", "base_score"
    with lean_scratch(spark) as scratch:
        partial_counts = map_partitions(
            train_df.select(sanitized_text()), _count_tokens, "token long, count long"
        )
        counts = scratch.keep(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        # Safe to collect: counts that sum to N have fewer than sqrt(2N) distinct values.
        histogram = (
            counts.groupBy("count")
            .agg(count("*").alias("tokens"))
            .toArrow()
            .sort_by("count")
        )
        frequencies, bin_sizes = (
            column.to_numpy()[::-1] for column in histogram.columns
        )
        total_tokens = int(frequencies @ bin_sizes)
        vocab_size = int(bin_sizes.sum())
        is_common = col("count") > int(
            frequencies[np.cumsum(bin_sizes) > max_broadcast_words].max(initial=0)
        )
        broadcast_tokens = spark.sparkContext.broadcast(
            _CommonTokens(counts.where(is_common).toArrow())
        )
        return_type = (
            "struct<n_tokens: long, known: long, log_counts: double, rare: array<long>>"
        )
        lookup_udf = make_chunked_udf(
            spark, lambda texts: broadcast_tokens.value.look_up(texts), return_type
        )
        other_cols = [
            docs[quoted(name)] for name in docs.drop("text", *output_cols).columns
        ]
        df = docs.select(
            struct(*other_cols).alias("row"),
            lookup_udf(sanitized_text()).alias("found"),
        ).select("row", "found.*")
        df = scratch.keep(df.withColumn("number", monotonically_increasing_id()))
        broadcast_tokens.destroy()
        rare_df = lookup_join(
            df.select("number", explode("rare").alias("token")),
            counts.where(~is_common),
            ["token"],
        )
        adjustments = rare_df.groupBy("number").agg(
            count("*"), F.sum(log10(col("count") / _SMOOTHING + 1))
        )
        joined = df.join(
            adjustments.toDF("number", "found", "gain"), "number", "left"
        ).fillna(0, ["found", "gain"])
        log_total = float(np.log10(total_tokens + _SMOOTHING * (vocab_size + 1)))
        return materialize(
            joined.select(
                "row.*",
                "n_tokens",
                (col("known") + col("found")).alias("n_known"),
                lit(total_tokens).cast("long").alias("train_tokens"),
                (col("log_counts") + col("gain") - col("n_tokens") * log_total).alias(
                    "base_score"
                ),
            )
        )


class _CommonTokens:
    def __init__(self, counts: pa.Table) -> None:
        self._tokens = pd.Index(counts["token"].to_numpy())
        self._log_counts = np.log10(
            np.append(counts["count"].to_numpy(), 0) + _SMOOTHING
        )

    def look_up(self, texts: pa.Array) -> pa.Array:
        """Return per-text totals. Tokens outside the common set count as unseen and are listed in `rare`."""
        tokens, bounds = _tokens(texts)
        vocab_indices = self._tokens.get_indexer(tokens)
        rare_positions = np.flatnonzero(vocab_indices < 0)
        rare_bounds = np.searchsorted(rare_positions, bounds)
        fields = {
            "n_tokens": np.diff(bounds),
            "known": np.diff(bounds - rare_bounds),
            "log_counts": sum_segments(self._log_counts[vocab_indices], bounds),
            "rare": pa.ListArray.from_arrays(rare_bounds, tokens[rare_positions]),
        }
        return pa.record_batch(fields).to_struct_array()


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts)
    return np.insert(
        words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN
    ), words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = np.concatenate(
            [_tokens(batch[0][chunk])[0] for chunk in chunk_slices(batch[0])]
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "count"]
        )
