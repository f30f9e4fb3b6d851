"""Document quality classifier using gradient-boosted trees on document-level text features."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from cadresync.llm.boosting import BoostingConfig, Forest, fit_forest
from cadresync.llm.tables import sample_at_most
from cadresync.llm.tasks import make_chunked_udf, pack, unpack, sanitized_text
from cadresync.llm.words import (
    TokenizedTexts,
    build_byte_lookup,
    sum_segments,
    window_hashes,
)
from cadresync.workspace import ScratchSpace

MIN_SCORE = 0.3

_BYTE_CLASSES = {
    "lower_case": rb"[a-z]",
    "upper_case": rb"[A-Z]",
    "non_ascii": rb"[\x80-\xFF]",
    "letter": rb"[A-Za-z\x80-\xFF]",
    "digit": rb"[0-9]",
    "space": rb"\s",
    "full_stop": rb"[.]",
    "comma": rb"[,;:]",
    "exclamation": rb"[!?]",
    "markup": rb"[|<>{}\[\]]",
    "symbol": rb"[#$%&*+=@^_~\\/]",
}
_CLASS_MEMBERS = {
    name: np.frombuffer(build_byte_lookup(pattern), bool)
    for name, pattern in _BYTE_CLASSES.items()
}
_LINE_BYTES = build_byte_lookup(rb"[^\r\n]")
_ENDS_SENTENCE = np.frombuffer(build_byte_lookup(rb"""[.!?"']"""), bool)
_HASH_BITS = 40


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 50_000,
    settings: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a classifier on `labels` (`doc_id`, `quality` 0 or 1) using only text features.

    Training uses a uniform sample of at most `max_rows` labelled documents, which also limits the
    broadcast size. Null labels and labels with no matching document are ignored, and rows are
    deduplicated. If there are no labels, the model scores every text 0.5.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    features_udf = make_chunked_udf(docs.sparkSession, _packed_statistics, "binary")
    with ScratchSpace(docs.sparkSession) as scratch:
        matched_labels = scratch.keep(
            valid_labels.join(docs.select("doc_id"), "doc_id", "semi").distinct()
        )
        sampled_docs = docs.select("doc_id", "text").join(
            broadcast(sample_at_most(matched_labels, max_rows)), "doc_id"
        )
        features_df = sampled_docs.select(
            "doc_id", "quality", features_udf(sanitized_text()).alias("statistics")
        ).distinct()
        sample = features_df.orderBy(*features_df.columns).limit(max_rows).toArrow()
    values, _ = unpack(sample["statistics"], np.float32)
    feature_matrix = values.reshape(len(sample), -1) if len(sample) else values
    return fit_forest(feature_matrix, sample["quality"].to_numpy(), settings)


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add a `score` column with the probability that quality is 1. Empty texts use all-zero features."""
    score_udf = make_chunked_udf(
        docs.sparkSession,
        lambda texts: pa.array(model.probabilities(_build_feature_matrix(texts))),
        "double",
    )
    return docs.withColumn("score", score_udf(sanitized_text()))


def drop_low_quality(
    docs: DataFrame, model: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to documents scoring at least `min_score`, leaving their columns unchanged."""
    scored_docs = score_quality(docs.select(struct("*").alias("row"), "text"), model)
    return scored_docs.filter(col("score") >= min_score).select("row.*")


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute language-agnostic character, word and line statistics for each text, keyed by name."""
    words = TokenizedTexts(texts)
    lines = TokenizedTexts(texts, _LINE_BYTES, keep_case=True)
    data = np.frombuffer(lines.data, np.uint8)
    byte_counts = [
        np.bincount(data[start : end - 1], minlength=256)
        for start, end in pairwise(lines.text_starts)
    ]
    sizes = np.diff(lines.text_starts) - 1
    byte_freqs = np.reshape(byte_counts, (-1, 256)) / np.maximum(sizes, 1)[:, None]
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    text_indices = words.owners()
    trigram_mask = text_indices[:-2] == text_indices[2:]
    repeated_word_ratio, top_word_ratio = _repetition_ratios(
        hashes, text_indices, len(texts)
    )
    repeated_trigram_ratio, top_trigram_ratio = _repetition_ratios(
        window_hashes(hashes, 3)[trigram_mask],
        text_indices[2:][trigram_mask],
        len(texts),
    )
    return {
        "bytes": sizes,
        "byte_entropy": -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(
            axis=1
        ),
        **{
            f"{name}_share": byte_freqs[:, class_mask].sum(axis=1)
            for name, class_mask in _CLASS_MEMBERS.items()
        },
        "words": words.counts,
        "mean_word_length": _mean(word_lengths, words),
        "short_word_share": _mean(word_lengths <= 3, words),
        "long_word_share": _mean(word_lengths >= 15, words),
        "repeated_word_share": repeated_word_ratio,
        "top_word_share": top_word_ratio,
        "repeated_triple_share": repeated_trigram_ratio,
        "top_triple_share": top_trigram_ratio,
        "lines": lines.counts,
        "mean_line_length": _mean(lines.ends - lines.starts, lines),
        "short_line_share": _mean(lines.ends - lines.starts < 30, lines),
        "finished_line_share": _mean(_ENDS_SENTENCE[data[lines.ends - 1]], lines),
        "repeated_line_share": _repetition_ratios(
            lines.hashes(), lines.owners(), len(texts)
        )[0],
    }


def _mean(values: np.ndarray, tokens: TokenizedTexts) -> np.ndarray:
    return sum_segments(values, tokens.bounds) / np.maximum(tokens.counts, 1)


def _repetition_ratios(
    hashes: np.ndarray, text_indices: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate items and the relative frequency of its most common item."""
    keys = text_indices.astype(np.uint64) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
    unique_keys, counts = np.unique(keys, return_counts=True)
    key_text_indices = (unique_keys >> _HASH_BITS).astype(np.intp)
    totals = np.maximum(np.bincount(key_text_indices, counts, texts), 1)
    max_counts = np.zeros(texts, np.int64)
    np.maximum.at(max_counts, key_text_indices, counts)
    return (
        np.bincount(key_text_indices, counts - 1, texts) / totals,
        max_counts / totals,
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float32)


def _packed_statistics(texts: pa.Array) -> pa.Array:
    matrix = _build_feature_matrix(texts)
    return pack(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
