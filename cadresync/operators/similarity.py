"""Text similarity search using equi-joins on MinHash signatures to avoid an all-pairs comparison."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from cadresync.functions.bits import (
    BITMAP_BITS,
    hamming_distance,
    xor_bitmap_aggregates,
)
from cadresync.functions.text import character_ngrams
from cadresync.operators.buckets import PAIRS_PER_ROW, split_skewed_buckets
from cadresync.operators.columns import union_by_name, with_expensive_column
from cadresync.operators.joins import lookup_join
from cadresync.session import shuffle_partitions
from cadresync.workspace import ScratchSpace, materialize

NGRAM_SIZE = 3

# Target probability that a pair at the threshold collides in one band. A lower value means longer
# bands, which produce fewer false positives, but also more bands to compute.
_BAND_MATCH_PROBABILITY = 0.1

# Bands computed per aggregation. More would make the generated code too large to compile efficiently.
_BANDS_PER_PASS = 4

# Number of bitmap comparisons that cost about as much as processing one more row in a bucket split.
_COMPARISONS_PER_ROW = 256


def find_similar_texts(
    left: DataFrame, right: DataFrame, threshold: float, *, miss_rate: float = 0.005
) -> DataFrame:
    """Return (`left`, `right`) pairs of the inputs' `text` values with a `similarity` of at least `threshold`.

    Similarity is the exact Jaccard index of the texts' character trigrams. Candidates come from
    MinHash LSH, with bands sized so that a pair at the threshold is missed with probability
    `miss_rate` and more similar pairs far less often. Templated texts collide in the same buckets
    despite being below the threshold. A trigram bitmap filter prunes such pairs inside the join,
    so they are never shuffled, and the largest buckets are split. Neither step adds false negatives.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    band_size = min(16, max(1, int(math.log(_BAND_MATCH_PROBABILITY, threshold))))
    num_bands = math.ceil(math.log(miss_rate, 1 - threshold**band_size))
    with ScratchSpace(left.sparkSession) as scratch:
        texts = scratch.keep(_build_ngram_sets(left, right))
        bucketed_df = scratch.keep(_build_lsh_buckets(texts, num_bands, band_size))
        # Bitmaps prune long texts poorly, so their pairs are shuffled and splitting pays off at smaller bucket sizes.
        pairs_per_row = when(
            col("size") <= BITMAP_BITS // 2, _COMPARISONS_PER_ROW
        ).otherwise(PAIRS_PER_ROW)
        split_df = split_skewed_buckets(
            bucketed_df, texts, threshold, scratch, pairs_per_row
        )
        pairs = lookup_join(
            _select_side(split_df, "left", "bucket"),
            _select_side(split_df, "right", "bucket"),
            ["bucket"],
        )
        passes_size_filter = (
            least("left_size", "right_size") / greatest("left_size", "right_size")
            >= threshold
        )
        candidates = (
            pairs.filter(_passes_bitmap_filter(threshold) & passes_size_filter)
            .select("left_id", "right_id")
            .distinct()
        )
        return materialize(
            _scored(candidates, texts).filter(col("similarity") >= threshold)
        )


def _build_ngram_sets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each side's distinct texts with an `id`, 64-bit trigram hashes (`items`) and their count (`size`)."""
    texts = union_by_name(
        [
            left.selectExpr("text", "true AS is_left"),
            right.selectExpr("text", "false AS is_left"),
        ]
    )
    ngram_hashes = transform(
        character_ngrams(col("text"), NGRAM_SIZE), lambda ngram: xxhash64(ngram)
    )
    distinct_df = texts.filter(length("text") >= NGRAM_SIZE).distinct()
    hashed_df = distinct_df.withColumns(
        {"id": monotonically_increasing_id(), "items": ngram_hashes}
    )
    return hashed_df.withColumn("size", size("items"))


def _build_lsh_buckets(texts: DataFrame, num_bands: int, band_size: int) -> DataFrame:
    """Return at least `num_bands` rows per text, each with the text's bitmap and one MinHash band's `bucket`."""
    pass_ids = sequence(lit(1), lit(math.ceil(num_bands / _BANDS_PER_PASS)))
    # Repartition by id to distribute the hashing across tasks and avoid a shuffle in the aggregation.
    ngrams_df = (
        texts.repartition(shuffle_partitions(texts.sparkSession), "id")
        .withColumn("sweep", explode(pass_ids))
        .withColumn("item", explode("items"))
        .withColumn("gram", xxhash64("sweep", "item"))
    )
    minhash_exprs = [
        f"min(xxhash64(gram ^ {seed}))" for seed in range(_BANDS_PER_PASS * band_size)
    ]
    buckets = [
        xxhash64(*map(expr, minhash_exprs[band::_BANDS_PER_PASS]))
        for band in range(_BANDS_PER_PASS)
    ]
    bitmap_aggs = xor_bitmap_aggregates(col("item"))
    signatures_df = ngrams_df.groupBy("id", "is_left", "size", "sweep").agg(
        array(buckets).alias("buckets"), *bitmap_aggs
    )
    return signatures_df.withColumn("bucket", explode("buckets")).drop(
        "sweep", "buckets"
    )


def _passes_bitmap_filter(threshold: float) -> Column:
    """Check whether a pair can reach the threshold. The tolerance stops rounding errors from pruning boundary pairs."""
    max_distance = (col("left_size") + col("right_size")) * (
        (1 - threshold) / (1 + threshold)
    )
    return hamming_distance("left_", "right_") <= max_distance + 1e-6


def _scored(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    pairs = lookup_join(
        lookup_join(candidates, _select_side(texts, "left"), ["left_id"]),
        _select_side(texts, "right"),
        ["right_id"],
    )
    return with_expensive_column(
        pairs, "shared", size(array_intersect("left_items", "right_items"))
    ).selectExpr(
        "left_text AS left",
        "right_text AS right",
        "shared / (left_size + right_size - shared) AS similarity",
    )


def _select_side(df: DataFrame, side: str, *unchanged: str) -> DataFrame:
    """Select the `left` or `right` rows and prefix column names with `side`, except those in `unchanged`."""
    side_df = df.filter(col("is_left") == (side == "left"))
    return side_df.withColumnsRenamed(
        {name: f"{side}_{name}" for name in df.columns if name not in unchanged}
    )
