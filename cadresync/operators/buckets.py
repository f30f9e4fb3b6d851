"""Split skewed buckets of sets while keeping every similar pair in a shared bucket.

Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008), with items globally ordered by ascending frequency.
A set can have only a few items that a similar set lacks; this limit is its slack. The k-th shared item
is therefore among the first slack + k items of each set, so both sets can be bucketed by it.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cadresync.operators.columns import union_by_name
from cadresync.operators.joins import lookup_join, semi_join
from cadresync.workspace import ScratchSpace

# A bucket is skewed if it exceeds this many candidate pairs per row that splitting it would generate.
PAIRS_PER_ROW = 4


def split_skewed_buckets(
    entries: DataFrame,
    sets: DataFrame,
    threshold: float,
    scratch: ScratchSpace,
    pairs_per_row: Column | int = PAIRS_PER_ROW,
) -> DataFrame:
    """Return `entries` (`id`, `is_left`, `size`, `bucket`) with skewed buckets split into smaller ones.

    `sets` holds the `items` for each ID. A left and a right set in the same bucket still share a bucket
    afterwards if their Jaccard similarity is at least `threshold`. A split is applied only if it reduces
    the candidate pair count; a bucket of similar sets stays intact, because its pairs are true matches.
    `pairs_per_row` is the caller's cost of replicating one entry, measured in candidate pairs.
    """
    finalized, sorted_sets = [], None
    current = entries.withColumns(
        {"place": lit(0), "slack": _max_unshared_items(threshold)}
    )
    for depth in count(1):
        skewed_buckets = scratch.keep(
            _find_skewed_buckets(current, depth, pairs_per_row)
        )
        if skewed_buckets.isEmpty():
            break
        skewed_entries = lookup_join(current, skewed_buckets, ["bucket"]).withColumn(
            "parent", col("bucket")
        )
        if depth == 1:
            sorted_sets = scratch.keep(
                _sort_items_by_frequency(semi_join(sets, skewed_entries, ["id"]))
            )
            skewed_entries = _split_by_smaller_side(skewed_entries, threshold)
        split_entries = scratch.keep(
            _split_by_shared_item(skewed_entries, sorted_sets, depth)
        )
        improved_buckets = scratch.keep(_find_improved_buckets(split_entries))
        finalized.append(
            lookup_join(current, improved_buckets.toDF("bucket"), ["bucket"], "anti")
        )
        current = lookup_join(
            split_entries, improved_buckets, ["parent"], "semi"
        ).select(current.columns)
    return union_by_name([*finalized, current]).select(entries.columns)


def _find_skewed_buckets(
    entries: DataFrame, depth: int, pairs_per_row: Column | int
) -> DataFrame:
    """Return the buckets worth splitting, with their candidate pair count in `pairs`.

    A bucket qualifies only if each of its sets needs at least `depth` shared items to match.
    """
    split_cost = F.sum((col("slack") + depth - col("place")) * pairs_per_row)
    should_split = (_pairs() > split_cost) & (
        F.min(col("size") - col("slack")) >= depth
    )
    bucket_stats = entries.groupBy("bucket").agg(
        _pairs().alias("pairs"), should_split.alias("worth_it")
    )
    return bucket_stats.filter("worth_it").drop("worth_it")


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    items = sets.select("id", explode("items").alias("item"))
    with_counts = lookup_join(items, items.groupBy("item").count(), ["item"])
    return with_counts.groupBy("id").agg(
        sort_array(collect_list(struct("count", "item")))["item"].alias("items")
    )


def _split_by_smaller_side(entries: DataFrame, threshold: float) -> DataFrame:
    """Replicate each entry into left-smaller and right-smaller buckets, since the smaller set has less slack."""
    replicated = entries.withColumn("left_is_smaller", explode(lit([True, False])))
    is_smaller = col("is_left") == col("left_is_smaller")
    slack = when(
        is_smaller, _max_unshared_items(2 * threshold / (1 + threshold))
    ).otherwise(col("slack"))
    return replicated.withColumns(
        {"slack": slack, "bucket": xxhash64("bucket", "left_is_smaller")}
    )


def _split_by_shared_item(
    entries: DataFrame, sorted_sets: DataFrame, depth: int
) -> DataFrame:
    """Bucket each entry by every candidate for its `depth`-th shared item, storing the item's position in `place`."""
    positions = explode(sequence(col("place") + 1, col("slack") + depth))
    exploded = lookup_join(entries, sorted_sets, ["id"]).withColumn("place", positions)
    return exploded.withColumn(
        "bucket", xxhash64("bucket", element_at("items", col("place")))
    ).drop("items")


def _find_improved_buckets(split_entries: DataFrame) -> DataFrame:
    bucket_stats = split_entries.groupBy("parent", "pairs", "bucket").agg(
        _pairs().alias("remaining")
    )
    totals = bucket_stats.groupBy("parent", "pairs").agg(
        F.sum("remaining").alias("remaining")
    )
    return totals.filter("remaining < pairs").select("parent")


def _pairs() -> Column:
    return count_if("is_left").cast("double") * count_if(~col("is_left"))


def _max_unshared_items(shared_fraction: float) -> Column:
    """Return a set's maximum number of unshared items. The epsilon stops rounding errors from underestimating it."""
    return (col("size") - ceil(col("size") * shared_fraction - 1e-6)).cast("int")
