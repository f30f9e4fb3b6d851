"""Duplicate detection and deduplication by key.

These operators use aggregations rather than window functions, so each task partially aggregates
before the shuffle and a hot key with millions of rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from cadresync.operators.columns import quoted
from cadresync.operators.joins import lookup_join


def find_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `id` of each row with a duplicate key, plus the key's `first_id` and row count (`copies`).

    Rows with a null in the first key column can never be looked up, so they are not duplicates.
    The remaining key columns use null-safe equality.
    """
    groups = df.groupBy(*keys).agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    return lookup_join(
        df, groups.filter("copies > 1"), keys, nulls_match=keys[1:]
    ).select("id", "first_id", "copies")


def first_occurrences(
    df: DataFrame, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Return each distinct combination of `columns` with its minimum `order_col`. Nulls compare equal."""
    return df.groupBy(*columns).agg(F.min(order_col).alias(order_col))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by `order_cols`. Nulls are not filled from earlier rows."""
    values = struct(*(quoted(name) for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(values, struct(*order_cols)).alias("_latest"))
    return latest.select(*keys, "_latest.*")


def most_frequent(value: Column, count: Column) -> Column:
    """Return an aggregate for the non-null `value` with the highest `count`. Ties go to the smallest value."""
    sort_key = struct((-count).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def most_frequent_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent non-null `column` value per key, or null if none. Ties go to the smallest value."""
    counts = df.groupBy(*keys, column).count()
    return counts.groupBy(*keys).agg(
        most_frequent(col(column), col("count")).alias(column)
    )
