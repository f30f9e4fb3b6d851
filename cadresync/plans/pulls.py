"""Helpers for daily pulls. A pull is one calendar day of a feed's `pulled_at`, regardless of arrival time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time
from itertools import batched, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, bit_or, col, lit, when

from cadresync.functions.bits import WORD_BITS, has_bit, single_bit
from cadresync.functions.dates import timestamp_literal


def pull_date() -> Column:
    """Return the date of `pulled_at` as the column `pull_date`."""
    return col("pulled_at").cast("date").alias("pull_date")


def pull_dates(feed: DataFrame) -> list[date]:
    """Return the distinct pull dates, oldest first. Collects only one row per day, regardless of feed size."""
    return sorted(day for (day,) in feed.select(pull_date()).distinct().collect())


def filter_by_pull_date(feed: DataFrame, day: date) -> DataFrame:
    """Return one pull's records, using a timestamp range to allow Parquet predicate pushdown."""
    start, end = (
        timestamp_literal(datetime.combine(day, time_of_day))
        for time_of_day in (time.min, time.max)
    )
    return feed.filter(col("pulled_at").between(start, end))


def collect_pull_dates(all_dates: Sequence[date]) -> Column:
    """Aggregate records into a sorted array of their distinct pull dates, drawn from `all_dates`.

    The set is accumulated as a bitmap with one bit per pull. `collect_set` would return the same dates,
    but makes Spark use sort-based aggregation instead of hash aggregation.
    """
    date_array = lit(list(all_dates)).cast("array<date>")
    bitmap_words = []
    for start, date_batch in zip(count(1, WORD_BITS), batched(all_dates, WORD_BITS)):
        bit_index = (
            array_position(F.slice(date_array, start, WORD_BITS), pull_date()) - 1
        )
        bitmap_words.append(
            bit_or(
                when(
                    pull_date().between(date_batch[0], date_batch[-1]),
                    single_bit(bit_index),
                )
            )
        )
    bitmap = array(*bitmap_words).cast("array<bigint>")
    return F.filter(
        date_array,
        lambda _, index: has_bit(bitmap[(index / WORD_BITS).cast("int")], index),
    )
