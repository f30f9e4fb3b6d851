"""Profiling and change detection across landed pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lag,
    lead,
    row_number,
    size,
    struct,
    when,
)

from cadresync.functions.text import blank_to_null, has_text
from cadresync.operators.columns import missing_to_null, quoted
from cadresync.operators.dedupe import most_frequent, latest_per_key
from cadresync.operators.joins import lookup_join
from cadresync.plans.pulls import pull_date, pull_dates, collect_pull_dates

# Columns that identify an employee's training record; changing any of them makes it a different record.
_RECORD_KEY_COLUMNS = ("kursus", "mulai", "selesai", "tahun", "lokasi", "keterangan")


def profile_feed(feed: DataFrame) -> DataFrame:
    """Profile each string column per pull: null, blank and distinct counts, maximum length and mode."""
    string_columns = [quoted(name) for name, dtype in feed.dtypes if dtype == "string"]
    unpivoted = feed.select(pull_date(), *string_columns).unpivot(
        "pull_date", None, "column_name", "raw"
    )
    value_counts = (
        unpivoted.groupBy("pull_date", "column_name", "raw")
        .count()
        .withColumn("value", blank_to_null(col("raw")))
    )
    return value_counts.groupBy("pull_date", "column_name").agg(
        expr("sum(count) AS n_rows"),
        expr("sum(if(raw IS NULL, count, 0)) AS nulls"),
        expr("sum(if(raw IS NOT NULL AND value IS NULL, count, 0)) AS blanks"),
        expr("count(value) AS distinct_values"),
        expr("max(length(value)) AS max_length"),
        most_frequent(col("value"), col("count")).alias("top_value"),
        expr("max(if(value IS NULL, 0, count)) AS top_count"),
    )


def detect_training_changes(feed: DataFrame) -> DataFrame:
    """Return the records `added` or `removed` between each employee's consecutive pulls.

    Each record is shuffled once, along with its pull dates. Most appear in every pull and so
    cannot be changes; only the rest are compared against their employee's pull dates.
    """
    dates = pull_dates(feed)
    records = missing_to_null(feed.filter(has_text(col("nip"))), *_RECORD_KEY_COLUMNS)
    record_dates = records.groupBy("nip", *_RECORD_KEY_COLUMNS).agg(
        collect_pull_dates(dates).alias("seen_on")
    )
    record_dates = record_dates.filter(size("seen_on") < len(dates))
    employee_dates = (
        records.groupBy("nip")
        .agg(collect_pull_dates(dates).alias("days"))
        .filter("size(days) > 1")
    )
    date_pairs = arrays_zip(
        expr("slice(days, 2, size(days) - 1)").alias("pull_date"),
        expr("slice(days, 1, size(days) - 1)").alias("previous_date"),
    )
    in_current, in_previous = (
        array_contains("seen_on", col(column))
        for column in ("pull_date", "previous_date")
    )
    change = when(in_current, "added").otherwise("removed").alias("change")
    return (
        lookup_join(
            record_dates,
            employee_dates.select("nip", date_pairs.alias("steps")),
            ["nip"],
        )
        .select("*", inline("steps"))
        .filter(in_current != in_previous)
        .select("nip", "pull_date", "previous_date", *_RECORD_KEY_COLUMNS, change)
    )


def build_office_periods(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each employee's office and grade.

    The feed is first deduplicated to one row per employee and pull, so window partitions are bounded
    by the number of pulls even if one employee number has millions of records.
    """
    tracked_columns = ("kode_kantor", "golongan")
    records = feed.filter(has_text(col("nip"))).select(
        "nip", pull_date(), "seq", *tracked_columns
    )
    snapshots = missing_to_null(
        latest_per_key(records, ["nip", "pull_date"], ["seq"]), *tracked_columns
    )
    window = Window.partitionBy("nip").orderBy("pull_date")
    state = struct(*tracked_columns)
    period_starts = snapshots.withColumns(
        {
            "starts_period": ~state.eqNullSafe(lag(state).over(window)),
            "pulls_left": count("*").over(Window.partitionBy("nip"))
            - row_number().over(window)
            + 1,
        }
    ).filter("starts_period")
    return period_starts.select(
        "nip",
        row_number().over(window).alias("version"),
        *tracked_columns,
        col("pull_date").alias("valid_from"),
        lead("pull_date").over(window).alias("valid_to"),
        (col("pulls_left") - lead("pulls_left", 1, 0).over(window)).alias("pulls"),
    )
