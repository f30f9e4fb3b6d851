"""Transform raw training records into courses and sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from cadresync.functions.dates import (
    DAY_FIRST_FORMATS,
    parse_timestamp,
    whole_days_between,
)
from cadresync.functions.text import blank_to_null, strip_leading_digits
from cadresync.operators.columns import drop_columns, missing_to_null
from cadresync.operators.dedupe import first_occurrences
from cadresync.operators.joins import lookup_join
from cadresync.schemas import (
    ATTENDANCE_FIELDS,
    CATEGORY_FIELDS,
    SESSION_DETAILS,
    TRAINING_FIELDS,
)

# Identifies a session in the feed, which refers to courses by name rather than id.
SESSION_NATURAL_KEY = ("kursus", *SESSION_DETAILS)


def normalize_course_name(raw_name: Column) -> Column:
    """Convert a blank course name to null and strip the leading digits added during data entry."""
    return strip_leading_digits(blank_to_null(raw_name))


def session_days() -> Column:
    """Compute a session's duration in days from its dates. The feed's `lama` is free text and is never used."""
    return whole_days_between(col("tanggal_mulai"), col("tanggal_selesai"))


def clean_records(records: DataFrame, order_col: str = "seq") -> DataFrame:
    """Drop exact duplicates, keeping the first, then convert blanks to null and drop the category columns."""
    deduplicated = first_occurrences(records, TRAINING_FIELDS, order_col)
    return missing_to_null(drop_columns(deduplicated, *CATEGORY_FIELDS)).select(
        order_col, *ATTENDANCE_FIELDS
    )


def to_attendances(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Map raw records to attendance rows (employee, session and remark) using the target tables' columns."""
    return records.select(
        *passthrough_cols,
        blank_to_null(col("nip")).alias("nip"),
        normalize_course_name(col("kursus")).alias("kursus"),
        parse_timestamp(col("mulai")).alias("tanggal_mulai"),
        parse_timestamp(col("selesai")).alias("tanggal_selesai"),
        blank_to_null(col("tahun")).alias("tahun"),
        blank_to_null(col("lokasi")).alias("tempat"),
        blank_to_null(col("keterangan")).alias("sertifikat_kompetensi"),
    )


def distinct_named_sessions(attendances: DataFrame) -> DataFrame:
    """Return the distinct attended sessions that have a non-null course name."""
    return attendances.select(*SESSION_NATURAL_KEY).dropna(subset="kursus").distinct()


def build_course_rows(attendances: DataFrame, source_label: str) -> DataFrame:
    """Build one course table row per distinct course name."""
    return (
        attendances.select("kursus")
        .dropna()
        .distinct()
        .withColumn("sumber_data", lit(source_label))
    )


def course_ids(courses: DataFrame) -> DataFrame:
    """Return a lookup table of course ids (`diklat_id`) and names (`kursus`)."""
    return courses.select(col("id").alias("diklat_id"), "kursus")


def build_session_rows(sessions: DataFrame, courses: DataFrame) -> DataFrame:
    """Build session table rows by joining on course name, with one row per session and matching course."""
    joined = lookup_join(sessions, course_ids(courses), ["kursus"])
    return joined.select(
        "diklat_id",
        *sessions.drop("kursus").columns,
        session_days().alias("lama_pelatihan"),
    )


def recover_dates(
    records: DataFrame, fallback_formats: Sequence[str] = DAY_FIRST_FORMATS
) -> DataFrame:
    """Add parsed start and end dates, the duration, and a `recovered` flag set when a fallback format matched."""
    raw = {"tanggal_mulai": col("mulai"), "tanggal_selesai": col("selesai")}
    primary_dates = {name: parse_timestamp(text) for name, text in raw.items()}
    fallback_dates = {
        f"_second_{name}": when(isnull(name), parse_timestamp(text, fallback_formats))
        for name, text in raw.items()
    }
    return (
        records.withColumns(primary_dates)
        .withColumns(fallback_dates)
        .withColumns(
            {
                name: coalesce(name, fallback)
                for name, fallback in zip(primary_dates, fallback_dates)
            }
        )
        .withColumns(
            {
                "lama_pelatihan": session_days(),
                "recovered": coalesce(*fallback_dates).isNotNull(),
            }
        )
        .drop(*fallback_dates)
    )
