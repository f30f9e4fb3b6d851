"""Resolve attendances to the ids of stored sessions and employees."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from cadresync.functions.dates import date_stamp
from cadresync.operators.joins import with_match_flag, lookup_join
from cadresync.operators.rules import REASON, first_failed_rule
from cadresync.plans.training import SESSION_NATURAL_KEY, course_ids
from cadresync.schemas import (
    COURSES,
    EMPLOYEES,
    PARTICIPANTS,
    SESSION_DETAILS,
    SESSIONS,
)
from cadresync.sources.target import TableSource

# Status assigned to every loaded participant, regardless of the remark: passed.
PASSED = "LULUS"


@dataclass(frozen=True)
class LookupTables:
    """The stored tables that attendances are resolved against."""

    courses: DataFrame
    sessions: DataFrame
    employees: DataFrame

    @classmethod
    def read(cls, source: TableSource) -> LookupTables:
        return cls(source.read(COURSES), source.read(SESSIONS), source.read(EMPLOYEES))

    def session_ids(self) -> DataFrame:
        """Return the id (`data_diklat_id`) and natural key of each session whose course exists."""
        joined_df = lookup_join(self.sessions, course_ids(self.courses), ["diklat_id"])
        return joined_df.select(col("id").alias("data_diklat_id"), *SESSION_NATURAL_KEY)

    def employee_ids(self) -> DataFrame:
        """Return each employee's id (`pegawai_id`) and employee number (`nip`)."""
        return self.employees.select(
            col("id").alias("pegawai_id"), col("kode").alias("nip")
        )

    def with_session(
        self, attendances: DataFrame, sessions: DataFrame | None = None
    ) -> DataFrame:
        """Add `data_diklat_id`, with one row per matching session. Unmatched attendances are dropped.

        Pass `sessions` to use a version of `session_ids` with extra columns or a join hint.
        """
        sessions = self.session_ids() if sessions is None else sessions
        return lookup_join(
            attendances, sessions, SESSION_NATURAL_KEY, nulls_match=SESSION_DETAILS
        )

    def with_employee(self, attendances: DataFrame) -> DataFrame:
        """Add `pegawai_id`, with one row per matching employee. Unmatched attendances are dropped."""
        return lookup_join(attendances, self.employee_ids(), ["nip"])


def build_session_catalog(sessions: DataFrame, courses: DataFrame) -> DataFrame:
    """Return all stored sessions using the feed's field names, with the course name where available."""
    return lookup_join(sessions, course_ids(courses), ["diklat_id"], "left").selectExpr(
        "id",
        "diklat_id",
        "kursus",
        "tanggal_mulai AS mulai",
        "tanggal_selesai AS selesai",
        "tahun",
        "tempat AS lokasi",
    )


def distinct_attendances(
    attendances: DataFrame, session_key: Sequence[str] = SESSION_NATURAL_KEY
) -> DataFrame:
    """Return the distinct combinations of employee number, `session_key` columns and remark."""
    return attendances.select("nip", *session_key, "sertifikat_kompetensi").distinct()


def match_sessions(attendances: DataFrame, lookups: LookupTables) -> DataFrame:
    """Look up `data_diklat_id` by course, dates and venue, with one row per distinct attendance and matching session.

    Deduplication runs after the join so the long strings are shuffled only once. The shuffle hash join builds
    a hash table per partition of sessions and streams the attendances, so duplicates use no extra memory.
    """
    # Stored sessions that share an id are separate matches and must survive deduplication.
    copy_number = row_number().over(
        Window.partitionBy("data_diklat_id").orderBy(*SESSION_NATURAL_KEY)
    )
    sessions = lookups.session_ids().withColumn("_copy", copy_number)
    matched_df = lookups.with_session(attendances, sessions.hint("shuffle_hash"))
    return distinct_attendances(matched_df, ["data_diklat_id", "_copy"]).drop("_copy")


def build_participant_rows(
    attendances: DataFrame,
    lookups: LookupTables,
    as_of: datetime,
    *,
    drop_repeats: bool = False,
) -> DataFrame:
    """Build participant table rows. The input must come from `distinct_attendances` unless `drop_repeats` is set.

    Each id maps to one natural key, so distinct attendances produce distinct rows.
    """
    matched_df = (
        match_sessions(attendances, lookups)
        if drop_repeats
        else lookups.with_session(attendances)
    )
    resolved_df = lookups.with_employee(matched_df)
    participants = resolved_df.withColumns(
        {"last_updated": date_stamp(as_of), "status": lit(PASSED)}
    )
    return participants.select(*PARTICIPANTS.schema.names)


def find_unresolved_attendances(
    attendances: DataFrame, lookups: LookupTables
) -> DataFrame:
    """Return one row per attendance that produces no participant row, with the first failure `reason`."""
    flagged_df = with_match_flag(attendances, lookups.courses, ["kursus"], "_course")
    flagged_df = with_match_flag(
        flagged_df, lookups.session_ids(), SESSION_NATURAL_KEY, "_session"
    )
    flagged_df = with_match_flag(
        flagged_df, lookups.employee_ids(), ["nip"], "_employee"
    )
    reason = first_failed_rule(
        {
            "no_course": col("kursus").isNull(),
            "unknown_course": ~col("_course"),
            "unknown_session": ~col("_session"),
            "no_employee": col("nip").isNull(),
            "unknown_employee": ~col("_employee"),
        }
    )
    return (
        flagged_df.withColumn(REASON, reason)
        .dropna(subset=REASON)
        .drop("_course", "_session", "_employee")
    )
