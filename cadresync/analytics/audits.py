"""Integrity checks on the stored tables, and reconciliation against the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
)

from cadresync.functions.text import has_text
from cadresync.operators.columns import missing_to_null, union_by_name
from cadresync.operators.dedupe import find_duplicates
from cadresync.operators.intervals import find_overlapping_pairs
from cadresync.operators.joins import absent_from, lookup_join
from cadresync.plans.employees import agency_codes
from cadresync.plans.pulls import pull_date, pull_dates, filter_by_pull_date
from cadresync.plans.training import course_ids
from cadresync.schemas import (
    FOREIGN_KEYS,
    SESSION_DETAILS,
    SESSIONS,
    STORED_TABLES,
    ForeignKey,
)
from cadresync.sources.target import TableSource

# Maximum number of trailing decimal zeros in a 64-bit id.
_MAX_TRAILING_ZEROS = 18


def find_orphaned_foreign_keys(source: TableSource) -> DataFrame:
    """Return each foreign key value (including null) that has no parent row, with its row count."""
    tables = {table.name: source.read(table) for table in STORED_TABLES}

    def find_orphans(key: ForeignKey) -> DataFrame:
        key_counts = tables[key.table.name].groupBy(col(key.column).alias("id")).count()
        return key_counts.join(tables[key.parent.name], "id", "anti").select(
            lit(key.table.name).alias("table_name"),
            lit(key.column).alias("column_name"),
            col("id").alias("missing_id"),
            col("count").alias("n_rows"),
        )

    return union_by_name(map(find_orphans, FOREIGN_KEYS))


def find_duplicate_keys(source: TableSource) -> DataFrame:
    """Run `find_duplicates` on every table used for id lookups, labelling the results with `table_name`."""
    return union_by_name(
        find_duplicates(source.read(table), table.key).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in STORED_TABLES
        if table.has_id
    )


def find_sessions_with_truncated_course_ids(
    attended_sessions: DataFrame, courses: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Find stored sessions that match an attended session only after its course id is truncated.

    A legacy loader stripped trailing zeros from course ids, so course 1200's sessions were stored under
    course 12. Each attended session is looked up under every possible truncation of its course id.
    """
    source = lookup_join(attended_sessions, course_ids(courses), ["kursus"])
    full_id = col("candidate_id")
    factors = lit([10**zeros for zeros in range(1, _MAX_TRAILING_ZEROS + 1)])
    divisors = F.filter(
        factors, lambda factor: (full_id != 0) & (full_id % factor == 0)
    )
    candidates = (
        source.withColumnRenamed("diklat_id", "candidate_id")
        .withColumn("factor", explode(divisors))
        .withColumn("diklat_id", expr("candidate_id DIV factor"))
    )
    unmatched_sessions = absent_from(stored_sessions, source, SESSIONS.key)
    matched = lookup_join(
        unmatched_sessions, candidates, SESSIONS.key, nulls_match=SESSION_DETAILS
    )
    return matched.selectExpr(
        "id", "diklat_id AS stored_diklat_id", "candidate_id", "kursus"
    )


def find_missing_from_latest_pull(feed: DataFrame, employees: DataFrame) -> DataFrame:
    """Return stored employees missing from the latest pull, with their `last_seen` date and `pulls_missed` count."""
    dates = pull_dates(feed)
    by_employee = feed.filter(has_text(col("nip"))).groupBy(col("nip").alias("kode"))
    last_seen = by_employee.agg(F.max(pull_date()).alias("last_seen"))
    last_seen_position = array_position(
        lit(dates).cast("array<date>"), col("last_seen")
    )
    return (
        lookup_join(
            employees.select("id", "kode", "instansi_id"), last_seen, ["kode"], "left"
        )
        .withColumn("pulls_missed", len(dates) - coalesce(last_seen_position, lit(0)))
        .filter("pulls_missed > 0 OR last_seen IS NULL")
    )


def compute_office_headcounts(
    feed: DataFrame, agencies: DataFrame, employees: DataFrame
) -> DataFrame:
    """Count each office code's agencies, and its employees in the latest pull only, the table only, or both."""
    dates = pull_dates(feed)
    latest_pull = filter_by_pull_date(feed, dates[-1]) if dates else feed
    codes = agency_codes(agencies)
    source = missing_to_null(
        latest_pull.selectExpr("kode_kantor", "nip", "true AS in_source")
    )
    stored = lookup_join(employees, codes, ["instansi_id"]).selectExpr(
        "kode_kantor", "kode AS nip", "false AS in_source"
    )
    presence_flags = (
        union_by_name([source, stored])
        .dropna()
        .groupBy("kode_kantor", "nip")
        .agg(
            bool_or("in_source").alias("listed"),
            bool_or(~col("in_source")).alias("stored"),
        )
    )
    counts = presence_flags.groupBy("kode_kantor").agg(
        expr("count_if(listed AND stored) AS in_both"),
        expr("count_if(NOT stored) AS only_source"),
        expr("count_if(NOT listed) AS only_stored"),
    )
    return counts.join(
        codes.groupBy("kode_kantor").count(), "kode_kantor", "left"
    ).selectExpr(
        "kode_kantor",
        "coalesce(count, 0) AS agencies",
        "in_both",
        "only_source",
        "only_stored",
    )


def find_double_bookings(participants: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each employee's pairs of sessions with overlapping date ranges."""
    session_ranges = sessions.filter("tanggal_mulai <= tanggal_selesai").selectExpr(
        "id AS data_diklat_id",
        "diklat_id",
        "date(tanggal_mulai) AS first_day",
        "date(tanggal_selesai) AS last_day",
    )
    links = participants.select("pegawai_id", "data_diklat_id").dropna().distinct()
    bookings = lookup_join(links, session_ranges, ["data_diklat_id"])
    return find_overlapping_pairs(
        bookings, ["pegawai_id"], "data_diklat_id", "first_day", "last_day"
    ).selectExpr(
        "pegawai_id",
        "least(earlier.data_diklat_id, later.data_diklat_id) AS session_a",
        "greatest(earlier.data_diklat_id, later.data_diklat_id) AS session_b",
        "later.first_day",
        "datediff(least(earlier.last_day, later.last_day), later.first_day) + 1L AS shared_days",
        "coalesce(earlier.diklat_id = later.diklat_id, false) AS same_course",
    )
