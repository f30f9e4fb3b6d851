"""Materialized views maintained by streaming jobs.

Each view is stored in its own directory. `job` builds the streaming job that maintains it, and
`read` returns the view as of the last completed batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    sequence,
    window,
)

from cadresync.functions import outcomes
from cadresync.functions.dates import timestamp_literal
from cadresync.functions.text import has_text
from cadresync.operators.columns import missing_to_null, union_by_name
from cadresync.operators.dedupe import latest_per_key
from cadresync.operators.joins import absent_from, lookup_join, filter_by_keys
from cadresync.plans.participants import LookupTables
from cadresync.plans.pulls import pull_date
from cadresync.plans.training import SESSION_NATURAL_KEY, to_attendances
from cadresync.schemas import ATTENDANCE_FIELDS, SESSION_DETAILS, record_type
from cadresync.sources.services import THROTTLED_STATUS, Service, is_transient
from cadresync.sources.versioned import CommitMarker, VersionedTable
from cadresync.streaming.job import StreamJob, aggregate_with_new_flag, stateful_write
from cadresync.workspace import ScratchSpace, materialize


class CleanTraining:
    """Cleaned training records, deduplicated across all pulls."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._records = VersionedTable(spark, folder, record_type(*ATTENDANCE_FIELDS))

    def job(self, records_df: DataFrame) -> StreamJob:
        cleaned_df = missing_to_null(records_df.select(*ATTENDANCE_FIELDS))
        deduplicated_df = (
            aggregate_with_new_flag(cleaned_df, ATTENDANCE_FIELDS)
            .filter("is_new")
            .drop("is_new")
        )
        return StreamJob(
            deduplicated_df, stateful_write(self._records.append), "update"
        )

    def read(self) -> DataFrame:
        return self._records.read()


class FetchHealth:
    """Response, failure and record counts for a service, per tumbling window on `fetched_at`."""

    _SCHEMA = """window_start timestamp_ntz, responses bigint, throttled bigint, retryable bigint,
        found bigint, records bigint, failure_rate double"""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._windows = VersionedTable(spark, folder, self._SCHEMA)

    def job(
        self,
        responses_df: DataFrame,
        service: Service,
        window_duration: str = "10 minutes",
    ) -> StreamJob:
        """Build a job that overwrites the full report on each batch.

        The report grows with time rather than traffic, so complete mode and a few shuffle partitions suffice.
        """
        status = col("http_status")
        counts_df = (
            service.with_record_count(responses_df)
            .groupBy(
                window("fetched_at", window_duration)["start"].alias("window_start")
            )
            .agg(
                count("*").alias("responses"),
                count_if(status == THROTTLED_STATUS).alias("throttled"),
                count_if(is_transient(status)).alias("retryable"),
                count_if(col("outcome") == outcomes.FOUND).alias("found"),
                F.sum("record_count").alias("records"),
            )
        )
        report_df = counts_df.withColumn(
            "failure_rate", col("retryable") / col("responses")
        )
        shuffle_settings = {"spark.sql.shuffle.partitions": "4"}
        return StreamJob(
            report_df,
            stateful_write(self._windows.replace),
            "complete",
            shuffle_settings,
        )

    def read(self) -> DataFrame:
        return self._windows.read()


class SessionHeadcounts:
    """Distinct counts of participating and certified employees for each stored session.

    Each record yields an attendance fact and, optionally, a certification fact. Spark's state store holds
    one entry per fact, never a list of employees per session. Each batch looks up only its own facts and
    appends count deltas for the new ones, so its cost does not grow with history.
    """

    _COUNTS = "data_diklat_id bigint, participants bigint, certified bigint, last_pulled_at timestamp_ntz"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._counts = VersionedTable(spark, f"{folder}/counts", self._COUNTS)

    def job(self, records_df: DataFrame, lookups: LookupTables) -> StreamJob:
        sessions_df = materialize(lookups.session_ids())
        attendances_df = to_attendances(records_df, "pulled_at")
        resolved_df = lookups.with_employee(
            lookup_join(
                attendances_df,
                sessions_df,
                SESSION_NATURAL_KEY,
                nulls_match=SESSION_DETAILS,
            )
        )
        is_certificate = expr(
            "explode(if(sertifikat_kompetensi IS NULL, array(false), array(false, true)))"
        )
        facts_df = aggregate_with_new_flag(
            resolved_df.withColumn("is_certificate", is_certificate),
            ["data_diklat_id", "pegawai_id", "is_certificate"],
            F.max("pulled_at").alias("last_pulled_at"),
        )
        deltas_df = facts_df.selectExpr(
            "data_diklat_id",
            "bigint(is_new AND NOT is_certificate) AS participants",
            "bigint(is_new AND is_certificate) AS certified",
            "last_pulled_at",
        )
        return StreamJob(deltas_df, stateful_write(self._add), "update")

    def read(self) -> DataFrame:
        return self._totals(self._counts.read())

    def _add(self, deltas_df: DataFrame, marker: CommitMarker) -> bool:
        return self._counts.append(self._totals(deltas_df), marker)

    @staticmethod
    def _totals(deltas_df: DataFrame) -> DataFrame:
        return deltas_df.groupBy("data_diklat_id").agg(
            F.sum("participants").alias("participants"),
            F.sum("certified").alias("certified"),
            F.max("last_pulled_at").alias("last_pulled_at"),
        )


class Transfers:
    """Employee transfers between offices. A late-arriving pull can update or retract a transfer.

    An append-only log stores each employee's office on every pull date and on the preceding pull date.
    Transfers are the rows where the two differ. Each batch reads and recomputes only the employees it
    contains, and appends new or corrected rows with a higher `revision`.
    """

    _SCHEMA = """nip string, pull_date date, previous_date date, from_kantor string, to_kantor string,
        seq bigint, revision int"""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._days = VersionedTable(spark, folder, self._SCHEMA)

    def job(self, records_df: DataFrame) -> StreamJob:
        valid_df = records_df.filter(
            has_text(col("nip")) & has_text(col("kode_kantor"))
        )
        offices_df = valid_df.select(
            "nip", pull_date(), col("kode_kantor").alias("to_kantor"), "seq"
        )
        return StreamJob(offices_df, self._apply)

    def read(self) -> DataFrame:
        return (
            self._in_force(self._days.read())
            .filter("from_kantor <> to_kantor")
            .drop("seq", "revision")
        )

    def _apply(self, batch_df: DataFrame, marker: CommitMarker) -> None:
        with ScratchSpace(self._days.spark) as scratch:
            batch_df = scratch.keep(
                latest_per_key(batch_df, ["nip", "pull_date"], ["seq"])
            )
            self._days.append(self._revised_days(batch_df), marker)

    def _revised_days(self, batch_df: DataFrame) -> DataFrame:
        base_version = self._days.latest()
        history_df = self._in_force(
            union_by_name(
                [
                    filter_by_keys(self._days.read(base_version), batch_df, "nip"),
                    batch_df,
                ]
            )
        )
        employee_window = Window.partitionBy("nip").orderBy("pull_date")
        lag_columns = {
            "previous_date": lag("pull_date").over(employee_window),
            "from_kantor": lag("to_kantor").over(employee_window),
        }
        is_unchanged = col("revision").isNotNull()
        for name, value in lag_columns.items():
            is_unchanged &= col(name).eqNullSafe(value)
        revised_df = history_df.withColumns(
            {
                **lag_columns,
                "unchanged": is_unchanged,
                "revision": lit(base_version.number + 1),
            }
        )
        return revised_df.filter("NOT unchanged").drop("unchanged")

    @staticmethod
    def _in_force(history_df: DataFrame) -> DataFrame:
        return latest_per_key(history_df, ["nip", "pull_date"], ["seq", "revision"])


class FeedMatches:
    """Training records left-joined to the same employee's office listings from the preceding 24 hours.

    Spark's stream-stream outer join requires a watermark and drops late data. This view instead
    stores both feeds, and each batch appends the matches it completes. A record is returned as
    unmatched until a matching listing arrives.
    """

    _ARRIVALS = "is_training boolean, seq bigint, pulled_at timestamp_ntz, nip string, kode_kantor string"
    _PAIRS = "training_seq bigint, employee_seq bigint, nip string, kode_kantor string"
    _LONGEST_GAP = timedelta(days=1)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._arrivals = VersionedTable(spark, f"{folder}/arrivals", self._ARRIVALS)
        self._pairs = VersionedTable(spark, f"{folder}/pairs", self._PAIRS)

    def job(self, training_df: DataFrame, employees_df: DataFrame) -> StreamJob:
        combined_df = union_by_name(
            [
                training_df.selectExpr(
                    "true AS is_training", "seq", "pulled_at", "nip"
                ),
                employees_df.selectExpr(
                    "false AS is_training", "seq", "pulled_at", "nip", "kode_kantor"
                ),
            ]
        )
        return StreamJob(combined_df, self._apply)

    def read(self) -> DataFrame:
        # Pairs are committed before their arrivals, so reading in the opposite order never shows
        # a matched record as unmatched.
        training_df = (
            self._arrivals.read()
            .filter("is_training")
            .selectExpr("seq AS training_seq", "nip")
        )
        pairs_df = self._pairs.read()
        return union_by_name(
            [pairs_df, absent_from(training_df, pairs_df, ["training_seq"])]
        )

    def _apply(self, batch_df: DataFrame, marker: CommitMarker) -> None:
        if self._arrivals.is_fragmented():
            self._arrivals.compact()
        base_version = self._arrivals.latest()
        if not base_version.includes(marker):
            staged_version = self._arrivals.stage(
                batch_df, base_version, append=True, mark=marker
            )
            self._add_pairs(
                self._arrivals.read_added(staged_version),
                self._arrivals.read(base_version),
                marker,
            )
            self._arrivals.publish(staged_version)

    def _add_pairs(
        self, new_df: DataFrame, existing_df: DataFrame, marker: CommitMarker
    ) -> None:
        """Append matches among the new records, and between them and existing records within the join's time range."""
        min_pulled_at, max_pulled_at = new_df.agg(
            F.min("pulled_at"), F.max("pulled_at")
        ).first()
        if min_pulled_at is None:
            return
        max_gap = lit(self._LONGEST_GAP)
        candidates_df = existing_df.filter(
            col("pulled_at").between(
                timestamp_literal(min_pulled_at) - max_gap,
                timestamp_literal(max_pulled_at) + max_gap,
            )
        )
        self._pairs.append(
            union_by_name(
                [
                    self._match(new_df, candidates_df.unionByName(new_df)),
                    self._match(candidates_df, new_df),
                ]
            ),
            marker,
        )

    def _match(
        self, training_source_df: DataFrame, listings_source_df: DataFrame
    ) -> DataFrame:
        """Range-join records to listings, keyed on employee and date to avoid comparing unrelated pulls."""
        valid_until = col("pulled_at") + lit(self._LONGEST_GAP)
        training_df = training_source_df.filter("is_training").select(
            col("seq").alias("training_seq"), "nip", "pulled_at", pull_date()
        )
        listings_df = listings_source_df.filter(
            ~col("is_training") & has_text(col("nip"))
        ).select(
            col("seq").alias("employee_seq"),
            "nip",
            "kode_kantor",
            col("pulled_at").alias("listed_at"),
            valid_until.alias("until"),
            explode(sequence(pull_date(), valid_until.cast("date"))).alias("pull_date"),
        )
        joined_df = lookup_join(training_df, listings_df, ["nip", "pull_date"])
        matched_df = joined_df.filter("pulled_at BETWEEN listed_at AND until")
        return matched_df.select("training_seq", "employee_seq", "nip", "kode_kantor")
