"""Repair data quality issues left in the stored tables by legacy loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from cadresync.concurrency import run_concurrently
from cadresync.operators.dedupe import find_duplicates
from cadresync.operators.joins import lookup_join, remap_values
from cadresync.operators.rules import REASON, split_valid_rejected
from cadresync.plans.run import Run
from cadresync.schemas import COURSES, EMPLOYEES, PARTICIPANTS, SESSIONS, Table
from cadresync.sources.target import TableSource
from cadresync.sources.warehouse import Warehouse


def merge_duplicates(source: TableSource, target: Warehouse, run: Run) -> None:
    """Deduplicate employees, courses, sessions and participants and write them to `target`.

    Rows with the same natural key are merged into the one with the lowest id, and foreign keys are remapped.
    Courses are processed before sessions, because merging two courses can create duplicate sessions. Null
    and orphaned foreign keys are unchanged. The run saves a `merged_ids/NAME` table mapping each `removed_id`
    to its `surviving_id`, for other systems that reference these ids.
    """

    def deduplicate_table(table: Table, df: DataFrame) -> DataFrame:
        duplicates = find_duplicates(df, table.key).filter("id <> first_id")
        id_mapping = run.save(
            f"merged_ids/{table.name}",
            duplicates.selectExpr("id AS removed_id", "first_id AS surviving_id"),
        )
        target.versions(table).replace(
            lookup_join(df, id_mapping.selectExpr("removed_id AS id"), ["id"], "anti")
        )
        return id_mapping

    employee_id_mapping, course_id_mapping = run_concurrently(
        run.spark,
        lambda: deduplicate_table(EMPLOYEES, source.read(EMPLOYEES)),
        lambda: deduplicate_table(COURSES, source.read(COURSES)),
    )
    session_id_mapping = deduplicate_table(
        SESSIONS, remap_values(source.read(SESSIONS), "diklat_id", course_id_mapping)
    )

    participants = remap_values(
        source.read(PARTICIPANTS), "pegawai_id", employee_id_mapping
    )
    participants = remap_values(participants, "data_diklat_id", session_id_mapping)
    merged_df = participants.groupBy(*PARTICIPANTS.key, "status").agg(
        F.max("last_updated").alias("last_updated"), count("*").alias("merged_rows")
    )
    target.versions(PARTICIPANTS).replace(
        merged_df.select(*PARTICIPANTS.schema.names, "merged_rows")
    )


def reassign_sessions(candidates: DataFrame, warehouse: Warehouse, run: Run) -> None:
    """Reassign each flagged session (`id`) to its candidate course (`candidate_id`) if it has exactly one.

    Session ids are preserved, so participant references stay valid. Sessions with multiple candidates
    are left unchanged and quarantined for manual review.
    """
    assignments = candidates.groupBy("id").agg(
        F.min("candidate_id").alias("diklat_id"),
        when(count("*") > 1, "several_candidates").alias(REASON),
    )
    resolved_df, ambiguous_df = split_valid_rejected(
        run.save("refiled_sessions", assignments)
    )
    run.quarantine("sessions", ambiguous_df.drop("diklat_id"))
    warehouse.merge(SESSIONS, updates=resolved_df, keys=["id"])
