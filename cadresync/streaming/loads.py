"""Streaming versions of the employee and training loads."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import LongType, StructField, TimestampNTZType

from cadresync.concurrency import run_concurrently
from cadresync.functions import outcomes
from cadresync.plans.employees import (
    PULL_TIME_ORDER,
    build_latest_employee_rows,
    validate_records,
)
from cadresync.plans.loads import EMPLOYEE_QUARANTINE, load_training
from cadresync.plans.responses import failed_responses
from cadresync.plans.run import Run
from cadresync.schemas import AGENCIES, EMPLOYEES
from cadresync.sources.services import TRAINING_SERVICE, unnest_records
from cadresync.sources.versioned import CommitMarker
from cadresync.sources.warehouse import Warehouse
from cadresync.streaming.job import StreamJob
from cadresync.workspace import ScratchSpace

# Lineage columns that identify the source record of each employee row.
_SOURCE_COLUMNS = (
    StructField("source_pulled_at", TimestampNTZType()),
    StructField("source_seq", LongType()),
)


def employee_upsert(
    records_df: DataFrame,
    warehouse: Warehouse,
    run: Run,
    clock: Callable[[], datetime] | None = None,
) -> StreamJob:
    """Build a job that upserts landed employee records. A late-arriving record never overwrites a newer one.

    Long-running streams should pass a `clock`, which gives each batch its own run timestamp.
    """
    warehouse.add_columns(EMPLOYEES, _SOURCE_COLUMNS)
    source_columns = [column.name for column in _SOURCE_COLUMNS]

    def process_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        valid_df, invalid_df = validate_records(batch_df)
        updates_df = build_latest_employee_rows(
            valid_df,
            warehouse.read(AGENCIES),
            clock() if clock else run.as_of,
            PULL_TIME_ORDER,
        )
        updates_df = updates_df.withColumnsRenamed(
            dict(zip(PULL_TIME_ORDER, source_columns))
        )
        run_concurrently(
            run.spark,
            lambda: run.quarantine_table(EMPLOYEE_QUARANTINE).append(
                invalid_df, marker
            ),
            lambda: warehouse.once(marker).revise(
                EMPLOYEES, updates_df, newer_by=source_columns
            ),
        )

    return StreamJob(records_df, process_batch)


def training_insert(
    responses_df: DataFrame, warehouse: Warehouse, run: Run
) -> StreamJob:
    """Build a job that inserts new courses and sessions from a stream of raw training responses."""
    parsed_df = TRAINING_SERVICE.with_records(responses_df)
    unparsed_body = when(col("outcome") != outcomes.FOUND, col("body"))

    def process_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        with ScratchSpace(run.spark) as scratch:
            batch_df = scratch.keep(batch_df)
            records_df = unnest_records(batch_df, "record_pos")
            run_concurrently(
                run.spark,
                lambda: run.quarantine_table("responses").append(
                    failed_responses(batch_df, TRAINING_SERVICE), marker
                ),
                lambda: load_training(
                    records_df, warehouse.once(marker), run, refresh_sessions=False
                ),
            )

    return StreamJob(parsed_df.withColumn("body", unparsed_body), process_batch)
