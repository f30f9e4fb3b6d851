"""Streaming reads from Parquet inbox folders, and replay of stored tables through them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from cadresync.files import Location
from cadresync.schemas import Table
from cadresync.sources.dataset import Dataset
from cadresync.streaming.job import StreamJob


def read_inbox(
    spark: SparkSession, folder: str, table: Table, *, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream Parquet files recursively from `folder` with the schema of `table`, in size-limited micro-batches."""
    reader = spark.readStream.schema(table.schema)
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).parquet(folder)


class Replay:
    """Replays a dataset's tables through a streaming job, for backfills or testing.

    Rows are hash-partitioned into batches, so old and new rows arrive out of order.
    The job stops after each batch and resumes from its checkpoint for the next.
    """

    def __init__(self, dataset: Dataset, folder: str, num_batches: int = 3) -> None:
        self._dataset = dataset
        self._folder = folder
        self._deliveries = num_batches
        self._tables: list[Table] = []

    def stream(self, table: Table, *columns: str) -> DataFrame:
        """Stage the table's batches, optionally limited to `columns`, and return the stream that reads them."""
        columns = columns or table.schema.names
        inbox = Location(self._dataset.spark, self._inbox(table))
        if not inbox.exists():
            batch_col = pmod(xxhash64(table.schema.names[0]), lit(self._deliveries))
            batched_df = self._dataset.read(table).select(
                *columns, batch_col.alias("delivery")
            )
            batched_df.write.partitionBy("delivery").parquet(self._waiting(table))
            inbox.make_folder()
        self._tables.append(table)
        return read_inbox(self._dataset.spark, self._inbox(table), table).select(
            *columns
        )

    def run(self, job: StreamJob) -> None:
        """Move the staged tables into their inboxes one batch at a time, running `job` after each batch."""
        for batch_id in range(self._deliveries):
            for table in self._tables:
                batch_folder = Location(
                    self._dataset.spark, f"{self._waiting(table)}/delivery={batch_id}"
                )
                if batch_folder.exists():
                    batch_folder.move_to(f"{self._inbox(table)}/{batch_id}")
            job.drain(f"{self._folder}/checkpoint")

    def _waiting(self, table: Table) -> str:
        return f"{self._folder}/waiting/{table.name}"

    def _inbox(self, table: Table) -> str:
        return f"{self._folder}/inbox/{table.name}"
