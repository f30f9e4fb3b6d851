"""Landing table that persists a service's responses, so completed requests are not repeated."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from cadresync.errors import CadresyncError
from cadresync.functions import outcomes
from cadresync.operators.joins import absent_from
from cadresync.sources.recorded import RecordedClient
from cadresync.sources.services import Client, Service, is_transient
from cadresync.sources.versioned import CommitMarker, Version, VersionedTable
from cadresync.workspace import ScratchSpace

_WRITER = "fetch"


class LandingTable:
    """Stores one service's responses in `folder`: the raw `body`, its `outcome` and its parsed `records`.

    A request is `settled` once retrying would not help. Each call to `fetch` is a numbered `run`
    that requests only unsettled keys. A fetch with no downstream load can disable `unpack` to
    count the records without extracting them from the body.
    """

    def __init__(
        self, spark: SparkSession, folder: str, service: Service, *, unpack: bool = True
    ) -> None:
        self.service = service
        self._fields = service.record.names if unpack else []
        self._parse = service.with_records if unpack else service.with_record_count
        self._table = VersionedTable(spark, folder)

    def fetch(
        self,
        requests: DataFrame,
        client: Client,
        *,
        commit_every: int | None = None,
        run: int | None = None,
        keep: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Fetch and store responses for the pending rows of `requests`, which must be unique by key.

        Returns the requests that were pending. To read them without recomputation, pass `keep` to materialize them.

        With `commit_every`, responses are committed in batches of about that many requests, so a
        crash during a long fetch loses at most one batch. A replay risks no data loss and would
        rescan its log for every batch, so it always uses a single commit.

        Pass the latest `run` number to resume it: keys that failed in that run are not retried.
        """
        latest = self._table.latest()
        if latest.number and _record_field_names(latest.schema) != self._fields:
            raise CadresyncError(
                f"{self._table.folder} holds records with other fields; use a new run folder"
            )
        run = run or latest.marks.get(_WRITER, 0) + 1
        pending = self.pending(requests, run)
        if keep:
            pending = keep(pending)
        if commit_every is None or isinstance(client, RecordedClient):
            self._land(client.fetch(self.service, pending), run)
            return pending
        with ScratchSpace(self._table.spark) as scratch:
            materialized = pending if keep else scratch.keep(pending)
            num_batches = max(1, math.ceil(materialized.count() / commit_every))
            batch_col = pmod(xxhash64(*self.service.key), lit(num_batches))
            partitioned = scratch.keep(
                materialized.withColumn("portion", batch_col), split_by=["portion"]
            )
            for batch_id in range(num_batches):
                batch = partitioned.filter(col("portion") == batch_id).drop("portion")
                self._land(client.fetch(self.service, batch), run)
        return pending

    def exists(self) -> bool:
        """Return whether any fetch has been committed to this folder."""
        return self._table.exists()

    def version(self) -> Version:
        """Return the latest table version, which changes with every fetch."""
        return self._table.latest()

    def pending(self, requests: DataFrame, run: int = 0) -> DataFrame:
        """Return the requests that are unsettled and were not attempted in `run`."""
        if not self.exists():
            return requests
        return absent_from(
            requests,
            self.history().filter(col("settled") | (col("run") == run)),
            self.service.key,
        )

    def reopen(self, retry_outcomes: Collection[str]) -> None:
        """Mark responses with any of `retry_outcomes` for retry in the next run, e.g. after a wrong password."""
        if retry_outcomes and self.exists():
            settled = col("settled") & ~col("outcome").isin(*retry_outcomes)
            self._table.replace(self.history().withColumn("settled", settled))

    def history(self, since: Version = Version()) -> DataFrame:
        """Return the responses of all runs, including failures, or only those added after version `since`."""
        latest = self._table.latest()
        added = tuple(
            folder for folder in latest.folders if folder not in since.folders
        )
        return (
            self._table.read(replace(latest, folders=added))
            if added
            else self._table.read(latest).limit(0)
        )

    def failed_in(self, run: int) -> DataFrame:
        """Return the unsettled responses from `run`. The scan skips files from other runs."""
        return self.history().filter(~col("settled") & (col("run") == run))

    def read(self) -> DataFrame:
        """Return one response per key: the settled response, or else the failure from the latest run."""
        version = self._table.latest()
        return self._table.read(version).filter(
            col("settled") | (col("run") == version.marks[_WRITER])
        )

    def _land(self, responses: DataFrame, run: int) -> None:
        transient = is_transient(col("http_status"))
        classified = self._parse(responses)
        if self.service.retries:
            classified = _mark_retries_exhausted(
                classified, transient & (col("attempts") > 0)
            )
        settled = ~transient | (col("record_count") > 0)
        df = classified.withColumns({"settled": settled, "run": lit(run)})
        staged = self._table.stage(
            df, self._table.latest(), append=True, mark=CommitMarker(_WRITER, run)
        )
        self._table.publish(staged)


def _record_field_names(schema: StructType) -> list[str]:
    return (
        schema["records"].dataType.elementType.names
        if "records" in schema.names
        else []
    )


def _mark_retries_exhausted(df: DataFrame, is_exhausted: Column) -> DataFrame:
    """Mark requests that ran out of retries as exhausted and clear their records, regardless of the last body."""
    overrides = {"outcome": outcomes.EXHAUSTED, "records": None, "record_count": 0}
    columns = overrides.keys() & df.columns
    return df.withColumns(
        {
            name: when(is_exhausted, overrides[name]).otherwise(col(name))
            for name in columns
        }
    )
