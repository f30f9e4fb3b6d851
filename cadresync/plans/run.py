"""The context of a single job run, separate from its input and target."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cadresync.schemas import Table
from cadresync.sources.landing import LandingTable
from cadresync.sources.services import Service
from cadresync.sources.versioned import CommitMarker, VersionedTable

DEFAULT_SOURCE_LABEL = "API"


@dataclass(frozen=True)
class Run:
    """A job run whose landed responses, quarantine tables and reports are stored in `folder`.

    `as_of` is the run timestamp: years of service are calculated up to it, and rows are stamped with
    its date. `source_label` tags the courses that the run inserts. A `strict` run fails before
    loading anything if a request failed or a service start date cannot be parsed; a non-strict run
    quarantines those rows and continues.
    """

    spark: SparkSession
    folder: str
    as_of: datetime
    source_label: str = DEFAULT_SOURCE_LABEL
    strict: bool = False

    @property
    def mark(self) -> CommitMarker:
        """The commit marker that identifies this run's writes, stable across restarts in the same folder."""
        return CommitMarker(self.folder)

    def landing(self, service: Service, *, unpack: bool = True) -> LandingTable:
        """Return the landing table for the service's responses."""
        return LandingTable(
            self.spark, f"{self.folder}/landing/{service.name}", service, unpack=unpack
        )

    def table(self, name: str) -> VersionedTable:
        """Return a table in the run folder, such as `summary`."""
        return VersionedTable(self.spark, f"{self.folder}/{name}")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite this run's table `name` with `df` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def quarantine_table(self, name: str) -> VersionedTable:
        """Return this run's quarantine table `name`."""
        return self.table(f"quarantine/{name}")

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Write rows and their `reason` to the quarantine table `name` and read them back."""
        return self.save(f"quarantine/{name}", df)

    def quarantine_refused(self, table: Table, df: DataFrame) -> DataFrame:
        """Quarantine the rows that a database rejected for `table`."""
        return self.quarantine(f"refused/{table.name}", df)
