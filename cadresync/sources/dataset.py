"""Read-only access to a directory of input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cadresync.concurrency import run_concurrently
from cadresync.errors import MissingTableError
from cadresync.files import Location
from cadresync.operators.columns import require_columns
from cadresync.operators.merge import ACTION, get_latest_revisions
from cadresync.schemas import Table
from cadresync.sources.versioned import VersionedTable


class Dataset:
    """A directory of tables stored as `NAME.parquet`, or a warehouse written by the loads."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: Table) -> str:
        """Return the table's path when stored as plain Parquet."""
        return f"{self.folder}/{table.name}.parquet"

    def has_file(self, table: Table) -> bool:
        """Return whether the table exists as plain Parquet."""
        return Location(self.spark, self.path(table)).exists()

    def has(self, table: Table) -> bool:
        """Return whether the table exists as plain Parquet or as a versioned table."""
        return self.has_file(table) or self._loaded(table).exists()

    def read(self, table: Table) -> DataFrame:
        """Read the table with all its columns, raising if a declared column is missing.

        Filling a missing column with null would cause the next load to erase the stored values.
        """
        versioned_table = self._loaded(table)
        if versioned_table.exists():
            df = get_latest_revisions(versioned_table.read().drop(ACTION), table.key)
        elif self.has_file(table):
            df = self.spark.read.parquet(self.path(table))
        else:
            raise MissingTableError(f"{self.folder} has no table {table.name}")
        return require_columns(df, table.schema.names, table.name)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        """Read multiple tables, fetching their schemas concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.read, table) for table in tables)
        )

    def _loaded(self, table: Table) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{table.name}")
