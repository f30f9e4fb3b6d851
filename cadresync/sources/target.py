"""Storage interfaces that the loads use to read and write tables."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cadresync.operators.columns import union_by_name
from cadresync.schemas import FOREIGN_KEYS, Table


class TableSource(Protocol):
    """A readable source of tables: a dataset, a warehouse or a database."""

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""

    def read(self, table: Table) -> DataFrame:
        """Read the table's committed rows."""


class Target(TableSource, Protocol):
    """A writable table store. Writes match on the natural key with null-safe equality and never delete.

    Input rows must be unique by key and have no id; the store assigns ids to new rows.
    """

    def definition(self, table: Table) -> StructType:
        """Return the schema that the store enforces: column types, lengths and NOT NULL constraints."""

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Update the given columns of all rows with a matching key, and insert rows with new keys."""

    def insert_missing(self, table: Table, df: DataFrame) -> None:
        """Insert rows with new keys, leaving existing rows unchanged."""


def max_id_in_use(source: TableSource, table: Table) -> int:
    """Return the maximum id in the table or in any foreign key that references it, or 0 if there is none.

    Foreign keys are included because reusing a dangling id would link orphaned rows to an unrelated new row.
    """
    ids = [source.read(table).select("id")]
    for foreign_key in FOREIGN_KEYS:
        if foreign_key.parent.name == table.name and source.has(foreign_key.table):
            ids.append(
                source.read(foreign_key.table).select(
                    col(foreign_key.column).alias("id")
                )
            )
    return union_by_name(ids).agg(F.max("id")).first()[0] or 0
