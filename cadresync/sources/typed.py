"""A warehouse that enforces narrower column types, as a database would."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from cadresync.operators.fitting import in_types_of, split_unfit
from cadresync.schemas import Table
from cadresync.sources.target import TableSource, max_id_in_use
from cadresync.sources.warehouse import Warehouse


@dataclass(frozen=True, kw_only=True)
class TypedWarehouse(Warehouse):
    """A copy of `origin` with the column overrides in `narrowed`, keyed by table name.

    Rows that violate the schema go to `quarantine` under `refused/TABLE`, and valid rows are committed.
    The ids of rows that were not migrated from `origin` are never reused.
    """

    origin: TableSource
    narrowed: Mapping[str, Iterable[StructField]]
    quarantine: Callable[[str, DataFrame], object]

    def copy(self, table: Table) -> None:
        """Initialize the table from the valid rows of `origin`, quarantining the rest under `left_behind/TABLE`."""
        if not self.has(table):
            valid_df = self._fitting(table, self.origin.read(table), "left_behind")
            self.versions(table).replace(in_types_of(valid_df, self.definition(table)))

    def definition(self, table: Table) -> StructType:
        """Return the table's schema with the `narrowed` overrides applied."""
        overrides = {
            column.name: column for column in self.narrowed.get(table.name, ())
        }
        return StructType(
            [overrides.get(column.name, column) for column in table.schema]
        )

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert valid rows and quarantine invalid ones. See `Target.upsert`."""
        super().upsert(table, self._accepted(table, df))

    def insert_missing(self, table: Table, df: DataFrame) -> None:
        """Insert valid rows with new keys and quarantine invalid rows. See `Target.insert_missing`."""
        super().insert_missing(table, self._accepted(table, df))

    def update(self, table: Table, df: DataFrame) -> None:
        """Apply valid updates and quarantine invalid ones. See `Warehouse.update`."""
        super().update(table, self._accepted(table, df))

    def highest_id(self, table: Table) -> int:
        """Return the maximum id in use across this warehouse and `origin`."""
        return max(super().highest_id(table), max_id_in_use(self.origin, table))

    def _accepted(self, table: Table, df: DataFrame) -> DataFrame:
        return in_types_of(
            self._fitting(table, df, "refused"), self.definition(table), table.key
        )

    def _fitting(
        self, table: Table, df: DataFrame, quarantine_prefix: str
    ) -> DataFrame:
        valid_df, invalid_df = split_unfit(df, self.definition(table))
        if invalid_df is not None:
            self.quarantine(f"{quarantine_prefix}/{table.name}", invalid_df)
        return valid_df
