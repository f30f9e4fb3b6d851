"""A warehouse that stores tables as versioned Parquet folders."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from cadresync.concurrency import run_concurrently
from cadresync.operators.columns import require_columns, union_by_name
from cadresync.operators.joins import absent_from, new_keys, filter_by_keys
from cadresync.operators.merge import (
    ACTION,
    INSERT,
    KEEP,
    REVISION,
    UPDATE,
    get_latest_revisions,
    update_matching,
)
from cadresync.operators.numbering import add_row_numbers
from cadresync.schemas import STORED_TABLES, Table
from cadresync.sources.dataset import Dataset
from cadresync.sources.target import max_id_in_use
from cadresync.sources.versioned import CommitMarker, Version, VersionedTable
from cadresync.workspace import ScratchSpace


@dataclass(frozen=True)
class Warehouse:
    """A `Target` that stores one versioned table per table name under `folder`.

    Updates rewrite a table; inserts and revisions only append files. New ids are assigned after the
    maximum id in use, in natural-key order, so they are deterministic for a given input.

    `audit` is called on each table after it is staged and before it is published, and can raise to
    abort the commit. With a `mark`, writes are idempotent: each table accepts one and skips repeats.
    """

    spark: SparkSession
    folder: str
    audit: Callable[[Table, DataFrame], None] | None = None
    mark: CommitMarker | None = None

    def seed(
        self, dataset: Dataset, tables: Iterable[Table] = STORED_TABLES
    ) -> Warehouse:
        """Initialize missing tables as copy-on-write clones of the dataset's files."""
        missing_tables = [
            table for table in tables if dataset.has_file(table) and not self.has(table)
        ]
        for table, df in zip(missing_tables, dataset.read_all(*missing_tables)):
            self.versions(table).adopt(dataset.path(table), df.schema)
        return self

    def once(self, mark: CommitMarker) -> Warehouse:
        """Return a copy scoped to one load. A restart with the same `mark` skips tables already committed."""
        return replace(self, mark=mark)

    def versions(self, table: Table) -> VersionedTable:
        """Return the underlying `VersionedTable`."""
        return VersionedTable(self.spark, f"{self.folder}/{table.name}", table.schema)

    def definition(self, table: Table) -> StructType:
        """Return the declared schema. Any value of the declared types is valid."""
        return table.schema

    def highest_id(self, table: Table) -> int:
        """Return the maximum id in use. New ids start after it."""
        return max_id_in_use(self, table)

    def has(self, table: Table) -> bool:
        """Return whether the table has been seeded or written."""
        return self.versions(table).exists()

    def read(self, table: Table, version: Version | None = None) -> DataFrame:
        """Read a version, by default the latest. The result is empty if the table has never been written."""
        return get_latest_revisions(
            self.versions(table).read(version).drop(ACTION), table.key
        )

    def read_with_actions(
        self, table: Table, version: Version | None = None
    ) -> DataFrame:
        """Read a version, by default the latest, with the `action` that its load applied to each row."""
        versions = self.versions(table)
        version = version or versions.latest()
        if ACTION not in version.schema.names:
            return versions.read(version).withColumn(ACTION, lit(KEEP))
        df = versions.read_added(version)
        if len(version.folders) > 1:
            previous_df = versions.read(replace(version, folders=version.folders[:-1]))
            df = previous_df.withColumn(ACTION, lit(KEEP)).unionByName(df)
        return get_latest_revisions(df, table.key)

    def add_columns(self, table: Table, columns: Iterable[StructField]) -> None:
        """Add any missing `columns` to the table's schema. They are null in existing rows."""
        versions = self.versions(table)
        if not versions.exists():
            versions.replace(self.read(table))
        base = versions.latest()
        added = [column for column in columns if column.name not in base.schema.names]
        if added:
            versions.publish(
                replace(
                    base,
                    number=base.number + 1,
                    schema=StructType([*base.schema, *added]),
                )
            )

    def compact(self, table: Table) -> None:
        """Compact the small files accumulated by inserts and revisions."""
        self.versions(table).compact(partial(self.read_with_actions, table))

    def upsert(self, table: Table, df: DataFrame) -> None:
        """See `Target.upsert`."""
        self.merge(table, updates=df, inserts=df)

    def insert_missing(self, table: Table, df: DataFrame) -> None:
        """See `Target.insert_missing`. Existing files are reused until the table needs compaction."""
        if self.versions(table).is_fragmented():
            self.compact(table)
        self.merge(table, inserts=df)

    def update(self, table: Table, df: DataFrame) -> None:
        """Update the given columns of all rows with a matching key, ignoring unmatched keys."""
        self.merge(table, updates=df)

    def revise(self, table: Table, df: DataFrame, newer_by: Sequence[str] = ()) -> None:
        """Upsert a small batch on a single-column key, reading and writing only the affected rows.

        This is merge-on-read: readers must resolve each row's latest revision until the table is
        compacted or rewritten. See `update_matching` for `newer_by`.
        """
        versions = self.versions(table)
        if versions.is_fragmented():
            self.compact(table)
        base = versions.latest()
        if base.includes(self.mark):
            return
        with ScratchSpace(self.spark) as scratch:
            df = scratch.keep(df)
            matched = scratch.keep(
                filter_by_keys(self.read(table, base), df, *table.key)
            )
            updates = update_matching(matched, df, table.key, newer_by=newer_by).filter(
                col(ACTION) == UPDATE
            )
            inserts = self._with_ids(
                table, new_keys(df, matched, table.key), scratch
            ).withColumn(ACTION, lit(INSERT))
            revisions = union_by_name([updates, inserts]).withColumn(
                REVISION, lit(base.number + 1)
            )
            staged = versions.stage(
                revisions.sortWithinPartitions(*table.key),
                base,
                append=True,
                mark=self.mark,
            )
        self._publish(table, staged)

    def merge(
        self,
        table: Table,
        *,
        updates: DataFrame | None = None,
        inserts: DataFrame | None = None,
        keys: Sequence[str] | None = None,
    ) -> None:
        """Apply `updates` to existing keys and add the `inserts` with new keys, in a single commit.

        Both are matched against the pre-merge snapshot. `keys` overrides the natural key as the join key.
        """
        versions = self.versions(table)
        base = versions.latest()
        if base.includes(self.mark):
            return
        anti_join, keys = (absent_from, keys) if keys else (new_keys, table.key)
        existing = self.read(table, base)
        append = updates is None and REVISION not in base.schema.names
        with ScratchSpace(self.spark) as scratch:
            if updates is inserts:
                updates = inserts = scratch.keep(updates)
            if updates is None:
                dfs = [
                    (
                        existing.limit(0)
                        if append
                        else existing.withColumn(ACTION, lit(KEEP))
                    )
                ]
            else:
                dfs = [update_matching(existing, updates, keys)]
            if inserts is not None:
                new_rows = anti_join(
                    inserts,
                    require_columns(existing, inserts.columns, table.name),
                    keys,
                )
                new_rows = (
                    self._with_ids(table, new_rows, scratch)
                    if table.has_id
                    else new_rows
                )
                dfs.append(new_rows.withColumn(ACTION, lit(INSERT)))
            staged = versions.stage(
                union_by_name(dfs), base, append=append, mark=self.mark
            )
        self._publish(table, staged)

    def _publish(self, table: Table, staged: Version) -> None:
        if self.audit:
            self.audit(table, self.read_with_actions(table, staged))
        self.versions(table).publish(staged)

    def _with_ids(
        self, table: Table, new_rows: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        max_id, numbered = run_concurrently(
            self.spark,
            lambda: self.highest_id(table),
            lambda: add_row_numbers(new_rows, table.key, "id", keep=scratch.keep),
        )
        return numbered.withColumn("id", col("id") + max_id)
