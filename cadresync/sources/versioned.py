"""A versioned Parquet table with atomic commits.

Rows are written to a new folder under `data/` and become visible once a manifest under `versions/`
references it, so readers never see a partial write and a failed job leaves the table unchanged.
Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cadresync.concurrency import run_concurrently
from cadresync.errors import ConcurrentWriteError, MissingTableError
from cadresync.files import Location

_DATA_PREFIX = "data/"

# Compaction threshold. Every read lists all data folders, and streaming appends keep adding them.
MOST_FOLDERS = 256


@dataclass(frozen=True)
class CommitMarker:
    """An idempotency key that lets a restarted job skip a write it has already committed.

    `writer` identifies a run or a stream. `step` increases with each of its writes, like a batch id.
    """

    writer: str
    step: int = 0


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the state before the first write."""

    number: int = 0
    folders: tuple[str, ...] = ()
    schema: StructType = field(default_factory=StructType)
    marks: Mapping[str, int] = field(default_factory=dict)

    def includes(self, mark: CommitMarker | None) -> bool:
        """Return whether this version already includes the write identified by `mark`."""
        return (
            mark is not None
            and mark.writer in self.marks
            and self.marks[mark.writer] >= mark.step
        )


class VersionedTable:
    """A versioned table stored in `folder`. With a `schema`, it reads as empty until the first write."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._initial_schema = schema

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._version_files())

    def latest(self) -> Version:
        """Return the latest published version, or version 0 if there is none."""
        names = self._version_files()
        return self._load(names[-1]) if names else Version()

    def history(self) -> list[Version]:
        """Return all published versions, oldest first."""
        return [self._load(name) for name in self._version_files()]

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the latest. Later writes do not affect the result."""
        version = version or self.latest()
        if version.folders:
            return self.spark.read.schema(version.schema).parquet(
                *map(self._resolve, version.folders)
            )
        if self._initial_schema is None:
            raise MissingTableError(f"no table has been published in {self.folder}")
        return self.spark.createDataFrame([], self._initial_schema).limit(0)

    def read_added(self, version: Version) -> DataFrame:
        """Read only the rows added by the version's most recent write."""
        return self.read(replace(version, folders=version.folders[-1:]))

    def replace(self, df: DataFrame, mark: CommitMarker | None = None) -> bool:
        """Replace the table's contents with `df`. Return False without writing if `mark` is already committed."""
        return self._publish_once(df, mark, append=False)

    def append(self, df: DataFrame, mark: CommitMarker | None = None) -> bool:
        """Append `df`, compacting first if needed. Return False without appending if `mark` is already committed."""
        if self.is_fragmented():
            self.compact()
        return self._publish_once(df, mark, append=True)

    def adopt(self, path: str, schema: StructType) -> None:
        """Initialize the table from existing Parquet files, read in place until the first write and never modified."""
        self.publish(Version(1, (Location(self.spark, path).qualified(),), schema))

    def is_fragmented(self) -> bool:
        """Return whether the table has enough data folders to need compaction before the next append."""
        return len(self.latest().folders) >= MOST_FOLDERS

    def compact(self, reader: Callable[[Version], DataFrame] | None = None) -> None:
        """Compact the table into one folder of full-sized files, loading its rows with `reader` if given."""
        base = self.latest()
        if len(base.folders) > 1:
            self.publish(
                self.stage((reader or self.read)(base).hint("rebalance"), base)
            )

    def stage(
        self,
        df: DataFrame,
        base: Version,
        *,
        append: bool = False,
        mark: CommitMarker | None = None,
    ) -> Version:
        """Write the data for the version after `base` without publishing it.

        The first append copies external files registered by `adopt`, so a written table owns all its data.
        """
        retained_folders, dfs = (base.folders if append else ()), [df]
        if not all(folder.startswith(_DATA_PREFIX) for folder in retained_folders):
            retained_folders, dfs = (), [self.read(base), df]
        new_folders = run_concurrently(
            self.spark, *(partial(self._write, part) for part in dfs)
        )
        marks = {**base.marks, mark.writer: mark.step} if mark else base.marks
        return Version(
            base.number + 1, (*retained_folders, *new_folders), df.schema, marks
        )

    def publish(self, version: Version) -> None:
        """Commit a staged version. Raise `ConcurrentWriteError` if its version number already exists."""
        manifest = {
            "folders": version.folders,
            "schema": version.schema.jsonValue(),
            "marks": version.marks,
        }
        manifest_file = Location(
            self.spark, f"{self.folder}/versions/{version.number:010}.json"
        )
        try:
            manifest_file.create_text(json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.folder} already has version {version.number}"
            ) from error

    def unused_folders(self, versions_to_retain: int = 1) -> list[str]:
        """List the data folders not referenced by the most recent versions, for a retention job to delete.

        Call this only while no load is running: a staged folder counts as unused until it is published.
        """
        retained_versions = map(self._load, self._version_files()[-versions_to_retain:])
        referenced = {
            folder for version in retained_versions for folder in version.folders
        }
        folders = (
            _DATA_PREFIX + name
            for name in Location(self.spark, self._resolve(_DATA_PREFIX)).children()
        )
        return [self._resolve(folder) for folder in folders if folder not in referenced]

    def _publish_once(
        self, df: DataFrame, mark: CommitMarker | None, *, append: bool
    ) -> bool:
        base = self.latest()
        if base.includes(mark):
            return False
        self.publish(self.stage(df, base, append=append, mark=mark))
        return True

    def _write(self, df: DataFrame) -> str:
        folder = f"{_DATA_PREFIX}{uuid.uuid4().hex}"
        df.write.parquet(self._resolve(folder))
        return folder

    def _version_files(self) -> list[str]:
        return Location(self.spark, f"{self.folder}/versions").children()

    def _load(self, name: str) -> Version:
        manifest = json.loads(
            Location(self.spark, f"{self.folder}/versions/{name}").read_text()
        )
        schema = StructType.fromJson(manifest["schema"])
        return Version(
            int(name.removesuffix(".json")),
            tuple(manifest["folders"]),
            schema,
            manifest["marks"],
        )

    def _resolve(self, folder: str) -> str:
        return f"{self.folder}/{folder}" if folder.startswith(_DATA_PREFIX) else folder
