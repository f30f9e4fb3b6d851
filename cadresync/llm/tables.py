"""Intermediate tables and bounded sampling for corpus-wide jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from cadresync.workspace import ScratchSpace

_LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_HASH_JOIN_THRESHOLD = "24m"


@contextmanager
def lean_scratch(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> Iterator[ScratchSpace]:
    """Yield a `ScratchSpace` that limits disk usage for steps that each shuffle a whole corpus.

    A step's shuffle files are no longer needed once its table is written. Within this context Spark
    deletes them immediately, so peak disk usage is that of the largest step, not the sum of all steps.
    Any additional `settings` also apply until the context exits.
    """
    with configured(spark, {**_LOW_DISK_SETTINGS, **(settings or {})}), ScratchSpace(
        spark
    ) as scratch:
        yield scratch


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def hash_join_settings(spark: SparkSession) -> dict[str, str]:
    """Return AQE settings that select a shuffled hash join when every partition of one side is small at runtime.

    Other joins remain sort-merge joins, which can spill. Spark only selects a hash join if the advisory
    partition size is within the same threshold. Values already set on the session take precedence.
    """
    names = "maxShuffledHashJoinLocalMapThreshold", "advisoryPartitionSizeInBytes"
    return {
        key: spark.conf.get(key, _HASH_JOIN_THRESHOLD)
        for key in (f"spark.sql.adaptive.{name}" for name in names)
    }


def sample_at_most(df: DataFrame, size: int) -> DataFrame:
    """Return the `size` rows with the lowest hashes, a uniform sample that is independent of partitioning.

    Rows are pre-filtered, so the final sort handles about twice the sample size regardless of the task count.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    normalized_hash = shiftrightunsigned(xxhash64(*df.columns), 11) / 2.0**53
    return (
        df.filter(normalized_hash < fraction)
        .orderBy(normalized_hash, *df.columns)
        .limit(size)
    )
