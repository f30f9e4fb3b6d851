"""Streaming job execution with exactly-once semantics for each micro-batch."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from cadresync.files import Location
from cadresync.sources.versioned import CommitMarker

# State never expires, so store it on disk with RocksDB instead of on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (`rows`) and its micro-batch handler.

    `apply` receives the batch and a commit marker for its writes. A batch replayed after a crash has
    the same marker, so tables that already committed it skip the write. `settings` are session config
    overrides that apply only to this stream.
    """

    rows: DataFrame
    apply: Callable[[DataFrame, CommitMarker], None]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(
        self, checkpoint_dir: str, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start the job with the given trigger options, resuming from `checkpoint_dir` if it has a checkpoint."""
        spark = self.rows.sparkSession
        writer_name = _writer_name(spark, checkpoint_dir)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(batch_df, CommitMarker(writer_name, batch_id))

        stream_writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        if trigger_options:
            stream_writer = stream_writer.trigger(**trigger_options)
        state_settings = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        with _temporary_settings(spark, {**state_settings, **self.settings}):
            return stream_writer.start(checkpointLocation=f"{checkpoint_dir}/progress")

    def drain(self, checkpoint_dir: str) -> None:
        """Process all available data, then stop."""
        self.start(checkpoint_dir, availableNow=True).awaitTermination()


def stateful_write(
    write_fn: Callable[[DataFrame, CommitMarker], bool],
) -> Callable[[DataFrame, CommitMarker], None]:
    """Wrap a table's `append` or `replace` as the batch handler of a stateful stream.

    Spark commits state while computing a batch, so a replayed batch that the table skips is
    still evaluated, using the noop sink.
    """

    def process_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        if not write_fn(batch_df, marker):
            batch_df.write.format("noop").mode("append").save()

    return process_batch


def aggregate_with_new_flag(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys` in update mode, adding an `is_new` flag for keys not seen in an earlier batch.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas partial aggregation combines
    them before the shuffle. A key is new while its minimum and maximum batch timestamps are equal.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return timestamped_df.groupBy(*keys).agg(is_new.alias("is_new"), *aggregates)


def _writer_name(spark: SparkSession, checkpoint_dir: str) -> str:
    """Get or create the writer name. Like batch IDs, it is scoped to the checkpoint."""
    writer_file = Location(spark, f"{checkpoint_dir}/writer")
    if not writer_file.exists():
        writer_file.create_text(f"stream-{uuid.uuid4().hex}")
    return writer_file.read_text()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a streaming query can copy them at startup."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
