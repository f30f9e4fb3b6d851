"""Working directories and intermediate tables in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet there. Unlike cached blocks, these tables survive executor
loss and give Spark accurate size statistics for planning downstream joins.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cadresync.errors import CadresyncError
from cadresync.files import TemporaryFolder
from cadresync.session import is_local


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise CadresyncError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cadresync-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory for persistent output."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class ScratchSpace:
    """Context manager for intermediate tables that are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_checkpoint_dir(spark))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame, *, split_by: Sequence[str] = ()) -> DataFrame:
        """Eagerly materialize `rows` as a table, partitioned by `split_by` to enable partition pruning."""
        return _write_and_read(
            self._spark, rows, f"{self._folder.path}/{uuid.uuid4().hex}", split_by
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` as a table that is deleted when the application exits."""
    spark = rows.sparkSession
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    materialized_df = _write_and_read(spark, rows, temp_dir.path)
    temp_dir.remove_on_exit()
    return materialized_df


def _write_and_read(
    spark: SparkSession, rows: DataFrame, path: str, split_by: Sequence[str] = ()
) -> DataFrame:
    output_df = rows.hint("rebalance", *split_by) if split_by else rows
    output_df.write.partitionBy(*split_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
