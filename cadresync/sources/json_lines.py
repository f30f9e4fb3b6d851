"""Read and write JSON Lines folders, for consumers that do not read Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cadresync.files import Location
from cadresync.operators.joins import absent_from


def read_json_lines(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read the records in `folder`, failing on malformed lines.

    Without a schema, columns are inferred from all records and primitive values are read as strings.
    """
    return spark.read.json(
        folder, schema=schema, mode="FAILFAST", primitivesAsString=schema is None
    )


def append_new_lines(
    df: DataFrame, folder: str, keys: Sequence[str], *, split_by: Sequence[str] = ()
) -> None:
    """Append the rows whose key is not already in `folder`, partitioned by `split_by`.

    The write is idempotent: rerunning it adds no duplicates and completes an interrupted write.
    """
    spark = df.sparkSession
    if Location(spark, folder).exists():
        df = absent_from(df, read_json_lines(spark, folder, df.schema), keys)
    if split_by:
        # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
        df = df.hint("rebalance", *split_by)
    df.write.mode("append").partitionBy(*split_by).json(folder)
