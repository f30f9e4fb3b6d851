"""Global row numbering without moving a whole table or group into a single partition."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from cadresync.workspace import materialize


def add_row_numbers(
    df: DataFrame,
    order: Sequence[str | Column],
    output_col: str,
    *,
    after: int = 0,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add consecutive row numbers as `output_col`, starting at `after` + 1. `order` must have no ties.

    Rows are sorted across the cluster and materialized with `keep`, which fixes each row's partition id and
    monotonically increasing id. Per-partition counts then give the offsets that convert ids to row numbers.
    """
    index_columns = {
        "_part": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    indexed_df = keep(df.orderBy(*order).withColumns(index_columns))
    partition_stats = sorted(
        indexed_df.groupBy("_part").agg(F.min("_slot"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = after + 1 - min_row_id
        after += row_count
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_part")
    return indexed_df.withColumn(output_col, col("_slot") + offset).drop(*index_columns)


def consecutive_pairs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Pair consecutive rows within each key, sorted by `order`, as the structs `earlier` and `later`.

    A window would sort all rows for a key in one task. A self-join on adjacent row numbers
    distributes even a single key across the cluster.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    numbered_df = add_row_numbers(df, [*keys, *order], "_position")
    earlier_df = numbered_df.select(
        *keys, (col("_position") + 1).alias("_position"), values.alias("earlier")
    )
    later_df = numbered_df.select(*keys, "_position", values.alias("later"))
    return earlier_df.join(later_df, ["_position", *keys]).drop("_position")
