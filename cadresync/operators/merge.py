"""Key-based updates and comparisons between two DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from cadresync.operators.columns import quoted, require_columns
from cadresync.operators.dedupe import latest_per_key
from cadresync.operators.joins import lookup_join

# Column recording the action a load applied to each row, and its possible values.
ACTION = "action"
INSERT = "insert"
UPDATE = "update"
KEEP = "keep"
REJECT = "reject"

# Revision column: an appended row supersedes earlier revisions with the same id.
REVISION = "_revision"


def get_latest_revisions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest revision per `id`, if `df` has revisions. Filters on the immutable `keys` can be pushed down."""
    if REVISION not in df.columns:
        return df
    return latest_per_key(df, ["id", *keys], [REVISION]).select(
        *map(quoted, df.drop(REVISION).columns)
    )


def update_matching(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    newer_by: Sequence[str] = (),
) -> DataFrame:
    """Return all target rows with updates from `source` applied and `action` set to update or keep.

    `source` must have at most one row per key, using null-safe equality. That row overwrites all matching
    target rows, even with null values; columns missing from `source` are unchanged. With `newer_by`, a row is
    updated only if the source is greater in those columns, so late-arriving data never overwrites newer data.
    """
    require_columns(target, source.columns, "the target")
    source_aliases = {
        name: f"_incoming_{name}" for name in source.columns if name not in keys
    }
    updates_df = source.withColumnsRenamed(source_aliases).withColumn(
        "_matched", lit(True)
    )
    should_update = col("_matched").isNotNull()
    if newer_by:
        source_order = struct(
            *(col(source_aliases[name]).alias(name) for name in newer_by)
        )
        should_update &= source_order > struct(*newer_by)

    def update_column(name: str) -> Column:
        value = when(should_update, col(quoted(source_aliases[name]))).otherwise(
            col(quoted(name))
        )
        return value.alias(name, metadata=target.schema[name].metadata)

    columns = [
        update_column(name) if name in source_aliases else quoted(name)
        for name in target.columns
    ]
    action = when(should_update, UPDATE).otherwise(KEEP).alias(ACTION)
    return lookup_join(target, updates_df, keys, "left", nulls_match=keys).select(
        *columns, action
    )


def changed_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target `id` and source values for each row that an update from `source` would change."""
    columns = [quoted(name) for name in source.columns]
    stored_df = target.select("id", *keys, struct(*columns).alias("_stored"))
    matched_df = lookup_join(stored_df, source, keys, nulls_match=keys)
    return matched_df.filter(col("_stored") != struct(*columns)).select("id", *columns)


def changed_cells(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return `column_name`, `old_value` and `new_value` for each value that differs between two snapshots.

    `key` must be unique in both. Rows present in only one snapshot are excluded. Values are cast to strings.
    """
    shared_columns = [
        name for name in after.columns if name != key and name in before.columns
    ]
    old_df, new_df = (
        df.select(key, struct(*map(quoted, shared_columns)).alias(side))
        for side, df in (("old", before), ("new", after))
    )
    cells = (
        struct(
            lit(name).alias("column_name"),
            *(
                col(side)[name].cast("string").alias(f"{side}_value")
                for side in ("old", "new")
            ),
        )
        for name in shared_columns
    )
    return (
        old_df.join(new_df, key)
        .select(key, inline(array(*cells)))
        .filter("old_value IS DISTINCT FROM new_value")
    )
