"""Skew-tolerant equi-joins.

No broadcast hints are used, because every table here grows with the organization. Spark
broadcasts a side that is small at runtime and shuffles otherwise.

Adaptive query execution (AQE) splits skewed partitions of a shuffle join, but only if both sides
read directly from that join's own shuffles. A side that was just grouped by the join key would reuse
its partitioning and silently disable skew handling. Null-safe comparisons never reuse partitioning,
so all joins here use null-safe equality and first filter out the null keys that must not match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from cadresync.operators.columns import quoted

_MAX_PUSHDOWN_KEYS = 200


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to `table` on the shared `keys` columns, without deduplicating matches in `table`.

    `how` is `inner`, `left`, `semi` or `anti`. Null join keys never match, except in the
    `nulls_match` columns, which use null-safe equality.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"unsupported join type {how!r}")
    not_null_filter = " AND ".join(
        f"{quoted(key)} IS NOT NULL" for key in keys if key not in nulls_match
    )
    if not_null_filter:
        table = table.filter(not_null_filter)
        rows = rows.filter(not_null_filter) if how in ("inner", "semi") else rows
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return rows.join(table.withColumnsRenamed(aliases), expr(join_condition), how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `table`, using a null-safe semi join."""
    return lookup_join(
        rows, table.select(*keys).distinct(), keys, "semi", nulls_match=keys
    )


def filter_by_keys(rows: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null `key` appears in `batch`, which may be much smaller than `rows`.

    A small key set becomes an IN predicate that is pushed down to the scan, avoiding a shuffle and
    skipping most pages of files sorted by the key. Larger key sets fall back to a semi join.
    """
    keys = batch.select(key).dropna().distinct()
    values = [value for (value,) in keys.take(_MAX_PUSHDOWN_KEYS + 1)]
    return (
        rows.filter(col(key).isin(values))
        if len(values) <= _MAX_PUSHDOWN_KEYS
        else lookup_join(rows, keys, [key], "semi")
    )


def new_keys(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `absent_from`, for rows without hot keys. Skips skew handling, so the table's keys are shuffled once."""
    join_key = struct(*keys)
    existing_keys = table.select(join_key.alias("_known")).distinct()
    return (
        rows.withColumn("_key", join_key)
        .join(existing_keys, col("_key") == col("_known"), "anti")
        .drop("_key")
    )


def absent_from(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `table`, using a null-safe anti join."""
    return lookup_join(
        rows, table.select(*keys).distinct(), keys, "anti", nulls_match=keys
    )


def with_match_flag(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` for whether each row's key exists in `table` (null-safe). Preserves the row count."""
    existing_keys = table.select(*keys).distinct().withColumn(flag_col, lit(True))
    flagged = lookup_join(rows, existing_keys, keys, "left", nulls_match=keys)
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def remap_values(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in `column` using a two-column (old, new) `mapping`. Unmapped values are unchanged."""
    joined = lookup_join(rows, mapping.toDF(column, "_substitute"), [column], "left")
    return joined.withColumn(column, coalesce("_substitute", column)).drop(
        "_substitute"
    )
