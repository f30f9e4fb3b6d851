"""Column and schema transformations. Unspecified columns always pass through unchanged."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, xxhash64

from cadresync.errors import MissingColumnsError
from cadresync.functions.text import blank_to_null, nan_to_null
from cadresync.session import shuffle_partitions

_MISSING_VALUE_RULES = {
    "string": blank_to_null,
    "float": nan_to_null,
    "double": nan_to_null,
}


def quoted(name: str) -> str:
    """Quote a column name so that Spark reads it literally, including dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    df: DataFrame, names: Iterable[str], description: str = "the input"
) -> DataFrame:
    """Return `df`, or raise `MissingColumnsError` if any required column is missing."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(f"{description} lacks {', '.join(missing)}")
    return df


def column_names(fields: Iterable[str], reserved: Iterable[str] = ()) -> dict[str, str]:
    """Map each field to a unique column name, appending underscores to resolve collisions.

    Spark column names are case-insensitive, so lowercase fields take precedence in a collision.
    A leading underscore is reserved for internal columns, so such fields are prefixed with `field`.
    """
    used = {name.lower() for name in reserved}
    names = {}
    for field in sorted(fields, key=lambda field: (field != field.lower(), field)):
        name = field if field and not field.startswith("_") else f"field{field}"
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        names[field] = name
    return dict(sorted(names.items()))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, raising if any is missing because that indicates a source schema change."""
    return require_columns(df, names).drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, raising if any is missing."""
    return require_columns(df, mapping).withColumnsRenamed(dict(mapping))


def missing_to_null(df: DataFrame, *names: str) -> DataFrame:
    """Replace blank strings and NaN with null in the given columns (all columns by default)."""
    dtypes = dict(require_columns(df, names).dtypes)
    return df.withColumns(
        {
            name: _MISSING_VALUE_RULES[dtypes[name]](col(quoted(name)))
            for name in names or dtypes
            if dtypes[name] in _MISSING_VALUE_RULES
        }
    )


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, evaluating it only once per row.

    Predicate pushdown inlines a regular column's expression into every downstream filter on it.
    Generator output is never inlined, so wrapping the expression in `explode` avoids recomputation.
    """
    return df.withColumn(name, explode(array(expr)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_evenly(
    df: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Repartition into exactly `tasks` partitions, for compute-heavy work on small rows.

    Defaults to the number of shuffle partitions. Uses a hash of the keys because Spark would skip
    repartitioning on the keys themselves after grouping by them, and AQE would then coalesce the partitions.
    """
    return df.repartition(tasks or shuffle_partitions(df.sparkSession), xxhash64(*keys))
