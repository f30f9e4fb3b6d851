"""Find overlapping date ranges using an equi-join on date bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from cadresync.operators.joins import lookup_join

# Bin width in days for each grid level. Ranges longer than the largest width span multiple bins at that level.
_CELL_WIDTHS = (16, 256, 4096, 65536)


def find_overlapping_pairs(
    ranges: DataFrame, keys: Sequence[str], id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return each pair of overlapping ranges within a key once, as the structs `earlier` and `later`.

    Start and end dates are inclusive, and `id_col` identifies a range within its key. Two ranges overlap
    if and only if the later one starts inside the earlier one. Each range is therefore assigned to the bins
    it intersects at the finest level at least as wide as the range, and each start date is looked up in one
    bin per level. Only ranges that are close in time are compared, regardless of how many a key has.
    """
    values = struct(*(name for name in ranges.columns if name not in keys))
    widths = array(*map(lit, _CELL_WIDTHS))
    length = datediff(end_col, start_col)
    bin_width = coalesce(
        *(when(length < width, width) for width in _CELL_WIDTHS), array_max(widths)
    )
    start_bin, end_bin = (
        floor(unix_date(date_col) / col("_width")) for date_col in (start_col, end_col)
    )

    binned_ranges = ranges.withColumn("_width", bin_width).select(
        *keys,
        "_width",
        explode(sequence(start_bin, end_bin)).alias("_cell"),
        values.alias("earlier"),
    )
    binned_starts = ranges.withColumn("_width", explode(widths)).select(
        *keys, "_width", start_bin.alias("_cell"), values.alias("later")
    )
    earlier, later = col("earlier"), col("later")
    starts_inside = later[start_col].between(earlier[start_col], earlier[end_col])
    is_ordered_pair = (earlier[start_col] < later[start_col]) | (
        earlier[id_col] < later[id_col]
    )
    pairs = lookup_join(binned_starts, binned_ranges, [*keys, "_width", "_cell"])
    return pairs.filter(starts_inside & is_ordered_pair).select(
        *keys, "earlier", "later"
    )
