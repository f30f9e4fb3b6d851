"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    isnull,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from cadresync.operators.columns import (
    quoted,
    repartition_evenly,
    with_expensive_column,
)
from cadresync.operators.joins import lookup_join
from cadresync.session import shuffle_partitions
from cadresync.workspace import materialize

_COPIES_PER_ROW = 256
_LARGE_RATE_THRESHOLD = 500
_TAIL_STDDEVS = 9


def compute_source_rates(
    docs_df: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each `source` with its `size`, target `weight`, and the sampling `rate` needed to reach that weight.

    Sizes are character counts plus one terminator per document. The mixture is `epochs` times the size of
    the corpus. `weights` are normalised to sum to 1 over the sources present, and unlisted sources get 0.
    By default, a source's weight is its size to the power `exponent`, which favours small sources. Null is
    treated as a regular source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("epochs and weights must be finite and not negative")
    size = F.sum(coalesce(length("text"), lit(0)).cast("long") + 1)
    weight = (
        F.pow("size", exponent) if weights is None else _lookup_source_weight(weights)
    )
    sizes_df = materialize(
        docs_df.groupBy("source").agg(size.alias("size")).withColumn("weight", weight)
    )
    total_size, total_weight = sizes_df.agg(F.sum("size"), F.sum("weight")).first()
    normalised_df = sizes_df.withColumn("weight", col("weight") / (total_weight or 1.0))
    return normalised_df.withColumn(
        "rate", col("weight") * (epochs * (total_size or 0)) / col("size")
    )


def mix_sources(docs_df: DataFrame, rates_df: DataFrame, *, seed: int = 0) -> DataFrame:
    """Replicate each document by a Poisson count with its source's `rate` as the mean, then shuffle all copies.

    Adds a zero-based `copy` index and a `shuffle_key`, by which the result is globally sorted. Both depend
    only on `seed`, `doc_id` and `text`, so reruns and task retries are deterministic and duplicate rows
    get the same copies. A document is dropped if its source has no rate or its sampled count is 0.
    """
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    # Alias the input columns to avoid name collisions with intermediate columns.
    alias_to_name = {
        f"carried_{index}": name
        for index, name in enumerate(docs_df.drop("copy", "shuffle_key").columns)
    }
    passthrough_columns = (
        col(quoted(name)).alias(alias) for alias, name in alias_to_name.items()
    )
    keyed_df = docs_df.select(
        *passthrough_columns, "source", doc_hash.alias("identity")
    )
    joined_df = lookup_join(
        keyed_df, rates_df.select("source", "rate"), ["source"], nulls_match=["source"]
    )
    copy_counts_df = with_expensive_column(
        joined_df,
        "copies",
        poisson_quantile(_hash_to_uniform(col("identity")), col("rate")),
    )
    chunk_starts = sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_ROW))
    chunks_df = copy_counts_df.filter("copies > 0").withColumn(
        "first", explode(chunk_starts)
    )
    if not rates_df.filter(col("rate") > _COPIES_PER_ROW).isEmpty():
        # Repartition to avoid skew: a small, heavily weighted source would be exploded by the few tasks that read it.
        chunks_df = repartition_evenly(chunks_df, "identity", "first")
    copy_indices = sequence(
        "first", least("copies", col("first") + _COPIES_PER_ROW) - 1
    )
    copies_df = chunks_df.withColumn("copy", explode(copy_indices)).withColumn(
        "shuffle_key", _hash_to_uniform(xxhash64("identity", "copy"))
    )
    # The keys are uniform, so equal-width ranges balance the partitions without a global sort's sampling pass.
    num_partitions = shuffle_partitions(docs_df.sparkSession)
    partition_id = (col("shuffle_key") * num_partitions).cast("int")
    mixture_df = copies_df.select(
        *(col(alias).alias(name) for alias, name in alias_to_name.items()),
        "copy",
        "shuffle_key",
    )
    return mixture_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")


def poisson_quantile(probability: Column, rate: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`.

    For large rates, the probability of 0 underflows. The sum then starts nine standard deviations below
    the mean, using Stirling's formula; the omitted tail is negligible at double precision.
    """
    margin = _TAIL_STDDEVS * sqrt(rate)
    min_count = when(rate < _LARGE_RATE_THRESHOLD, lit(0)).otherwise(
        floor(rate - margin)
    )
    log_stirling = (
        min_count * log(rate / min_count)
        + min_count
        - rate
        - log(2 * math.pi * min_count) / 2
        - 1 / (12 * min_count)
    )
    initial_pmf = exp(when(rate < _LARGE_RATE_THRESHOLD, -rate).otherwise(log_stirling))

    def make_state(count: Column, pmf: Column, cdf: Column) -> Column:
        return struct(count.alias("count"), pmf.alias("mass"), cdf.alias("total"))

    def update_state(acc: Column, count: Column) -> Column:
        pmf = acc["mass"] * rate / count
        return when(acc["total"] > probability, acc).otherwise(
            make_state(count, pmf, acc["total"] + pmf)
        )

    return aggregate(
        sequence(min_count + 1, ceil(rate + margin) + 12),
        make_state(min_count, initial_pmf, initial_pmf),
        update_state,
    )["count"]


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())),
    )
    source_weight = when(isnull("source"), weights.get(None)).otherwise(
        try_element_at(weight_map, col("source"))
    )
    return coalesce(source_weight, lit(0.0))


def _hash_to_uniform(hash_value: Column) -> Column:
    return shiftrightunsigned(hash_value, 12) / 2.0**52
