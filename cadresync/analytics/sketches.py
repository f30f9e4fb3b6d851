"""Approximate aggregations using fixed-size, mergeable sketches, for metrics that are costly to compute exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from cadresync.functions.dates import parse_timestamp, years_until
from cadresync.functions.text import has_text, strip_leading_digits
from cadresync.operators.columns import union_by_name
from cadresync.plans.employees import PULL_TIME_ORDER, get_latest_records
from cadresync.plans.pulls import pull_date

# 2**14 registers give a standard error of 0.8% in at most 16 KB. Small sets take far less.
_HLL_LOG_REGISTERS = 14

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000

# A frequent-items sketch tracking n items has a count error of at most 3.5 / n of all rows.
_FREQUENT_ITEMS_ERROR = 3.5


def build_trainee_sketches(feed: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of trainees and count the `records` for each pull and course."""
    valid_records = feed.filter(has_text(col("nip")) & has_text(col("kursus")))
    return valid_records.groupBy(
        pull_date(), strip_leading_digits(col("kursus")).alias("kursus")
    ).agg(
        count("*").alias("records"),
        hll_sketch_agg("nip", _HLL_LOG_REGISTERS).alias("sketch"),
    )


def estimate_distinct_trainees(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any set of pulls to estimate distinct `trainees` per course and overall (null course name)."""
    aggregates = (
        coalesce(F.sum("records"), lit(0)).alias("records"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("trainees"),
    )
    return union_by_name(
        [sketches.groupBy("kursus").agg(*aggregates), sketches.agg(*aggregates)]
    )


def compute_service_quantiles(
    feed: DataFrame, as_of: datetime, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Per pay grade, count `employees` with a known start date and estimate years-of-service percentiles (`pNN`)."""
    latest = get_latest_records(feed, ["golongan", "tmt_cpns"], PULL_TIME_ORDER)
    with_tenure = latest.withColumn(
        "service", years_until(parse_timestamp(col("tmt_cpns")), as_of)
    )
    quantiles = percentile_approx(
        "service", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    by_grade = with_tenure.dropna(subset="service").groupBy("golongan")
    return by_grade.agg(
        count("*").alias("employees"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find values making up at least `min_support` of a column's non-blank `total`, each with a count `estimate`.

    The error is at most a fifth of `min_support`, so filtering at three quarters of it keeps every
    qualifying value and none below half of `min_support`. Only the sketches are shuffled.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (min_support / 5))
    top_k = math.ceil(2 / min_support)
    unpivoted = df.unpivot([], list(columns), "column_name", "value").filter(
        has_text(col("value"))
    )
    top_values = unpivoted.groupBy("column_name").agg(
        count("*").alias("total"),
        expr(f"approx_top_k(value, {top_k}, {max_items_tracked})").alias("top"),
    )
    estimates = top_values.select(
        "column_name", inline("top").alias("value", "estimate"), "total"
    )
    return estimates.filter(col("estimate") >= col("total") * (0.75 * min_support))
