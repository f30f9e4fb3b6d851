"""K-means segmentation of employees by their distribution of training sectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from cadresync.functions.text import has_text
from cadresync.operators.columns import repartition_evenly
from cadresync.operators.joins import lookup_join
from cadresync.operators.numbering import add_row_numbers
from cadresync.workspace import materialize

_SEEDS = (1, 2, 3, 4, 5)


def count_courses_by_sector(feed: DataFrame) -> DataFrame:
    """Return the `count` of distinct (course, start date) pairs per employee and sector."""
    valid_records = feed.filter(has_text(col("nip")) & has_text(col("sektor")))
    return (
        valid_records.select("nip", "kursus", "mulai", "sektor")
        .distinct()
        .groupBy("nip", "sektor")
        .count()
    )


def build_segment_profiles(counts: DataFrame, num_segments: int) -> DataFrame:
    """Return each employee's `share` per sector, with their total `records` and k-means `segment`."""
    counts = materialize(counts)
    sectors = add_row_numbers(
        counts.select("sektor").distinct(), ["sektor"], "axis", after=-1
    )
    sector_counts = sort_array(collect_list(struct("axis", "count"))).alias("tallies")
    employee_counts = (
        lookup_join(counts, sectors, ["sektor"])
        .groupBy("nip")
        .agg(F.sum("count").alias("records"), sector_counts)
    )
    shares = transform("tallies.count", lambda count: count / col("records"))
    point = struct(col("tallies.axis").alias("indices"), shares.alias("values"))
    employees = materialize(
        employee_counts.select("nip", "records", point.alias("point"))
    )
    return counts.join(
        _assign_segments(employees, num_segments, sectors.count()), "nip"
    ).selectExpr("nip", "records", "segment", "sektor", "count / records AS share")


def compute_segment_means(profiles: DataFrame) -> DataFrame:
    """Return the `mean_share` of each sector present in a segment, with the segment's number of `employees`."""
    sizes = profiles.groupBy("segment").agg(count_distinct("nip").alias("employees"))
    totals = profiles.groupBy("segment", "sektor").agg(
        _deterministic_sum(col("share")).alias("total")
    )
    return lookup_join(totals, sizes, ["segment"]).selectExpr(
        "segment", "employees", "sektor", "total / employees AS mean_share"
    )


def compute_distances_to_means(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute the Euclidean `distance` from each employee's profile to their segment's centroid.

    Profiles are sparse, with no rows for an employee's missing sectors. Those sectors contribute the
    centroid's squared norm minus its squared components in the employee's own sectors.
    """
    share, mean = col("share"), col("mean_share")
    squared_norms = centroids.groupBy("segment").agg(
        _deterministic_sum(mean * mean).alias("whole")
    )
    by_employee = lookup_join(profiles, centroids, ["segment", "sektor"]).groupBy(
        "nip", "records", "segment"
    )
    partial_sums = by_employee.agg(
        _deterministic_sum((share - mean) * (share - mean)).alias("gap"),
        _deterministic_sum(mean * mean).alias("covered"),
    )
    return lookup_join(partial_sums, squared_norms, ["segment"]).selectExpr(
        "nip", "records", "segment", "sqrt(gap + (whole - covered)) AS distance"
    )


def _assign_segments(
    employees: DataFrame, num_segments: int, num_features: int
) -> DataFrame:
    """Add `segment`. Points are deduplicated, weighted by count and sorted for a deterministic fit."""
    points = employees.groupBy("point").count()
    if len(points.take(num_segments + 1)) <= num_segments:
        numbered = add_row_numbers(
            points.select("point"), ["point"], "segment", after=-1
        )
        return lookup_join(
            employees,
            numbered.withColumn("segment", col("segment").cast("int")),
            ["point"],
        )

    sorted_points = repartition_evenly(points, "point").sortWithinPartitions("point")
    features = _sparse_vector(col("point"), num_features)
    for seed in _SEEDS:
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=100,
            weightCol="count",
            predictionCol="segment",
        )
        model = kmeans.fit(sorted_points.withColumn("features", features))
        if all(model.summary.clusterSizes):
            break
    return model.transform(employees.withColumn("features", features))


def _sparse_vector(point: Column, size: int) -> Column:
    """Build a sparse vector from a struct of `indices` and `values`. The JSON round trip avoids a Python UDF."""
    vector_struct = point.withField("type", lit(0)).withField("size", lit(size))
    return from_json(
        to_json(struct(vector_struct.alias("v"))), StructType().add("v", VectorUDT())
    )["v"]


def _deterministic_sum(value: Column) -> Column:
    """Sum doubles as decimals so that the result does not depend on task completion order."""
    return F.sum(value.cast("decimal(28, 24)")).cast("double")
