"""Tests for the query plan properties that keep work evenly distributed on a cluster."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import date_add, spark_partition_id

from cadresync.operators.columns import repartition_evenly
from cadresync.operators.dedupe import latest_per_key
from cadresync.operators.graphs import build_star_edges
from cadresync.operators.intervals import find_overlapping_pairs
from cadresync.operators.joins import lookup_join
from cadresync.operators.merge import update_matching
from cadresync.plans.responses import parse_logged_records
from cadresync.queries.transforms import build_courses
from cadresync.schemas import TRAINING_RESPONSES
from cadresync.sources.dataset import Dataset
from cadresync.sources.recorded import get_final_attempts
from cadresync.sources.services import TRAINING_SERVICE
from tests.support import get_physical_plan


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame in which a third of the rows share one key.

    AQE thresholds are lowered so that kilobytes of data trigger the same skew handling as gigabytes on a cluster.
    """
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    ids_df = spark.range(0, 90_000, numPartitions=8)
    return ids_df.selectExpr("id", "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS v")


def get_final_plan(df) -> str:
    df.collect()
    return get_physical_plan(df)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_handles_skew_when_lookup_is_grouped_by_join_key(skewed, how):
    assert "skew=true" in get_final_plan(
        lookup_join(skewed, skewed.groupBy("k").count(), ["k"], how)
    )


def test_update_handles_skewed_target_key(skewed):
    source_df = latest_per_key(skewed, ["k"], ["id"]).drop("id")
    assert "skew=true" in get_final_plan(update_matching(skewed, source_df, ["k"]))


def test_repartition_evenly_spreads_small_aggregate_across_all_partitions(spark):
    repartitioned_df = repartition_evenly(spark.range(200).groupBy("id").count(), "id")
    assert len(set(repartitioned_df.select(spark_partition_id()).collect())) == 8


def test_star_edge_count_is_linear_in_bucket_size(skewed):
    assert (
        build_star_edges(skewed.withColumnRenamed("id", "node"), ["k"]).count()
        == 30_000 - 1
    )


def test_overlap_join_avoids_all_pairs_comparison_within_key(spark):
    days_df = spark.range(300_000).selectExpr(
        "1 AS k", "id", "date_from_unix_date(int(id)) AS a"
    )
    assert (
        find_overlapping_pairs(
            days_df.withColumn("b", date_add("a", 1)), ["k"], "id", "a", "b"
        ).count()
        == 300_000 - 1
    )


def test_excess_attempts_are_dropped_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        get_final_attempts(
            Dataset(spark, sample_dir).read(TRAINING_RESPONSES), TRAINING_SERVICE
        )
    )
    assert "4, Partial" in plan.partition("Exchange")[2]


def test_filters_do_not_reparse_json_body(spark, sample_dir):
    plan = get_physical_plan(
        parse_logged_records(
            Dataset(spark, sample_dir).read(TRAINING_RESPONSES), TRAINING_SERVICE
        )
    )
    assert "from_json" in plan
    assert not [
        line for line in plan.splitlines() if "Filter" in line and "from_json" in line
    ]


def test_scan_prunes_unused_columns(spark, sample_dir):
    assert "ReadSchema: struct<kursus:string>" in get_physical_plan(
        build_courses(spark, sample_dir)
    )
