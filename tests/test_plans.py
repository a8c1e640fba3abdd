"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from seismart.operators import joins
from seismart.operators.joins import skew_join
from seismart.operators.positions import RowIndexer
from seismart.operators.validity import join_valid_periods
from seismart.plans.catalog import JOBS
from tests.support import assert_tables_equal, to_sorted_rows, settings

# Simulate large tables: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "50",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, run=False):
        if run:
            df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key_col = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(60_000, numPartitions=8).select(
        key_col.alias("key"), F.sha1(F.col("id").cast("string")).alias("x")
    )


def test_validity_join_splits_hot_key_when_followed_by_group_by_on_join_key(
    spark, plan_of, skewed
):
    date_col = F.date_from_unix_date(F.col("key").cast("int"))
    periods_df = (
        spark.range(1000).toDF("key").withColumns({"first": date_col, "last": date_col})
    )
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = join_valid_periods(
            skewed.withColumn("day", date_col),
            periods_df,
            ["key"],
            "day",
            "first",
            "last",
        )
        assert "skew=true" in plan_of(
            joined_df.groupBy("key").agg(F.max("x")), run=True
        )


def test_skew_join_to_aggregate_splits_hot_key(spark, plan_of, skewed):
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = skew_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert "skew=true" in plan_of(
            joined_df.groupBy("key", "count").agg(F.max("x")), run=True
        )


@pytest.mark.parametrize("hot_key", [0, None])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_hot_key_is_salted_without_adaptive_execution(
    spark, monkeypatch, skewed, how, hot_key
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2500)
    left_df = skewed.withColumn(
        "key", F.when(F.col("key") != 0, F.col("key")).otherwise(hot_key)
    )
    right_df = spark.range(900).selectExpr("int(id) AS key", "id AS partner")
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "50"},
    ):
        salted_left_df, salted_right_df = joins.salt_join_keys(
            left_df, right_df, ["key"]
        )
        joined_df = salted_left_df.join(
            salted_right_df.hint("merge"), ["key", joins.SALT], how
        ).drop(joins.SALT)
        assert_tables_equal(joined_df, left_df.join(right_df, "key", how))
        assert (
            max(
                row_count
                for _, row_count in to_sorted_rows(
                    joined_df.groupBy(F.spark_partition_id()).count()
                )
            )
            < 8000
        )


@pytest.mark.parametrize("name", ["star_join"])
def test_plan_has_no_forced_broadcast_cross_join_single_partition_or_python_udf(
    spark, plan_of, awkward_dir, name
):
    with settings(spark, LARGE_TABLE_CONF):
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition|Python",
            plan_of(JOBS[name](spark, awkward_dir)),
        )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("star_join", 0), ("cube_dice", 1), ("graph_to_table", 1)],
)
def test_shuffle_count_when_small_tables_can_be_broadcast(
    spark, plan_of, sample_dir, name, shuffles
):
    assert (
        plan_of(JOBS[name](spark, sample_dir)).count("Exchange hashpartitioning")
        == shuffles
    )


def test_recordings_are_column_pruned_and_parsed_once(spark, plan_of, sample_dir):
    plan = plan_of(JOBS["monthly_volume_growth"](spark, sample_dir))
    assert "struct<network:string,station:string,starttime:string,npts:bigint>" in plan
    assert plan.count("RLIKE(starttime") == 1


def test_recording_gaps_scans_recordings_once(spark, plan_of, sample_dir):
    assert (
        plan_of(JOBS["recording_gaps"](spark, sample_dir), run=True).count("FileScan")
        == 1
    )


def test_top_stations_are_limited_before_the_shuffle(spark, plan_of, sample_dir):
    assert re.search(
        "WindowGroupLimit .*Partial",
        plan_of(JOBS["top_stations_by_state"](spark, sample_dir)),
    )


def test_only_blocks_containing_a_cutoff_are_scanned_for_sorting(
    spark, plan_of, sample_dir
):
    df = spark.read.parquet(f"{sample_dir}/recordings.parquet").select("record_id")
    indexer = RowIndexer(df, ["record_id"], block_bits=6, rows_per_task=1000)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            "GreaterThanOrEqual(record_id,0),LessThanOrEqual(record_id,63)"
            in plan_of(indexer.relative_to([6000], "at"))
        )
