"""Skew handling distributes hot keys across tasks without changing the results."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from orderloom.skew import joins
from orderloom.skew.fanout import COPIES_PER_CHUNK, fanout_join, replicate_with_shuffle
from orderloom.skew.groups import SkewedGroups
from tests.comparing import assert_same_rows, final_plan

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}

# AQE thresholds for splitting skewed partitions, scaled down for the test data.
TINY_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def facts(spark):
    """Skewed rows: a third have a null key, a third key 0, and the rest are evenly distributed."""
    key = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE id % 1000 END AS key"
    day = "nullif(pmod(hash(id), 4), 0) AS day"
    return spark.range(45_000, numPartitions=8).selectExpr(
        "id", key, day, "xxhash64(id) AS load"
    )


def test_skew_join_splits_partitions_despite_aggregation_on_join_key(facts, settings):
    def build_query(join):
        joined = join(facts, facts.groupBy("key").count(), "key")
        return joined.groupBy("key").agg(F.max(F.col("load") / F.col("count")))

    with settings(NO_BROADCASTS | TINY_PARTITIONS):
        baseline = build_query(lambda a, b, on: a.join(b, on))
        actual = build_query(joins.skew_join)
        assert "skew=true" not in final_plan(baseline)
        assert "skew=true" in final_plan(actual)
        assert_same_rows(actual, baseline)


def test_left_join_splits_skewed_right_partitions(spark, facts, settings):
    keys = spark.range(-5, 5).toDF("key")
    with settings(NO_BROADCASTS | TINY_PARTITIONS):
        joined = joins.skewed_left_join(keys, facts, "key")
        assert "skew=true" in final_plan(joined)
        assert_same_rows(joined, keys.join(facts, "key", "left"))


def test_null_keys_match_only_in_null_safe_join(facts):
    key_counts = facts.groupBy("key").count()
    assert joins.skew_join(facts, key_counts, "key").count() == 30_000
    assert joins.skew_join(facts, key_counts, "key", null_safe=True).count() == 45_000


def test_mismatched_join_key_types_are_rejected(facts):
    with pytest.raises(TypeError, match="same type"):
        joins.skew_join(facts, facts.selectExpr("int(key) AS key"), "key")


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_join_respects_broadcast_limit(spark, facts, settings, limit, join):
    with settings(NO_BROADCASTS | {joins.BROADCAST_LIMIT_SETTING: limit}):
        lookup_df = spark.range(1000).selectExpr("id AS key", "string(id) AS name")
        assert join in final_plan(joins.lookup_join(facts, lookup_df, "key"))


def test_replication_counts_are_exact_at_chunk_boundaries(spark):
    chunk_size = COPIES_PER_CHUNK
    expected_counts = [1, chunk_size - 1, chunk_size, chunk_size + 1, 2 * chunk_size]
    df = spark.tvf.explode(F.lit(expected_counts)).toDF("times")
    counts = replicate_with_shuffle(df, "times").groupBy("times").count().collect()
    assert dict(counts) == {times: times for times in expected_counts}


def test_fanout_join_distributes_large_output_of_small_inputs_across_tasks(spark):
    key = "CASE WHEN id < 400 THEN 0 WHEN id < 500 THEN id END AS key"
    left, right = (
        spark.range(600).selectExpr(key, f"id AS {side}") for side in ("a", "b")
    )
    joined = fanout_join(left, right, ["key"])
    partition_ids = (
        joined.select(F.spark_partition_id()).toArrow().column(0).to_pylist()
    )
    assert max(Counter(partition_ids).values()) < len(partition_ids) / 2
    assert_same_rows(joined, left.join(right, "key"))


def test_hot_groups_are_detected_and_scan_matches_window_functions(facts):
    groups = SkewedGroups.split(facts, ["key"])
    assert {key for (key,) in groups.hot.select("key").distinct().collect()} == {
        None,
        0,
    }

    result = groups.scan(
        ["day", "id"],
        running={"place": F.lit(1), "so_far": F.col("id")},
        total={"in_all": F.col("id")},
        previous=["day", "id"],
    )
    window = Window.partitionBy("key").orderBy("day", "id")
    expected = {
        "place": F.row_number().over(window),
        "so_far": F.sum("id").over(window),
        "in_all": F.sum("id").over(Window.partitionBy("key")),
        "previous": F.lag(F.struct("day", "id")).over(window),
    }
    json_cols = {"previous": F.to_json("previous")}
    assert_same_rows(
        result.rows().withColumns(json_cols),
        facts.withColumns(expected).withColumns(json_cols),
    )

    partition_ids = (
        result.hot.select(F.spark_partition_id(), "so_far")
        .toArrow()
        .column(0)
        .to_pylist()
    )
    assert max(Counter(partition_ids).values()) < 30_000 / 5


def test_evenly_distributed_keys_have_no_hot_groups(facts):
    assert SkewedGroups.split(facts.where("key > 0"), ["key"]).hot is None
