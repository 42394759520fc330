"""Test that hot keys are split and that broadcasts are guarded by a size check."""

import pytest
from pyspark.sql import functions as F

from fitloom.operators.action_values import split_by_size
from fitloom.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    apply_per_key,
    repartition_small_scan,
)
from fitloom.plans.hashing import vector_key_distances
from tests.support import get_executed_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def facts(spark):
    key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1)
    return spark.range(0, 30_000, 1, 6).select(
        F.xxhash64("id").alias("id"), key.alias("key")
    )


def test_skew_join_splits_hot_key_when_lookup_is_grouped_by_join_key(
    spark, facts, configure, tmp_path
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    features = F.array_repeat(F.lit(1.0), 32).alias("features")
    vectors = facts.select(
        F.col("id").alias("vec_id"), F.col("key").alias("dataset_id"), features
    )
    vectors.write.parquet(f"{tmp_path}/feature_vectors.parquet")
    distances = vector_key_distances(spark, str(tmp_path))
    assert "skew=true" in get_executed_plan(distances)
    assert (
        distances.groupBy("key_id").count().agg(F.sum(F.col("count") ** 2)).first()[0]
        == 27_000**2 + 3_000
    )


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_depends_on_row_count(spark, facts, max_rows, is_broadcast):
    keys_df, is_empty = broadcast_if_small(spark.range(10).toDF("key"), max_rows)
    joined_df = facts.join(keys_df, "key")
    assert not is_empty
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 27_001


@pytest.mark.parametrize("has_a_file_per_core", [True, False])
def test_repartitions_scan_only_with_fewer_files_than_cores(
    spark, facts, tmp_path, has_a_file_per_core
):
    n_cores = spark.sparkContext.defaultParallelism
    n_files = n_cores if has_a_file_per_core else 1
    facts.repartition(n_files).write.parquet(f"{tmp_path}/facts")
    result_df = repartition_small_scan(spark.read.parquet(f"{tmp_path}/facts"), "id")
    assert ("Exchange" in get_executed_plan(result_df)) == (n_files < n_cores)
    assert result_df.count() == 30_000


def test_split_by_size_preserves_all_rows(facts):
    small_df, large_df = split_by_size(facts, ["key"], 100)
    assert (small_df.count(), large_df.count()) == (3_000, 27_000)
    assert split_by_size(facts, ["key"], 27_000)[1] is None


@pytest.mark.parametrize(
    ("column", "nulled", "hot"), [("key", 10, [1]), ("key", 1, [None]), ("id", 0, [])]
)
def test_apply_per_key_processes_hot_and_non_hot_rows_exactly_once(
    facts, column, nulled, hot
):
    input_df = facts.select(F.nullif(column, F.lit(nulled)).alias("key"))
    result_df = apply_per_key(
        input_df, "key", lambda df, is_hot: df.withColumn("is_hot", F.lit(is_hot))
    )
    assert find_hot_keys(input_df, "key") == hot
    assert result_df.agg(F.count("*"), F.count_if("is_hot")).first() == (
        30_000,
        27_000 if hot else 0,
    )
