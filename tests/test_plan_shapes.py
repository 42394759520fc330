"""Regression tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from fitloom.plans import (
    agents,
    blackjack,
    boards,
    hashing,
    landmarks,
    photos,
    plates,
    regression,
    searches,
    series,
)
from tests.support import get_executed_plan, recorded_plans


@pytest.fixture(autouse=True)
def full_scan_descriptions(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (regression.linreg_train_and_score, 0),
        (photos.image_normalize, 0),
        (plates.plate_quad_rectify, 0),
        (regression.linreg_fit_per_dataset, 1),
        (blackjack.blackjack_running_count, 1),
        (blackjack.blackjack_transitions, 1),
        (agents.greedy_policy, 1),
        (agents.reward_curve, 1),
        (boards.board_own_transitions, 1),
        (searches.ucb_child_ranking, 1),
    ],
)
def test_shuffle_count_without_hot_keys(spark, sample, job, n_shuffles):
    assert get_executed_plan(job(spark, sample)).count("+- Exchange ") == n_shuffles


def test_blackjack_transitions_scan_once_and_drop_string_columns_before_shuffle(
    spark, sample
):
    plan = get_executed_plan(blackjack.blackjack_transitions(spark, sample))
    assert plan.count("FileScan") == 1
    assert not re.search(r"Join|holder#|cause#", plan.partition("+- Exchange ")[0])


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        (plates.detection_crop_geometry, "GreaterThan(score,0.95)", "logits_box"),
        (boards.board_win_shares, "Not(EqualTo(agent_side,0))", "net_scores"),
        (agents.replay_buffer, "EqualTo(phase,train)", "received_at"),
        (
            landmarks.landmark_flip_augment,
            "EqualTo(source_file,landmarks.csv)",
            "pixels",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, sample, job, pushed, unread):
    plan = get_executed_plan(job(spark, sample))
    assert pushed in plan
    assert not any(unread in schema for schema in re.findall(r"ReadSchema: .*", plan))


@pytest.mark.parametrize(
    ("job", "parser"),
    [
        (plates.plate_quad_rectify, "from_json(ArrayType"),
        (landmarks.landmark_flip_augment, "split("),
    ],
)
def test_text_is_parsed_once(spark, sample, job, parser):
    assert get_executed_plan(job(spark, sample)).count(parser) == 1


@pytest.mark.parametrize(
    "job", [series.series_latest_rows, landmarks.prediction_sample]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample, job):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* Partial",
        get_executed_plan(job(spark, sample)),
    )


@pytest.mark.parametrize(
    "job",
    [
        landmarks.landmark_validation_loss,
        landmarks.landmark_blend_gain,
        landmarks.landmark_error_quantiles,
    ],
)
def test_predicted_points_are_shuffled_once(spark, sample, configure, job):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    with recorded_plans() as plans:
        job(spark, sample).checkpoint()
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert (
        len(
            [
                columns
                for columns in shuffle_inputs
                if re.search(r"\b(xs|ys|points|models)#", columns)
            ]
        )
        == 1
    )


def test_landmark_arrays_are_pruned_before_quantile_aggregation(spark, awkward):
    quantiles_df = landmarks.landmark_error_quantiles(spark, awkward)
    plan = spark._jvm.PythonSQLUtils.explainString(
        quantiles_df._jdf.queryExecution(), "formatted"
    )
    (aggregate_input,) = re.findall(
        r"Input .*: (.*)\nKeys .*\nFunctions .*partial_percentile_approx", plan
    )
    assert set(re.findall(r"(\w+)#", aggregate_input)) == {
        "point_no",
        "model_name",
        "error",
    }


def test_lsh_index_has_fixed_size_vectors_and_lookup_prunes_partitions(
    spark, sample, tmp_path
):
    vectors_df = spark.read.parquet(f"{sample}/feature_vectors.parquet")
    model = hashing.HyperplaneLsh(
        numFeatures=32, numHashTables=4, bitsPerTable=8, indexShards=32
    ).fit(vectors_df)
    model.saveIndex(vectors_df, "vec_id", f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    assert index_df.select(F.length("packed")).distinct().collect() == [(8 * 32,)]
    query_df = vectors_df.filter(F.col("vec_id") == index_df.first().id)
    plan = get_executed_plan(model.matchIndex(query_df, index_df, 0.05, "vec_id"))
    (shards,) = re.findall(r"PartitionFilters: \[shard#\d+ IN \((.*?)\)", plan)
    assert len(shards.split(",")) <= 4
