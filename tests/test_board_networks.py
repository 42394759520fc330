"""Tests that value networks trained on self-play games generalize to held-out games."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.plans.board_networks import (
    ValueNetwork,
    TrainingConfig,
    board_network_training,
    evaluate_networks,
    build_replay_shards,
    train,
)
from fitloom.plans.boards import build_player_transitions, replay_games
from fitloom.plans.boards_sql import PLAYER_TRANSITIONS
from fitloom.sources.schemas import BOARD_MOVES
from tests.support import run_sql


@pytest.mark.parametrize("dueling", [False, True])
def test_gradient_matches_finite_differences(dueling):
    rng = np.random.default_rng(0)
    config = TrainingConfig(hidden_size=5)
    weights, direction = rng.normal(
        size=(2, len(ValueNetwork(4, dueling, None, config).weights))
    )
    batch = rng.random((7, 12)), rng.integers(4, size=7), rng.normal(size=7)

    def loss(params: np.ndarray) -> float:
        return (
            np.square(
                ValueNetwork(4, dueling, params, config).gradient(*batch)[0]
            ).mean()
            / 2
        )

    slope = (loss(weights + 1e-6 * direction) - loss(weights - 1e-6 * direction)) / 2e-6
    assert ValueNetwork(4, dueling, weights, config).gradient(*batch)[
        1
    ] @ direction == pytest.approx(slope)


def test_shard_averaged_networks_find_winning_moves_in_held_out_games(spark):
    rng = np.random.default_rng(0)
    moves = [
        (
            game_id,
            turn,
            0,
            "random",
            0,
            0,
            3,
            3,
            3,
            1 - 2 * (turn % 2),
            *divmod(cell, 3),
            None,
            None,
        )
        for game_id in range(6000)
        for turn, cell in enumerate(rng.permutation(9).tolist())
    ]
    games = replay_games(spark.createDataFrame(moves, BOARD_MOVES))
    transitions = build_player_transitions(games).withColumn(
        "held_out", F.col("game_id") < 1000
    )
    config = TrainingConfig(
        epochs=8, learning_rate=3e-3, gamma=0.0, batch_size=32, shard_rows=8000
    )
    shards = build_replay_shards(transitions, config)
    report = evaluate_networks(train(shards, config), shards, config)

    assert shards.filter(~F.col("held_out")).count() >= 6
    last_epoch_rows = report.filter(F.col("epoch_no") == 7).collect()
    assert len(last_epoch_rows) == 4 and all(
        row.win_share > 0.7 for row in last_epoch_rows
    )


def test_default_config_improves_held_out_win_share_for_every_board(
    spark, large_sample
):
    report = board_network_training(spark, large_sample)
    last_epoch = TrainingConfig.epochs - 1
    assert (
        report.filter(F.col("epoch_no") == last_epoch)
        .agg(F.min("legal_share"))
        .first()[0]
        > 0.98
    )
    boards = (
        report.groupBy("n_rows", "n_cols", "n_win")
        .pivot("epoch_no", [0, last_epoch])
        .avg("win_share")
        .collect()
    )
    assert len(boards) > 2 and all(last > max(first, 0.3) for *_, first, last in boards)


def test_train_test_split_covers_all_transitions_and_every_epoch_is_saved(
    spark, any_tables, tmp_path
):
    report = board_network_training(
        spark, any_tables, str(tmp_path), epochs=2, shard_rows=300
    ).collect()
    counts_sql = f"""
        SELECT n_rows, n_cols, n_win, player, count(*) FILTER (agent_side = 0) AS n, count(*) FILTER (agent_side != 0)
        FROM ({PLAYER_TRANSITIONS}) JOIN (SELECT DISTINCT game_id, agent_side, n_rows, n_cols, n_win FROM board_moves)
        USING (game_id) WHERE action_no IS NOT NULL GROUP BY ALL HAVING n > 0"""
    expected = [
        tuple(row.values()) for row in run_sql(counts_sql, any_tables).to_pylist()
    ]
    assert sorted((*row[:4], row.n_trained, row.n_tested) for row in report) == sorted(
        expected * 4
    )
    assert all(np.isfinite(row.train_mae) for row in report)
    assert spark.read.parquet(f"{tmp_path}/*/networks").filter(
        F.size("weights") > 0
    ).count() == len(report)
