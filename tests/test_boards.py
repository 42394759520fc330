"""Tests for board game rules against hand-computed outcomes, and for jobs that SQL cannot express."""

import random
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from fitloom.plans import boards
from fitloom.plans.boards_sql import (
    EXACT_STATE_COVERAGE,
    PLAYER_TRANSITIONS,
    POSITIONS,
    CONVERGED_Q_VALUES,
    TD_TARGETS,
)
from fitloom.sources.schemas import BOARD_MOVES
from tests.brute_force import assert_q_table
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql


def query_self_play_rows(sql: str, data_dir: str) -> list[dict]:
    ordered_sql = f"""
        SELECT t.*, m.run_id, m.player AS side FROM ({sql}) t
        JOIN (SELECT DISTINCT game_id, move_no, run_id, player FROM board_moves WHERE agent_side = 0) m
        USING (game_id, move_no) ORDER BY game_id, move_no"""
    return run_sql(ordered_sql, data_dir).to_pylist()


def test_game_outcomes_and_positions_on_3x4_board(spark, tmp_path):
    games = {
        (0, 4, 1, 5, 2, 6): ("win", 5, 1, 1, "222100111111"),
        (0, 3, 1, 6, 4, 9): ("win", 6, -1, 0, "221021011011"),
        (2, 8, 3, 9, 4): ("unfinished", None, None, 0, "112221110011"),
        (1, 0, 4, 2, 7): ("unfinished", None, None, 0, "020121121111"),
        (5, 5, 6): ("illegal", 2, -10, 1, "111112111111"),
        (0, 2, 1, 3, 6, 4, 7, 5, 8, 10, 9, 11): ("draw", 12, 0, 0, "220000222200"),
    }
    moves = [
        (
            game_id,
            turn + 1,
            0,
            "random",
            0,
            0,
            3,
            4,
            3,
            1 - 2 * (turn % 2),
            *divmod(cell, 4),
            None,
            None,
        )
        for game_id, cells in enumerate(games)
        for turn, cell in enumerate(cells)
    ]
    spark.createDataFrame(moves, BOARD_MOVES).write.parquet(
        f"{tmp_path}/board_moves.parquet"
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(boards.board_game_outcomes(spark, str(tmp_path)))
    ] == list(games.values())
    actions = [
        row[4]
        for row in collect_sorted_rows(boards.board_positions(spark, str(tmp_path)))
    ]
    assert actions == [
        cell
        for cells, outcome in games.items()
        for cell in cells[: len(cells) - outcome[3]]
    ]


def test_one_hot_planes_decode_to_state_key(spark, awkward):
    for row in boards.board_planes(spark, awkward).collect():
        cells = list(zip(row.o_plane, row.free_plane, row.x_plane, strict=True))
        assert {sum(cell) for cell in cells} == {1}
        assert "".join(str(cell.index(1)) for cell in cells) == row.state_key


def compute_self_play_q_tables(data_dir: str, alpha: float) -> tuple[dict, dict]:
    q, n_updates = {}, defaultdict(int)
    for t in query_self_play_rows(PLAYER_TRANSITIONS, data_dir):
        if t["reward"] != -10:
            agent_key, next_state = (t["run_id"], t["side"]), t["next_state_key"]
            q_key = (*agent_key, t["state_key"], t["action_no"])
            free_cells = (
                []
                if t["done"]
                else [cell for cell, mark in enumerate(next_state) if mark == "1"]
            )
            target = t["reward"] + max(
                (q.get((*agent_key, next_state, cell), 0) for cell in free_cells),
                default=0,
            )
            q[q_key] = (
                1
                if t["reward"] == 1
                else (1 - alpha) * q.get(q_key, 0) + alpha * target
            )
            n_updates[q_key] += 1
    return q, n_updates


def test_self_play_q_learning_matches_sequential_updates(spark, any_tables):
    assert_q_table(
        boards.board_q_learning(spark, any_tables),
        *compute_self_play_q_tables(any_tables, 0.01),
    )


def test_sliced_self_play_q_learning_matches_sequential_updates(spark, awkward):
    q_table = boards.board_q_learning(spark, awkward, alpha=0.5, slice_rows=6)
    assert_q_table(q_table, *compute_self_play_q_tables(awkward, 0.5))


def test_policy_is_greedy_in_seen_states_and_picks_any_free_cell_otherwise(
    spark, any_tables
):
    q, _ = compute_self_play_q_tables(any_tables, 0.01)
    agent_moves_sql = f"""
        FROM ({POSITIONS}) JOIN (SELECT DISTINCT game_id, move_no, run_id, player FROM board_moves
                                 WHERE player = agent_side) USING (game_id, move_no) ORDER BY game_id, move_no"""
    seen = {q_key[:3] for q_key in q}
    rows = sorted(boards.board_policy_lookup(spark, any_tables).collect())
    for move, row in zip(
        run_sql(agent_moves_sql, any_tables).to_pylist(), rows, strict=True
    ):
        state = (move["run_id"], move["player"], move["state_key"])
        q_values = [q.get((*state, cell), 0) for cell in move["free_cells"]]
        greedy_cell = (
            move["free_cells"][q_values.index(max(q_values))] if state in seen else None
        )
        assert row[:5] == (
            move["game_id"],
            move["move_no"],
            move["action_no"],
            state in seen,
            greedy_cell,
        )
        assert row.chosen_cell in ([greedy_cell] if row.seen else move["free_cells"])


@pytest.mark.usefixtures("many_partitions")
def test_distributed_layerwise_value_iteration_matches_sql(spark, sample):
    assert_matches_sql(
        boards.board_value_iteration(spark, sample, max_task_edges=500),
        CONVERGED_Q_VALUES,
        sample,
    )


def test_state_coverage_is_exact_at_low_cardinality(spark, any_tables):
    assert_matches_sql(
        boards.board_state_coverage(spark, any_tables), EXACT_STATE_COVERAGE, any_tables
    )


def test_high_cardinality_coverage_estimate_is_accurate_and_independent_of_partitioning(
    spark, request, tmp_path
):
    rng = random.Random(0)
    moves = [
        (
            game_id,
            turn,
            0,
            "random",
            0,
            0,
            9,
            9,
            5,
            1 - 2 * (turn % 2),
            turn,
            rng.randrange(9),
            None,
            None,
        )
        for game_id in range(12_500)
        for turn in range(8)
    ]
    moves_df = spark.createDataFrame(moves, BOARD_MOVES)
    moves_df.write.parquet(f"{tmp_path}/board_moves.parquet")
    exact = (
        boards.board_positions(spark, str(tmp_path))
        .agg(F.count_distinct("state_key"))
        .first()[0]
    )
    estimate = boards.board_state_coverage(spark, str(tmp_path)).first().n_positions
    assert exact > 40_000 and estimate == pytest.approx(exact, rel=0.03)

    request.getfixturevalue("many_partitions")
    moves_df.write.mode("append").parquet(f"{tmp_path}/board_moves.parquet")
    assert (
        boards.board_state_coverage(spark, str(tmp_path)).first().n_positions
        == estimate
    )


@pytest.mark.parametrize(("capacity", "batch_size"), [(10_000, 256), (30, 8)])
def test_minibatches_are_sampled_from_latest_transitions(
    spark, any_tables, capacity, batch_size
):
    histories = defaultdict(list)
    for t in query_self_play_rows(TD_TARGETS, any_tables):
        histories[t["run_id"], t["side"]].append(
            ((t["game_id"], t["move_no"]), t["abs_error"])
        )

    rows = boards.td_minibatch_loss(spark, any_tables, capacity, batch_size).collect()
    assert sorted(row[:2] for row in rows) == sorted(histories)
    for row in rows:
        replay_buffer = dict(histories[row[:2]][-capacity:])
        assert (row.memory_size, row.memory_mae) == (
            len(replay_buffer),
            pytest.approx(fmean(replay_buffer.values())),
        )
        if len(replay_buffer) < batch_size:
            assert row.batch is row.batch_mae is None
        else:
            assert row.batch == sorted(set(row.batch)) and len(row.batch) == batch_size
            assert row.batch_mae == pytest.approx(
                fmean(replay_buffer[move] for move in row.batch)
            )
