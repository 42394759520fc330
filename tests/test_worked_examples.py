"""Test small inputs against hand-computed results. All games, plates and logs are synthetic."""

import json
import math

import numpy as np
import pytest

from fitloom.plans import (
    agents,
    blackjack,
    boards,
    landmarks,
    plates,
    searches,
    training,
)
from tests import awkward_tables
from tests.support import LARGE_TABLE_CONFIG, collect_sorted_rows

ALPHABET = "0123456789ABCEHKMOPTXY"


@pytest.fixture
def tables(tmp_path):
    """Provide a function that writes row dicts as tables and returns their directory. Omitted columns are null."""

    def write_tables(**table_rows: list[dict]) -> str:
        columns = {
            name: awkward_tables.rows_to_table(name, []).column_names
            for name in table_rows
        }
        full_rows = {
            name: [tuple(map(row.get, columns[name])) for row in table_rows[name]]
            for name in table_rows
        }
        return awkward_tables.write(
            tmp_path,
            {
                name: awkward_tables.rows_to_table(name, full_rows[name])
                for name in table_rows
            },
            1,
        )

    return write_tables


def make_hand_rows(
    hand_no: int,
    left_before: int,
    player: list[int],
    dealer: list[int],
    draw_cause: str = "hit",
) -> list[dict]:
    cards = [("player", card, True) for card in player] + [
        ("dealer", card, i == 0) for i, card in enumerate(dealer)
    ]
    causes = [
        "deal",
        "deal",
        *[draw_cause] * (len(player) - 2),
        *["deal"] * len(dealer),
    ]
    common_fields = {
        "table_id": 1,
        "hand_no": hand_no,
        "strategy": "s",
        "left_before": left_before,
    }
    return [
        {
            **common_fields,
            "seq": seq,
            "holder": holder,
            "card": card,
            "face_up": face_up,
            "cause": causes[seq],
        }
        for seq, (holder, card, face_up) in enumerate(cards)
    ]


def test_blackjack_settlement_counts_and_transitions(spark, tables):
    natural = make_hand_rows(1, 52, [1, 10], [5, 4, 9])
    doubled = make_hand_rows(2, 47, [5, 6, 9], [6, 10, 2], "double")
    both_bust = make_hand_rows(3, 41, [10, 6, 7], [4, 10, 10])
    after_reshuffle = make_hand_rows(4, 14, [2, 7, 10], [10, 9])
    data_dir = tables(
        card_draws=natural + doubled + both_bust + after_reshuffle + natural
    )

    assert [
        row[1:]
        for row in collect_sorted_rows(blackjack.blackjack_settlement(spark, data_dir))
    ] == [
        (1, 21, 18, True, False, True, False, 1.5),
        (2, 20, 18, False, False, False, True, 2.0),
        (3, 23, 24, False, True, False, False, -1.0),
        (4, 19, 19, False, False, False, False, 0.0),
    ]
    assert collect_sorted_rows(blackjack.blackjack_strategy_value(spark, data_dir)) == [
        ("s", 4, 2, 1, 1, 0.625)
    ]
    # After the player busts, the dealer's two tens stay face down, so only -1 + 1 + 0.5 + 1 is counted.
    expected_counts = [
        (1, 1, 0.0, 0.0),
        (2, 1, 0.0, 2.5),
        (3, 1, 2.5, 4.0),
        (4, 2, 0.0, -1.5),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            blackjack.blackjack_running_count(spark, data_dir)
        )
    ] == expected_counts
    assert collect_sorted_rows(blackjack.blackjack_count_edge(spark, data_dir)) == [
        ("s", 0, 3, 3.5 / 3),
        ("s", 2, 1, -1.0),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(blackjack.blackjack_transitions(spark, data_dir))
    ] == [
        (1, 0, 21, True, 5, -0.5, 0, 1.5, True),
        (2, 0, 11, False, 6, 3.5, 2, 2.0, True),
        (3, 0, 16, False, 4, 3.5, 1, -1.0, True),
        (4, 0, 9, False, 10, 0.0, 1, 0.0, False),
        (4, 1, 19, False, 10, -1.0, 0, 0.0, True),
    ]


@pytest.mark.parametrize("min_hot_rows", [0, 1000])
def test_hands_without_decisions_update_running_count(
    spark, tables, configure, min_hot_rows
):
    configure({**LARGE_TABLE_CONFIG, "spark.fitloom.minHotKeyRows": min_hot_rows})
    null_hand_no = make_hand_rows(None, 52, [2, 3], [4, 5])
    null_card = make_hand_rows(1, 48, [10, None], [6, 10])
    hits_twice = make_hand_rows(2, 44, [5, 6, 2, 8], [10, 7])
    dealer_only = make_hand_rows(3, 14, [], [3])
    doubled_on_deal = [
        {**card, "cause": "double"} for card in make_hand_rows(4, 51, [4, 7], [8, 9])
    ]
    stands = make_hand_rows(5, 47, [10, 9], [2, 10, 8])
    null_table_id = [{**card, "table_id": None} for card in stands]
    draws = (
        null_hand_no
        + null_card
        + hits_twice
        + dealer_only
        + doubled_on_deal
        + stands
        + null_table_id
    )
    data_dir = tables(card_draws=draws[::-1] + hits_twice + dealer_only)
    # The running count is 4 - 1 before hand 2. It resets at the reshuffle and is 1 + 1 before hand 5.
    assert collect_sorted_rows(blackjack.blackjack_transitions(spark, data_dir)) == [
        (1, 2, 0, 11, False, 10, 4.5, 1, 0.0, False),
        (1, 2, 1, 13, False, 10, 5.0, 1, 0.0, False),
        (1, 2, 2, 21, False, 10, 5.0, 0, 1.0, True),
        (1, 5, 0, 19, False, 2, 1.0, 0, -1.0, True),
    ]


def test_counting_strategy_uses_pooled_action_unless_count_level_differs_significantly(
    spark, tables
):
    # A total of 16 against a dealer ten has count level -1 when dealt as 10 + 6, and 1 when dealt as 4 + 4 + 8.
    stands_win = [([10, 6], [10, 6, 10])] * 90
    hits_bust = [([10, 6, 10], [10, 9])] * 12
    stands_lose = [([4, 4, 8], [10, 9])] * 12
    hits_win = [([4, 4, 8, 5], [10, 9])] * 12
    hands = stands_win + hits_bust + stands_lose + hits_win + [([2, 3], [10, 6, 10])]
    data_dir = tables(
        card_draws=[
            card
            for hand_no, cards in enumerate(hands)
            for card in make_hand_rows(hand_no, 0, *cards)
        ]
    )
    rows = blackjack.blackjack_counting_strategy(spark, data_dir).collect()
    recommendations = {(row.player_total, row.count_level): row[4:10] for row in rows}
    assert recommendations[16, -1] == (blackjack.STAND, "pooled", 90, 1.0, 12, -1.0)
    assert recommendations[16, 1] == (blackjack.HIT, "count", 12, -1.0, 12, 1.0)
    assert recommendations[5, 0] == (None, "thin", 1, 1.0, 0, None)


def test_search_backpropagation_ucb_ranking_and_move_choice(spark, tables):
    rollouts = [([], 1), ([0], -1), ([0, 4], 1), ([0, 5], -1), ([2], 0), (None, 1)]
    rows = [
        {"rollout_id": i, "search_id": 1, "cells": path, "outcome": outcome}
        for i, (path, outcome) in enumerate(rollouts)
    ]
    data_dir = tables(search_rollouts=rows + rows[:2])
    expected_nodes = [
        ("", 0, 5, 2),
        ("0", 1, 3, -1),
        ("0/4", 2, 1, 1),
        ("0/5", 2, 1, -1),
        ("2", 1, 1, 0),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(searches.rollout_node_stats(spark, data_dir))
    ] == expected_nodes
    assert [
        row[1:]
        for row in collect_sorted_rows(searches.ucb_child_ranking(spark, data_dir))
    ] == [
        ("", 0, 3, pytest.approx(1.369170, abs=1e-6), 2),
        ("", 2, 1, pytest.approx(1.794123, abs=1e-6), 1),
        ("0", 4, 1, pytest.approx(0.482304, abs=1e-6), 2),
        ("0", 5, 1, pytest.approx(2.482304, abs=1e-6), 1),
    ]
    assert collect_sorted_rows(searches.search_move_choice(spark, data_dir)) == [
        (1, 5, 2, 0, 1 / 3)
    ]


def test_dueling_q_values_and_td_targets(spark, tables):
    game = {
        "game_id": 1,
        "run_id": 1,
        "strategy": "dqn",
        "agent_side": 0,
        "n_rows": 2,
        "n_cols": 2,
        "n_win": 2,
    }
    columns = ("move_no", "player", "row_i", "col_j", "net_value", "net_scores")
    moves = [
        (1, 1, 0, 0, None, [0.5, 0, 0, 0]),
        (2, -1, 1, 0, None, [0, 0, 0.25, 0]),
        (3, 1, 0, 1, 1.0, [0, 1, 0, 3]),
    ]
    data_dir = tables(board_moves=[game | dict(zip(columns, move)) for move in moves])
    expected_q_values = [
        (0, 0.0, False),
        (1, 1.0, False),
        (2, 0.0, False),
        (3, 3.0, True),
    ]
    assert [
        row[2:] for row in collect_sorted_rows(boards.dueling_q_values(spark, data_dir))
    ] == expected_q_values
    assert [
        row[1:] for row in collect_sorted_rows(boards.td_targets(spark, data_dir))
    ] == [
        (1, 0.5, 3.0, 2.5),
        pytest.approx((2, 0.25, -1 / 11, 0.25 + 1 / 11)),
        pytest.approx((3, 1.0, 1 / 11, 10 / 11)),
    ]


def test_q_iteration_and_grid_search_best_config(spark, tables):
    agent = {
        "agent_id": 1,
        "rule_set": "basic",
        "n_actions": 2,
        "gamma": 0.1,
        "alpha": 1e-6,
    }
    columns = (
        "phase",
        "state_key",
        "action_no",
        "reward",
        "next_state_key",
        "done",
        "epsilon",
    )
    steps = [
        ("train", "a", 1, 0, "b", False),
        ("train", "b", 0, 1, "a", True),
        ("train", "b", 0, 0, "a", True),
    ]
    steps += [
        ("test", "a", 0, reward, None, True, epsilon)
        for reward, epsilon in ((1, 0.0), (-1, 0.0), (1, 0.3))
    ]
    data_dir = tables(
        agent_steps=[
            {**agent, "step_id": i, **dict(zip(columns, step))}
            for i, step in enumerate(steps)
        ]
    )
    assert collect_sorted_rows(agents.q_iteration(spark, data_dir)) == [
        (1, "a", 1, 0.45, 1),
        (1, "b", 0, 0.5, 2),
    ]
    evaluated_configs = [
        row[1:]
        for row in collect_sorted_rows(agents.grid_best_config(spark, data_dir))
        if row[5]
    ]
    assert evaluated_configs == [
        (0, 0.1, 1e-6, 0.0, 2, 0.0, False),
        (2, 0.1, 1e-6, 0.3, 1, 1.0, True),
    ]


def test_best_epoch_uses_latest_loss_after_restart(spark, tables):
    entries = [(0, 0.5), (1, 0.125), (2, 0.25), (3, 0.25), (4, math.nan), (1, 0.75)]
    common_fields = {"training_id": 1, "phase": "val", "batch_no": 0, "batch_size": 8}
    log_rows = [
        {**common_fields, "entry_id": i, "epoch_no": epoch_no, "loss": loss}
        for i, (epoch_no, loss) in enumerate(entries)
    ]
    assert collect_sorted_rows(
        training.best_epoch(spark, tables(loss_log=log_rows))
    ) == [(1, 5, 2, 0.25)]


def make_detection_row(
    det_id: int, photo: str, score: float, text: str = "", **overrides
) -> dict:
    logits = np.eye(23)[
        [ALPHABET.index(char) + 1 for char in text] + [0] * (20 - len(text))
    ].tolist()
    box = {
        "x_min": 10.5,
        "y_min": 20.0,
        "x_max": 50.9,
        "y_max": 30.0,
        "logits_box": logits,
        "logits_quad": logits,
    }
    return {
        "det_id": det_id,
        "file_path": f"plates/test/{photo}",
        "label_no": 1,
        "score": score,
        **box,
        **overrides,
    }


def test_detection_threshold_fallback_and_sweep(spark, tables):
    scores = [("a", 0.96), ("a", 0.95), ("a", 0.6), ("b", 0.6), ("c", 0.5)]
    data_dir = tables(
        plate_detections=[
            make_detection_row(i, *photo_score) for i, photo_score in enumerate(scores)
        ],
        image_files=[
            {"file_path": f"plates/test/{name}", "width": 9} for name in "abcd"
        ],
    )
    selected_detections = [
        (row[0], row[3])
        for row in collect_sorted_rows(
            plates.detection_threshold_fallback(spark, data_dir)
        )
    ]
    assert selected_detections == [(0, "confident"), (1, "near"), (3, "fallback")]
    assert collect_sorted_rows(plates.detection_threshold_sweep(spark, data_dir)) == [
        (50, 4, 2, 1, 1),
        *((percent, 2, 3, 0, 1) for percent in (70, 80, 90)),
        (95, 1, 3, 1, 0),
        (99, 0, 4, 0, 0),
    ]


def test_crop_geometry_with_label_lookup_table(spark, tables, tmp_path):
    tilted = make_detection_row(
        2, "a", 0.99, corners=[[52, 31], [10, 10], [8, 22], [50, 19]], label_no=2
    )
    data_dir = tables(plate_detections=[make_detection_row(1, "a", 0.99), tilted])
    (tmp_path / "labels.csv").write_text("label_no,label_name\n1,plate\n2,sign\n")
    assert collect_sorted_rows(
        plates.detection_crop_geometry(
            spark, data_dir, labels_file=f"{tmp_path}/labels.csv"
        )
    ) == [
        (1, "plate", True, 10, 20, 50, 20, 50, 30, 10, 30, 40, 10),
        (2, "sign", False, 10, 10, 50, 19, 52, 31, 8, 22, 44, 12),
    ]


def test_plate_reading_errors_with_duplicate_unknown_json_key(spark, tables):
    plate_json = (
        '{"k": 1, "box": [[0, 0], [0, 3], [4, 3], [4, 0]], "k": 2, "text": "A12"}'
    )
    records = [
        f'{{"file": {json.dumps(f"plates/test/{name}")}, "nums": [{plate_json}, 7]}}'
        for name in "abc"
    ]
    detections = [
        make_detection_row(1, "a", 0.99, "A12"),
        make_detection_row(2, "b", 0.99, "A72"),
        make_detection_row(3, "c", 0.5, "A12"),
    ]
    annotations = [
        {"mark_id": i, "record_json": record} for i, record in enumerate(records)
    ]
    data_dir = tables(plate_marks=annotations, plate_detections=detections)
    assert {
        (row[1], *row[3:])
        for row in collect_sorted_rows(plates.plate_marks_load(spark, data_dir))
    } == {("ok", 2, 1)}
    verdicts_df = plates.plate_reading_errors(spark, data_dir).select(
        "reading", "verdict", "edits"
    )
    assert collect_sorted_rows(verdicts_df) == [
        ("", "detector", 3),
        ("A12", "correct", 0),
        ("A72", "reader", 1),
    ]
    assert [
        plates.plate_quad_rectify(spark, data_dir, keep_order).first()[-2:]
        for keep_order in (False, True)
    ] == [(4, 3), (3, 4)]


def test_blending_cancels_opposite_errors(spark, tables):
    # In a 512x256 image, the annotated point (148, 40) maps to (10, 20) in crop coordinates.
    paths = ("faces/train/images/a.jpg", "faces/test/images/a.jpg")
    predictions = [
        (path, model, {"x": x, "y": 20})
        for path in paths
        for model, x in (("left", 8), ("right", 14))
    ]
    data_dir = tables(
        image_files=[
            {"file_path": path, "width": 512, "height": 256} for path in paths
        ],
        landmark_preds=[
            {
                "pred_id": i,
                "file_path": path,
                "model_name": model,
                "points": [point] * 971,
            }
            for i, (path, model, point) in enumerate(predictions)
        ],
        landmark_lines=[
            {
                "line_no": 1,
                "source_file": "landmarks.csv",
                "line_text": "a.jpg" + "\t148\t40" * 971,
            },
            {
                "line_no": 1,
                "source_file": "test_points.csv",
                "line_text": f"a.jpg\t{list(range(30))}",
            },
        ],
    )
    assert collect_sorted_rows(landmarks.landmark_blend_gain(spark, data_dir)) == [
        (2, 1, (2 + 8) / 2, 0.5)
    ]
    assert collect_sorted_rows(
        landmarks.landmark_blend_submission(spark, data_dir)
    ) == [(1, "a.jpg", 2, [150, 40] * 30)]
