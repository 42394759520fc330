"""Test Q-learning, Q-value iteration and policies on agent logs."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from fitloom.operators.action_values import QLearning
from fitloom.plans import agents
from fitloom.plans.agents import STEP_ORDER, get_training_steps
from fitloom.plans.agents_sql import GREEDY_POLICIES, REPLAY_BUFFERS, SWEPT_VALUES
from tests.brute_force import compute_agent_q_tables, assert_q_table, deduplicate_steps
from tests.support import (
    assert_matches_sql,
    is_finite,
    recorded_plans,
    run_sql,
    read_table_rows,
)


def load_test_phase_steps(data_dir: str) -> dict[int, dict]:
    return {
        step["step_id"]: step
        for step in read_table_rows(data_dir, "agent_steps")
        if step["phase"] == "test"
    }


def query_greedy_policies(data_dir: str) -> dict[tuple, dict]:
    return {
        (row["agent_id"], row["state_key"]): row
        for row in run_sql(GREEDY_POLICIES, data_dir).to_pylist()
    }


def test_replay_matches_sequential_updates(spark, any_tables):
    expected = compute_agent_q_tables(
        read_table_rows(any_tables, "agent_steps"), 0.0008, 0.9
    )
    assert_q_table(agents.q_learning_replay(spark, any_tables), *expected)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("tables", "slice_rows"),
    [("sample", 30), ("awkward", 200)],
    ids=["acyclic", "with cycles"],
)
def test_replay_in_parallel_slices_matches_sequential_updates(
    spark, request, tables, slice_rows
):
    data_dir = request.getfixturevalue(tables)
    alphas = [0.0008, 0.3, 1.0]
    gammas = [0.9, 0.9, 1.0]
    learner = QLearning(["agent_id"], STEP_ORDER, alphas, gammas, slice_rows)
    q_table = learner.replay(
        get_training_steps(spark.read.parquet(f"{data_dir}/agent_steps.parquet"))
    )
    for i, config in enumerate(zip(alphas, gammas)):
        config_q_table = q_table.withColumn("q", F.col("q")[i])
        assert_q_table(
            config_q_table,
            *compute_agent_q_tables(read_table_rows(data_dir, "agent_steps"), *config),
        )


@pytest.mark.parametrize("slice_rows", [10_000, 200], ids=["whole", "in slices"])
def test_replay_resumes_from_existing_q_table(spark, awkward, slice_rows):
    steps = get_training_steps(spark.read.parquet(f"{awkward}/agent_steps.parquet"))
    join_keys = ["agent_id", "state_key", "action_no"]
    initial_q = QLearning(["agent_id"], STEP_ORDER, [0.2], [0.9]).replay(
        steps.filter(F.hour("acted_at") < 4)
    )
    learner = QLearning(["agent_id"], STEP_ORDER, [0.2], [0.9], slice_rows)
    updated_q = learner.replay(steps.filter(F.hour("acted_at") >= 4), initial_q)
    merged = (
        initial_q.join(updated_q, join_keys, "left_anti")
        .unionByName(updated_q)
        .withColumn("q", F.col("q")[0])
    )
    assert_q_table(
        merged,
        *compute_agent_q_tables(read_table_rows(awkward, "agent_steps"), 0.2, 0.9),
    )


def test_terminal_steps_bootstrap_when_mask_is_disabled(spark, awkward):
    non_terminal_steps = [
        {**step, "done": False} for step in read_table_rows(awkward, "agent_steps")
    ]
    q_table = agents.q_learning_replay(spark, awkward, alpha=0.1, mask_terminal=False)
    assert_q_table(q_table, *compute_agent_q_tables(non_terminal_steps, 0.1, 0.9))


def test_grid_search_scores_every_config(spark, any_tables):
    steps = deduplicate_steps(read_table_rows(any_tables, "agent_steps"))
    returns = defaultdict(float)
    squared_errors = defaultdict(list)
    for step in steps:
        returns[step["agent_id"], step["episode_id"]] += (
            step["reward"] if is_finite(step["reward"]) else 0
        )
    configs = list(product(agents.GAMMAS, agents.ALPHAS))
    for config_no, (gamma, alpha) in enumerate(configs):
        q, _ = compute_agent_q_tables(steps, alpha, gamma)
        for s in (step for step in steps if step["phase"] == "test"):
            value = q.get((s["agent_id"], s["state_key"], s["action_no"]), 0)
            squared_errors[s["agent_id"], config_no].append(
                (value - returns[s["agent_id"], s["episode_id"]]) ** 2
            )
    expected_mse = {key: fmean(errors) for key, errors in squared_errors.items()}

    rows = agents.q_grid_search(spark, any_tables).collect()
    assert {
        (row.agent_id, row.config_no): row.test_mse for row in rows
    } == pytest.approx(expected_mse, rel=1e-9)
    for row in rows:
        agent_mses = [expected_mse[row.agent_id, config_no] for config_no in range(42)]
        assert (row.gamma, row.alpha) == configs[row.config_no]
        assert row.is_best == (
            row.config_no
            == next(
                i for i, mse in enumerate(agent_mses) if mse <= min(agent_mses) + 1e-9
            )
        )


@pytest.mark.usefixtures("many_partitions")
def test_join_based_q_iteration_matches_reference_sql(spark, awkward):
    q_values = agents.q_iteration(spark, awkward, max_task_edges=30)
    assert_matches_sql(q_values, SWEPT_VALUES, awkward)


def test_replay_buffer_wraps_around_at_capacity(spark, awkward):
    buffered = agents.replay_buffer(spark, awkward, capacity=37)
    assert_matches_sql(buffered, REPLAY_BUFFERS.replace("10000", "37"), awkward)


def test_policy_lookup(spark, any_tables):
    steps = load_test_phase_steps(any_tables)
    policy = query_greedy_policies(any_tables)
    rows = agents.policy_lookup(spark, any_tables).collect()
    assert sorted(row.step_id for row in rows) == sorted(steps)
    for row in rows:
        step = steps[row.step_id]
        current_entry, next_entry = (
            policy.get((step["agent_id"], step[key]), {})
            for key in ("state_key", "next_state_key")
        )
        assert (row.seen, row.greedy_action) == (
            bool(current_entry),
            current_entry.get("best_action"),
        )
        assert row.chosen_action in (
            [row.greedy_action] if current_entry else range(step["n_actions"])
        )
        assert row.next_value == pytest.approx(
            0 if step["done"] else next_entry.get("best_value", 0)
        )


def test_epsilon_greedy_explores_uniformly_at_given_rate(spark, any_tables):
    steps = load_test_phase_steps(any_tables)
    policy = query_greedy_policies(any_tables)
    rows = agents.epsilon_greedy_actions(spark, any_tables).collect()
    exploration_counts = defaultdict(Counter)
    assert sorted(row.step_id for row in rows) == sorted(steps)
    for row in rows:
        step = steps[row.step_id]
        assert row.greedy_action == policy.get(
            (step["agent_id"], step["state_key"]), {}
        ).get("best_action", 0)
        if row.explored:
            exploration_counts[step["n_actions"]][row.chosen_action] += 1
        else:
            assert row.chosen_action == row.greedy_action

    assert abs(sum(row.explored for row in rows) - 0.7 * len(rows)) <= 2 * math.sqrt(
        len(rows)
    )
    for n_actions, counts in exploration_counts.items():
        assert counts.keys() == set(range(n_actions))
        assert all(
            abs(n - counts.total() / n_actions) <= 2 * math.sqrt(counts.total())
            for n in counts.values()
        )


@pytest.mark.parametrize(
    ("is_cyclic", "most_refolds"),
    [(False, 3 * 11), (True, 4 * 11)],
    ids=["acyclic", "cyclic"],
)
def test_recomputation_scales_linearly_with_slice_count(
    spark, caplog, is_cyclic, most_refolds
):
    # Twelve slices of a three-state trajectory that either terminates after the third state or cycles back.
    def make_step(n: int) -> tuple:
        return (
            1,
            n,
            str(n % 3),
            0,
            str((n + 1) % 3) if is_cyclic or n % 3 < 2 else None,
            1,
            float(n % 5),
            False,
        )

    schema = """agent_id int, step_id int, state_key string, action_no int, next_state_key string, next_actions int,
        reward double, overwrite boolean"""
    steps = spark.createDataFrame(map(make_step, range(360)), schema).coalesce(1)
    learner = QLearning(["agent_id"], ["step_id"], [0.1], [0.9])
    with caplog.at_level("INFO", "fitloom"), recorded_plans() as plans:
        sliced_q = replace(learner, slice_rows=30, parallel_passes=4).replay(steps)
    values = [
        [row.q[0] for row in sorted(q_table.collect())]
        for q_table in (sliced_q, learner.replay(steps))
    ]
    assert values[0] == pytest.approx(values[1], rel=1e-13)

    recompute_counts = [
        record.args[1] for record in caplog.records if record.name.startswith("fitloom")
    ]
    assert sum(recompute_counts) <= most_refolds and (
        is_cyclic or len(recompute_counts) == 3
    )
    cogroup_subplans = [
        plan.partition("FlatMapCoGroupsInArrow")[2]
        for plan in plans
        if "FlatMapCoGroupsInArrow" in plan
    ]
    assert cogroup_subplans and not any(
        "Exchange" in subplan[: subplan.index("InMemoryTableScan")]
        for subplan in cogroup_subplans
    )
