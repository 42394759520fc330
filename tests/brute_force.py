"""Sequential pure-Python reference implementations of Q-learning and connected components."""

from collections import defaultdict
from collections.abc import Iterable

import pytest

from tests.support import is_finite


def deduplicate_steps(steps: Iterable[dict]) -> list[dict]:
    """Deduplicate agent steps by ``step_id`` and sort them by event time."""
    return sorted(
        {step["step_id"]: step for step in steps}.values(),
        key=lambda s: (s["acted_at"], s["step_id"]),
    )


def compute_agent_q_tables(
    steps: Iterable[dict], alpha: float, gamma: float
) -> tuple[dict, dict]:
    """Return the Q-values and update counts, each keyed by (agent, state, action)."""
    q_values, n_updates = {}, defaultdict(int)
    for step in deduplicate_steps(steps):
        if step["phase"] == "train" and is_finite(step["reward"]):
            agent_id, key = step["agent_id"], (
                step["agent_id"],
                step["state_key"],
                step["action_no"],
            )
            next_q_values = [
                q_values.get((agent_id, step["next_state_key"], action), 0)
                for action in range(step["n_actions"])
            ]
            target = step["reward"] + (
                0 if step["done"] else gamma * max(next_q_values)
            )
            q_values[key] = (1 - alpha) * q_values.get(key, 0) + alpha * target
            n_updates[key] += 1
    return q_values, n_updates


def assert_q_table(df, expected_q: dict, expected_n_updates: dict) -> None:
    """Assert that ``df`` matches the expected Q-table. Its columns must be the keys, then ``q`` and ``n_updates``."""
    rows = df.collect()
    assert len(rows) == len(expected_q)
    assert {tuple(row[:-2]): row.n_updates for row in rows} == expected_n_updates
    assert {tuple(row[:-2]): row.q for row in rows} == pytest.approx(
        expected_q, rel=1e-11, abs=1e-12
    )


def find_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}
