"""Learn action values from logged episodes for many learners at once. Used by the blackjack, agent and board jobs.

``QLearning`` replays tabular Q-learning (Watkins, 1989) exactly, in log order. ``run_value_iteration`` and
``solve_by_backward_induction`` do value iteration, which is independent of log order. Both approaches solve a small
learner in a single task, with one shuffle in total, and keep a large learner distributed.

In addition to its learner's keys, each logged step has:

- ``state_key, action_no, reward``
- ``next_state_key``, null for a terminal step
- ``next_actions``, the number of actions available in the next state. Actions that were never logged have value 0;
  pass 0 to exclude them.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import to_list_array, to_matrix
from fitloom.operators.ordering import with_running_sums
from fitloom.operators.skew import broadcast_if_small
from fitloom.storage import ensure_checkpoint_dir

SLICE_ROWS = 2_000_000
PARALLEL_PASSES = 16
MAX_TASK_EDGES = 1_000_000
# Value iteration expects steps aggregated by the learner keys and these columns, with ``n_steps`` and ``reward_sum``.
EDGE_COLUMNS = ["state_key", "action_no", "next_state_key", "next_actions"]

_STATE_ACTION_KEYS = ["state_key", "action_no"]
# Relative and absolute tolerance. A slice's initial values have converged once no correction exceeds it.
_CONVERGENCE_TOLERANCE = 1e-14
_SWEEPS_PER_CHECKPOINT = 4

logger = logging.getLogger(__name__)


def split_by_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into learners with at most ``max_rows`` rows and larger ones (None if absent). Keys must not be null."""
    row_counts = df.groupBy(*keys).count()
    large_keys, no_large_keys = broadcast_if_small(
        row_counts.filter(F.col("count") > max_rows).drop("count")
    )
    if no_large_keys:
        return df, None
    return df.join(large_keys, list(keys), "left_anti"), df.join(
        large_keys, list(keys), "left_semi"
    )


class _StateIndex:
    """In-memory index of one learner's state-action pairs, in which each state's pairs are contiguous.

    For row i of ``transitions``, ``pairs[i]`` is its pair index, and the pairs of its next state span
    ``next_starts[i]`` to ``next_stops[i]`` (exclusive). ``floors[i]`` is 0 if some of that state's ``next_actions``
    have no pair, and so keep their initial value, and negative infinity otherwise. ``extra_pairs`` holds the pair
    indices of the rows of ``extra``.
    """

    def __init__(self, transitions: pa.Table, extra: pa.Table | None = None) -> None:
        tables = [transitions, extra] if extra else [transitions]
        keys = [table["state_key"] for table in tables] + [
            transitions["next_state_key"]
        ]
        encoded = pa.concat_arrays(
            [column.combine_chunks() for column in keys]
        ).dictionary_encode()
        states, next_states = np.split(
            encoded.indices.fill_null(-1).to_numpy().astype(np.int64),
            [-len(transitions)],
        )
        actions = np.concatenate([table["action_no"].to_numpy() for table in tables])

        _, first_rows, pair_ids = np.unique(
            (states << 32) + actions, return_index=True, return_inverse=True
        )
        self.pair_states = states[first_rows]
        self.n_pairs = len(first_rows)
        self.pair_columns = {
            "state_key": encoded.dictionary.take(self.pair_states),
            "action_no": pa.array(actions[first_rows], pa.int32()),
        }
        self.pairs, self.extra_pairs = np.split(pair_ids, [len(transitions)])
        self.next_starts = np.searchsorted(self.pair_states, next_states, side="left")
        self.next_stops = np.searchsorted(self.pair_states, next_states, side="right")
        has_untried = (
            self.next_stops - self.next_starts
            < transitions["next_actions"].fill_null(0).to_numpy()
        )
        self.floors = np.where(has_untried, 0.0, -np.inf)


def _update_sequentially(
    q: list[float], steps: pa.Table, index: _StateIndex, alpha: float, gamma: float
) -> list[float]:
    """Apply the Q-learning updates in order for a single hyperparameter setting and return the Q-values."""
    rewards = steps["reward"].to_numpy()
    overwrites = steps["overwrite"].to_numpy()
    columns = (
        index.pairs,
        rewards,
        index.next_starts,
        index.next_stops,
        index.floors,
        overwrites,
    )
    for pair, reward, start, stop, floor, overwrite in zip(*map(memoryview, columns)):
        target = reward + gamma * max(floor, *q[start:stop]) if start < stop else reward
        q[pair] = target if overwrite else q[pair] + alpha * (target - q[pair])
    return q


def _schedule_update_batches(index: _StateIndex) -> list[np.ndarray]:
    """Group steps into batches that match sequential execution when each batch does all reads before any writes.

    A step is scheduled after the last write to its own pair and to its next state, and no earlier than the last read
    of its state.
    """
    terminal_state = index.n_pairs
    states = np.searchsorted(index.pair_states, index.pair_states)[index.pairs]
    next_states = np.where(
        index.next_starts < index.next_stops, index.next_starts, terminal_state
    )
    pair_written_at, state_written_at, state_read_at = (
        [0] * (terminal_state + 1) for _ in range(3)
    )
    batch_nos = []
    for pair, state, next_state in zip(
        *map(memoryview, (index.pairs, states, next_states))
    ):
        batch_no = pair_written_at[pair] = max(
            pair_written_at[pair] + 1,
            state_written_at[next_state] + 1,
            state_read_at[state],
        )
        if batch_no > state_written_at[state]:
            state_written_at[state] = batch_no
        if batch_no > state_read_at[next_state]:
            state_read_at[next_state] = batch_no
        batch_nos.append(batch_no)
    return np.split(np.argsort(batch_nos), np.cumsum(np.bincount(batch_nos))[1:-1])


def _update_in_batches(
    initial_q: np.ndarray,
    steps: pa.Table,
    index: _StateIndex,
    alphas: np.ndarray,
    gammas: np.ndarray,
) -> np.ndarray:
    """Apply the Q-learning updates in vectorized batches to a matrix with a row per pair and a column per setting."""
    rewards = steps["reward"].to_numpy()
    overwrites = steps["overwrite"].to_numpy()
    # Append a row of zeros to represent untried actions.
    q = np.vstack([initial_q, np.zeros(len(alphas))])
    starts = index.next_starts[:, None]
    stops = index.next_stops[:, None]
    next_pairs = starts + np.arange((stops - starts).max() + 1)
    padding = np.where(
        (index.floors[:, None] == 0) | (starts == stops), index.n_pairs, starts
    )
    next_pairs = np.where(next_pairs < stops, next_pairs, padding)
    for batch in _schedule_update_batches(index):
        pairs = index.pairs[batch]
        current = q[pairs]
        targets = rewards[batch, None] + gammas * q[next_pairs[batch]].max(axis=1)
        q[pairs] = np.where(
            overwrites[batch, None], targets, current + alphas * (targets - current)
        )
    return q[:-1]


@dataclass(frozen=True)
class QLearning:
    """Learn one Q-table per value of ``keys``, for every (learning rate, discount factor) setting at once.

    Steps are sorted by ``order`` and deduplicated on the key and order columns, none of which may be null. If a step's
    ``overwrite`` is true, the Q-value is set to its target instead of being moved toward it.

    Each update depends on the previous ones, so a history is replayed sequentially within a task. No task receives
    more than ``slice_rows`` steps, however. A longer history is split into slices that are replayed in parallel, each
    from an estimate of its initial values, and the estimates are corrected until they match the final values of the
    preceding slices (the parareal algorithm of Lions, Maday and Turinici, 2001).

    A pair's final value is linear in its own initial value, so one correction propagates through the whole history,
    leaving only the influence of successor states. Episodes that never revisit a state therefore converge in as many
    passes as an episode has steps, regardless of history length. The slices are shuffled and persisted once, and each
    pass replays only those whose initial values changed. Slices that have not converged after ``parallel_passes`` are
    finished sequentially, so each slice is replayed at most ``parallel_passes + 1`` times. The slice size affects only
    floating-point rounding.
    """

    keys: Sequence[str]
    order: Sequence[str]
    alphas: Sequence[float]
    gammas: Sequence[float]
    slice_rows: int = SLICE_ROWS
    parallel_passes: int = PARALLEL_PASSES

    def replay(self, steps: DataFrame, prior_q: DataFrame | None = None) -> DataFrame:
        """Return the keys and ``state_key, action_no, q, n_updates`` of every pair updated by ``steps``.

        ``q`` has one entry per setting. Learning resumes from ``prior_q``, an earlier result, or else starts at 0.
        """
        projected = steps.select(
            *self.keys, *self.order, *EDGE_COLUMNS, "reward", "overwrite"
        )
        small, large = split_by_size(projected, self.keys, self.slice_rows)
        learned = self._fold(small, self._reachable(prior_q, small), self.keys).filter(
            F.col("n_new") > 0
        )
        if large is not None:
            learned = learned.unionByName(
                self._fold_in_slices(large, self._reachable(prior_q, large))
            )
        return learned.select(
            *self.keys,
            *_STATE_ACTION_KEYS,
            "q",
            (F.col("n_updates") + F.col("n_new")).alias("n_updates"),
        )

    def _states(self, steps: DataFrame, *extra_keys: str) -> DataFrame:
        """Return the distinct states that the steps read or write."""
        states = steps.select(
            *self.keys,
            *extra_keys,
            F.explode(F.array("state_key", "next_state_key")).alias("state_key"),
        )
        return states.filter(F.col("state_key").isNotNull()).distinct()

    def _reachable(
        self, prior_q: DataFrame | None, steps: DataFrame
    ) -> DataFrame | None:
        """Filter the Q-table to the states that the steps reference, so only those rows are sent to their task."""
        if prior_q is None:
            return None
        return prior_q.join(self._states(steps), [*self.keys, "state_key"], "left_semi")

    def _fold(
        self,
        steps: DataFrame,
        initial_values: DataFrame | None,
        group_keys: Sequence[str],
        traced: bool = False,
    ) -> DataFrame:
        """Replay each group's steps. If ``traced``, also return each pair's initial value and the fraction retained."""
        order = self.order
        alphas = np.array(self.alphas, dtype=float)
        gammas = np.array(self.gammas, dtype=float)

        def replay_group(
            key: tuple, group_steps: pa.Table, group_values: pa.Table | None
        ) -> pa.Table:
            group_steps = group_steps.sort_by([(name, "ascending") for name in order])
            differs = [
                pc.not_equal(group_steps[name][1:], group_steps[name][:-1]).to_numpy()
                for name in order
            ]
            history = group_steps.filter(np.r_[True, np.logical_or.reduce(differs)])
            index = _StateIndex(history, group_values)

            initial_q = np.zeros((index.n_pairs, len(alphas)))
            n_prior_updates = np.zeros(index.n_pairs, np.int64)
            if group_values:
                initial_q[index.extra_pairs] = to_matrix(group_values["q"], len(alphas))
                n_prior_updates[index.extra_pairs] = group_values[
                    "n_updates"
                ].to_numpy()
            if len(alphas) == 1:
                q = _update_sequentially(
                    initial_q[:, 0].tolist(),
                    history,
                    index,
                    alphas.item(),
                    gammas.item(),
                )
                final_q = np.array(q)[:, None]
            else:
                final_q = _update_in_batches(initial_q, history, index, alphas, gammas)

            n_new = np.bincount(index.pairs, minlength=index.n_pairs)
            output = {
                name: pa.repeat(value, index.n_pairs)
                for name, value in zip(group_keys, key)
            }
            output |= {
                **index.pair_columns,
                "q": to_list_array(final_q),
                "n_updates": n_prior_updates,
                "n_new": n_new,
            }
            if traced:
                retained = (1 - alphas) ** n_new[:, None]
                retained[index.pairs[history["overwrite"].to_numpy()]] = 0
                output |= {
                    "opened": to_list_array(initial_q),
                    "retained": to_list_array(retained),
                }
            return pa.table(output)

        def replay_group_from_zero(key: tuple, group_steps: pa.Table) -> pa.Table:
            return replay_group(key, group_steps, None)

        schema = steps.select(*group_keys).schema.toDDL()
        schema += ", state_key string, action_no int, q array<double>, n_updates bigint, n_new bigint"
        schema += ", opened array<double>, retained array<double>" if traced else ""
        if initial_values is None:
            return steps.groupBy(*group_keys).applyInArrow(
                replay_group_from_zero, schema
            )
        # Alias the columns to avoid ambiguous references, since both sides may derive from the same DataFrame.
        columns = [*group_keys, *_STATE_ACTION_KEYS, "q", "n_updates"]
        aliased_values = initial_values.select(*columns).toDF(*columns)
        return (
            steps.groupBy(*group_keys)
            .cogroup(aliased_values.groupBy(*group_keys))
            .applyInArrow(replay_group, schema)
        )

    def _fold_in_slices(self, steps: DataFrame, prior_q: DataFrame | None) -> DataFrame:
        ensure_checkpoint_dir(steps.sparkSession)
        pair_keys = [*self.keys, *_STATE_ACTION_KEYS]
        slice_keys = [*self.keys, "slice_no"]
        numbered = with_running_sums(
            steps.dropDuplicates([*self.keys, *self.order]),
            self.keys,
            self.order,
            {"n": F.lit(1)},
        )
        sliced = numbered.select(
            *steps.columns,
            F.floor((F.col("n") - 1) / self.slice_rows).alias("slice_no"),
        )
        # Persist rather than checkpoint to preserve the partitioning. A lost partition is recomputed from the numbered
        # steps, which are checkpointed.
        n_partitions = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sliced = (
            sliced.repartition(n_partitions, *slice_keys)
            .sortWithinPartitions(*slice_keys, *self.order)
            .persist()
        )

        defaults = {
            "q": F.array_repeat(F.lit(0.0), len(self.alphas)),
            "n_updates": F.lit(0).cast("bigint"),
        }
        pairs = sliced.select(*pair_keys).distinct().withColumns(defaults)
        if prior_q is not None:
            pairs = pairs.join(prior_q, pair_keys, "left_anti").unionByName(
                prior_q.select(*pairs.columns)
            )
        estimates = self._states(sliced, "slice_no").join(
            pairs, [*self.keys, "state_key"]
        )

        pending = sliced
        reused = None
        initial_values = estimates
        for pass_no in count(1):
            replayed = self._fold(
                pending, initial_values, slice_keys, traced=True
            ).withColumnRenamed("q", "closed")
            estimates = self._corrected(
                replayed if reused is None else replayed.unionByName(reused)
            ).checkpoint()
            changed = estimates.filter(~F.col("settled")).select(*slice_keys).distinct()
            if pass_no >= self.parallel_passes:
                changed = changed.groupBy(*self.keys).agg(
                    F.min("slice_no").alias("slice_no")
                )
            changed, all_converged = broadcast_if_small(changed)
            if all_converged:
                break
            logger.info(
                "after pass %d, %d slices are folded again", pass_no, changed.count()
            )
            pending, initial_values = (
                df.join(changed, slice_keys, "left_semi") for df in (sliced, estimates)
            )
            reused = estimates.join(changed, slice_keys, "left_anti").drop(
                "q", "settled"
            )
        sliced.unpersist()

        final_values = estimates.groupBy(*pair_keys).agg(
            F.max_by("closed", "slice_no").alias("q"),
            F.max("n_updates").alias("n_updates"),
            F.sum("n_new").alias("n_new"),
        )
        return final_values.filter(F.col("n_new") > 0)

    def _corrected(self, replayed: DataFrame) -> DataFrame:
        """Add the corrected initial values ``q`` and the convergence flag ``settled`` for each slice and pair."""
        pair_keys = [*self.keys, *_STATE_ACTION_KEYS]
        n_settings = len(self.alphas)
        trace_cols = ("opened", "closed", "retained")

        def apply_corrections(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            carry = None
            for batch in batches:
                initial_q, final_q, retained = (
                    to_matrix(batch[name], n_settings) for name in trace_cols
                )
                corrected_q = initial_q.copy()
                for row, has_previous in enumerate(batch["continues"].to_pylist()):
                    if has_previous:
                        corrected_q[row] = carry
                    carry = (
                        final_q[row]
                        + retained[row] * (corrected_q[row] - initial_q[row])
                        if has_previous
                        else final_q[row]
                    )
                converged = np.isclose(
                    corrected_q,
                    initial_q,
                    rtol=_CONVERGENCE_TOLERANCE,
                    atol=_CONVERGENCE_TOLERANCE,
                    equal_nan=True,
                ).all(axis=1)
                passthrough = batch.drop_columns("continues")
                yield passthrough.append_column(
                    "q", to_list_array(corrected_q)
                ).append_column("settled", pa.array(converged))

        has_previous = (
            F.row_number().over(Window.partitionBy(*pair_keys).orderBy("slice_no")) > 1
        )
        ordered = replayed.withColumn("continues", has_previous).sortWithinPartitions(
            *pair_keys, "slice_no"
        )
        return ordered.mapInArrow(
            apply_corrections,
            f"{replayed.schema.toDDL()}, q array<double>, settled boolean",
        )


def run_value_iteration(
    edges: DataFrame,
    keys: Sequence[str],
    gamma: float,
    n_sweeps: int,
    max_task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Return ``q`` and ``n_steps`` for every logged pair after ``n_sweeps`` synchronous Bellman updates from 0.

    The steps are pre-aggregated into ``edges`` (see EDGE_COLUMNS), so the cost scales with the size of the state graph
    rather than the length of the log. Graphs with more than ``max_task_edges`` edges are solved with distributed joins.
    """
    if n_sweeps < 1:
        raise ValueError("at least one sweep is needed")
    ensure_checkpoint_dir(edges.sparkSession)
    small, large = split_by_size(edges.checkpoint(), keys, max_task_edges)
    solved = _solve_in_tasks(small, keys, gamma, n_sweeps)
    if large is None:
        return solved
    values = _bellman_backup(large, None, keys, gamma)
    for sweep in range(1, n_sweeps):
        values = _bellman_backup(
            large,
            values if sweep % _SWEEPS_PER_CHECKPOINT else values.checkpoint(),
            keys,
            gamma,
        )
    return solved.unionByName(values)


def solve_by_backward_induction(
    edges: DataFrame,
    keys: Sequence[str],
    gamma: float,
    depth: Column,
    max_task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Return the fixed point of the Bellman update, for graphs in which every step increases ``depth`` by one.

    Large graphs are partitioned by depth and solved from the deepest layer up, so each edge is read and joined once.
    """
    spark = edges.sparkSession
    layers_path = f"{ensure_checkpoint_dir(spark)}/layers-{uuid4().hex}"
    small, large = split_by_size(edges.checkpoint(), keys, max_task_edges)
    solved = _solve_in_tasks(small, keys, gamma, n_sweeps=None)
    if large is None:
        return solved
    large.withColumn("depth", depth).write.partitionBy("depth").parquet(layers_path)
    layers = spark.read.parquet(layers_path)
    layer_values = None
    for (level,) in sorted(layers.select("depth").distinct().collect(), reverse=True):
        layer_values = _bellman_backup(
            layers.filter(F.col("depth") == level), layer_values, keys, gamma
        ).checkpoint()
        solved = solved.unionByName(layer_values)
    return solved


def _bellman_backup(
    edges: DataFrame, values: DataFrame | None, keys: Sequence[str], gamma: float
) -> DataFrame:
    """Apply one Bellman update to the pairs in ``edges`` by joining them with ``values``."""
    next_value = F.lit(0.0)
    if values is not None:
        by_state = values.groupBy(*keys, F.col("state_key").alias("next_state_key"))
        state_values = by_state.agg(
            F.max("q").alias("best"), F.count("*").alias("n_logged")
        )
        # Spark cannot split a skewed join while one side is still partitioned by the join key, so repartition it.
        edges = edges.join(
            state_values.repartition(F.xxhash64(*keys, "next_state_key")),
            [*keys, "next_state_key"],
            "left",
        )
        all_logged = F.col("n_logged") >= F.col("next_actions")
        next_value = F.when(all_logged, F.col("best")).otherwise(
            F.greatest("best", F.lit(0.0))
        )
    q = F.sum(
        F.col("reward_sum") + float(gamma) * F.col("n_steps") * next_value
    ) / F.sum("n_steps")
    return edges.groupBy(*keys, *_STATE_ACTION_KEYS).agg(
        q.alias("q"), F.sum("n_steps").alias("n_steps")
    )


def _solve_in_tasks(
    edges: DataFrame, keys: Sequence[str], gamma: float, n_sweeps: int | None
) -> DataFrame:
    """Run value iteration in memory on each learner's graph. If ``n_sweeps`` is None, iterate until convergence."""

    def solve_group(key: tuple, graph: pa.Table) -> pa.Table:
        index = _StateIndex(graph)
        weights = graph["n_steps"].to_numpy()
        n_steps = np.bincount(index.pairs, weights)
        rewards = np.bincount(index.pairs, graph["reward_sum"].to_numpy())
        has_successor = index.next_starts < index.next_stops
        _, state_starts = np.unique(index.pair_states, return_index=True)
        pairs = index.pairs[has_successor]
        successors = np.searchsorted(state_starts, index.next_starts[has_successor])
        weights = weights[has_successor]
        floors = index.floors[has_successor]

        q = np.zeros(index.n_pairs)
        for _ in range(n_sweeps or index.n_pairs):
            next_values = np.maximum(
                np.maximum.reduceat(q, state_starts)[successors], floors
            )
            previous_q = q
            q = (
                rewards
                + gamma * np.bincount(pairs, weights * next_values, index.n_pairs)
            ) / n_steps
            if np.array_equal(previous_q, q):
                break
        key_columns = {
            name: pa.repeat(value, index.n_pairs) for name, value in zip(keys, key)
        }
        return pa.table(
            {
                **key_columns,
                **index.pair_columns,
                "q": q,
                "n_steps": n_steps.astype(np.int64),
            }
        )

    schema = f"{edges.select(*keys).schema.toDDL()}, state_key string, action_no int, q double, n_steps bigint"
    return edges.groupBy(*keys).applyInArrow(solve_group, schema)
