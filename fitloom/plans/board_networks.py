"""Train value networks for k-in-a-row games on transitions replayed from ``board_moves``.

Each board, player and architecture has its own network: one-hot input planes, one ReLU hidden layer, and one output
per cell. A dueling network (Wang et al., ICML 2016) has an additional output for the state value.

Transitions are randomly assigned to shards of bounded size. In each epoch, every shard trains a replica of its network
against targets from the epoch's initial weights, and Spark averages the replicas (federated averaging; McMahan et al.,
AISTATS 2017). Transitions are shuffled once, and weights stay in DataFrames throughout.

Two game rules are built in rather than learned from the log: transitions are augmented with board reflections and
rotations, and the target value of an occupied cell is the illegal-move penalty.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.skew import broadcast_if_small
from fitloom.plans.boards import (
    BOARD_KEYS,
    FREE_MARK,
    ILLEGAL_REWARD,
    O_MARK,
    REWARD_SCALE,
    X_MARK,
    build_player_transitions,
    replay_games,
)
from fitloom.sources.schemas import BOARD_MOVES
from fitloom.storage import ensure_checkpoint_dir, next_version_path

POOL_KEYS = [*BOARD_KEYS, "player"]
NETWORK_KEYS = [*POOL_KEYS, "architecture"]
_MAX_BROADCAST_NETWORKS = 1000
_OCCUPIED_CELL_VALUE = ILLEGAL_REWARD / REWARD_SCALE
_PLANE_MARKS = np.frombuffer((X_MARK + O_MARK + FREE_MARK).encode(), np.uint8)


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters."""

    epochs: int = 4
    hidden_size: int = 64
    batch_size: int = 128
    steps_per_epoch: int = 600
    learning_rate: float = 1e-3
    gamma: float = 0.5
    taken_weight: float = 0.001
    weight_decay: float = 1.0
    shard_rows: int = 20_000
    seed: int = 0


class _Shard:
    """One row of packed transitions, decoded into NumPy arrays."""

    def __init__(self, row: dict[str, pa.Scalar]) -> None:
        self.actions, rewards, self.done = (
            np.asarray(row[name].values) for name in ("actions", "rewards", "done")
        )
        self.rewards = rewards / REWARD_SCALE
        self.shape = (row["n_rows"].as_py(), row["n_cols"].as_py())
        self.planes, self.next_planes = (
            self._planes(row[name].as_py()) for name in ("boards", "next_boards")
        )

    def _planes(self, state_keys: bytes) -> np.ndarray:
        marks = np.frombuffer(state_keys, np.uint8).reshape(len(self.actions), 1, -1)
        return (marks == _PLANE_MARKS[:, None]).reshape(len(marks), -1)

    def symmetries(self) -> list[np.ndarray]:
        """Return the cell permutation for each reflection and rotation of the board."""
        grid = np.arange(np.prod(self.shape)).reshape(self.shape)
        grids = [grid, grid.T] if len(set(self.shape)) == 1 else [grid]
        return [
            grid[::row_step, ::col_step].ravel()
            for grid in grids
            for row_step in (1, -1)
            for col_step in (1, -1)
        ]


class ValueNetwork:
    """A Q-network whose layers are views of the flat ``weights``. If ``None``, seeded weights give Q-values of 0."""

    def __init__(
        self,
        n_cells: int,
        dueling: bool,
        weights: np.ndarray | None,
        config: TrainingConfig,
    ) -> None:
        # Fixed linear map from outputs to Q-values: value + advantage - mean advantage if dueling, else the identity.
        self.combine = (
            np.vstack([np.eye(n_cells) - 1 / n_cells, np.ones(n_cells)])
            if dueling
            else np.eye(n_cells)
        )
        first_layer_size = len(_PLANE_MARKS) * n_cells * config.hidden_size
        if weights is None:
            first_layer = np.random.default_rng(config.seed).normal(
                0, 0.25 / np.sqrt(n_cells), first_layer_size
            )
            weights = np.r_[
                first_layer, np.zeros(config.hidden_size * len(self.combine))
            ]
        self.weights = np.array(weights)
        self.first = self.weights[:first_layer_size].reshape(-1, config.hidden_size)
        self.second = self.weights[first_layer_size:].reshape(config.hidden_size, -1)

    def forward(self, planes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and Q-values. The planes sum to a constant, so no bias terms are needed."""
        hidden = np.maximum(planes @ self.first, 0)
        return hidden, hidden @ (self.second @ self.combine)

    def targets(self, shard: _Shard, gamma: float) -> np.ndarray:
        """Return the TD targets: the reward plus the discounted maximum Q-value over the next state's free cells."""
        q_values = self.forward(shard.next_planes)[1]
        max_q = q_values.max(
            axis=1,
            where=shard.next_planes[:, -q_values.shape[1] :],
            initial=_OCCUPIED_CELL_VALUE,
        )
        return shard.rewards + gamma * ~shard.done * max_q

    def gradient(
        self,
        planes: np.ndarray,
        actions: np.ndarray,
        targets: np.ndarray,
        occupied_weight: float = 0.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the TD errors and the gradient of the loss: half their MSE plus a weighted term for occupied cells."""
        hidden, q_values = self.forward(planes)
        action_indices = np.arange(len(actions)), actions
        grad_q = (
            occupied_weight
            * (1 - planes[:, -q_values.shape[1] :])
            * (q_values - _OCCUPIED_CELL_VALUE)
        )
        grad_q[action_indices] = errors = q_values[action_indices] - targets
        grad_output = grad_q @ self.combine.T / len(errors)
        grad_hidden = grad_output @ self.second.T * (hidden > 0)
        return errors, np.concatenate(
            [(planes.T @ grad_hidden).ravel(), (hidden.T @ grad_output).ravel()]
        )

    def fit(self, shard: _Shard, config: TrainingConfig) -> float:
        """Train with Adam (Kingma and Ba, 2015) for enough full passes over the shard to reach ``steps_per_epoch``.

        The learning rate decays linearly toward 0 over the epoch. Returns the mean absolute error during training.
        """
        targets = self.targets(shard, config.gamma)
        symmetries = shard.symmetries()
        batches = [
            slice(start, start + config.batch_size)
            for start in range(0, len(targets), config.batch_size)
        ]
        n_passes = -(-config.steps_per_epoch // len(batches))
        rng = np.random.default_rng(config.seed)
        planes_3d = shard.planes.reshape(len(targets), len(_PLANE_MARKS), -1)
        m = 0.0
        v = 0.0
        total_error = 0.0
        for step, batch in enumerate(batches * n_passes, 1):
            permutation = symmetries[rng.integers(len(symmetries))]
            actions = np.argsort(permutation)[shard.actions[batch]]
            planes = (
                planes_3d[batch, :, permutation].reshape(len(actions), -1).astype(float)
            )
            errors, gradient = self.gradient(
                planes, actions, targets[batch], config.taken_weight
            )
            m = 0.9 * m + 0.1 * gradient
            v = 0.999 * v + 0.001 * gradient**2
            lr = config.learning_rate * (1 - step / (len(batches) * n_passes + 1))
            self.weights *= 1 - lr * config.weight_decay
            self.weights -= (
                lr
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
                * m
                / (np.sqrt(v) + 1e-8)
            )
            total_error += np.abs(errors).sum()
        return total_error / (len(targets) * n_passes)


def _map_shards(
    pairs: DataFrame,
    keys: list[str],
    config: TrainingConfig,
    func: Callable[[ValueNetwork, _Shard], np.ndarray],
) -> DataFrame:
    """Apply ``func`` to each network-shard pair, returning the keys, the shard size ``n`` and the ``result``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                shard = _Shard(row)
                n_cells = row["n_rows"].as_py() * row["n_cols"].as_py()
                weights = row["weights"].values if row["weights"].is_valid else None
                result = func(
                    ValueNetwork(
                        n_cells,
                        row["architecture"].as_py() == "dueling",
                        weights,
                        config,
                    ),
                    shard,
                )
                outputs = {"n": [len(shard.actions)], "result": [result]}
                yield pa.record_batch(
                    {name: batch[name][i : i + 1] for name in keys} | outputs
                )

    return pairs.mapInArrow(
        process_batches,
        f"{pairs.select(*keys).schema.toDDL()}, n bigint, result array<double>",
    )


def build_replay_shards(transitions: DataFrame, config: TrainingConfig) -> DataFrame:
    """Pack each player's transitions, split by ``held_out``, into one row of arrays per randomly ordered shard."""
    ensure_checkpoint_dir(transitions.sparkSession)
    keys = [*POOL_KEYS, "held_out"]
    fields = ["state_key", "action_no", "reward", "next_state_key", "done"]
    row_hash = F.xxhash64(F.lit(f"replay:{config.seed}"), "game_id", "move_no")
    rows = (
        transitions.filter(F.col("action_no").isNotNull())
        .select(*keys, *fields, row_hash.alias("draw"))
        .checkpoint()
    )
    n_shards = F.ceil(F.count("*") / config.shard_rows)
    shard_counts, _ = broadcast_if_small(
        rows.groupBy(*keys).agg(n_shards.alias("n_shards"))
    )
    # Set the partition count explicitly, or AQE would coalesce shards that are small but expensive to train on.
    n_partitions = int(
        transitions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        rows.join(shard_counts, keys)
        .withColumn("shard_no", F.pmod("draw", "n_shards"))
        .repartition(n_partitions, *keys, "shard_no")
        .groupBy(*keys, "shard_no")
        .agg(F.sort_array(F.collect_list(F.struct("draw", *fields))).alias("shard"))
        .select(
            *keys,
            F.array_join("shard.state_key", "").cast("binary").alias("boards"),
            F.array_join("shard.next_state_key", "")
            .cast("binary")
            .alias("next_boards"),
            F.col("shard.action_no").alias("actions"),
            F.col("shard.reward").alias("rewards"),
            F.col("shard.done").alias("done"),
        )
        .checkpoint()
    )


def train(shards: DataFrame, config: TrainingConfig) -> DataFrame:
    """Train every network and return its ``weights``, training transition count and training MAE for each epoch."""

    def train_replica(network: ValueNetwork, shard: _Shard) -> np.ndarray:
        return np.r_[network.fit(shard, config), network.weights]

    train_shards = shards.filter(~F.col("held_out"))
    pairs = train_shards.withColumn(
        "architecture", F.explode(F.lit(["plain", "dueling"]))
    )
    pairs = pairs.withColumn("weights", F.lit(None).cast("array<double>"))
    epoch_results = []
    for epoch_no in range(config.epochs):
        if epoch_results:
            # Broadcast the networks when there are few enough, to avoid shuffling the shards.
            latest, _ = broadcast_if_small(
                epoch_results[-1].select(*NETWORK_KEYS, "weights"),
                _MAX_BROADCAST_NETWORKS,
            )
            pairs = train_shards.join(latest, POOL_KEYS)
        averaged = (
            _map_shards(pairs, NETWORK_KEYS, config, train_replica)
            .select(*NETWORK_KEYS, "n", F.posexplode("result").alias("slot", "value"))
            .groupBy(*NETWORK_KEYS, "slot")
            .agg(
                F.sum("n").alias("n_trained"),
                (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"),
            )
            .groupBy(*NETWORK_KEYS, "n_trained")
            .agg(
                F.sort_array(F.collect_list(F.struct("slot", "mean")))["mean"].alias(
                    "means"
                )
            )
            .select(
                *NETWORK_KEYS,
                F.lit(epoch_no).alias("epoch_no"),
                "n_trained",
                F.col("means")[0].alias("train_mae"),
                F.slice("means", 2, F.array_size("means") - 1).alias("weights"),
            )
        )
        epoch_results.append(averaged.checkpoint())
    return reduce(DataFrame.unionByName, epoch_results)


def evaluate_networks(
    networks: DataFrame, shards: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Evaluate every saved epoch on the held-out transitions in a single pass.

    ``test_mae`` is the mean absolute TD error, ``legal_share`` is the fraction of greedy actions that are legal, and
    ``win_share`` is the fraction of logged winning moves that match the highest-valued legal action.
    """

    def score_shard(network: ValueNetwork, shard: _Shard) -> np.ndarray:
        q_values = network.forward(shard.planes)[1]
        row_indices = np.arange(len(shard.actions))
        legal_mask = shard.planes[:, -q_values.shape[1] :]
        is_win = shard.rewards > 0
        error = np.abs(
            q_values[row_indices, shard.actions] - network.targets(shard, config.gamma)
        ).sum()
        matched_wins = is_win & (
            np.where(legal_mask, q_values, -np.inf).argmax(axis=1) == shard.actions
        )
        return np.array(
            [
                error,
                legal_mask[row_indices, q_values.argmax(axis=1)].sum(),
                is_win.sum(),
                matched_wins.sum(),
            ]
        )

    epoch_keys = [*NETWORK_KEYS, "epoch_no"]
    candidates, _ = broadcast_if_small(networks, _MAX_BROADCAST_NETWORKS)
    total_error, n_legal, n_wins, n_matched_wins = (
        F.sum(F.col("result")[i]) for i in range(4)
    )
    scores = (
        _map_shards(
            shards.filter(F.col("held_out")).join(candidates, POOL_KEYS),
            epoch_keys,
            config,
            score_shard,
        )
        .groupBy(*epoch_keys)
        .agg(
            F.sum("n").alias("n_tested"),
            (total_error / F.sum("n")).alias("test_mae"),
            (n_legal / F.sum("n")).alias("legal_share"),
            F.try_divide(n_matched_wins, n_wins).alias("win_share"),
        )
    )
    return (
        networks.drop("weights")
        .join(scores, epoch_keys, "left")
        .fillna({"n_tested": 0})
    )


def board_network_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int = TrainingConfig.epochs,
    learning_rate: float = TrainingConfig.learning_rate,
    shard_rows: int = TrainingConfig.shard_rows,
) -> DataFrame:
    """Train plain and dueling value networks for both players on self-play, and score every epoch on the test games.

    The weights of every network and epoch are saved.
    """
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/networks-{uuid4().hex}"
    )
    config = TrainingConfig(
        epochs=epochs, learning_rate=learning_rate, shard_rows=shard_rows
    )
    games = replay_games(
        spark.read.schema(BOARD_MOVES).parquet(f"{data_dir}/board_moves.parquet")
    )
    shards = build_replay_shards(
        build_player_transitions(games).withColumn(
            "held_out", F.col("agent_side") != 0
        ),
        config,
    )

    networks = train(shards, config)
    networks.write.parquet(f"{run_dir}/networks")
    return evaluate_networks(
        spark.read.schema(networks.schema).parquet(f"{run_dir}/networks"),
        shards,
        config,
    )
