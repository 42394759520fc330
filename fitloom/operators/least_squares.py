"""Least-squares training of a multi-output linear layer, with validation, metrics logging and checkpointing.

The squared error and its gradient depend on the data only through sums of products. Spark aggregates these sufficient
statistics for both splits in a single pass, so each epoch is an exact full-batch step with exact losses and no rescan.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.arrays import sum_batches, to_list_array
from fitloom.storage import (
    MARK_SUCCESS,
    SUCCESS_MARKER,
    latest_version_path,
    glob_paths,
    next_version_path,
)

METRICS_SCHEMA = "epoch_no int, train_loss double, val_loss double"
# One row per input feature, holding its weight for each output. The last row is the bias.
_CHECKPOINT_SCHEMA = "input_no bigint, weights array<double>"
_ROWS_PER_PRODUCT = 256


@dataclass(frozen=True)
class TrainingSchedule:
    """Epoch count and learning rate schedule. The rate grows each epoch, moving from strong to weak regularization."""

    epochs: int = 4
    learning_rate: float = 1.0
    rate_growth: float = 10.0


class _SufficientStatistics:
    """Sums of products for one split. The last input is the constant 1 for the bias term."""

    def __init__(self, flat_stats: np.ndarray, n_inputs: int) -> None:
        self.input_products, self.cross_products = np.hsplit(
            flat_stats[:-1].reshape(n_inputs + 1, -1), [n_inputs + 1]
        )
        self.target_squares, self.n_examples = flat_stats[-1], int(
            self.input_products[-1, -1]
        )

    def loss(self, weights: np.ndarray) -> float:
        squared_error = (
            np.vdot(weights, self.input_products @ weights - 2 * self.cross_products)
            + self.target_squares
        )
        return float(squared_error / (self.n_examples * weights.shape[1]))


def train_linear_layer(
    df: DataFrame,
    extract_examples: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    n_inputs: int,
    n_outputs: int,
    run_dir: str,
    schedule: TrainingSchedule,
) -> bool:
    """Train on rows whose ``split_name`` is 'train' and select the best checkpoint on the 'val' rows.

    ``extract_examples`` converts a record batch to an input matrix and a target matrix. Weights are initialized to
    predict the training mean, and each epoch takes one implicit gradient step, which is stable at any learning rate.
    Losses are written to ``run_dir/metrics``, one row per epoch. A new checkpoint is saved only when the validation
    loss strictly improves; the training loss is used instead if there are no validation examples.

    Return False if there are no training examples. Raise FileExistsError if ``run_dir`` contains a previous run.
    """
    spark = df.sparkSession
    if glob_paths(spark, f"{run_dir}/{{checkpoint,metrics}}"):
        raise FileExistsError(f"{run_dir} holds an earlier run")

    def compute_split_stats(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros((2, (n_inputs + 1) * (n_inputs + 1 + n_outputs) + 1))
        for flat_stats, split_name in zip(sums, ("train", "val")):
            split = batch.filter(pc.equal(batch["split_name"], split_name))
            for start in range(0, len(split), _ROWS_PER_PRODUCT):
                inputs, targets = extract_examples(
                    split[start : start + _ROWS_PER_PRODUCT]
                )
                augmented = np.hstack([inputs, np.ones((len(inputs), 1)), targets])
                flat_stats[:-1] += (augmented[:, : n_inputs + 1].T @ augmented).ravel()
                flat_stats[-1] += np.square(targets, dtype=float).sum()
        return sums

    totals = sum_batches(df, compute_split_stats)
    if totals is None:
        return False
    train_stats, val_stats = (
        _SufficientStatistics(flat_stats, n_inputs)
        for flat_stats in totals.reshape(2, -1)
    )
    if train_stats.n_examples == 0:
        return False

    hessian = train_stats.input_products / train_stats.n_examples
    rhs = train_stats.cross_products / train_stats.n_examples
    damping = np.diag(np.r_[np.ones(n_inputs), 0.0])
    weights = np.vstack([np.zeros((n_inputs, n_outputs)), rhs[-1]])
    best_loss = math.inf
    metrics = []
    for epoch in range(schedule.epochs):
        learning_rate = schedule.learning_rate * schedule.rate_growth**epoch
        weights = weights + np.linalg.solve(
            hessian + damping / learning_rate, rhs - hessian @ weights
        )
        train_loss = train_stats.loss(weights)
        val_loss = val_stats.loss(weights) if val_stats.n_examples else train_loss

        metrics.append(
            {"epoch_no": epoch, "train_loss": train_loss, "val_loss": val_loss}
        )
        if val_loss < best_loss:
            best_loss = val_loss
            layer = spark.createDataFrame(
                pa.table(
                    {"input_no": range(n_inputs + 1), "weights": to_list_array(weights)}
                )
            )
            layer.coalesce(1).write.options(**MARK_SUCCESS).parquet(
                next_version_path(spark, f"{run_dir}/checkpoint")
            )
    spark.createDataFrame(pa.Table.from_pylist(metrics), METRICS_SCHEMA).coalesce(
        1
    ).write.parquet(f"{run_dir}/metrics")
    return True


def load_checkpoint(spark: SparkSession, run_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Load the weight matrix and bias from a run's latest complete checkpoint, which holds its best epoch."""
    path = latest_version_path(spark, f"{run_dir}/checkpoint", SUCCESS_MARKER)
    layer = (
        spark.read.schema(_CHECKPOINT_SCHEMA)
        .parquet(path)
        .toArrow()
        .sort_by("input_no")
    )
    matrix = np.stack(layer["weights"].to_numpy())
    return matrix[:-1], matrix[-1]
