"""Jobs that support neural network training: batch assignment, per-epoch metrics and checkpoint selection."""

import math
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.ordering import positional_split, with_running_sums
from fitloom.sources.schemas import FEATURE_VECTORS, LOSS_LOG
from fitloom.storage import ensure_checkpoint_dir, glob_paths

SEED = 1234
BATCH_SIZE = 256


def shuffled_batches(
    spark: SparkSession, data_dir: str, seed: int = SEED, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split the vectors 80/20 by id, shuffle the training rows into full batches and batch the rest in order.

    Rows in an incomplete final training batch get a null ``batch_no`` and ``slot``. Rows are shuffled by a hash of
    the seed and their id, which, unlike ``rand()``, is deterministic across partitionings and retries.
    """
    ids = (
        spark.read.schema(FEATURE_VECTORS)
        .parquet(f"{data_dir}/feature_vectors.parquet")
        .select("vec_id")
    )
    is_train = F.col("split_name") == "train"
    split = ids.withColumn("split_name", positional_split(ids, "vec_id"))
    shuffled = split.withColumn(
        "draw", F.when(is_train, F.xxhash64(F.lit(f"batches:{seed}"), "vec_id"))
    )
    numbered = with_running_sums(
        shuffled, ["split_name"], ["draw", "vec_id"], {"rows": F.lit(1)}
    )

    row_index = F.col("rows") - 1
    batch_no = F.floor(row_index / batch_size)
    is_batched = ~is_train | (batch_no < F.floor(F.col("rows_total") / batch_size))
    return numbered.select(
        "vec_id",
        "split_name",
        F.when(is_batched, batch_no).alias("batch_no"),
        F.when(is_batched, row_index % batch_size).cast("int").alias("slot"),
    )


def compute_epoch_metrics(loss_log: DataFrame) -> DataFrame:
    """Compute the batch count and mean loss of each phase, per training run and epoch.

    A restarted run logs epochs again, so only the latest entry for each batch is used. ``train_loss`` and ``val_loss``
    are unweighted means over batches, as a training loop reports them; ``val_sample_loss`` is weighted by batch size.
    A phase's means are null if any of its losses is null or non-finite.
    """
    batches = loss_log.groupBy("training_id", "epoch_no", "phase", "batch_no").agg(
        F.max_by("batch_size", "entry_id").alias("batch_size"),
        F.max_by("loss", "entry_id").cast("double").alias("loss"),
    )
    loss = F.col("loss")
    is_train = F.col("phase") == "train"
    is_val = F.col("phase") == "val"
    is_invalid = loss.isNull() | ~(F.abs(loss) < math.inf)
    train_is_finite = F.count_if(is_train & is_invalid) == 0
    val_is_finite = F.count_if(is_val & is_invalid) == 0
    val_size = F.when(is_val, F.col("batch_size"))
    return batches.groupBy("training_id", "epoch_no").agg(
        F.count_if(is_train).alias("train_batches"),
        F.count_if(is_val).alias("val_batches"),
        F.when(train_is_finite, F.avg(F.when(is_train, loss))).alias("train_loss"),
        F.when(val_is_finite, F.avg(F.when(is_val, loss))).alias("val_loss"),
        F.when(
            val_is_finite, F.try_divide(F.sum(loss * val_size), F.sum(val_size))
        ).alias("val_sample_loss"),
    )


def epoch_losses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each epoch's current mean training and validation loss, and append new epochs to the metrics table.

    The table records each epoch once, with the values it had when first seen, so the job is idempotent.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/epochs-{uuid4().hex}"
    path = f"{out_dir}/metrics"
    loss_log = spark.read.schema(LOSS_LOG).parquet(f"{data_dir}/loss_log.parquet")
    new_epochs = epochs = compute_epoch_metrics(loss_log).checkpoint()
    if glob_paths(spark, path):
        existing_epochs = spark.read.schema(epochs.schema).parquet(path)
        new_epochs = epochs.join(
            existing_epochs, ["training_id", "epoch_no"], "left_anti"
        )
    new_epochs.write.mode("append").parquet(path)
    return epochs


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each training run's earliest epoch with the lowest validation loss, or null if no epoch has one."""
    epochs = compute_epoch_metrics(
        spark.read.schema(LOSS_LOG).parquet(f"{data_dir}/loss_log.parquet")
    )
    best = F.min(
        F.when(F.col("val_loss").isNotNull(), F.struct("val_loss", "epoch_no"))
    )
    return epochs.groupBy("training_id").agg(
        F.count("*").alias("n_epochs"),
        best["epoch_no"].alias("best_epoch"),
        best["val_loss"].alias("best_loss"),
    )
