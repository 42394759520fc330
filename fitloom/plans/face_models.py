"""Facial landmark models: training on augmentation pipeline output and batch inference with a user-supplied model."""

from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import to_matrix
from fitloom.functions.pictures import (
    block_means,
    decode_png,
    apply_transforms,
    map_transformed_images,
)
from fitloom.operators.least_squares import (
    TrainingSchedule,
    load_checkpoint,
    train_linear_layer,
)
from fitloom.plans.faces import (
    FACE_FOLDER,
    IDENTITY_TRANSFORM,
    affine,
    crop,
    load_cropped_faces,
    scale,
    write_augmented_samples,
)
from fitloom.plans.landmarks import (
    CROP_SIZE,
    N_PIXEL_FEATURES,
    N_POINTS,
    SEED,
    TRAIN_FOLDER,
    BatchModel,
    random_affine_params,
    predict_from_pixels,
    outputs_to_photo_points,
)
from fitloom.sources.photos import load_photos, with_image_size
from fitloom.sources.schemas import LANDMARK_LINES
from fitloom.storage import ensure_checkpoint_dir, next_version_path

# Affine transform applied to the second copy of each validation face.
TRIAL_TRANSFORM = {"angle": 8.0, "zoom": 1.0, "dx": 10, "dy": -10}
CROPS_PER_BATCH = 64
# With a low initial learning rate, the first epoch can score best on untransformed faces and be selected as the best
# checkpoint even though it still underfits transformed ones.
SAMPLE_SCHEDULE = TrainingSchedule(learning_rate=10.0, rate_growth=3.0)
_TRAINING_SCHEMA = "coords array<double>, block_means array<double>, split_name string"
_TRIAL_SCHEMA = "chain string, line_no bigint, moved boolean, file_name string, coords array<double>, error double"


def train_on_samples(
    spark: SparkSession,
    samples_dir: str,
    run_dir: str,
    schedule: TrainingSchedule = SAMPLE_SCHEDULE,
) -> Callable[[], BatchModel] | None:
    """Train a linear model to predict landmarks from the block means of the samples in ``samples_dir``.

    Metrics and checkpoints are written to the new directory ``run_dir``. Returns a model loader for the best saved
    checkpoint, or None if there are no training samples.
    """

    def to_features_and_labels(
        record_batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray]:
        features = to_matrix(record_batch["block_means"], N_PIXEL_FEATURES) / 127.5 - 1
        return features, to_matrix(record_batch["coords"], 2 * N_POINTS)

    samples = spark.read.schema(_TRAINING_SCHEMA).parquet(samples_dir)
    if not train_linear_layer(
        samples,
        to_features_and_labels,
        N_PIXEL_FEATURES,
        2 * N_POINTS,
        run_dir,
        schedule,
    ):
        return None
    weights, bias = load_checkpoint(spark, run_dir)
    return lambda: lambda batch: batch @ weights + bias


def landmark_augmented_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    epochs: int = TrainingSchedule.epochs,
) -> DataFrame:
    """Train with and without random affine augmentation, and evaluate both models on original and transformed faces.

    Each pipeline (``chain`` is 'plain' or 'affine') writes its samples, metrics and checkpoints to its own directory.
    The 'errors' directory holds each model's mean squared error on original and on transformed faces.

    Returns both models' predicted ``coords`` for every validation face, both original and transformed (``moved``), in
    the coordinates of the input image. The result is empty if there are no training samples.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    run_dir = next_version_path(
        spark, out_dir or f"{checkpoint_dir}/augmentation-{uuid4().hex}"
    )
    annotations = spark.read.schema(LANDMARK_LINES).parquet(
        f"{data_dir}/landmark_lines.parquet"
    )
    faces = load_cropped_faces(annotations, load_photos(spark, data_dir, TRAIN_FOLDER))
    moved = F.col("moved")
    schedule = replace(SAMPLE_SCHEDULE, epochs=epochs)
    val_faces = (
        faces.filter(F.col("split_name") == "val")
        .withColumn("moved", F.explode(F.lit([False, True])))
        .transform(
            affine,
            *(
                F.when(moved, value).otherwise(IDENTITY_TRANSFORM[name])
                for name, value in TRIAL_TRANSFORM.items()
            ),
        )
        .withColumn(
            "thumbnail",
            map_transformed_images(
                "array<double>", lambda pixels: block_means(pixels).ravel()
            ),
        )
        .select(
            "line_no", "moved", "file_name", "thumbnail", F.col("coords").alias("truth")
        )
        .checkpoint()
    )

    squared_errors = F.zip_with(
        "coords", "truth", lambda predicted, actual: (predicted - actual) ** 2
    )
    mse = F.aggregate(squared_errors, F.lit(0.0), lambda acc, x: acc + x) / (
        2 * N_POINTS
    )
    results = spark.createDataFrame([], _TRIAL_SCHEMA).limit(0)
    for pipeline, affine_params in (
        ("plain", {}),
        ("affine", random_affine_params(seed)),
    ):
        write_augmented_samples(faces, affine_params, f"{run_dir}/{pipeline}/samples")
        if load_model := train_on_samples(
            spark, f"{run_dir}/{pipeline}/samples", f"{run_dir}/{pipeline}", schedule
        ):
            scored = val_faces.withColumns(
                {
                    "chain": F.lit(pipeline),
                    "coords": predict_from_pixels("thumbnail", load_model),
                }
            )
            results = results.union(
                scored.withColumn("error", mse).select(*results.columns)
            )
    results = results.checkpoint()
    errors = results.groupBy("chain", "moved").agg(
        F.count("*").alias("n_faces"), F.avg("error").alias("error")
    )
    errors.write.parquet(f"{run_dir}/errors")
    return results.drop("error")


def predict_from_images(
    load_model: Callable[[], BatchModel], batch_size: int = CROPS_PER_BATCH
) -> Column:
    """Return the model's flattened outputs for each sample's transformed image, or null if the photo is unreadable.

    The model receives batches of equally sized images in channels-first (NCHW) layout, normalised to [-1, 1].
    ``load_model`` runs once per task, so it may load a large network. Decoding and inference run in the same Python
    worker, so decoded pixels are never transferred between processes.
    """

    @F.arrow_udf("array<double>")
    def predict_udf(
        arrow_batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        model = load_model()
        samples = (
            sample for arrow_batch in arrow_batches for sample in zip(*arrow_batch)
        )
        photos = (
            (decode_png(content.as_py()), transforms) for content, transforms in samples
        )
        images = (
            None if photo is None else apply_transforms(photo, transforms.as_py())
            for photo, transforms in photos
        )
        while batch := list(islice(images, batch_size)):
            valid_images = [
                image.transpose(2, 0, 1) for image in batch if image is not None
            ]
            outputs = iter(
                np.asarray(model(np.stack(valid_images) / np.float32(127.5) - 1), float)
                if valid_images
                else ()
            )
            flat_outputs = [
                None if image is None else next(outputs).ravel() for image in batch
            ]
            yield pa.array(flat_outputs, pa.list_(pa.float64()))

    return predict_udf("content", "edits")


def folding_model() -> BatchModel:
    """Return a stub model for testing inference without a network. It sums its inputs round-robin into its outputs."""

    def predict(crops: np.ndarray) -> np.ndarray:
        output_indices = np.arange(crops[0].size) % (2 * N_POINTS)
        return (
            np.stack([np.bincount(output_indices, pixels.ravel()) for pixels in crops])
            + CROP_SIZE / 2
        )

    return predict


def landmark_photo_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    photo_dir: str | None = None,
    load_model: Callable[[], BatchModel] = folding_model,
    batch_size: int = CROPS_PER_BATCH,
) -> DataFrame:
    """Run the given model on the full 128-pixel crop of each face photo and map the landmarks to photo coordinates.

    Reads the stored face photos, or the files under ``photo_dir`` if given; no annotations are required. Writes
    'unreadable_photos' and 'predictions' (the input to ``landmarks.submit``) to the run directory. Returns the
    flattened ``coords`` for each readable photo.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    run_dir = next_version_path(
        spark, out_dir or f"{checkpoint_dir}/photo-scores-{uuid4().hex}"
    )
    scored = (
        with_image_size(load_photos(spark, data_dir, FACE_FOLDER, photo_dir))
        .withColumn("size", F.struct("width", "height"))
        .transform(scale)
        .transform(crop)
        .withColumn("outputs", predict_from_images(load_model, batch_size))
        .select(
            "file_path", "size.*", outputs_to_photo_points("outputs").alias("points")
        )
        .checkpoint()
    )
    scored.filter(F.col("width").isNull()).select("file_path").write.parquet(
        f"{run_dir}/unreadable_photos"
    )
    predictions = scored.filter(F.col("width").isNotNull())
    predictions.select("file_path", "points").write.parquet(f"{run_dir}/predictions")
    coords = F.flatten(
        F.transform("points", lambda point: F.array(point["x"], point["y"]))
    )
    return predictions.select("file_path", "width", "height", coords.alias("coords"))
