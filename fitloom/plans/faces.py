"""Face landmark jobs that read source photos, and composable transforms for building training samples.

A sample holds its photo in ``content``, its current ``width`` and ``height``, and optionally its flattened landmark
``coords``. Each transform updates the landmarks immediately and appends the matching image operation to ``edits``, so
the photo is decoded only once regardless of the number of transforms::

    samples.transform(scale).transform(crop).transform(flip, F.col("flipped")).transform(normalize)

Pixels are located at integer coordinates, with (0, 0) at the top left.
"""

from collections.abc import Callable, Mapping
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.pictures import (
    block_means,
    make_transform,
    map_transformed_images,
)
from fitloom.operators.least_squares import (
    TrainingSchedule,
    load_checkpoint,
    train_linear_layer,
)
from fitloom.operators.ordering import positional_split
from fitloom.plans.landmarks import (
    ANNOTATIONS,
    CROP_SIZE,
    N_PIXEL_FEATURES,
    N_POINTS,
    REQUESTS,
    SEED,
    TEST_FOLDER,
    TRAIN_FOLDER,
    random_affine_params,
    landmark_examples,
    parse_annotations,
    predicted_points,
    read_numbered_lines,
    submit,
    deterministic_uniform,
)
from fitloom.sources.photos import load_photos, read_photos, with_image_size
from fitloom.sources.schemas import LANDMARK_LINES
from fitloom.storage import ensure_checkpoint_dir, next_version_path

FACE_FOLDER = "faces/"
IDENTITY_TRANSFORM = {"angle": 0.0, "zoom": 1.0, "dx": 0, "dy": 0, "flipped": False}


def _apply_transform(
    samples: DataFrame,
    image_transform: Column,
    map_point: Callable[[Column, Column], tuple],
) -> DataFrame:
    """Append ``image_transform`` to ``edits``, update the image size, and apply ``map_point`` to any landmarks."""

    def transform_coordinate(value: Column, index: Column) -> Column:
        new_x = map_point(value, F.get("coords", index + 1))[0]
        new_y = map_point(F.get("coords", index - 1), value)[1]
        return F.when(index % 2 == 0, new_x).otherwise(new_y).cast("double")

    updates = {
        "edits": (
            F.array_append("edits", image_transform)
            if "edits" in samples.columns
            else F.array(image_transform)
        ),
        "width": image_transform["width"],
        "height": image_transform["height"],
    }
    if "coords" in samples.columns:
        updates["coords"] = F.transform("coords", transform_coordinate)
    return samples.withColumns(updates)


def scale(samples: DataFrame, side: int = CROP_SIZE) -> DataFrame:
    """Resize the shorter side to ``side`` by area averaging. Adds ``scale_coef`` and its inverse ``pixel_span``."""
    shorter = F.least("width", "height")
    coef = F.col("scale_coef")
    span = F.col("pixel_span")
    width, height = (
        F.rint(F.col(name) * float(side) / shorter) for name in ("width", "height")
    )
    with_scale = samples.withColumns(
        {"scale_coef": side / shorter, "pixel_span": shorter / side}
    )
    resize = make_transform([(span, 0, 0), (0, span, 0)], width, height, "averaged")
    return _apply_transform(with_scale, resize, lambda x, y: (x * coef, y * coef))


def crop(samples: DataFrame, side: int = CROP_SIZE) -> DataFrame:
    """Crop the central square. Adds the left and top crop offsets as ``margin_x`` and ``margin_y``."""
    margins = {
        "margin_x": F.floor((F.col("width") - side) / 2),
        "margin_y": F.floor((F.col("height") - side) / 2),
    }
    left, top = map(F.col, margins)
    centre_crop = make_transform([(1, 0, left), (0, 1, top)], F.lit(side), F.lit(side))
    return _apply_transform(
        samples.withColumns(margins), centre_crop, lambda x, y: (x - left, y - top)
    )


def affine(
    samples: DataFrame, angle: Column, zoom: Column, dx: Column, dy: Column
) -> DataFrame:
    """Rotate anticlockwise by ``angle`` degrees and zoom about the centre, then translate. Pads with grey."""
    centre_x = F.floor(F.col("width") / 2)
    centre_y = F.floor(F.col("height") / 2)
    cos, sin = F.col("_cos"), F.col("_sin")

    def map_point(x: Column, y: Column) -> tuple[Column, Column]:
        u, v = x - centre_x, y - centre_y
        return centre_x + cos * u + sin * v + dx, centre_y - sin * u + cos * v + dy

    a = cos / zoom**2
    b = sin / zoom**2
    target_x = centre_x + dx
    target_y = centre_y + dy
    inverse = [
        (a, -b, centre_x - a * target_x + b * target_y),
        (b, a, centre_y - b * target_x - a * target_y),
    ]
    with_trig = samples.withColumns(
        {"_cos": zoom * F.cos(F.radians(angle)), "_sin": zoom * F.sin(F.radians(angle))}
    )
    return _apply_transform(
        with_trig, make_transform(inverse, F.col("width"), F.col("height")), map_point
    ).drop("_cos", "_sin")


def flip(samples: DataFrame, flipped: Column) -> DataFrame:
    """Flip horizontally where ``flipped`` is true, mapping landmark x to ``width - x``. Landmark order is preserved."""
    sign = F.when(flipped, -1).otherwise(1)
    offset = F.when(flipped, F.col("width")).otherwise(0)
    mirror = make_transform(
        [(sign, 0, F.greatest(offset - 1, F.lit(0))), (0, 1, 0)],
        F.col("width"),
        F.col("height"),
    )
    return _apply_transform(samples, mirror, lambda x, y: (offset + sign * x, y))


def normalize(samples: DataFrame) -> DataFrame:
    """Apply the pending edits and replace the photo with ``pixels``: row-major RGB values from -1 to 1.

    Must be the last transform. Also adds ``block_means``, a thumbnail in the same layout that holds the mean of each
    16x16 block, from 0 to 255.
    """

    def to_model_input(pixels: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "pixels": pixels.ravel() / np.float32(127.5) - 1,
            "block_means": block_means(pixels).ravel(),
        }

    image_features = map_transformed_images(
        "pixels array<float>, block_means array<double>", to_model_input
    )
    return (
        samples.withColumn("content", image_features)
        .select("*", "content.*")
        .drop("content", "edits")
    )


def load_cropped_faces(lines: DataFrame, photos: DataFrame) -> DataFrame:
    """Return every annotated face with a readable photo, split 80/20 by line number, scaled and cropped."""
    annotation_lines = lines.filter(
        (F.col("source_file") == ANNOTATIONS) & (F.col("line_no") > 0)
    )
    return (
        parse_annotations(lines)
        .filter(F.col("status") == "ok")
        .join(with_image_size(photos), "file_path")
        .filter(F.col("width").isNotNull())
        .withColumn("split_name", positional_split(annotation_lines, "line_no"))
        .transform(scale)
        .transform(crop)
    )


def write_augmented_samples(
    faces: DataFrame, augmentations: Mapping[str, Column], path: str
) -> DataFrame:
    """Augment the training split, write all splits to ``path``, and return the written samples.

    Parameters missing from ``augmentations`` default to their value in ``IDENTITY_TRANSFORM``.
    """
    is_train = F.col("split_name") == "train"
    params = {
        name: F.when(is_train, augmentations.get(name, default)).otherwise(default)
        for name, default in IDENTITY_TRANSFORM.items()
    }
    samples = (
        faces.withColumns(params)
        .transform(affine, F.col("angle"), F.col("zoom"), F.col("dx"), F.col("dy"))
        .transform(flip, F.col("flipped"))
        .transform(normalize)
        .select(
            "line_no",
            "file_name",
            "split_name",
            *params,
            "coords",
            "block_means",
            "pixels",
        )
    )
    samples.write.partitionBy("split_name").parquet(path)
    return (
        faces.sparkSession.read.schema(samples.schema)
        .parquet(path)
        .select(*samples.columns)
    )


def landmark_transform_chain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write every annotated face scaled and cropped, with random affine transforms and flips on the training split.

    Augmentation is deterministic for a given ``seed``. Returns the samples without the ``pixels`` column.
    """
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/face-samples-{uuid4().hex}"
    )
    lines = spark.read.schema(LANDMARK_LINES).parquet(
        f"{data_dir}/landmark_lines.parquet"
    )
    faces = load_cropped_faces(lines, load_photos(spark, data_dir, TRAIN_FOLDER))
    augmentations = random_affine_params(seed) | {
        "flipped": deterministic_uniform(seed, "flip") < 0.5
    }
    return write_augmented_samples(faces, augmentations, f"{run_dir}/samples").drop(
        "pixels"
    )


def landmark_folder_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_files: bool = False,
    epochs: int = TrainingSchedule.epochs,
    learning_rate: float = TrainingSchedule.learning_rate,
) -> DataFrame:
    """Train a landmark model on the annotated photos and write a submission for the requested test points.

    With ``raw_files``, ``data_dir`` holds train/landmarks.csv and test/test_points.csv, each next to an 'images'
    directory, instead of Parquet tables. The model is linear in the block means of the centre crop. The run directory
    holds the metrics, checkpoints, test predictions and submission, as well as the rejected lines, the unreadable
    photos and the status of every request.

    Returns integer coordinates in the original photo: all landmarks of each 'val' face, and the requested ones for
    'test'. The result is empty if there are no training samples.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    run_dir = next_version_path(
        spark, out_dir or f"{checkpoint_dir}/face-submission-{uuid4().hex}"
    )
    if raw_files:
        lines = read_numbered_lines(
            spark, f"{data_dir}/{{train/{ANNOTATIONS},test/{REQUESTS}}}"
        )
        photos = read_photos(spark, f"{data_dir}/train/images", TRAIN_FOLDER)
        photos = photos.unionByName(
            read_photos(spark, f"{data_dir}/test/images", TEST_FOLDER)
        )
    else:
        lines = spark.read.schema(LANDMARK_LINES).parquet(
            f"{data_dir}/landmark_lines.parquet"
        )
        photos = load_photos(spark, data_dir, FACE_FOLDER)

    # Downsample in the scan stage so that the join with the annotations only handles thumbnails.
    thumbnails = (
        with_image_size(photos)
        .transform(scale)
        .transform(crop)
        .withColumn(
            "pixels",
            map_transformed_images(
                "array<double>", lambda pixels: block_means(pixels).ravel()
            ),
        )
        .select(
            "file_path", "pixels", "scale_coef", "pixel_span", "margin_x", "margin_y"
        )
        .checkpoint()
    )
    is_readable = F.col("pixels").isNotNull()
    thumbnails.filter(~is_readable).select("file_path").write.parquet(
        f"{run_dir}/unreadable_photos"
    )

    annotation_lines = lines.filter(
        (F.col("source_file") == ANNOTATIONS) & (F.col("line_no") > 0)
    )
    annotated = (
        parse_annotations(lines)
        .join(thumbnails, "file_path", "left")
        .withColumn(
            "status",
            F.when((F.col("status") == "ok") & ~is_readable, "no_photo").otherwise(
                F.col("status")
            ),
        )
        .withColumn("split_name", positional_split(annotation_lines, "line_no"))
        .checkpoint()
    )
    rejected = annotated.filter(F.col("status") != "ok").select(
        "line_no", "file_name", "status"
    )
    rejected.write.parquet(f"{run_dir}/lines_left_out")

    samples = annotated.filter(F.col("status") == "ok").withColumn(
        "margins", F.array("margin_x", "margin_y")
    )
    examples = samples.select("split_name", "pixels", "coords", "scale_coef", "margins")
    schedule = TrainingSchedule(epochs, learning_rate)
    if not train_linear_layer(
        examples, landmark_examples, N_PIXEL_FEATURES, 2 * N_POINTS, run_dir, schedule
    ):
        return spark.createDataFrame(
            [], "split_name string, line_no bigint, file_name string, coords array<int>"
        )
    weights, bias = load_checkpoint(spark, run_dir)

    def load_model() -> Callable[[np.ndarray], np.ndarray]:
        return lambda batch: batch @ weights + bias

    test_faces = thumbnails.filter(
        is_readable & F.col("file_path").startswith(TEST_FOLDER)
    )
    submission = submit(
        lines,
        predicted_points(test_faces, load_model).select("file_path", "points"),
        run_dir,
    )
    flat_coords = F.flatten(
        F.transform("points", lambda point: F.array(point["x"], point["y"]))
    ).try_cast("array<int>")
    return (
        predicted_points(samples.filter(F.col("split_name") == "val"), load_model)
        .select("split_name", "line_no", "file_name", flat_coords.alias("coords"))
        .union(submission.select(F.lit("test"), "line_no", "file_name", "coords"))
    )
