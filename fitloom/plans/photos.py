"""Photo jobs: query the ``image_files`` listing and crop network inputs from the image files.

Annotations are joined to photos and crop geometry is computed in Spark; Python code only decodes and resamples images.
"""

from collections.abc import Iterable
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import all_finite
from fitloom.functions.pictures import (
    block_means,
    make_transform,
    encode_png,
    map_transformed_images,
)
from fitloom.operators.skew import broadcast_if_small
from fitloom.plans.faces import FACE_FOLDER, crop, scale
from fitloom.plans.landmarks import N_PIXEL_FEATURES
from fitloom.plans.plates import (
    bounding_box,
    clip_negative,
    crop_size,
    is_strictly_convex,
    order_corners,
    parse_plate_annotations,
)
from fitloom.sources.photos import load_photos, with_image_size
from fitloom.sources.schemas import IMAGE_FILES, PLATE_DETECTIONS, PLATE_MARKS
from fitloom.storage import ensure_checkpoint_dir, next_version_path

THUMBNAIL_SIDE = 8
STORED_CHANNELS = ("blue", "green", "red")
PLATE_WIDTH, PLATE_HEIGHT = 320, 64
# Outlines can extend arbitrarily far outside the photo, so those with longer sides are rectified at a lower resolution.
_MAX_RECTIFIED_SIDE = 2560


def normalize_channels(
    df: DataFrame, names: Iterable[str], mean: float = 0.5, std: float = 0.5
) -> DataFrame:
    """Normalize pixel values for network input, by default mapping [0, 255] to [-1, 1]. Values are not clipped.

    Columns missing from ``df`` are skipped. Use as ``df.transform(normalize_channels, ["red"])``.
    """
    return df.withColumns(
        {name: (F.col(name) / 255 - mean) / std for name in names if name in df.columns}
    )


def image_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pixel of each complete thumbnail, with RGB values normalized to [-1, 1]."""
    pixel_no = F.col("pixel_no")
    channels = {
        name: F.get("pixels", len(STORED_CHANNELS) * pixel_no + idx)
        for idx, name in enumerate(STORED_CHANNELS)
    }
    return (
        spark.read.schema(IMAGE_FILES)
        .parquet(f"{data_dir}/image_files.parquet")
        .filter(all_finite(F.col("pixels"), N_PIXEL_FEATURES))
        .withColumn(
            "pixel_no", F.explode(F.sequence(F.lit(0), F.lit(THUMBNAIL_SIDE**2 - 1)))
        )
        .withColumns(
            {
                "row_i": (pixel_no / THUMBNAIL_SIDE).cast("int"),
                "col_j": pixel_no % THUMBNAIL_SIDE,
                **channels,
            }
        )
        .transform(normalize_channels, STORED_CHANNELS)
        .select("file_path", "row_i", "col_j", "red", "green", "blue")
    )


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list the files under ``folder`` whose names match ``pattern``, using the ``image_files`` schema.

    File contents are not read, so ``width``, ``height`` and ``pixels`` are null.
    """
    return (
        spark.read.format("binaryFile")
        .load(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
        .select(
            F.col("path").alias("file_path"),
            F.col("length").alias("byte_size"),
            F.lit(None).cast("int").alias("width"),
            F.lit(None).cast("int").alias("height"),
            F.lit(None).cast("array<smallint>").alias("pixels"),
            F.col("modificationTime").alias("modified_at"),
        )
    )


def image_folder_counts(
    spark: SparkSession, data_dir: str, photo_dir: str | None = None, pattern: str = "*"
) -> DataFrame:
    """Count files, bytes and photos with known dimensions per folder. Subfolders are counted separately.

    Uses the files under ``photo_dir`` that match ``pattern`` if ``photo_dir`` is set, otherwise the stored listing.
    """
    if photo_dir:
        files = list_files(spark, photo_dir, pattern)
    else:
        files = spark.read.schema(IMAGE_FILES).parquet(
            f"{data_dir}/image_files.parquet"
        )
    return files.groupBy(
        F.regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("folder")
    ).agg(
        F.count("*").alias("n_files"),
        F.sum("byte_size").alias("total_bytes"),
        F.count_if((F.col("width") > 0) & (F.col("height") > 0)).alias("n_readable"),
    )


def photo_prefix_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each detection's photo to the first listed file with the same path, ignoring the extension.

    Prefixes end in a dot, so each listed path has only one candidate prefix per dot and the lookup is an equi-join.
    """
    prefixes = (
        spark.read.schema(PLATE_DETECTIONS)
        .parquet(f"{data_dir}/plate_detections.parquet")
        .filter(F.col("file_path").contains("."))
        .select(F.regexp_extract("file_path", r"(?s)\A.*\.", 0).alias("prefix"))
        .distinct()
    )
    matches = (
        spark.read.schema(IMAGE_FILES)
        .parquet(f"{data_dir}/image_files.parquet")
        .filter(F.col("file_path").contains("."))
        .withColumn("parts", F.split("file_path", r"\."))
        .withColumn(
            "n_parts", F.explode(F.sequence(F.lit(1), F.array_size("parts") - 1))
        )
        .groupBy(
            F.concat(
                F.array_join(F.slice("parts", 1, F.col("n_parts")), "."), F.lit(".")
            ).alias("prefix")
        )
        .agg(F.count("*").alias("n_matches"), F.min("file_path").alias("first_path"))
    )
    return prefixes.join(matches, "prefix", "left").fillna({"n_matches": 0})


def _with_resize_edit(first: Column) -> Column:
    """Return the transform ``first`` followed by a resize to 320x64 (bicubic to upscale, averaging to downscale)."""
    width, height = first["width"], first["height"]
    interpolation = F.when(width < PLATE_WIDTH, "cubic").otherwise("averaged")
    scale_matrix = [(width / PLATE_WIDTH, 0, 0), (0, height / PLATE_HEIGHT, 0)]
    return F.array(
        first, make_transform(scale_matrix, PLATE_WIDTH, PLATE_HEIGHT, interpolation)
    )


def with_crop_edits(plates: DataFrame) -> DataFrame:
    """Add the ``box_edits`` and ``quad_edits`` transforms from ``bbox``, the ordered ``quad`` and the photo size.

    The box crop is clipped to the photo, and is null if empty. The rectified crop is padded with black outside the
    photo, and is null unless the quad is strictly convex. Both are extracted at their native size before resizing.
    """
    limits = enumerate(["width", "height"] * 2)
    left, top, right, bottom = (
        F.least(F.greatest(F.col("bbox")[idx], F.lit(0)), limit)
        for idx, limit in limits
    )
    box_transform = make_transform(
        [(1, 0, left), (0, 1, top)], right - left, bottom - top
    )

    # Homography from the unit square to the quad (Heckbert, 1989).
    (x0, x1, x2, x3), (y0, y1, y2, y3) = (
        [F.col("quad")[i][axis].cast("double") for i in range(4)] for axis in "xy"
    )
    skew_x = x0 - x1 + x2 - x3
    skew_y = y0 - y1 + y2 - y3
    det = (x1 - x2) * (y3 - y2) - (x3 - x2) * (y1 - y2)
    perspective_terms = {
        "_g": F.try_divide(skew_x * (y3 - y2) - (x3 - x2) * skew_y, det),
        "_h": F.try_divide((x1 - x2) * skew_y - skew_x * (y1 - y2), det),
    }
    g, h = map(F.col, perspective_terms)
    homography = [
        (x1 - x0 + g * x1, x3 - x0 + h * x3, x0),
        (y1 - y0 + g * y1, y3 - y0 + h * y3, y0),
        (g, h, 1),
    ]
    width, height = (
        F.least(side, F.lit(_MAX_RECTIFIED_SIDE))
        for side in ("crop_width", "crop_height")
    )
    inverse_map = [
        (x_coef / width, y_coef / height, offset)
        for x_coef, y_coef, offset in homography
    ]
    transforms = {
        "box_edits": F.when((left < right) & (top < bottom), box_transform),
        "quad_edits": F.when(
            is_strictly_convex(F.col("quad")),
            make_transform(inverse_map, width, height, "on_black"),
        ),
    }
    return (
        plates.select("*", *crop_size(F.col("quad")))
        .withColumns(perspective_terms)
        .withColumns(transforms)
        .withColumns(
            {
                name: F.when(F.col(name).isNotNull(), _with_resize_edit(F.col(name)))
                for name in transforms
            }
        )
        .drop("crop_width", "crop_height", *perspective_terms)
    )


def build_annotated_crops(annotations: DataFrame) -> DataFrame:
    """Explode annotations with ``plates`` and photo size into two rows per plate, each with ``kind`` and ``edits``."""
    transforms_by_kind = F.create_map(
        F.lit("box"), "box_edits", F.lit("quad"), "quad_edits"
    )
    return (
        annotations.select(
            *(name for name in annotations.columns if name != "plates"),
            F.inline("plates"),
        )
        .withColumn("outline", clip_negative("outline"))
        .withColumns(
            {
                "bbox": bounding_box(F.col("outline")),
                "quad": order_corners(F.col("outline")),
            }
        )
        .transform(with_crop_edits)
        .select("*", F.explode(transforms_by_kind).alias("kind", "edits"))
        .drop("box_edits", "quad_edits")
    )


def photo_crop_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    photo_dir: str | None = None,
) -> DataFrame:
    """Export network inputs as PNG: 128x128 center crops of faces, and 320x64 box and rectified crops of plates.

    Reads the files under ``photo_dir`` if set, otherwise the stored photos. Face rows use -1 for ``mark_id`` and
    ``plate_no``, and include their scale and margins. The run directory also lists unreadable photos and skipped plate
    crops with the reason for each. Returns each crop's ``block_means``: the mean RGB values of every 16x16 pixel
    block, in row-major order.
    """
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/crops-{uuid4().hex}"
    )
    raw_annotations = spark.read.schema(PLATE_MARKS).parquet(
        f"{data_dir}/plate_marks.parquet"
    )
    annotations, _ = broadcast_if_small(
        parse_plate_annotations(raw_annotations)
        .select("mark_id", "file_path", "plates")
        .dropna()
    )
    photos = load_photos(spark, data_dir, photo_dir=photo_dir)
    key_cols = ["file_path", "kind", "mark_id", "plate_no"]

    def encode_crop(pixels: np.ndarray) -> dict:
        return {
            "content": encode_png(pixels),
            "block_means": block_means(pixels).ravel(),
        }

    face_key = {"kind": F.lit("face"), "mark_id": F.lit(-1), "plate_no": F.lit(-1)}
    faces = (
        with_image_size(photos.filter(F.col("file_path").startswith(FACE_FOLDER)))
        .transform(scale)
        .transform(crop)
    )
    crops = (
        build_annotated_crops(with_image_size(photos.join(annotations, "file_path")))
        .unionByName(faces.withColumns(face_key), allowMissingColumns=True)
        .withColumn(
            "crop",
            F.explode(
                F.array(
                    map_transformed_images(
                        "content binary, block_means array<double>", encode_crop
                    )
                )
            ),
        )
        .filter(F.col("crop").isNotNull())
        .select(*key_cols, "scale_coef", "margin_x", "margin_y", "crop.*")
    )
    crops.write.partitionBy("kind").parquet(f"{run_dir}/crops")
    exported = spark.read.schema(crops.schema).parquet(f"{run_dir}/crops")

    photo_status = (
        with_image_size(photos)
        .select("file_path", F.col("width").isNotNull().alias("readable"))
        .checkpoint()
    )
    photo_status.filter(~F.col("readable")).select("file_path").write.parquet(
        f"{run_dir}/unreadable_photos"
    )
    reason = (
        F.when(F.col("readable").isNull(), "no_photo")
        .when(~F.col("readable"), "unreadable_photo")
        .when(F.col("kind") == "box", "empty_box")
        .otherwise("not_convex")
    )
    plates = annotations.withColumn("plate_no", F.explode("plates.plate_no"))
    missing = plates.withColumn("kind", F.explode(F.lit(["box", "quad"]))).join(
        exported, key_cols, "left_anti"
    )
    skipped_crops = missing.join(photo_status, "file_path", "left").select(
        *key_cols, reason.alias("reason")
    )
    skipped_crops.write.parquet(f"{run_dir}/crops_left_out")
    return exported.select(*key_cols, "block_means")
