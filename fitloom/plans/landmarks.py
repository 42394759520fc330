"""Face landmark jobs over ``landmark_lines``, ``landmark_preds`` and ``image_files``.

An annotation line holds a photo's file name and the x and y of its 971 points, separated by tabs. A request line holds
a file name and a JSON list of the 30 requested point indices. Model inputs are resized and centre-cropped to 128 by
128 pixels, so points are converted between photo coordinates and crop coordinates.

Points are shuffled as flat numeric arrays, which are up to eight times smaller than arrays of structs.

The jobs are defined in this order: loading, training data, submissions, model comparison, inference and training.
"""

from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import all_finite, to_list_array, to_matrix
from fitloom.operators.least_squares import (
    TrainingSchedule,
    load_checkpoint,
    train_linear_layer,
)
from fitloom.operators.ordering import positional_split, with_running_sums
from fitloom.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    repartition_small_scan,
)
from fitloom.sources.schemas import IMAGE_FILES, LANDMARK_LINES, LANDMARK_PREDS
from fitloom.storage import ensure_checkpoint_dir, next_version_path

N_POINTS = 971
N_REQUESTED_POINTS = 30
CROP_SIZE = 128
# A thumbnail is 8 by 8 pixels with three channels, each in the range 0 to 255.
N_PIXEL_FEATURES = 192
BATCH_SIZE = 256
SEED = 1234

ANNOTATIONS = "landmarks.csv"
REQUESTS = "test_points.csv"
TRAIN_FOLDER = "faces/train/images/"
TEST_FOLDER = "faces/test/images/"
SUBMISSION_COLUMNS = [
    f"Point_M{i}_{axis}" for i in range(N_REQUESTED_POINTS) for axis in "XY"
]

# A model maps a matrix of normalised pixels (one row per photo) to a matrix of flattened crop coordinates.
BatchModel = Callable[[np.ndarray], np.ndarray]

# Escape quotes by doubling and disable trimming, so delimiters, quotes, line breaks and outer whitespace round-trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TSV_OPTIONS = {**_CSV_OPTIONS, "sep": "\t", "lineSep": "\n", "multiLine": True}
# A cast would accept whitespace-padded numbers, so restrict the fields after the file name to digits and signs.
_NUMERIC_LINE_PATTERN = r"\A[^\t]*+[-+0-9\t]*+\z"
_JSON_INTEGER_PATTERN = r"[ \r\n]*+-?+(?:0|[1-9][0-9]*+)[ \r\n]*+"
_INTEGER_LIST_LINE_PATTERN = rf"\A[^\t]*+\t[ \r\n]*+\[(?:{_JSON_INTEGER_PATTERN}(?:,{_JSON_INTEGER_PATTERN})*+|[ \r\n]*+)\]\z"
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 500


def compute_crop_geometry(images: DataFrame) -> DataFrame:
    """Keep photos with a positive width and height, and add their resize and centre-crop parameters.

    ``scale_coef`` scales the shorter side to 128. Its inverse, ``pixel_span``, is stored separately because it is exact
    where dividing by ``scale_coef`` would round. ``margin_x`` and ``margin_y`` are the crop offsets, in scaled pixels.
    A crop coordinate is ``x * scale_coef - margin_x``, and the inverse transform is ``(x + margin_x) * pixel_span``.
    """
    short_side = F.least("width", "height")
    return images.filter((F.col("width") > 0) & (F.col("height") > 0)).withColumns(
        {
            "scale_coef": CROP_SIZE / short_side,
            "pixel_span": short_side / CROP_SIZE,
            "margin_x": F.floor(
                (F.rint(F.col("width") * float(CROP_SIZE) / short_side) - CROP_SIZE) / 2
            ).cast("double"),
            "margin_y": F.floor(
                (F.rint(F.col("height") * float(CROP_SIZE) / short_side) - CROP_SIZE)
                / 2
            ).cast("double"),
        }
    )


def _with_file_names(lines: DataFrame) -> DataFrame:
    """Add the ``stripped`` line, its first field ``file_name`` and ``file_path``; the last two are null if it is blank.

    Here and in the parsers, exploding a one-element array stops the optimiser from duplicating an expensive expression
    during predicate pushdown.
    """
    folder = F.when(F.col("source_file") == ANNOTATIONS, TRAIN_FOLDER).otherwise(
        TEST_FOLDER
    )
    return (
        lines.withColumn(
            "stripped", F.explode(F.array(F.btrim("line_text", F.lit(" \t\r\n"))))
        )
        .withColumn(
            "file_name", F.nullif(F.substring_index("stripped", "\t", 1), F.lit(""))
        )
        .withColumn("file_path", F.concat(folder, "file_name"))
    )


def parse_annotations(lines: DataFrame) -> DataFrame:
    """Parse the annotation lines after the header into ``line_no, file_name, file_path, status, coords``.

    The status is blank, bad_count, bad_number or ok. Only ok lines have ``coords``, a flat array of 16-bit x, y values.
    """
    n_coords = 2 * N_POINTS
    numbers = F.slice(F.split("stripped", "\t"), 2, n_coords + 1).try_cast(
        "array<smallint>"
    )
    status = (
        F.when(F.col("file_name").isNull(), "blank")
        .when(F.array_size("numbers") != n_coords, "bad_count")
        .when(
            F.col("stripped").rlike(_NUMERIC_LINE_PATTERN)
            & all_finite(F.col("numbers"), n_coords),
            "ok",
        )
        .otherwise("bad_number")
    )
    annotation_lines = lines.filter(
        (F.col("source_file") == ANNOTATIONS) & (F.col("line_no") > 0)
    )
    return (
        _with_file_names(repartition_small_scan(annotation_lines, "line_no"))
        .withColumn("numbers", F.explode(F.array(numbers)))
        .withColumn("status", F.explode(F.array(status)))
        .withColumn("coords", F.when(F.col("status") == "ok", F.col("numbers")))
        .select("line_no", "file_name", "file_path", "status", "coords")
    )


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse the request lines after the header into ``line_no, file_name, file_path, status, point_nos``.

    The status is blank, bad_list, bad_count, bad_index or ok. The list is validated against the JSON grammar and then
    parsed as JSON. It is never evaluated, so injected code is reported as bad_list.
    """
    entries = F.from_json(F.substring_index("stripped", "\t", -1), "array<double>")
    status = (
        F.when(F.col("file_name").isNull(), "blank")
        .when(F.col("entries").isNull(), "bad_list")
        .when(F.array_size("entries") != N_REQUESTED_POINTS, "bad_count")
        .when(
            (F.array_min("entries") < 0) | (F.array_max("entries") >= N_POINTS),
            "bad_index",
        )
        .otherwise("ok")
    )
    return (
        _with_file_names(
            lines.filter((F.col("source_file") == REQUESTS) & (F.col("line_no") > 0))
        )
        .withColumn(
            "entries",
            F.explode(
                F.array(
                    F.when(F.col("stripped").rlike(_INTEGER_LIST_LINE_PATTERN), entries)
                )
            ),
        )
        .withColumn("status", status)
        .withColumn(
            "point_nos",
            F.when(F.col("status") == "ok", F.col("entries")).cast("array<int>"),
        )
        .select("line_no", "file_name", "file_path", "status", "point_nos")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text files as ``line_no, source_file, line_text``, numbering each file's lines from 0.

    Large files are read in parallel splits. Each split's line offset is derived from the per-split line counts, so the
    text itself is never sorted. The splits are checkpointed because they depend on the number of live executors.
    """
    ensure_checkpoint_dir(spark)
    raw_lines = spark.read.text(path).select(
        F.col("value").alias("line_text"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    lines = raw_lines.checkpoint()
    n_lines_before = F.sum("n_lines").over(
        Window.partitionBy("file").orderBy("split")
    ) - F.col("n_lines")
    offsets, _ = broadcast_if_small(
        lines.groupBy("file", "split")
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("n_lines"))
        .select(
            "file", "split", (n_lines_before - F.col("first_row_id")).alias("shift")
        )
    )
    line_no = F.col("row_id") + F.col("shift")
    return lines.join(offsets, ["file", "split"]).select(
        line_no.alias("line_no"), "source_file", "line_text"
    )


def landmark_annotations_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    annotation_file: str | None = None,
) -> DataFrame:
    """Load the annotation file into a table of typed points, quarantining malformed lines and those with no photo.

    Reads ``annotation_file`` if given, otherwise a TSV export of the stored lines. The table is partitioned by
    ``status``. Returns each line's status and the bounding box of its points.
    """
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/annotations-{uuid4().hex}"
    )
    if annotation_file:
        lines = read_numbered_lines(spark, annotation_file).withColumn(
            "source_file", F.lit(ANNOTATIONS)
        )
    else:
        stored_lines = spark.read.schema(LANDMARK_LINES).parquet(
            f"{data_dir}/landmark_lines.parquet"
        )
        stored_lines.filter(F.col("source_file") == ANNOTATIONS).write.options(
            **_TSV_OPTIONS
        ).csv(f"{run_dir}/tsv")
        lines = (
            spark.read.schema(LANDMARK_LINES)
            .options(**_TSV_OPTIONS)
            .csv(f"{run_dir}/tsv")
        )
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")

    def get_point(offset: Column) -> Column:
        return F.struct(
            F.get("coords", offset).alias("x"), F.get("coords", offset + 1).alias("y")
        )

    is_image_missing = (F.col("status") == "ok") & F.col("is_listed").isNull()
    faces = (
        parse_annotations(lines)
        .join(
            images.select("file_path", F.lit(True).alias("is_listed")),
            "file_path",
            "left",
        )
        .withColumn(
            "points",
            F.transform(
                F.sequence(F.lit(0), F.array_size("coords") - 2, F.lit(2)), get_point
            ),
        )
        .select(
            "line_no",
            "file_name",
            F.when(is_image_missing, "no_image")
            .otherwise(F.col("status"))
            .alias("status"),
            F.array_min("points.x").cast("int").alias("x_min"),
            F.array_min("points.y").cast("int").alias("y_min"),
            F.array_max("points.x").cast("int").alias("x_max"),
            F.array_max("points.y").cast("int").alias("y_max"),
            "points",
        )
    )
    faces.write.partitionBy("status").parquet(f"{run_dir}/annotations")
    return (
        spark.read.schema(faces.schema)
        .parquet(f"{run_dir}/annotations")
        .select(*faces.columns)
        .drop("points")
    )


def point_requests_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the lists of requested point indices into a table partitioned by ``status``, without evaluating them."""
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/requests-{uuid4().hex}"
    )
    lines = spark.read.schema(LANDMARK_LINES).parquet(
        f"{data_dir}/landmark_lines.parquet"
    )
    requests = parse_requests(lines).drop("file_path")
    requests.write.partitionBy("status").parquet(f"{run_dir}/requests")
    return (
        spark.read.schema(requests.schema)
        .parquet(f"{run_dir}/requests")
        .select(*requests.columns)
    )


def landmark_subset_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 16
) -> DataFrame:
    """Export a subset: the header and first ``n`` lines of both files, plus metadata for their photos that exist."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    run_dir = next_version_path(
        spark, out_dir or f"{checkpoint_dir}/subset-{uuid4().hex}"
    )
    lines = spark.read.schema(LANDMARK_LINES).parquet(
        f"{data_dir}/landmark_lines.parquet"
    )
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    source_file = F.col("source_file")
    line_no = F.col("line_no")

    # Compute each file's cutoff from the line numbers alone, so predicate pushdown can skip nearly all of the text.
    cutoffs = (
        lines.filter(source_file.isin(ANNOTATIONS, REQUESTS) & (line_no > 0))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("source_file").orderBy("line_no")),
        )
        .filter(F.col("place") <= n)
        .groupBy("source_file")
        .max("line_no")
    )
    cutoff_by_file = dict(cutoffs.collect())
    annotation_filter = (source_file == ANNOTATIONS) & line_no.between(
        0, cutoff_by_file.get(ANNOTATIONS, 0)
    )
    request_filter = (source_file == REQUESTS) & line_no.between(
        0, cutoff_by_file.get(REQUESTS, 0)
    )
    # At most 2n + 2 lines remain, so a single task writes them and their paths can be broadcast.
    subset = _with_file_names(
        lines.filter(annotation_filter | request_filter).repartition(1)
    ).checkpoint()

    sorted_lines = subset.fillna({"line_text": ""}).sortWithinPartitions(
        "source_file", "line_no"
    )
    sorted_lines.select("source_file", "line_text").write.partitionBy(
        "source_file"
    ).text(f"{run_dir}/lines")

    data_lines = subset.filter(line_no > 0)
    image_metadata = images.join(
        F.broadcast(data_lines.select("file_path")), "file_path", "left_semi"
    ).drop("pixels")
    image_metadata.write.parquet(f"{run_dir}/photos")

    metadata = spark.read.schema(image_metadata.schema).parquet(f"{run_dir}/photos")
    image_found = F.col("byte_size").isNotNull().alias("image_found")
    return data_lines.join(metadata, "file_path", "left").select(
        "source_file", "line_no", "file_name", image_found
    )


def landmark_dataset_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the train and val samples in crop coordinates, and return one row per point.

    All annotations, valid or not, are split 80/20 by their position in the file. Rejected lines are written to the
    same table, with the rejection reason as their status. Points outside the crop are kept.
    """
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/landmarks-{uuid4().hex}"
    )
    lines = spark.read.schema(LANDMARK_LINES).parquet(
        f"{data_dir}/landmark_lines.parquet"
    )
    photos = compute_crop_geometry(
        spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    )
    annotation_lines = lines.filter(
        (F.col("source_file") == ANNOTATIONS) & (F.col("line_no") > 0)
    )
    split_name = positional_split(annotation_lines, "line_no")

    def to_crop_coords(offset: Column) -> Column:
        x = F.get("coords", offset) * F.col("scale_coef") - F.col("margin_x")
        y = F.get("coords", offset + 1) * F.col("scale_coef") - F.col("margin_y")
        return F.struct(x.alias("x"), y.alias("y"))

    has_photo = F.col("scale_coef").isNotNull()
    points = F.transform(
        F.sequence(F.lit(0), F.array_size("coords") - 2, F.lit(2)), to_crop_coords
    )
    samples = (
        parse_annotations(lines)
        .join(photos, "file_path", "left")
        .select(
            "line_no",
            "file_name",
            split_name.alias("split_name"),
            F.when((F.col("status") == "ok") & ~has_photo, "no_image")
            .otherwise(F.col("status"))
            .alias("status"),
            "scale_coef",
            F.col("margin_x").try_cast("int"),
            F.col("margin_y").try_cast("int"),
            F.when(has_photo, points).alias("points"),
        )
    )
    samples.write.partitionBy("status", "split_name").parquet(f"{run_dir}/samples")

    return (
        spark.read.schema(samples.schema)
        .parquet(f"{run_dir}/samples")
        .filter(F.col("status") == "ok")
        .select("*", F.posexplode_outer("points").alias("point_no", "point"))
        .select(
            "line_no",
            "point_no",
            "file_name",
            "split_name",
            "scale_coef",
            "margin_x",
            "margin_y",
            "point.*",
        )
    )


def deterministic_uniform(seed: int, label: str) -> Column:
    """Return a uniform value in [0, 1) for each annotation line, independent across labels.

    The value is hash-based, so unlike ``rand()`` it is stable across repartitioning and task retries.
    """
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"{label}:{seed}"), "line_no"), 11)
        / 2.0**53
    )


def random_affine_params(
    seed: int, max_degrees: float = 10.0, max_zoom_change: float = 0.1
) -> dict[str, Column]:
    """Sample an ``angle``, a ``zoom``, and shifts ``dx`` and ``dy`` of up to 10% of the photo size for each line."""
    max_dx = F.floor(F.col("width") / 10)
    max_dy = F.floor(F.col("height") / 10)
    return {
        "angle": (2 * deterministic_uniform(seed, "angle") - 1) * max_degrees,
        "zoom": 1 + (2 * deterministic_uniform(seed, "zoom") - 1) * max_zoom_change,
        "dx": (
            F.floor(deterministic_uniform(seed, "dx") * (2 * max_dx + 1)) - max_dx
        ).cast("int"),
        "dy": (
            F.floor(deterministic_uniform(seed, "dy") * (2 * max_dy + 1)) - max_dy
        ).cast("int"),
    }


def landmark_flip_augment(
    spark: SparkSession, data_dir: str, seed: int = SEED, probability: float = 0.5
) -> DataFrame:
    """Flip each annotated face horizontally with the given probability, reproducibly. Point order is unchanged."""
    lines = spark.read.schema(LANDMARK_LINES).parquet(
        f"{data_dir}/landmark_lines.parquet"
    )
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    x, y = (
        F.get("coords", 2 * F.col("point_no") + axis).cast("int") for axis in (0, 1)
    )
    return (
        parse_annotations(lines)
        .filter(F.col("status") == "ok")
        .join(images.filter((F.col("width") > 0) & (F.col("height") > 0)), "file_path")
        .withColumn("flipped", deterministic_uniform(seed, "flip") < probability)
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(N_POINTS - 1))))
        .withColumns(
            {
                "x": F.when(F.col("flipped"), F.try_subtract("width", x)).otherwise(x),
                "y": y,
            }
        )
        .select("line_no", "point_no", "flipped", "x", "y")
    )


def landmark_affine_augment(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    max_degrees: float = 10.0,
    max_zoom_change: float = 0.1,
) -> DataFrame:
    """Apply a seeded random rotation and zoom about the photo's centre, then a translation, to each annotated face.

    Translations are whole pixels, up to 10% of the photo's width and height.
    """
    lines = spark.read.schema(LANDMARK_LINES).parquet(
        f"{data_dir}/landmark_lines.parquet"
    )
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")

    affine_params = random_affine_params(seed, max_degrees, max_zoom_change)
    transform_cols = {
        "cos": F.col("zoom") * F.cos(F.radians("angle")),
        "sin": F.col("zoom") * F.sin(F.radians("angle")),
        "centre_x": F.floor(F.col("width") / 2),
        "centre_y": F.floor(F.col("height") / 2),
    }
    cos, sin, centre_x, centre_y = map(F.col, transform_cols)
    u = F.get("coords", 2 * F.col("point_no")) - centre_x
    v = F.get("coords", 2 * F.col("point_no") + 1) - centre_y
    return (
        parse_annotations(lines)
        .filter(F.col("status") == "ok")
        .join(images.filter((F.col("width") > 0) & (F.col("height") > 0)), "file_path")
        .withColumns(affine_params)
        .withColumns(transform_cols)
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(N_POINTS - 1))))
        .withColumn("x", centre_x + cos * u + sin * v + F.col("dx"))
        .withColumn("y", centre_y - sin * u + cos * v + F.col("dy"))
        .select("line_no", "point_no", *affine_params, "x", "y")
    )


def _get_latest_predictions(predictions: DataFrame, hot: bool) -> DataFrame:
    """Return the latest valid prediction (all points finite) per model and photo, as the arrays ``xs`` and ``ys``.

    Set ``hot`` if the input may contain hot keys. Otherwise the result is partitioned by ``file_path``, so joins on
    that key need no further shuffle.
    """
    axes = F.struct(F.col("points.x").alias("xs"), F.col("points.y").alias("ys"))
    flattened = predictions.select(
        "file_path", "model_name", "pred_id", F.inline(F.array(axes))
    )
    valid_predictions = flattened.filter(
        all_finite(F.col("xs"), N_POINTS) & all_finite(F.col("ys"), N_POINTS)
    )
    return (
        (valid_predictions if hot else valid_predictions.repartition("file_path"))
        .groupBy("file_path", "model_name")
        .agg(
            F.max("pred_id").alias("pred_id"),
            F.max_by("xs", "pred_id").alias("xs"),
            F.max_by("ys", "pred_id").alias("ys"),
        )
    )


def _to_photo_coords(x: Column, y: Column) -> Column:
    """Convert a point from crop coordinates to photo coordinates using the row's crop geometry."""
    pixel_span = F.col("pixel_span")
    return F.struct(
        ((x + F.col("margin_x")) * pixel_span).alias("x"),
        ((y + F.col("margin_y")) * pixel_span).alias("y"),
    )


def submit(
    lines: DataFrame,
    predictions: DataFrame,
    out_dir: str,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Save predicted ``points``, join the requests to them, and write one submission per ``partition_cols`` value.

    Returns the matched requests, with the requested points truncated to integers in ``coords``. All requests are
    written partitioned by status, which for an unmatched request is its validation error or no_prediction. A large
    submission is written as several part files, each with a header, whose names sort in request order.
    """
    spark = lines.sparkSession
    predictions.write.parquet(f"{out_dir}/predictions")
    saved_predictions = (
        spark.read.schema(predictions.schema)
        .parquet(f"{out_dir}/predictions")
        .withColumns(
            {
                "xs": F.col("points.x").try_cast("array<int>"),
                "ys": F.col("points.y").try_cast("array<int>"),
            }
        )
        .drop("points")
    )

    is_valid = F.col("status") == "ok"
    has_points = F.col("xs").isNotNull()
    coords = F.flatten(
        F.transform(
            "point_nos",
            lambda point_no: F.array(F.get("xs", point_no), F.get("ys", point_no)),
        )
    )
    requests = (
        parse_requests(lines)
        .withColumn("file_path", F.when(is_valid, F.col("file_path")))
        .join(saved_predictions, "file_path", "left")
        .withColumn("coords", F.when(has_points, coords))
        .withColumn(
            "status",
            F.when(is_valid & ~has_points, "no_prediction").otherwise(F.col("status")),
        )
        .drop("file_path", "xs", "ys", "point_nos")
    )
    requests.write.partitionBy("status").parquet(f"{out_dir}/requests")
    matched_requests = (
        spark.read.schema(requests.schema)
        .parquet(f"{out_dir}/requests")
        .filter(is_valid)
    )

    coord_cols = [
        F.get("coords", i).alias(name) for i, name in enumerate(SUBMISSION_COLUMNS)
    ]
    submission = matched_requests.orderBy(*partition_cols, "line_no").select(
        *partition_cols, "file_name", *coord_cols
    )
    submission.write.partitionBy(*partition_cols).options(**_CSV_OPTIONS).csv(
        f"{out_dir}/submission"
    )
    return matched_requests


def landmark_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert predictions to photo coordinates, select the requested points and write one submission per model."""
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/submission-{uuid4().hex}"
    )
    lines = spark.read.schema(LANDMARK_LINES).parquet(
        f"{data_dir}/landmark_lines.parquet"
    )
    photos = compute_crop_geometry(
        spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    )
    predictions = spark.read.schema(LANDMARK_PREDS).parquet(
        f"{data_dir}/landmark_preds.parquet"
    )
    latest = _get_latest_predictions(
        predictions, hot=bool(find_hot_keys(predictions, "file_path"))
    )

    points = F.zip_with("xs", "ys", _to_photo_coords)
    photo_points = latest.join(photos, "file_path").select(
        "file_path", "model_name", points.alias("points")
    )
    return submit(lines, photo_points, run_dir, ["model_name"]).select(
        "model_name", "line_no", "file_name", "coords"
    )


def landmark_blend_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average the models' predictions for each point and write the blended submission."""
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/blend-{uuid4().hex}"
    )
    lines = spark.read.schema(LANDMARK_LINES).parquet(
        f"{data_dir}/landmark_lines.parquet"
    )
    photos = compute_crop_geometry(
        spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    )
    predictions = spark.read.schema(LANDMARK_PREDS).parquet(
        f"{data_dir}/landmark_preds.parquet"
    )
    latest = _get_latest_predictions(
        predictions, hot=bool(find_hot_keys(predictions, "file_path"))
    )

    def add_elementwise(sums: Column, values: Column) -> Column:
        return F.zip_with(sums, values, lambda acc, value: acc + value)

    # Predictions are already deduplicated, so collect_list holds at most one array per model for each photo.
    zeros = F.array_repeat(F.lit(0.0), N_POINTS)
    totals = latest.groupBy("file_path").agg(
        F.count("*").cast("int").alias("n_models"),
        F.aggregate(F.collect_list("xs"), zeros, add_elementwise).alias("x_sums"),
        F.aggregate(F.collect_list("ys"), zeros, add_elementwise).alias("y_sums"),
    )

    # Divide last to round only once, so an integer-valued mean is exact and truncates correctly.
    def to_mean_photo_coords(x_sum: Column, y_sum: Column) -> Column:
        n_models = F.col("n_models")
        pixel_span = F.col("pixel_span")
        x = (x_sum + n_models * F.col("margin_x")) * pixel_span / n_models
        y = (y_sum + n_models * F.col("margin_y")) * pixel_span / n_models
        return F.struct(x.alias("x"), y.alias("y"))

    points = F.zip_with("x_sums", "y_sums", to_mean_photo_coords)
    blended = totals.join(photos, "file_path").select(
        "file_path", "n_models", points.alias("points")
    )
    return submit(lines, blended, run_dir).select(
        "line_no", "file_name", "n_models", "coords"
    )


def _join_faces_with_predictions(
    lines: DataFrame, predictions: DataFrame, images: DataFrame
) -> DataFrame:
    """Join each face's ground-truth ``coords`` to its crop geometry and ``models``, an array of ``model_name, xs, ys``.

    Predictions are shuffled once, by photo, and that partitioning is reused for deduplication, collecting the models
    and both joins. Hot keys (photos with too many predictions or lines for one task) are joined separately so they stay
    distributed, and their faces are repartitioned by line number.
    """

    def join_annotations(predictions: DataFrame, hot: bool) -> DataFrame:
        models = F.collect_list(F.struct("model_name", "xs", "ys")).alias("models")
        predicted = (
            _get_latest_predictions(predictions, hot)
            .groupBy("file_path")
            .agg(models)
            .join(photos, "file_path")
        )
        if not hot:
            return annotations.filter(~is_hot).join(predicted, "file_path")
        # Spark cannot split a skewed join if one side is still partitioned by the join key, so repartition that side.
        predicted = predicted.repartition(F.xxhash64("file_path"))
        return (
            annotations.filter(is_hot)
            .join(predicted, "file_path")
            .repartition("line_no")
        )

    photos = compute_crop_geometry(images)
    annotations = parse_annotations(lines).filter(F.col("status") == "ok")
    predictions = predictions.filter(F.col("file_path").startswith(TRAIN_FOLDER))
    line_paths = _with_file_names(
        lines.filter(F.col("source_file") == ANNOTATIONS)
    ).select("file_path")
    hot_paths = [
        path
        for path in find_hot_keys(
            line_paths.union(predictions.select("file_path")), "file_path"
        )
        if path
    ]
    is_hot = F.col("file_path").isin(hot_paths)
    faces = join_annotations(predictions.filter(~is_hot), hot=False)
    return (
        faces.unionByName(join_annotations(predictions.filter(is_hot), hot=True))
        if hot_paths
        else faces
    )


def _point_error(x: Column, y: Column, point_no: Column) -> Column:
    """Return the predicted point minus ground-truth point ``point_no``, as ``x`` and ``y`` in crop coordinates."""
    true_x = F.get("coords", 2 * point_no) * F.col("scale_coef") - F.col("margin_x")
    true_y = F.get("coords", 2 * point_no + 1) * F.col("scale_coef") - F.col("margin_y")
    return F.struct((x - true_x).alias("x"), (y - true_y).alias("y"))


def _face_losses(get_coord: Callable[[str, Column], Column]) -> Column:
    """Compute a face's ``mse`` and ``mae``, where ``get_coord(axis, point_no)`` returns a predicted coordinate."""

    def compute_error(point_no: Column) -> Column:
        return _point_error(
            get_coord("xs", point_no), get_coord("ys", point_no), point_no
        )

    def add_error(acc: Column, error: Column) -> Column:
        x, y = error["x"], error["y"]
        return F.array(acc[0] + x * x + y * y, acc[1] + F.abs(x) + F.abs(y))

    def to_means(sums: Column) -> Column:
        return F.struct(
            (sums[0] / (2 * N_POINTS)).alias("mse"),
            (sums[1] / (2 * N_POINTS)).alias("mae"),
        )

    return F.aggregate(
        F.transform(F.sequence(F.lit(0), F.lit(N_POINTS - 1)), compute_error),
        F.lit([0.0, 0.0]),
        add_error,
        to_means,
    )


def landmark_validation_loss(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compare the models on the annotated faces by overall error and by mean batch loss.

    Mean batch loss matches what a validation loop reports: a partial final batch has the same weight as a full one.
    """
    ensure_checkpoint_dir(spark)
    lines = spark.read.schema(LANDMARK_LINES).parquet(
        f"{data_dir}/landmark_lines.parquet"
    )
    predictions = spark.read.schema(LANDMARK_PREDS).parquet(
        f"{data_dir}/landmark_preds.parquet"
    )
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")

    sample_losses = (
        _join_faces_with_predictions(lines, predictions, images)
        .select("*", F.inline("models"))
        .select("model_name", "line_no", _face_losses(F.get).alias("losses"))
        .checkpoint()
        .select("model_name", "line_no", "losses.*")
    )
    return (
        with_running_sums(
            sample_losses, ["model_name"], ["line_no"], {"samples": F.lit(1)}
        )
        .groupBy(
            "model_name", F.floor((F.col("samples") - 1) / batch_size).alias("batch_no")
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("mse").alias("mse_sum"),
            F.sum("mae").alias("mae_sum"),
        )
        .groupBy("model_name")
        .agg(
            F.sum("n").alias("n_samples"),
            (F.sum("mse_sum") / F.sum("n")).alias("mse"),
            (F.sum("mae_sum") / F.sum("n")).alias("mae"),
            F.avg(F.col("mse_sum") / F.col("n")).alias("batch_mse"),
        )
    )


def landmark_blend_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare blended and single-model error on the annotated faces, to evaluate a blend before submitting it.

    Faces are grouped by how many models predicted them. ``single_mse`` is the mean error of those models and
    ``blend_mse`` is the error of their averaged prediction, both in crop coordinates.
    """
    lines = spark.read.schema(LANDMARK_LINES).parquet(
        f"{data_dir}/landmark_lines.parquet"
    )
    predictions = spark.read.schema(LANDMARK_PREDS).parquet(
        f"{data_dir}/landmark_preds.parquet"
    )
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")

    n_models = F.array_size("models")

    def mean_over_models(get_value: Callable[[Column], Column]) -> Column:
        return (
            F.aggregate("models", F.lit(0.0), lambda acc, model: acc + get_value(model))
            / n_models
        )

    single_mse = mean_over_models(
        lambda model: _face_losses(lambda axis, point_no: F.get(model[axis], point_no))[
            "mse"
        ]
    )
    blend_mse = _face_losses(
        lambda axis, point_no: mean_over_models(
            lambda model: F.get(model[axis], point_no)
        )
    )["mse"]
    return (
        _join_faces_with_predictions(lines, predictions, images)
        .select(
            n_models.alias("n_models"),
            single_mse.alias("single"),
            blend_mse.alias("blend"),
        )
        .groupBy("n_models")
        .agg(
            F.count("*").alias("n_samples"),
            F.avg("single").alias("single_mse"),
            F.avg("blend").alias("blend_mse"),
        )
    )


def landmark_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and 95th percentile of the Euclidean error for each model and point."""
    lines = spark.read.schema(LANDMARK_LINES).parquet(
        f"{data_dir}/landmark_lines.parquet"
    )
    predictions = spark.read.schema(LANDMARK_PREDS).parquet(
        f"{data_dir}/landmark_preds.parquet"
    )
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")

    point_no = F.col("point_no")
    error = _point_error(F.get("xs", point_no), F.get("ys", point_no), point_no)
    quantiles = F.percentile_approx("error", [0.5, 0.95], _QUANTILE_ACCURACY)
    # With this many sketches Spark falls back to sort-based aggregation, so drop the per-face arrays before grouping.
    return (
        _join_faces_with_predictions(lines, predictions, images)
        .select("*", F.inline("models"))
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(N_POINTS - 1))))
        .select(
            "point_no", "model_name", F.hypot(error["x"], error["y"]).alias("error")
        )
        .groupBy("point_no", "model_name")
        .agg(
            F.count("*").alias("n"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p95"),
        )
        .select("model_name", "point_no", "n", "p50", "p95")
    )


def prediction_sample(
    spark: SparkSession, data_dir: str, n: int = 8, seed: int = SEED
) -> DataFrame:
    """Sample up to ``n`` predicted photos per model for inspection, along with each model's total photo count.

    Taking the first rows ordered by a seeded hash gives a uniform, reproducible sample without replacement.
    """
    predictions = spark.read.schema(LANDMARK_PREDS).parquet(
        f"{data_dir}/landmark_preds.parquet"
    )
    latest = _get_latest_predictions(predictions, hot=True).select(
        "model_name", "file_path", "pred_id"
    )
    image_counts = latest.groupBy("model_name").agg(
        F.count("pred_id").alias("n_images")
    )
    sort_key = F.xxhash64(F.lit(f"sample:{seed}"), "model_name", "file_path")
    return (
        latest.withColumn(
            "draw_no",
            F.row_number().over(
                Window.partitionBy("model_name").orderBy(sort_key, "file_path")
            ),
        )
        .filter(F.col("draw_no") <= n)
        .join(image_counts, "model_name")
        .select("model_name", "draw_no", "file_path", "pred_id", "n_images")
    )


def predict_from_pixels(
    pixels: str, load_model: Callable[[], BatchModel], batch_size: int = BATCH_SIZE
) -> Column:
    """Run batch inference on complete thumbnails, normalised to [-1, 1], and return the model outputs.

    ``load_model`` is called once per task, so it can load a large network.
    """

    @F.arrow_udf("array<double>")
    def predict_udf(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for chunk in chunks:
            for start in range(0, len(chunk), batch_size):
                batch = (
                    to_matrix(chunk.slice(start, batch_size), N_PIXEL_FEATURES) / 255
                    - 0.5
                ) / 0.5
                yield to_list_array(
                    np.asarray(model(batch), dtype=np.float64).reshape(len(batch), -1)
                )

    return predict_udf(pixels)


def outputs_to_photo_points(output_col: str) -> Column:
    """Convert a model's flattened crop coordinates to points in photo coordinates using the row's crop geometry."""
    offsets = F.sequence(F.lit(0), F.array_size(output_col) - 2, F.lit(2))
    return F.transform(
        offsets,
        lambda offset: _to_photo_coords(
            F.get(output_col, offset), F.get(output_col, offset + 1)
        ),
    )


def predicted_points(
    photos: DataFrame,
    load_model: Callable[[], BatchModel],
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add predicted ``points`` in photo coordinates. Each photo must have crop geometry and a complete thumbnail."""
    predicted = photos.withColumn(
        "outputs", predict_from_pixels("pixels", load_model, batch_size)
    )
    return predicted.withColumn("points", outputs_to_photo_points("outputs")).drop(
        "outputs"
    )


def probe_model() -> BatchModel:
    """Return a linear model with deterministic weights, for testing inference without a trained network."""
    input_idx, output_idx = np.ogrid[:N_PIXEL_FEATURES, : 2 * N_POINTS]
    weights = ((31 * output_idx + 17 * input_idx) % 41 - 20) / 100
    return lambda batch: batch @ weights + CROP_SIZE / 2


def landmark_batch_inference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_model: Callable[[], BatchModel] = probe_model,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Score every face photo with the given model, then save and return the predicted points in photo coordinates."""
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/inference-{uuid4().hex}"
    )
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    faces = compute_crop_geometry(images).filter(
        all_finite(F.col("pixels"), N_PIXEL_FEATURES)
    )

    predicted = predicted_points(
        repartition_small_scan(faces, "file_path"), load_model, batch_size
    )
    predictions = predicted.select("file_path", "points")
    predictions.write.parquet(f"{run_dir}/predictions")
    return (
        spark.read.schema(predictions.schema)
        .parquet(f"{run_dir}/predictions")
        .select("file_path", F.posexplode_outer("points").alias("point_no", "point"))
        .select("file_path", "point_no", "point.*")
    )


def landmark_examples(faces: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return normalised pixels and target crop coordinates. Points arrive as int16, a quarter the size of doubles."""
    points = to_matrix(faces["coords"], 2 * N_POINTS).reshape(-1, N_POINTS, 2)
    crop_points = (
        points * faces["scale_coef"].to_numpy()[:, None, None]
        - to_matrix(faces["margins"], 2)[:, None, :]
    )
    return (
        to_matrix(faces["pixels"], N_PIXEL_FEATURES) / 255 - 0.5
    ) / 0.5, crop_points.reshape(len(faces), -1)


def landmark_model_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "baseline",
    epochs: int = TrainingSchedule.epochs,
    learning_rate: float = TrainingSchedule.learning_rate,
    rate_growth: float = TrainingSchedule.rate_growth,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Train the experiment ``name``, reload its best checkpoint, predict the test faces and write the submission.

    The model is a linear map from the 192 normalised pixel values to the 1,942 crop coordinates. Returns the predicted
    points of the validation samples in crop coordinates, or an empty DataFrame if there are no training samples. Each
    run writes to its own versioned directory, so it cannot overwrite an earlier run's checkpoint or duplicate its log.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/training-{uuid4().hex}"
    run_dir = next_version_path(spark, f"{out_dir}/{name}")
    lines = spark.read.schema(LANDMARK_LINES).parquet(
        f"{data_dir}/landmark_lines.parquet"
    )
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    faces = compute_crop_geometry(images).filter(
        all_finite(F.col("pixels"), N_PIXEL_FEATURES)
    )

    annotation_lines = lines.filter(
        (F.col("source_file") == ANNOTATIONS) & (F.col("line_no") > 0)
    )
    split_name = positional_split(annotation_lines, "line_no")
    samples = (
        parse_annotations(lines)
        .filter(F.col("status") == "ok")
        .join(faces, "file_path")
        .withColumns(
            {"split_name": split_name, "margins": F.array("margin_x", "margin_y")}
        )
    )
    examples = samples.select("split_name", "pixels", "coords", "scale_coef", "margins")
    schedule = TrainingSchedule(epochs, learning_rate, rate_growth)
    if not train_linear_layer(
        examples, landmark_examples, N_PIXEL_FEATURES, 2 * N_POINTS, run_dir, schedule
    ):
        return spark.createDataFrame(
            [], "line_no bigint, point_no int, file_name string, x double, y double"
        )

    weights, bias = load_checkpoint(spark, run_dir)

    def load_model() -> BatchModel:
        return lambda batch: batch @ weights + bias

    test_faces = repartition_small_scan(
        faces.filter(F.col("file_path").startswith(TEST_FOLDER)), "file_path"
    )
    submit(
        lines,
        predicted_points(test_faces, load_model, batch_size).select(
            "file_path", "points"
        ),
        run_dir,
    )

    return (
        samples.filter(F.col("split_name") == "val")
        .withColumn("coords", predict_from_pixels("pixels", load_model, batch_size))
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(N_POINTS - 1))))
        .withColumns(
            {
                "x": F.get("coords", 2 * F.col("point_no")),
                "y": F.get("coords", 2 * F.col("point_no") + 1),
            }
        )
        .select("line_no", "point_no", "file_name", "x", "y")
    )
