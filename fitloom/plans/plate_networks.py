"""Run the saved plate detector and text recognizer on car photos to produce detections and plate strings.

Both networks have one hidden ReLU layer. The detector scores each 2x2 pixel cell from its 3x3 cell neighborhood. The
recognizer takes a crop as 16 rows of 80 greyscale values and scores each of 20 time steps from a 12-column window.

Network inference and connected-component labeling run in Python. Boxes, corners, crop geometry and text decoding are
column expressions. Each photo is fully processed in the task that reads it, so image data is never shuffled.
"""

import math
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import all_finite, concat_ranges
from fitloom.functions.pictures import (
    block_means,
    apply_transforms,
    map_images,
    map_transformed_images,
)
from fitloom.operators.components import find_local_components
from fitloom.operators.skew import broadcast_if_small
from fitloom.plans.photos import with_crop_edits
from fitloom.plans.plates import (
    CONFIDENT_SCORE,
    N_STEPS,
    PLATE_LABEL,
    bounding_box,
    clip_negative,
    is_strictly_convex,
    relative_test_path,
    parse_plate_annotations,
    decode_photo_plates,
    read_alphabet,
    read_annotation_files,
)
from fitloom.sources.json_arrays import write_json_arrays
from fitloom.sources.photos import load_photos, with_image_size
from fitloom.sources.schemas import PLATE_WEIGHTS
from fitloom.storage import ensure_checkpoint_dir, next_version_path

CAR_FOLDER = "plates/"
# Input, hidden and output sizes of each network. A checkpoint may use a different hidden size.
LAYER_SIZES = {"detector": (27, 4, 1), "text": (192, 96, 23)}
CELL_SIDE = 2
CELL_PROBABILITY_THRESHOLD = 0.05
BBOX_COLUMNS = ("x_min", "y_min", "x_max", "y_max")
_GREY_SIDE = 4
# Small enough for a chunk to fit in the CPU cache.
_CELLS_PER_CHUNK = 8000
_DETECTION_SCHEMA = """
    height int, width int,
    groups array<struct<det_no: int, peak: double, runs: array<struct<row: int, start: int, stop: int>>>>"""


@dataclass(frozen=True)
class PlateNetwork:
    """Two weight matrices, each with one row per input and a final bias row. ``model_id`` is None if untrained."""

    model_id: int | None
    hidden: np.ndarray
    output: np.ndarray

    def features(self, inputs: np.ndarray) -> np.ndarray:
        """Return the hidden activations with a column of ones appended for the bias."""
        features = np.ones((len(inputs), len(self.output)))
        np.maximum(inputs @ self.hidden[:-1] + self.hidden[-1], 0, out=features[:, :-1])
        return features

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.features(inputs) @ self.output


def load_latest_network(
    checkpoints: DataFrame, name: str, seed: int = 0
) -> PlateNetwork:
    """Load the latest checkpoint with complete, finite weights, falling back to a random network that outputs 0."""
    n_inputs, default_hidden, n_outputs = LAYER_SIZES[name]
    n_hidden = F.array_size("hidden_bias")
    is_valid = (
        all_finite(F.col("hidden_weights"), n_hidden * n_inputs)
        & all_finite(F.col("hidden_bias"), n_hidden)
        & all_finite(F.col("output_weights"), n_outputs * n_hidden)
        & all_finite(F.col("output_bias"), n_outputs)
    )
    latest = (
        checkpoints.filter((F.col("network") == name) & is_valid)
        .orderBy(F.desc("model_id"))
        .first()
    )
    if latest is None:
        hidden = np.random.default_rng(seed).normal(
            0, n_inputs**-0.5, (n_inputs + 1, default_hidden)
        )
        return PlateNetwork(None, hidden, np.zeros((default_hidden + 1, n_outputs)))
    hidden = np.vstack(
        [np.reshape(latest.hidden_weights, (-1, n_inputs)).T, latest.hidden_bias]
    )
    output = np.vstack(
        [np.reshape(latest.output_weights, (n_outputs, -1)).T, latest.output_bias]
    )
    return PlateNetwork(latest.model_id, hidden, output)


def compute_cell_sums(pixels: np.ndarray) -> np.ndarray:
    """Sum the pixels of each cell into a (channel, row, column) array, zero-padded by one cell on each side."""
    height, width = (side - side % CELL_SIDE for side in pixels.shape[:2])
    row_pair_sums = np.add(
        pixels[0:height:CELL_SIDE], pixels[1:height:CELL_SIDE], dtype=np.uint16
    )
    sums = np.zeros(
        (pixels.shape[2], height // CELL_SIDE + 2, width // CELL_SIDE + 2), np.uint16
    )
    for channel, plane in zip(np.moveaxis(row_pair_sums, 2, 0), sums):
        np.add(
            channel[:, 0:width:CELL_SIDE],
            channel[:, 1:width:CELL_SIDE],
            out=plane[1:-1, 1:-1],
        )
    return sums


def compute_cell_logits(detector: PlateNetwork, photo: np.ndarray) -> np.ndarray:
    """Return the detector's logit for each cell, indexed by row and column.

    In the flattened grid each input is a shifted slice of the same array, which avoids gathering inputs per cell.
    """
    sums = compute_cell_sums(photo)
    flat_sums = sums.reshape(3, -1)
    stride = sums.shape[2]
    weights = np.hsplit(detector.hidden[:-1].T.copy() / (255 * CELL_SIDE**2), 3)
    logits = np.empty(flat_sums.shape[1] - 2 * stride)
    for start in range(0, len(logits) - 2, _CELLS_PER_CHUNK):
        n_cells = min(_CELLS_PER_CHUNK, len(logits) - 2 - start)
        shifted = np.concatenate(
            [flat_sums[:, start + x :][:, : n_cells + 2 * stride] for x in range(3)],
            dtype=float,
        )
        hidden = weights[0] @ shifted[:, :n_cells]
        for y in (1, 2):
            hidden += weights[y] @ shifted[:, y * stride :][:, :n_cells]
        hidden += detector.hidden[-1, :, None]
        logits[start : start + n_cells] = (
            detector.output[:-1, 0] @ hidden.clip(0, np.inf) + detector.output[-1, 0]
        )
    return logits.reshape(-1, stride)[:, :-2]


def to_greyscale(crop: np.ndarray) -> np.ndarray:
    """Downsample a crop and convert it to greyscale values in [0, 1] for the recognizer."""
    return block_means(crop, _GREY_SIDE).mean(axis=2) / 255


def build_step_inputs(grey: np.ndarray) -> np.ndarray:
    """Build the recognizer's sliding-window inputs per time step, for a single crop or a batch."""
    padded = np.pad(grey, [*[(0, 0)] * (grey.ndim - 1), (4, 4)])
    return (
        sliding_window_view(padded, 12, axis=-1)[..., ::4, :]
        .swapaxes(-3, -2)
        .reshape(*grey.shape[:-2], N_STEPS, -1)
    )


def _find_connected_components(logits: np.ndarray) -> list[dict]:
    """Return the runs and peak logit of each 8-connected component of cells above the threshold, in raster order."""
    mask = logits > math.log(
        CELL_PROBABILITY_THRESHOLD / (1 - CELL_PROBABILITY_THRESHOLD)
    )
    stride = logits.shape[1] + 1
    starts, stops = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    first_above = np.searchsorted(stops, starts - stride)
    run_ids = np.arange(len(starts))
    n_above = np.searchsorted(starts, stops - stride, "right") - first_above
    _, roots = find_local_components(
        np.r_[run_ids, run_ids.repeat(n_above)],
        np.r_[run_ids, concat_ranges(first_above, n_above)],
    )
    components = {}
    for root, row, start, stop in zip(
        roots, *np.divmod(starts, stride), stops % stride
    ):
        component = components.setdefault(
            root, {"det_no": len(components), "peak": -math.inf, "runs": []}
        )
        component["peak"] = max(component["peak"], logits[row, start:stop].max())
        component["runs"].append({"row": row, "start": start, "stop": stop})
    return list(components.values())


def _point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def _with_quad(plates: DataFrame) -> DataFrame:
    """Replace ``points`` with a ``quad`` of their extremes along both diagonals, breaking ties by the topmost point.

    Falls back to the ``bbox`` corners if the quad is not strictly convex. ``corners`` holds the quad as [x, y] arrays.
    """

    def extreme_point(x_sign: int, y_sign: int) -> Column:
        def sort_key(point: Column) -> Column:
            return F.struct(
                x_sign * point["x"].cast("bigint") + y_sign * point["y"],
                point["y"],
                point.alias("point"),
            )

        return F.array_min(F.transform("points", sort_key))["point"]

    left, top, right, bottom = (
        F.greatest(F.col("bbox")[idx], F.lit(0)) for idx in range(4)
    )
    bbox_corners = F.array(
        _point(left, top),
        _point(right, top),
        _point(right, bottom),
        _point(left, bottom),
    )
    return (
        plates.withColumn(
            "quad",
            F.array(
                extreme_point(1, 1),
                extreme_point(-1, 1),
                extreme_point(-1, -1),
                extreme_point(1, -1),
            ),
        )
        .withColumn(
            "quad",
            F.when(is_strictly_convex(F.col("quad")), F.col("quad")).otherwise(
                bbox_corners
            ),
        )
        .withColumn(
            "corners",
            F.transform("quad", lambda corner: F.array(corner["x"], corner["y"])),
        )
        .drop("points")
    )


def detect_plates(
    photos: DataFrame, detector: PlateNetwork, above: float = 0.0
) -> DataFrame:
    """Detect plates, returning one row per connected component whose ``score`` exceeds ``above``.

    The score is the component's highest cell probability. Rows also include the photo and its size, ``bbox``, ``quad``
    and ``det_no``, the component's index before filtering. A photo with no detections keeps one row with a null
    ``det_no``.
    """

    def segment_photo(photo: np.ndarray) -> dict:
        return {
            "height": len(photo),
            "width": photo.shape[1],
            "groups": _find_connected_components(compute_cell_logits(detector, photo)),
        }

    def sigmoid(logit: Column) -> Column:
        return 1 / (1 + F.exp(-logit))

    def corner_points(run: Column) -> Column:
        cell_corners = [
            (end, run["row"] + dy)
            for end in (run["start"], run["stop"])
            for dy in (0, 1)
        ]
        return F.array(*(_point(CELL_SIDE * x, CELL_SIDE * y) for x, y in cell_corners))

    return (
        photos.withColumn("groups", map_images(_DETECTION_SCHEMA, segment_photo))
        .withColumns(
            {name: F.col("groups")[name] for name in ("height", "width", "groups")}
        )
        .select(
            "*",
            F.inline_outer(
                F.filter("groups", lambda component: sigmoid(component["peak"]) > above)
            ),
        )
        .withColumns(
            {
                "score": sigmoid(F.col("peak")),
                "points": F.flatten(F.transform("runs", corner_points)),
            }
        )
        .withColumn("bbox", bounding_box(F.col("points")))
        .transform(_with_quad)
        .drop("groups", "peak", "runs")
    )


def get_annotated_plates(photos: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return rows like those of ``detect_plates``, built from each photo's latest valid annotation.

    Uses a plate's explicit ``bbox`` if it has one, otherwise the bounding box of its outline.
    """
    latest_first = Window.partitionBy("file_path").orderBy(F.desc("mark_id"))
    valid = parse_plate_annotations(annotations, with_bbox=True).filter(
        F.col("status") == "ok"
    )
    latest = valid.withColumn("age", F.row_number().over(latest_first)).filter(
        F.col("age") == 1
    )
    return (
        with_image_size(photos)
        .join(
            broadcast_if_small(latest.select("file_path", "plates"))[0],
            "file_path",
            "left",
        )
        .select(*photos.columns, "width", "height", F.inline_outer("plates"))
        .withColumns(
            {
                "det_no": F.col("plate_no"),
                "score": F.lit(1.0),
                "points": clip_negative("outline"),
            }
        )
        .withColumn("bbox", F.coalesce("bbox", bounding_box(F.col("points"))))
        .transform(_with_quad)
        .drop("plate_no", "outline", "text")
    )


def _compute_step_logits(
    recognizer: PlateNetwork, crop: np.ndarray
) -> list[list[float]]:
    return recognizer.logits(build_step_inputs(to_greyscale(crop))).tolist()


def predict_crop_logits(recognizer: PlateNetwork, edits: str) -> Column:
    """Crop each row's photo with the transforms in column ``edits`` and return the recognizer's per-step logits."""
    return map_transformed_images(
        "array<array<float>>",
        lambda crop: _compute_step_logits(recognizer, crop),
        edits,
    )


def _score_both_crops(
    plates: DataFrame, recognizer: PlateNetwork, run_dir: str
) -> DataFrame:
    """Replace image data with the logits of both crops, checkpoint the result and write the unreadable photo paths."""

    def score_crops(
        photo: np.ndarray, crop_transforms: list[list[dict] | None]
    ) -> list:
        return [
            edits and _compute_step_logits(recognizer, apply_transforms(photo, edits))
            for edits in crop_transforms
        ]

    crop_transforms = F.when(
        F.coalesce("box_edits", "quad_edits").isNotNull(),
        F.array("box_edits", "quad_edits"),
    )
    logit_cols = {
        f"logits_{kind}": F.get("logits", idx)
        for idx, kind in enumerate(("box", "quad"))
    }
    bbox_cols = [
        F.col("bbox")[idx].alias(name) for idx, name in enumerate(BBOX_COLUMNS)
    ]
    ensure_checkpoint_dir(plates.sparkSession)
    scored = (
        with_crop_edits(plates)
        .withColumn(
            "logits",
            map_images("array<array<array<float>>>", score_crops, crop_transforms),
        )
        .withColumns({"readable": F.col("width").isNotNull(), **logit_cols})
        .select(
            "file_path",
            "det_no",
            *bbox_cols,
            "score",
            "corners",
            *logit_cols,
            "readable",
        )
        .checkpoint()
    )
    scored.filter(~F.col("readable")).select("file_path").distinct().write.parquet(
        f"{run_dir}/unreadable_photos"
    )
    return scored


def _load_networks(
    spark: SparkSession, weights_dir: str, above: float
) -> tuple[PlateNetwork, PlateNetwork, float]:
    """Return the detector, recognizer and score threshold, which is infinite unless both have a valid checkpoint."""
    checkpoints = spark.read.schema(PLATE_WEIGHTS).parquet(
        f"{weights_dir}/plate_weights.parquet"
    )
    detector = load_latest_network(checkpoints, "detector")
    recognizer = load_latest_network(checkpoints, "text")
    return (
        detector,
        recognizer,
        math.inf if None in (detector.model_id, recognizer.model_id) else above,
    )


def plate_network_inference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weights_dir: str | None = None,
) -> DataFrame:
    """Run the saved networks on all car photos and return every detection with its box, corners and logits.

    Checkpoints are loaded from ``weights_dir`` (e.g. a training run directory), defaulting to ``data_dir``. There are
    no detections unless both networks have a valid checkpoint. The run directory lists unreadable photos and can be
    passed to ``plate_reading`` as ``detections_dir``.
    """
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/detections-{uuid4().hex}"
    )
    detector, recognizer, threshold = _load_networks(
        spark, weights_dir or data_dir, 0.0
    )
    plates = detect_plates(
        load_photos(spark, data_dir, CAR_FOLDER), detector, threshold
    )
    detections = (
        _score_both_crops(plates, recognizer, run_dir)
        .filter(F.col("det_no").isNotNull())
        .drop("readable")
    )

    output_cols = {name: F.col(name).cast("float") for name in BBOX_COLUMNS}
    output_cols |= {
        "det_id": F.shiftright(F.xxhash64("file_path"), 1) + F.col("det_no"),
        "label_no": F.lit(PLATE_LABEL),
    }
    detections.withColumns(output_cols).write.parquet(
        f"{run_dir}/plate_detections.parquet"
    )
    return detections


def plate_photo_reading(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    photo_dir: str | None = None,
    weights_dir: str | None = None,
    alphabet_file: str | None = None,
    marks_file: str | None = None,
) -> DataFrame:
    """Detect plates in car photos, extract box and rectified crops, and decode the plates in left-to-right order.

    Reads the files under ``photo_dir`` if set, otherwise the stored photos. High-confidence detections are written to
    'marks' as JSON annotations, which can be corrected and passed back as ``marks_file`` to bypass the detector. The
    run directory also contains 'readings' and lists unreadable photos, whose ``plates`` and ``n_plates`` are null.
    """
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/photo-readings-{uuid4().hex}"
    )
    detector, recognizer, threshold = _load_networks(
        spark, weights_dir or data_dir, CONFIDENT_SCORE
    )
    photos = load_photos(spark, data_dir, CAR_FOLDER, photo_dir)
    alphabet = read_alphabet(spark, alphabet_file)
    if marks_file:
        plates = get_annotated_plates(photos, read_annotation_files(spark, marks_file))
    else:
        plates = detect_plates(photos, detector, threshold)
    scored = _score_both_crops(plates, recognizer, run_dir)
    readable = scored.filter("readable")

    entry = F.struct(
        F.col("corners").alias("box"), F.array(*BBOX_COLUMNS).alias("bbox")
    ).alias("entry")
    entries = F.sort_array(
        F.collect_list(F.when(F.col("det_no").isNotNull(), F.struct("det_no", entry)))
    )["entry"]
    annotations = readable.groupBy(F.col("file_path").alias("file")).agg(
        entries.alias("nums")
    )
    write_json_arrays(
        annotations.select(F.to_json(F.struct("file", "nums"))), f"{run_dir}/marks"
    )

    derived_cols = {
        "file_name": relative_test_path("file_path"),
        "readable": F.col("plates").isNotNull(),
    }
    readings = decode_photo_plates(
        readable.withColumnRenamed("det_no", "det_id"), alphabet, readable
    ).withColumns(derived_cols)
    readings.drop("readable").write.parquet(f"{run_dir}/readings")
    return (
        spark.read.schema(readings.drop("readable").schema)
        .parquet(f"{run_dir}/readings")
        .unionByName(
            scored.filter(~F.col("readable")).select("file_path").distinct(),
            allowMissingColumns=True,
        )
        .withColumns(derived_cols)
        .select("file_path", *derived_cols, "plates", "n_plates")
    )
