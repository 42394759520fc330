"""Train both layers of the plate detector and the text network on the annotated car photos.

Photos are decoded once into the networks' inputs: cell sums and greyscale crops. Each epoch is a single pass over these
for both networks, in which Spark aggregates the losses, exact gradients and per-layer curvature. Only these model-sized
aggregates are collected to the driver, which takes a damped Newton step per layer. Cells and crops are not sampled.
"""

import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import sum_batches
from fitloom.functions.pictures import apply_transforms, map_images
from fitloom.operators.ordering import positional_split
from fitloom.operators.skew import broadcast_if_small
from fitloom.plans.photos import build_annotated_crops
from fitloom.plans.plate_networks import (
    CELL_SIDE,
    LAYER_SIZES,
    PlateNetwork,
    compute_cell_sums,
    predict_crop_logits,
    detect_plates,
    to_greyscale,
    load_latest_network,
    build_step_inputs,
)
from fitloom.plans.plates import (
    N_STEPS,
    build_detector_targets,
    encode_text,
    parse_plate_annotations,
    read_alphabet,
    with_decoded_texts,
)
from fitloom.sources.photos import load_photos, with_image_size
from fitloom.sources.schemas import PLATE_MARKS, PLATE_WEIGHTS
from fitloom.storage import ensure_checkpoint_dir, next_version_path

SEED = 1234
EPOCHS = 14
SCORE_THRESHOLD = 0.5
METRICS_SCHEMA = "network string, epoch_no int, n_trained bigint, train_loss double, val_loss double, is_saved boolean"
_PREDICTIONS_SCHEMA = (
    "mark_id bigint, file_path string, boxes array<array<int>>, texts array<string>"
)
_EXAMPLES_TYPE = """
    array<struct<network: string, n_rows: int, packed: binary, counts: binary, plate_no: int, seq: array<int>>>"""
_INIT_STDDEV = 0.01
_DAMPING = 1e-3
# Each layer's update assumes the other layer is fixed, so the hidden layer's step is scaled down by this factor.
_HIDDEN_STEP_SCALE = 0.1
_CROPS_PER_CHUNK = 64
# Arbitrary odd multipliers that hash a window's seven 64-bit words into one sort key.
_WINDOW_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 63, size=7, dtype=np.uint64) | 1
)


class ForwardPass(NamedTuple):
    """Forward pass results: input and feature rows, their counts, total loss, predicted and target probabilities."""

    inputs: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    loss: float
    predicted: np.ndarray
    targets: np.ndarray


def ctc_posteriors(
    log_probs: np.ndarray, class_ids: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return the CTC log-likelihood of the sequence ``class_ids`` and the class posteriors at each time step.

    Runs the forward-backward algorithm of Graves et al. (2006) over the sequence with blanks around each label.
    Sequences of equal length may be batched along a leading axis.
    """

    def compute_forward_scores(emissions: np.ndarray, labels: np.ndarray) -> np.ndarray:
        skip_mask = np.where(labels[2:] != labels[:-2], 0.0, -np.inf)
        scores = np.full(emissions.shape, -np.inf)
        scores[0, :2] = 0
        for step in range(1, len(emissions)):
            scores[step] = previous = scores[step - 1] + emissions[step - 1]
            scores[step, 1:] = np.logaddexp(scores[step, 1:], previous[:-1])
            scores[step, 2:] = np.logaddexp(scores[step, 2:], previous[:-2] + skip_mask)
        return scores

    *batch_shape, length = np.shape(class_ids)
    labels = np.zeros((*batch_shape, 2 * length + 1), int)
    labels[..., 1::2] = class_ids
    # Axes: (time step, label, batch).
    emissions = (
        np.take_along_axis(log_probs, labels[..., None, :], axis=-1)
        .T.swapaxes(0, 1)
        .copy()
    )
    log_joint = (
        compute_forward_scores(emissions, labels.T)
        + emissions
        + compute_forward_scores(emissions[::-1, ::-1], labels.T[::-1])[::-1, ::-1]
    )
    log_likelihood = np.logaddexp.reduce(log_joint[0])
    return (
        log_likelihood,
        np.exp(log_joint - log_likelihood).swapaxes(0, 1).T.copy()
        @ np.eye(log_probs.shape[-1])[labels],
    )


def _extract_windows(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 3x3 windows (27 colour sums plus the centre cell's mask sum) and the number of cells each represents.

    Windows are run-length encoded down each column: one identical to the window above only increments its count.
    """
    differs = cells[1:] != cells[:-1]
    differs = differs[:, :-2] | differs[:, 1:-1] | differs[:, 2:]
    is_run_start = np.vstack(
        [np.ones_like(differs[:1]), differs[:-2] | differs[1:-1] | differs[2:]]
    )
    run_starts = np.flatnonzero(is_run_start.T)
    columns, rows = np.divmod(run_starts, len(is_run_start))
    sums = (
        sliding_window_view(cells, (3, 3))[rows, columns].reshape(-1, 9).view(np.uint16)
    )
    offsets = np.arange(36).reshape(9, 4)
    return sums.take([*offsets[:, :3].flat, offsets[4, 3]], axis=1), np.diff(
        run_starts, append=is_run_start.size
    )


def pack_cells(photo: np.ndarray, runs: list[dict]) -> dict:
    """Serialize a photo's per-cell sums of red, green, blue and the plate mask in the smaller of two formats.

    The first stores deduplicated windows with their ``counts``, which avoids extracting them again in every epoch. The
    second stores the zero-padded cell grid and has no counts.
    """
    colour_sums = compute_cell_sums(photo)
    sums = np.zeros((*colour_sums.shape[1:], 4), np.uint16)
    sums[..., 0], sums[..., 1], sums[..., 2] = colour_sums
    if runs:
        mask = np.zeros((*photo.shape[:2], 1), np.uint8)
        for run in runs:
            mask[run["y"], run["x_from"] : run["x_to"]] = 1
        top, bottom = (
            agg_fn(run["y"] for run in runs) // CELL_SIDE for agg_fn in (min, max)
        )
        (mask_sums,) = compute_cell_sums(
            mask[CELL_SIDE * top : CELL_SIDE * (bottom + 1)]
        )
        sums[top : top + len(mask_sums), :, 3] = mask_sums

    windows, counts = _extract_windows(sums.view(np.uint64)[..., 0])
    order = np.argsort(windows.view(np.uint64) @ _WINDOW_HASH_MULTIPLIERS)
    words = windows.view(np.uint64).take(order, axis=0)
    group_starts = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]).any(axis=1)])
    distinct = words[group_starts]
    counts = np.add.reduceat(counts[order], group_starts).astype(np.uint32)
    if distinct.nbytes + counts.nbytes < sums.nbytes:
        return {
            "n_rows": len(distinct),
            "packed": zlib.compress(distinct, 1),
            "counts": zlib.compress(counts, 1),
        }
    return {"n_rows": len(sums), "packed": zlib.compress(sums, 1), "counts": None}


def pack_greyscale(crop: np.ndarray) -> dict:
    grey = to_greyscale(crop)
    return {"n_rows": len(grey), "packed": grey.astype(np.float32).tobytes()}


def detector_fit(detector: PlateNetwork, example: dict) -> ForwardPass:
    """Run the detector on one photo, with cross-entropy loss against each cell's fraction of plate pixels."""
    words = np.frombuffer(zlib.decompress(example["packed"]), np.uint64).reshape(
        example["n_rows"], -1
    )
    if example["counts"] is None:
        windows, counts = _extract_windows(words)
    else:
        windows = words.view(np.uint16)
        counts = np.frombuffer(zlib.decompress(example["counts"]), np.uint32)

    inputs = windows[:, :-1] / (255 * CELL_SIDE**2)
    targets = windows[:, -1:] / CELL_SIDE**2
    features = detector.features(inputs)
    counts = counts[:, None]
    logits = features @ detector.output
    softplus = np.logaddexp(0, logits)
    loss = (counts * (softplus - targets * logits)).sum()
    return ForwardPass(
        inputs, features, counts, loss, np.exp(logits - softplus), targets
    )


def reader_fit(reader: PlateNetwork, *examples: dict) -> ForwardPass:
    """Run the text network on a batch of crops, with CTC loss (the negative log-likelihood of their texts)."""
    grey_crops = np.stack(
        [
            np.frombuffer(crop["packed"], np.float32).reshape(crop["n_rows"], -1)
            for crop in examples
        ]
    )
    inputs = (
        build_step_inputs(grey_crops).reshape(len(examples) * N_STEPS, -1).astype(float)
    )
    features = reader.features(inputs)
    logits = features @ reader.output
    logits -= logits.max(axis=1, keepdims=True)
    log_probs = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    crop_log_probs = log_probs.reshape(len(examples), N_STEPS, -1)
    lengths = np.array([len(crop["seq"]) for crop in examples])
    targets = np.empty_like(crop_log_probs)
    loss = 0.0
    for indices in (np.flatnonzero(lengths == length) for length in np.unique(lengths)):
        log_likelihoods, targets[indices] = ctc_posteriors(
            crop_log_probs[indices], [examples[i]["seq"] for i in indices]
        )
        loss -= log_likelihoods.sum()
    counts = np.ones((len(inputs), 1))
    return ForwardPass(
        inputs, features, counts, loss, np.exp(log_probs), targets.reshape(logits.shape)
    )


def compute_curvature_and_gradients(
    network: PlateNetwork, forward: ForwardPass
) -> list[np.ndarray]:
    """Return ``[curvature | gradient]`` per layer; curvature is the inputs' Gram matrix weighted by output variance."""
    inputs = np.hstack([forward.inputs, np.ones((len(forward.inputs), 1))])
    features = forward.features
    stddev = np.sqrt(
        forward.counts
        * (forward.predicted * (1 - forward.predicted)).max(axis=1, keepdims=True)
    )
    errors = forward.counts * (forward.predicted - forward.targets)
    hidden_errors = errors @ network.output[:-1].T * (features[:, :-1] > 0)
    layers = (
        (inputs, stddev * inputs, hidden_errors),
        (features, stddev * features, errors),
    )
    return [
        np.hstack([weighted.T @ weighted, layer_inputs.T @ deltas])
        for layer_inputs, weighted, deltas in layers
    ]


@dataclass
class _TrainingState:
    """Training state of one network. If a step increases the training loss, it is reverted and the step size reduced."""

    network: PlateNetwork
    fit: Callable[..., ForwardPass]
    n_at_once: int
    log: list[tuple] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.best = self.accepted = self.network
        self.best_epoch, self.best_loss, self.accepted_loss, self.steps = (
            0,
            math.inf,
            math.inf,
            [],
        )

    def sums_of(self, examples: pa.RecordBatch) -> np.ndarray:
        """Return each split's loss and output count, then each layer's curvature and gradient on the training rows."""
        losses = np.zeros((2, 2))
        layer_sums = [
            np.zeros((len(layer), sum(layer.shape)))
            for layer in (self.network.hidden, self.network.output)
        ]
        is_val = examples["split_name"].to_numpy(False) == "val"
        for split_idx, indices in enumerate(map(np.flatnonzero, (~is_val, is_val))):
            split = examples.take(indices)
            for start in range(0, len(split), self.n_at_once):
                forward = self.fit(
                    self.network, *split[start : start + self.n_at_once].to_pylist()
                )
                losses[split_idx] += forward.loss, forward.counts.sum()
                if split_idx == 0:
                    layer_sums = list(
                        map(
                            np.add,
                            layer_sums,
                            compute_curvature_and_gradients(self.network, forward),
                        )
                    )
        return np.concatenate([losses, *layer_sums], axis=None)

    def advance(self, sums: np.ndarray) -> None:
        train_total, n_trained, val_total, n_validated = sums[:4].tolist()
        if n_trained == 0:
            return
        train_loss = train_total / n_trained
        val_loss = val_total / n_validated if n_validated else None
        if (
            monitored_loss := train_loss if val_loss is None else val_loss
        ) < self.best_loss:
            self.best, self.best_epoch, self.best_loss = (
                self.network,
                len(self.log),
                monitored_loss,
            )
        self.log.append((len(self.log), int(n_trained), train_loss, val_loss))

        hidden = self.network.hidden
        output = self.network.output
        if train_loss < self.accepted_loss:
            self.accepted, self.accepted_loss, self.steps = self.network, train_loss, []
            for layer, layer_sums in zip(
                (hidden, output), np.split(sums[4:], [len(hidden) * sum(hidden.shape)])
            ):
                curvature, gradient = np.hsplit(
                    layer_sums.reshape(len(layer), -1), [len(layer)]
                )
                damping = (
                    _DAMPING
                    * max(curvature.diagonal().mean(), _DAMPING)
                    * np.eye(len(layer))
                )
                self.steps.append(np.linalg.solve(curvature + damping, gradient))
            self.steps[0] *= _HIDDEN_STEP_SCALE / max(
                np.linalg.norm(output[:-1], 2) ** 2, 1
            )
        else:
            self.steps = [step / 4 for step in self.steps]
        self.network = PlateNetwork(
            None,
            self.accepted.hidden - self.steps[0],
            self.accepted.output - self.steps[1],
        )


def train_networks(
    examples: DataFrame, networks: dict[str, PlateNetwork], epochs: int
) -> dict[str, _TrainingState]:
    """Train each network on its 'train' split and select its best epoch on 'val'. Epoch 0 is the initial weights."""
    fit_configs = {
        "detector": (detector_fit, 1),
        "text": (reader_fit, _CROPS_PER_CHUNK),
    }
    states = {
        name: _TrainingState(networks[name], *config)
        for name, config in fit_configs.items()
    }

    def aggregate_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        names = batch["network"].to_numpy(False)
        return [
            state.sums_of(batch.filter(names == name)) for name, state in states.items()
        ]

    empty_batch = pa.record_batch(
        dict.fromkeys(("network", "split_name"), pa.array([], pa.string()))
    )
    n_detector_sums = len(aggregate_batch(empty_batch)[0])
    for _ in range(epochs + 1):
        if (
            sums := sum_batches(
                examples, lambda batch: np.concatenate(aggregate_batch(batch))
            )
        ) is not None:
            for state, network_sums in zip(
                states.values(), np.split(sums, [n_detector_sums])
            ):
                state.advance(network_sums)
    return states


def _select_valid_records(
    annotations: DataFrame, photos: DataFrame, run_dir: str
) -> DataFrame:
    """Return the latest valid record per readable photo, split 80/20. Write reports of excluded records and photos."""
    sizes = with_image_size(photos).drop("content").checkpoint()
    sizes.filter(F.col("width").isNull()).select("file_path").write.parquet(
        f"{run_dir}/unreadable_photos"
    )
    parsed = parse_plate_annotations(annotations).checkpoint()
    is_valid = F.col("status") == "ok"
    recency_rank = F.row_number().over(
        Window.partitionBy("file_path").orderBy(F.desc("mark_id"))
    )
    latest = (
        parsed.filter(is_valid)
        .withColumn("age", recency_rank)
        .filter(F.col("age") == 1)
        .drop("age")
    )
    records = latest.join(sizes.dropna(), "file_path").checkpoint()

    reason = (
        F.when(~is_valid, F.col("status"))
        .when(F.col("width").isNull(), "no_photo")
        .otherwise("superseded")
    )
    excluded = parsed.join(records, "mark_id", "left_anti").join(
        sizes, "file_path", "left"
    )
    excluded.select("mark_id", reason.alias("reason")).write.parquet(
        f"{run_dir}/records_left_out"
    )
    return records.withColumn("split_name", positional_split(records, "mark_id"))


def _build_examples(
    records: DataFrame, photos: DataFrame, alphabet: str, run_dir: str
) -> DataFrame:
    """Build and checkpoint the examples for each ``network``. Write a report of plates unusable by the text network."""

    def extract_examples(photo: np.ndarray, spec: dict) -> list[dict]:
        examples = (
            []
            if spec["runs"] is None
            else [{"network": "detector", **pack_cells(photo, spec["runs"])}]
        )
        for crop in spec["crops"] or ():
            packed_crop = pack_greyscale(apply_transforms(photo, crop["edits"]))
            examples.append(
                {
                    "network": "text",
                    "plate_no": crop["plate_no"],
                    "seq": crop["seq"],
                    **packed_crop,
                }
            )
        return examples

    sizes = records.filter(F.least("width", "height") >= CELL_SIDE).select(
        "file_path", "width", "height"
    )
    masks = build_detector_targets(records.drop("width", "height"), sizes).select(
        "mark_id", F.flatten("masks").alias("runs")
    )

    n_repeats = F.regexp_count("text", F.lit(r"(.)(?=\1)"))
    text_error = (
        F.when(F.col("text").isNull(), "no_text")
        .when(F.array_contains(encode_text("text", alphabet), 0), "outside_alphabet")
        .when(F.length("text") + n_repeats > N_STEPS, "too_long")
    )
    crop = F.struct(
        "plate_no", "kind", "edits", encode_text("text", alphabet).alias("seq")
    )
    crops = (
        build_annotated_crops(records)
        .filter(text_error.isNull() & F.col("edits").isNotNull())
        .select("mark_id", crop.alias("crop"))
        .groupBy("mark_id")
        .agg(F.sort_array(F.collect_list("crop")).alias("crops"))
    )
    specs = records.join(masks, "mark_id", "left").join(crops, "mark_id", "left")
    specs, _ = broadcast_if_small(
        specs.select("file_path", "mark_id", "split_name", "runs", "crops")
    )
    # Set the partition count explicitly, or AQE would coalesce partitions that are small but expensive to process.
    n_partitions = int(photos.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    examples = (
        photos.join(specs, "file_path")
        .withColumn(
            "examples",
            map_images(_EXAMPLES_TYPE, extract_examples, F.struct("runs", "crops")),
        )
        .select("mark_id", "split_name", F.inline_outer("examples"))
        .repartition(n_partitions, "mark_id", "plate_no")
        .checkpoint()
        .filter(F.col("network").isNotNull())
    )

    plate_indices = F.explode(F.sequence(F.lit(0), F.col("n_plates") - 1)).alias(
        "plate_no"
    )
    reason = F.when(F.col("outline").isNull(), "bad_box").otherwise(
        F.coalesce(text_error, F.lit("no_crop"))
    )
    (
        records.filter(F.col("n_plates") > 0)
        .select("mark_id", plate_indices)
        .join(examples, ["mark_id", "plate_no"], "left_anti")
        .join(
            records.select("mark_id", F.inline("plates")),
            ["mark_id", "plate_no"],
            "left",
        )
        .select("mark_id", "plate_no", reason.alias("reason"))
        .write.parquet(f"{run_dir}/plates_left_out")
    )
    return examples


def _predict_records(
    records: DataFrame, photos: DataFrame, checkpoints: DataFrame, alphabet: str
) -> DataFrame:
    """Return each record's ``boxes`` that pass the score threshold and ``texts`` decoded from its annotated crops."""
    annotated = photos.join(broadcast_if_small(records)[0], "file_path")
    detections = detect_plates(
        annotated.select("mark_id", "content"),
        load_latest_network(checkpoints, "detector"),
        SCORE_THRESHOLD,
    )
    box = F.when(F.col("det_no").isNotNull(), F.struct("det_no", "bbox"))
    boxes = detections.groupBy("mark_id").agg(
        F.sort_array(F.collect_list(box))["bbox"].alias("boxes")
    )

    text = F.coalesce("sum_text", "box_text", "quad_text", F.lit("")).alias("text")
    texts = (
        build_annotated_crops(annotated)
        .withColumn(
            "logits",
            predict_crop_logits(load_latest_network(checkpoints, "text"), "edits"),
        )
        .groupBy("mark_id", "plate_no")
        .pivot("kind", ["box", "quad"])
        .agg(F.first("logits"))
        .toDF("mark_id", "plate_no", "logits_box", "logits_quad")
        .transform(with_decoded_texts, alphabet)
        .groupBy("mark_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("plate_no", text)))["text"].alias(
                "texts"
            )
        )
    )
    joined = records.join(boxes, "mark_id").join(texts, "mark_id", "left")
    return joined.select(
        "mark_id", "file_path", "boxes", F.coalesce("texts", F.array()).alias("texts")
    )


def plate_network_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int = EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Train the detector and text network on the annotated photos, split 80/20 by record, and save the best weights.

    Hidden layers are warm-started from the latest valid checkpoints, if any; all other weights are initialized randomly.
    The text network trains on both bounding-box and rectified crops. The run directory contains each epoch's losses
    (averaged per cell for the detector and per time step for the text network) and reports of the excluded photos,
    records and plates. It can be passed as ``weights_dir`` to the other plate jobs.

    Returns the reloaded networks' predictions for each validation record, or an empty DataFrame if there are no
    training records.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    alphabet = read_alphabet(spark)
    run_dir = next_version_path(
        spark, out_dir or f"{checkpoint_dir}/plate-training-{uuid4().hex}"
    )
    checkpoints = spark.read.schema(PLATE_WEIGHTS).parquet(
        f"{data_dir}/plate_weights.parquet"
    )
    annotations = spark.read.schema(PLATE_MARKS).parquet(
        f"{data_dir}/plate_marks.parquet"
    )
    photos = load_photos(spark, data_dir)
    records = _select_valid_records(annotations, photos, run_dir)
    if records.filter(F.col("split_name") == "train").isEmpty():
        return spark.createDataFrame([], _PREDICTIONS_SCHEMA)

    rng, networks = np.random.default_rng(seed), {
        name: load_latest_network(checkpoints, name, seed) for name in LAYER_SIZES
    }
    networks = {
        name: replace(n, output=rng.normal(0, _INIT_STDDEV, n.output.shape))
        for name, n in networks.items()
    }
    states = train_networks(
        _build_examples(records, photos, alphabet, run_dir), networks, epochs
    )

    weight_rows = []
    metric_rows = []
    max_model_id = checkpoints.agg(F.max("model_id")).first()[0] or 0
    for model_id, (name, state) in enumerate(states.items(), max_model_id + 1):
        hidden = state.best.hidden
        output = state.best.output
        params = (hidden[:-1].T, hidden[-1], output[:-1].T, output[-1])
        weight_rows.append(
            (model_id, name, *(param.ravel().tolist() for param in params))
        )
        metric_rows += [
            (name, *entry, entry[0] == state.best_epoch) for entry in state.log
        ]
    spark.createDataFrame(weight_rows, PLATE_WEIGHTS).coalesce(1).write.parquet(
        f"{run_dir}/plate_weights.parquet"
    )
    spark.createDataFrame(metric_rows, METRICS_SCHEMA).coalesce(1).write.parquet(
        f"{run_dir}/metrics"
    )
    reloaded = spark.read.schema(PLATE_WEIGHTS).parquet(
        f"{run_dir}/plate_weights.parquet"
    )
    return _predict_records(
        records.filter(F.col("split_name") == "val"), photos, reloaded, alphabet
    )
