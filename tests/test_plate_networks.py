"""Test plate network inference and training against reference implementations. Non-sample images are synthetic."""

import itertools
import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.functions.pictures import decode_png, encode_png
from fitloom.plans import plate_networks, plate_training
from fitloom.plans.photos import build_annotated_crops
from fitloom.plans.plate_networks import PlateNetwork, plate_photo_reading
from fitloom.plans.plates import (
    parse_plate_annotations,
    plate_reading,
    join_points_to_plates,
    read_alphabet,
    with_decoded_texts,
)
from fitloom.sources.photos import load_photos, with_image_size
from fitloom.sources.schemas import PLATE_WEIGHTS
from tests import plain_pictures as plain
from tests.support import recorded_plans, collect_sorted_rows, read_table_rows


def reference_forward_pass(network: PlateNetwork, inputs: np.ndarray) -> np.ndarray:
    return (
        np.maximum(inputs @ network.hidden[:-1] + network.hidden[-1], 0)
        @ network.output[:-1]
        + network.output[-1]
    )


def reference_probabilities(detector: PlateNetwork, photo: np.ndarray) -> np.ndarray:
    cells = plain.average_pool(photo, 2) / 255
    padded, (n_rows, n_columns, _) = (
        np.pad(cells, ((1, 1), (1, 1), (0, 0))),
        cells.shape,
    )
    inputs = np.dstack(
        [padded[i : i + n_rows, j : j + n_columns] for i in range(3) for j in range(3)]
    )
    return 1 / (1 + np.exp(-reference_forward_pass(detector, inputs)[..., 0]))


def reference_detections(detector: PlateNetwork, photo: np.ndarray) -> list[tuple]:
    """Return the bounding box, score and corners of each connected component, using flood fill from its first cell."""
    probabilities = reference_probabilities(detector, photo)
    detections = []
    unvisited = set(map(tuple, np.argwhere(probabilities > 0.05).tolist()))
    while unvisited:
        unvisited -= set(component := [min(unvisited)])
        for i, j in component:
            neighbours = unvisited & set(
                itertools.product((i - 1, i, i + 1), (j - 1, j, j + 1))
            )
            component += neighbours
            unvisited -= neighbours
        points = np.fliplr(
            sorted(
                {
                    (2 * i + di, 2 * j + dj)
                    for i, j in component
                    for di in (0, 2)
                    for dj in (0, 2)
                }
            )
        )
        (left, top), (right, bottom), sums, diffs = (
            points.min(0),
            points.max(0),
            points.sum(1),
            points @ [-1, 1],
        )
        corners = points[
            [sums.argmin(), diffs.argmin(), sums.argmax(), diffs.argmax()]
        ].tolist()
        box = [[left, top], [right, top], [right, bottom], [left, bottom]]
        score = pytest.approx(max(probabilities[cell] for cell in component))
        detections.append(
            (
                [left, top, right, bottom],
                score,
                corners if plain.is_strictly_convex(corners) else box,
            )
        )
    return detections


def reference_logits(reader: PlateNetwork, pixels: np.ndarray) -> np.ndarray:
    greyscale = np.pad(
        plain.average_pool(plain.resize_to_plate(pixels), 4).mean(axis=2) / 255,
        ((0, 0), (4, 4)),
    )
    return reference_forward_pass(
        reader,
        np.array(
            [greyscale[:, 4 * step : 4 * step + 12].ravel() for step in range(20)]
        ),
    )


def compute_iou(a: list, b: list) -> float:
    intersection = np.maximum(
        np.minimum(a[2:], b[2:]) - np.maximum(a[:2], b[:2]), 0
    ).prod()
    return intersection / (
        np.subtract(a[2:], a[:2]).prod()
        + np.subtract(b[2:], b[:2]).prod()
        - intersection
    )


def test_eight_connected_cells_form_one_detection(spark):
    ring = np.zeros((13, 21, 3), np.uint8)
    rng = np.random.default_rng(0)
    ring[2:10, 2:12] = ring[10:12, 12:14] = 255
    ring[4:8, 4:10] = 0
    noise = (
        rng.integers(256, size=(20, 24, 3)) * (rng.random((20, 24, 1)) < 0.45)
    ).astype(np.uint8)
    photos = {"ring": ring, "specks": noise.repeat(2, 0).repeat(2, 1), "dark": ring[:2]}
    files = {
        name: encode_png(photo)
        for name, photo in {**photos, "tiny": ring[:1, :1]}.items()
    } | {"cut": b""}
    detector = PlateNetwork(1, np.eye(28)[:, [12]], np.array([[20.0], [-10.0]]))
    detections = plate_networks.detect_plates(
        spark.createDataFrame(files.items(), ["file_path", "content"]), detector
    )

    rows = collect_sorted_rows(
        detections.select("file_path", "det_no", "bbox", "score", "corners")
    )
    expected = [
        (name, det_no, *row)
        for name, p in photos.items()
        for det_no, row in enumerate(reference_detections(detector, p))
    ]
    assert [row for row in rows if row[1] is not None] == expected and len(
        expected
    ) > 10
    assert expected[0][:3] == ("ring", 0, [2, 2, 14, 12])
    assert [row[0] for row in rows if row[1] is None] == ["cut", "dark", "tiny"]


@pytest.mark.parametrize("size", [(2, 2), (3, 9), (301, 403), (5, 20_001)])
def test_scores_all_cells_without_materializing_sliding_windows(monkeypatch, size):
    rng = np.random.default_rng(0)
    detector = PlateNetwork(1, rng.normal(size=(28, 5)), rng.normal(size=(6, 1)))
    photo = rng.integers(256, size=(*size, 3), dtype=np.uint8)
    monkeypatch.setattr(plate_networks, "sliding_window_view", None)
    probabilities = 1 / (
        1 + np.exp(-plate_networks.compute_cell_logits(detector, photo))
    )
    np.testing.assert_allclose(
        probabilities, reference_probabilities(detector, photo), rtol=1e-10, strict=True
    )


def test_loads_latest_valid_checkpoint(spark):
    valid_weights = ([0.5] * 27, [0.0], [1.0], [0.0])
    rows = [
        (1, "detector", *valid_weights),
        (2, "detector", *valid_weights),
        (3, "detector", *valid_weights[:3], [float("nan")]),
    ]
    checkpoints = spark.createDataFrame(
        [*rows, (4, "detector", [], [], [], [0.0]), (5, "text", *valid_weights)],
        PLATE_WEIGHTS,
    )
    assert [
        plate_networks.load_latest_network(checkpoints, name).model_id
        for name in ("detector", "text")
    ] == [2, None]


def test_saved_networks_detect_and_recognize_annotated_plates(spark, sample):
    detections = with_decoded_texts(
        plate_networks.plate_network_inference(spark, sample), read_alphabet(spark)
    )
    files = read_table_rows(sample, "photo_files")
    readable_paths = [
        row["file_path"] for row in files if decode_png(row["content"]) is not None
    ]
    records = parse_plate_annotations(
        spark.read.parquet(f"{sample}/plate_marks.parquet")
    ).filter(F.col("file_path").isin(readable_paths))
    plates = records.select("mark_id", "file_path", F.inline("plates"))
    centres = detections.withColumns(
        {axis: (F.col(f"{axis}_min") + F.col(f"{axis}_max")) / 2 for axis in "xy"}
    )
    matches = join_points_to_plates(centres, plates).collect()

    assert len({(row.mark_id, row.plate_no) for row in matches}) >= 0.9 * plates.count()
    assert not detections.filter(
        F.col("file_path").startswith("plates/test/")
    ).isEmpty()

    reader = plate_networks.load_latest_network(
        spark.read.parquet(f"{sample}/plate_weights.parquet"), "text"
    )
    crops = build_annotated_crops(
        records.join(with_image_size(load_photos(spark, sample)), "file_path")
    ).filter("kind = 'quad'")
    crops = crops.withColumn(
        "logits_quad", plate_networks.predict_crop_logits(reader, "edits")
    )
    decoded_df = with_decoded_texts(
        crops.withColumn("logits_box", F.col("logits_quad")), read_alphabet(spark)
    )
    assert (
        np.mean(
            [
                predicted == annotated
                for predicted, annotated in decoded_df.select(
                    "quad_text", "text"
                ).collect()
            ]
        )
        >= 0.7
    )


def test_ctc_posteriors_match_brute_force_path_enumeration():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(3), 5)
    total = 0.0
    expected = np.zeros((5, 3))
    for path in itertools.product(range(3), repeat=5):
        if [label for label, _ in itertools.groupby(path) if label] == [1, 1, 2]:
            total += probabilities[range(5), path].prod()
            expected[range(5), path] += probabilities[range(5), path].prod()
    log_likelihood, posteriors = plate_training.ctc_posteriors(
        np.log(probabilities), [1, 1, 2]
    )
    assert log_likelihood == pytest.approx(
        np.log(total)
    ) and posteriors == pytest.approx(expected / total)


def test_end_to_end_plate_recognition_matches_reference(spark, samples_dir, tmp_path):
    data_dir = f"{samples_dir}/sf0.001"
    weights = spark.read.parquet(f"{data_dir}/plate_weights.parquet")
    alphabet = read_alphabet(spark)
    detector, reader = (
        plate_networks.load_latest_network(weights, name)
        for name in ("detector", "text")
    )
    files = {
        row["file_path"]: row["content"] or b""
        for row in read_table_rows(data_dir, "photo_files")
    }
    files = {
        path: content for path, content in files.items() if path.startswith("plates/")
    } | {"plates/test/x": b"x"}
    detections = iter(
        collect_sorted_rows(
            plate_networks.plate_network_inference(spark, data_dir, f"{tmp_path}/run")
        )
    )
    expected = []
    for path, content in sorted(files.items()):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
        name, texts = path[max(path.find("test/"), 0) :], []
        if (photo := decode_png(content)) is None:
            expected.append((path, name, False, None, None))
            continue
        for det_no, ((left, top, right, bottom), score, corners) in enumerate(
            reference_detections(detector, photo)
        ):
            crops = photo[top:bottom, left:right], plain.warp_perspective(
                photo, corners
            )
            row, logits = next(detections), [
                reference_logits(reader, crop) for crop in crops
            ]
            assert row[:8] == (path, det_no, left, top, right, bottom, score, corners)
            assert np.abs(np.subtract(row[8:], logits)).mean() < 0.1
            classes = [
                label
                for label, _ in itertools.groupby(
                    np.sum(row[8:], axis=0).argmax(axis=1)
                )
                if label
            ]
            texts += [
                (left, det_no, "".join(alphabet[label - 1] for label in classes))
            ] * (row[6] > 0.95)
        expected.append(
            (path, name, True, " ".join(text for *_, text in sorted(texts)), len(texts))
        )
    assert next(detections, None) is None and any(row[3] for row in expected)

    input_dirs = {"photo_dir": f"{tmp_path}/plates", "weights_dir": data_dir}
    assert (
        collect_sorted_rows(
            plate_photo_reading(spark, "", f"{tmp_path}/out", **input_dirs)
        )
        == expected
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/*/unreadable_photos")
    ) == [r[:1] for r in expected if not r[2]]
    assert (
        collect_sorted_rows(
            plate_photo_reading(
                spark, "", marks_file=f"{tmp_path}/out/*/marks", **input_dirs
            )
        )
        == expected
    )
    two_step_df = plate_reading(
        spark, data_dir, detections_dir=f"{tmp_path}/run/version-000000"
    ).filter("n_plates > 0")
    assert collect_sorted_rows(two_step_df) == [
        row[:2] + row[3:] for row in expected if row[4]
    ]


def test_detection_and_recognition_each_use_one_python_udf_pass(spark, tmp_path):
    photo = np.zeros((12, 20, 3), np.uint8)
    photo[2:8, 4:16] = 255
    photos = spark.createDataFrame(
        [("plate", encode_png(photo)), ("cut", b"")], ["file_path", "content"]
    )
    detector = PlateNetwork(1, np.eye(28)[:, [12]], np.array([[20.0], [-10.0]]))
    reader = PlateNetwork(2, np.ones((193, 1)), np.ones((2, 23)))
    with recorded_plans() as plans:
        scored_df = plate_networks._score_both_crops(
            plate_networks.detect_plates(photos, detector), reader, str(tmp_path)
        )
    assert plans[0].count(") ArrowEvalPython") == 2

    unreadable_row, plate_row = sorted(scored_df.collect())
    assert (
        unreadable_row.readable,
        unreadable_row.logits_box,
        unreadable_row.logits_quad,
    ) == (False, None, None)
    assert plate_row.logits_box == pytest.approx(
        reference_logits(reader, photo[2:8, 4:16])
    )
    assert np.shape(plate_row.logits_quad) == (20, 23)


def test_crop_uses_annotated_bbox_when_valid(spark):
    outline = [[9, 5], [1, 5], [1, 1], [9, 1]]
    plate_entries = [
        {"box": outline, "bbox": [0, 0, 12, 7]},
        {"box": outline},
        {"box": outline, "bbox": [1, 2]},
    ]
    annotations = [
        (1, json.dumps({"file": "a", "nums": []})),
        (2, json.dumps({"file": "a", "nums": plate_entries})),
    ]
    photos = spark.createDataFrame(
        [("a", encode_png(np.zeros((8, 16, 3), np.uint8)))], ["file_path", "content"]
    )
    plates = plate_networks.get_annotated_plates(
        photos, spark.createDataFrame(annotations, ["mark_id", "record_json"])
    )
    assert collect_sorted_rows(plates.select("det_no", "bbox")) == [
        (0, [0, 0, 12, 7]),
        (1, [1, 1, 9, 5]),
        (2, [1, 1, 9, 5]),
    ]
    assert plates.first().corners == [[1, 1], [9, 1], [9, 5], [1, 5]]


def test_detection_requires_valid_checkpoints_for_both_networks(
    spark, samples_dir, tmp_path
):
    weights = spark.read.parquet(f"{samples_dir}/sf0.001/plate_weights.parquet")
    weights.filter(F.col("network") == "detector").write.parquet(
        f"{tmp_path}/plate_weights.parquet"
    )
    readings = plate_photo_reading(
        spark, f"{samples_dir}/sf0.001", weights_dir=str(tmp_path)
    ).filter("readable")
    assert collect_sorted_rows(readings.select("plates", "n_plates").distinct()) == [
        ("", 0)
    ]


@pytest.mark.parametrize("name", ["detector", "text"])
def test_gradients_of_both_layers_match_finite_differences(name):
    rng, (n_inputs, _, n_outputs) = (
        np.random.default_rng(0),
        plate_networks.LAYER_SIZES[name],
    )
    network = PlateNetwork(
        None, rng.normal(0, 0.2, (n_inputs + 1, 5)), rng.normal(0, 0.5, (6, n_outputs))
    )
    image = rng.integers(256, size=(4, 320, 3), dtype=np.uint8).repeat(16, axis=0)
    if name == "detector":
        runs = [{"y": y, "x_from": 10, "x_to": 41} for y in range(8, 20)]
        fit_fn, example = plate_training.detector_fit, plate_training.pack_cells(
            image, runs
        )
        p = reference_probabilities(network, image)
        targets = np.zeros((32, 160))
        targets[4:10, 5:20], targets[4:10, 20] = 1, 0.5
        assert fit_fn(network, example).loss == pytest.approx(
            -(targets * np.log(p) + (1 - targets) * np.log1p(-p)).sum()
        )
    else:
        fit_fn, example = plate_training.reader_fit, plate_training.pack_greyscale(
            image
        ) | {"seq": [3, 3, 7]}

    for layer, sums in zip(
        ("hidden", "output"),
        plate_training.compute_curvature_and_gradients(
            network, fit_fn(network, example)
        ),
    ):
        weights = getattr(network, layer)
        for delta in 1e-8 * rng.normal(size=(3, *weights.shape)):
            loss_plus, loss_minus = (
                fit_fn(replace(network, **{layer: weights + s * delta}), example).loss
                for s in (1, -1)
            )
            assert np.vdot(sums[:, len(weights) :], delta) == pytest.approx(
                (loss_plus - loss_minus) / 2, rel=1e-4
            )


def test_batched_fit_equals_sum_of_single_crop_fits():
    rng = np.random.default_rng(0)
    reader = PlateNetwork(
        None, rng.normal(0, 0.2, (193, 5)), rng.normal(0, 0.5, (6, 23))
    )
    label_seqs = [[3, 3, 7], [], [1, 2, 1], [5], [22, 4, 4, 9, 1]]
    crops = [
        plate_training.pack_greyscale(rng.integers(256, size=(64, 320, 3)))
        | {"seq": seq}
        for seq in label_seqs
    ]
    batch_fit = plate_training.reader_fit(reader, *crops)
    single_fits = [plate_training.reader_fit(reader, c) for c in crops]
    assert batch_fit.loss == pytest.approx(sum(fit.loss for fit in single_fits))
    for batch_sums, *crop_sums in zip(
        *(
            plate_training.compute_curvature_and_gradients(reader, fit)
            for fit in (batch_fit, *single_fits)
        )
    ):
        np.testing.assert_allclose(batch_sums, sum(crop_sums), atol=1e-9)


@pytest.mark.parametrize("n_tiles", [1, 16], ids=["noise", "tiled wall"])
def test_windows_are_deduplicated_before_training_and_loss_covers_all_cells(n_tiles):
    rng = np.random.default_rng(0)
    detector = PlateNetwork(
        None, rng.normal(0, 0.2, (28, 5)), rng.normal(0, 0.5, (6, 1))
    )
    tile = rng.integers(256, size=(96 // n_tiles, 96 // n_tiles, 3), dtype=np.uint8)
    photo = np.tile(tile, (n_tiles, n_tiles, 1))[:95]
    targets = np.zeros((47, 48))
    targets[44, 1:5], targets[45:, 1:5] = 0.5, 1
    example = plate_training.pack_cells(
        photo, [{"y": y, "x_from": 2, "x_to": 10} for y in range(89, 95)]
    )
    fit = plate_training.detector_fit(detector, example)
    p = reference_probabilities(detector, photo)
    assert fit.loss == pytest.approx(
        -(targets * np.log(p) + (1 - targets) * np.log1p(-p)).sum()
    )
    assert fit.counts.sum() == targets.size
    assert len(fit.inputs) == targets.size if n_tiles == 1 else len(fit.inputs) < 50


def test_trained_networks_detect_and_recognize_held_out_plates(
    spark, large_sample, tmp_path
):
    predictions = plate_training.plate_network_training(
        spark, large_sample, str(tmp_path)
    )
    annotations = parse_plate_annotations(
        spark.read.parquet(f"{large_sample}/plate_marks.parquet")
    )
    records = predictions.join(annotations, "mark_id").checkpoint()
    is_true_positive, is_detected = [], []
    for record in records.collect():
        true_boxes = [
            [*np.min(plate.outline, 0), *np.max(plate.outline, 0)]
            for plate in record.plates
        ]
        is_true_positive += [
            any(compute_iou(box, true_box) >= 0.5 for true_box in true_boxes)
            for box in record.boxes
        ]
        is_detected += [
            any(compute_iou(box, true_box) >= 0.5 for box in record.boxes)
            for true_box in true_boxes
        ]
        assert len(record.texts) == len(true_boxes)
    text_pairs = records.select(F.inline(F.arrays_zip("texts", "plates.text"))).toDF(
        "read", "text"
    )
    in_alphabet_df = text_pairs.filter(
        F.col("text").rlike(rf"\A[{read_alphabet(spark)}]*\z")
    )
    (char_error_rate,) = in_alphabet_df.agg(
        F.sum(F.levenshtein("read", "text")) / F.sum(F.length("text"))
    ).first()
    assert (
        np.mean(is_true_positive) >= 0.7
        and np.mean(is_detected) >= 0.85
        and char_error_rate <= 0.3
    )

    metrics = spark.read.parquet(f"{tmp_path}/*/metrics").collect()
    initial_df, trained_df = (
        spark.read.parquet(f"{path}/plate_weights.parquet")
        for path in (large_sample, tmp_path / "*")
    )
    for name in ("detector", "text"):
        losses = {row.epoch_no: row.val_loss for row in metrics if row.network == name}
        (saved_epoch,) = [
            row for row in metrics if row.network == name and row.is_saved
        ]
        assert saved_epoch.val_loss == min(losses.values()) < losses[0]
        initial = plate_networks.load_latest_network(initial_df, name)
        trained = plate_networks.load_latest_network(trained_df, name)
        assert trained.model_id is not None and not np.allclose(
            initial.hidden, trained.hidden
        )
    n_usable = (
        annotations.count()
        - spark.read.parquet(f"{tmp_path}/*/records_left_out").count()
    )
    assert records.count() == n_usable - (n_usable * 8 // 10 - 1)


@pytest.mark.parametrize(
    "job",
    [
        plate_networks.plate_network_inference,
        plate_photo_reading,
        plate_training.plate_network_training,
    ],
)
def test_empty_tables(spark, empty, job):
    assert job(spark, empty).isEmpty()
