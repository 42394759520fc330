"""Tests for landmark file I/O, geometry, randomized jobs and model training."""

import csv
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fitloom.functions.arrays import sum_batches
from fitloom.operators.least_squares import (
    TrainingSchedule,
    load_checkpoint,
    train_linear_layer,
)
from fitloom.plans import landmarks
from fitloom.plans.landmarks_sql import CROPPED_POINTS, POINT_ERRORS
from fitloom.sources.schemas import IMAGE_FILES, LANDMARK_LINES
from tests.support import is_finite, collect_sorted_rows, run_sql, read_table_rows

POINT_KEYS = ["line_no", "point_no"]


def load_annotated_points(data_dir: str) -> pd.DataFrame:
    """Return every annotated point in crop coordinates (``crop_x, crop_y``) and photo coordinates (``u, v``)."""
    sql = f"""
        SELECT line_no, point_no, split_name, x AS crop_x, y AS crop_y, width, height, list_count(pixels) AS n_pixels,
               round((x + margin_x) / scale_coef) AS u, round((y + margin_y) / scale_coef) AS v
        FROM ({CROPPED_POINTS}) JOIN image_files ON file_path = 'faces/train/images/' || file_name"""
    return run_sql(sql, data_dir).to_pandas()


def join_with_annotations(result_df, data_dir: str) -> pd.DataFrame:
    points = result_df.toArrow().to_pandas()
    annotations = load_annotated_points(data_dir)
    merged = points.merge(annotations, on=POINT_KEYS, validate="one_to_one")
    assert len(merged) == len(points) == len(annotations)
    return merged


def assert_about_half_true(flags: pd.Series) -> None:
    assert abs(flags.sum() - len(flags) / 2) <= 2 * math.sqrt(len(flags))


def test_raw_lines_are_numbered_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 300,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    files = {
        "a.csv": [f"line\t{i}" * (i % 4) for i in range(200)],
        "b.csv": ["header", "only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    expected = sorted(
        (i, name, line) for name, lines in files.items() for i, line in enumerate(lines)
    )
    assert (
        collect_sorted_rows(landmarks.read_numbered_lines(spark, str(tmp_path)))
        == expected
    )


def test_parses_annotation_file_into_typed_points(spark, awkward, tmp_path):
    coords_tsv = "\t".join(map(str, range(1942)))
    (tmp_path / "faces.tsv").write_text(
        f"header\na.jpg\t{coords_tsv}\n\nnobody.jpg\t{coords_tsv}\n"
    )
    loaded = landmarks.landmark_annotations_load(
        spark, awkward, f"{tmp_path}/out", f"{tmp_path}/faces.tsv"
    )
    statuses = [row[:3] for row in collect_sorted_rows(loaded)]
    assert statuses == [
        (1, "a.jpg", "ok"),
        (2, None, "blank"),
        (3, "nobody.jpg", "no_image"),
    ]
    (face,) = spark.read.parquet(
        f"{tmp_path}/out/version-000000/annotations/status=ok"
    ).collect()
    assert face.points == [(i, i + 1) for i in range(0, 1942, 2)]


def test_inference_maps_crop_coordinates_back_to_photo_coordinates(spark, tmp_path):
    points = [(10, -20), (300, 40)] + [(0, 0)] * 969
    line = "\t".join(["a.jpg", *(str(value) for point in points for value in point)])
    lines = spark.createDataFrame([(1, "landmarks.csv", line)], LANDMARK_LINES)
    lines.write.parquet(f"{tmp_path}/landmark_lines.parquet")
    photo = ("faces/train/images/a.jpg", 1, 512, 256, [0] * 192, None)
    spark.createDataFrame([photo], IMAGE_FILES).write.parquet(
        f"{tmp_path}/image_files.parquet"
    )

    cropped = [
        row[-2:]
        for row in collect_sorted_rows(
            landmarks.landmark_dataset_build(spark, str(tmp_path))
        )
    ]
    assert cropped[:2] == [(-59, -10), (86, 20)]
    restored = landmarks.landmark_batch_inference(
        spark, str(tmp_path), load_model=lambda: lambda batch: [cropped]
    )
    assert [row[-2:] for row in collect_sorted_rows(restored)] == points


def test_flip_augmentation_mirrors_all_points_of_a_face(spark, any_tables):
    points = join_with_annotations(
        landmarks.landmark_flip_augment(spark, any_tables), any_tables
    )
    assert (
        points.x == np.where(points.flipped, points.width - points.u, points.u)
    ).all()
    assert (points.y == points.v).all()
    faces = points[["line_no", "flipped"]].drop_duplicates()
    assert faces.line_no.is_unique
    assert_about_half_true(faces.flipped)


def test_affine_params_are_in_range_and_applied_about_image_centre(spark, any_tables):
    p = join_with_annotations(
        landmarks.landmark_affine_augment(spark, any_tables), any_tables
    )
    centre = p.width // 2 + 1j * (p.height // 2)
    expected = (
        centre
        + (p.u + 1j * p.v - centre) * p.zoom * np.exp(-1j * np.radians(p.angle))
        + p.dx
        + 1j * p.dy
    )
    np.testing.assert_allclose(p.x + 1j * p.y, expected, atol=1e-9)

    faces = p[
        ["line_no", "angle", "zoom", "dx", "dy", "width", "height"]
    ].drop_duplicates()
    assert faces.line_no.is_unique
    assert faces.angle.between(-10, 10).all() and faces.zoom.between(0.9, 1.1).all()
    assert (faces.dx.abs() <= faces.width // 10).all() and (
        faces.dy.abs() <= faces.height // 10
    ).all()
    for flags in (
        faces.angle > 0,
        faces.zoom > 1,
        faces.dx > 0,
        (faces.angle > 0) == (faces.zoom > 1),
    ):
        assert_about_half_true(flags)


@pytest.mark.parametrize(
    "job",
    [
        landmarks.landmark_flip_augment,
        landmarks.landmark_affine_augment,
        landmarks.prediction_sample,
    ],
)
def test_random_output_depends_on_seed_but_not_partitioning(
    spark, sample, request, job
):
    def compute_checksum(**job_kwargs) -> int:
        result = job(spark, sample, **job_kwargs)
        return result.agg(F.bit_xor(F.xxhash64(*result.columns))).first()[0]

    baseline = compute_checksum()
    request.getfixturevalue("many_partitions")
    assert compute_checksum() == baseline != compute_checksum(seed=1)


def test_error_quantiles_are_within_rank_tolerance(spark, any_tables):
    sql = f"SELECT model_name, point_no, list(sqrt(dx * dx + dy * dy)) AS errors FROM ({POINT_ERRORS}) GROUP BY ALL"
    groups = run_sql(sql, any_tables).to_pylist()
    sorted_errors = {
        (group["model_name"], group["point_no"]): np.sort(group["errors"])
        for group in groups
    }
    rows = landmarks.landmark_error_quantiles(spark, any_tables).collect()
    assert len(rows) == len(sorted_errors)
    for row in rows:
        errors = sorted_errors[row.model_name, row.point_no]
        assert row.n == len(errors) and row.p50 <= row.p95
        for value, quantile in ((row.p50, 0.5), (row.p95, 0.95)):
            ranks = 1 + np.flatnonzero(np.abs(errors - value) < 1e-9)
            assert np.abs(ranks - quantile * row.n).min() <= 0.01 * row.n + 1


def test_samples_latest_valid_predictions_without_duplicates(spark, any_tables):
    latest_ids = defaultdict(dict)
    for row in sorted(
        read_table_rows(any_tables, "landmark_preds"), key=lambda row: row["pred_id"]
    ):
        points = row["points"] or ()
        if len(points) == 971 and all(
            p and is_finite(p["x"]) and is_finite(p["y"]) for p in points
        ):
            latest_ids[row["model_name"]][row["file_path"]] = row["pred_id"]

    sampled = collect_sorted_rows(landmarks.prediction_sample(spark, any_tables))
    assert [row[:2] for row in sampled] == [
        (m, i + 1)
        for m in sorted(latest_ids)
        for i in range(min(8, len(latest_ids[m])))
    ]
    assert len({row[3] for row in sampled}) == len(sampled)
    assert all(
        (latest_ids[model][path], len(latest_ids[model])) == (pred_id, n)
        for model, _, path, pred_id, n in sampled
    )


def test_prediction_sampling_is_uniform(spark, tmp_path):
    origin = F.struct(
        F.lit(0).cast("float").alias("x"), F.lit(0).cast("float").alias("y")
    )
    spark.range(20_000).select(
        F.col("id").alias("pred_id"),
        (F.col("id") % 10).cast("string").alias("file_path"),
        F.floor(F.col("id") / 10).cast("string").alias("model_name"),
        F.array_repeat(origin, 971).alias("points"),
    ).write.parquet(f"{tmp_path}/landmark_preds.parquet")
    counts = Counter(
        row.file_path
        for row in landmarks.prediction_sample(
            spark, str(tmp_path), 3, seed=5
        ).collect()
    )
    assert sum(counts.values()) == 6000
    assert all(abs(counts[str(item)] - 600) < 80 for item in range(10))


@pytest.mark.usefixtures("many_partitions")
def test_submission_files_have_headers_and_preserve_request_order(
    spark, sample, tmp_path
):
    submission = collect_sorted_rows(
        landmarks.landmark_submission(spark, sample, str(tmp_path))
    )
    written = []
    for path in sorted(tmp_path.glob("*/submission/*/*.csv")):
        header, *lines = csv.reader(path.read_text().splitlines())
        assert (header[:3], header[-1], len(header)) == (
            ["file_name", "Point_M0_X", "Point_M0_Y"],
            "Point_M29_Y",
            61,
        )
        written += [
            (path.parent.name, name, list(map(int, coords))) for name, *coords in lines
        ]
    assert written == [
        (f"model_name={model}", name, coords) for model, _, name, coords in submission
    ]

    requests = spark.read.parquet(f"{tmp_path}/version-000000/requests")
    failed_df = requests.where(F.col("status") != "ok").select("line_no")
    requested = {
        row["line_no"]
        for row in read_table_rows(sample, "landmark_lines")
        if row["source_file"] == "test_points.csv"
    }
    assert {line_no for (line_no,) in collect_sorted_rows(failed_df)} == requested - {
        0
    } - {row[1] for row in submission}


def test_subset_export_writes_first_lines_of_each_source_file(spark, sample, tmp_path):
    subset_df = landmarks.landmark_subset_export(spark, sample, str(tmp_path))
    lines = sorted(
        read_table_rows(sample, "landmark_lines"), key=lambda row: row["line_no"]
    )
    for source in ("landmarks.csv", "test_points.csv"):
        (path,) = tmp_path.glob(f"*/lines/source_file={source}/*.txt")
        first_lines = [
            row["line_text"] or "" for row in lines if row["source_file"] == source
        ][:17]
        assert path.read_bytes().decode() == "\n".join(first_lines) + "\n"
    matched_df = (
        subset_df.where(F.col("image_found"))
        .select("source_file", "file_name")
        .distinct()
    )
    assert spark.read.parquet(f"{tmp_path}/*/photos").count() == matched_df.count() > 0


def test_custom_model_receives_batches_of_configured_size(spark):
    def load_model():
        return lambda batch: np.column_stack(
            [batch.max(axis=1), np.full(len(batch), len(batch))]
        )

    photos = spark.range(0, 7, 1, 1).withColumn(
        "pixels", F.concat(F.array("id"), F.array_repeat(F.lit(2), 191))
    )
    predictions = photos.select(
        "id", landmarks.predict_from_pixels("pixels", load_model, batch_size=3)
    )
    assert collect_sorted_rows(predictions) == [
        (i, [(max(i, 2) / 255 - 0.5) / 0.5, 3 if i < 6 else 1]) for i in range(7)
    ]


@pytest.mark.parametrize(
    ("val_input", "val_target", "n_checkpoints", "weight"),
    [(1.0, 0.75, 2, 0.75), (0.0, 1.0, 1, 0.5)],
    ids=["worse after the second epoch", "tied throughout"],
)
def test_checkpoint_is_saved_only_when_val_loss_strictly_improves(
    spark, tmp_path, val_input, val_target, n_checkpoints, weight
):
    # Each epoch moves the weight halfway to 1: 0.5, 0.75, 0.875 and so on.
    examples = [
        ("train", -1.0, -1.0),
        ("train", 1.0, 1.0),
        ("val", val_input, val_target),
    ]
    df = spark.createDataFrame(
        examples, "split_name string, input double, target double"
    )

    def to_matrices(batch):
        return batch["input"].to_numpy()[:, None], batch["target"].to_numpy()[:, None]

    assert train_linear_layer(
        df,
        to_matrices,
        1,
        1,
        str(tmp_path),
        TrainingSchedule(epochs=5, rate_growth=1.0),
    )
    assert load_checkpoint(spark, str(tmp_path))[0].item() == pytest.approx(weight)
    assert len(list(tmp_path.glob("checkpoint/version-*"))) == n_checkpoints
    assert spark.read.parquet(f"{tmp_path}/metrics").count() == 5

    nan_val_df = df.replace(val_target, math.nan, ["target"]).where(
        F.col("split_name") == "val"
    )
    train_linear_layer(
        df.unionByName(nan_val_df),
        to_matrices,
        1,
        1,
        f"{tmp_path}/diverged",
        TrainingSchedule(epochs=1),
    )
    assert not list(tmp_path.glob("diverged/checkpoint/*"))


def test_trained_model_halves_mean_baseline_mse_on_held_out_faces(
    spark, large_sample, tmp_path
):
    predicted = (
        landmarks.landmark_model_training(spark, large_sample, str(tmp_path), "trial")
        .toArrow()
        .to_pandas()
    )
    samples = load_annotated_points(large_sample).query("n_pixels == 192")
    means = (
        samples.query("split_name == 'train'")
        .groupby("point_no")[["crop_x", "crop_y"]]
        .mean()
    )
    held_out = samples.query("split_name == 'val'").merge(
        predicted, how="outer", on=POINT_KEYS, validate="one_to_one"
    )

    targets = held_out[["crop_x", "crop_y"]].to_numpy()
    mse = np.square(held_out[["x", "y"]].to_numpy() - targets).mean()
    assert (
        mse <= np.square(means.loc[held_out.point_no].to_numpy() - targets).mean() / 2
    )
    assert mse == pytest.approx(
        spark.read.parquet(f"{tmp_path}/trial/*/metrics")
        .agg(F.min("val_loss"))
        .first()[0]
    )
    assert spark.read.csv(f"{tmp_path}/trial/*/submission", header=True).count() > 0


def test_training_handles_small_and_empty_datasets(spark, awkward, empty):
    predicted = landmarks.landmark_model_training(spark, awkward).toArrow().to_pandas()
    assert (
        len(predicted)
        == len(load_annotated_points(awkward).query("split_name == 'val'"))
        > 0
    )
    assert np.isfinite(predicted[["x", "y"]]).all(axis=None)
    assert landmarks.landmark_model_training(spark, empty).isEmpty()


def test_sum_batches_limits_arrow_batch_bytes_for_wide_rows(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    faces = spark.range(5000, numPartitions=1).select(
        F.array_repeat(F.col("id").cast("smallint"), 1942)
    )
    original_value = spark.conf.get(config_key)
    n_rows, n_oversized = sum_batches(
        faces, lambda batch: np.array([len(batch), batch.nbytes > 8 << 20], float)
    )
    assert (n_rows, n_oversized, spark.conf.get(config_key)) == (
        5000,
        0,
        original_value,
    )
