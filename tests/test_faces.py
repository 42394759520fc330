"""Tests for chained transforms and the raw-files-to-submission job. Images outside the sample data are synthetic."""

import csv

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.functions.pictures import decode_png, encode_png
from fitloom.plans import face_models, faces
from fitloom.plans.landmarks import parse_annotations, submit
from tests import plain_pictures as plain
from tests.support import collect_sorted_rows, read_table_rows


def load_annotated_faces(
    spark, data_dir: str
) -> dict[int, tuple[np.ndarray, float, np.ndarray]]:
    """Map line number to (points, photo pixels per crop pixel, margins) for each face with a readable photo."""
    files = {
        row["file_path"]: row["content"]
        for row in read_table_rows(data_dir, "photo_files")
    }
    annotations = {}
    for row in (
        parse_annotations(spark.read.parquet(f"{data_dir}/landmark_lines.parquet"))
        .toArrow()
        .to_pylist()
    ):
        if (
            row["coords"]
            and (photo := decode_png(files.get(row["file_path"]))) is not None
        ):
            scale = min(photo.shape[:2]) / 128
            margins = (np.rint(np.array(photo.shape[1::-1]) / scale) - 128) // 2
            annotations[row["line_no"]] = (
                np.reshape(row["coords"], (-1, 2)),
                scale,
                margins,
            )
    return annotations


def test_transform_chain_keeps_image_and_landmarks_aligned(spark):
    photo = np.zeros((256, 400, 3), np.uint8)
    photo[100:102, 220:222] = 255
    samples = spark.createDataFrame(
        [
            {
                "content": encode_png(photo),
                "width": 400,
                "height": 256,
                "coords": [220, 100],
            }
        ]
    )

    def transform(df, flipped: bool):
        warped_df = faces.affine(
            faces.crop(faces.scale(df)), F.lit(90.0), F.lit(1.0), F.lit(5), F.lit(-3)
        )
        return faces.normalize(faces.flip(warped_df, F.lit(flipped))).first()

    # The dot is at (74, 50) after cropping, (50, 54) after a 90-degree rotation about (64, 64),
    # and (55, 51) after translation.
    unflipped = transform(samples, False)
    mirrored = transform(samples, True)
    without_points = transform(samples.drop("coords"), True)
    image = np.reshape(unflipped.pixels, (128, 128, 3))
    assert unflipped.coords == pytest.approx([55, 51]) and np.argwhere(
        image[..., 0] == 1
    ).tolist() == [[51, 55]]
    assert (
        image[0, 0, 0] == pytest.approx(128 / 127.5 - 1, abs=1e-6)
        and image[64, 64, 0] == -1
    )
    assert mirrored.coords == pytest.approx([128 - 55, 51])
    assert mirrored.pixels == without_points.pixels == image[:, ::-1].ravel().tolist()


def test_transformed_landmarks_match_sampled_augmentation_params(spark, large_sample):
    annotations = load_annotated_faces(spark, large_sample)
    rows = faces.landmark_transform_chain(spark, large_sample).collect()
    assert sorted(row.line_no for row in rows) == sorted(annotations)
    for row in rows:
        points, scale, margins = annotations[row.line_no]
        cos = row.zoom * np.cos(np.radians(row.angle))
        sin = row.zoom * np.sin(np.radians(row.angle))
        expected = (points / scale - margins - 64) @ [[cos, -sin], [sin, cos]] + (
            64 + row.dx,
            64 + row.dy,
        )
        expected = expected * (-1, 1) + (128, 0) if row.flipped else expected
        np.testing.assert_allclose(row.coords, expected.ravel(), atol=1e-9)
        assert row.split_name == "train" or row[3:8] == (0, 1, 0, 0, False)
        assert max(abs(row.dx), abs(row.dy)) <= 12 and len(row.block_means) == 192
    flips = [row.flipped for row in rows if row.split_name == "train"]
    assert abs(np.mean(flips) - 0.5) <= 2 / np.sqrt(len(flips))


def test_model_on_decoded_crops_has_at_most_quarter_of_mean_baseline_mse(
    spark, large_sample
):
    annotations = load_annotated_faces(spark, large_sample)
    rows = faces.landmark_folder_submission(spark, large_sample).collect()
    predicted = {
        row.line_no: np.reshape(row.coords, (-1, 2))
        for row in rows
        if row.split_name == "val"
    }
    train_annotations = [
        annotation for no, annotation in annotations.items() if no not in predicted
    ]
    mean = np.mean(
        [points / scale - margins for points, scale, margins in train_annotations],
        axis=0,
    )
    mse = np.mean([np.square(predicted[no] - annotations[no][0]) for no in predicted])
    assert (
        mse
        <= np.mean(
            [
                np.square(
                    (mean + annotations[no][2]) * annotations[no][1]
                    - annotations[no][0]
                )
                for no in predicted
            ]
        )
        / 4
    )


def test_submission_from_raw_files_matches_submission_from_tables(
    spark, sample, tmp_path
):
    lines = sorted(
        read_table_rows(sample, "landmark_lines"), key=lambda row: row["line_no"]
    )
    for part, source in (("train", "landmarks.csv"), ("test", "test_points.csv")):
        (tmp_path / part / "images").mkdir(parents=True)
        texts = [
            (row["line_text"] or "").strip("\r\n")
            for row in lines
            if row["source_file"] == source
        ]
        (tmp_path / part / source).write_text("\n".join(texts) + "\n")
    for photo in read_table_rows(sample, "photo_files"):
        if photo["file_path"].startswith("faces/"):
            (tmp_path / photo["file_path"].removeprefix("faces/")).write_bytes(
                photo["content"] or b""
            )
    (tmp_path / "test" / "images" / "notes.txt").write_text("not a photo")

    rows = collect_sorted_rows(
        faces.landmark_folder_submission(
            spark, str(tmp_path), f"{tmp_path}/out", raw_files=True
        )
    )
    assert [row[2:] for row in rows] == [
        row[2:]
        for row in collect_sorted_rows(faces.landmark_folder_submission(spark, sample))
    ]
    parts = [
        list(csv.reader(path.open()))
        for path in sorted(tmp_path.glob("out/*/submission/*.csv"))
    ]
    expected = [
        [name, *map(str, coords)]
        for split_name, _, name, coords in rows
        if split_name == "test"
    ]
    assert expected and [line for part in parts for line in part[1:]] == expected
    assert ("faces/test/images/notes.txt",) in collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/*/unreadable_photos")
    )


def test_transformed_images_match_reference_resampling(spark, sample):
    files = {
        row["file_path"]: row["content"]
        for row in read_table_rows(sample, "photo_files")
    }
    rows = faces.landmark_transform_chain(spark, sample).collect()
    for row in rows:
        crop, _, _ = plain.crop_face(
            decode_png(files[f"faces/train/images/{row.file_name}"])
        )
        y, x = np.mgrid[:128, :128]
        source = (
            (x - 64 - row.dx + 1j * (y - 64 - row.dy))
            * np.exp(1j * np.radians(row.angle))
            / row.zoom
        )
        image = plain.sample_bilinear(crop, source.real + 64, source.imag + 64, 128)[
            :, :: -1 if row.flipped else 1
        ]
        np.testing.assert_allclose(
            row.block_means, plain.average_pool(image).ravel(), atol=0.6
        )
    assert rows


def test_augmentation_helps_on_transformed_faces_and_both_models_beat_mean_baseline(
    spark, large_sample, tmp_path
):
    annotations = load_annotated_faces(spark, large_sample)
    cropped = {
        no: points / scale - margins
        for no, (points, scale, margins) in annotations.items()
    }
    rows = face_models.landmark_augmented_training(
        spark, large_sample, str(tmp_path)
    ).collect()
    val_line_nos, (cos, sin) = {row.line_no for row in rows}, np.cos(
        np.radians([8, 82])
    )
    mean, errors = (
        np.mean(
            [points for no, points in cropped.items() if no not in val_line_nos], axis=0
        ),
        {},
    )
    for row in rows:
        target = (
            (cropped[row.line_no] - 64) @ [[cos, -sin], [sin, cos]] + (74, 54)
            if row.moved
            else cropped[row.line_no]
        )
        mses = [
            np.square(prediction - target).mean()
            for prediction in (np.reshape(row.coords, (-1, 2)), mean)
        ]
        errors.setdefault((row.chain, row.moved), []).append(mses)
    errors = {trial: np.mean(mses, axis=0) for trial, mses in errors.items()}

    assert (
        len(rows) == 4 * len(val_line_nos)
        and errors["affine", True][0] < errors["plain", True][0]
    )
    assert all(
        mse <= baseline_mse / 4
        for trial, (mse, baseline_mse) in errors.items()
        if trial != ("plain", True)
    )
    reported = {
        row[:2]: row.error
        for row in spark.read.parquet(f"{tmp_path}/*/errors").collect()
    }
    assert reported == pytest.approx({trial: mse for trial, (mse, _) in errors.items()})


def test_photo_scoring_matches_reference_and_produces_submission(
    spark, sample, tmp_path
):
    photos = {
        row["file_path"]: decode_png(row["content"])
        for row in read_table_rows(sample, "photo_files")
    }
    rows = collect_sorted_rows(
        face_models.landmark_photo_scoring(spark, sample, str(tmp_path), batch_size=3)
    )
    assert [row[0] for row in rows] == sorted(
        p for p, photo in photos.items() if "faces/" in p and photo is not None
    )
    for path, width, height, coords in rows:
        crop, scale, margins = plain.crop_face(photos[path])
        inputs = (crop.transpose(2, 0, 1).ravel() / 255 - 0.5) / 0.5
        outputs = np.reshape(
            [64 + inputs[output::1942].sum() for output in range(1942)], (-1, 2)
        )
        assert (height, width) == photos[path].shape[:2]
        np.testing.assert_allclose(
            coords, ((outputs + margins) * scale).ravel(), atol=0.11 * scale
        )
    lines, predictions = (
        spark.read.parquet(p)
        for p in (f"{sample}/landmark_lines.parquet", f"{tmp_path}/*/predictions")
    )
    assert not submit(lines, predictions, f"{tmp_path}/answers").isEmpty()


def test_custom_model_scores_directory_and_reports_unreadable_files(spark, tmp_path):
    photo = np.zeros((256, 400, 3), np.uint8)
    photo[100:102, 220:222, 1] = 255
    (tmp_path / "photos").mkdir()
    for name, content in (
        ("dot.png", encode_png(photo)),
        ("notes.txt", b"not a photo"),
        ("я 1+%.png", b""),
    ):
        (tmp_path / "photos" / name).write_bytes(content)

    def load_green_argmax_model():
        return lambda crops: [[divmod(crop[1].argmax(), 128)[::-1]] for crop in crops]

    scored = face_models.landmark_photo_scoring(
        spark, "", f"{tmp_path}/out", f"{tmp_path}/photos", load_green_argmax_model
    )
    assert collect_sorted_rows(scored) == [("faces/dot.png", 400, 256, [220, 100])]
    unreadable = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/*/unreadable_photos")
    )
    assert unreadable == [("faces/notes.txt",), ("faces/я 1+%.png",)]


@pytest.mark.parametrize(
    "job",
    [
        faces.landmark_transform_chain,
        faces.landmark_folder_submission,
        face_models.landmark_augmented_training,
        face_models.landmark_photo_scoring,
    ],
)
def test_empty_tables_produce_empty_result(spark, empty, job):
    assert job(spark, empty).isEmpty()
