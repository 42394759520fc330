"""Tests for listing, decoding and cropping photos. Images outside the sample dataset are synthetic."""

import itertools
import json
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.functions.pictures import decode_png, encode_png
from fitloom.plans.photos import (
    image_folder_counts,
    list_files,
    normalize_channels,
    photo_crop_export,
)
from fitloom.plans.plates import parse_plate_annotations
from fitloom.sources.schemas import PLATE_MARKS
from tests import plain_pictures as plain
from tests.support import get_executed_plan, collect_sorted_rows, read_table_rows

NOISE_IMAGE = np.random.default_rng(0).integers(256, size=(128, 400, 3), dtype=np.uint8)


def encode_png_with_filters(pixels: np.ndarray, filters: list[int]) -> bytes:
    """Encode a PNG byte by byte according to the specification, applying the given filter type to each scanline."""
    height, width, n_channels = pixels.shape
    padded = np.pad(pixels, ((1, 0), (1, 0), (0, 0))).tolist()
    scanlines = bytearray()
    for y, filter_type in enumerate(filters):
        scanlines.append(filter_type)
        for x, channel in itertools.product(range(width), range(n_channels)):
            upper_left, up, left, value = (
                padded[y + i][x + j][channel] for i in (0, 1) for j in (0, 1)
            )
            paeth = min(
                left,
                up,
                upper_left,
                key=lambda neighbour: abs(left + up - upper_left - neighbour),
            )
            scanlines.append(
                (value - (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
            )
    header = struct.pack(">IIBBBBB", width, height, 8, n_channels - 1, 0, 0, 0)
    compressed = zlib.compress(scanlines)
    chunks = (
        b"IHDR" + header,
        b"IDAT" + compressed[:9],
        b"IDAT" + compressed[9:],
        b"IEND",
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        (len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks
    )


def test_normalize_channels_skips_missing_columns_and_preserves_others(spark):
    df = spark.createDataFrame([(255, 255)], "red int, label int").transform(
        normalize_channels, ["red", "alpha"]
    )
    assert df.first().asDict() == {"red": 1.0, "label": 255}


def test_lists_folder_without_reading_file_contents(spark, tmp_path):
    (tmp_path / "old").mkdir()
    for name, size in (("a.jpg", 3), ("b.jpg", 4), ("notes.txt", 9), ("old/c.jpg", 5)):
        (tmp_path / name).write_bytes(bytes(size))
    counts_df = image_folder_counts(spark, "", str(tmp_path), "*.jpg")
    assert collect_sorted_rows(counts_df) == [
        (f"file:{tmp_path}", 2, 7, 0),
        (f"file:{tmp_path}/old", 1, 5, 0),
    ]
    assert "content" not in get_executed_plan(list_files(spark, str(tmp_path), "*.jpg"))


@pytest.mark.parametrize("n_channels", [1, 3])
@pytest.mark.parametrize("filters", [[2, 1, 0, 2, 2, 1], [4, 3, 0, 1, 2, 4]])
def test_decode_png_supports_all_filter_types(filters, n_channels):
    pixels = NOISE_IMAGE[:6, :9, :n_channels]
    assert np.array_equal(
        decode_png(encode_png_with_filters(pixels, filters)),
        np.broadcast_to(pixels, (6, 9, 3)),
    )


def test_png_round_trip_is_lossless_and_corruption_is_detected():
    content = encode_png(NOISE_IMAGE)
    assert np.array_equal(decode_png(content), NOISE_IMAGE)
    corrupted = content[:99] + bytes([content[99] ^ 1]) + content[100:]
    assert all(
        decode_png(invalid) is None
        for invalid in (None, b"", b"stray text", content[:-1], corrupted)
    )


def test_exports_crops_from_image_folder(spark, tmp_path):
    stripes = np.tile(np.array([0, 0, 255, 255], np.uint8)[:, None], (1024, 256, 3))
    # The quadrilateral runs down and to the right at a slope of 3/4. Its upper half is white.
    y, x = np.mgrid[:400, :400]
    slanted = np.repeat(
        np.where(4 * y - 3 * (x - 48) < 200, 255, 0).astype(np.uint8)[..., None],
        3,
        axis=2,
    )
    images = {
        "faces/a b.jpg": NOISE_IMAGE,
        "faces/wall.jpg": stripes,
        "cars/level.jpg": NOISE_IMAGE,
        "cars/slanted.jpg": slanted,
    }
    contents = {name: encode_png(pixels) for name, pixels in images.items()} | {
        "faces/cut.jpg": b"x"
    }
    for name, content in contents.items():
        (tmp_path / "photos" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "photos" / name).write_bytes(content)
    boxes = {
        "cars/level.jpg": [[320, 70], [-4, 6], [320, 6], [-4, 70]],
        "cars/slanted.jpg": [[48, 0], [368, 240], [320, 304], [0, 64]],
        "cars/absent.jpg": [[0, 0]] * 4,
    }
    records = [
        json.dumps({"file": name, "nums": [{"box": box}]})
        for name, box in boxes.items()
    ]
    edge_case_boxes = [[[5, 5]] * 4, [[0, 0], [2**31 - 1, 0], [2**31 - 1, 64], [0, 64]]]
    records += [
        json.dumps(
            {"file": "faces/a b.jpg", "nums": [{"box": box} for box in edge_case_boxes]}
        )
    ]
    spark.createDataFrame(list(enumerate(records)), PLATE_MARKS).write.parquet(
        f"{tmp_path}/plate_marks.parquet"
    )

    result_rows = photo_crop_export(
        spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/photos"
    ).collect()
    saved_rows = spark.read.parquet(f"{tmp_path}/out/version-000000/crops").collect()
    crops = {(row.file_path, row.kind): decode_png(row.content) for row in saved_rows}
    assert (
        len(result_rows) == len(crops) == 8
        and crops["faces/a b.jpg", "quad"][:, 1:].max() == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/*/unreadable_photos")
    ) == [("faces/cut.jpg",)]
    rejected = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/*/crops_left_out").select(
            "mark_id", "reason"
        )
    )
    assert rejected == [
        (2, "no_photo"),
        (2, "no_photo"),
        (3, "empty_box"),
        (3, "not_convex"),
    ]
    assert (1, 136, 0) in [
        (row.scale_coef, row.margin_x, row.margin_y) for row in saved_rows
    ]
    assert np.array_equal(crops["faces/a b.jpg", "face"], NOISE_IMAGE[:, 136:264])
    assert np.abs(crops["faces/wall.jpg", "face"] - 127.5).max() == 0.5
    assert all(
        np.array_equal(crops["cars/level.jpg", kind], NOISE_IMAGE[6:70, :320])
        for kind in ("box", "quad")
    )
    rectified = crops["cars/slanted.jpg", "quad"]
    assert rectified[:30].min() == 255 and rectified[34:].max() == 0


def test_exported_crops_match_reference_resampling(spark, sample):
    photos = {
        row["file_path"]: decode_png(row["content"])
        for row in read_table_rows(sample, "photo_files")
    }
    photos = {path: photo for path, photo in photos.items() if photo is not None}
    expected = {
        (path, "face", -1, -1): plain.crop_face(photo)[0]
        for path, photo in photos.items()
        if "faces/" in path
    }
    annotations_df = parse_plate_annotations(
        spark.read.parquet(f"{sample}/plate_marks.parquet")
    ).filter(F.col("file_path").isin(*photos))
    for plate in annotations_df.select(
        "file_path", "mark_id", F.inline("plates")
    ).collect():
        photo, points = photos[plate.file_path], np.maximum(plate.outline, 0)
        (left, top), (right, bottom), sums, diffs = (
            points.min(0),
            points.max(0),
            points.sum(1),
            points @ [-1, 1],
        )
        corners = points[
            [sums.argmin(), diffs.argmin(), sums.argmax(), diffs.argmax()]
        ].tolist()
        if photo[top:bottom, left:right].size:
            expected[plate.file_path, "box", *plate[1:3]] = plain.resize_to_plate(
                photo[top:bottom, left:right]
            )
        if plain.is_strictly_convex(corners):
            expected[plate.file_path, "quad", *plate[1:3]] = plain.resize_to_plate(
                plain.warp_perspective(photo, corners)
            )

    crops = collect_sorted_rows(photo_crop_export(spark, sample))
    assert [crop[:4] for crop in crops] == sorted(expected)
    for *key, means in crops:
        np.testing.assert_allclose(
            means, plain.average_pool(expected[tuple(key)]).ravel(), atol=0.6
        )


def test_crop_export_handles_empty_tables(spark, empty):
    assert photo_crop_export(spark, empty).isEmpty()
