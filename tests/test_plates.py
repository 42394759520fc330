"""Test plate annotation parsing, outline geometry and text decoding against hand-computed cases."""

import json

import pytest
from pyspark.sql import functions as F

from fitloom.plans import plates
from fitloom.plans.plates import (
    ctc_collapse,
    encode_text,
    parse_plate_annotations,
    read_alphabet,
)
from fitloom.sources.schemas import PLATE_MARKS
from tests.support import collect_sorted_rows

LOGITS_SCHEMA = "logits_box array<array<float>>, logits_quad array<array<float>>"
TEXT_COLUMNS = ("box_text", "quad_text", "sum_text")


def create_plate_marks_df(spark, *outlines):
    records = [
        json.dumps({"file": "a.jpg", "nums": [{"box": outline}]})
        for outline in outlines
    ]
    return spark.createDataFrame(list(enumerate(records)), PLATE_MARKS)


def test_reads_alphabet_from_first_line_of_file(spark, tmp_path):
    (tmp_path / "alphabet.txt").write_bytes("AБ' \r\nignored\n".encode())
    assert read_alphabet(spark, f"{tmp_path}/alphabet.txt") == "AБ' "
    assert read_alphabet(spark) == "0123456789ABCEHKMOPTXY"


def test_parses_json_array_file_into_records(spark, tmp_path):
    # The plate number is synthetic.
    plate = {"box": [[0, 0], [9, 0], [9, 3], [0, 3]], "text": "A000AA00"}
    records = [{"file": "a.jpg", "nums": [{"box": None}, plate]}, {"file": "b.jpg"}, 7]
    (tmp_path / "marks.json").write_text(json.dumps(records, indent=2))
    parsed_df = plates.plate_marks_load(
        spark, "", f"{tmp_path}/out", f"{tmp_path}/marks.json"
    )
    statuses = [row[1:4] for row in collect_sorted_rows(parsed_df)]
    assert statuses == [
        ("ok", "a.jpg", 2),
        ("no_nums", "b.jpg", None),
        ("bad_json", None, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/*/plates").select("plate_no", "text")
    ) == [(1, "A000AA00")]
    samples = plates.ocr_dataset_build(spark, "", marks_file=f"{tmp_path}/marks.json")
    assert collect_sorted_rows(samples.select("boxed", "plate_text")) == [
        (False, "A000AA00"),
        (True, "A000AA00"),
    ]


def test_sample_and_rejected_counts_reconcile_with_input(spark, awkward, tmp_path):
    samples = plates.ocr_dataset_build(spark, awkward, f"{tmp_path}/ocr").filter(
        F.col("boxed")
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/ocr/*/left_out")
    records = plates.plate_marks_load(spark, awkward, f"{tmp_path}/load")
    totals = records.agg(
        F.sum("n_plates"), F.sum("n_usable"), F.count_if(F.col("status") != "ok")
    )
    n_plates, n_usable, n_malformed = totals.first()
    assert samples.count() + rejected_df.count() == n_plates + n_malformed
    assert spark.read.parquet(f"{tmp_path}/load/*/plates").count() == n_usable


def test_ctc_collapse_merges_repeats_unless_separated_by_blank(spark):
    df = spark.createDataFrame(
        [([1, 1, 0, 1, 2, 2],), ([0, 0],), ([],), (None,)], "classes array<int>"
    )
    assert [row[0] for row in df.select(ctc_collapse("classes", "ab")).collect()] == [
        "aab",
        "",
        "",
        None,
    ]


def test_argmax_breaks_ties_by_lowest_class_index(spark):
    logits = [[0.0, 1.0, 1.0], [2.0, 2.0, 0.0]] + [[0.0, 0.0, 5.0]] * 18
    detections = spark.createDataFrame([(logits, logits)], LOGITS_SCHEMA)
    assert collect_sorted_rows(
        plates.with_decoded_texts(detections, "ab").select(*TEXT_COLUMNS)
    ) == [("ab", "ab", "ab")]


def test_summed_logits_can_decode_differently_from_both_crops(spark):
    detections = spark.createDataFrame(
        [([[5.0, 0.0, 4.0]] * 20, [[0.0, 5.0, 4.0]] * 20)], LOGITS_SCHEMA
    )
    assert collect_sorted_rows(
        plates.with_decoded_texts(detections, "ab").select(*TEXT_COLUMNS)
    ) == [("", "a", "b")]


def test_encode_and_collapse_round_trip_with_special_characters(spark):
    alphabet = "'\\Я\U0001f697 "
    text = "\U0001f697'Я \\"
    encoded = encode_text(F.lit(text + "?"), alphabet)
    assert collect_sorted_rows(
        spark.range(1).select(encoded, ctc_collapse(encoded, alphabet))
    ) == [([4, 1, 3, 5, 2, 0], text)]


def test_corner_order_is_normalized_regardless_of_input_order(spark, tmp_path):
    corners = [(1, 0), (9, 6), (9, 9), (0, 4)]
    annotations = create_plate_marks_df(
        spark, corners, corners[::-1], corners[2:] + corners[:2]
    )
    annotations.write.parquet(f"{tmp_path}/plate_marks.parquet")
    rectified = collect_sorted_rows(plates.plate_quad_rectify(spark, str(tmp_path)))
    assert [row[2:] for row in rectified] == [(*sum(corners, ()), 10, 4)] * 3


@pytest.mark.parametrize(
    ("outline", "runs"),
    [
        ([(1, 1), (4, 1), (4, 3), (1, 3)], [(1, 1, 4), (2, 1, 4)]),
        ([(-5, -5), (50, -5), (50, 2), (-5, 2)], [(0, 0, 6), (1, 0, 6)]),
        (
            [(0, 0), (4, 4), (4, 0), (0, 4)],
            [(1, 0, 1), (1, 3, 4), (2, 0, 2), (2, 2, 4), (3, 0, 1), (3, 3, 4)],
        ),
        ([(2, 2)] * 4, []),
    ],
    ids=["rectangle", "beyond the photo", "self-crossing", "collapsed"],
)
def test_mask_pixels_match_spatial_join(spark, outline, runs):
    records = parse_plate_annotations(create_plate_marks_df(spark, outline))
    photo_df = spark.createDataFrame(
        [("a.jpg", 6, 5)], "file_path string, width int, height int"
    )
    assert plates.build_detector_targets(records, photo_df).first().masks == [runs]
    points = [("a.jpg", float(x), float(y)) for x in range(6) for y in range(5)]
    pixels_df = spark.createDataFrame(points, "file_path string, x double, y double")
    matched_df = plates.join_points_to_plates(
        pixels_df, records.select("file_path", F.inline("plates"))
    ).select("y", "x")
    assert collect_sorted_rows(matched_df) == [
        (y, x) for y, start, stop in runs for x in range(start, stop)
    ]
