"""License plate jobs over ``plate_marks``, ``plate_detections`` and ``image_files``.

An annotation is the JSON record ``{"file": PATH, "nums": [{"box": [[x, y], ...], "text": PLATE}]}``. An outline is four
corners, ``array<struct<x: int, y: int>>``, with y increasing downward. Point-in-polygon tests use the even-odd rule:
a point is inside when an odd number of edges cross its horizontal line strictly to its right, where an edge crosses if
exactly one of its endpoints has a greater y. The rule also covers self-intersecting and degenerate outlines.

Logits are a list of 20 time steps, each a list of class scores. Class 0 is the CTC blank and class c is character c of
the alphabet. Detections are deduplicated after their logits are decoded, so logits are never shuffled.

The jobs are ordered by topic: training data from annotations, detector post-processing, and text recognition.
"""

import math
from importlib import resources
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import all_finite
from fitloom.operators.skew import broadcast_if_small
from fitloom.sources.json_arrays import read_json_arrays, write_json_arrays
from fitloom.sources.schemas import IMAGE_FILES, PLATE_DETECTIONS, PLATE_MARKS
from fitloom.storage import ensure_checkpoint_dir, next_version_path

PLATE_LABEL = 1
N_CORNERS = 4
N_STEPS = 20
TEST_FOLDER = "plates/test/"
CONFIDENT_SCORE = 0.95
NEAR_SCORE = 0.9
FALLBACK_SCORE = 0.5
SWEEP_PERCENTS = (50, 70, 80, 90, 95, 99)
# Valid plate formats, where L is a letter and D is a digit.
PLATE_FORMATS = ("LDDDLLDD", "LDDDLLDDD")

# The fields are variants so that a value of the wrong JSON type is detected rather than coerced.
_RECORDS_SCHEMA = "array<struct<file: variant, nums: variant, _checksum: bigint>>"
# The required JSON type of each entry field, and the Spark type it is cast to.
_ENTRY_TYPES = {
    "box": ("ARRAY<ARRAY<BIGINT>>", "array<array<int>>"),
    "text": ("STRING", "string"),
    "bbox": ("ARRAY<BIGINT>", "array<int>"),
}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Grid cell sizes, in pixels, for the spatial join of points to outlines. The last is wider than any outline.
_GRID_SIDES = (1 << 7, 1 << 11, 1 << 32)
_MAX_CELLS_ACROSS = 4


def read_alphabet(spark: SparkSession, path: str | None = None) -> str:
    """Read the alphabet from the first line of a text file, defaulting to the file bundled with the package."""
    if path:
        content = "".join(
            row.value for row in spark.read.text(path, wholetext=True).take(1)
        )
    else:
        content = (
            resources.files("fitloom.sources")
            .joinpath("plate_alphabet.txt")
            .read_text("utf-8")
        )
    alphabet = (
        content.removeprefix("\N{BYTE ORDER MARK}").partition("\n")[0].rstrip("\r")
    )
    if not alphabet:
        raise ValueError(f"the first line of {path} is empty")
    return alphabet


def _parse_outline(pairs: Column) -> Column:
    """Convert a list of four non-null [x, y] pairs to an outline. Return null for any other input."""

    def is_pair(pair: Column) -> Column:
        return (
            (F.array_size(pair) == 2)
            & F.get(pair, 0).isNotNull()
            & F.get(pair, 1).isNotNull()
        )

    corners = F.transform(
        pairs,
        lambda pair: F.struct(F.get(pair, 0).alias("x"), F.get(pair, 1).alias("y")),
    )
    return F.when(
        (F.array_size(pairs) == N_CORNERS) & F.forall(pairs, is_pair), corners
    )


def clip_negative(outline: Column | str) -> Column:
    """Clip the outline's negative coordinates to 0."""
    return F.transform(
        outline,
        lambda p: F.struct(
            *(F.greatest(p[axis], F.lit(0)).alias(axis) for axis in "xy")
        ),
    )


def order_corners(outline: Column, tie_order: tuple[int, ...] = (0, 1, 2, 3)) -> Column:
    """Order the corners as top-left, top-right, bottom-right, bottom-left, using the extremes of x + y and y - x.

    The same point may be selected for several corners. Ties go to the position that comes first in ``tie_order``.
    """
    per_corner = []
    for rank, position in enumerate(tie_order):
        corner = outline[position]
        x, y = corner["x"].cast("bigint"), corner["y"].cast("bigint")
        fields = F.lit(rank).alias("rank"), corner.alias("corner")
        per_corner.append(
            [
                F.struct(cost.alias("cost"), *fields)
                for cost in (x + y, y - x, -(x + y), x - y)
            ]
        )
    return F.array(*(F.least(*candidates)["corner"] for candidates in zip(*per_corner)))


def _corner_columns(quad: Column) -> list[Column]:
    """Flatten ordered corners into the columns ``tl_x`` through ``bl_y``."""
    names = ("tl", "tr", "br", "bl")
    return [
        quad[position][axis].alias(f"{name}_{axis}")
        for position, name in enumerate(names)
        for axis in "xy"
    ]


def crop_size(quad: Column) -> list[Column]:
    """Return ``crop_width`` and ``crop_height`` of the rectified crop, given ordered corners.

    Each is the longer of two opposite sides, truncated to an integer.
    """

    def side_length(start: int, end: int) -> Column:
        dx, dy = (quad[start][axis].cast("double") - quad[end][axis] for axis in "xy")
        return F.sqrt(dx * dx + dy * dy)

    return [
        F.greatest(side_length(0, 1), side_length(3, 2))
        .try_cast("int")
        .alias("crop_width"),
        F.greatest(side_length(0, 3), side_length(1, 2))
        .try_cast("int")
        .alias("crop_height"),
    ]


def bounding_box(outline: Column) -> Column:
    """Return the outline's bounding box as ``[x_min, y_min, x_max, y_max]``."""
    xs, ys = outline["x"], outline["y"]
    return F.array(F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys))


def is_strictly_convex(quad: Column) -> Column:
    """Check that the cross products at all four corners are nonzero and share a sign.

    Coordinates must be non-negative.
    """
    xs, ys = (
        [
            quad[corner % N_CORNERS][axis].cast("bigint")
            for corner in range(N_CORNERS + 2)
        ]
        for axis in "xy"
    )
    cross_products = [
        (xs[i + 1] - xs[i]) * (ys[i + 2] - ys[i + 1])
        - (ys[i + 1] - ys[i]) * (xs[i + 2] - xs[i + 1])
        for i in range(N_CORNERS)
    ]
    return (F.least(*cross_products) > 0) | (F.greatest(*cross_products) < 0)


def _outline_edges(outline: Column) -> Column:
    """Return the edges in 64-bit coordinates, each directed downward from ``(x, top)`` to ``(x + dx, bottom)``."""

    def build_edge(a: Column, b: Column) -> Column:
        is_downward = a["y"] <= b["y"]
        upper_x = F.when(is_downward, a["x"]).otherwise(b["x"]).cast("bigint")
        lower_x = F.when(is_downward, b["x"]).otherwise(a["x"]).cast("bigint")
        return F.struct(
            upper_x.alias("x"),
            (lower_x - upper_x).alias("dx"),
            F.least(a["y"], b["y"]).cast("bigint").alias("top"),
            F.greatest(a["y"], b["y"]).cast("bigint").alias("bottom"),
        )

    return F.zip_with(
        outline,
        F.concat(F.slice(outline, 2, N_CORNERS - 1), F.slice(outline, 1, 1)),
        build_edge,
    )


def parse_plate_annotations(
    annotations: DataFrame, with_bbox: bool = False
) -> DataFrame:
    """Parse each annotation record into ``mark_id, status, file_path, n_plates, plates``.

    The status is bad_json, no_file, no_nums or ok. ``n_plates`` counts all entries of an ok record, and ``plates``
    lists those with four integer corners as ``plate_no, outline, text``; ``text`` is null unless it is a JSON string.
    ``with_bbox`` adds each entry's own ``bbox`` (left, top, right, bottom), which is null unless it is four integers.

    Spark's JSON parser ignores trailing content after the first value. To validate that a record is exactly one object,
    it is wrapped in a two-element array whose second element is a sentinel holding the record's checksum.
    """
    names = ("box", "text", "bbox") if with_bbox else ("box", "text")

    def cast_if_type(variant: Column, json_type: str, data_type: str) -> Column:
        return F.when(
            F.schema_of_variant(variant) == json_type, variant.try_cast(data_type)
        )

    def extract_fields(entry: Column) -> Column:
        return F.struct(
            *(
                F.try_variant_get(entry, f"$.{name}", "variant").alias(name)
                for name in names
            )
        )

    def cast_entry(entry: Column) -> Column:
        return F.struct(
            *(
                cast_if_type(entry[name], *_ENTRY_TYPES[name]).alias(name)
                for name in names
            )
        )

    def to_plate(entry: Column, plate_no: Column) -> Column:
        outline = _parse_outline(entry["box"])
        plate = F.struct(
            plate_no.alias("plate_no"),
            outline.alias("outline"),
            entry["text"].alias("text"),
        )
        return (
            plate.withField("bbox", F.when(all_finite(entry["bbox"], 4), entry["bbox"]))
            if with_bbox
            else plate
        )

    checksum = F.xxhash64("record_json")
    wrapped = F.concat(
        F.lit("["),
        "record_json",
        F.lit(',{"_checksum":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    is_single_object = (F.array_size("parts") == 2) & (
        F.get("parts", 1)["_checksum"] == checksum
    )
    # A variant cannot hold duplicate keys, even unknown ones. In that case, reparse the list for known fields only.
    reparsed_entries = F.transform(
        F.from_json("record_json", "nums array<string>", _STRICT_JSON)["nums"],
        lambda entry: F.from_json(
            entry, ", ".join(f"{name} variant" for name in names), _STRICT_JSON
        ),
    )
    variant_entries = F.transform(
        F.col("record.nums").try_cast("array<variant>"), extract_fields
    )
    fields = F.struct(
        cast_if_type(F.col("record.file"), "STRING", "string").alias("file_path"),
        F.coalesce(variant_entries, reparsed_entries).alias("entries"),
    )
    status = (
        F.when(F.col("record").isNull(), "bad_json")
        .when(F.col("file_path").isNull(), "no_file")
        .when(F.col("entries").isNull(), "no_nums")
        .otherwise("ok")
    )
    entries = F.when(F.col("file_path").isNotNull(), F.col("entries"))
    plates = F.filter(
        F.transform(F.transform(entries, cast_entry), to_plate),
        lambda p: p["outline"].isNotNull(),
    )
    contents = F.struct(
        status.alias("status"),
        F.array_size(entries).alias("n_plates"),
        plates.alias("plates"),
    )
    # Exploding a one-element array stops the optimiser from inlining an expensive expression at every reference.
    return (
        annotations.withColumn(
            "parts",
            F.explode(F.array(F.from_json(wrapped, _RECORDS_SCHEMA, _STRICT_JSON))),
        )
        .select(
            "mark_id",
            "record_json",
            F.when(is_single_object, F.get("parts", 0)).alias("record"),
        )
        .select("*", F.inline(F.array(fields)))
        .select("*", F.inline(F.array(contents)))
        .select("mark_id", "status", "file_path", "n_plates", "plates")
    )


def read_annotation_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``mark_id, record_json`` from multi-line files that each contain one JSON array.

    A record's id is a hash of its file path plus its position, so later records in a file count as newer. Large files
    are split across tasks.
    """
    mark_id = F.shiftright(F.xxhash64("file_path"), 1) + F.col("position")
    return read_json_arrays(spark, path).select(
        mark_id.alias("mark_id"), F.col("element").alias("record_json")
    )


def plate_marks_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    marks_file: str | None = None,
) -> DataFrame:
    """Load the JSON annotations into a table of valid plates, quarantine invalid records, and count plates per record.

    If given, ``marks_file`` is the path of annotation files to read instead of the stored records.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    run_dir = next_version_path(
        spark, out_dir or f"{checkpoint_dir}/marks-{uuid4().hex}"
    )
    if marks_file:
        annotations = read_annotation_files(spark, marks_file)
    else:
        annotations = spark.read.schema(PLATE_MARKS).parquet(
            f"{data_dir}/plate_marks.parquet"
        )
    records = parse_plate_annotations(annotations).checkpoint()

    records.select("mark_id", "file_path", F.inline("plates")).write.parquet(
        f"{run_dir}/plates"
    )
    counts = records.select(
        "mark_id",
        "status",
        "file_path",
        "n_plates",
        F.array_size("plates").alias("n_usable"),
    )
    counts.write.partitionBy("status").parquet(f"{run_dir}/records")
    return counts


def plate_marks_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the valid annotation records as JSON array files, the format that labelling and training tools expect.

    Read the files back and return ``n_records``, ``n_plates`` and ``n_usable`` per image.
    """
    path = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/marks-export-{uuid4().hex}"
    )
    records = spark.read.schema(PLATE_MARKS).parquet(f"{data_dir}/plate_marks.parquet")
    invalid, _ = broadcast_if_small(
        parse_plate_annotations(records)
        .filter(F.col("status") != "ok")
        .select("mark_id")
    )
    write_json_arrays(
        records.join(invalid, "mark_id", "left_anti").select("record_json"), path
    )
    return (
        parse_plate_annotations(read_annotation_files(spark, path))
        .groupBy("file_path")
        .agg(F.count("*"), F.sum("n_plates"), F.sum(F.array_size("plates")))
        .toDF("file_path", "n_records", "n_plates", "n_usable")
    )


def encode_text(text: Column | str, alphabet: str) -> Column:
    """Encode each code point of a text as its class index, or 0 if it is not in the alphabet."""
    return F.transform(
        F.regexp_extract_all(text, F.lit("(?s)."), 0),
        lambda char: F.instr(F.lit(alphabet), char),
    )


def ocr_dataset_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alphabet_file: str | None = None,
    marks_file: str | None = None,
) -> DataFrame:
    """Write the OCR training set and a report of invalid records, invalid boxes and missing texts.

    Each plate yields two samples: its outline, and its bounding box, in which the text appears tilted. If given,
    ``marks_file`` is the path of annotation files to read instead of the stored records.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    run_dir = next_version_path(
        spark, out_dir or f"{checkpoint_dir}/text-samples-{uuid4().hex}"
    )
    alphabet = read_alphabet(spark, alphabet_file)
    if marks_file:
        annotations = read_annotation_files(spark, marks_file)
    else:
        annotations = spark.read.schema(PLATE_MARKS).parquet(
            f"{data_dir}/plate_marks.parquet"
        )
    records = parse_plate_annotations(annotations).checkpoint()
    plates = records.select("mark_id", "file_path", F.inline("plates"))

    invalid_records = records.filter(F.col("status") != "ok").select(
        "mark_id", F.col("status").alias("reason")
    )
    bad_plate_nos = F.array_except(
        F.sequence(F.lit(0), F.col("n_plates") - 1), "plates.plate_no"
    )
    bad_boxes = records.filter(F.col("n_plates") > 0).select(
        "mark_id", F.explode(bad_plate_nos).alias("plate_no")
    )
    missing_texts = plates.filter(F.col("text").isNull()).select("mark_id", "plate_no")
    rejected = (
        bad_boxes.withColumn("reason", F.lit("bad_box"))
        .unionByName(missing_texts.withColumn("reason", F.lit("no_text")))
        .unionByName(invalid_records, allowMissingColumns=True)
    )
    rejected.write.parquet(f"{run_dir}/left_out")

    corner_coords = F.flatten(
        F.transform("outline", lambda corner: F.array(corner["x"], corner["y"]))
    )
    samples = (
        plates.filter(F.col("text").isNotNull())
        .withColumns(
            {"outline": clip_negative("outline"), "seq": encode_text("text", alphabet)}
        )
        .withColumn("boxed", F.explode(F.lit([False, True])))
        .select(
            "mark_id",
            "plate_no",
            "boxed",
            "file_path",
            F.when(F.col("boxed"), bounding_box(F.col("outline")))
            .otherwise(corner_coords)
            .alias("coords"),
            F.col("text").alias("plate_text"),
            "seq",
            F.array_size("seq").alias("seq_len"),
        )
    )
    samples.write.parquet(f"{run_dir}/samples")
    return spark.read.schema(samples.schema).parquet(f"{run_dir}/samples")


def _run_length_mask(edges: Column) -> Column:
    """Rasterise the edges into a run-length mask of ``y, x_from, x_to`` (exclusive), clipped to the row's image.

    This is a scanline fill, so the cost scales with the outline's height rather than the image's area.
    """

    def intersect(edge: Column, y: Column) -> Column:
        """Return the edge's x at ``y``, clipped to the image.

        Uses integer ceiling division, falling back to decimals where 64 bits would overflow.
        """
        y_offset = y - edge["top"]
        dx = edge["dx"]
        dy = edge["bottom"] - edge["top"]
        round_up = F.when(dx > 0, dy - 1).otherwise(0)
        x_offset = F.coalesce(
            F.call_function(
                "div", F.try_add(F.try_multiply(y_offset, dx), round_up), dy
            ),
            F.call_function("div", y_offset.cast("decimal(11, 0)") * dx + round_up, dy),
        )
        return F.least(F.greatest(edge["x"] + x_offset, F.lit(0)), "width").cast("int")

    def scan_row(y: Column) -> Column:
        crossed = F.filter(
            edges, lambda edge: (edge["top"] <= y) & (y < edge["bottom"])
        )
        return F.struct(
            y.alias("y"),
            F.sort_array(F.transform(crossed, lambda edge: intersect(edge, y))).alias(
                "xs"
            ),
        )

    def to_runs(row: Column) -> Column:
        y, xs = row["y"].alias("y"), row["xs"]
        return F.array(
            *(
                F.struct(
                    y, F.get(xs, i).alias("x_from"), F.get(xs, i + 1).alias("x_to")
                )
                for i in (0, 2)
            )
        )

    first_row, last_row = (
        F.least(F.greatest(y, F.lit(0)), F.col("height") - 1).cast("int")
        for y in (F.array_min(edges["top"]), F.array_max(edges["bottom"]))
    )
    runs = F.flatten(
        F.transform(F.transform(F.sequence(first_row, last_row), scan_row), to_runs)
    )
    return F.filter(runs, lambda run: run["x_from"] < run["x_to"])


def build_detector_targets(
    records: DataFrame, images: DataFrame, *kept: str
) -> DataFrame:
    """Build one training target per ok record whose image has a known size.

    A target holds parallel arrays of plate numbers, boxes, labels and masks. The ``kept`` columns are passed through.
    """
    return (
        records.filter(F.col("status") == "ok")
        .join(images.filter((F.col("width") > 0) & (F.col("height") > 0)), "file_path")
        .select(
            "mark_id",
            "file_path",
            "width",
            "height",
            F.col("plates.plate_no").alias("plate_nos"),
            F.transform("plates.outline", bounding_box).alias("boxes"),
            F.array_repeat(F.lit(PLATE_LABEL), F.array_size("plates")).alias("labels"),
            F.transform(
                F.transform("plates.outline", _outline_edges), _run_length_mask
            ).alias("masks"),
            *kept,
        )
    )


def detection_targets_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    marks_file: str | None = None,
) -> DataFrame:
    """Write the detector's training targets, and return each plate's box, label and number of mask pixels.

    If given, ``marks_file`` is the path of annotation files to read instead of the stored records.
    """
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/targets-{uuid4().hex}"
    )
    if marks_file:
        annotations = read_annotation_files(spark, marks_file)
    else:
        annotations = spark.read.schema(PLATE_MARKS).parquet(
            f"{data_dir}/plate_marks.parquet"
        )
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    targets = build_detector_targets(parse_plate_annotations(annotations), images)
    targets.write.parquet(f"{run_dir}/targets")

    plates = F.arrays_zip("plate_nos", "boxes", "labels", "masks")
    bounds = [
        F.get("box", i).alias(name)
        for i, name in enumerate(("x_min", "y_min", "x_max", "y_max"))
    ]
    n_pixels = F.aggregate(
        "mask",
        F.lit(0).cast("bigint"),
        lambda area, run: area + (run["x_to"] - run["x_from"]),
    )
    return (
        spark.read.schema(targets.schema)
        .parquet(f"{run_dir}/targets")
        .select(
            "mark_id",
            "file_path",
            F.inline(plates).alias("plate_no", "box", "label_no", "mask"),
        )
        .select(
            "mark_id",
            "plate_no",
            "file_path",
            *bounds,
            "label_no",
            n_pixels.alias("mask_pixels"),
        )
    )


def plate_quad_rectify(
    spark: SparkSession, data_dir: str, size_as_listed: bool = False
) -> DataFrame:
    """Order each annotated plate's corners and compute its rectified crop size, clipping negative coordinates to 0.

    ``size_as_listed`` computes the size from the corners in annotation order, to reproduce crops sized that way.
    """
    annotations = spark.read.schema(PLATE_MARKS).parquet(
        f"{data_dir}/plate_marks.parquet"
    )
    return (
        parse_plate_annotations(annotations)
        .select("mark_id", F.inline("plates"))
        .withColumn("outline", clip_negative("outline"))
        .withColumn("quad", order_corners(F.col("outline")))
        .withColumn("measured", F.col("outline" if size_as_listed else "quad"))
        .select(
            "mark_id",
            "plate_no",
            *_corner_columns(F.col("quad")),
            *crop_size(F.col("measured")),
        )
    )


def detection_crop_geometry(
    spark: SparkSession,
    data_dir: str,
    threshold: float = CONFIDENT_SCORE,
    labels_file: str | None = None,
) -> DataFrame:
    """Return the label name, ordered corners and rectified crop size of each confident detection.

    Falls back to the bounding box if the outline is missing or malformed. ``labels_file`` is a CSV file with a header
    and the columns ``label_no`` and ``label_name``; without it, only plates get a label name.
    """
    detections = spark.read.schema(PLATE_DETECTIONS).parquet(
        f"{data_dir}/plate_detections.parquet"
    )
    if labels_file:
        labels, _ = broadcast_if_small(
            spark.read.csv(labels_file, "label_no int, label_name string", header=True)
        )
        labelled = detections.join(labels, "label_no", "left")
    else:
        labelled = detections.withColumn(
            "label_name", F.when(F.col("label_no") == PLATE_LABEL, "plate")
        )

    score = F.col("score")
    box = F.array("x_min", "y_min", "x_max", "y_max")
    xs, ys = (
        [
            F.col(f"{axis}_{bound}").try_cast("int").alias(axis)
            for bound in ("min", "max")
        ]
        for axis in "xy"
    )
    box_outline = F.array(*(F.struct(x, y) for y in ys for x in xs))
    return (
        labelled.filter((score > threshold) & (score < math.inf) & all_finite(box, 4))
        .withColumn("outline", _parse_outline(F.col("corners")))
        .select(
            "det_id",
            "label_name",
            F.col("outline").isNull().alias("from_box"),
            F.coalesce("outline", box_outline).alias("outline"),
        )
        .distinct()
        .withColumn("quad", order_corners(F.col("outline"), tie_order=(0, 2, 1, 3)))
        .select(
            "det_id",
            "label_name",
            "from_box",
            *_corner_columns(F.col("quad")),
            *crop_size(F.col("quad")),
        )
    )


def detection_threshold_fallback(
    spark: SparkSession,
    data_dir: str,
    confident: float = CONFIDENT_SCORE,
    near: float = NEAR_SCORE,
    fallback: float = FALLBACK_SCORE,
) -> DataFrame:
    """Filter detections by score, with a fallback threshold for images that have no confident detection.

    Scores above ``confident`` are always kept. Other scores must exceed ``near`` if the image has a confident
    detection, and ``fallback`` if it does not.
    """
    score = F.col("score")
    candidates = (
        spark.read.schema(PLATE_DETECTIONS)
        .parquet(f"{data_dir}/plate_detections.parquet")
        .filter((score > min(confident, near, fallback)) & (score < math.inf))
        .select("det_id", "file_path", "score")
    )
    confident_images = (
        candidates.filter(score > confident)
        .select("file_path", F.lit(True).alias("is_sure"))
        .distinct()
    )
    reason = (
        F.when(score > confident, "confident")
        .when(F.col("is_sure").isNotNull() & (score > near), "near")
        .when(F.col("is_sure").isNull() & (score > fallback), "fallback")
    )
    # Spark cannot split a skewed join if one side is already partitioned by the join key, so repartition that side.
    return (
        candidates.distinct()
        .join(
            confident_images.repartition(F.xxhash64("file_path")), "file_path", "left"
        )
        .select("det_id", "file_path", "score", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def detection_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test images with zero, one or multiple boxes at each score threshold, in a single pass."""
    detections = spark.read.schema(PLATE_DETECTIONS).parquet(
        f"{data_dir}/plate_detections.parquet"
    )
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    score = F.col("score")
    is_test_image = F.col("file_path").startswith(TEST_FOLDER)

    box_counts = (
        detections.filter(
            is_test_image & (score > min(SWEEP_PERCENTS) / 100) & (score < math.inf)
        )
        .select("det_id", "file_path", "score")
        .distinct()
        .groupBy("file_path")
        .agg(
            *(
                F.count_if(score > percent / 100).alias(f"above_{percent}")
                for percent in SWEEP_PERCENTS
            )
        )
    )
    threshold_stats = []
    for percent in SWEEP_PERCENTS:
        n_boxes = F.coalesce(f"above_{percent}", F.lit(0))
        threshold_stats.append(
            F.struct(
                F.lit(percent).alias("threshold_pct"),
                F.coalesce(F.sum(n_boxes), F.lit(0)).alias("n_boxes"),
                F.count_if(n_boxes == 0).alias("photos_none"),
                F.count_if(n_boxes == 1).alias("photos_one"),
                F.count_if(n_boxes > 1).alias("photos_many"),
            )
        )
    return (
        images.filter(is_test_image & (F.col("width") > 0))
        .join(box_counts, "file_path", "left")
        .agg(F.array(*threshold_stats).alias("tallies"))
        .select(F.inline("tallies"))
    )


def join_points_to_plates(points: DataFrame, plates: DataFrame) -> DataFrame:
    """Join rows with ``x, y`` to the rows of the same ``file_path`` whose ``outline`` contains the point.

    A multi-level grid index avoids a cross join within each image. Each outline is indexed by the few cells it overlaps
    in the finest grid that suits its size. Each point probes its own cell in every grid, so it is tested only against
    nearby outlines, and only once against each.
    """
    left, top, right, bottom = (F.get("box", i).cast("bigint") for i in range(4))
    extent, cell_size, (fine, coarse, coarsest) = (
        F.greatest(right - left, bottom - top),
        F.col("side"),
        _GRID_SIDES,
    )
    grid = F.when(extent < fine * _MAX_CELLS_ACROSS, fine).when(
        extent < coarse * _MAX_CELLS_ACROSS, coarse
    )
    indexed_plates = (
        plates.withColumns(
            {
                "box": bounding_box(F.col("outline")),
                "edges": _outline_edges(F.col("outline")),
            }
        )
        .withColumn("side", grid.otherwise(coarsest))
        .withColumn(
            "cell_x",
            F.explode(
                F.sequence(F.floor(left / cell_size), F.floor(right / cell_size))
            ),
        )
        .withColumn(
            "cell_y",
            F.explode(
                F.sequence(F.floor(top / cell_size), F.floor(bottom / cell_size))
            ),
        )
    )

    x, y = F.col("x"), F.col("y")

    # Cross-multiply instead of dividing, so that points on an edge are classified without rounding error.
    def crosses_to_the_right(edge: Column) -> Column:
        spans_row = (edge["top"] <= y) & (y < edge["bottom"])
        return spans_row & (
            (y - edge["top"]) * edge["dx"]
            > (x - edge["x"]) * (edge["bottom"] - edge["top"])
        )

    return (
        points.withColumn("side", F.explode(F.lit(list(_GRID_SIDES))))
        .withColumns(
            {"cell_x": F.floor(x / cell_size), "cell_y": F.floor(y / cell_size)}
        )
        .join(indexed_plates, ["file_path", "side", "cell_x", "cell_y"])
        .filter(F.array_size(F.filter("edges", crosses_to_the_right)) % 2 == 1)
        .drop("side", "cell_x", "cell_y", "box", "edges")
    )


def detections_in_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match detections to the annotated plates whose outline contains the centre of their box."""
    centres = (
        spark.read.schema(PLATE_DETECTIONS)
        .parquet(f"{data_dir}/plate_detections.parquet")
        .filter(all_finite(F.array("x_min", "y_min", "x_max", "y_max"), 4))
        .withColumn("x", (F.col("x_min").cast("double") + F.col("x_max")) / 2)
        .withColumn("y", (F.col("y_min").cast("double") + F.col("y_max")) / 2)
        .select("det_id", "file_path", "x", "y")
        .distinct()
    )
    annotations = spark.read.schema(PLATE_MARKS).parquet(
        f"{data_dir}/plate_marks.parquet"
    )
    plates = parse_plate_annotations(annotations).select(
        "mark_id", "file_path", F.inline("plates")
    )
    return join_points_to_plates(centres, plates).select(
        "det_id", "mark_id", "plate_no", "file_path"
    )


def ctc_collapse(classes: Column | str, alphabet: str) -> Column:
    """Convert a class sequence to text by collapsing consecutive repeats and then removing blanks."""

    def append_label(acc: Column, label: Column) -> Column:
        char = F.when(
            (label > 0) & (label != acc["last"]),
            F.substr(F.lit(alphabet), label, F.lit(1)),
        )
        return F.struct(
            F.concat_ws("", acc["text"], char).alias("text"), label.alias("last")
        )

    return F.aggregate(
        classes, F.struct(F.lit("").alias("text"), F.lit(0).alias("last")), append_label
    )["text"]


def with_decoded_texts(detections: DataFrame, alphabet: str) -> DataFrame:
    """Add ``box_text, quad_text, sum_text``, decoded from the box crop's logits, the rectified crop's, and their sum.

    Uses best-path decoding (Graves et al., "Connectionist Temporal Classification", 2006), with ties going to the
    lowest class. Logits are valid if they have 20 steps with a finite score for every class; otherwise the text is
    null.
    """

    def valid_or_null(logits_col: str) -> Column:
        is_complete = F.forall(
            logits_col, lambda step: all_finite(step, len(alphabet) + 1)
        )
        return F.when(
            (F.array_size(logits_col) == N_STEPS) & is_complete, F.col(logits_col)
        )

    def argmax(step: Column) -> Column:
        return F.array_position(step, F.array_max(step)).cast("int") - 1

    # If both crops have the same argmax, so does their sum, so most steps skip the addition.
    def argmax_of_sum(box_step: Column, quad_step: Column) -> Column:
        summed = F.zip_with(box_step, quad_step, lambda a, b: a.cast("double") + b)
        box_class = argmax(box_step)
        return F.when(box_class == argmax(quad_step), box_class).otherwise(
            F.transform(F.array(summed), argmax)[0]
        )

    logits = F.struct(
        valid_or_null("logits_box").alias("box_steps"),
        valid_or_null("logits_quad").alias("quad_steps"),
    )
    texts = {
        "box_text": ctc_collapse(F.transform("box_steps", argmax), alphabet),
        "quad_text": ctc_collapse(F.transform("quad_steps", argmax), alphabet),
        "sum_text": ctc_collapse(
            F.zip_with("box_steps", "quad_steps", argmax_of_sum), alphabet
        ),
    }
    return (
        detections.select("*", F.inline(F.array(logits)))
        .withColumns(texts)
        .drop("box_steps", "quad_steps")
    )


def ctc_decode_crops(
    spark: SparkSession, data_dir: str, alphabet_file: str | None = None
) -> DataFrame:
    """Decode each detection from each crop's logits and from their sum, to show the effect of ensembling."""
    detections = spark.read.schema(PLATE_DETECTIONS).parquet(
        f"{data_dir}/plate_detections.parquet"
    )
    decoded = with_decoded_texts(detections, read_alphabet(spark, alphabet_file))
    return decoded.select("det_id", "box_text", "quad_text", "sum_text").distinct()


def decode_photo_plates(
    detections: DataFrame, alphabet: str, images: DataFrame | None = None
) -> DataFrame:
    """Decode each image's confident detections, from left to right, into ``file_path, plates, n_plates``.

    Uses the sum of both crops' logits, or one crop's if only those are valid. Any ``images`` without a decoded plate
    get ''. Only the texts that form an image's output row are collected per group, which is the minimum possible.
    Also supports streaming DataFrames.
    """
    score, x_min = F.col("score"), F.col("x_min")
    confident = detections.filter(
        (score > CONFIDENT_SCORE) & (score < math.inf) & (F.abs(x_min) < math.inf)
    )
    texts = (
        with_decoded_texts(confident, alphabet)
        .select(
            "file_path",
            "x_min",
            "det_id",
            F.coalesce("sum_text", "box_text", "quad_text").alias("text"),
        )
        .withColumn("text", F.explode(F.array("text")))
        .filter(F.col("text").isNotNull())
        .select(
            "file_path",
            F.struct((x_min - x_min % 1).alias("left_edge"), "det_id", "text").alias(
                "placed"
            ),
        )
    )
    if images is not None:
        texts = texts.unionByName(images.select("file_path"), allowMissingColumns=True)
    return (
        texts.groupBy("file_path")
        .agg(F.sort_array(F.collect_set("placed")).alias("placed"))
        .select(
            "file_path",
            F.concat_ws(" ", "placed.text").alias("plates"),
            F.array_size("placed").alias("n_plates"),
        )
    )


def relative_test_path(path: str) -> Column:
    """Return the path starting at the first 'test/', or the full path if there is none."""
    return F.substr(path, F.greatest(F.instr(path, "test/"), F.lit(1)))


def plate_reading(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alphabet_file: str | None = None,
    detections_dir: str | None = None,
) -> DataFrame:
    """Decode and write the plate texts, from left to right, of every test image and every image with a detection.

    ``file_name`` is the path starting at the first 'test/', or the full path if there is none. Detections are read
    from ``detections_dir``, such as an inference run's output directory, and default to ``data_dir``.
    """
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/readings-{uuid4().hex}"
    )
    detections = spark.read.schema(PLATE_DETECTIONS).parquet(
        f"{detections_dir or data_dir}/plate_detections.parquet"
    )
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    test_images = images.filter(
        F.col("file_path").startswith(TEST_FOLDER) & (F.col("width") > 0)
    )
    image_paths = detections.select("file_path").unionByName(
        test_images.select("file_path")
    )

    predictions = decode_photo_plates(
        detections, read_alphabet(spark, alphabet_file), image_paths
    ).select(
        "file_path",
        relative_test_path("file_path").alias("file_name"),
        "plates",
        "n_plates",
    )
    predictions.write.parquet(f"{run_dir}/readings")
    return spark.read.schema(predictions.schema).parquet(f"{run_dir}/readings")


def plate_reading_errors(
    spark: SparkSession, data_dir: str, alphabet_file: str | None = None
) -> DataFrame:
    """Compare each image's prediction with its latest annotation and attribute any error to a pipeline stage.

    The verdict is ``detector`` if the number of plates is wrong, and ``reader`` (the OCR model) if only the text is.
    """
    annotations = spark.read.schema(PLATE_MARKS).parquet(
        f"{data_dir}/plate_marks.parquet"
    )
    detections = spark.read.schema(PLATE_DETECTIONS).parquet(
        f"{data_dir}/plate_detections.parquet"
    )

    def sort_key(plate: Column) -> Column:
        return F.struct(
            F.array_min(plate["outline"]["x"]),
            plate["plate_no"],
            plate["text"].alias("text"),
        )

    sorted_plates = F.sort_array(
        F.transform(
            F.filter("plates", lambda plate: plate["text"].isNotNull()), sort_key
        )
    )
    ground_truth = (
        parse_plate_annotations(annotations)
        .filter(F.col("status") == "ok")
        .groupBy("file_path")
        .agg(F.max_by(sorted_plates["text"], "mark_id").alias("texts"))
        .select(
            "file_path",
            F.concat_ws(" ", "texts").alias("truth"),
            F.array_size("texts").alias("n_true"),
        )
    )
    predictions = decode_photo_plates(
        detections, read_alphabet(spark, alphabet_file), detections
    )
    verdict = (
        F.when(F.col("n_true") != F.col("n_read"), "detector")
        .when(F.col("truth") == F.col("reading"), "correct")
        .otherwise("reader")
    )
    joined = ground_truth.join(
        predictions.withColumnsRenamed({"plates": "reading", "n_plates": "n_read"}),
        "file_path",
    )
    return joined.withColumns(
        {"verdict": verdict, "edits": F.levenshtein("truth", "reading")}
    )


def plate_character_confusions(
    spark: SparkSession, data_dir: str, alphabet_file: str | None = None
) -> DataFrame:
    """Compute the OCR model's character confusion matrix, to show where more training data is needed.

    A confident detection is compared, character by character, with the annotated plates that contain the centre of its
    box and whose text has the same length as its ``sum_text``. ``share`` is the count normalised per true character.
    """
    detections = spark.read.schema(PLATE_DETECTIONS).parquet(
        f"{data_dir}/plate_detections.parquet"
    )
    score = F.col("score")
    box = F.array("x_min", "y_min", "x_max", "y_max")
    confident = detections.filter(
        (score > CONFIDENT_SCORE) & (score < math.inf) & all_finite(box, 4)
    )
    predictions = (
        with_decoded_texts(confident, read_alphabet(spark, alphabet_file))
        .withColumn("x", (F.col("x_min").cast("double") + F.col("x_max")) / 2)
        .withColumn("y", (F.col("y_min").cast("double") + F.col("y_max")) / 2)
        .select(
            "det_id",
            "file_path",
            "x",
            "y",
            F.explode(F.array("sum_text")).alias("reading"),
        )
        .distinct()
    )
    annotations = spark.read.schema(PLATE_MARKS).parquet(
        f"{data_dir}/plate_marks.parquet"
    )
    plates = (
        parse_plate_annotations(annotations)
        .select("file_path", F.inline("plates"))
        .filter(F.length("text") > 0)
    )

    true_char, predicted_char = (
        F.substr(text, F.col("place"), F.lit(1)) for text in ("text", "reading")
    )
    return (
        join_points_to_plates(predictions, plates)
        .filter(F.length("text") == F.length("reading"))
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.length("text"))))
        .groupBy(true_char.alias("true_char"), predicted_char.alias("read_char"))
        .agg(F.count("*").alias("n_times"))
        .withColumn(
            "share",
            F.col("n_times") / F.sum("n_times").over(Window.partitionBy("true_char")),
        )
    )


def plate_format_check(
    spark: SparkSession, data_dir: str, alphabet_file: str | None = None
) -> DataFrame:
    """Flag annotated and predicted plates that do not match a valid letter and digit format.

    ``shape`` has L for each of A to Z, D for each ASCII digit, and ? for any other code point.
    """
    annotations = spark.read.schema(PLATE_MARKS).parquet(
        f"{data_dir}/plate_marks.parquet"
    )
    annotated = (
        parse_plate_annotations(annotations)
        .select(
            F.lit("mark").alias("origin"),
            F.col("mark_id").alias("item_id"),
            F.inline("plates"),
        )
        .select("origin", "item_id", "plate_no", F.col("text").alias("plate_text"))
    )
    detections = spark.read.schema(PLATE_DETECTIONS).parquet(
        f"{data_dir}/plate_detections.parquet"
    )
    predicted = (
        with_decoded_texts(detections, read_alphabet(spark, alphabet_file))
        .select(
            F.col("det_id").alias("item_id"),
            F.explode(F.array("sum_text")).alias("plate_text"),
        )
        .distinct()
        .withColumns({"origin": F.lit("read"), "plate_no": F.lit(0)})
    )
    sanitised_text = F.regexp_replace("plate_text", "[^A-Z0-9]", "?")
    return (
        annotated.unionByName(predicted)
        .filter(F.col("plate_text").isNotNull())
        .withColumn(
            "shape",
            F.regexp_replace(
                F.regexp_replace(sanitised_text, "[A-Z]", "L"), "[0-9]", "D"
            ),
        )
        .withColumn("format_ok", F.col("shape").isin(*PLATE_FORMATS))
    )
