"""Read photo files into DataFrames with ``file_path`` and ``content`` columns."""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.pictures import read_png_scanlines
from fitloom.operators.skew import repartition_small_scan
from fitloom.sources.schemas import PHOTO_FILES
from fitloom.storage import glob_paths

_URI_PREFIX_PATTERN = r"^[^:/]+:(//[^/]*)?"


def read_photos(spark: SparkSession, photo_dir: str, prefix: str = "") -> DataFrame:
    """Read all files under ``photo_dir``, setting ``file_path`` to ``prefix`` plus the file's relative path.

    Spark lists empty files but returns no rows for them. They are added back from the file listing so that they are
    reported as unreadable, like any other corrupt photo.
    """
    files = spark.read.format("binaryFile").load(photo_dir, recursiveFileLookup=True)
    (root,), jvm = glob_paths(spark, photo_dir), spark._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )

    def to_file_path(uri_col: str) -> Column:
        path = F.url_decode(
            F.replace(
                F.regexp_replace(uri_col, _URI_PREFIX_PATTERN, ""),
                F.lit("+"),
                F.lit("%2B"),
            )
        )
        relative_path = F.substr(
            path, F.lit(len(re.sub(_URI_PREFIX_PATTERN, "", root)) + 2)
        )
        return F.concat(F.lit(prefix), relative_path).alias("file_path")

    photos = files.select(to_file_path("_metadata.file_path"), "content")
    if files.count() == uris.length():
        return photos
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    all_paths = DataFrame(uri_dataset.toDF(), spark).select(to_file_path("value"))
    return photos.union(
        all_paths.join(photos, "file_path", "left_anti").withColumn(
            "content", F.lit(b"")
        )
    )


def load_photos(
    spark: SparkSession, data_dir: str, prefix: str = "", photo_dir: str | None = None
) -> DataFrame:
    """Load the photos whose path starts with ``prefix`` from the ``photo_files`` table.

    If ``photo_dir`` is given, read the files under it instead and prepend ``prefix`` to their relative paths.
    """
    if photo_dir:
        return read_photos(spark, photo_dir, prefix)
    photos = (
        spark.read.schema(PHOTO_FILES)
        .parquet(f"{data_dir}/photo_files.parquet")
        .select("file_path", "content")
    )
    return repartition_small_scan(
        photos.filter(F.col("file_path").startswith(prefix)), "file_path"
    )


def with_image_size(photos: DataFrame) -> DataFrame:
    """Add ``width`` and ``height``, which are null unless ``content`` is a complete PNG file with valid checksums."""

    @F.arrow_udf("array<int>")
    def read_shape(contents: pa.Array) -> pa.Array:
        parsed_pngs = (read_png_scanlines(content.as_py()) for content in contents)
        return pa.array(
            [png and png[1].shape[:2] for png in parsed_pngs], pa.list_(pa.int32())
        )

    # Mark the UDF as nondeterministic so that a filter on the size does not validate every file a second time.
    with_shape = photos.withColumn("height", read_shape.asNondeterministic()("content"))
    return with_shape.withColumns(
        {"height": F.col("height")[0], "width": F.col("height")[1]}
    )
