"""Streaming source helpers: file streams, micro-batch sizing, deduplication and event-time ordering."""

import math
import time
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fitloom.storage import (
    MARK_SUCCESS,
    SUCCESS_MARKER,
    get_file_system,
    latest_version_path,
    glob_paths,
    next_version_path,
    rename,
    write_small_file,
)

N_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
MAX_ROWS_PER_CHUNK = 1_000_000_000
# By default Spark silently skips new files over a week older than the latest one, as backfills and copies often are.
_UNLIMITED_FILE_AGE = "365000d"


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a file or directory as a stream, picking up new files regardless of their modification time."""
    fs, hadoop_path = get_file_system(spark, path)
    # Spark can only stream a single file if its path is a glob pattern.
    pattern = (
        f"{path[:-1]}[{path[-1]}]" if fs.getFileStatus(hadoop_path).isFile() else path
    )
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return spark.readStream.load(
        pattern,
        file_format,
        schema,
        maxFileAge=_UNLIMITED_FILE_AGE,
        **rate_limit_options,
    )


def run_available_now(writer: DataStreamWriter, out_dir: str) -> None:
    """Run a streaming query until all available data is processed, resuming from its checkpoint in ``out_dir``."""
    writer.option("checkpointLocation", f"{out_dir}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()


def stream_table(
    spark: SparkSession, table_path: str, schema: str, out_dir: str
) -> DataFrame:
    """Read a table as a stream, with a third of its files (at most 10,000) per micro-batch.

    A micro-batch contains at least one file, so a table that starts with too few files for several batches is staged
    as smaller files in ``out_dir``. The staging query also picks up files added later. Other tables are read in place.
    """
    staging_dir = f"{out_dir}/input"
    n_files = spark.read.format("binaryFile").load(table_path).count()
    has_started = glob_paths(spark, f"{out_dir}/checkpoint/offsets/[0-9]*")
    if glob_paths(spark, staging_dir) or (not has_started and 0 < n_files < N_BATCHES):
        rows_per_file = math.ceil(
            spark.read.schema(schema).parquet(table_path).count()
            / max(n_files, N_BATCHES)
        )
        writer = stream_files(spark, table_path, schema).writeStream
        table_path = f"{staging_dir}/rows"
        run_available_now(
            writer.format("parquet").options(
                path=table_path, maxRecordsPerFile=rows_per_file
            ),
            staging_dir,
        )
    return stream_files(
        spark,
        table_path,
        schema,
        min(max(math.ceil(n_files / N_BATCHES), 1), MAX_FILES_PER_BATCH),
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Spark's built-in streaming deduplication shuffles every input row, so a row duplicated millions of times skews one
    task. Partial aggregation collapses duplicates before the shuffle instead. The aggregate tracks each row's first
    and last batch timestamp, which the checkpoint keeps stable across retries; the row is new if the two are equal.
    """
    grouped = stream_df.withColumn("_seen_at", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("_seen_at") == F.max("_seen_at")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def _write_manifest(
    spark: SparkSession, staging_dir: str, name: str, chunk_path: str
) -> None:
    """Write a chunk's manifest if it is missing. Streams order files by modification time, so it must be the newest."""
    fs, manifest_dir = get_file_system(spark, f"{staging_dir}/notices")
    mtimes = {
        status.getPath().getName(): status.getModificationTime()
        for status in fs.listStatus(manifest_dir)
    }
    if name not in mtimes:
        temp_path = f"{staging_dir}/draft-{uuid4().hex}"
        while write_small_file(spark, temp_path, chunk_path) <= max(
            mtimes.values(), default=0
        ):
            time.sleep(0.1)
        rename(spark, temp_path, f"{staging_dir}/notices/{name}")


def process_in_event_time_order(
    stream_df: DataFrame,
    event_time_col: str,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
) -> None:
    """Pass the new rows of a stream to ``process_batch`` in batches ordered by ascending ``event_time_col``.

    One query range-partitions the available rows into chunks, each covering a time range in any number of files, and
    appends a manifest to a log for each complete chunk. A second query reads that log, one manifest per micro-batch.
    Each query keeps the same source and checkpoint across runs, and a partially written chunk is never published.
    """
    spark = stream_df.sparkSession
    staging_dir = f"{out_dir}/input"
    event_time_micros = F.unix_micros(event_time_col)

    def write_chunks(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{staging_dir}/arrival-{batch_id:012d}"
        if not glob_paths(spark, f"{batch_dir}/*/{SUCCESS_MARKER}"):
            n_chunks = max(N_BATCHES, math.ceil(batch_df.count() / MAX_ROWS_PER_CHUNK))
            quantiles = [i / n_chunks for i in range(1, n_chunks)]
            (boundaries,) = batch_df.agg(
                F.percentile_approx(event_time_micros, quantiles, 30 * n_chunks)
            ).first()
            chunk_id = F.array_size(
                F.filter(
                    F.lit(boundaries or [0]),
                    lambda boundary: boundary < event_time_micros,
                )
            )
            writer = batch_df.withColumn(
                "delivery", F.format_string("%06d", chunk_id)
            ).write.options(**MARK_SUCCESS)
            writer.partitionBy("delivery").parquet(next_version_path(spark, batch_dir))
        for chunk_path in glob_paths(
            spark, f"{latest_version_path(spark, batch_dir, SUCCESS_MARKER)}/delivery=*"
        ):
            _write_manifest(
                spark,
                staging_dir,
                f"{batch_id:012d}-{chunk_path.rpartition('=')[2]}",
                chunk_path,
            )

    def process_chunk(manifest_df: DataFrame, batch_id: int) -> None:
        process_batch(
            spark.read.schema(stream_df.schema).parquet(manifest_df.first().value),
            batch_id,
        )

    fs, manifest_dir = get_file_system(spark, f"{staging_dir}/notices")
    fs.mkdirs(manifest_dir)
    run_available_now(stream_df.writeStream.foreachBatch(write_chunks), staging_dir)
    run_available_now(
        stream_files(
            spark, f"{staging_dir}/notices", "value string", 1, "text"
        ).writeStream.foreachBatch(process_chunk),
        out_dir,
    )
