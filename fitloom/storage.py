"""File system helpers for the shared checkpoint directory and for versioned outputs.

Jobs store checkpoints and default outputs in the directory set by ``spark.checkpoint.dir``, so the data survives
executor loss. Jobs never overwrite a path. A rerun into the same directory writes the next version, so a retry never
conflicts with a failed run's partial output, and readers use the latest complete version.
"""

import atexit
import shutil
import tempfile

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
# The marker file for a completed write, and the write option that enables it regardless of the cluster configuration.
SUCCESS_MARKER = "_SUCCESS"
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and ensure ``DataFrame.checkpoint`` has a directory configured.

    The directory must be set on a cluster. Only a local session falls back to a temporary one, deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        checkpoint_dir = temp_dir = tempfile.mkdtemp(prefix="fitloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def write_small_file(spark: SparkSession, path: str, text: str) -> int:
    """Write a small metadata file from the driver and return its modification time in milliseconds."""
    fs, hadoop_path = get_file_system(spark, path)
    stream = fs.create(hadoop_path)
    stream.write(text.encode())
    stream.close()
    return fs.getFileStatus(hadoop_path).getModificationTime()


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Commit the staged output at ``draft`` by renaming it to ``path``, so that readers never see a partial write."""
    fs, staging_path = get_file_system(spark, draft)
    if not fs.rename(staging_path, get_file_system(spark, path)[1]):
        raise OSError(f"could not commit {path}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, on any file system that Spark can read.

    Intended for the few directories a job manages, not for listing data files.
    """
    fs, hadoop_path = get_file_system(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def next_version_path(spark: SparkSession, base_dir: str) -> str:
    """Return the path for the next numbered version in ``base_dir``."""
    versions = [
        int(path.rpartition("-")[2])
        for path in glob_paths(spark, f"{base_dir}/version-*")
    ]
    return f"{base_dir}/version-{max(versions, default=-1) + 1:06d}"


def latest_version_path(spark: SparkSession, base_dir: str, marker_glob: str) -> str:
    """Return the path of the latest complete version in ``base_dir``, i.e. one with a file matching ``marker_glob``."""
    marker_paths = glob_paths(spark, f"{base_dir}/version-*/{marker_glob}")
    if not marker_paths:
        raise FileNotFoundError(f"{base_dir} holds no saved version")
    return marker_paths[-1].rsplit("/", marker_glob.count("/") + 1)[0]
