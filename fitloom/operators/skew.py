"""Utilities for handling data skew by processing hot keys separately from regular keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.storage import ensure_checkpoint_dir

# Session config and its default: keys with at most this many rows are never treated as hot.
MIN_HOT_ROWS_SETTING = "spark.fitloom.minHotKeyRows"
MIN_HOT_ROWS = 50_000
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 << 20


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key`` whose row count exceeds both the average partition size and the configured minimum.

    There are always fewer hot keys than shuffle partitions, so the collect is bounded. Only the key column is read.
    """
    conf, n_rows = df.sparkSession.conf, df.count()
    avg_partition_rows = n_rows // int(conf.get("spark.sql.shuffle.partitions"))
    threshold = max(
        int(conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS))), avg_partition_rows
    )
    if n_rows <= threshold:
        return []
    return [
        value
        for value, _ in df.groupBy(key)
        .count()
        .filter(F.col("count") > threshold)
        .collect()
    ]


def apply_per_key(
    df: DataFrame, key: str, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``transform(df, hot)`` to regular and hot keys separately and union the results.

    ``transform`` must process each key independently. Regular keys are repartitioned by key once, and any subsequent
    deduplication, aggregation or window that includes the key reuses that partitioning. Rows with hot keys are passed
    without repartitioning and with ``hot=True``. The transform must keep those rows distributed by aggregating on
    finer-grained keys and using blockwise ordering.
    """
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return transform(df.repartition(key), False)
    key_col = F.col(key)
    is_hot = key_col.isin([value for value in hot_keys if value is not None])
    is_hot = (
        (is_hot | key_col.isNull())
        if None in hot_keys
        else (is_hot & key_col.isNotNull())
    )
    return transform(df.filter(~is_hot).repartition(key), False).unionByName(
        transform(df.filter(is_hot), True)
    )


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> tuple[DataFrame, bool]:
    """Checkpoint ``df``, add a broadcast hint if it is small enough, and return ``(df, is_empty)``.

    Checkpointing ensures the input is computed only once regardless of size, and the size is estimated on the
    executors. The hint is added for up to ``max_rows`` rows and 64 MB. Larger inputs are left to a shuffle join.
    """
    ensure_checkpoint_dir(df.sparkSession)
    checkpoint_df = df.checkpoint()
    # Estimate 8 bytes per field, plus the length of the row cast to a string to account for strings and arrays.
    row_bytes = 8 * len(checkpoint_df.columns) + F.octet_length(
        F.struct("*").cast("string")
    )
    n_rows, n_bytes = checkpoint_df.agg(F.count("*"), F.sum(row_bytes)).first()
    if n_rows == 0:
        return checkpoint_df.limit(0), True
    return (
        F.broadcast(checkpoint_df)
        if n_rows <= max_rows and n_bytes <= MAX_BROADCAST_BYTES
        else checkpoint_df
    ), False


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    Parquet row groups are not splittable, so a table with few files may be read by a single task regardless of the
    number of splits. A table with at least one file per core, or large enough for this not to matter, is returned
    unchanged to avoid a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > 2 * n_cores or len(df.inputFiles()) >= n_cores:
        return df
    return df.repartition(n_cores, key)


def with_tiles(
    df: DataFrame, bucket_cols: Sequence[str], row_key: str, tile_rows: int
) -> DataFrame:
    """Add salt columns ``probe_slice`` and ``member_slice`` that split each bucket into tiles.

    Each tile has about ``tile_rows`` rows per side. ``is_probe`` distinguishes probe rows from bucket members. Rows in
    oversized buckets are replicated so that each probe-member pair occurs in exactly one tile; other rows are not.
    """
    is_probe = F.col("is_probe")
    hot_buckets_df, _ = broadcast_if_small(
        df.groupBy(*bucket_cols)
        .agg(
            F.ceil(F.count_if(is_probe) / tile_rows).alias("probe_slices"),
            F.ceil(F.count_if(~is_probe) / tile_rows).alias("member_slices"),
        )
        .filter(F.greatest("probe_slices", "member_slices") > 1)
    )
    probe_slices = F.greatest("probe_slices", F.lit(1))
    member_slices = F.greatest("member_slices", F.lit(1))
    salt = F.pmod(
        F.xxhash64(row_key), F.when(is_probe, probe_slices).otherwise(member_slices)
    )
    other_side_salts = F.sequence(
        F.lit(0), F.when(is_probe, member_slices).otherwise(probe_slices) - 1
    )
    return (
        df.join(hot_buckets_df, list(bucket_cols), "left")
        .withColumn("facing_slice", F.explode(other_side_salts))
        .select(
            *df.columns,
            F.when(is_probe, salt)
            .otherwise(F.col("facing_slice"))
            .alias("probe_slice"),
            F.when(is_probe, F.col("facing_slice"))
            .otherwise(salt)
            .alias("member_slice"),
        )
    )
