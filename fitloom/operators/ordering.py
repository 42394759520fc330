"""Ordered computations that stay parallel when one key, or the whole table, is too large to sort in one task.

A standard window function sorts each key in a single task. These operators instead range-partition the rows by key and
sort order into evenly sized blocks, apply the window within each block, and then add the carry-over from preceding
blocks. Only keys that span a block boundary need a carry-over, so the carry table has at most two rows per shuffle
partition and is safe to broadcast.

``order_by`` must define a total order within each key. Null keys are treated as a regular group. Pass ``hot=False`` to
use a standard window when the input is known to have no hot keys (see ``skew.apply_per_key``).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.storage import ensure_checkpoint_dir

TRAIN_PERCENT = 80
_HISTOGRAM_BITS = 12
_BLOCK_KEYS = ["_group", "_block"]
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def _partition_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows into blocks and add the ``_group``, ``_block`` and ``_ends_block`` columns.

    ``_group`` holds the key, ``_block`` is the block ID, and ``_ends_block`` flags each key's last row in a block.

    Blocks are assigned to partitions by ID because hash partitioning would put several blocks in some partitions.
    Range boundaries are sampled, so callers must checkpoint the result before using the block IDs more than once.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionByRange(*keys, *order_by)
        .withColumns(
            {
                "_group": F.struct(*keys) if keys else F.lit(0),
                "_block": F.spark_partition_id(),
            }
        )
        .repartitionById(n_partitions, "_block")
        .withColumn(
            "_ends_block",
            F.lead(F.lit(False), 1, True).over(
                Window.partitionBy(*_BLOCK_KEYS).orderBy(*order_by)
            ),
        )
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    hot: bool = True,
) -> DataFrame:
    """Add an inclusive running sum ``<name>`` and a per-key total ``<name>_total`` for each entry in ``values``.

    The value expressions must be non-null.
    """
    running_window = (
        Window.partitionBy(*(_BLOCK_KEYS if hot else keys))
        .orderBy(*order_by)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cols = {}
    for name, value in values.items():
        sum_cols[name] = F.sum(value).over(running_window)
        sum_cols[f"{name}_total"] = F.sum(value).over(total_window)
    if not hot:
        return df.withColumns(sum_cols)

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_cols, final_cols = [], {}
    for name in values:
        carry_cols.append(F.sum(name).over(preceding_window).alias(f"_{name}_before"))
        carry_cols.append(F.sum(name).over(group_window).alias(f"_{name}_total"))
        final_cols[name] = F.col(name) + F.coalesce(f"_{name}_before", F.lit(0))
        final_cols[f"{name}_total"] = F.coalesce(f"_{name}_total", f"{name}_total")

    ensure_checkpoint_dir(df.sparkSession)
    blocks_df = (
        _partition_into_blocks(df, keys, order_by).withColumns(sum_cols).checkpoint()
    )
    carry_df = (
        blocks_df.filter(F.col("_ends_block"))
        .select(
            *_BLOCK_KEYS,
            F.count("*").over(group_window).alias("_n_blocks"),
            *carry_cols,
        )
        .filter(F.col("_n_blocks") > 1)
    )
    joined_df = blocks_df.join(F.broadcast(carry_df), _BLOCK_KEYS, "left")
    return joined_df.withColumns(final_cols).drop("_ends_block", *carry_df.columns)


def with_segmented_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    reset: Column,
    hot: bool = True,
) -> DataFrame:
    """Split each key's rows into segments and compute a running sum within each segment.

    A segment starts at a key's first row and at every row where ``reset`` is true. Adds ``segment_no`` (1-based) and
    ``segment_sum``, the sum of ``value_col`` from the start of the segment through the current row.
    """
    reset_flag = reset.cast("int")
    if not hot:
        window = (
            Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(*_CUMULATIVE_FRAME)
        )
        segments_df = df.withColumn(
            "segment_no",
            F.sum(reset_flag).over(window) + 1 - F.first(reset_flag).over(window),
        )
        return segments_df.withColumn(
            "segment_sum",
            F.sum(value_col).over(window.partitionBy(*keys, "segment_no")),
        )

    ensure_checkpoint_dir(df.sparkSession)
    block_window = (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy(*order_by)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    blocks_df = (
        _partition_into_blocks(df, keys, order_by)
        .withColumns(
            {
                "_restarts": F.sum(reset_flag).over(block_window),
                "_opens": F.first(reset_flag).over(block_window),
            }
        )
        .withColumn(
            "_sum",
            F.sum(value_col).over(block_window.partitionBy(*_BLOCK_KEYS, "_restarts")),
        )
        .checkpoint()
    )
    # Carry the segment number and running sum at the end of each block over to the next block.
    group_window = Window.partitionBy("_group").orderBy("_block")
    carry_df = (
        blocks_df.filter(F.col("_ends_block"))
        .withColumn(
            "_open_segment",
            F.sum("_restarts").over(group_window)
            + 1
            - F.first("_opens").over(group_window),
        )
        .withColumn(
            "_open_sum",
            F.sum("_sum").over(group_window.partitionBy("_group", "_open_segment")),
        )
        .select(
            *_BLOCK_KEYS,
            F.lag("_open_segment").over(group_window).alias("_carried_segment"),
            F.lag("_open_sum").over(group_window).alias("_carried_sum"),
        )
        .filter(F.col("_carried_segment").isNotNull())
    )
    carried_sum = F.when(F.col("_restarts") == 0, F.col("_carried_sum"))
    return (
        blocks_df.join(F.broadcast(carry_df), _BLOCK_KEYS, "left")
        .withColumn(
            "segment_no",
            F.col("_restarts") + F.coalesce("_carried_segment", 1 - F.col("_opens")),
        )
        .withColumn("segment_sum", F.col("_sum") + F.coalesce(carried_sum, F.lit(0)))
        .drop("_ends_block", "_restarts", "_opens", "_sum", *carry_df.columns)
    )


def positional_split(
    df: DataFrame, position_col: str, train_percent: int = TRAIN_PERCENT
) -> Column:
    """Return a column that labels each row 'train' or 'val' by its rank in the unique integer column ``position_col``.

    Given n rows, those with a 1-based rank below floor(n * train_percent / 100) are labeled 'train'. The expression
    only compares each row with the first validation position, so applying it requires no shuffle.

    That cutoff is found without sorting. Each pass builds a histogram of about 4,096 bins and narrows the search to
    one bin, whose bounds are pushed down to the scan as a filter. 64-bit positions need at most six passes.
    """
    position = F.col(position_col).cast("bigint")
    n_rows, low, high = df.agg(
        F.count(position), F.min(position), F.max(position)
    ).first()
    rank = n_rows * train_percent // 100
    if rank <= 1:
        return F.lit("val")
    while low < high:
        shift = max((high - low).bit_length() - _HISTOGRAM_BITS, 0)
        bins = (
            df.filter(position.between(low, high))
            .groupBy(F.shiftright(position, shift))
            .agg(F.min(position), F.max(position), F.count(position))
            .collect()
        )
        for _, low, high, bin_count in sorted(bins):
            if rank <= bin_count:
                break
            rank -= bin_count
    return F.when(position < low, "train").otherwise("val")
