"""Helpers for validating numeric array columns in Spark and processing them as NumPy matrices on executors."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHUNK_LENGTH = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def all_finite(values: Column, length: Column | int) -> Column:
    """Return true if the array has exactly ``length`` elements and none is null, NaN or infinite; otherwise false.

    Avoids higher-order functions so that the check supports codegen. It relies on Spark ordering NaN above infinity,
    and on ``array_contains`` returning null when there is no match and the array contains a null.
    """
    is_finite = (F.array_max(values) < math.inf) & ~F.array_contains(
        values, F.lit(-math.inf).cast("float")
    )
    return F.coalesce((F.array_size(values) == length) & is_finite, F.lit(False))


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert non-null Arrow lists of length ``width`` to the rows of a float64 matrix."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    flat_values = list_array.flatten().to_numpy(zero_copy_only=False)
    return flat_values.astype(np.float64, copy=False).reshape(len(list_array), width)


def to_list_array(
    matrix: np.ndarray, is_null: np.ndarray | None = None
) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=None if is_null is None else pa.array(is_null)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def sum_batches(
    df: DataFrame, statistic_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray | None:
    """Return the flattened sum of a model-sized statistic over all batches of ``df``, or None if it is empty.

    Each partition emits its partial sum in small chunks, which are reduced by offset across the cluster, so only the
    final sum is collected to the driver. Batch size is capped in bytes, so memory use does not grow with row width.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            batch_stat = statistic_fn(batch).ravel()
            total = batch_stat if total is None else total + batch_stat
        if total is not None:
            offsets = np.r_[np.arange(0, len(total), _CHUNK_LENGTH), len(total)].astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "offset": offsets[:-1],
                    "piece": pa.ListArray.from_arrays(offsets, total),
                }
            )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, chunk in zip(
                batch["offset"].to_pylist(),
                batch["piece"].to_numpy(zero_copy_only=False),
            ):
                totals[offset] = totals.get(offset, 0.0) + chunk
        if totals:
            yield pa.record_batch(
                {
                    "offset": pa.array(list(totals), pa.int32()),
                    "piece": list(totals.values()),
                }
            )

    schema = "offset int, piece array<double>"
    conf = df.sparkSession.conf
    original_batch_bytes = conf.get(_BATCH_BYTES_SETTING)
    conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    try:
        chunks = (
            df.mapInArrow(sum_partition, schema)
            .repartition("offset")
            .mapInArrow(sum_chunks, schema)
            .toArrow()
        )
    finally:
        conf.set(_BATCH_BYTES_SETTING, original_batch_bytes)
    if chunks.num_rows == 0:
        return None
    return chunks.sort_by("offset")["piece"].combine_chunks().flatten().to_numpy()
