"""Shard documents by Hilbert clustering on their metadata, so that a filter on any dimension can skip files.

Each dimension is quantized by rank into equal-frequency cells, and the cells are indexed along a Hilbert curve. Rows
are then range-partitioned in curve order into runs of equal weight. Each run becomes a file, and consecutive runs form
a shard. Because the curve preserves locality, Parquet min/max statistics are tight in all dimensions at once.

Cell and run boundaries are computed exactly on a narrow projection, and the text is shuffled only once. Rows in the
same cell are ordered by id, so a boundary may split a skewed cell. Data collected to the driver is bounded by the
number of cells and runs.
"""

from collections.abc import Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fitloom.operators.ordering import with_running_sums
from fitloom.storage import ensure_checkpoint_dir, next_version_path

CLUSTERING_COLUMNS = ("source", "lang", "n_chars")
HILBERT_BITS = 8
_CURVE_KEY_DTYPE = np.dtype(
    [("curve_index", np.int64), ("doc_id", np.int64), ("text_hash", np.int64)]
)
_MIN_ID = -(1 << 63)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of ``cells``, using Skilling's transpose algorithm (2004)."""
    axes = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = parity = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            parity = parity ^ (axis >> bit) & 1
            index = index << 1 | parity
    return index


def curve_index(
    docs: DataFrame, dimensions: Sequence[str], bits: int = HILBERT_BITS
) -> Column:
    """Return each row's Hilbert index, with cell boundaries fitted on all of ``docs``.

    A value's cell is its midrank, scaled to ``bits`` bits. Numeric columns are ordered numerically and all others as
    strings. Null and NaN map to cell 0.
    """
    if not 0 < bits <= 16 or not 0 < bits * len(dimensions) <= 63:
        raise ValueError(
            "the curve takes 1 to 16 bits per dimension and at most 63 in all"
        )
    null_double = F.lit(None).cast("double")
    null_string = F.lit(None).cast("string")
    values, structs = [], []
    for dimension, name in enumerate(dimensions):
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        value = (
            F.nanvl(F.col(name).cast("double"), null_double)
            if is_numeric
            else F.col(name).cast("string")
        )
        num_value, str_value = (
            (value, null_string) if is_numeric else (null_double, value)
        )
        values.append(value)
        structs.append(
            F.struct(
                F.lit(dimension).alias("dimension"),
                num_value.alias("number"),
                str_value.alias("word"),
            )
        )

    value_counts_df = (
        docs.select(F.inline(F.array(*structs)))
        .dropna("all", subset=["number", "word"])
        .groupBy("dimension", "number", "word")
        .count()
    )
    relative_midrank = (F.col("rows") - F.col("count") / 2) / F.col("rows_total")
    cell_boundaries = (
        with_running_sums(
            value_counts_df, ["dimension"], ["number", "word"], {"rows": F.col("count")}
        )
        .groupBy("dimension", F.floor(relative_midrank * 2**bits).alias("cell"))
        .agg(F.min("number").alias("number"), F.min("word").alias("word"))
        .collect()
    )
    lower_bounds = [[] for _ in dimensions]
    cells = [[] for _ in dimensions]
    for dimension, cell, num_value, str_value in sorted(cell_boundaries):
        lower_bounds[dimension].append(str_value if num_value is None else num_value)
        cells[dimension].append(cell)

    @F.arrow_udf("bigint")
    def compute_curve_index(*columns: pa.Array) -> pa.Array:
        coords = np.zeros((len(columns), len(columns[0])), np.int64)
        for dimension, column in enumerate(columns):
            non_null = column.drop_null().to_numpy(zero_copy_only=False)
            indices = (
                np.searchsorted(
                    np.array(lower_bounds[dimension], non_null.dtype), non_null, "right"
                )
                - 1
            )
            coords[dimension, column.is_valid().to_numpy(zero_copy_only=False)] = (
                np.array(cells[dimension])[indices]
            )
        return pa.array(hilbert_index(coords, bits))

    return compute_curve_index(*values)


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    dimensions: Sequence[str] = CLUSTERING_COLUMNS,
    law: str = "bytes",
    bits: int = HILBERT_BITS,
) -> DataFrame:
    """Write all rows to the new directory ``path``, partitioned by shard, and return the written data.

    Adds ``curve_index``, ``shard`` and ``slot`` (the contiguous position within the shard). Existing columns with these
    names are replaced and all others are kept.

    ``law`` selects the balancing strategy. With 'bytes', each shard is within one row's size of an equal split, so a
    very long text can leave a shard empty. A row's size is the UTF-8 length of ``text`` (0 if null) plus 1. With
    'rows', row counts differ by at most one.

    Within a cell, rows are ordered by id (nulls first) and then by text hash. Under either strategy, only rows that
    match on cell, id and text hash are guaranteed to be co-located; identical texts with different metadata are placed
    independently. Empty input produces an empty directory. The file count is roughly the number of shuffle partitions.
    """
    if law not in ("bytes", "rows") or n_shards < 1:
        raise ValueError(
            "the law is 'bytes' or 'rows', and there is at least one shard"
        )
    spark = docs.sparkSession
    runs_per_shard = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // n_shards)
    n_runs = n_shards * runs_per_shard
    row_size = (
        F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast(
            "bigint"
        )
        + 1
    )
    keyed_df = docs.select(
        F.struct("*").alias("document"),
        curve_index(docs, dimensions, bits).alias("curve_index"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MIN_ID)).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        (row_size if law == "bytes" else F.lit(1)).alias("weight"),
    )

    key_stats_df = keyed_df.groupBy(*_CURVE_KEY_DTYPE.names).agg(
        F.count("*").alias("n_rows"), F.sum("weight").alias("weight")
    )
    # Use integer division: a rounded quotient could push the final rows of a huge table past the last run.
    weight_before = (F.col("load") - F.col("weight")).cast("decimal(19,0)")
    runs = (
        with_running_sums(
            key_stats_df,
            [],
            _CURVE_KEY_DTYPE.names,
            {"rows": F.col("n_rows"), "load": F.col("weight")},
        )
        .groupBy(
            F.call_function("div", weight_before * n_runs, F.col("load_total"))
            .cast("int")
            .alias("run")
        )
        .agg(
            F.min(F.struct(*_CURVE_KEY_DTYPE.names)).alias("first_key"),
            F.min(F.col("rows") - F.col("n_rows")).alias("rows_before"),
        )
        .collect()
    )
    runs.sort()
    run_ids = np.array([run.run for run in runs], np.int32)
    first_keys = np.array([tuple(run.first_key) for run in runs], _CURVE_KEY_DTYPE)
    row_offsets = np.array([run.rows_before for run in runs], np.int64)
    shard_ids = run_ids // runs_per_shard
    first_slots = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]

    @F.arrow_udf("run int, first_slot bigint")
    def find_run(
        curve_indexes: pa.Array, doc_ids: pa.Array, text_hashes: pa.Array
    ) -> pa.Array:
        keys = np.rec.fromarrays(
            [column.to_numpy() for column in (curve_indexes, doc_ids, text_hashes)],
            dtype=_CURVE_KEY_DTYPE,
        )
        indices = np.searchsorted(first_keys, keys, "right") - 1
        return pa.StructArray.from_arrays(
            [run_ids[indices], first_slots[indices]], ["run", "first_slot"]
        )

    run_window = Window.partitionBy("run").orderBy(*_CURVE_KEY_DTYPE.names)
    doc_columns = [
        F.col("document")[name].alias(name)
        for name in docs.drop("curve_index", "shard", "slot").columns
    ]
    sharded_df = (
        keyed_df.withColumn("place", find_run(*_CURVE_KEY_DTYPE.names))
        .select("document", *_CURVE_KEY_DTYPE.names, "place.*")
        .repartitionById(n_runs, "run")
        .select(
            *doc_columns,
            "curve_index",
            (F.col("first_slot") + F.row_number().over(run_window) - 1).alias("slot"),
            F.floor(F.col("run") / runs_per_shard).cast("int").alias("shard"),
        )
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return spark.read.schema(sharded_df.schema).parquet(path)


def get_file_ranges(
    shards: DataFrame, dimensions: Sequence[str] = CLUSTERING_COLUMNS
) -> DataFrame:
    """Return each shard file's row count and per-dimension min/max, which readers can use for file skipping."""
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return shards.groupBy("shard", F.col("_metadata.file_path")).agg(
        F.count("*").alias("n_rows"), *bounds
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_shards: int = 8,
    law: str = "bytes",
) -> DataFrame:
    """Write the documents as shards clustered by source, language and length, and return a per-document manifest.

    ``grown_shard`` is always null, because adding a shard moves every boundary under these balancing strategies.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/shards-{uuid4().hex}"
    )
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return write_shards(docs, path, n_shards, law=law).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit(law).alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )
