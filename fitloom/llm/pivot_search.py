"""Exact top-k inner product search over integer vectors, using pivot-based pruning (Micó, Oncina and Vidal, 1994).

Every row is stored with its distances to a few dozen pivots. By the triangle inequality, the difference between a
query's and a row's distance to any pivot is a lower bound on the distance between them. Since
2 q·x = |q|² + |x|² - distance², the largest such difference gives an upper bound on their score. Rows are scored in
descending order of that bound, until the next bound cannot beat the k-th best score.

Rows are assigned to cells by nearest pivot, and cells are split into blocks of bounded size regardless of skew. A query
first searches its own cell, then uses the k-th best score from that cell as a threshold to prune the others. Rows are
never replicated: queries are shuffled to the blocks and streamed through the task that holds each block. Pruning
depends on the data: clustered vectors need few scores, while uniform high-dimensional ones need nearly a full scan.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter, mul
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import all_finite, to_list_array, to_matrix
from fitloom.operators.components import checkpoint_iteration
from fitloom.storage import ensure_checkpoint_dir, next_version_path

N_PIVOTS = 32
# Maximum sample size for pivot selection. The choice of pivots affects performance only, not results.
PIVOT_SAMPLE_ROWS = 4096
QUANTIZATION_SCALE = 1024
MAX_BLOCK_ELEMENTS = 1 << 22
# Relative tolerances that widen the bounds to cover rounding error in stored distances and double arithmetic.
_DISTANCE_SLACK, _SCORE_SLACK = 1e-6, 1e-12
_MAX_EXACT_DOUBLE = 2.0**52
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_ROW_SCHEMA = "row_no bigint, vec_id bigint, vector array<bigint>, distances array<float>, square double, cell int"
_CELL_SCHEMA = "cell int, n_rows bigint, square double, nearest array<float>, farthest array<float>"
_PIVOT_SCHEMA = "cell bigint, pivot array<double>"

EXHAUSTIVE_TOP_SCORES_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, coalesce(
        list_sum(list_transform(list_zip(query.vector, other.vector), lambda pair: pair[1] * pair[2])), 0) AS score
    FROM usable query JOIN usable other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id,
    score::BIGINT AS score
FROM scored QUALIFY rank <= 10
"""


@dataclass(frozen=True)
class PivotTable:
    """The pivots, the indexed ``rows`` with their ``distances``, squared norm and ``cell``, and per-cell statistics."""

    pivots: np.ndarray
    rows: DataFrame
    cells: pa.Table


def quantize_embedding(embedding: str, scale: int = QUANTIZATION_SCALE) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any component is null or not finite."""
    quantized = F.transform(
        embedding, lambda component: F.floor(scale * component.cast("double"))
    )
    return F.when(
        all_finite(F.col(embedding), F.array_size(embedding))
        | (F.array_size(embedding) == 0),
        quantized,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    # Exploding a one-element array stops the optimizer from re-evaluating the vector expression in the filter.
    exploded_df = typed_df.withColumn("vector", F.explode(F.array("vector")))
    return exploded_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )


def _pad_or_truncate(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return a matrix of the vectors, each truncated or zero-padded to ``width`` components."""
    truncated = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < truncated.value_lengths().to_numpy()[:, None]] = (
        truncated.flatten().to_numpy()
    )
    return matrix


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select up to ``n_pivots`` distinct rows by farthest-first traversal."""
    pivot_indices = []
    min_distances = np.full(len(sample), np.inf)
    while len(pivot_indices) < n_pivots and min_distances.max() > 0:
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - sample[pivot_indices[-1]], axis=1)
        )
    return sample[pivot_indices]


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add a unique ``row_no``, the ``distances`` to the pivots, the squared norm (``square``) and the ``cell``.

    Components beyond the pivots' width count toward the norm but not the distances, which keeps the bounds valid.
    """

    @F.arrow_udf("distances array<float>, square double, cell int")
    def compute_distances(batch: pa.Array) -> pa.Array:
        matrix = _pad_or_truncate(batch, pivots.shape[1])
        distances = np.stack(
            [np.linalg.norm(matrix - pivot, axis=1) for pivot in pivots], axis=1
        )
        components = batch.flatten().to_numpy().astype(float)
        sq_norms = np.bincount(
            batch.value_parent_indices().to_numpy(), components**2, len(batch)
        ).astype(float)
        columns = [
            to_list_array(distances.astype(np.float32)),
            sq_norms,
            distances.argmin(axis=1).astype(np.int32),
        ]
        return pa.StructArray.from_arrays(columns, ["distances", "square", "cell"])

    indexed_df = vectors.withColumns(
        {
            "measures": compute_distances("vector"),
            "row_no": F.monotonically_increasing_id(),
        }
    )
    return indexed_df.select("row_no", "vec_id", "vector", "measures.*")


def write_pivot_table(
    vectors: DataFrame, path: str, n_pivots: int = N_PIVOTS
) -> PivotTable:
    """Write each row (``vec_id``, integer ``vector``) with its pivot distances to the new directory ``path``.

    Rows with a null id, vector or component are dropped; zero and empty vectors are kept. Vectors may differ in length:
    missing components count as zero, and a very long vector does not widen other rows. Duplicate rows and ids are kept.
    Other columns are ignored, and empty input produces a table whose searches return no results.
    """
    valid_df = _filter_valid_vectors(vectors)
    n_rows, width = vectors.agg(
        F.count("*"), F.mode(F.array_size("vector"), deterministic=True)
    ).first()
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(max(n_rows, 1)))
    width = width or 1
    sample_df = (
        valid_df.filter(bucket < 2 * PIVOT_SAMPLE_ROWS)
        .select(bucket, F.slice("vector", 1, width))
        .toDF("draw", "vector")
    )
    sample = (
        sample_df.distinct()
        .orderBy("draw", "vector")
        .limit(PIVOT_SAMPLE_ROWS)
        .toArrow()["vector"]
        .combine_chunks()
    )
    pivots = (
        choose_pivots(_pad_or_truncate(sample, width), n_pivots)
        if len(sample)
        else np.zeros((1, width))
    )

    spark = vectors.sparkSession
    _with_pivot_distances(valid_df, pivots).write.parquet(f"{path}/rows")
    rows = spark.read.schema(_ROW_SCHEMA).parquet(f"{path}/rows")
    distances = [F.col("distances")[pivot_idx] for pivot_idx in range(len(pivots))]
    cell_stats_df = rows.groupBy("cell").agg(
        F.count("*").alias("n_rows"),
        F.max("square").alias("square"),
        F.array(*map(F.min, distances)).alias("nearest"),
        F.array(*map(F.max, distances)).alias("farthest"),
    )
    cell_stats_df.write.parquet(f"{path}/cells")
    arrow_pivots = pa.table(
        {"cell": np.arange(len(pivots)), "pivot": to_list_array(pivots)}
    )
    spark.createDataFrame(arrow_pivots).coalesce(1).write.parquet(f"{path}/pivots")
    return read_pivot_table(spark, path)


def read_pivot_table(spark: SparkSession, path: str) -> PivotTable:
    """Load a pivot table without scanning its rows. Pivots are written last, so an incomplete table is rejected."""
    pivots = sorted(
        spark.read.schema(_PIVOT_SCHEMA).parquet(f"{path}/pivots").collect()
    )
    if not pivots:
        raise FileNotFoundError(f"{path} holds no complete pivot table")
    rows = spark.read.schema(_ROW_SCHEMA).parquet(f"{path}/rows")
    cell_stats = spark.read.schema(_CELL_SCHEMA).parquet(f"{path}/cells").toArrow()
    return PivotTable(np.array([pivot for _, pivot in pivots]), rows, cell_stats)


def score_upper_bounds(
    min_distances: np.ndarray, query_sq_norms: np.ndarray | float, sq_norms: np.ndarray
) -> np.ndarray:
    """Return upper bounds on integer scores, given lower bounds on distance and upper bounds on squared norms."""
    sq_norm_sum = query_sq_norms + sq_norms
    bounds_from_distance = (
        sq_norm_sum
        - (np.maximum(min_distances, 0, dtype=float) * (1 - _DISTANCE_SLACK)) ** 2
    ) / 2
    bounds = np.floor(
        np.minimum(bounds_from_distance, np.sqrt(query_sq_norms * sq_norms))
        + _SCORE_SLACK * sq_norm_sum
    )
    return np.maximum(bounds, _LOWEST)


class PivotBlock:
    """An in-memory block of pivot table rows within a task, sorted by id so that position order matches id order."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        rows = rows.sort_by("vec_id")
        self.ids = rows["vec_id"].to_numpy()
        self.squares = rows["square"].to_numpy()
        self.vectors = rows["vector"].combine_chunks()
        self.matrix = _pad_or_truncate(self.vectors, width)
        self.is_long = self.vectors.value_lengths().to_numpy() > width
        row_distances = to_matrix(rows["distances"], len(rows["distances"][0]))
        self.distances = np.ascontiguousarray(row_distances.T, np.float32)

    def scores(
        self, query: np.ndarray, sq_norm: float, positions: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products, using doubles where exact and Python integers clamped to int64 otherwise."""
        truncated_query = query[: self.matrix.shape[1]].astype(float)
        needs_fallback = np.sqrt(sq_norm * self.squares[positions]) >= _MAX_EXACT_DOUBLE
        needs_fallback |= self.is_long[positions] & (len(query) > len(truncated_query))
        scores = np.where(
            needs_fallback,
            0,
            self.matrix[positions, : len(truncated_query)] @ truncated_query,
        ).astype(np.int64)
        for i in np.flatnonzero(needs_fallback):
            product = sum(map(mul, query.tolist(), self.vectors[positions[i]].as_py()))
            scores[i] = min(max(product, _LOWEST), _HIGHEST)
        return scores

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        sq_norm: float,
        threshold: int,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top k rows at or above ``threshold``, and the number of rows scored."""
        min_distances = np.abs(self.distances - distances[:, None])
        min_distances -= _DISTANCE_SLACK * distances[:, None]
        bounds = score_upper_bounds(min_distances.max(axis=0), sq_norm, self.squares)
        candidates = np.flatnonzero((bounds >= threshold) & (self.ids != query_id))
        candidates = candidates[np.argsort(-bounds[candidates], kind="stable")]
        top_k = candidates[:0]
        scores = np.empty(0, np.int64)
        n_scored = 0
        while len(candidates) and (
            len(top_k) < k
            or (bounds[candidates[0]], -candidates[0]) > (scores[-1], -top_k[-1])
        ):
            # Score in batches that double in size, which computes at most twice as many scores as needed.
            batch, candidates = np.split(candidates, [max(n_scored, 2 * k)])
            top_k = np.concatenate([top_k, batch])
            scores = np.concatenate([scores, self.scores(query, sq_norm, batch)])
            selected = np.flatnonzero(scores >= threshold)
            selected = selected[np.lexsort((top_k[selected], ~scores[selected]))[:k]]
            top_k = top_k[selected]
            scores = scores[selected]
            n_scored = n_scored + len(batch)
            threshold = scores[-1] if len(top_k) == k else threshold
        return self.ids[top_k], scores, n_scored


def candidate_cells(table: PivotTable) -> Column:
    """Return the cells, other than the query's own, that may contain a row scoring at least its ``threshold``."""
    n_pivots = len(table.pivots)
    cell_ids = table.cells["cell"].to_numpy()
    sq_norms = table.cells["square"].to_numpy()
    cell_mins, cell_maxes = (
        to_matrix(table.cells[name], n_pivots).T for name in ("nearest", "farthest")
    )

    @F.arrow_udf("array<int>")
    def prune_cells(
        distances: pa.Array, sq_norm: pa.Array, threshold: pa.Array
    ) -> pa.Array:
        min_distances = np.zeros((len(distances), len(cell_ids)))
        for dist, low, high in zip(
            to_matrix(distances, n_pivots).T[..., None], cell_mins, cell_maxes
        ):
            min_distances = np.maximum(
                min_distances,
                np.maximum(low - dist, dist - high) - _DISTANCE_SLACK * dist,
            )
        is_candidate = (
            score_upper_bounds(min_distances, sq_norm.to_numpy()[:, None], sq_norms)
            >= threshold.to_numpy()[:, None]
        )
        return pa.array([cell_ids[mask] for mask in is_candidate], pa.list_(pa.int32()))

    return F.array_remove(
        prune_cells("distances", "square", "threshold"), F.col("cell")
    )


def _split_batches_by_turn(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches sorted by ``turn`` wherever its value changes, yielding ``(turn, batch)`` pairs."""
    for batch in batches:
        turns, starts = np.unique(batch["turn"].to_numpy(), return_index=True)
        for turn, (start, stop) in zip(turns, pairwise([*starts, len(batch)])):
            yield turn, batch[start:stop]


def _search_cells(
    table: PivotTable, queries: DataFrame, k: int, block_numbers: int
) -> DataFrame:
    """Search every block of each query's ``cell``, returning the top k per block: ``query_no, query_id, vec_id, score``."""
    n_pivots, width = table.pivots.shape

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_cache = {}
        for turn, group in groupby(_split_batches_by_turn(batches), itemgetter(0)):
            block_id, is_query_turn = divmod(turn, 2)
            if not is_query_turn:
                block_cache = {
                    block_id: PivotBlock(
                        pa.Table.from_batches(batch for _, batch in group), width
                    )
                }
            elif block_id in block_cache:
                yield from (
                    search_batch(block_cache[block_id], batch) for _, batch in group
                )

    def search_batch(block: PivotBlock, batch: pa.RecordBatch) -> pa.RecordBatch:
        arrays = (
            [entry.values.to_numpy() for entry in batch[name]]
            for name in ("vector", "distances")
        )
        query_args = zip(
            batch["vec_id"].tolist(),
            *arrays,
            batch["square"].tolist(),
            batch["threshold"].tolist(),
        )
        ids, scores, _ = zip(*(block.search(*args, k) for args in query_args))
        query_keys = batch.select(["row_no", "vec_id"]).take(
            np.repeat(np.arange(len(batch)), list(map(len, ids)))
        )
        return pa.record_batch(
            [*query_keys.columns, np.concatenate(ids), np.concatenate(scores)],
            output_columns,
        )

    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cell_sizes = np.bincount(
        table.cells["cell"].to_numpy(), table.cells["n_rows"].to_numpy(), n_pivots
    )
    rows_per_block = max(
        min(
            block_numbers // (width + n_pivots),
            math.ceil(cell_sizes.sum() / n_partitions),
        ),
        1,
    )
    block_offsets = (
        np.r_[0, np.ceil(np.maximum(cell_sizes, 1) / rows_per_block).cumsum()]
        .astype(int)
        .tolist()
    )
    start, stop = (F.get(F.lit(block_offsets), F.col("cell") + step) for step in (0, 1))
    # A block's rows get an even sort key (turn) and its queries the next, so a task loads the block, then streams them.
    block_rows_df = table.rows.withColumn(
        "block", (start + F.pmod(F.xxhash64("row_no"), stop - start)).cast("int")
    )
    block_queries_df = queries.withColumn(
        "block", F.explode(F.sequence(start, stop - 1))
    )
    output_columns = ["query_no", "query_id", "vec_id", "score"]
    return (
        block_rows_df.withColumn("turn", 2 * F.col("block"))
        .unionByName(
            block_queries_df.withColumn("turn", 2 * F.col("block") + 1),
            allowMissingColumns=True,
        )
        .repartitionById(n_partitions, "block")
        .sortWithinPartitions("turn")
        .mapInArrow(
            search_partition, ", ".join(f"{name} bigint" for name in output_columns)
        )
    )


def search(
    table: PivotTable,
    queries: DataFrame,
    k: int,
    block_numbers: int = MAX_BLOCK_ELEMENTS,
) -> DataFrame:
    """Find the exact top k rows by inner product for each query (``vec_id``, integer ``vector``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Rows with the query's id are excluded, and ties
    go to the smaller id. If there are fewer than k candidates, all are returned. Scores are clamped to the int64 range.
    Queries need not be in the table and are validated the same way as its rows. Duplicate queries each get results.
    """
    rank = F.row_number().over(
        Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
    )

    def select_top_k(hits: DataFrame) -> DataFrame:
        return hits.withColumn("rank", rank).filter(F.col("rank") <= k)

    queries_df = checkpoint_iteration(
        _with_pivot_distances(_filter_valid_vectors(queries), table.pivots)
    )
    own_cell_hits = _search_cells(
        table, queries_df.withColumn("threshold", F.lit(_LOWEST)), k, block_numbers
    )
    own_cell_hits = checkpoint_iteration(select_top_k(own_cell_hits))
    thresholds = (
        own_cell_hits.filter(F.col("rank") == k)
        .select("query_no", "score")
        .toDF("row_no", "threshold")
    )
    probes_df = (
        queries_df.join(thresholds, "row_no", "left")
        .withColumn("threshold", F.coalesce("threshold", F.lit(_LOWEST)))
        .withColumn("cell", F.explode(candidate_cells(table)))
    )
    all_hits = _search_cells(table, probes_df, k, block_numbers).unionByName(
        own_cell_hits.drop("rank")
    )
    return select_top_k(all_hits).select("query_id", "rank", "vec_id", "score")


def embedding_top_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    query_step: int = 100,
) -> DataFrame:
    """Quantize all embeddings and find the exact top k matches for those whose id is divisible by ``query_step``."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", quantize_embedding("embedding").alias("vector")
    )
    path = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/pivot-table-{uuid4().hex}"
    )
    return search(
        write_pivot_table(vectors, path),
        vectors.filter(F.col("vec_id") % query_step == 0),
        k,
    )
