"""Nearest neighbours by inner product, using an NN-descent graph (Dong et al., 2011) and greedy beam search.

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Each iteration runs a local join: the
forward and reverse neighbours of every node are compared pairwise, and each keeps its best candidates so far. Beam
search then expands the nodes newly added to a query's beam until its top results stop changing. Recall is measured
against brute force on a bounded sample of the queries, and the beam is widened while recall is below the target. If
the maximum beam width is not enough, the search falls back to an exact comparison with every block of nodes.

A single graph covers all rows and is stored as a DataFrame. Tasks process blocks of bounded size, identical vectors are
deduplicated into one node, and the incoming edges of hub nodes are pruned before the shuffle. The build shuffles 16-bit
quantized codes instead of vectors. The search scores the original vectors, which are partitioned once: each step
shuffles only the requests of active queries, and replicates only the hubs and blocks that would cause skew. Every build
iteration and search step ends in a reliable checkpoint.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import all_finite, to_matrix
from fitloom.operators.components import checkpoint_and_release, checkpoint_iteration
from fitloom.operators.skew import broadcast_if_small

DEGREE = 48
BEAM_WIDTH = 128
TARGET_RECALL = 0.93
RECALL_QUERIES = 256
MAX_BEAM_WIDTH = 4096
MAX_ITERATIONS = 12
# The graph is considered converged once an iteration replaces less than this fraction of its edges.
CONVERGENCE_FRACTION = 0.25
_PROPOSALS_PER_NEIGHBOURHOOD = 2
_N_ENTRY_NODES = 32
_BLOCK_NUMBERS = 1 << 18
_REQUEST_BYTES_PER_TASK = 64 << 20
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_PROPOSAL_SCHEMA = "node bigint, neighbour array<bigint>, score array<double>"
_SEARCH_RESULT_SCHEMA = "query_id bigint, distance double, node bigint"

EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector) AS score
    FROM usable query JOIN usable other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def with_vectors(
    embeddings: DataFrame, width: int | None = None
) -> tuple[DataFrame, int]:
    """Add ``vector``, the ``embedding`` zero-padded or truncated to ``width``, and return the DataFrame and the width.

    The width defaults to the longest embedding. The vector is null if the embedding is null, empty or all zeros, if it
    contains a null or non-finite component, or if the row has no ``vec_id``.
    """
    embedding = F.col("embedding")
    length = F.array_size("embedding")
    width = width or embeddings.agg(F.max(length)).first()[0] or 1
    is_zero = (F.array_min(embedding) == 0) & (F.array_max(embedding) == 0)
    is_valid = all_finite(embedding, length) & ~is_zero & F.col("vec_id").isNotNull()
    padded = F.slice(
        F.concat(embedding, F.array_repeat(F.lit(0).cast("float"), width - length)),
        1,
        width,
    )
    return embeddings.withColumn("vector", F.when(is_valid, padded)), width


def _checkpoint_partitioned(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint a DataFrame partitioned by ``key``, so that joins and cogroups on it shuffle only the other side.

    AQE is disabled temporarily: a checkpoint preserves its plan's output partitioning, but adaptive plans report none.
    """
    conf = df.sparkSession.conf
    original_aqe = conf.get(_AQE_ENABLED_KEY)
    conf.set(_AQE_ENABLED_KEY, False)
    try:
        return checkpoint_and_release(df.sortWithinPartitions(key))
    finally:
        conf.set(_AQE_ENABLED_KEY, original_aqe)


def _get_task_count(spark: SparkSession, n_blocks: int) -> int:
    return min(n_blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))


@dataclass(frozen=True)
class NeighbourGraph:
    """The indexed ``rows`` (vec_id, vector) and their ``nodes`` (node, vector, links), one per distinct vector."""

    rows: DataFrame
    nodes: DataFrame
    n_nodes: int
    n_blocks: int
    width: int
    degree: int

    @property
    def n_tasks(self) -> int:
        return _get_task_count(self.nodes.sparkSession, self.n_blocks)

    @property
    def block(self) -> Column:
        """The id of the block that stores the vector of ``node``."""
        return (
            F.pmod(F.xxhash64("node"), F.lit(self.n_blocks)).cast("int").alias("block")
        )

    @cached_property
    def vectors_by_block(self) -> DataFrame:
        vectors = self.nodes.select(self.block, "node", "vector")
        return _checkpoint_partitioned(
            vectors.repartitionById(self.n_tasks, "block"), "block"
        )

    @cached_property
    def links_by_node(self) -> DataFrame:
        return _checkpoint_partitioned(
            self.nodes.select("node", "links").repartition(self.n_tasks, "node"), "node"
        )


def _quantized_dtype(width: int) -> np.dtype:
    return np.dtype([("scale", np.float64), ("steps", np.int16, (width,))])


def _quantize_vector(vector: str, width: int) -> Column:
    """Quantize a vector to int16 and a scale, preserving the norm because it ranks nearly parallel vectors."""

    @F.arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors, width)
        codes = np.empty(len(vectors), _quantized_dtype(width))
        max_abs = np.abs(matrix).max(axis=1)
        int16_max = np.iinfo(np.int16).max
        normalised = matrix / max_abs[:, None]
        codes["steps"] = quantized = np.rint(normalised * int16_max)
        codes["scale"] = max_abs * (
            np.linalg.norm(normalised, axis=1) / np.linalg.norm(quantized, axis=1)
        )
        return pa.array([code.tobytes() for code in codes], pa.binary())

    return encode(vector)


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Return the ``member`` nodes of each ``pivot``: its neighbours and its top ``degree`` reverse neighbours."""
    edges = graph.select("node", F.inline("edges"))
    incoming_window = Window.partitionBy("neighbour").orderBy(F.desc("score"), "node")
    reverse_edges = edges.withColumn(
        "rank", F.row_number().over(incoming_window)
    ).filter(F.col("rank") <= degree)
    return edges.select(
        F.col("node").alias("pivot"), F.col("neighbour").alias("member"), "fresh"
    ).union(reverse_edges.select("neighbour", "node", "fresh"))


def _nn_descent_step(
    graph: DataFrame, neighbourhoods: DataFrame, n_blocks: int, width: int, degree: int
) -> DataFrame:
    """Compare the members of each neighbourhood and merge the best candidates into ``edges``, by descending score."""

    def local_join(block: pa.Table) -> pa.Table:
        nodes = block["node"].to_numpy()
        min_scores = block["floor"].to_numpy()
        codes = np.frombuffer(
            b"".join(block["code"].to_pylist()), _quantized_dtype(width)
        )
        vectors = codes["steps"] * codes["scale"][:, None]
        memberships = pa.concat_arrays(
            [block[name].combine_chunks() for name in ("old_seats", "fresh_seats")]
        )
        is_fresh, node_idx = np.divmod(
            memberships.value_parent_indices().to_numpy(), len(nodes)
        )
        # A mutual edge lists a member twice, so deduplicate the memberships while sorting them by pivot.
        pivots = np.unique(memberships.flatten().to_numpy(), return_inverse=True)[1]
        membership_keys, inverse = np.unique(
            pivots * len(nodes) + node_idx, return_inverse=True
        )
        fresh = np.bincount(inverse, is_fresh) > 0
        pivots, members = np.divmod(membership_keys, len(nodes))
        best = np.zeros((len(members), _PROPOSALS_PER_NEIGHBOURHOOD), np.int64)
        best_scores = np.full(best.shape, -np.inf)
        for group in np.split(
            np.arange(len(members)), np.flatnonzero(np.diff(pivots)) + 1
        ):
            group_members = members[group]
            is_old = ~fresh[group]
            scores = vectors[group_members] @ vectors[group_members].T
            # Skip pairs whose edges are both old: they were compared in an earlier iteration.
            scores[is_old[:, None] & is_old] = -np.inf
            np.fill_diagonal(scores, -np.inf)
            for i in range(_PROPOSALS_PER_NEIGHBOURHOOD):
                top = np.arange(len(group)), scores.argmax(axis=1)
                best[group, i], best_scores[group, i], scores[top] = (
                    group_members[top[1]],
                    scores[top],
                    -np.inf,
                )
        improves = best_scores > min_scores[members, None]
        # Emit at most one row per member and block, holding its top ``degree`` distinct proposals.
        pairs, first_idx = np.unique(
            members[improves.nonzero()[0]] * len(nodes) + best[improves],
            return_index=True,
        )
        (src, dst), pair_scores = (
            np.divmod(pairs, len(nodes)),
            best_scores[improves][first_idx],
        )
        ranks = np.arange(len(pairs)) - np.searchsorted(src, src)
        top_idx = np.lexsort((nodes[dst], -pair_scores, src))[ranks < degree]
        src, starts = np.unique(src[top_idx], return_index=True)
        offsets = np.r_[starts, len(top_idx)].astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (nodes[dst[top_idx]], pair_scores[top_idx])
        ]
        return pa.table([nodes[src], *lists], ["node", "neighbour", "score"])

    min_score = F.coalesce(F.get("edges.score", degree - 1), F.lit(-math.inf))
    score_window = Window.partitionBy("node").orderBy(F.desc("score"), "neighbour")
    pivot, fresh = F.col("pivot"), F.col("fresh")
    # Shuffle each quantized vector once per block of pivots that needs it, rather than once per neighbourhood.
    proposals = (
        neighbourhoods.groupBy("member", F.pmod(F.hash(pivot), F.lit(n_blocks)))
        .agg(
            F.collect_list(F.when(~fresh, pivot)), F.collect_list(F.when(fresh, pivot))
        )
        .toDF("node", "block", "old_seats", "fresh_seats")
        .join(graph.select("node", "code", min_score.alias("floor")), "node")
        .repartitionById(_get_task_count(graph.sparkSession, n_blocks), "block")
        .groupBy("block")
        .applyInArrow(local_join, _PROPOSAL_SCHEMA)
        .repartition("node")
        .select("node", F.inline(F.arrays_zip("neighbour", "score")))
        .groupBy("node", "neighbour")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(score_window))
        .filter(F.col("rank") <= degree)
        .groupBy("node")
        .agg(
            F.collect_list(
                F.struct("score", "neighbour", F.lit(True).alias("fresh"))
            ).alias("proposed")
        )
    )
    old_edges = F.transform("edges", lambda edge: edge.withField("fresh", F.lit(False)))
    new_edges = F.filter(
        "proposed", lambda edge: ~F.array_contains("known", edge["neighbour"])
    )
    merged = F.slice(
        F.sort_array(F.concat(old_edges, F.coalesce(new_edges, F.array())), asc=False),
        1,
        degree,
    )
    return (
        graph.withColumn("known", F.col("edges.neighbour"))
        .join(proposals, "node", "left")
        .select("node", "code", merged.alias("edges"))
    )


def build_graph(
    embeddings: DataFrame, degree: int = DEGREE, max_passes: int = MAX_ITERATIONS
) -> NeighbourGraph:
    """Index every row with a ``vec_id`` and a valid ``embedding`` (see ``with_vectors``). Other columns are ignored.

    The first iteration uses random neighbourhoods. Rows are deduplicated by id, keeping the largest vector.
    """
    rows, width = with_vectors(embeddings)
    rows = rows.filter(F.col("vector").isNotNull()).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    rows = rows.agg(F.max("vector").alias("vector"))
    n_cores = embeddings.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(2 * n_cores, embeddings.count() * width // _BLOCK_NUMBERS)
    rows = checkpoint_iteration(rows.coalesce(n_blocks))

    no_edges = F.array().cast(
        "array<struct<score:double,neighbour:bigint,fresh:boolean>>"
    )
    distinct = checkpoint_iteration(
        rows.groupBy("vector").agg(F.min("vec_id").alias("node")).coalesce(n_blocks)
    )
    graph = checkpoint_iteration(
        distinct.select(
            "node",
            _quantize_vector("vector", width).alias("code"),
            no_edges.alias("edges"),
        )
    )
    n_nodes = graph.count()
    neighbourhoods = graph.select(
        "node", F.explode(F.sequence(F.lit(1), F.lit(degree // 2))).alias("draw")
    ).select(
        F.pmod(F.xxhash64("node", "draw"), F.lit(n_nodes // 4 + 1)).alias("pivot"),
        F.col("node").alias("member"),
        F.lit(True).alias("fresh"),
    )
    for _ in range(max_passes):
        graph = checkpoint_iteration(
            _nn_descent_step(graph, neighbourhoods, n_blocks, width, degree).coalesce(
                n_blocks
            )
        )
        neighbourhoods = _build_neighbourhoods(graph, degree)
        update_rate = graph.select(F.explode("edges.fresh").alias("fresh")).agg(
            F.avg(F.col("fresh").cast("int"))
        )
        if (update_rate.first()[0] or 0) < CONVERGENCE_FRACTION:
            break

    links = neighbourhoods.groupBy(F.col("pivot").alias("node")).agg(
        F.collect_set("member").alias("links")
    )
    nodes = distinct.join(links, "node", "left").withColumn(
        "links", F.coalesce("links", F.array())
    )
    return NeighbourGraph(
        rows,
        checkpoint_iteration(nodes.coalesce(n_blocks)),
        n_nodes,
        n_blocks,
        width,
        degree,
    )


def _follow(graph: NeighbourGraph, walks: DataFrame, n_walks: int) -> DataFrame:
    """Return ``query_id, links`` for each node in each query's ``frontier``, broadcasting hubs to avoid join skew."""
    frontier = walks.select("query_id", F.explode("frontier").alias("node"))
    links = graph.links_by_node
    max_visits = _REQUEST_BYTES_PER_TASK // (16 * graph.degree)
    if n_walks <= max_visits:
        return frontier.join(links, "node").drop("node")
    hot_keys = frontier.groupBy("node").count().filter(F.col("count") > max_visits)
    hubs, _ = broadcast_if_small(links.join(hot_keys, "node", "left_semi"))
    non_hub_frontier = frontier.join(hubs, "node", "left_anti")
    return (
        frontier.join(hubs, "node")
        .union(non_hub_frontier.join(links, "node"))
        .drop("node")
    )


def _step(
    graph: NeighbourGraph,
    walks: DataFrame,
    n_walks: int,
    reached: DataFrame,
    k: int,
    beam_width: int,
) -> DataFrame:
    """Score the candidate ``links`` in ``reached`` and update each query's ``beam`` and ``frontier``.

    Requests are shuffled to the block that stores the vectors. If they could overload a task, they are salted (``lane``)
    according to the load per block. Salt 0 is scored in place, and the block is replicated for each additional salt.
    """
    width, n_blocks = graph.width, graph.n_blocks

    def score_requests(requests: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        candidates = requests["wanted"].combine_chunks()
        vectors = to_matrix(block["vector"], width)
        queries = to_matrix(requests["vector"], width)
        query_idx = candidates.value_parent_indices().to_numpy()
        nodes = candidates.flatten().to_numpy()
        vector_idx = np.searchsorted(block["node"].to_numpy(), nodes)
        scores = np.empty(len(nodes))
        for chunk in np.array_split(
            np.arange(len(nodes)), 1 + len(nodes) * width // _BLOCK_NUMBERS
        ):
            scores[chunk] = np.einsum(
                "ij,ij->i", queries[query_idx[chunk]], vectors[vector_idx[chunk]]
            )
        mask = -scores <= requests["ceiling"].to_numpy()[query_idx]
        return pa.table(
            {
                "query_id": requests["query_id"].take(query_idx[mask]),
                "distance": -scores[mask],
                "node": nodes[mask],
            }
        )

    def score_by(request_df: DataFrame, vector_df: DataFrame, *keys: str) -> DataFrame:
        return (
            request_df.groupBy(*keys)
            .cogroup(vector_df.groupBy(*keys))
            .applyInArrow(score_requests, _SEARCH_RESULT_SCHEMA)
        )

    def score_in_place(request_df: DataFrame) -> DataFrame:
        return score_by(
            request_df.repartitionById(graph.n_tasks, "block"),
            graph.vectors_by_block,
            "block",
        )

    request_bytes = 8 * (width + beam_width * 2 * graph.degree / n_blocks)
    max_distance = F.coalesce(F.get("beam.distance", beam_width - 1), F.lit(math.inf))
    query_state = walks.select(
        "query_id",
        "vector",
        F.col("beam.node").alias("known"),
        max_distance.alias("ceiling"),
    )
    requests = (
        reached.repartition("query_id")
        .select("query_id", F.explode("links").alias("node"))
        .groupBy("query_id", graph.block)
        .agg(F.collect_list("node").alias("nodes"))
        .join(query_state, "query_id")
        .select(
            "block",
            "query_id",
            "vector",
            "ceiling",
            F.array_except("nodes", "known").alias("wanted"),
        )
    )
    if n_walks * request_bytes < _REQUEST_BYTES_PER_TASK:
        scored = score_in_place(requests)
    else:
        requests, n_salts, salt = (
            checkpoint_iteration(requests),
            F.col("n_lanes"),
            F.col("lane"),
        )
        load = F.ceil(
            F.sum(8 * (width + F.array_size("wanted"))) / _REQUEST_BYTES_PER_TASK
        )
        loads, _ = broadcast_if_small(
            requests.groupBy("block").agg(load).toDF("block", "n_lanes")
        )
        salted, replicas = (
            df.join(loads.toDF(*loads.columns), "block")
            for df in (requests, graph.vectors_by_block)
        )
        salted = salted.withColumn("lane", F.pmod(F.xxhash64("query_id"), n_salts))
        replicas = replicas.filter(n_salts > 1).withColumn(
            "lane", F.explode(F.sequence(F.lit(1), n_salts - 1))
        )
        scored = score_in_place(salted.filter(salt == 0)).union(
            score_by(salted.filter(salt > 0), replicas, "block", "lane")
        )
    candidates = scored.groupBy("query_id").agg(
        F.collect_list(F.struct("distance", "node")).alias("found")
    )
    beam = F.slice(
        F.sort_array(F.concat("beam", F.coalesce("found", F.array()))), 1, beam_width
    )
    improved = F.array_size(F.array_except(F.slice("beam.node", 1, k + 1), "known")) > 0
    return (
        walks.join(candidates, "query_id", "left")
        .select(
            "query_id", "vector", beam.alias("beam"), F.col("beam.node").alias("known")
        )
        .select(
            "query_id",
            "vector",
            "beam",
            F.when(improved, F.array_except("beam.node", "known")).alias("frontier"),
        )
    )


def _beam_search(
    graph: NeighbourGraph, walks: DataFrame, k: int, beam_width: int
) -> DataFrame:
    """Run search steps until no query has a ``frontier``. Finished queries are excluded from later steps."""
    is_active = F.coalesce(F.array_size("frontier") > 0, F.lit(False))
    finished = []
    while True:
        checkpointed = checkpoint_iteration(walks.coalesce(graph.n_blocks))
        finished.append(checkpointed.filter(~is_active))
        active = checkpointed.filter(is_active)
        if not (n_walks := active.count()):
            return reduce(lambda acc, df: acc.union(df), finished)
        walks = _step(
            graph, active, n_walks, _follow(graph, active, n_walks), k, beam_width
        )


def _brute_force_search(graph: NeighbourGraph, walks: DataFrame, k: int) -> DataFrame:
    """Return each query's exact top k + 1 nodes as ``beam``, cogrouping every bucket of queries with every block."""
    width, n_blocks = graph.width, graph.n_blocks

    def search_block(requests: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        vectors = to_matrix(block["vector"], width)
        queries = to_matrix(requests["vector"], width)
        best = np.empty((len(queries), min(k + 1, len(vectors))), np.int64)
        distances = np.empty(best.shape)
        for chunk in np.array_split(
            np.arange(len(queries)), 1 + len(queries) * len(vectors) // _BLOCK_NUMBERS
        ):
            distance_matrix = -np.einsum("ij,kj->ik", queries[chunk], vectors)
            best[chunk] = distance_matrix.argsort(axis=1, kind="stable")[:, : k + 1]
            distances[chunk] = np.take_along_axis(distance_matrix, best[chunk], axis=1)
        query_ids = np.repeat(requests["query_id"].to_numpy(), best.shape[1])
        nodes = block["node"].take(best.ravel())
        return pa.table(
            {"query_id": query_ids, "distance": distances.ravel(), "node": nodes}
        )

    n_buckets = 1 + walks.count() * width // _BLOCK_NUMBERS
    requests = walks.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
        F.pmod(F.hash("query_id"), F.lit(n_buckets)).alias("lane"),
        "query_id",
        "vector",
    )
    blocks = graph.nodes.select(
        F.pmod(F.hash("node"), F.lit(n_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))).alias("lane"),
        "node",
        "vector",
    )
    return (
        requests.groupBy("block", "lane")
        .cogroup(blocks.groupBy("block", "lane"))
        .applyInArrow(search_block, _SEARCH_RESULT_SCHEMA)
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("query_id").orderBy("distance", "node")
            ),
        )
        .filter(F.col("rank") <= k + 1)
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_list(F.struct("distance", "node"))).alias("beam"))
    )


def _select_top_k_rows(graph: NeighbourGraph, walks: DataFrame, k: int) -> DataFrame:
    """Return the top k rows of each beam. Among duplicate vectors, only the k + 1 smallest ids can qualify."""
    vector_window = Window.partitionBy("vector").orderBy("vec_id")
    node_rows = (
        graph.rows.withColumn("copy", F.row_number().over(vector_window))
        .filter(F.col("copy") <= k + 1)
        .select("vec_id", F.min("vec_id").over(vector_window).alias("node"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return (
        walks.select("query_id", F.inline(F.slice("beam", 1, k + 1)))
        .join(node_rows, "node")
        .filter(F.col("vec_id") != F.col("query_id"))
        .select(
            "query_id",
            rank.alias("rank"),
            "vec_id",
            (0.0 - F.col("distance")).alias("score"),
        )
        .filter(F.col("rank") <= k)
    )


def _compute_recall_thresholds(
    graph: NeighbourGraph, walks: DataFrame, k: int
) -> DataFrame:
    """Compute the count and minimum score of the exact neighbours for up to ``RECALL_QUERIES`` sampled queries."""
    bucket = F.pmod(F.xxhash64("query_id"), F.lit(max(walks.count(), 1)))
    sample = (
        walks.filter(bucket < 2 * RECALL_QUERIES)
        .orderBy(bucket, "query_id")
        .limit(RECALL_QUERIES)
        .toArrow()
    )
    width = graph.width
    query_ids = sample["query_id"].to_numpy()
    queries = to_matrix(sample["vector"], width)

    def compute_top_k_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        best = np.full((len(queries), k), -np.inf)
        for batch in batches:
            scores = queries @ to_matrix(batch["vector"], width).T
            scores[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            best = np.partition(np.hstack([best, scores]), -k)[:, -k:]
        yield pa.record_batch(
            {"query_id": np.repeat(query_ids, k), "score": best.ravel()}
        )

    return (
        graph.rows.mapInArrow(compute_top_k_scores, "query_id bigint, score double")
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("query_id").orderBy(F.desc("score"))
            ),
        )
        .filter((F.col("rank") <= k) & (F.col("score") > -math.inf))
        .groupBy("query_id")
        .agg(F.min("score").alias("threshold"), F.count("*").alias("n_true"))
    )


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam_width: int = BEAM_WIDTH,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find the approximate top k indexed rows by inner product for each query (``vec_id``, ``embedding``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id``, the exact ``score`` in double precision, and the
    ``measured_recall`` of the search. The row with the query's id is excluded and ties go to the smaller id. If there
    are fewer than k candidates, all are returned. Invalid queries and an empty index produce no rows. Queries are
    deduplicated by id and need not be indexed. If the maximum beam width still misses ``recall``, the search falls back
    to brute force over all nodes and warns about the cost; ``found_by`` is then 'sweep' instead of 'graph'.
    """
    queries, _ = with_vectors(queries, graph.width)
    empty_beam = F.array().cast("array<struct<distance:double,node:bigint>>")
    walks = (
        queries.filter(F.col("vector").isNotNull())
        .groupBy(F.col("vec_id").cast("bigint").alias("query_id"))
        .agg(F.max("vector").alias("vector"), empty_beam.alias("beam"))
    )
    walks = checkpoint_iteration(walks.coalesce(graph.n_blocks))
    thresholds = checkpoint_iteration(
        _compute_recall_thresholds(graph, walks, k).coalesce(graph.n_blocks)
    )
    n_true = thresholds.agg(F.sum("n_true")).first()[0]

    # Each query starts from a few fixed entry nodes and, if its vector is indexed, from its own node.
    entry_nodes = (
        graph.nodes.select("node")
        .orderBy(F.xxhash64("node"))
        .limit(max(_N_ENTRY_NODES, k + 1))
        .collect()
    )
    own_links = F.coalesce(F.array_append("links", F.col("node")), F.array())
    initial_links = F.concat(
        own_links, F.lit([entry.node for entry in entry_nodes]).cast("array<bigint>")
    )
    reached = walks.join(graph.nodes, "vector", "left").select(
        "query_id", initial_links.alias("links")
    )
    beam_width = max(beam_width, k + 1)
    walks = _step(graph, walks, walks.count(), reached, k, beam_width)
    while True:
        walks = _beam_search(graph, walks, k, beam_width)
        nearest = checkpoint_iteration(
            _select_top_k_rows(graph, walks, k).coalesce(graph.n_blocks)
        )
        is_true_neighbour = F.col("score") >= F.col("threshold") - 1e-12 * F.abs(
            "threshold"
        )
        n_found = (
            nearest.join(F.broadcast(thresholds), "query_id")
            .filter(is_true_neighbour)
            .count()
        )
        measured_recall = n_found / n_true if n_true else 1.0
        if measured_recall >= recall or beam_width >= min(
            graph.n_nodes, MAX_BEAM_WIDTH
        ):
            break
        walks = walks.withColumn("frontier", F.col("beam.node"))
        beam_width = 2 * beam_width

    found_by = "graph" if measured_recall >= recall else "sweep"
    if found_by == "sweep":
        warnings.warn(
            f"recall is {measured_recall:.3f} with the widest beam, so all nodes are compared",
            stacklevel=2,
        )
        nearest = _select_top_k_rows(graph, _brute_force_search(graph, walks, k), k)
        measured_recall = 1.0
    return nearest.withColumns(
        {"measured_recall": F.lit(measured_recall), "found_by": F.lit(found_by)}
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Index all embeddings and find the k nearest neighbours of those whose id is divisible by ``query_step``."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search(
        build_graph(embeddings), embeddings.filter(F.col("vec_id") % query_step == 0), k
    )
