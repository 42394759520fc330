"""Near-duplicate embedding detection with an inverted file index and product quantisation (IVF-PQ, Jégou et al., 2011).

Each unit vector is assigned to its nearest coarse centroid, and the residual is encoded with one byte per subspace. A
vector probes nearby lists, approximates its distance to each encoded member from lookup tables, and verifies the
candidates by exact cosine similarity. With r the distance between unit vectors at the threshold, two bounds guarantee
that no link (near-duplicate pair) is missed:

- If two linked vectors are in different lists, one lies within r / 2 of the hyperplane between their centroids. Each
  vector therefore probes every list whose boundary is within that distance.
- An approximate distance is off by at most the member's quantisation error, which is stored with its code and added to
  the search radius.

In high dimensions almost every boundary is that close, although few links cross one perpendicularly. When ``recall`` is
below 1, the true links of a bounded sample are first found by brute force against all vectors, and the probe radius is
reduced to what those links require. Candidates are still verified exactly.

The quantiser is fitted on a bounded sample and affects only performance. Identical vectors are deduplicated before
comparison, skewed lists are split into tiles, and each tile returns link counts and a spanning forest instead of pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import sum_batches, to_list_array, to_matrix
from fitloom.llm.neighbours import with_vectors
from fitloom.operators.components import (
    checkpoint_iteration,
    connected_components,
    find_local_components,
)
from fitloom.operators.skew import with_tiles

COSINE_THRESHOLD = 0.98
MAX_SAMPLE_ROWS = 500_000
MAX_SAMPLE_BYTES = 256 << 20
SUBSPACE_WIDTH = 8
RECALL_SAMPLE_ROWS = 4096
_PROBE_RADIUS_STEPS = 64
_CODEBOOK_SIZE = 256
_MIN_SAMPLE_ROWS = 16_384
_SAMPLE_ROWS_PER_LIST = 16
_MIN_TILE_ROWS, _MAX_TILE_NUMBERS = 1024, 1 << 22
_KMEANS_ITERATIONS = 8
_ROWS_AT_ONCE, _PAIRS_AT_ONCE = 1024, 1 << 20
# Absorbs floating-point error in both bounds; the lookup tables are single precision.
_TOLERANCE = 1e-3

EXACT_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS other_id FROM usable one JOIN usable other USING (label)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.98
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT links.vec_id, reached FROM links JOIN reachable ON reachable.vec_id = other_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reachable GROUP BY vec_id
"""


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, without overflow for any finite input."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    )


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    chunks = np.array_split(points, 1 + len(points) // _ROWS_AT_ONCE)
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Return at most k centroids. The points must be in random order, as the first k are the initial centroids."""
    centroids = points[:k]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.unique(
            _assign_to_centroids(points, centroids), return_inverse=True
        )[1]
        sums = np.stack(
            [np.bincount(assignments, column) for column in points.T], axis=1
        )
        centroids = sums / np.bincount(assignments)[:, None]
    return centroids


@dataclass(frozen=True)
class ProductQuantiser:
    """The coarse centroids of the inverted lists, and one codebook per residual subspace."""

    centroids: np.ndarray
    subspaces: list[slice]
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, vectors: np.ndarray, n_lists: int) -> "ProductQuantiser":
        centroids = _fit_kmeans(vectors, n_lists)
        residuals = vectors - centroids[_assign_to_centroids(vectors, centroids)]
        subspaces = [
            slice(start, start + SUBSPACE_WIDTH)
            for start in range(0, vectors.shape[1], SUBSPACE_WIDTH)
        ]
        return cls(
            centroids,
            subspaces,
            [
                _fit_kmeans(residuals[:, subspace], _CODEBOOK_SIZE)
                for subspace in subspaces
            ],
        )

    def probe_radii(
        self, vectors: np.ndarray, home: np.ndarray, list_ids: np.ndarray | slice
    ) -> np.ndarray:
        """Return the minimum radius at which each unit vector (rows) in list ``home`` probes each of ``list_ids``."""
        home_centroids = self.centroids[home]
        other_centroids = self.centroids[list_ids]
        # The distance to another list's boundary is (d^2 - d_home^2) / (2 * the distance between the centroids).
        margin = _squared_distances(vectors, other_centroids) - np.square(
            vectors - home_centroids
        ).sum(axis=1, keepdims=True)
        separation = np.sqrt(
            np.maximum(
                _squared_distances(home_centroids, other_centroids),
                np.finfo(float).tiny,
            )
        )
        return np.maximum(margin - _TOLERANCE, 0) / separation

    def encode(self, vectors: np.ndarray, radius: float) -> dict[str, pa.Array]:
        """Return each unit vector's ``home`` list, ``probed`` lists, PQ ``code`` and quantisation ``error`` norm."""
        home = _assign_to_centroids(vectors, self.centroids)
        probed = self.probe_radii(vectors, home, slice(None)) <= radius
        residuals = vectors - self.centroids[home]
        codes = []
        for subspace, codebook in zip(self.subspaces, self.codebooks):
            codes.append(_assign_to_centroids(residuals[:, subspace], codebook))
            residuals[:, subspace] -= codebook[codes[-1]]
        offsets = np.r_[0, probed.sum(axis=1).cumsum()].astype(np.int32)
        return {
            "home": pa.array(home, pa.int32()),
            "probed": pa.ListArray.from_arrays(
                offsets, probed.nonzero()[1].astype(np.int32)
            ),
            "code": to_list_array(np.stack(codes, axis=1).astype(np.int8)),
            "error": pa.array(np.linalg.norm(residuals, axis=1)),
        }

    def table_distances(
        self, vectors: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return the squared distance from each encoded list member (rows) to each unencoded unit vector (columns)."""
        residuals = (vectors - self.centroids[list_id]).astype(np.float32)
        distances = np.zeros((len(codes), len(vectors)), np.float32)
        for subspace, codebook, code in zip(self.subspaces, self.codebooks, codes.T):
            distances += _squared_distances(
                codebook.astype(np.float32), residuals[:, subspace]
            )[code]
        return distances


def _sample_nodes(
    nodes: DataFrame, n_nodes: int, n_rows: int, *salt: Column
) -> DataFrame:
    """Sample at most ``n_rows`` nodes in a deterministic pseudo-random order."""
    sample_key = F.pmod(F.xxhash64("first_id", "vector", *salt), F.lit(n_nodes))
    return (
        nodes.filter(sample_key < 2 * n_rows + 32)
        .orderBy(sample_key, "node")
        .limit(n_rows)
    )


def _tune_probe_radius(
    nodes: DataFrame,
    sample: DataFrame,
    quantiser: ProductQuantiser,
    threshold: float,
    recall: float,
) -> tuple[float, float]:
    """Return the smallest fraction of the lossless probe radius that achieves ``recall``, and the measured recall.

    Recall is macro-averaged over the sampled vectors that have any true links, so that one large cluster cannot mask
    missed isolated pairs. To keep the estimate conservative, one extra vector with zero recall is assumed. A sample
    with too few links therefore cannot justify a smaller radius, and the full radius is used.
    """
    dim = quantiser.centroids.shape[1]
    radius = math.sqrt(2 - 2 * threshold)
    columns = ["node", F.xxhash64("label").alias("label"), "vector"]
    queries = sample.select(*columns).toArrow()
    query_ids = queries["node"].to_numpy()
    query_labels = queries["label"].to_numpy()
    query_vectors = _normalize_vectors(to_matrix(queries["vector"], dim))
    query_homes = _assign_to_centroids(query_vectors, quantiser.centroids)
    shape = (len(queries), _PROBE_RADIUS_STEPS + 1)
    chunk_size = 1 + _PAIRS_AT_ONCE // len(queries)

    def count_links_by_radius(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(shape)
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            vectors = _normalize_vectors(to_matrix(chunk["vector"], dim))
            is_linked = (query_vectors @ vectors.T >= threshold) & (
                query_ids[:, None] != chunk["node"].to_numpy()
            )
            is_linked &= query_labels[:, None] == chunk["label"].to_numpy()
            query_idx = np.flatnonzero(is_linked.any(axis=1))
            match_idx = np.flatnonzero(is_linked.any(axis=0))
            match_homes = _assign_to_centroids(vectors[match_idx], quantiser.centroids)
            min_radii = np.minimum(
                quantiser.probe_radii(
                    query_vectors[query_idx], query_homes[query_idx], match_homes
                ),
                quantiser.probe_radii(
                    vectors[match_idx], match_homes, query_homes[query_idx]
                ).T,
            )
            row, column = is_linked[np.ix_(query_idx, match_idx)].nonzero()
            radius_bins = np.ceil(
                np.minimum(min_radii[row, column] / radius, 1) * _PROBE_RADIUS_STEPS
            ).astype(int)
            np.add.at(counts, (query_idx[row], radius_bins), 1)
        return counts

    cumulative_links = (
        sum_batches(nodes.select(*columns), count_links_by_radius)
        .reshape(shape)
        .cumsum(axis=1)
    )
    cumulative_links = cumulative_links[cumulative_links[:, -1] > 0]
    recalls = cumulative_links / cumulative_links[:, -1:]
    passing = np.flatnonzero(recalls.sum(axis=0) / (len(recalls) + 1) >= recall)
    return (
        (passing[0] / _PROBE_RADIUS_STEPS, float(recalls[:, passing[0]].mean()))
        if len(passing)
        else (1.0, 1.0)
    )


def _link_within_lists(
    nodes: DataFrame,
    quantiser: ProductQuantiser,
    threshold: float,
    radius_fraction: float,
    tile_rows: int,
) -> DataFrame:
    """Return, per tile and linked ``node``, its count of linked rows (``n_links``) and a component ``parent``."""
    dim = quantiser.centroids.shape[1]
    radius = math.sqrt(2 - 2 * threshold)

    @F.arrow_udf("home int, probed array<int>, code array<tinyint>, error double")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _ROWS_AT_ONCE):
                unit_vectors = _normalize_vectors(
                    to_matrix(vectors.slice(start, _ROWS_AT_ONCE), dim)
                )
                fields = quantiser.encode(unit_vectors, radius_fraction * radius)
                yield pa.StructArray.from_arrays(fields.values(), list(fields))

    def find_links(probes: pa.Table, members: pa.Table) -> pa.RecordBatch:
        probe_ids = probes["node"].to_numpy()
        member_ids = members["node"].to_numpy()
        probe_vectors = _normalize_vectors(to_matrix(probes["vector"], dim))
        codes = (
            pc.list_flatten(members["code"])
            .to_numpy()
            .view(np.uint8)
            .reshape(len(members), -1)
        )
        distances = quantiser.table_distances(
            probe_vectors, probes["list_id"][0].as_py(), codes
        )
        candidates = (
            distances
            <= np.square(radius + members["error"].to_numpy())[:, None] + _TOLERANCE
        )
        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        cosines = (
            _normalize_vectors(to_matrix(members["vector"].take(rows), dim))
            @ probe_vectors[columns].T
        )
        member_idx, probe_idx = (
            candidates[np.ix_(rows, columns)] & (cosines >= threshold)
        ).nonzero()
        member_idx = rows[member_idx]
        probe_idx = columns[probe_idx]

        # Vectors that probe each other's list match twice. Deduplicate by keeping the match with the smaller probe id.
        probed = members["probed"].take(rows)
        n_lists = len(quantiser.centroids)
        probed_keys = (
            rows[pc.list_parent_indices(probed).to_numpy()] * n_lists
            + pc.list_flatten(probed).to_numpy()
        )
        is_mutual = np.isin(
            member_idx * n_lists + probes["home"].to_numpy()[probe_idx], probed_keys
        )
        is_canonical = ~is_mutual | (probe_ids[probe_idx] < member_ids[member_idx])
        member_idx = member_idx[is_canonical]
        probe_idx = probe_idx[is_canonical]

        node_ids, parents = find_local_components(
            member_ids[member_idx], probe_ids[probe_idx]
        )
        endpoints = np.searchsorted(
            node_ids, np.r_[member_ids[member_idx], probe_ids[probe_idx]]
        )
        copies = np.r_[
            probes["copies"].to_numpy()[probe_idx],
            members["copies"].to_numpy()[member_idx],
        ]
        return pa.record_batch(
            {
                "node": node_ids,
                "parent": parents,
                "n_links": np.bincount(endpoints, copies).astype(int),
            }
        )

    def find_tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).combine_chunks()
        probes = tile.filter(tile["is_probe"])
        members = tile.filter(pc.invert(tile["is_probe"]))
        if len(members):
            step = min(1 + _PAIRS_AT_ONCE // len(members), _ROWS_AT_ONCE)
            yield from (
                find_links(probes.slice(start, step), members)
                for start in range(0, len(probes), step)
            )

    encoded = checkpoint_iteration(
        nodes.withColumn("coded", encode("vector")).select(*nodes.columns, "coded.*")
    )
    members = encoded.withColumns({"list_id": F.col("home"), "is_probe": F.lit(False)})
    probes = encoded.select(
        *nodes.columns,
        "home",
        F.explode("probed").alias("list_id"),
        F.lit(True).alias("is_probe"),
    )
    return (
        with_tiles(
            members.unionByName(probes, allowMissingColumns=True),
            ["label", "list_id"],
            "node",
            tile_rows,
        )
        .groupBy("label", "list_id", "probe_slice", "member_slice")
        .applyInArrow(find_tile_links, "node bigint, parent bigint, n_links bigint")
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    n_lists: int | None = None,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
    tile_rows: int | None = None,
    recall: float = 1.0,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` values have a cosine similarity of at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that id is its own). Rows with a
    null label or id, or with a null, zero or non-finite embedding, are never linked; missing vector elements count as
    zero. Duplicate rows are linked to each other, but a shared id alone is not a link, so separate components with the
    same smallest id get the same ``component_id``. Other columns are ignored.

    The quantiser is fitted on at most ``max_sample_rows`` vectors and 256 MB, which also bounds its size. By default
    the number of lists grows with the square root of the largest label's row count, and a tile holds a few
    average-sized lists.

    By default no link is missed, which means probing most lists for vectors with many hundreds of dimensions. A
    ``recall`` below 1 reduces the probe radius to the minimum that achieves that recall on a sample of up to
    ``RECALL_SAMPLE_ROWS`` vectors, and adds the sample's recall as a ``measured_recall`` column.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    if not -1 <= threshold < 1:
        raise ValueError("threshold must be a cosine below 1")
    vectors_df, dim = with_vectors(embeddings)
    vectors_df = vectors_df.select(F.col("vec_id").cast("bigint"), "label", "vector")
    nodes = checkpoint_iteration(
        vectors_df.dropna()
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    n_nodes, max_label_size = (
        nodes.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    )
    radius_fraction = measured_recall = 1.0
    if n_nodes:
        max_sample_rows = min(max_sample_rows, MAX_SAMPLE_BYTES // (8 * dim))
        n_lists = n_lists or 1 + min(
            math.isqrt(max_label_size // 8), max_sample_rows // _SAMPLE_ROWS_PER_LIST
        )
        tile_rows = tile_rows or max(
            _MIN_TILE_ROWS, min(4 * max_label_size // n_lists, _MAX_TILE_NUMBERS // dim)
        )
        sample_rows = min(
            max_sample_rows, max(_MIN_SAMPLE_ROWS, _SAMPLE_ROWS_PER_LIST * n_lists)
        )
        sample = _sample_nodes(nodes, n_nodes, sample_rows).select("vector")
        quantiser = ProductQuantiser.fit(
            _normalize_vectors(to_matrix(sample.toArrow()["vector"], dim)), n_lists
        )
        if recall < 1:
            # Use an independent sample, because the training vectors lie unusually far from their list boundaries.
            queries = _sample_nodes(
                nodes,
                n_nodes,
                min(RECALL_SAMPLE_ROWS, max_sample_rows),
                F.lit("recall"),
            )
            radius_fraction, measured_recall = _tune_probe_radius(
                nodes, queries, quantiser, threshold, recall
            )
        links = checkpoint_iteration(
            _link_within_lists(nodes, quantiser, threshold, radius_fraction, tile_rows)
        )
    else:
        links = nodes.select(
            "node", F.col("node").alias("parent"), F.col("copies").alias("n_links")
        )

    # Salt the min-id aggregation to avoid skew: for a huge component, both the size and the number of salted groups
    # stay on the order of the square root of its size.
    n_salts = 1 + math.isqrt((n_nodes or 0) // 4)
    members = checkpoint_iteration(
        nodes.select("node", "first_id")
        .join(connected_components(links), "node", "left")
        .withColumns(
            {
                "root": F.coalesce("root", "node"),
                "salt": F.pmod(F.xxhash64("node"), F.lit(n_salts)),
            }
        )
    )
    smallest_id = (
        F.min(F.min("first_id")).over(Window.partitionBy("root")).alias("smallest_id")
    )
    component_ids = members.groupBy("root", "salt").agg(smallest_id)
    node_results = (
        nodes.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(members.join(component_ids, ["root", "salt"]), "node")
        .select(
            "label",
            "vector",
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
            "smallest_id",
        )
    )
    component_id = F.coalesce("smallest_id", "vec_id")
    return vectors_df.join(node_results, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
        *([F.lit(measured_recall).alias("measured_recall")] if recall < 1 else []),
    )


def embedding_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    threshold: float = COSINE_THRESHOLD,
    recall: float = 1.0,
) -> DataFrame:
    """Cluster the stored embeddings into near-duplicate groups per label, and flag the row to keep in each group."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold, recall=recall
    )
