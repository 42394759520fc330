"""Tests for random hyperplane LSH and its similarity searches, checked against a brute-force NumPy reference."""

import tracemalloc
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fitloom.functions.vectors import DenseRows
from fitloom.operators.bucket_search import TopKCandidates, _Tile
from fitloom.operators.hyperplanes import HashTables, Hyperplanes, random_entries_at
from fitloom.plans import hashing
from fitloom.plans.hashing import (
    HyperplaneLsh,
    HyperplaneLshModel,
    cosine_distance,
    generate_hyperplanes,
    hash_distance,
)
from fitloom.streaming.jobs import stream_lsh_matches
from tests.support import (
    is_finite,
    recorded_plans,
    collect_sorted_rows,
    read_table_rows,
)

HYPERPLANES = [[1, -1, 1, 1], [-1, 1, -1, 1], [1, 1, -1, -1]]


@dataclass
class AllPairs:
    """Brute-force reference holding a table's valid vectors, sorted by ID, and their pairwise cosine distances."""

    ids: np.ndarray
    vectors: np.ndarray
    unlabelled: np.ndarray
    distances: np.ndarray

    @staticmethod
    def of(data_dir: str) -> "AllPairs":
        rows = sorted(
            read_table_rows(data_dir, "feature_vectors"), key=lambda row: row["vec_id"]
        )
        rows = [
            row
            for row in rows
            if len(row["features"] or ()) == 32 and all(map(is_finite, row["features"]))
        ]
        vectors = np.array([row["features"] for row in rows]).reshape(-1, 32)
        norms = np.outer(*[np.linalg.norm(vectors, axis=1)] * 2)
        cosines = np.divide(
            vectors @ vectors.T, norms, out=np.zeros_like(norms), where=norms > 0
        )
        unlabelled = np.array([row["response"] is None for row in rows], dtype=bool)
        return AllPairs(
            np.array([row["vec_id"] for row in rows]),
            vectors,
            unlabelled,
            np.round(1 - cosines, 9),
        )

    def across(self) -> np.ndarray:
        return np.outer(self.unlabelled, ~self.unlabelled)

    def ascending(self) -> np.ndarray:
        return self.ids[:, None] < self.ids

    def bucket_mates(self, model: HyperplaneLshModel) -> np.ndarray:
        signs = np.sign(self.vectors @ model.getPlanes().T).reshape(
            len(self.ids), model.getNumHashTables(), -1
        )
        return (signs[:, None] == signs).all(axis=3).any(axis=2)

    def probed(self, model: HyperplaneLshModel) -> np.ndarray:
        """Return a mask of (query, candidate) pairs whose probe cost is at most 240 in at least one hash table."""
        planes = model.getPlanes()
        norms = np.linalg.norm(self.vectors, axis=1, keepdims=True)
        margins = (
            self.vectors
            @ planes.T
            / np.maximum(norms, 1e-300)
            / np.sqrt((planes**2).mean(axis=1))
        )
        costs = np.maximum(np.ceil(240 * np.abs(margins) / model.getProbeMargin()), 48)
        query_signs = np.sign(margins)[:, None]
        signs = np.sign(margins)
        flip_costs = np.where(
            query_signs == signs,
            0,
            np.where(query_signs == -signs, costs[:, None], np.inf),
        )
        return (
            flip_costs.reshape(*flip_costs.shape[:2], model.getNumHashTables(), -1).sum(
                axis=3
            )
            <= 240
        ).any(axis=2)

    def pairs(self, mask: np.ndarray) -> dict:
        return {
            (self.ids[i], self.ids[j]): self.distances[i, j]
            for i, j in zip(*np.nonzero(mask))
        }

    def nearest(self, candidate_mask: np.ndarray, k: int) -> np.ndarray:
        ranks = (
            np.where(candidate_mask, self.distances, np.inf)
            .argsort(axis=1, kind="stable")
            .argsort(axis=1)
        )
        return candidate_mask & (ranks < k)


def collect_pairs(df) -> dict:
    rows = df.collect()
    pairs = {(row[0], row[1]): row.distance for row in rows}
    assert len(pairs) == len(rows)
    return pairs


def test_hyperplanes_match_jvm_generator_for_seed_zero():
    assert generate_hyperplanes(2, 2).ravel() == pytest.approx(
        [0.46193557, -0.51892717, 0.27483485, 0.10087401]
    )


def test_explicit_hyperplanes_hash_dense_sparse_and_invalid_vectors(spark):
    vectors = [
        Vectors.dense(1, 2, 3, 4),
        Vectors.sparse(4, {0: -2.0}),
        Vectors.sparse(4, {}),
    ]
    vectors += [Vectors.dense(1, 2), None]
    df = spark.createDataFrame([(vector,) for vector in vectors], ["v"])
    hashed_df = (
        HyperplaneLsh(planes=HYPERPLANES)
        .setInputCol("v")
        .setOutputCol("h")
        .fit(df)
        .transform(df)
    )
    assert [row.h for row in hashed_df.collect()] == [
        [1, 1, -1],
        [-1, 1, -1],
        [0, 0, 0],
        None,
        None,
    ]


def test_cosine_and_hash_distances(spark):
    df = spark.sql(
        """SELECT array(1D, 2D, 3D, 4D) a, array(4D, 3D, 2D, 1D) b, array(0D, 0D, 0D, 0D) zero,
                  array(2D, 4D, 6D, 8D) twice, array(1, 1, -1, 0) p, array(-1, -1, -1, 1) q"""
    )
    cosine_distances = [
        cosine_distance("a", other, 4) for other in ("b", "twice", "zero")
    ]
    hash_distances = [
        hash_distance("p", "q", n_tables, 4 // n_tables) for n_tables in (4, 2, 1)
    ]
    assert collect_sorted_rows(df.select(*cosine_distances, *hash_distances)) == [
        (0.333333333, 0, 1, 0, 1, 3)
    ]


def test_self_join_matches_scaled_vectors_at_extreme_magnitudes(spark):
    scaled_rows = [
        (i, [3 * factor, -4 * factor]) for i, factor in enumerate((1e-200, 1.0, 1e200))
    ]
    df = spark.createDataFrame(scaled_rows, "id bigint, features array<double>")
    pairs_df = HyperplaneLsh().fit(df).approxSelfJoin(df, 0.05, "id")
    assert collect_sorted_rows(pairs_df) == [(0, 1, 0.0), (0, 2, 0.0), (1, 2, 0.0)]


def test_save_and_load_preserve_hyperplanes_and_params(spark, tmp_path):
    df = spark.sql("SELECT array(1F, 2F, 3F) AS features")
    model = HyperplaneLsh(seed=9).setNumHashTables(4).setBitsPerTable(2).fit(df)
    model.save(f"{tmp_path}/model")
    reloaded = HyperplaneLshModel.load(f"{tmp_path}/model")
    assert np.array_equal(reloaded.getPlanes(), generate_hyperplanes(8, 3, seed=9))
    assert (reloaded.getNumHashTables(), reloaded.getBitsPerTable()) == (4, 2)


def test_fit_rejects_invalid_input(spark):
    with pytest.raises(TypeError):
        HyperplaneLsh().fit(spark.sql("SELECT 'text' AS features"))
    with pytest.raises(ValueError):
        HyperplaneLsh(planes=HYPERPLANES, bitsPerTable=2).fit(
            spark.sql("SELECT array(1D) AS features")
        )


def test_tuning_scales_hash_bits_and_tables_with_row_count():
    small, large = (HyperplaneLsh().tuneFor(n_rows, 0.05) for n_rows in (10**4, 10**11))
    assert 512 <= 10**11 / 2 ** large.getBitsPerTable() < 1024
    assert small.getNumHashTables() < large.getNumHashTables()


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "tile_rows", [4096, 25], ids=["whole buckets", "tiled buckets"]
)
def test_searches_consider_each_same_bucket_pair_exactly_once(
    spark, awkward, tmp_path, tile_rows
):
    truth = AllPairs.of(awkward)
    df = spark.read.parquet(f"{awkward}/feature_vectors.parquet")
    left_df = df.filter(F.col("response").isNull())
    right_df = df.filter(F.col("response").isNotNull())
    model = HyperplaneLsh(numHashTables=3, bitsPerTable=5, tileRows=tile_rows).fit(df)
    same_bucket = truth.bucket_mates(model)
    close = same_bucket & (truth.distances < 0.7)
    non_self = same_bucket & (truth.ids[:, None] != truth.ids)
    model.saveIndex(right_df, "vec_id", f"{tmp_path}/index")
    joined_df = model.approxSimilarityJoin(left_df, right_df, 0.7, distCol="gap")

    for result_df, expected in (
        (model.approxSelfJoin(df, 0.7, "vec_id"), close & truth.ascending()),
        (
            model.approxSimilarityJoin(left_df, right_df, 0.7, "vec_id"),
            close & truth.across(),
        ),
        (
            joined_df.select(
                "datasetA.vec_id", "datasetB.vec_id", F.col("gap").alias("distance")
            ),
            close & truth.across(),
        ),
        (
            model.matchIndex(
                left_df, spark.read.parquet(f"{tmp_path}/index"), 0.7, "vec_id"
            ),
            close & truth.across(),
        ),
        (
            model.approxNeighborJoin(left_df, right_df, 4, "vec_id"),
            truth.nearest(same_bucket & truth.across(), 4),
        ),
        (
            model.approxNeighborJoin(df, df, 4, "vec_id", skipSelf=True),
            truth.nearest(non_self, 4),
        ),
    ):
        assert collect_pairs(result_df) == pytest.approx(
            truth.pairs(expected), abs=2e-9
        )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("tile_rows", "sparse"),
    [(4096, False), (9, True)],
    ids=["dense cells", "sparse tiles"],
)
def test_multi_probe_searches_consider_each_candidate_exactly_once(
    spark, awkward, tmp_path, tile_rows, sparse
):
    truth = AllPairs.of(awkward)
    df = spark.read.parquet(f"{awkward}/feature_vectors.parquet")
    left_df = df.filter(F.col("response").isNull())
    right_df = df.filter(F.col("response").isNotNull())
    lsh = HyperplaneLsh(
        numHashTables=2,
        bitsPerTable=9,
        probeMargin=1.2,
        tileRows=tile_rows,
        sparse=sparse,
    )
    model = lsh.fit(df)
    probed = truth.probed(model)
    close = truth.distances < 0.7
    query_idx = truth.vectors.any(axis=1).argmax()
    assert (probed & close).sum() > (truth.bucket_mates(model) & close).sum() and (
        probed != probed.T
    ).any()
    model.saveIndex(right_df, "vec_id", f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    join_candidates = probed & truth.across()
    knn_df = model.approxNearestNeighbors(df, truth.vectors[query_idx], 99, "vec_id")

    for result_df, expected in (
        (
            model.approxSelfJoin(df, 0.7, "vec_id"),
            close & (probed | probed.T) & truth.ascending(),
        ),
        (
            model.approxSimilarityJoin(left_df, right_df, 0.7, "vec_id"),
            close & join_candidates,
        ),
        (model.matchIndex(left_df, index_df, 0.7, "vec_id"), close & join_candidates),
        (
            model.approxNeighborJoin(left_df, right_df, 4, "vec_id"),
            truth.nearest(join_candidates, 4),
        ),
    ):
        assert collect_pairs(result_df) == pytest.approx(
            truth.pairs(expected), abs=2e-9
        )
    assert (
        sorted(row.vec_id for row in knn_df.collect())
        == truth.ids[truth.nearest(probed, 99)[query_idx]].tolist()
    )


@pytest.mark.parametrize(
    "job", [hashing.lsh_self_join, hashing.lsh_similarity_join, stream_lsh_matches]
)
def test_matching_jobs_have_no_false_positives_and_high_recall(spark, any_tables, job):
    truth = AllPairs.of(any_tables)
    pair_mask = truth.ascending() if job is hashing.lsh_self_join else truth.across()
    true_pairs = truth.pairs(pair_mask & (truth.distances < 0.05))
    actual = collect_pairs(job(spark, any_tables))

    assert actual == pytest.approx(
        {pair: true_pairs.get(pair) for pair in actual}, abs=2e-9
    )
    assert len(actual) >= 0.97 * len(true_pairs)
    assert all(pair in actual for pair, distance in true_pairs.items() if distance == 0)


def test_batch_neighbours_are_ranked_and_have_high_recall_for_close_pairs(
    spark, any_tables
):
    truth = AllPairs.of(any_tables)
    result_df = hashing.lsh_batch_neighbours(spark, any_tables)
    actual = collect_pairs(result_df)
    distances = truth.pairs(truth.across())
    close_pairs = truth.pairs(
        truth.nearest(truth.across(), 5) & (truth.distances < 0.1)
    )

    assert actual == pytest.approx(
        {pair: distances.get(pair) for pair in actual}, abs=2e-9
    )
    assert len(close_pairs.keys() & actual.keys()) >= 0.97 * len(close_pairs)
    ranks: dict[int, int] = {}
    for row in sorted(
        result_df.collect(), key=lambda row: (row.distance, row.neighbour_id)
    ):
        ranks[row.key_id] = ranks.get(row.key_id, 0) + 1
        assert row.rank_no == ranks[row.key_id] <= 5


def test_neighbour_join_breaks_ties_between_scaled_copies_by_lowest_id(spark):
    rng = np.random.default_rng(0)
    scaled_copies = rng.normal(size=32) * rng.uniform(0.1, 10, size=(10_000, 1))
    df = spark.createDataFrame(
        list(enumerate(scaled_copies.tolist())), "id bigint, features array<double>"
    )
    nearest_df = (
        HyperplaneLsh(numHashTables=2)
        .fit(df)
        .approxNeighborJoin(df, df, 2, "id", skipSelf=True)
    )
    expected = {
        (i, j): 0
        for i in range(10_000)
        for j in [other for other in range(3) if other != i][:2]
    }
    assert collect_pairs(nearest_df) == expected


def test_recall_holds_for_pairs_just_within_threshold(spark):
    rng = np.random.default_rng(0)
    bases = np.linalg.qr(rng.normal(size=(1000, 32, 2))).Q
    vectors = np.vstack([bases[..., 0], bases @ [0.951, np.sqrt(1 - 0.951**2)]])
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, features array<double>"
    )
    pairs_df = (
        HyperplaneLsh().tuneFor(100_000, 0.05).fit(df).approxSelfJoin(df, 0.05, "id")
    )
    assert pairs_df.filter(F.col("id_b") == F.col("id_a") + 1000).count() >= 970


@pytest.mark.parametrize("seeker_share", [0.25, 1])
def test_multi_probe_maintains_recall_with_at_most_two_tables(spark, seeker_share):
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(1000, 32, 2))).Q
    vectors = np.vstack([bases[..., 0], bases @ [0.951, np.sqrt(1 - 0.951**2)]])
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, features array<double>"
    )
    model = HyperplaneLsh().tuneFor(400_000, 0.05, seekerShare=seeker_share).fit(df)
    if seeker_share == 1:
        pairs_df = model.approxSelfJoin(df, 0.05, "id")
    else:
        pairs_df = model.approxSimilarityJoin(
            df.filter("id < 1000"), df.filter("id >= 1000"), 0.05, "id"
        )
    assert (
        model.getNumHashTables() <= 2
        and sum(b == a + 1000 for a, b in collect_pairs(pairs_df)) >= 970
    )


def generate_clustered_vectors(distribution: str, n_rows: int) -> np.ndarray:
    """Generate distinct unit vectors tightly clustered around one direction."""
    rng = np.random.default_rng(0)
    offset_generators = {
        "families": lambda: 0.02
        * rng.normal(size=(200, 32))[rng.integers(200, size=n_rows)],
        "drift": lambda: 0.02 * rng.normal(size=(n_rows, 3)) @ rng.normal(size=(3, 32)),
        "rounding noise": lambda: 0,
    }
    noise = (1e-7 if distribution == "rounding noise" else 1e-3) * rng.normal(
        size=(n_rows, 32)
    )
    vectors = rng.normal(size=32) + offset_generators[distribution]() + noise
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("shape", ["families", "drift", "rounding noise"])
def test_pivot_pruning_matches_exhaustive_search_with_fewer_comparisons(shape):
    unit_vectors = DenseRows(generate_clustered_vectors(shape, 100_000))
    indices = np.arange(100_000)
    queries = indices[::5]
    candidates = indices[indices % 5 > 0]
    pruned = TopKCandidates(unit_vectors, 5)
    exhaustive = TopKCandidates(unit_vectors, 5)
    pruned.search(queries, candidates)
    exhaustive.compare_all(queries[::50], candidates)
    assert np.array_equal(
        np.sort(pruned.ranks[queries[::50]]), np.sort(exhaustive.ranks[queries[::50]])
    )
    assert pruned.n_compared < len(queries) * len(candidates) / 4


def test_neighbour_join_is_exact_for_clustered_vectors(spark):
    vectors = generate_clustered_vectors("drift", 5000)
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, features array<double>"
    )
    model = HyperplaneLsh(planes=vectors[:1].tolist(), tileRows=2600).fit(df)
    truth = AllPairs(
        np.arange(5000),
        vectors,
        np.ones(5000, bool),
        np.round(1 - vectors[:500] @ vectors.T, 9),
    )
    expected = truth.pairs(truth.nearest(~np.eye(500, 5000, dtype=bool), 3))
    result_df = model.approxNeighborJoin(
        df.filter("id < 500"), df, 3, "id", skipSelf=True
    )
    assert collect_pairs(result_df) == pytest.approx(expected, abs=2e-9)


def test_tile_peak_memory_is_about_twice_the_vector_data_size():
    vectors = np.random.default_rng(0).normal(size=(50_000, 32))
    arrow_bytes = []

    def generate_batches():
        for ids in np.split(np.arange(len(vectors))[::-1], 25):
            roles = dict.fromkeys(("seeks", "offers"), ids >= 0)
            yield pa.record_batch(
                {
                    "id": ids,
                    "table_no": 0 * ids,
                    "packed": DenseRows(vectors[ids]).pack(),
                    **roles,
                }
            )
            arrow_bytes.append(pa.total_allocated_bytes())

    next(generate_batches())
    tracemalloc.start()
    tile = _Tile(generate_batches(), HashTables(Hyperplanes(8, 32), 8, 3))
    assert tile.sides.signs.shape == (len(vectors), 8)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(tile.rows.values, vectors) and np.array_equal(
        tile.ids, np.arange(len(vectors))
    )
    assert peak_bytes + np.ptp(arrow_bytes) < 2.5 * vectors.nbytes


def test_rng_jump_ahead_matches_sequential_generation():
    state, states = 7 ^ 25214903917, []
    for _ in range(6000):
        states.append(state := (25214903917 * state + 11) % 2**48)
    expected = [
        2 * ((high >> 22) * 2**27 + (low >> 21)) / 2**53 - 1
        for high, low in zip(states[::2], states[1::2])
    ]
    assert random_entries_at(np.arange(3000)[::-1], 7).tolist() == expected[::-1]


def test_sparse_dense_and_array_inputs_produce_identical_hashes(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(200, 50)) * (rng.random((200, 50)) < 0.05)
    rows = [
        (
            Vectors.sparse(50, row.nonzero()[0], row[row != 0]),
            Vectors.dense(row),
            row.tolist(),
        )
        for row in matrix
    ]
    df = spark.createDataFrame(rows, ["sparse", "dense", "listed"])
    model = HyperplaneLsh(inputCol="sparse", numHashTables=6).fit(df)
    for input_col in df.columns:
        hashes = [
            row.hashes for row in model.setInputCol(input_col).transform(df).collect()
        ]
        assert hashes == np.sign(matrix @ generate_hyperplanes(6, 50).T).tolist()


def test_high_dimensional_sparse_vectors_support_hashing_persistence_and_search(
    spark, tmp_path
):
    dim = 2**31 - 1
    entries = [
        {3: 1.0, dim - 1: -2.0},
        {3: 2.0, dim - 1: -4.0, 9: 0.1},
        {70: 1.0},
        {},
        {},
        {5: float("nan")},
    ]
    vectors = [
        *(Vectors.sparse(dim, values) for values in entries),
        Vectors.sparse(7, {3: 1.0}),
        None,
    ]
    df = spark.createDataFrame(list(enumerate(vectors)), ["id", "features"])
    HyperplaneLsh(numHashTables=3).fit(df).save(f"{tmp_path}/model")
    model = HyperplaneLshModel.load(f"{tmp_path}/model")

    expected_hash = np.sign(
        random_entries_at(np.arange(3)[:, None] * dim + [3, dim - 1], 0) @ [1, -2]
    ).tolist()
    hashes = [row.hashes for row in model.transform(df).collect()]
    assert hashes[0] == expected_hash and hashes[3:] == [[0, 0, 0]] * 2 + [None] * 3
    distance = round(1 - 10 / np.sqrt(5 * 20.01), 9)
    assert collect_sorted_rows(model.approxSelfJoin(df, 0.05, "id")) == [
        (0, 1, distance)
    ]
    nearest_df = model.approxNearestNeighbors(df, vectors[0], 2, "id")
    assert collect_sorted_rows(nearest_df.select("id", "distance")) == [
        (0, 0),
        (1, distance),
    ]


def test_nearest_baskets_have_exact_distances_and_high_recall(spark, samples_dir):
    items = read_table_rows(f"{samples_dir}/sf0.001", "lineitem")
    order_keys, order_idx = np.unique(
        [item["l_orderkey"] for item in items], return_inverse=True
    )
    baskets = np.zeros((len(order_keys), max(item["l_partkey"] for item in items) + 1))
    np.add.at(
        baskets,
        (order_idx, [item["l_partkey"] for item in items]),
        [item["l_quantity"] for item in items],
    )
    normalized = baskets / np.linalg.norm(baskets, axis=1, keepdims=True)
    truth = AllPairs(
        order_keys,
        normalized,
        np.ones(len(order_keys), bool),
        np.round(1 - normalized @ normalized.T, 9),
    )
    close = (truth.distances < 0.05) & (order_keys[:, None] != order_keys)
    actual = collect_pairs(hashing.nearest_baskets(spark, f"{samples_dir}/sf0.001"))
    distances = truth.pairs(close)
    assert actual == pytest.approx(
        {pair: distances.get(pair) for pair in actual}, abs=2e-9
    )
    nearest_pairs = truth.pairs(truth.nearest(close, 1))
    assert len(nearest_pairs.keys() & actual.keys()) >= 0.97 * len(nearest_pairs) > 0


@pytest.mark.parametrize(
    ("n_entries", "threshold", "by_cells"), [(3, 0.3, False), (30, 0.45, True)]
)
def test_sparse_neighbour_join_returns_nearest_candidates_within_threshold(
    spark, n_entries, threshold, by_cells
):
    rng = np.random.default_rng(0)
    matrix = (
        rng.integers(1, 9, (300, 40)) * (rng.random((300, 40)) < n_entries / 40) * 1.0
    )
    matrix[:20] = matrix[20] * np.arange(1, 21)[:, None]
    normalized = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    truth = AllPairs(
        np.arange(300),
        matrix,
        np.ones(300, bool),
        np.round(1 - normalized @ normalized.T, 9),
    )
    vectors = [Vectors.sparse(40, row.nonzero()[0], row[row != 0]) for row in matrix]
    df = spark.createDataFrame(list(enumerate(vectors)), ["id", "features"])
    model = HyperplaneLsh(
        numHashTables=2, bitsPerTable=9, probeMargin=0.4, sparse=True, tileRows=16
    ).fit(df)
    with recorded_plans() as plans:
        result_df = model.approxNeighborJoin(
            df, df, 2, "id", skipSelf=True, threshold=threshold
        )

    close = (truth.distances < threshold) & ~np.eye(300, dtype=bool)
    expected = truth.nearest(close & truth.probed(model), 2)
    assert (expected != truth.nearest(close, 2)).any()
    assert collect_pairs(result_df) == pytest.approx(truth.pairs(expected), abs=2e-9)
    assert any("visits#" in plan for plan in plans) == by_cells

    join_mask = (
        (truth.distances < threshold)
        & np.outer(truth.ids % 2 == 0, truth.ids % 2 == 1)
        & truth.probed(model)
    )
    result_df = model.approxNeighborJoin(
        df.filter("id % 2 = 0"), df.filter("id % 2 = 1"), 2, "id", threshold=threshold
    )
    assert collect_pairs(result_df) == pytest.approx(
        truth.pairs(truth.nearest(join_mask, 2)), abs=2e-9
    )


def test_baskets_are_not_replicated_per_probed_cell(spark, tmp_path):
    line_items = [(1, 7, 1.0), (1, 9, 30.0), (2, 9, 5.0), (3, 7, 2.0), (4, None, 1.0)]
    spark.createDataFrame(line_items, hashing.LINEITEM).write.parquet(
        f"{tmp_path}/lineitem.parquet"
    )
    with recorded_plans() as plans:
        nearest_df = hashing.nearest_baskets(spark, str(tmp_path)).checkpoint()
    distance = round(1 - 30 / np.sqrt(901), 9)
    assert collect_sorted_rows(nearest_df) == [(1, 2, distance), (2, 1, distance)]
    assert not any("visits#" in plan for plan in plans)
