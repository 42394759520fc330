"""Test graph-based nearest neighbour search and quantised deduplication against brute-force results."""

import dataclasses
import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fitloom.llm import embedding_dedup, neighbours
from fitloom.operators.skew import with_tiles
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [0.0, -0.0, 0.0],
    [1.0, None, 2.0],
    [math.nan, 1.0, 1.0],
    [1.0, -math.inf, 1.0],
    [],
]


def write_embeddings(output_dir, ids, vectors, labels) -> str:
    columns = [
        pa.array(ids, pa.int64()),
        pa.array(vectors, pa.list_(pa.float32())),
        pa.array(labels, pa.int32()),
    ]
    pq.write_table(
        pa.table(columns, ["vec_id", "embedding", "label"]),
        output_dir / "embeddings.parquet",
    )
    return str(output_dir)


def compute_recall_against_sql(results, data_dir: str) -> float:
    exact = run_sql(neighbours.EXACT_NEIGHBOURS_SQL, data_dir).to_pylist()
    scores = {(row.query_id, row.vec_id): row.score for row in results}
    assert len(scores) == len(exact)
    hits = [row for row in exact if (row["query_id"], row["vec_id"]) in scores]
    assert all(
        scores[row["query_id"], row["vec_id"]] == pytest.approx(row["score"], 1e-12)
        for row in hits
    )
    return len(hits) / len(exact)


def test_recall_on_sample_data(spark, large_sample):
    results = neighbours.embedding_neighbours(spark, large_sample).collect()
    assert compute_recall_against_sql(results, large_sample) == pytest.approx(
        results[0].measured_recall
    )
    assert results[0].measured_recall >= 0.95 and results[0].found_by == "graph"


def test_narrow_beam_widens_on_hubs_clusters_and_duplicates(
    spark, tmp_path, many_partitions, monkeypatch
):
    monkeypatch.setattr(neighbours, "_REQUEST_BYTES_PER_TASK", 10_000)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 24)) * rng.lognormal(0, 0.3, (1500, 1))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + 0.05 * rng.normal(size=(250, 24))
    data_dir = write_embeddings(tmp_path, range(1500), vectors.tolist(), [0] * 1500)
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    graph = neighbours.build_graph(embeddings, degree=12)
    assert (
        graph.n_nodes == 1001
        and graph.nodes.agg(F.max(F.array_size("links"))).first()[0] <= 24
    )
    results = neighbours.search(
        graph, embeddings.filter(F.col("vec_id") % 20 == 0), 20, beam_width=21
    ).collect()
    assert compute_recall_against_sql(results, data_dir) >= 0.9

    unseen_vector = rng.normal(size=24)
    queries = spark.createDataFrame(
        [(-1, unseen_vector.tolist())], "vec_id bigint, embedding array<double>"
    )
    assert [row.vec_id for row in neighbours.search(graph, queries, 1).collect()] == [
        (vectors @ unseen_vector).argmax()
    ]


def get_shuffled_columns(df) -> list[set[str]]:
    """Return the input columns of each shuffle in the DataFrame's physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", names)) for names in inputs]


def test_search_step_shuffles_only_active_queries(
    spark, tmp_path, many_partitions, monkeypatch
):
    vectors = np.random.default_rng(4).normal(size=(600, 8))
    # Apart from their norms, a third of the vectors differ by less than the graph build's quantisation can resolve.
    vectors[::3] = 3 * vectors[0] * (1 + 1e-6 * vectors[::3])
    data_dir = write_embeddings(tmp_path, range(600), vectors.tolist(), [0] * 600)
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    graph = neighbours.build_graph(embeddings, degree=8)
    original_step = neighbours._step
    steps = []

    def spy_step(graph, walks, n_walks, *args):
        next_walks = original_step(graph, walks, n_walks, *args)
        steps.append((n_walks, get_shuffled_columns(next_walks)))
        return next_walks

    monkeypatch.setattr(neighbours, "_step", spy_step)
    results = neighbours.search(
        graph, embeddings.filter(F.col("vec_id") % 20 == 0), 20
    ).collect()
    assert (
        compute_recall_against_sql(results, data_dir) >= 0.9
        and results[0].found_by == "graph"
    )
    assert min(n_walks for n_walks, _ in steps) < steps[0][0] == 30
    shuffle_inputs = [columns for _, shuffles in steps[1:] for columns in shuffles]
    assert shuffle_inputs and all("query_id" in columns for columns in shuffle_inputs)


def test_size_estimates_do_not_compound_across_search_steps(spark, monkeypatch):
    node = F.col("id")
    links = F.array(F.least(node + 1, F.lit(4))).alias("links")
    chain = spark.range(5).select(
        node.alias("node"), F.array((node + 1).cast("float")).alias("vector"), links
    )
    rows = chain.select(F.col("node").alias("vec_id"), "vector")
    graph = neighbours.NeighbourGraph(rows, chain, 5, 2, 1, 1)
    original_step = neighbours._step
    estimates = []

    def spy_step(graph, walks, *args):
        estimates.append(
            walks._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        assert estimates[-1] < 2**63
        return original_step(graph, walks, *args)

    monkeypatch.setattr(neighbours, "_step", spy_step)
    initial_walks = spark.sql(
        "SELECT -1L query_id, array(1F) vector, array(struct(-1D AS distance, 0L AS node)) beam, array(0L) frontier"
    )
    (walk,) = neighbours._beam_search(graph, initial_walks, 1, 2).collect()
    assert [candidate.node for candidate in walk.beam] == [4, 3] and len(estimates) == 5


def test_sparse_graph_falls_back_to_exhaustive_search(spark, tmp_path, monkeypatch):
    vectors = np.random.default_rng(3).integers(-3, 4, (600, 12)).astype(float)
    vectors[::7] = vectors[0]
    data_dir = write_embeddings(tmp_path, range(600), vectors.tolist(), [0] * 600)
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    graph = neighbours.build_graph(embeddings, degree=2, max_passes=1)
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    monkeypatch.setattr(neighbours, "MAX_BEAM_WIDTH", 21)
    monkeypatch.setattr(neighbours, "_BLOCK_NUMBERS", 128)
    with pytest.warns(UserWarning, match="all nodes are compared"):
        results = neighbours.search(graph, queries, 20, beam_width=21)
    assert_matches_sql(
        results.drop("measured_recall", "found_by"),
        neighbours.EXACT_NEIGHBOURS_SQL,
        data_dir,
    )
    assert results.first().found_by == "sweep"

    edgeless_graph = dataclasses.replace(
        graph, nodes=graph.nodes.withColumn("links", F.slice("links", 1, 0))
    )
    assert neighbours.search(edgeless_graph, queries, 50, recall=0).count() == 30 * 50


def test_small_edge_case_input_matches_exact_ranking(spark, tmp_path):
    vectors = [
        *INVALID_VECTORS,
        [1, 0, 0],
        [1, 0, 0],
        [1, 5, 0],
        [1, 0, 0],
        [-2, 0, 0],
        [0, 0, 3],
        [1e30, 1e30, 0],
    ]
    data_dir = write_embeddings(tmp_path, range(-100, 160, 20), vectors, [None] * 13)
    stored = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    embeddings = stored.union(stored).withColumns(
        {"vector": F.lit("mine"), "node": F.lit(0), "score": F.lit(0)}
    )
    results = neighbours.search(neighbours.build_graph(embeddings), embeddings, 20)
    assert_matches_sql(
        results.drop("measured_recall", "found_by"),
        neighbours.EXACT_NEIGHBOURS_SQL,
        data_dir,
    )


def test_empty_index_returns_no_neighbours(spark):
    embeddings = spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    assert (
        neighbours.search(neighbours.build_graph(embeddings), embeddings, 20).collect()
        == []
    )


@pytest.mark.parametrize(
    "settings", [{}, {"n_lists": 40, "max_sample_rows": 60, "tile_rows": 16}]
)
def test_near_duplicates_match_all_pairs_comparison(
    spark, tmp_path, many_partitions, settings
):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(150, 20))
    # Clusters whose cosine similarities straddle the threshold, one dense cluster, exact duplicates,
    # and a chain along a great circle.
    clusters = centres[rng.integers(0, 150, 600)] + 0.14 * rng.normal(size=(600, 20))
    dense_cluster = centres[0] + 0.1 * rng.normal(size=(120, 20))
    angles = np.arange(30)[:, None] * 0.199
    chain = np.cos(angles) * np.eye(20)[0] + np.sin(angles) * np.eye(20)[1]
    vectors = np.vstack(
        [
            clusters * rng.lognormal(0, 2, (600, 1)),
            dense_cluster,
            dense_cluster[[0] * 50],
            chain,
        ]
    )
    labels = [*rng.choice([1, 2, None], 770, p=[0.6, 0.3, 0.1]), *[1] * 30]
    data_dir = write_embeddings(
        tmp_path, rng.permutation(800) - 400, vectors.tolist(), labels
    )
    results = embedding_dedup.find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), **settings
    )
    assert_matches_sql(results, embedding_dedup.EXACT_DUPLICATES_SQL, data_dir)


def test_lookup_tables_prune_most_candidates_and_respect_error_bound():
    unit_vectors = np.random.default_rng(2).normal(size=(3000, 32))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    quantiser = embedding_dedup.ProductQuantiser.fit(unit_vectors, 32)
    encoded = {
        name: column.to_pylist()
        for name, column in quantiser.encode(unit_vectors, 0.2).items()
    }
    assert np.mean(list(map(len, encoded["probed"]))) < 8
    members = np.flatnonzero(np.array(encoded["home"]) == 0)
    approx = np.sqrt(
        quantiser.table_distances(
            unit_vectors, 0, np.array(encoded["code"]).astype(np.uint8)[members]
        )
    )
    exact = np.linalg.norm(unit_vectors[members, None] - unit_vectors, axis=2)
    errors = np.array(encoded["error"])[members, None]
    assert (np.abs(approx - exact) <= errors + 1e-4).all() and (
        approx <= 0.2 + errors
    ).mean() < 0.01


def test_invalid_vectors_are_never_matched(spark):
    rows = [(i, vector, 1) for i, vector in enumerate(INVALID_VECTORS * 2)]
    rows += [
        (20, [1.0, 2.0, 0.0], 1),
        (21, [2.0, 4.0], 1),
        (22, [1.0, 2.0, 0.0], 2),
        (23, [1.0, 2.0, 0.0], None),
    ]
    rows += [
        (24, [1.0, 2.0, 0.0], None),
        (25, [0.0, 0.0, 1e-40], 1),
        (25, [0.0, 0.0, 1e-40], 1),
        (None, [1.0, 2.0], 1),
    ]
    embeddings = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).withColumns(
        {"node": F.lit(0), "kept": F.lit("mine")}
    )
    assert collect_sorted_rows(
        embedding_dedup.find_near_duplicate_vectors(embeddings)
    ) == [
        *((i, 0, i, True) for i in range(12)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        *((i, 0, i, True) for i in (22, 23, 24)),
        *[(25, 1, 25, True)] * 2,
        (None, 0, None, True),
    ]


def test_duplicate_ids_neither_create_nor_hide_matches(spark):
    rows = [
        (9, [1.0, 0.0], 1),
        (2, [1.0, 0.01], 1),
        (9, [0.0, 1.0], 2),
        (3, [0.01, 1.0], 2),
    ]
    rows += [(7, [1.0, 1.0], 3), (7, [1.0, 1.01], 3)]
    results = embedding_dedup.find_near_duplicate_vectors(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    )
    assert collect_sorted_rows(results.drop("kept")) == [
        (2, 1, 2),
        (3, 1, 3),
        (7, 1, 7),
        (7, 1, 7),
        (9, 1, 2),
        (9, 1, 3),
    ]


def test_near_duplicates_on_sample_data_and_empty_input(spark, sample):
    results = embedding_dedup.embedding_near_duplicates(spark, sample)
    assert_matches_sql(results, embedding_dedup.EXACT_DUPLICATES_SQL, sample)
    assert (
        embedding_dedup.find_near_duplicate_vectors(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )


def test_high_dimensional_vectors_probe_few_lists_and_report_recall(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    n_pairs = 3000
    n_lists = 100
    probe_counts = []
    originals = rng.normal(size=(n_pairs, 768))
    vectors = np.r_[originals, originals + 0.18 * rng.normal(size=originals.shape)]
    data_dir = write_embeddings(
        tmp_path, range(len(vectors)), vectors.tolist(), [0] * len(vectors)
    )

    def spy_with_tiles(entries, *args):
        probe_counts.append(entries.filter("is_probe").count())
        return with_tiles(entries, *args)

    monkeypatch.setattr(embedding_dedup, "with_tiles", spy_with_tiles)
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    results = embedding_dedup.find_near_duplicate_vectors(
        embeddings, n_lists=n_lists, max_sample_rows=1600, recall=0.98
    )
    rows = sorted(results.collect())
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true_links = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1
    n_links = np.array([row.n_links for row in rows])
    assert (n_links <= true_links).all() and n_links.sum() / true_links.sum() > 0.96
    assert all(row.component_id == row.vec_id % n_pairs for row in rows if row.n_links)
    assert rows[0].measured_recall == pytest.approx(
        n_links.sum() / true_links.sum(), abs=0.015
    )
    assert probe_counts[0] / len(vectors) < n_lists / 10


def test_search_stays_exact_when_sample_has_too_few_matches(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 32))
    vectors[:20] = vectors[20:40] + 0.15 * rng.normal(size=(20, 32))
    all_vectors = [*vectors.tolist(), *INVALID_VECTORS]
    data_dir = write_embeddings(
        tmp_path,
        range(len(all_vectors)),
        all_vectors,
        [i % 2 for i in range(len(all_vectors))],
    )
    results = embedding_dedup.embedding_near_duplicates(spark, data_dir, recall=0.99)
    assert_matches_sql(
        results.drop("measured_recall"), embedding_dedup.EXACT_DUPLICATES_SQL, data_dir
    )
    assert results.first().measured_recall == 1
