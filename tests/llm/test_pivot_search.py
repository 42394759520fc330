"""Test exact top-k search against brute-force dot products computed with Python integers."""

import math
import shutil
from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.llm import pivot_search
from fitloom.llm.pivot_search import (
    PivotBlock,
    candidate_cells,
    quantize_embedding,
    read_pivot_table,
    search,
    write_pivot_table,
)
from tests.support import assert_matches_sql, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def filter_valid(records: list[tuple]) -> list[tuple]:
        return [
            (i, vector)
            for i, vector in records
            if i is not None and vector is not None and None not in vector
        ]

    top_k = []
    for query_id, query in filter_valid(queries):
        scores = (
            (sum(map(mul, query, vector)), i)
            for i, vector in filter_valid(rows)
            if i != query_id
        )
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), i) for score, i in scores
        )
        top_k += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        ]
    return sorted(top_k)


@pytest.fixture(scope="module")
def clustered() -> list[tuple]:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(24, 32))
    vectors = centres[rng.integers(24, size=6000)] + 0.1 * rng.normal(size=(6000, 32))
    vectors[::3] = vectors[0]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return list(enumerate(np.floor(1024 * unit_vectors).astype(int).tolist()))


def test_job_matches_reference_sql(spark, sample):
    assert_matches_sql(
        pivot_search.embedding_top_scores(spark, sample),
        pivot_search.EXHAUSTIVE_TOP_SCORES_SQL,
        sample,
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings = [
        [0.5, -0.0001, 0.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [1.0, -math.inf],
    ]
    df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    assert [row[0] for row in df.select(quantize_embedding("embedding")).collect()] == [
        [512, -1, 0],
        [],
        *[None] * 4,
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("k", [3, 500])
def test_edge_case_vectors_match_brute_force(spark, tmp_path, k):
    rng = np.random.default_rng(1)
    rows = list(
        enumerate(
            (
                rng.integers(-3, 4, size=(150, 6)) * rng.integers(1, 9, size=(150, 1))
            ).tolist()
        )
    )
    rows += [
        rows[4],
        rows[4],
        (5, [9, 9, 9, 9, 9, 9]),
        (None, [1] * 6),
        (-(1 << 62), rows[7][1]),
    ]
    rows += [(200, None), (201, [1, None]), (202, []), (203, [0] * 6), (204, [7, -7])]
    rows += [
        (205, [1] * 50_000),
        (206, [0] * 6 + [2] * 900),
        (207, [2**31 + 1] * 2),
        (208, [2**31 + 1, -(2**31)]),
    ]
    rows += [(209, [2**62, 5]), (210, [-(2**62), 2**62]), (211, [2**62 + 1, 5])]
    queries = [*rows[::9], *rows[150:], (999, [3, 1, 4, 1, 5, 9, 2, 6])]
    conflicting_cols = {
        "cell": F.lit("x"),
        "distances": F.lit(0),
        "threshold": F.lit(1),
        "row_no": F.lit(1),
    }
    table = write_pivot_table(
        spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(conflicting_cols),
        f"{tmp_path}/table",
        8,
    )
    results = search(
        table,
        spark.createDataFrame(queries, VECTORS_SCHEMA).withColumns(conflicting_cols),
        k,
        block_numbers=200,
    )
    assert collect_sorted_rows(results) == brute_force_top_k(rows, queries, k)
    assert table.pivots.shape == (8, 6)


def test_search_is_exact_and_prunes_candidates_on_clusters_and_duplicates(
    spark, clustered, tmp_path
):
    table = write_pivot_table(
        spark.createDataFrame(clustered, VECTORS_SCHEMA), f"{tmp_path}/table"
    )
    expected = brute_force_top_k(clustered, clustered[:30], 10)
    assert (
        collect_sorted_rows(
            search(table, spark.createDataFrame(clustered[:30], VECTORS_SCHEMA), 10)
        )
        == expected
    )

    thresholds = spark.createDataFrame(
        [(hit[0], hit[3]) for hit in expected if hit[1] == 10], ["vec_id", "threshold"]
    )
    queries = (
        table.rows.join(thresholds, "vec_id")
        .withColumn("cells", candidate_cells(table))
        .collect()
    )
    assert np.mean([len(query.cells) for query in queries]) < len(table.pivots) / 8

    full_block = PivotBlock(table.rows.toArrow(), 32)
    for query in queries:
        distances = np.array(query.distances, np.float32)
        ids, _, n_scored = full_block.search(
            query.vec_id, np.array(query.vector), distances, query.square, -(2**63), 10
        )
        assert ids.tolist() == [hit[2] for hit in expected if hit[0] == query.vec_id]
        assert n_scored <= (20 if query.vec_id % 3 == 0 else len(clustered) / 2)


def test_saved_table_loads_from_another_path_and_serves_new_queries(
    spark, clustered, tmp_path
):
    rows = clustered[:200]
    queries = clustered[200:210]
    write_pivot_table(
        spark.createDataFrame(rows, VECTORS_SCHEMA), f"{tmp_path}/table", 6
    )
    shutil.copytree(tmp_path / "table", tmp_path / "copy")
    results = search(
        read_pivot_table(spark, f"{tmp_path}/copy"),
        spark.createDataFrame(queries, VECTORS_SCHEMA),
        5,
    )
    assert collect_sorted_rows(results) == brute_force_top_k(rows, queries, 5)

    (tmp_path / "unfinished" / "pivots").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="no complete"):
        read_pivot_table(spark, f"{tmp_path}/unfinished")


def test_empty_and_single_row_inputs_return_no_rows(spark, tmp_path):
    single_row_df = spark.createDataFrame([(1, [1, 2])], VECTORS_SCHEMA)
    for name, rows, queries in (
        ("a", single_row_df.limit(0), single_row_df),
        ("b", single_row_df, single_row_df.limit(0)),
        ("c", single_row_df, single_row_df),
    ):
        assert search(
            write_pivot_table(rows, f"{tmp_path}/{name}"), queries, 3
        ).isEmpty()
