"""Test ranked search against brute-force scoring in plain Python. All texts here are synthetic."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.llm import lexical_search
from fitloom.llm.lexical_search import (
    PostingList,
    intersect_postings,
    max_score,
    prefix_upper_bounds,
    read_index,
    search,
    write_index,
    write_pair_lists,
)
from tests.llm.conftest import generate_text
from tests.support import assert_matches_sql, collect_sorted_rows

QUERIES_SCHEMA = "item_id bigint, text string"


def tokenize_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_ranking(
    documents: list[tuple], queries: list[tuple], k: int
) -> Counter:
    term_freqs = [
        (doc_id, Counter(terms))
        for doc_id, text, *_ in documents
        if (terms := tokenize_terms(text))
    ]
    n_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    weights = {
        term: math.floor(1000 * math.log((2 * len(term_freqs) + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    ranking = Counter()
    for item_id in {item_id for item_id, _ in queries}:
        query_terms, hits = {
            term
            for query_id, text in queries
            if query_id == item_id
            for term in tokenize_terms(text)
        }, []
        for doc_id, tf in term_freqs:
            norm = 50 + 50 * tf.total() * len(term_freqs) // n_terms
            score = sum(
                weights[t] * (10**9 * tf[t] // (1000 * tf[t] + 20 * norm))
                for t in query_terms & tf.keys()
            )
            hits += [(doc_id, score)] if score > 0 else []
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        ranking.update((item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))
    return ranking


def generate_posting_lists(seed: int, n_documents: int = 3000) -> list[PostingList]:
    rng = np.random.default_rng(seed)
    posting_lists = []
    for term_no, doc_fraction in enumerate(np.geomspace(0.9, 0.01, 16)):
        doc_indices = np.flatnonzero(rng.random(n_documents) < doc_fraction).astype(
            np.int32
        )
        impacts = (10**6 * rng.beta(2, 5, len(doc_indices)) + 1).astype(np.int32)
        weight = int(-1000 * math.log(doc_fraction))
        posting_lists.append(
            PostingList(
                weight, f"t{term_no}", weight * int(impacts.max()), doc_indices, impacts
            )
        )
    return posting_lists


def test_job_matches_reference_sql(spark, sample):
    ranking = lexical_search.benchmark_document_ranking(spark, sample)
    assert_matches_sql(ranking, lexical_search.EXHAUSTIVE_RANKING_SQL, sample)


def test_edge_case_documents_and_queries_match_brute_force(
    spark, odd_rows, odd_documents, tmp_path
):
    queries = [(i, generate_text(i, 12)) for i in range(6)]
    queries += [
        (0, "One"),
        (1, generate_text(1, 12)),
        (7, None),
        (8, ""),
        (9, "unheard-of"),
        (None, "ÉTÉ 😀 ID, b"),
    ]
    queries += [(10, generate_text(99, 3000))]
    queries_df = spark.createDataFrame(queries, QUERIES_SCHEMA).withColumns(
        {"term": F.lit(1), "weight": F.lit("x")}
    )
    docs_df = odd_documents.withColumns(
        {"segment": F.lit("x"), "row_id": F.lit(1), "length": F.lit(2)}
    )
    index = write_pair_lists(
        write_index(docs_df, str(tmp_path), segment_bytes=1500),
        queries_df,
        block_terms=700,
    )
    assert Counter(
        collect_sorted_rows(search(index, queries_df, 4, block_terms=400))
    ) == brute_force_ranking(odd_rows, queries, 4)


def test_ties_are_preserved_across_task_waves_and_unseen_queries(spark, tmp_path):
    # A third of the documents are duplicates, and the smallest ids are in the last partitions.
    documents = [(900 - i, generate_text(i if i % 3 else 0, 40)) for i in range(900)]
    queries = [(i, generate_text(i, 25)) for i in range(8)]
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    docs_df = spark.createDataFrame(
        documents, "doc_id bigint, text string"
    ).repartitionByRange(n_tasks, F.desc("doc_id"))
    base_index = write_index(docs_df, str(tmp_path))
    queries_df = spark.createDataFrame(queries, QUERIES_SCHEMA)
    write_pair_lists(base_index, queries_df.filter("item_id < 4"))
    reloaded_index = read_index(spark, str(tmp_path))
    assert base_index.pair_lists.isEmpty() and not reloaded_index.pair_lists.isEmpty()
    for index in (base_index, reloaded_index):
        assert Counter(
            collect_sorted_rows(search(index, queries_df, 7))
        ) == brute_force_ranking(documents, queries, 7)


def test_empty_inputs_return_no_rows(spark, odd_documents, no_documents, tmp_path):
    queries_df = spark.createDataFrame([(1, "one")], QUERIES_SCHEMA)
    for name, documents, queries in (
        ("a", no_documents, queries_df),
        ("b", odd_documents, queries_df.limit(0)),
    ):
        ranking = search(
            write_pair_lists(write_index(documents, f"{tmp_path}/{name}"), queries),
            queries,
            3,
        )
        assert ranking.isEmpty() and ranking.columns == [
            "item_id",
            "rank",
            "doc_id",
            "score",
        ]


@pytest.mark.parametrize("seed", range(5))
def test_pair_bounds_are_valid_and_prune_more_than_term_bounds(seed):
    posting_lists = generate_posting_lists(seed)
    all_docs = np.arange(3000)
    pairs = {
        (first.term, second.term): intersect_postings(first, second)
        for first, second in pairwise(posting_lists)
    }
    totals = np.cumsum(
        [postings.scores_at(all_docs) for postings in posting_lists], axis=0
    )
    pair_bounds = prefix_upper_bounds(posting_lists, pairs)
    term_bounds = prefix_upper_bounds(posting_lists, {})
    assert (
        all(totals.max(axis=1) <= pair_bounds[1:])
        and pair_bounds[-1] < 0.8 * term_bounds[-1]
    )

    top_docs = np.argsort(-totals[-1], kind="stable")[:10]
    (doc_indices, scores, n_with_pairs), (_, _, n_without_pairs) = (
        max_score(posting_lists, bounds, 10, int(totals[-1, top_docs[-1]]))
        for bounds in (pair_bounds, term_bounds)
    )
    assert (
        doc_indices.tolist() == top_docs.tolist()
        and scores.tolist() == totals[-1, top_docs].tolist()
    )
    assert (
        n_with_pairs
        < n_without_pairs
        < sum(len(postings.places) for postings in posting_lists) / 3
    )
