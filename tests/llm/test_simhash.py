"""Test SimHash fingerprints, threshold allocation and connected components against brute force."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fitloom.llm import simhash
from tests.brute_force import find_connected_components
from tests.llm.conftest import generate_text
from tests.support import read_table_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def test_sample_components_match_brute_force(spark, sample):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table_rows(sample, "documents")
    }
    near_pairs = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in near_pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in find_connected_components(fingerprints, near_pairs).items()
    ]
    assert sorted(
        map(tuple, simhash.document_near_duplicates(spark, sample).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(
    "widths, max_distance", [(None, 4), ([32, 32], 4), ([21, 21, 22], 6)]
)
def test_components_match_brute_force_on_skewed_fingerprints(
    spark, many_partitions, monkeypatch, widths, max_distance
):
    if widths:
        monkeypatch.setattr(simhash, "group_widths", lambda *_: widths)
    rng, values = random.Random(2), {0, (1 << 64) - 1}
    for _ in range(150):
        # About half of the clusters share their top 40 bits, which skews the bucket sizes.
        value = rng.getrandbits(rng.choice((24, 64)))
        for _ in range(6):
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.randint(max_distance - 1, max_distance + 1)
                )
            )
            values.add(value)
    signed = {value: value - (value >> 63 << 64) for value in values}
    near_pairs = [
        (signed[a], signed[b])
        for a, b in itertools.combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    fingerprints = spark.createDataFrame(
        [(value,) for value in signed.values()], "fingerprint bigint"
    )
    links = simhash.find_near_duplicate_links(
        fingerprints.coalesce(2), max_distance, tile_rows=16
    ).collect()
    assert find_connected_components(
        signed.values(), links
    ) == find_connected_components(signed.values(), near_pairs)


def test_threshold_allocation_minimizes_cost():
    costs = np.pad(
        np.random.default_rng(0).exponential(size=(3, 5, 50)).cumsum(axis=1),
        ((0, 0), (1, 0), (0, 0)),
    )
    thresholds = simhash.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all() and thresholds.min() == -1
    allocations = [
        allocation
        for allocation in itertools.product(range(6), repeat=3)
        if sum(allocation) == 5
    ]
    for row in range(50):
        min_cost = min(
            costs[range(3), allocation, row].sum() for allocation in allocations
        )
        assert costs[range(3), thresholds[:, row] + 1, row].sum() == pytest.approx(
            min_cost
        )


def test_correlated_bits_are_grouped_and_skipped_for_frequent_values(spark):
    rng = np.random.default_rng(1)
    correlated_bits = list(range(0, 60, 5))
    mask = sum(1 << bit for bit in correlated_bits)
    values = (
        rng.integers(-(1 << 63), 1 << 63, 8000) & ~mask
        | rng.integers(0, 2, 8000) * mask
    )
    fingerprints = spark.createDataFrame(
        values.reshape(-1, 1).tolist(), "fingerprint bigint"
    ).coalesce(2)
    groups = simhash.group_correlated_bits(fingerprints, 4)
    assert sorted(groups[0]) == correlated_bits and sorted(
        itertools.chain(*groups)
    ) == list(range(64))
    thresholds = simhash.allocate_thresholds(
        simhash.CandidateCountEstimator(fingerprints, groups, 4).costs(values)
    )
    assert (thresholds[0] == -1).all()


def test_group_width_grows_with_corpus_size():
    assert [len(simhash.group_widths(n, 4)) for n in (10**4, 10**7, 10**11)] == [
        5,
        3,
        2,
    ]


def test_edge_case_rows(odd_documents, odd_rows):
    docs = odd_documents.withColumns({"fingerprint": F.lit("mine"), "root": F.lit(1)})
    rows = simhash.simhash_components(docs).collect()
    expected = Counter(
        (doc_id, reference_simhash(text)) for doc_id, text, *_ in odd_rows
    )
    assert (
        Counter((row.doc_id, row.fingerprint % (1 << 64)) for row in rows) == expected
    )
    duplicate_to_root = {
        row.doc_id: row.component_id for row in rows if row.doc_id != row.component_id
    }
    assert duplicate_to_root == {2: 1, 3: 1, 15: -(1 << 62)}


def test_keeps_one_document_per_component(spark):
    text = generate_text(7, 3000)
    rows = [
        (4, text),
        (2, text + " more"),
        (9, text),
        (5, generate_text(8, 50)),
        (5, generate_text(8, 50)),
    ]
    docs = spark.createDataFrame(
        [*rows, (None, "no id")], "doc_id bigint, text string"
    ).withColumn("repeat", F.lit(7))
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(
        (row.doc_id, row.repeat) for row in deduplicated.collect()
    ) == Counter([(2, 7), (5, 7), (None, 7)])


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(
    spark, many_partitions
):
    first, second, third, fourth = (generate_text(seed, 200) for seed in range(4))
    rows = [
        (1, first),
        (2, first),
        (None, first),
        (2, second),
        (3, fourth),
        (3, fourth + " "),
    ]
    rows += [(None, third), (None, third), (None, " " + third), (8, None), (7, "")]
    deduplicated = simhash.drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    ).collect()
    expected = [(1, first), (2, second), (3, fourth), (None, third), (7, "")]
    assert Counter((row.doc_id, row.text.strip()) for row in deduplicated) == Counter(
        expected
    )


def test_empty_table(no_documents):
    assert simhash.drop_near_duplicates(no_documents).collect() == []
