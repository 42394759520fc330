"""Test Hilbert curve properties, shard balancing and file skipping."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.llm import sharding
from tests.support import read_table_rows


def assert_contiguous_slots_in_curve_order(rows) -> None:
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)
    counts = Counter(row.shard for row in rows)
    assert [row.slot for row in rows] == [
        slot for n in counts.values() for slot in range(n)
    ]


@pytest.mark.parametrize("n_dimensions, bits", [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=n_dimensions)))
    index = sharding.hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_contain_all_documents_and_are_balanced_by_bytes(spark, sample):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample, "documents")
    }
    rows = sharding.shard_documents(spark, sample).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (i, len(text) + 1, zlib.crc32(text)) for i, text in texts.items()
    )
    assert_contiguous_slots_in_curve_order(rows)
    shard_sizes = defaultdict(int)
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(8))
    assert all(
        abs(size - sum(shard_sizes.values()) / 8) < max(row.size for row in rows)
        for size in shard_sizes.values()
    )


def test_filter_on_any_dimension_skips_most_files(spark, tmp_path):
    random_cols = {
        name: F.pmod(F.xxhash64("doc_id", F.lit(name)), F.lit(1000))
        for name in ("x", "y")
    }
    docs = (
        spark.range(20_000)
        .toDF("doc_id")
        .withColumns({"text": F.lit(""), "x": random_cols["x"] ** 4})
    )
    docs = docs.withColumn("y", F.format_string("host%03d", random_cols["y"]))
    files = sharding.get_file_ranges(
        sharding.write_shards(docs, str(tmp_path / "s"), 64, ["x", "y"]), ["x", "y"]
    ).collect()
    assert len(files) == 64
    assert sum(file.min_x <= 300**4 <= file.max_x for file in files) <= 20
    assert sum(file.min_y <= "host700" <= file.max_y for file in files) <= 20


def test_hot_key_is_split_evenly_across_shards(spark, tmp_path, many_partitions):
    docs = (
        spark.range(1003)
        .toDF("doc_id")
        .withColumns({"text": F.lit("same"), "source": F.lit("hot")})
    )
    rows = sharding.write_shards(
        docs, str(tmp_path / "s"), 3, ["source"], law="rows"
    ).collect()
    assert sorted(Counter(row.shard for row in rows).values()) == [334, 334, 335]
    assert_contiguous_slots_in_curve_order(rows)


@pytest.mark.parametrize("law", ["rows", "bytes"])
def test_shard_boundaries_match_running_sum_with_null_and_duplicate_ids(
    spark, tmp_path, law
):
    documents = [
        (i % 50 if i < 200 else None, "x" * (i % 17) + str(i), f"src{i % 3}")
        for i in range(1000)
    ]
    docs = spark.createDataFrame(documents, "doc_id bigint, text string, source string")
    rows = (
        sharding.write_shards(docs, str(tmp_path / "s"), 8, ["source"], law)
        .orderBy("shard", "slot")
        .collect()
    )
    weights = [len(row.text) + 1 if law == "bytes" else 1 for row in rows]
    prefix_sums = itertools.accumulate([0, *weights[:-1]])
    assert [row.shard for row in rows] == [
        8 * prefix_sum // sum(weights) for prefix_sum in prefix_sums
    ]
    assert Counter(row[:3] for row in rows) == Counter(documents)
    assert_contiguous_slots_in_curve_order(rows)


def test_writes_edge_case_rows_with_conflicting_column_names(
    odd_documents, odd_rows, tmp_path, many_partitions
):
    docs = odd_documents.withColumns(
        {name: F.lit("mine") for name in ("run", "weight", "document", "shard", "slot")}
    )
    rows = sharding.write_shards(docs, str(tmp_path / "s"), 2).collect()
    assert Counter(row[:5] for row in rows) == Counter(odd_rows)
    assert {(row.run, row.weight, row.document) for row in rows} == {("mine",) * 3}
    assert_contiguous_slots_in_curve_order(rows)


def test_empty_table(no_documents, tmp_path):
    assert sharding.write_shards(no_documents, str(tmp_path / "s"), 8).collect() == []
