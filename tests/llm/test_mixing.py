"""Test mix targets against iterative budget redistribution, and check the systematic sampling guarantees."""

import itertools
import math
import struct
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fitloom.llm import mixing
from tests.llm.conftest import spark_hash
from tests.support import assert_matches_sql, collect_sorted_rows, read_table_rows

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def compute_capped_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle((5, 2, 1)),
        )
    )
    capped, budget = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget_per_weight = (budget - sum(capped.values())) / sum(uncapped.values())
        shares = {
            source: budget_per_weight * weight for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_systematic_sample(rows) -> None:
    rows_by_source = defaultdict(list)
    for source, row in rows:
        rows_by_source[source].append(row)
    targets = compute_capped_targets(
        {
            source: sum(row.size for row in group)
            for source, group in rows_by_source.items()
        }
    )
    for source, group in rows_by_source.items():
        assert [row.target for row in group] == pytest.approx(
            [targets[source]] * len(group)
        )
        rate = targets[source] / group[0].source_size
        assert {row.copies for row in group} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in group) - rate * len(group)) < 1.001
        assert abs(
            sum(row.copies * row.size for row in group) - targets[source]
        ) <= max(row.size for row in group)


def test_mix_meets_targets_regardless_of_partitioning(spark, sample, request):
    source_by_id = dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "source")
        .collect()
    )
    plan = mixing.document_mix(spark, sample)
    assert_matches_sql(
        plan.select("doc_id", "size", "source_size"), mixing.SOURCE_SIZES_SQL, sample
    )
    rows = plan.collect()
    assert_systematic_sample((source_by_id[row.doc_id], row) for row in rows)
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in rows)
    request.getfixturevalue("many_partitions")
    assert sorted(mixing.document_mix(spark, sample).collect()) == sorted(rows)
    assert sorted(mixing.document_mix(spark, sample, seed=1).collect()) != sorted(rows)


def test_copy_counts_match_reference_systematic_sampling(spark, sample):
    seed = struct.pack("<i", mixing.SEED)
    rows_by_source = defaultdict(list)
    expected = {}
    for row in read_table_rows(sample, "documents"):
        keys = (
            struct.pack("<q", key)
            for key in (row["doc_id"], spark_hash(row["source"], row["text"]))
        )
        rows_by_source[row["source"]].append(
            (len(row["text"].encode().split()), spark_hash(seed, *keys), row["doc_id"])
        )
    sizes = {
        source: sum(size for size, _, _ in group)
        for source, group in rows_by_source.items()
    }
    for source, target in compute_capped_targets(sizes).items():
        rate = target / sizes[source]
        offset = spark_hash(seed, source) % mixing._COPY_SCALE / mixing._COPY_SCALE
        for i, (_, _, doc_id) in enumerate(sorted(rows_by_source[source])):
            expected[doc_id] = math.floor(offset + (i + 1) * rate) - math.floor(
                offset + i * rate
            )
    assert (
        dict(mixing.document_mix(spark, sample).select("doc_id", "copies").collect())
        == expected
    )


def test_explicit_weights_give_expected_counts(spark):
    rows = [(i, "big", "a b c d e") for i in range(16)] + [
        (20, "small", "a b c d e"),
        (21, "unnamed", "a " * 15),
    ]
    mixed = mixing.mix(
        spark.createDataFrame(rows, SOURCE_DOCUMENTS_SCHEMA),
        {"big": 1, "small": 1},
        budget=0.5,
    )
    # The budget is 50 of 100 words: 'small' is capped at twice its 5 words, and 'big' gets the remaining 40.
    assert Counter(row.source for row in mixed.collect()) == {"big": 8, "small": 2}


def test_edge_case_rows_are_emitted_as_planned(
    odd_documents, odd_rows, many_partitions, monkeypatch
):
    monkeypatch.setattr(mixing, "broadcast_if_small", lambda df: (df, False))
    docs = odd_documents.withColumns(
        {"copies": F.lit("mine"), "size": F.lit(-1), "key": F.lit(None).cast("int")}
    )
    by_id = {row[0]: row for row in odd_rows}
    plan = mixing.plan_mix(docs).collect()
    expected = Counter()
    assert len(plan) == len(odd_rows)
    assert_systematic_sample((by_id[row.doc_id][3], row) for row in plan)
    for row in plan:
        expected[(*by_id[row.doc_id], "mine", -1, None)] += row.copies
    assert Counter(map(tuple, mixing.mix(docs).collect())) == expected


def test_handles_empty_input_and_blank_documents(spark, no_documents):
    assert mixing.mix(no_documents).collect() == []
    plan = mixing.plan_mix(
        spark.createDataFrame([(1, None, None), (2, "a", " ")], SOURCE_DOCUMENTS_SCHEMA)
    )
    assert collect_sorted_rows(plan.drop("content_hash")) == [
        (1, 0, 0, 0.0, 0),
        (2, 0, 0, 0.0, 0),
    ]


def test_heavily_duplicated_row_is_spread_across_partitions(spark, many_partitions):
    doc_id = F.when(F.col("id") < 100, F.col("id")).alias("doc_id")
    docs = spark.range(20_000).select(
        doc_id, F.lit("web").alias("source"), F.lit("two words").alias("text")
    )
    mixed = mixing.mix(
        docs.withColumn("tags", F.create_map(F.lit("kind"), F.lit("mine")))
    )
    partition_sizes = (
        mixed.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(n_rows for _, n_rows in partition_sizes) == 30_000
        and max(n_rows for _, n_rows in partition_sizes) < 15_000
    )


def test_rows_differing_only_in_extra_column_keep_their_values(spark, many_partitions):
    rows = [
        (1, "web", "two words", variant) for variant in (None, "null", "a", "b", "b")
    ]
    mixed = mixing.mix(
        spark.createDataFrame(rows, f"{SOURCE_DOCUMENTS_SCHEMA}, variant string"),
        budget=2,
    )
    assert Counter(map(tuple, mixed.collect())) == Counter(rows * 2)
