"""Tests that distributed connected components match a reference union-find."""

import itertools
import random

from pyspark.sql import functions as F

from fitloom.operators.components import (
    LINK_SCHEMA,
    connected_components,
    repartition_links,
)
from tests.brute_force import find_connected_components


def test_finds_components_of_long_paths_and_star_graphs(spark, many_partitions):
    path = random.Random(3).sample(range(-200, 200), 400)
    pairs = [
        *itertools.pairwise(path),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
        (8000, 8001),
    ] * 2
    edges = spark.createDataFrame(pairs, LINK_SCHEMA)
    expected = find_connected_components(set(itertools.chain(*pairs)), pairs)
    actual = connected_components(edges, links_in_memory=100).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_skewed_node_with_largest_id_is_split_across_partitions_and_stays_one_component(
    spark, many_partitions
):
    edges = spark.range(20_000).select(
        F.lit(10**10).alias("node"), (F.col("id") % 10_000).alias("parent")
    )
    partition_sizes = dict(
        repartition_links(edges)
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(partition_sizes.values()) == 10_000 and max(partition_sizes.values()) < 4000
    )
    roots = dict(connected_components(edges).collect())
    assert roots == dict.fromkeys([*range(1, 10_000), 10**10], 0)
