"""Connected components over a table of links (graph edges), and checkpointing helpers for iterative jobs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.skew import broadcast_if_small
from fitloom.storage import ensure_checkpoint_dir

LINK_SCHEMA = "node bigint, parent bigint"
_MAX_LINKS_IN_MEMORY = 1 << 20
_PARENTS_PER_SALT = 64
# Spark's default size estimate for a table without statistics.
_UNKNOWN_SIZE = (1 << 63) - 1
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared checkpoint directory and clean up its upstream shuffle files.

    Spark otherwise keeps shuffle files until they are garbage collected, so disk usage would grow with the number of
    iterations.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        return df.checkpoint()
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


def checkpoint_iteration(df: DataFrame) -> DataFrame:
    """Checkpoint the state of an iterative job, keeping disk usage and driver memory bounded across iterations.

    A checkpoint inherits its plan's size estimate, and a join's estimate is the product of its inputs' estimates,
    stored as an arbitrary-precision integer. Repeated self-joins would multiply its number of digits in every
    iteration until the driver runs out of memory. Once the estimate exceeds Spark's default for an unknown size, the
    DataFrame is therefore rebuilt from the checkpointed rows without it.
    """
    checkpointed = checkpoint_and_release(df)
    spark = df.sparkSession
    execution = checkpointed._jdf.queryExecution()
    if execution.optimizedPlan().stats().sizeInBytes() <= _UNKNOWN_SIZE:
        return checkpointed
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            execution.toRdd(), checkpointed._jdf.schema(), False
        ),
        spark,
    )


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on in-memory links and return the distinct nodes and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return nodes, nodes[root]


def repartition_links(links: DataFrame) -> DataFrame:
    """Deduplicate the links, then partition and sort them by ``node``, salting nodes that have many parents.

    Merging leaves one parent per salt value, so a node with a billion parents is reduced to one in five passes.
    """
    links = checkpoint_iteration(links.distinct())
    n_salts = F.ceil(F.count("*") / _PARENTS_PER_SALT).alias("n_salts")
    skewed_nodes, _ = broadcast_if_small(
        links.groupBy("node").agg(n_salts).filter(F.col("n_salts") > 1)
    )
    salted = links.join(skewed_nodes, "node", "left").withColumn(
        "salt", F.pmod(F.xxhash64("parent"), "n_salts")
    )
    return (
        salted.repartition("node", "salt")
        .select("node", "parent")
        .sortWithinPartitions("node")
    )


def connected_components(
    links: DataFrame, links_in_memory: int = _MAX_LINKS_IN_MEMORY
) -> DataFrame:
    """Given links between ``node`` and ``parent``, map each ``node`` to the smallest node in its component, ``root``.

    The root itself has no output row. Each pass merges a node's parents with a partition-local union-find, then points
    every link at its grandparent (pointer jumping), so a path of n nodes takes about log n passes. No task has to hold
    a whole component or high-degree node: links are partitioned by their larger endpoint and a salt, and adaptive
    query execution can split the skewed join on parents.
    """

    def merge_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def link_to_roots(buffer: list[np.ndarray]) -> np.ndarray:
            pairs = np.stack(find_local_components(*np.hstack(buffer)))
            return pairs[:, pairs[0] != pairs[1]]

        buffer = [np.empty((2, 0), np.int64)]
        for batch in batches:
            buffer.append(
                np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
            )
            if sum(chunk.shape[1] for chunk in buffer) >= links_in_memory:
                # The next batch may contain more parents of the last node, so keep its link in the buffer.
                merged = link_to_roots(buffer)
                is_last_node = merged[0] == buffer[-1][0, -1]
                buffer = [merged[:, is_last_node]]
                yield pa.record_batch(
                    list(merged[:, ~is_last_node]), ["node", "parent"]
                )
        yield pa.record_batch(list(link_to_roots(buffer)), ["node", "parent"])

    links = links.filter(F.col("node") != F.col("parent")).select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    while True:
        links = checkpoint_iteration(
            repartition_links(links).mapInArrow(merge_parents, LINK_SCHEMA)
        )
        unconverged_nodes = (
            links.unpivot([], ["node", "parent"], "end", "id")
            .groupBy("id")
            .agg(
                F.bool_or(F.col("end") == "node").alias("has_parent"),
                F.count("*").alias("n_links"),
            )
            .filter(F.col("has_parent") & (F.col("n_links") > 1))
        )
        if unconverged_nodes.isEmpty():
            return links.withColumnRenamed("parent", "root")
        # Adaptive query execution splits a skewed join only if no aggregation shares its shuffle.
        grandparents = (
            links.groupBy("node")
            .agg(F.min("parent").alias("grandparent"))
            .repartition(F.xxhash64("node"))
            .withColumnRenamed("node", "parent")
        )
        links = links.join(grandparents, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
