"""Monte Carlo tree search statistics, computed from the simulations logged in ``search_rollouts``.

A rollout visits every prefix of its ``cells``. A node's ``q`` sums outcomes from the perspective of the player to move,
so the sign flips at every level, and a parent prefers the child with the lowest mean. Rollouts are shuffled by search
before they are exploded into visits, except for hot keys (searches too large for one task), whose visits are
pre-aggregated.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.operators.skew import apply_per_key
from fitloom.sources.schemas import SEARCH_ROLLOUTS


def explode_node_visits(rollouts_df: DataFrame, has_copies: bool = True) -> DataFrame:
    """Explode each distinct complete rollout into one row per visited node.

    A node is identified by ``node_path`` and ``depth``, with the root at depth 0. ``gain`` is the outcome from that
    node's perspective and ``next_cell`` is the rollout's next move, null at its last node. If the rollouts are known
    to be distinct, pass ``has_copies=False`` to skip deduplication; ``rollout_id`` is then not required.
    """
    n_cells = F.array_size("cells")
    depth = F.col("depth")
    outcome = F.col("outcome").cast("bigint")
    complete_df = rollouts_df.filter(
        outcome.isNotNull() & F.forall("cells", F.isnotnull)
    )
    if has_copies:
        complete_df = complete_df.select(
            "rollout_id", "search_id", "cells", "outcome"
        ).distinct()
    return (
        complete_df.withColumn("names", F.col("cells").cast("array<string>"))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), n_cells)))
        .select(
            "search_id",
            F.array_join(F.slice("names", 1, depth), "/").alias("node_path"),
            "depth",
            F.when((n_cells - depth) % 2 == 0, outcome)
            .otherwise(-outcome)
            .alias("gain"),
            F.get("cells", depth).alias("next_cell"),
        )
    )


def rollout_node_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backpropagate rollout outcomes through every search tree, alternating the sign at each level."""
    rollouts_df = spark.read.schema(SEARCH_ROLLOUTS).parquet(
        f"{data_dir}/search_rollouts.parquet"
    )

    def backpropagate(df: DataFrame, is_hot_key: bool) -> DataFrame:
        visits_by_node = explode_node_visits(df).groupBy(
            "search_id", "node_path", "depth"
        )
        return visits_by_node.agg(
            F.count("*").alias("visits"), F.sum("gain").alias("q")
        )

    return apply_per_key(rollouts_df, "search_id", backpropagate)


def ucb_child_ranking(
    spark: SparkSession, data_dir: str, exploration: float = 1.0
) -> DataFrame:
    """Rank the children of every node by upper confidence bound to determine which to explore next.

    The bound is UCB1 (Auer, Cesa-Bianchi and Fischer, 2002), with ties broken by the lowest cell. A rollout that ends
    at a node counts as a visit to a null child. A parent's visit count is then the sum over its children (at most
    one per cell), which avoids a join with the parents.
    """
    rollouts_df = spark.read.schema(SEARCH_ROLLOUTS).parquet(
        f"{data_dir}/search_rollouts.parquet"
    )
    visits = F.col("visits")
    sibling_window = Window.partitionBy("search_id", "parent_path")
    ucb = F.col("gain") / visits + exploration * F.sqrt(
        2 * F.log(F.sum(visits).over(sibling_window)) / visits
    )

    def rank_children(df: DataFrame, is_hot_key: bool) -> DataFrame:
        return (
            explode_node_visits(df)
            .groupBy(
                "search_id",
                F.col("node_path").alias("parent_path"),
                F.col("next_cell").alias("cell"),
            )
            .agg(F.count("*").alias("visits"), F.sum("gain").alias("gain"))
            .select("search_id", "parent_path", "cell", "visits", ucb.alias("ucb"))
            .filter(F.col("cell").isNotNull())
            .withColumn(
                "rank_no",
                F.row_number().over(sibling_window.orderBy(F.desc("ucb"), "cell")),
            )
        )

    return apply_per_key(rollouts_df, "search_id", rank_children)


def search_move_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's opening move with the best mean outcome, or null if no move was tried.

    Ties are broken by the lowest cell.
    """
    cell = F.col("cell")
    outcome = F.col("outcome").cast("bigint")
    is_complete = outcome.isNotNull() & F.forall("cells", F.isnotnull)
    root_gain = F.when(F.array_size("cells") % 2 == 0, outcome).otherwise(-outcome)
    first_moves_df = (
        spark.read.schema(SEARCH_ROLLOUTS)
        .parquet(f"{data_dir}/search_rollouts.parquet")
        .withColumns(
            {
                "cell": F.when(is_complete, F.get("cells", 0)),
                "gain": F.when(is_complete, root_gain),
            }
        )
        .select("rollout_id", "search_id", "cell", "gain")
        .distinct()
        .groupBy("search_id", "cell")
        .agg(F.count("gain").alias("visits"), F.avg("gain").alias("mean"))
    )
    return first_moves_df.groupBy("search_id").agg(
        F.sum("visits").alias("n_rollouts"),
        F.count(cell).cast("int").alias("n_children"),
        F.min_by(cell, F.when(cell.isNotNull(), F.struct(-F.col("mean"), cell))).alias(
            "best_cell"
        ),
        F.max(F.when(cell.isNotNull(), F.col("mean"))).alias("best_mean"),
    )
