"""Reinforcement learning jobs over ``agent_steps``, a log of transitions from blackjack agents.

Rows with the same ``step_id`` are duplicates and are counted once. Reporting jobs are defined first, followed by
training jobs and policy jobs.
"""

import math
from itertools import product
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.operators.action_values import (
    EDGE_COLUMNS,
    MAX_TASK_EDGES,
    QLearning,
    run_value_iteration,
)
from fitloom.operators.ordering import with_running_sums
from fitloom.operators.skew import apply_per_key
from fitloom.sources.schemas import AGENT_STEPS
from fitloom.storage import ensure_checkpoint_dir, next_version_path

ALPHA, GAMMA, EPSILON = 0.0008, 0.9, 0.7
SEED = 0
STAND, HIT, DOUBLE = 0, 1, 2
STAND_THRESHOLD = 18
REPLAY_CAPACITY = 10_000

# Discount factors, learning rates and exploration rates for the hyperparameter grid search.
GAMMAS = [0.1, 0.3, 0.5, 0.7, 0.9, 1.0]
ALPHAS = [1e-6, 1e-5, 1e-4, 0.001, 0.01, 0.1, 1.0]
EPSILONS = [0.0, 0.1, 0.3, 0.5, 0.7, 0.8, 0.9, 1.0]

STEP_ORDER = ["acted_at", "step_id"]
TRANSITION_COLUMNS = ["state_key", "action_no", "reward", "next_state_key"]
_STATE_KEYS = ["agent_id", "state_key"]
# Configurations whose errors differ by at most this tolerance are considered tied.
_TIE_TOLERANCE = 1e-9


def threshold_policy_audit(
    spark: SparkSession, data_dir: str, stand_above: int = STAND_THRESHOLD
) -> DataFrame:
    """Compute agreement per agent and phase with a baseline that stands above ``stand_above`` and otherwise hits."""
    hand_total = F.regexp_extract("state_key", r"\A([0-9]{1,2})\|", 1).try_cast("int")
    baseline_action = F.when(F.col("total") > stand_above, STAND).otherwise(HIT)
    return (
        spark.read.schema(AGENT_STEPS)
        .parquet(f"{data_dir}/agent_steps.parquet")
        .select("step_id", "agent_id", "phase", "action_no", hand_total.alias("total"))
        .filter(F.col("total").isNotNull())
        .distinct()
        .groupBy("agent_id", "phase")
        .agg(
            F.count("*").alias("n_steps"),
            F.count_if(baseline_action == STAND).alias("rule_stands"),
            F.count_if(baseline_action == F.col("action_no")).alias("n_agree"),
        )
        .withColumn("agree_share", F.col("n_agree") / F.col("n_steps"))
    )


def reward_curve(spark: SparkSession, data_dir: str, every: int = 500) -> DataFrame:
    """Return the running mean reward per agent and phase, at intervals of ``every`` episodes and at the last one."""
    steps_df = spark.read.schema(AGENT_STEPS).parquet(f"{data_dir}/agent_steps.parquet")

    def compute_running_rewards(df: DataFrame, hot: bool) -> DataFrame:
        terminal_steps_df = df.filter(F.col("done") & (F.abs("reward") < math.inf))
        episodes_df = terminal_steps_df.select(
            "agent_id", "phase", *STEP_ORDER, "reward"
        ).distinct()
        value_cols = {"episodes": F.lit(1), "earned": F.col("reward")}
        return with_running_sums(
            episodes_df, ["agent_id", "phase"], STEP_ORDER, value_cols, hot
        )

    episode_index = F.col("episode_index")
    return (
        apply_per_key(steps_df, "agent_id", compute_running_rewards)
        .select(
            "agent_id",
            "phase",
            (F.col("episodes") - 1).alias("episode_index"),
            (F.col("earned") / F.col("episodes")).alias("mean_reward"),
            (F.col("episodes") == F.col("episodes_total")).alias("is_last"),
        )
        .filter(F.col("is_last") | ((episode_index > 0) & (episode_index % every == 0)))
    )


def grid_best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate test results over the full hyperparameter grid and flag the best configuration for each rule set.

    Steps that do not end a test episode on the grid are nulled out instead of filtered. They collapse to one row per
    rule set before the shuffle, so a single scan produces both the results and the list of rule sets.
    """
    steps_df = spark.read.schema(AGENT_STEPS).parquet(f"{data_dir}/agent_steps.parquet")
    param_grid = {"gamma": GAMMAS, "alpha": ALPHAS, "epsilon": EPSILONS}
    strides = {
        "gamma": len(ALPHAS) * len(EPSILONS),
        "alpha": len(EPSILONS),
        "epsilon": 1,
    }
    config_no = F.col("config_no")
    logged_config_no = F.lit(0)
    param_cols = []
    for name, values in param_grid.items():
        param_values = F.lit(values)
        logged_config_no += (
            F.nullif(F.array_position(param_values, F.col(name)), F.lit(0)) - 1
        ) * strides[name]
        param_cols.append(
            F.get(
                param_values, (config_no / strides[name]).cast("int") % len(values)
            ).alias(name)
        )

    is_test_episode = (
        (F.col("phase") == "test") & F.col("done") & (F.abs("reward") < math.inf)
    )
    config_stats_df = (
        steps_df.withColumn(
            "config_no", F.when(is_test_episode, logged_config_no.cast("int"))
        )
        .select(
            "rule_set",
            "config_no",
            F.when(config_no.isNotNull(), F.struct("step_id", "reward")).alias(
                "episode"
            ),
        )
        .distinct()
        .groupBy("rule_set", "config_no")
        .agg(
            F.count("episode").alias("n_episodes"),
            F.avg("episode.reward").alias("mean_reward"),
        )
    )
    entry = F.when(
        config_no.isNotNull(),
        F.struct(config_no, F.struct("n_episodes", "mean_reward")),
    )
    sort_key = F.when(config_no.isNotNull(), F.struct("mean_reward", -config_no))
    result = F.try_element_at("results", config_no)
    return (
        config_stats_df.groupBy("rule_set")
        .agg(
            F.map_from_entries(F.collect_list(entry)).alias("results"),
            F.max_by(config_no, sort_key).alias("best"),
        )
        .withColumn(
            "config_no",
            F.explode(F.sequence(F.lit(0), F.lit(len(GAMMAS) * strides["gamma"] - 1))),
        )
        .select(
            "rule_set",
            "config_no",
            *param_cols,
            F.coalesce(result["n_episodes"], F.lit(0)).alias("n_episodes"),
            result["mean_reward"].alias("mean_reward"),
            config_no.eqNullSafe(F.col("best")).alias("is_best"),
        )
    )


def replay_buffer(
    spark: SparkSession, data_dir: str, capacity: int = REPLAY_CAPACITY
) -> DataFrame:
    """Return each agent's latest ``capacity`` training transitions with their insertion index and ring buffer slot."""
    steps_df = spark.read.schema(AGENT_STEPS).parquet(f"{data_dir}/agent_steps.parquet")

    def index_transitions(df: DataFrame, hot: bool) -> DataFrame:
        train_df = (
            df.filter(F.col("phase") == "train")
            .select("agent_id", *STEP_ORDER, *TRANSITION_COLUMNS)
            .distinct()
        )
        return with_running_sums(
            train_df, ["agent_id"], STEP_ORDER, {"pushes": F.lit(1)}, hot
        )

    return (
        apply_per_key(steps_df, "agent_id", index_transitions)
        .filter(F.col("pushes") > F.col("pushes_total") - capacity)
        .withColumn("push_no", F.col("pushes") - 1)
        .withColumn("slot", (F.col("push_no") % capacity).cast("int"))
        .select("step_id", "agent_id", "push_no", "slot", *TRANSITION_COLUMNS)
    )


def get_training_steps(steps_df: DataFrame, mask_terminal: bool = True) -> DataFrame:
    """Return the training steps with finite rewards, in the schema expected by the learning algorithms.

    A terminal step often records a non-terminal state as its next state. With ``mask_terminal=False``, that state's
    value leaks into the TD target, which reproduces agents that were trained without masking.
    """
    next_state_key = (
        F.when(~F.col("done"), F.col("next_state_key"))
        if mask_terminal
        else F.col("next_state_key")
    )
    return steps_df.filter(
        (F.col("phase") == "train") & (F.abs("reward") < math.inf)
    ).select(
        "agent_id",
        *STEP_ORDER,
        "received_at",
        "state_key",
        "action_no",
        "reward",
        next_state_key.alias("next_state_key"),
        F.col("n_actions").alias("next_actions"),
        F.lit(False).alias("overwrite"),
    )


def q_learning_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alpha: float = ALPHA,
    gamma: float = GAMMA,
    mask_terminal: bool = True,
) -> DataFrame:
    """Run Q-learning on each agent's training steps in event-time order and write the resulting Q-table."""
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/q-learning-{uuid4().hex}"
    )
    steps_df = spark.read.schema(AGENT_STEPS).parquet(f"{data_dir}/agent_steps.parquet")
    q_df = QLearning(["agent_id"], STEP_ORDER, [alpha], [gamma]).replay(
        get_training_steps(steps_df, mask_terminal)
    )
    q_table_df = q_df.withColumn("q", F.col("q")[0])
    q_table_df.write.parquet(f"{run_dir}/q_table")
    return spark.read.schema(q_table_df.schema).parquet(f"{run_dir}/q_table")


def _with_episode_returns(steps_df: DataFrame, phase: str, hot: bool) -> DataFrame:
    """Return the deduplicated steps of ``phase`` with ``episode_return``, the sum of all finite rewards in the episode.

    Episodes of a hot agent can be arbitrarily long, so their returns use an aggregation and join instead of a window.
    """
    episode_keys = ["agent_id", "episode_id"]
    in_phase = F.col("phase") == phase
    reward = (
        F.when(F.abs("reward") < math.inf, F.col("reward"))
        .otherwise(0.0)
        .alias("earned")
    )
    df = steps_df.select(
        "step_id", *episode_keys, "phase", "n_actions", "state_key", "action_no", reward
    ).distinct()
    if not hot:
        return df.withColumn(
            "episode_return", F.sum("earned").over(Window.partitionBy(*episode_keys))
        ).filter(in_phase)
    returns_df = (
        df.filter(F.col("earned") != 0)
        .groupBy(*episode_keys)
        .agg(F.sum("earned").alias("episode_return"))
    )
    # Spark cannot split a skewed join when one side is already partitioned by the join key, so repartition that side.
    joined_df = df.filter(in_phase).join(
        returns_df.repartition(F.xxhash64(*episode_keys)), episode_keys, "left"
    )
    return joined_df.fillna({"episode_return": 0.0})


def q_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 42 configurations per agent in a single replay, score them on the test steps and flag the best.

    The score is the mean squared error between Q-values and episode returns. Test steps are pre-aggregated to the mean
    and variance of the returns per state-action pair, so only those pairs are exploded across configurations.
    """
    steps_df = spark.read.schema(AGENT_STEPS).parquet(f"{data_dir}/agent_steps.parquet")
    gammas, alphas = zip(*product(GAMMAS, ALPHAS))
    q_tables_df = QLearning(["agent_id"], STEP_ORDER, alphas, gammas).replay(
        get_training_steps(steps_df)
    )

    def compute_return_stats(df: DataFrame, hot: bool) -> DataFrame:
        by_state_action = _with_episode_returns(df, "test", hot).groupBy(
            *_STATE_KEYS, "action_no"
        )
        mean = F.avg("episode_return")
        variance = F.var_pop("episode_return")
        return by_state_action.agg(
            F.count("*").alias("n"), mean.alias("mean"), variance.alias("variance")
        )

    config_no = F.col("config_no")
    agent_window = Window.partitionBy("agent_id")
    error = F.coalesce(F.get("q", config_no), F.lit(0.0)) - F.col("mean")
    is_tied_for_best = F.col("test_mse") <= F.col("lowest_mse") + _TIE_TOLERANCE
    return (
        apply_per_key(steps_df, "agent_id", compute_return_stats)
        .join(q_tables_df, [*_STATE_KEYS, "action_no"], "left")
        .withColumn(
            "config_no", F.explode(F.sequence(F.lit(0), F.lit(len(alphas) - 1)))
        )
        .groupBy("agent_id", "config_no")
        .agg(
            (
                F.sum(F.col("n") * (F.col("variance") + error * error)) / F.sum("n")
            ).alias("test_mse")
        )
        .withColumn("lowest_mse", F.min("test_mse").over(agent_window))
        .select(
            "agent_id",
            "config_no",
            F.get(F.lit(GAMMAS), (config_no / len(ALPHAS)).cast("int")).alias("gamma"),
            F.get(F.lit(ALPHAS), config_no % len(ALPHAS)).alias("alpha"),
            "test_mse",
            (
                config_no
                == F.min(F.when(is_tied_for_best, config_no)).over(agent_window)
            ).alias("is_best"),
        )
    )


def q_iteration(
    spark: SparkSession,
    data_dir: str,
    gamma: float = GAMMA,
    sweeps: int = 12,
    max_task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Run batch Q-value iteration over each agent's training steps. The result does not depend on step order."""
    steps_df = spark.read.schema(AGENT_STEPS).parquet(f"{data_dir}/agent_steps.parquet")

    def aggregate_edges(df: DataFrame, hot: bool) -> DataFrame:
        return (
            get_training_steps(df)
            .select("step_id", "agent_id", *EDGE_COLUMNS, "reward")
            .distinct()
            .groupBy("agent_id", *EDGE_COLUMNS)
            .agg(F.count("*").alias("n_steps"), F.sum("reward").alias("reward_sum"))
        )

    return run_value_iteration(
        apply_per_key(steps_df, "agent_id", aggregate_edges),
        ["agent_id"],
        gamma,
        sweeps,
        max_task_edges,
    )


def greedy_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action with the highest mean episode return in training for each agent and state.

    Actions that were never taken have a value of 0. Ties are broken by the lowest action number.
    """
    steps_df = spark.read.schema(AGENT_STEPS).parquet(f"{data_dir}/agent_steps.parquet")
    mean_returns = [
        F.coalesce(
            F.avg(F.when(F.col("action_no") == action, F.col("episode_return"))),
            F.lit(0.0),
        )
        for action in (STAND, HIT, DOUBLE)
    ]
    action_values = F.slice(F.array(*mean_returns), 1, F.max("n_actions"))

    def compute_action_values(df: DataFrame, hot: bool) -> DataFrame:
        by_state = _with_episode_returns(df, "train", hot).groupBy(*_STATE_KEYS)
        return by_state.agg(
            action_values.alias("values"), F.count("*").alias("n_visits")
        )

    return apply_per_key(steps_df, "agent_id", compute_action_values).select(
        *_STATE_KEYS,
        (F.array_position("values", F.array_max("values")) - 1)
        .cast("int")
        .alias("best_action"),
        F.array_max("values").alias("best_value"),
        "n_visits",
    )


def policy_lookup(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Apply each agent's greedy policy to its test steps and look up the value of the next state.

    For states not seen in training, the action is derived from a hash of the seed and step ID, so it is deterministic.
    """
    ensure_checkpoint_dir(spark)
    policy_df = greedy_policy(spark, data_dir).drop("n_visits").checkpoint()
    actions_df = policy_df.select(*_STATE_KEYS, "best_action")
    next_values_df = policy_df.select(
        "agent_id", F.col("state_key").alias("next_state_key"), "best_value"
    )

    test_df = (
        spark.read.schema(AGENT_STEPS)
        .parquet(f"{data_dir}/agent_steps.parquet")
        .filter(F.col("phase") == "test")
        .withColumn("next_state_key", F.when(~F.col("done"), F.col("next_state_key")))
        .select("step_id", *_STATE_KEYS, "n_actions", "next_state_key")
        .distinct()
    )
    random_action = F.pmod(
        F.xxhash64(F.lit(f"action:{seed}"), "step_id"), "n_actions"
    ).cast("int")
    return (
        test_df.join(actions_df, _STATE_KEYS, "left")
        .join(next_values_df, ["agent_id", "next_state_key"], "left")
        .select(
            "step_id",
            F.col("best_action").isNotNull().alias("seen"),
            F.col("best_action").alias("greedy_action"),
            F.coalesce("best_action", random_action).alias("chosen_action"),
            F.coalesce("best_value", F.lit(0.0)).alias("next_value"),
        )
    )


def epsilon_greedy_actions(
    spark: SparkSession, data_dir: str, epsilon: float = EPSILON, seed: int = SEED
) -> DataFrame:
    """For each test step, choose a uniformly random action with probability ``epsilon``, otherwise the greedy action.

    Random values are hashes of the seed and step ID, so unlike ``rand()`` they are stable across repartitioning and
    task retries.
    """
    test_df = (
        spark.read.schema(AGENT_STEPS)
        .parquet(f"{data_dir}/agent_steps.parquet")
        .filter(F.col("phase") == "test")
        .select("step_id", *_STATE_KEYS, "n_actions")
        .distinct()
    )
    policy_df = greedy_policy(spark, data_dir).select(*_STATE_KEYS, "best_action")

    should_explore = (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"explore:{seed}"), "step_id"), 11)
        / 2.0**53
        < epsilon
    )
    random_action = F.pmod(
        F.xxhash64(F.lit(f"action:{seed}"), "step_id"), "n_actions"
    ).cast("int")
    greedy_action = F.coalesce("best_action", F.lit(STAND))
    # Spark cannot split a skewed join when one side is already partitioned by the join key, so repartition that side.
    return test_df.join(
        policy_df.repartition(F.xxhash64(*_STATE_KEYS)), _STATE_KEYS, "left"
    ).select(
        "step_id",
        greedy_action.alias("greedy_action"),
        should_explore.alias("explored"),
        F.when(should_explore, random_action)
        .otherwise(greedy_action)
        .alias("chosen_action"),
    )
