"""Structured Streaming versions of the jobs that can be computed incrementally.

Each job processes the new files of its input table in micro-batches, stops, and returns its current result. All state
is stored under ``out_dir``, so rerunning with the same ``out_dir``, on a schedule or after a failure, resumes without
losing or double-counting rows.

The aggregations set no watermark, because late rows must be counted and duplicates detected regardless of the delay.
Their state therefore grows with the number of distinct input rows and is distributed by row across all partitions; the
CLI stores it in RocksDB. The other jobs store their state in bucketed tables, where a micro-batch reads only the
affected buckets and writes only its own changes. The replay buffer and card count jobs expire state that can no longer
affect the result.
"""

import math
from collections.abc import Sequence
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.operators.action_values import QLearning
from fitloom.operators.estimators import STAGE_METADATA_GLOB
from fitloom.operators.skew import apply_per_key
from fitloom.plans.agents import (
    ALPHA,
    GAMMA,
    REPLAY_CAPACITY,
    STEP_ORDER,
    TRANSITION_COLUMNS,
    get_training_steps,
)
from fitloom.plans.blackjack import BEST_TOTAL, CARD_WEIGHTS, RESHUFFLE_BELOW
from fitloom.plans.hashing import (
    MATCH_DISTANCE,
    SAVED_INDEX_SCHEMA,
    HyperplaneLsh,
    HyperplaneLshModel,
)
from fitloom.plans.plates import decode_photo_plates, read_alphabet
from fitloom.plans.regression import (
    N_FEATURES,
    GradientRegression,
    GradientRegressionModel,
)
from fitloom.plans.searches import explode_node_visits
from fitloom.plans.training import compute_epoch_metrics
from fitloom.sources.schemas import (
    AGENT_STEPS,
    CARD_DRAWS,
    FEATURE_VECTORS,
    LOSS_LOG,
    PLATE_DETECTIONS,
    SEARCH_ROLLOUTS,
)
from fitloom.storage import (
    SUCCESS_MARKER,
    ensure_checkpoint_dir,
    latest_version_path,
    glob_paths,
    next_version_path,
)
from fitloom.streaming.logs import MAX_EXPIRED_FRACTION, ExpiringLog
from fitloom.streaming.sources import (
    MAX_FILES_PER_BATCH,
    run_available_now,
    process_in_event_time_order,
    deduplicate_stream,
    stream_files,
    stream_table,
)
from fitloom.streaming.tables import MicroBatchTable

MAX_DELAY_SECONDS = 3600
CARD_VALUES = range(1, 11)
_N_SALTS = 64


def stream_mean_reward(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the mean episode reward per agent and phase.

    Each micro-batch writes the count and mean of its new episodes, which the table merges as a weighted average.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/mean-reward-{uuid4().hex}"
    episodes = (
        stream_table(spark, f"{data_dir}/agent_steps.parquet", AGENT_STEPS, out_dir)
        .filter(F.col("done") & (F.abs("reward") < math.inf))
        .select("step_id", "agent_id", "phase", "reward")
    )
    keys = ["agent_id", "phase"]
    weight = F.col("n_episodes")
    merge_aggs = {
        "n_episodes": F.sum(weight),
        "mean_reward": F.sum(weight * F.col("mean_reward")) / F.sum(weight),
    }
    schema = "agent_id bigint, phase string, n_episodes bigint, mean_reward double"
    means = MicroBatchTable(spark, f"{out_dir}/means", schema, keys, combine=merge_aggs)

    def add_episodes(batch_df: DataFrame, batch_id: int) -> None:
        batch_means = batch_df.groupBy(*keys).agg(
            F.count("*").alias("n_episodes"), F.avg("reward").alias("mean_reward")
        )
        means.commit(batch_means, batch_id)

    run_available_now(
        deduplicate_stream(episodes)
        .writeStream.outputMode("update")
        .foreachBatch(add_episodes),
        out_dir,
    )
    return means.finish()


def stream_rollout_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge incoming rollouts into a table of visit counts and summed outcomes per search node.

    New rollouts are shuffled by search before being exploded into visits, which are then aggregated without another
    shuffle. Visits of a search that is too large for one task are pre-aggregated instead.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/rollout-stats-{uuid4().hex}"
    raw_rollouts = stream_table(
        spark, f"{data_dir}/search_rollouts.parquet", SEARCH_ROLLOUTS, out_dir
    )
    rollouts = deduplicate_stream(
        raw_rollouts.select("rollout_id", "search_id", "cells", "outcome")
    )
    keys = ["search_id", "node_path"]
    schema = "search_id bigint, node_path string, visits bigint, q bigint"
    nodes = MicroBatchTable(
        spark,
        f"{out_dir}/nodes",
        schema,
        keys,
        combine={"visits": F.sum("visits"), "q": F.sum("q")},
    )

    def aggregate_visits(df: DataFrame, hot: bool) -> DataFrame:
        visits = explode_node_visits(df, has_copies=False)
        return visits.groupBy(*keys).agg(
            F.count("*").alias("visits"), F.sum("gain").alias("q")
        )

    def add_visits(batch_df: DataFrame, batch_id: int) -> None:
        # Persist because hot key detection also reads the batch, and must not update the streaming state a second time.
        cached_df = batch_df.drop("rollout_id").persist(StorageLevel.DISK_ONLY)
        nodes.commit(apply_per_key(cached_df, "search_id", aggregate_visits), batch_id)
        cached_df.unpersist()

    run_available_now(
        rollouts.writeStream.outputMode("update").foreachBatch(add_visits), out_dir
    )
    return nodes.finish()


def stream_plate_reading(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alphabet_file: str | None = None,
) -> DataFrame:
    """Update each photo's license plate string as detections arrive. Only decoded text is stored in the state."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/plate-stream-{uuid4().hex}"
    detections = stream_table(
        spark, f"{data_dir}/plate_detections.parquet", PLATE_DETECTIONS, out_dir
    )
    updates = decode_photo_plates(detections, read_alphabet(spark, alphabet_file))
    readings = MicroBatchTable(
        spark, f"{out_dir}/readings", updates.schema, ["file_path"]
    )
    run_available_now(
        updates.writeStream.outputMode("update").foreachBatch(readings.commit), out_dir
    )
    return readings.finish()


def stream_best_epoch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each training run's best checkpoint as batch losses arrive, including after restarts that re-log epochs.

    A restart can raise the loss of the current best epoch, so a running minimum is not enough. All validation losses
    are stored, and the best epoch is recomputed for each run that appears in a micro-batch.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/best-epoch-{uuid4().hex}"
    loss_log = stream_table(spark, f"{data_dir}/loss_log.parquet", LOSS_LOG, out_dir)
    val_entries = loss_log.filter(F.col("phase") == "val").drop("logged_at")
    losses = MicroBatchTable(
        spark, f"{out_dir}/losses", val_entries.schema, bucket_by="training_id"
    )
    best = MicroBatchTable(
        spark,
        f"{out_dir}/best",
        "training_id bigint, best_epoch int, best_loss double",
        ["training_id"],
    )

    def update_best_epochs(batch_df: DataFrame, batch_id: int) -> None:
        losses.commit(batch_df, batch_id)
        training_ids = batch_df.select("training_id").distinct()
        stored_losses = losses.read(buckets=losses.buckets_of(training_ids))
        epochs = compute_epoch_metrics(
            stored_losses.join(training_ids, "training_id", "left_semi")
        )
        min_loss_epoch = F.min(
            F.when(F.col("val_loss").isNotNull(), F.struct("val_loss", "epoch_no"))
        )
        best_epochs = epochs.groupBy("training_id").agg(
            min_loss_epoch["epoch_no"].alias("best_epoch"),
            min_loss_epoch["val_loss"].alias("best_loss"),
        )
        best.commit(best_epochs, batch_id)

    run_available_now(val_entries.writeStream.foreachBatch(update_best_epochs), out_dir)
    return best.finish().filter(F.col("best_epoch").isNotNull())


def stream_replay_buffer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    capacity: int = REPLAY_CAPACITY,
    max_expired_share: float = MAX_EXPIRED_FRACTION,
) -> DataFrame:
    """Maintain each agent's latest ``capacity`` training transitions (10,000 by default); ``age`` is 0 for the newest.

    Each micro-batch appends the steps that enter a buffer, and evicts by advancing the agent's cutoff to its oldest
    retained step. Ages are computed on read, so stored steps are immutable. ``ExpiringLog`` removes evicted steps
    during compaction.

    Late steps are ordered by event time, and a duplicate never restores an evicted step. An agent's latest N steps are
    also among the latest N of any subset containing them, so the top N are selected per salt first. Only those
    candidates reach the task that ranks a hot agent.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/replay-buffer-{uuid4().hex}"
    steps = stream_table(spark, f"{data_dir}/agent_steps.parquet", AGENT_STEPS, out_dir)
    step_keys = ["agent_id", *STEP_ORDER]
    newest_first = Window.orderBy(*map(F.desc, STEP_ORDER))
    transitions = steps.filter(F.col("phase") == "train").select(
        *step_keys, *TRANSITION_COLUMNS
    )
    buffer_table = MicroBatchTable(
        spark, f"{out_dir}/buffers", transitions.schema, bucket_by="agent_id"
    )
    buffers = ExpiringLog(buffer_table, STEP_ORDER, max_expired_share)

    def get_latest_steps(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        with_age = df.withColumn(
            "age", F.row_number().over(newest_first.partitionBy(*partition_cols)) - 1
        )
        return with_age.filter(F.col("age") < capacity)

    def update_buffers(batch_df: DataFrame, batch_id: int) -> None:
        agent_ids = batch_df.select("agent_id").distinct()
        buckets = buffer_table.buckets_of(agent_ids)
        buffered = buffers.read(batch_id, buckets).join(
            agent_ids, "agent_id", "left_semi"
        )
        by_agent = newest_first.partitionBy("agent_id")
        same_step = by_agent.rangeBetween(Window.currentRow, Window.currentRow)
        ranked = (
            get_latest_steps(
                batch_df.distinct(), "agent_id", F.pmod(F.xxhash64("step_id"), _N_SALTS)
            )
            .unionByName(
                buffered.select(*step_keys, F.lit(True).alias("is_held")),
                allowMissingColumns=True,
            )
            .withColumns(
                {
                    "age": F.dense_rank().over(by_agent) - 1,
                    "is_new": F.count("is_held").over(same_step) == 0,
                }
            )
        )
        is_new = F.col("is_new") & (F.col("age") < capacity)
        is_oldest = F.col("age") == capacity - 1
        changes = ranked.filter(is_new | is_oldest).persist()
        buffers.append(
            changes.filter(is_new).select(*batch_df.columns),
            changes.filter(is_oldest),
            batch_id,
            buckets,
        )
        changes.unpersist()

    run_available_now(transitions.writeStream.foreachBatch(update_buffers), out_dir)
    return get_latest_steps(buffers.finish(), "agent_id").select(
        "step_id", "agent_id", "age", *TRANSITION_COLUMNS
    )


def summarize_hands(draws: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate each hand into bitmasks with one bit per card: seen, face up, held by the player, and one per value.

    Partial summaries of a hand merge with bitwise OR, so duplicates have no effect. Each row covers one ``page`` of 64
    card positions. Any ``extra_aggs`` are computed in the same pass.
    """
    card_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("seq", 64))
    flags = {
        "seen": F.lit(True),
        "face_up": F.col("face_up"),
        "players": F.col("holder") == "player",
    }
    flags |= {f"value_{value}": F.col("card") == value for value in CARD_VALUES}
    masks = [
        F.bit_or(F.when(flag, card_bit).otherwise(0)).alias(name)
        for name, flag in flags.items()
    ]
    return draws.groupBy(
        "table_id", "hand_no", F.shiftright("seq", 6).alias("page")
    ).agg(*masks, *extra_aggs)


def compute_shoe_counts(summaries: DataFrame) -> DataFrame:
    """Compute each table's hand range, number of cards dealt and running count.

    Face-down cards are revealed, and therefore counted, unless the player busts.
    """

    def weighted_sum(mask_col: str, weights: Sequence[float]) -> Column:
        counts = (
            F.bit_count(F.col(mask_col).bitwiseAND(F.col(f"value_{value}")))
            for value in CARD_VALUES
        )
        return F.sum(sum(count * weight for count, weight in zip(counts, weights)))

    is_bust = weighted_sum("players", CARD_VALUES) > BEST_TOTAL
    hands = summaries.groupBy("table_id", "hand_no").agg(
        F.sum(F.bit_count("seen")).alias("n_cards"),
        F.when(is_bust, weighted_sum("face_up", CARD_WEIGHTS))
        .otherwise(weighted_sum("seen", CARD_WEIGHTS))
        .alias("weight"),
    )
    return hands.groupBy("table_id").agg(
        F.min("hand_no").alias("first_hand"),
        F.max("hand_no").alias("last_hand"),
        F.sum("n_cards").alias("n_cards"),
        F.sum("weight").alias("card_count"),
    )


def stream_card_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_expired_share: float = MAX_EXPIRED_FRACTION,
) -> DataFrame:
    """Maintain each blackjack table's running count as cards arrive, resetting it for each new shoe.

    Each micro-batch appends a summary of every hand it contains and recomputes only the affected tables' counts. A
    reshuffle advances the table's cutoff and expires all earlier hands, which ``ExpiringLog`` removes during
    compaction. Hands are stored as rows rather than per-key state so that an unbounded shoe need not fit in one task.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/card-count-{uuid4().hex}"
    raw_draws = stream_table(
        spark, f"{data_dir}/card_draws.parquet", CARD_DRAWS, out_dir
    )
    draws = raw_draws.drop("strategy", "cause", "dealt_at")
    summary_schema = summarize_hands(draws).schema
    keys = ["table_id", "hand_no", "page"]
    merge_aggs = {
        name: F.bit_or(name) for name in summary_schema.names if name not in keys
    }
    hands = MicroBatchTable(
        spark, f"{out_dir}/open_shoes", summary_schema, keys, "table_id", merge_aggs
    )
    open_shoes = ExpiringLog(hands, ["hand_no"], max_expired_share)
    counts = MicroBatchTable(
        spark,
        f"{out_dir}/counts",
        compute_shoe_counts(hands.read()).schema,
        ["table_id"],
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        # Everything below derives from the persisted summaries, so the batch's files are read only once.
        summaries = summarize_hands(
            batch_df, F.min("left_before").alias("left_before")
        ).persist()
        table_ids = summaries.select("table_id").distinct()
        buckets = hands.buckets_of(summaries)
        reshuffles = summaries.filter(F.col("left_before") < RESHUFFLE_BELOW)
        open_shoes.append(summaries.drop("left_before"), reshuffles, batch_id, buckets)
        # Spark cannot split a skewed join if one side is already partitioned by the join key, so repartition that side.
        live_hands = open_shoes.read(buckets=buckets).join(
            table_ids.repartition(F.xxhash64("table_id")), "table_id", "semi"
        )
        counts.commit(compute_shoe_counts(live_hands), batch_id)
        summaries.unpersist()

    run_available_now(draws.writeStream.foreachBatch(update_counts), out_dir)
    open_shoes.finish()
    return counts.finish()


def stream_q_learning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alpha: float = ALPHA,
    gamma: float = GAMMA,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
    arrives_in_order: bool = False,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Update each agent's Q-table in event-time order, allowing transitions to arrive up to an hour late by default.

    Steps received more than ``max_delay_seconds`` after ``acted_at`` are dropped. The latest ``received_at`` minus that
    delay therefore acts as a watermark: no earlier step can still arrive, so steps before it are applied and the rest
    stay pending. A duplicate has the same ``received_at`` as its original, so it is deduplicated while still pending.

    This requires input ordered by ``received_at``. Set ``arrives_in_order`` if the table is a directory whose files
    arrive in that order, to process them ``files_per_batch`` at a time. Otherwise rows from new files are sorted first.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/q-stream-{uuid4().hex}"
    acted_us = F.unix_micros("acted_at")
    received_us = F.unix_micros("received_at")
    delay_us = max_delay_seconds * 1_000_000
    max_files = files_per_batch if arrives_in_order else None
    raw_steps = stream_files(
        spark, f"{data_dir}/agent_steps.parquet", AGENT_STEPS, max_files
    )
    on_time_steps = get_training_steps(raw_steps).filter(
        received_us - acted_us <= delay_us
    )

    learner = QLearning(["agent_id"], STEP_ORDER, [alpha], [gamma])
    schema = (
        "agent_id bigint, state_key string, action_no int, q double, n_updates bigint"
    )
    keys = ["agent_id", "state_key", "action_no"]
    q_table = MicroBatchTable(
        spark, f"{out_dir}/q_table", schema, keys, bucket_by="agent_id"
    )
    pending = MicroBatchTable(spark, f"{out_dir}/waiting", on_time_steps.schema)

    def apply_steps(steps: DataFrame, batch_id: int) -> None:
        prior_q = (
            q_table.read(batch_id, q_table.buckets_of(steps)).withColumn(
                "q", F.array("q")
            )
            if batch_id
            else None
        )
        q_table.commit(
            learner.replay(steps, prior_q).withColumn("q", F.col("q")[0]), batch_id
        )

    def apply_ready_steps(batch_df: DataFrame, batch_id: int) -> None:
        steps = pending.read(before=batch_id).unionByName(batch_df)
        is_ready = acted_us < (steps.agg(F.max(received_us)).first()[0] or 0) - delay_us
        apply_steps(steps.filter(is_ready), batch_id)
        pending.commit(
            steps.filter(~is_ready).distinct(),
            batch_id,
            replacing=range(pending.n_buckets),
        )

    if arrives_in_order:
        run_available_now(
            on_time_steps.writeStream.foreachBatch(apply_ready_steps), out_dir
        )
    else:
        process_in_event_time_order(
            on_time_steps, "received_at", apply_ready_steps, out_dir
        )

    # Flush the pending steps under the next batch id. If the stream resumes, that batch supersedes this result.
    apply_steps(pending.finish(), pending.next_batch())
    return q_table.read()


def stream_linreg_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score unlabelled vectors as they arrive and append the predictions exactly once through Spark's file sink.

    Uses the latest model saved in ``model_dir``. If there is none, one is fitted on the table and saved.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/scoring-{uuid4().hex}"
    model_dir = model_dir or f"{out_dir}/model"
    table_path = f"{data_dir}/feature_vectors.parquet"
    if not glob_paths(spark, f"{model_dir}/*/{STAGE_METADATA_GLOB}"):
        estimator = GradientRegression(labelCol="response", numFeatures=N_FEATURES)
        estimator.fit(spark.read.schema(FEATURE_VECTORS).parquet(table_path)).save(
            next_version_path(spark, model_dir)
        )
    model = GradientRegressionModel.load(
        latest_version_path(spark, model_dir, STAGE_METADATA_GLOB)
    ).setOutputCol("prediction")

    vectors = stream_table(spark, table_path, FEATURE_VECTORS, out_dir)
    predictions = model.transform(vectors.filter(F.col("response").isNull())).select(
        "vec_id", "prediction"
    )
    run_available_now(
        predictions.writeStream.format("parquet").option(
            "path", f"{out_dir}/predictions"
        ),
        out_dir,
    )
    return spark.read.schema(predictions.schema).parquet(f"{out_dir}/predictions")


def stream_lsh_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = MATCH_DISTANCE,
) -> DataFrame:
    """Match incoming unlabelled vectors against the labelled ones and append the pairs within ``threshold``.

    The first run builds an LSH index of the vectors labelled so far and saves it with its model. Later runs reuse that
    index, so the result does not depend on when the job was stopped.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/matching-{uuid4().hex}"
    table_path = f"{data_dir}/feature_vectors.parquet"
    index_marker = f"index/{SUCCESS_MARKER}"
    if not glob_paths(spark, f"{out_dir}/collection/*/{index_marker}"):
        labelled = (
            spark.read.schema(FEATURE_VECTORS)
            .parquet(table_path)
            .filter(F.col("response").isNotNull())
        )
        lsh = HyperplaneLsh(
            numFeatures=N_FEATURES,
            indexShards=int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        fitted_model = lsh.tuneFor(labelled.count(), threshold).fit(labelled)
        version_path = next_version_path(spark, f"{out_dir}/collection")
        fitted_model.save(f"{version_path}/model")
        fitted_model.saveIndex(labelled, "vec_id", f"{version_path}/index")
    collection_path = latest_version_path(spark, f"{out_dir}/collection", index_marker)
    model = HyperplaneLshModel.load(f"{collection_path}/model")
    index = spark.read.schema(SAVED_INDEX_SCHEMA).parquet(f"{collection_path}/index")
    matches = MicroBatchTable(
        spark, f"{out_dir}/matches", "new_id bigint, stored_id bigint, distance double"
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches.commit(model.matchIndex(batch_df, index, threshold, "vec_id"), batch_id)

    vectors = stream_table(spark, table_path, FEATURE_VECTORS, out_dir)
    run_available_now(
        vectors.filter(F.col("response").isNull()).writeStream.foreachBatch(
            match_batch
        ),
        out_dir,
    )
    return matches.finish()
