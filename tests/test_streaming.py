"""Test that streaming results match the batch queries regardless of micro-batch boundaries and job failures."""

import os
import re
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.plans.regression import GradientRegression
from fitloom.storage import next_version_path
from fitloom.streaming import jobs as streams
from fitloom.streaming import jobs_sql as streams_sql
from fitloom.streaming.sources import (
    process_in_event_time_order,
    deduplicate_stream,
    stream_files,
)
from fitloom.streaming.tables import MicroBatchTable
from tests import awkward_tables
from tests.brute_force import compute_agent_q_tables, assert_q_table
from tests.support import (
    assert_matches_sql,
    recorded_plans,
    collect_sorted_rows,
    read_table_rows,
)

STREAMING_JOBS = {
    "mean reward": (
        streams.stream_mean_reward,
        "agent_steps",
        streams_sql.MEAN_REWARDS,
    ),
    "rollout statistics": (
        streams.stream_rollout_stats,
        "search_rollouts",
        streams_sql.NODE_STATISTICS,
    ),
    "plate reading": (
        streams.stream_plate_reading,
        "plate_detections",
        streams_sql.DECODED_PHOTOS,
    ),
    "card count": (streams.stream_card_count, "card_draws", streams_sql.LAST_SHOES),
    "best epoch": (streams.stream_best_epoch, "loss_log", streams_sql.BEST_EPOCHS),
    "replay buffer": (
        partial(streams.stream_replay_buffer, capacity=37),
        "agent_steps",
        f"FROM ({streams_sql.BUFFERED_STEPS}) WHERE age < 37",
    ),
}


def write_input_file(rows: pa.Table, input_dir: Path, days_old: int = 0) -> None:
    input_dir.mkdir(parents=True, exist_ok=True)
    path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    mtime = time.time() - days_old * 86_400
    pq.write_table(rows, path)
    os.utime(path, (mtime, mtime))


def shift_column(rows: pa.Table, column: str, offset: int | timedelta) -> pa.Table:
    shifted = pc.add(rows[column], offset).cast(rows[column].type)
    return rows.set_column(
        rows.schema.get_field_index(column), rows.field(column), shifted
    )


def count_stored_rows(paths: Iterable[Path]) -> int:
    return sum(pq.read_metadata(path).num_rows for path in paths)


def count_committed_batches(out_dir: Path) -> int:
    return len(list(out_dir.glob("checkpoint/commits/[0-9]*")))


@contextmanager
def crash_after_first_write(batch: int) -> Iterator[None]:
    """Fail the enclosed job after the given batch's first write, before Spark commits the batch to its checkpoint."""
    original_commit = MicroBatchTable.commit

    def commit_then_crash(table, rows, batch_id, replacing=()):
        original_commit(table, rows, batch_id, replacing)
        if batch_id == batch:
            raise RuntimeError("crash made up for the test")

    with patch.object(MicroBatchTable, "commit", commit_then_crash), pytest.raises(
        StreamingQueryException, match="made up"
    ):
        yield


def run_with_failure_and_restart(
    run_job: Callable[[], DataFrame], rows: pa.Table, input_dir: Path
) -> DataFrame:
    """Write the rows as three input files, running the job after each.

    The second run fails and is restarted. The third file has a backdated modification time.
    """
    first_split = len(rows) // 5
    second_split = len(rows) * 2 // 3
    write_input_file(rows[:first_split], input_dir)
    run_job()
    write_input_file(rows[first_split:second_split], input_dir)
    with crash_after_first_write(count_committed_batches(input_dir.parent / "job")):
        run_job()
    run_job()
    write_input_file(rows[second_split:], input_dir, days_old=30)
    return run_job()


def filter_on_time_steps(steps: list[dict]) -> list[dict]:
    return [
        step
        for step in steps
        if step["received_at"] - step["acted_at"] <= timedelta(hours=1)
    ]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_rows_are_processed_exactly_once_across_restarts_and_crash(
    spark, configure, awkward, tmp_path, name
):
    configure({"spark.sql.shuffle.partitions": 2})
    job, table, sql = STREAMING_JOBS[name]
    run_job = partial(job, spark, str(tmp_path), f"{tmp_path}/job")
    result = run_with_failure_and_restart(
        run_job,
        pq.read_table(f"{awkward}/{table}.parquet"),
        tmp_path / f"{table}.parquet",
    )
    assert_matches_sql(result, sql, awkward)
    assert count_committed_batches(tmp_path / "job") > 2


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_single_input_file_streams_in_multiple_batches(
    spark, many_partitions, awkward, tmp_path, name
):
    job, table, sql = STREAMING_JOBS[name]
    write_input_file(
        pq.read_table(f"{awkward}/{table}.parquet"), tmp_path / f"{table}.parquet"
    )
    assert_matches_sql(job(spark, str(tmp_path), f"{tmp_path}/job"), sql, awkward)
    assert count_committed_batches(tmp_path / "job") == 3


@pytest.mark.parametrize(
    ("job", "table", "key", "state"),
    [
        (streams.stream_card_count, "card_draws", "table_id", "open_shoes"),
        (streams.stream_best_epoch, "loss_log", "training_id", "losses"),
        (streams.stream_replay_buffer, "agent_steps", "agent_id", "buffers"),
    ],
)
def test_single_key_batch_reads_and_writes_only_its_bucket(
    spark, sample, tmp_path, job, table, key, state
):
    rows = pq.read_table(f"{sample}/{table}.parquet")
    input_dir = tmp_path / f"{table}.parquet"
    for part in range(3):
        write_input_file(rows.take(list(range(part, len(rows), 3))), input_dir)
    job(spark, str(tmp_path), f"{tmp_path}/job")
    files_before = set(tmp_path.glob(f"job/{state}/*/*/*.parquet"))
    (bucket,) = spark.createDataFrame(rows[:1]).select(F.pmod(F.hash(key), 8)).first()
    bucket_dir = f"_bucket={bucket}"
    other_bucket_files = [
        path for path in files_before if path.parent.name != bucket_dir
    ]
    for path in other_bucket_files:
        path.write_bytes(b"made unreadable for the test")

    key_rows = rows.filter(pc.field(key) == rows[key][0])
    write_input_file(
        (
            shift_column(key_rows, "step_id", 1 << 50)
            if table == "agent_steps"
            else key_rows
        ),
        input_dir,
    )
    job(spark, str(tmp_path), f"{tmp_path}/job")
    new_files = set(tmp_path.glob(f"job/{state}/*/*/*.parquet")) - files_before
    assert other_bucket_files and {path.parent.name for path in new_files} == {
        bucket_dir
    }


def test_handles_empty_input_dir_and_deletion_of_processed_files(
    spark, awkward, tmp_path
):
    rollouts = pq.read_table(f"{awkward}/search_rollouts.parquet")
    input_dir = tmp_path / "search_rollouts.parquet"
    run_job = partial(
        streams.stream_rollout_stats, spark, str(tmp_path), f"{tmp_path}/job"
    )
    input_dir.mkdir()
    assert run_job().isEmpty()
    for part in (rollouts[:50], rollouts[50:99], rollouts[99:]):
        write_input_file(part, input_dir)
    run_job()
    (input_dir / "0.parquet").unlink()
    assert_matches_sql(run_job(), streams_sql.NODE_STATISTICS, awkward)
    assert count_committed_batches(tmp_path / "job") == 3


def test_rollout_stats_shuffles_rollouts_once_and_never_shuffles_visits(spark, sample):
    with recorded_plans() as plans:
        streams.stream_rollout_stats(spark, sample)
    assert len(plans) >= 3
    for plan in plans:
        exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
        assert [re.findall(r"(\w+)#", columns) for columns in exchange_inputs] == [
            ["search_id", "cells", "outcome"]
        ]


@pytest.mark.parametrize("min_hot_rows", [0, 1000])
def test_identical_rollouts_count_once_per_id_including_null_search_id(
    spark, tmp_path, configure, min_hot_rows
):
    configure({"spark.fitloom.minHotKeyRows": min_hot_rows})
    # Synthetic rollouts as (rollout_id, search_id, cells, outcome).
    same_payload = [(1, 7, [4, 2], 1), (2, 7, [4, 2], 1)]
    null_search = [(3, None, [4], -1), (None, None, [4], -1)]
    incomplete = [(4, 7, None, 1), (5, 7, [4, None], 1), (6, 8, [4], None)]
    batches = [
        same_payload + same_payload + null_search,
        incomplete + same_payload,
        null_search + [(7, 7, [], 1), (1, 9, [], 0)],
    ]
    for batch in batches:
        rows = [
            (rollout_id, search_id, "111", cells, outcome, None)
            for rollout_id, search_id, cells, outcome in batch
        ]
        write_input_file(
            awkward_tables.rows_to_table("search_rollouts", rows),
            tmp_path / "search_rollouts.parquet",
        )
    assert collect_sorted_rows(streams.stream_rollout_stats(spark, str(tmp_path))) == [
        (7, "", 3, 3),
        (7, "4", 2, -2),
        (7, "4/2", 2, 2),
        (9, "", 1, 0),
        (None, "", 2, 2),
        (None, "4", 2, -2),
    ]


def test_state_excludes_evicted_steps_and_finished_shoes(spark, sample, tmp_path):
    n_buffered = streams.stream_replay_buffer(
        spark, sample, f"{tmp_path}/a", capacity=20
    ).count()
    n_cards = (
        streams.stream_card_count(spark, sample, f"{tmp_path}/b")
        .agg(F.sum("n_cards"))
        .first()[0]
    )
    assert count_stored_rows(tmp_path.glob("a/buffers/*/*/*.parquet")) == n_buffered
    hands = spark.read.parquet(f"{tmp_path}/b/open_shoes/*/*/*.parquet").groupBy(
        "table_id", "hand_no", "page"
    )
    assert (
        hands.agg(F.bit_count(F.bit_or("seen")).alias("n")).agg(F.sum("n")).first()[0]
        == n_cards
    )


def test_replay_buffer_appends_only_new_steps_until_compaction(spark, sample, tmp_path):
    steps = pq.read_table(f"{sample}/agent_steps.parquet")
    input_dir = tmp_path / "agent_steps.parquet"
    train_steps = steps.filter(pc.field("phase") == "train")
    first_steps = train_steps.take(
        [
            pc.index(train_steps["agent_id"], agent)
            for agent in train_steps["agent_id"].unique()
        ]
    )
    run_job = partial(
        streams.stream_replay_buffer,
        spark,
        str(tmp_path),
        f"{tmp_path}/job",
        capacity=20,
    )

    def ingest_steps(start: int, stop: int) -> tuple[DataFrame, set[Path]]:
        shifted = [
            shift_column(
                shift_column(first_steps, "step_id", n << 50), "acted_at", timedelta(99)
            )
            for n in range(start, stop)
        ]
        write_input_file(pa.concat_tables(shifted), input_dir)
        return run_job(), set(tmp_path.glob("job/buffers/*/*/*.parquet"))

    input_dir.mkdir()
    run_job()
    (_, files_before), (buffers, files_after) = ingest_steps(0, 30), ingest_steps(
        30, 31
    )
    assert count_stored_rows(files_after - files_before) == len(
        first_steps
    ) and count_stored_rows(files_before) == 20 * len(first_steps)
    assert {path.parent.name for path in files_after - files_before} == {
        path.parent.name for path in files_before
    }
    assert_matches_sql(
        buffers, f"FROM ({streams_sql.BUFFERED_STEPS}) WHERE age < 20", str(tmp_path)
    )

    buffers, _ = ingest_steps(5, 33)
    assert_matches_sql(
        buffers, f"FROM ({streams_sql.BUFFERED_STEPS}) WHERE age < 20", str(tmp_path)
    )
    active_files = [
        Path(name.removeprefix("file://"))
        for name in buffers.inputFiles()
        if "/buffers/" in name
    ]
    assert count_stored_rows(active_files) == 20 * len(first_steps)


def test_one_new_card_per_table_writes_one_row_per_table(spark, sample, tmp_path):
    # Drop the reshuffles so that every shoe is long. Some seq values are negative or exceed one 64-bit bitmap page.
    draws = shift_column(
        pq.read_table(f"{sample}/card_draws.parquet").filter(
            pc.field("left_before") >= 15
        ),
        "seq",
        -3,
    )
    first_draws = draws.take(
        [
            pc.index(draws["table_id"], table_id)
            for table_id in draws["table_id"].unique()
        ]
    )
    input_dir = tmp_path / "card_draws.parquet"
    run_job = partial(
        streams.stream_card_count, spark, str(tmp_path), f"{tmp_path}/job"
    )
    input_dir.mkdir()
    run_job()
    write_input_file(draws, input_dir)
    run_job()
    files_before = set(tmp_path.glob("job/open_shoes/*/*/*.parquet"))
    write_input_file(
        pa.concat_tables([shift_column(first_draws, "seq", 64)] * 3), input_dir
    )
    assert_matches_sql(run_job(), streams_sql.LAST_SHOES, str(tmp_path))
    new_files = set(tmp_path.glob("job/open_shoes/*/*/*.parquet")) - files_before
    assert (
        count_stored_rows(new_files)
        == len(first_draws)
        < count_stored_rows(files_before) / 20
    )


def test_deduplication_uses_partial_aggregation_without_python_udfs(spark, tmp_path):
    for ids in ([1] * 5000 + [2], [1, 3, 3]):
        write_input_file(pa.table({"id": ids}), tmp_path / "rows", days_old=len(ids))
    batches = []
    writer = deduplicate_stream(
        stream_files(spark, f"{tmp_path}/rows", "id bigint", 1)
    ).writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
    ).trigger(availableNow=True)
    query = writer.start(checkpointLocation=f"{tmp_path}/checkpoint")
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert batches == [[(1,), (2,)], [(3,)]]
    assert (
        "partial_min" in plan.partition("Exchange")[2]
        and "Arrow" not in plan
        and "Python" not in plan
    )


def test_unordered_files_are_processed_in_event_time_order_from_single_source(
    spark, tmp_path
):
    batches = []

    def record_batch(batch_df: DataFrame, batch_id: int) -> None:
        batches.append(
            (
                batch_id,
                [
                    second
                    for (second,) in collect_sorted_rows(
                        batch_df.select(F.unix_seconds("at"))
                    )
                ],
            )
        )

    for start in (0, 90):
        for part in range(2):
            seconds = pa.array(
                range(start + 89 - part, start - 1, -2), pa.timestamp("s", "UTC")
            )
            write_input_file(
                pa.table({"at": seconds}), tmp_path / "rows", days_old=start
            )
        process_in_event_time_order(
            stream_files(spark, f"{tmp_path}/rows", "at timestamp"),
            "at",
            record_batch,
            f"{tmp_path}/job",
        )
    assert [batch_id for batch_id, _ in batches] == list(range(6))
    assert [second for _, seconds in batches for second in seconds] == list(range(180))
    source_logs = [
        log.read_text() for log in tmp_path.glob("job/checkpoint/sources/*/[0-9]*")
    ]
    assert len(source_logs) == 6 and all(
        f"{tmp_path}/job/input/notices/" in entry for entry in source_logs
    )


def test_q_learning_resumes_between_steps_with_equal_arrival_times(
    spark, awkward, tmp_path
):
    steps = pq.read_table(f"{awkward}/agent_steps.parquet").sort_by("received_at")
    tied_time = pa.scalar(pc.max(steps["acted_at"]).as_py(), steps["received_at"].type)
    keep_arrival_mask = pc.and_(
        pc.less(steps["received_at"], tied_time), pc.less(pc.hour(steps["acted_at"]), 9)
    )
    arrival_times = pc.if_else(keep_arrival_mask, steps["received_at"], tied_time)
    steps = (
        steps.drop_columns("received_at")
        .append_column("received_at", arrival_times)
        .sort_by("received_at")
    )
    split_index = len(steps) - arrival_times.to_pylist().count(tied_time.as_py()) // 2
    for part, days_old in ((steps[:split_index], 0), (steps[split_index:], 30)):
        write_input_file(part, tmp_path / "agent_steps.parquet", days_old)
        q_table = streams.stream_q_learning(
            spark, str(tmp_path), f"{tmp_path}/job", 0.3
        )
    expected = compute_agent_q_tables(filter_on_time_steps(steps.to_pylist()), 0.3, 0.9)
    assert expected != compute_agent_q_tables(
        filter_on_time_steps(steps[:split_index].to_pylist()), 0.3, 0.9
    )
    assert_q_table(q_table, *expected)
    assert count_committed_batches(tmp_path / "job") > 2


def test_streaming_q_learning_matches_replay_of_on_time_steps(spark, any_tables):
    expected = compute_agent_q_tables(
        filter_on_time_steps(read_table_rows(any_tables, "agent_steps")), 0.0008, 0.9
    )
    assert_q_table(streams.stream_q_learning(spark, any_tables), *expected)


def test_q_learning_recovers_from_crash_and_resumes_after_completion(
    spark, awkward, tmp_path
):
    steps = pq.read_table(f"{awkward}/agent_steps.parquet")
    steps = pa.concat_tables([steps, steps]).sort_by("received_at")
    initial_steps = steps[:-701]
    remaining_steps = steps[-701:]
    run_job = partial(
        streams.stream_q_learning,
        spark,
        str(tmp_path),
        f"{tmp_path}/job",
        0.3,
        arrives_in_order=True,
    )

    q_table = run_with_failure_and_restart(
        run_job, initial_steps, tmp_path / "agent_steps.parquet"
    )
    assert_q_table(
        q_table,
        *compute_agent_q_tables(
            filter_on_time_steps(initial_steps.to_pylist()), 0.3, 0.9
        ),
    )

    write_input_file(remaining_steps, tmp_path / "agent_steps.parquet")
    assert_q_table(
        run_job(),
        *compute_agent_q_tables(filter_on_time_steps(steps.to_pylist()), 0.3, 0.9),
    )


def test_interrupted_q_learning_on_static_table_ignores_partially_staged_input(
    spark, awkward, tmp_path
):
    steps = pq.read_table(f"{awkward}/agent_steps.parquet").sort_by("received_at")
    with crash_after_first_write(0):
        streams.stream_q_learning(spark, awkward, str(tmp_path), 0.3)
    write_input_file(
        steps[-50:],
        tmp_path
        / "input"
        / "arrival-000000000001"
        / "version-000000"
        / "delivery=000000",
    )
    q_table = streams.stream_q_learning(spark, awkward, str(tmp_path), 0.3)
    assert_q_table(
        q_table,
        *compute_agent_q_tables(filter_on_time_steps(steps.to_pylist()), 0.3, 0.9),
    )


def test_interrupted_replay_completes_on_restart(spark, sample, tmp_path):
    with crash_after_first_write(1):
        streams.stream_rollout_stats(spark, sample, str(tmp_path))
    assert_matches_sql(
        streams.stream_rollout_stats(spark, sample, str(tmp_path)),
        streams_sql.NODE_STATISTICS,
        sample,
    )


def test_streaming_partitioned_table_preserves_partition_column(
    spark, awkward, tmp_path
):
    steps = spark.read.parquet(f"{awkward}/agent_steps.parquet")
    steps.write.partitionBy("phase").parquet(f"{tmp_path}/agent_steps.parquet")
    assert_matches_sql(
        streams.stream_mean_reward(spark, str(tmp_path)),
        streams_sql.MEAN_REWARDS,
        awkward,
    )


def test_scoring_resumes_without_duplicate_predictions(spark, awkward, tmp_path):
    table_path = f"{awkward}/feature_vectors.parquet"
    model = GradientRegression(labelCol="response", numFeatures=32).fit(
        spark.read.parquet(table_path)
    )
    model.save(next_version_path(spark, f"{tmp_path}/model"))
    vectors = pq.read_table(table_path)
    for part, days_old in ((vectors[:150], 0), (vectors[150:], 30), (vectors[:0], 0)):
        write_input_file(part, tmp_path / "feature_vectors.parquet", days_old)
        predictions = streams.stream_linreg_scoring(
            spark, str(tmp_path), f"{tmp_path}/job", f"{tmp_path}/model"
        )
    assert_matches_sql(predictions, streams_sql.PREDICTIONS, awkward)
    assert count_committed_batches(tmp_path / "job") > 2


def test_lsh_matching_resumes_with_same_collection_without_duplicate_pairs(
    spark, awkward, tmp_path
):
    with crash_after_first_write(1):
        streams.stream_lsh_matches(spark, awkward, str(tmp_path))
    resumed_matches = collect_sorted_rows(
        streams.stream_lsh_matches(spark, awkward, str(tmp_path))
    )
    assert resumed_matches and resumed_matches == collect_sorted_rows(
        streams.stream_lsh_matches(spark, awkward)
    )
    assert (
        len(list(tmp_path.glob("collection/version-*"))) == 1
        and count_committed_batches(tmp_path) == 3
    )


def test_lsh_matching_processes_backdated_file(spark, awkward, tmp_path):
    vectors = pq.read_table(f"{awkward}/feature_vectors.parquet")
    for predicate, days_old in (
        (pc.field("response").is_valid(), 0),
        (pc.field("response").is_null(), 30),
    ):
        write_input_file(
            vectors.filter(predicate), tmp_path / "feature_vectors.parquet", days_old
        )
        resumed_matches = collect_sorted_rows(
            streams.stream_lsh_matches(spark, str(tmp_path), f"{tmp_path}/job")
        )
    assert resumed_matches and resumed_matches == collect_sorted_rows(
        streams.stream_lsh_matches(spark, awkward)
    )


def test_micro_batch_table_upserts_compacts_and_supersedes_retried_batch(
    spark, tmp_path
):
    def open_table() -> MicroBatchTable:
        return MicroBatchTable(
            spark, str(tmp_path), "key bigint, value int", ["key"], "key", merge_every=3
        )

    table = open_table()
    assert table.read().isEmpty()
    for batch_id in range(4):
        table.commit(
            spark.range(batch_id, batch_id + 2)
            .toDF("key")
            .withColumn("value", F.lit(batch_id)),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    assert collect_sorted_rows(table.read(before=3)) == [(0, 0), (1, 1), (2, 2), (3, 2)]
    _, last_write = sorted(tmp_path.glob("rows-*"))

    reopened = open_table()
    reopened.commit(spark.range(1).toDF("key").withColumn("value", F.lit(9)), 3)
    assert collect_sorted_rows(reopened.finish()) == [(0, 9), (1, 1), (2, 2), (3, 2)]
    assert reopened.superseded() == [f"file:{last_write}"]
