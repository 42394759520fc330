"""Test train/validation splits, shuffled batches and the metrics log."""

import random

import pytest

from fitloom.operators.ordering import positional_split
from fitloom.plans.training import epoch_losses, shuffled_batches
from fitloom.sources.schemas import LOSS_LOG
from tests.support import collect_sorted_rows, read_table_rows


@pytest.mark.parametrize("n", [0, 2, 3, 5, 6000])
def test_split_is_exact_across_full_bigint_range(spark, n):
    rng = random.Random(n)
    ids = sorted(
        [
            -(2**63),
            2**63 - 1,
            *range(4000),
            *(rng.randrange(2**40, 2**41) for _ in range(n)),
        ][:n]
    )
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    split_df = df.withColumn("split_name", positional_split(df, "id"))
    assert collect_sorted_rows(split_df) == [
        (i, "train" if position < n * 4 // 5 else "val")
        for position, i in enumerate(ids, 1)
    ]


def test_shuffled_batches(spark, any_tables):
    ids = sorted(
        row["vec_id"] for row in read_table_rows(any_tables, "feature_vectors")
    )
    n_train = max(len(ids) * 4 // 5 - 1, 0)
    rows = collect_sorted_rows(shuffled_batches(spark, any_tables))

    assert rows[n_train:] == [
        (i, "val", *divmod(position, 256)) for position, i in enumerate(ids[n_train:])
    ]
    assert [row[:2] for row in rows[:n_train]] == [(i, "train") for i in ids[:n_train]]
    positions = [
        batch_no * 256 + slot
        for _, _, batch_no, slot in rows[:n_train]
        if batch_no is not None
    ]
    assert sorted(positions) == list(range(n_train // 256 * 256))
    assert not positions or positions != sorted(positions)


def test_shuffle_depends_on_seed_but_not_on_partitioning(spark, sample, request):
    baseline = collect_sorted_rows(shuffled_batches(spark, sample))
    request.getfixturevalue("many_partitions")
    assert collect_sorted_rows(shuffled_batches(spark, sample)) == baseline
    assert collect_sorted_rows(shuffled_batches(spark, sample, seed=1)) != baseline


def test_epoch_losses_is_idempotent(spark, sample, tmp_path):
    first_result = collect_sorted_rows(epoch_losses(spark, sample, str(tmp_path)))
    assert (
        collect_sorted_rows(epoch_losses(spark, sample, str(tmp_path))) == first_result
    )


def test_epoch_losses_returns_current_metrics_and_appends_only_new_epochs(
    spark, tmp_path
):
    def run_epoch_losses(n_epochs: int, loss: float):
        entries = [
            (epoch_no, 1, epoch_no, "val", 0, 8, loss, None)
            for epoch_no in range(n_epochs)
        ]
        spark.createDataFrame(entries, LOSS_LOG).write.parquet(
            f"{tmp_path}/{n_epochs}/loss_log.parquet"
        )
        return epoch_losses(spark, f"{tmp_path}/{n_epochs}", f"{tmp_path}/out")

    run_epoch_losses(2, 0.5)
    metrics_df = run_epoch_losses(3, 0.25).select("training_id", "epoch_no", "val_loss")
    assert collect_sorted_rows(metrics_df) == [(1, 0, 0.25), (1, 1, 0.25), (1, 2, 0.25)]
    stored_df = spark.read.parquet(f"{tmp_path}/out/metrics").select(
        *metrics_df.columns
    )
    assert collect_sorted_rows(stored_df) == [(1, 0, 0.5), (1, 1, 0.5), (1, 2, 0.25)]
