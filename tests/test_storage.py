"""Test that results are written to the shared directory and never overwrite existing output."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from fitloom import storage
from fitloom.plans.landmarks import point_requests_load
from tests.support import collect_sorted_rows


def mock_session_without_shared_dir(master: str) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_runs_and_checkpoints_use_configured_directory(spark, sample):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert storage.ensure_checkpoint_dir(spark) == checkpoint_dir
    run_dirs = {
        Path(point_requests_load(spark, sample).inputFiles()[0]).parents[3]
        for _ in range(2)
    }
    assert len(run_dirs) == 2 and all(
        run_dir.parent == Path(f"file:{checkpoint_dir}") for run_dir in run_dirs
    )
    assert spark.range(3).checkpoint().count() == 3
    assert storage.glob_paths(spark, f"{checkpoint_dir}/*/rdd-*")


def test_only_local_session_falls_back_to_temp_directory():
    assert storage.ensure_checkpoint_dir(mock_session_without_shared_dir("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.ensure_checkpoint_dir(mock_session_without_shared_dir("yarn"))


def test_existing_paths_are_never_overwritten(spark, sample, awkward, tmp_path):
    first_df = point_requests_load(spark, sample, str(tmp_path))
    original_rows = collect_sorted_rows(first_df)
    assert (
        collect_sorted_rows(point_requests_load(spark, awkward, str(tmp_path)))
        != original_rows
    )
    assert collect_sorted_rows(first_df) == original_rows


def test_incomplete_version_is_skipped_and_its_number_not_reused(spark, tmp_path):
    spark.range(1).write.parquet(storage.next_version_path(spark, str(tmp_path)))
    (tmp_path / "version-000001").mkdir()
    assert storage.latest_version_path(
        spark, str(tmp_path), storage.SUCCESS_MARKER
    ).endswith("version-000000")
    assert storage.next_version_path(spark, str(tmp_path)).endswith("version-000002")
