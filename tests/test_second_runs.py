"""Test that batch jobs can be rerun into the same output directory and that their writes use scalable query plans."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from fitloom import cli
from fitloom.plans.landmarks import landmark_model_training
from tests.support import recorded_plans

WRITING_JOBS = {
    name: job
    for name, job in cli.discover_jobs().items()
    if "out_dir" in inspect.signature(job).parameters and not name.startswith("stream_")
}


def get_data_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


@pytest.fixture(scope="module")
def second_runs(
    spark, samples_dir, tmp_path_factory
) -> Iterator[tuple[dict[str, Future], list[str]]]:
    """Run each job twice in a thread pool and yield the futures by job name and the query plans of all writes."""

    def run_twice(name: str, out_dir: Path) -> None:
        first_df = WRITING_JOBS[name](
            spark, f"{samples_dir}/sf0.001", out_dir=str(out_dir)
        )
        first_mtimes = get_data_file_mtimes(out_dir)
        second_df = WRITING_JOBS[name](
            spark, f"{samples_dir}/sf0.001", out_dir=str(out_dir)
        )
        assert (
            first_mtimes
            and first_mtimes.items() <= get_data_file_mtimes(out_dir).items()
        )
        assert first_df.count() == second_df.count()

    with recorded_plans() as plans, ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(run_twice, name, tmp_path_factory.mktemp(name))
            for name in WRITING_JOBS
        }
    yield futures, plans


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_rerun_succeeds_and_preserves_existing_output(second_runs, name):
    second_runs[0][name].result()


@pytest.mark.parametrize(
    "operator", ["CartesianProduct", "NestedLoopJoin", "BatchEvalPython"]
)
def test_write_plans_avoid_non_scalable_operators(second_runs, operator):
    assert second_runs[1] and not any(operator in plan for plan in second_runs[1])


def test_worse_retraining_run_preserves_best_checkpoint(spark, sample, tmp_path):
    landmark_model_training(spark, sample, str(tmp_path), "trial")
    best_run_mtimes = get_data_file_mtimes(tmp_path / "trial" / "version-000000")
    landmark_model_training(
        spark, sample, str(tmp_path), "trial", epochs=1, learning_rate=1e-6
    )
    assert (
        get_data_file_mtimes(tmp_path / "trial" / "version-000000") == best_run_mtimes
    )
    assert [
        spark.read.parquet(str(path)).count()
        for path in sorted(tmp_path.glob("trial/*/metrics"))
    ] == [4, 1]
