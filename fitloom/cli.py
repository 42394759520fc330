"""Run a job from the command line: ``python -m fitloom JOB --data-dir FOLDER [options]``.

Options are generated from the job function's parameters. Use ``JOB --help`` to list them.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fitloom.plans import (
    agents,
    blackjack,
    board_networks,
    boards,
    face_models,
    faces,
    hashing,
    landmarks,
    photos,
    plate_networks,
    plate_training,
    plates,
    regression,
    searches,
    series,
    training,
)
from fitloom.storage import CHECKPOINT_DIR_CONF
from fitloom.streaming import jobs as streams

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Expensive per-row work often follows a shuffle of compact rows, so even small shuffles should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state includes every row id, so use RocksDB to let it grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing call sites adds milliseconds to every column operation.
    "spark.sql.dataFrameQueryContext.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_JOB_MODULES = (
    regression,
    hashing,
    training,
    series,
    landmarks,
    faces,
    face_models,
    photos,
    plates,
    plate_networks,
    plate_training,
    blackjack,
    agents,
    boards,
    board_networks,
    searches,
    streams,
)
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    str: {"type": str},
    str | None: {"type": str},
    bool: {"action": argparse.BooleanOptionalAction},
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions defined in ``modules`` whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fitloom", description="Run one of the jobs and show or save its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in discover_jobs(modules).values():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result",
            help="save the result as a new Parquet table here instead of showing it",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
                    required=required,
                    default=argparse.SUPPRESS,
                    help=None if required else f"default: {parameter.default}",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    parser = _build_parser(modules)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    spark = (
        SparkSession.builder.appName(job.__name__)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    has_persistent_dir = "out_dir" in options or spark.conf.get(
        CHECKPOINT_DIR_CONF, None
    )
    if "out_dir" in inspect.signature(job).parameters and not has_persistent_dir:
        parser.error(
            f"{job.__name__} writes files: give --out-dir or set {CHECKPOINT_DIR_CONF}"
        )
    result = job(spark, **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show()
