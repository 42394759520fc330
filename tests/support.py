"""Test helpers for reading tables without Spark and comparing results."""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import from_arrow_type

from fitloom.sources import schemas

SCHEMAS = {
    name.lower(): schema for name, schema in vars(schemas).items() if name.isupper()
}
RELATIVE_TOLERANCE = ABSOLUTE_TOLERANCE = 1e-9

# Force large-table behaviour on small inputs: multiple partitions and batches, shuffle joins, and hot key splitting.
LARGE_TABLE_CONFIG = {
    "spark.sql.shuffle.partitions": 5,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    "spark.fitloom.minHotKeyRows": 0,
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an entire Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted so that the order does not depend on partitioning."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the formatted plan of every DataFrame written or checkpointed within the context."""
    plans = []

    def with_plan_capture(action):
        def wrapper(target, *args, **kwargs):
            result = action(target, *args, **kwargs)
            df = target if isinstance(target, DataFrame) else target._df
            plans.append(
                df.sparkSession._jvm.PythonSQLUtils.explainString(
                    df._jdf.queryExecution(), "formatted"
                )
            )
            return result

        return wrapper

    with ExitStack() as stack:
        for cls, name in (
            (DataFrameWriter, "parquet"),
            (DataFrameWriter, "csv"),
            (ClassicDataFrame, "checkpoint"),
        ):
            stack.enter_context(
                patch.object(cls, name, with_plan_capture(getattr(cls, name)))
            )
        yield plans


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def _sort_by_exact_columns(table: pa.Table) -> pa.Table:
    sort_columns = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equality ignoring row order. Floats are compared with a tolerance, but null and NaN are distinct."""
    assert actual.num_rows == expected.num_rows
    actual = _sort_by_exact_columns(actual)
    expected = _sort_by_exact_columns(expected)
    for field in expected.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                RELATIVE_TOLERANCE,
                ABSOLUTE_TOLERANCE,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:3], field.name


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert_tables_equal(df.toArrow(), expected)
