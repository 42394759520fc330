"""Test CSV import and export of ranking lists, and piecewise linear forecasts."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.plans import series
from fitloom.plans.series import (
    CSV_READ_OPTIONS,
    CSV_SCHEMA,
    FORECAST_MONTHS,
    fit_piecewise_linear,
    series_bent_forecast,
)
from fitloom.plans.series_sql import FITTED_HISTORY
from fitloom.sources.schemas import PERF_SERIES
from tests.support import assert_tables_equal, collect_sorted_rows, run_sql


def compute_squared_error(x: np.ndarray, y: np.ndarray, *knots: float) -> float:
    design_matrix = np.column_stack(
        [np.ones_like(x), x, *(np.maximum(x - knot, 0) for knot in knots)]
    )
    return float(
        np.square(y - design_matrix @ np.linalg.lstsq(design_matrix, y)[0]).sum()
    )


def test_csv_round_trip_preserves_all_values(spark, awkward, tmp_path):
    source_df = spark.read.parquet(f"{awkward}/perf_series.parquet")
    series.series_csv_load(spark, awkward, str(tmp_path))
    exported_df = (
        spark.read.schema(CSV_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .csv(f"{tmp_path}/*/csv")
    )
    assert_tables_equal(
        exported_df.select(*source_df.columns).toArrow(), source_df.toArrow()
    )
    assert all(
        path.read_text().startswith('"",edition,')
        for path in tmp_path.glob("*/csv/*.csv")
    )


def test_forecasts_list_from_standalone_csv_file(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        ",date,top,bottom,sum\n0,12/2019,1,1e7,9\n1,06/2020,1000,1e7,9\n"
    )
    report = series.series_forecast_report(spark, "", csv_dir=f"{tmp_path}/list.csv")
    assert len({row.list_id for row in report.collect()} - {None}) == 1
    assert [row[1:] for row in collect_sorted_rows(report)[:2]] == [
        pytest.approx((336, 2021.0, 1e6, 1e7)),
        pytest.approx((342, 2021.5, 1e9, 1e7)),
    ]


def test_milestone_is_reached_when_forecast_equals_target(spark, tmp_path):
    rows = [(1, 0, "12/2019", 1.0, 1e7, 9.0), (1, 1, "06/2020", 1000.0, 1e7, 9.0)]
    spark.createDataFrame(rows, PERF_SERIES).write.parquet(
        f"{tmp_path}/perf_series.parquet"
    )
    milestones = [
        row[1:4]
        for row in collect_sorted_rows(series.series_milestones(spark, str(tmp_path)))
    ]
    assert milestones == [("first", 342, 2021.5), ("last", 336, 2021.0)]


def test_piecewise_fit_recovers_knot_and_adds_none_for_linear_data():
    x = np.linspace(-2, 2, 41)
    curve = fit_piecewise_linear(x, 1 + x - 3 * np.maximum(x - 0.5, 0))
    assert curve["bends"] == [pytest.approx({"knot": 0.5, "change": -3})]
    assert (
        fit_piecewise_linear(x, 2 * x)["bends"]
        == fit_piecewise_linear(x, np.zeros(41))["bends"]
        == []
    )


def test_piecewise_fit_caps_knot_count():
    x = np.linspace(-2, 2, 400)
    assert len(fit_piecewise_linear(x, np.exp(x))["bends"]) == 10


def test_piecewise_fit_achieves_at_least_half_of_best_single_knot_error_reduction(
    spark, any_tables, tmp_path
):
    histories = defaultdict(dict)
    curves = defaultdict(dict)
    for row in run_sql(FITTED_HISTORY, any_tables).to_pylist():
        histories[row["list_id"], row["measure"]][row["month_index"]] = row["actual"]
    for row in series_bent_forecast(spark, any_tables, str(tmp_path)).collect():
        curves[row.list_id, row.measure][row.month_index] = row

    assert curves.keys() == {
        key for key, history in histories.items() if len(history) >= 12
    }
    for key, curve in curves.items():
        history = histories[key]
        assert {month: row.actual for month, row in curve.items()} == dict.fromkeys(
            FORECAST_MONTHS
        ) | history
        assert all(0 < row.predicted < math.inf for row in curve.values())
        x, y = np.array(list(history), dtype=float), np.log(list(history.values()))
        error = np.square(
            y - np.log([curve[month].predicted for month in history])
        ).sum()
        assert (
            error
            <= (
                compute_squared_error(x, y)
                + min(compute_squared_error(x, y, knot) for knot in x)
            )
            / 2
            + 1e-9
        )
    assert spark.read.parquet(f"{tmp_path}/*/curves").filter(
        F.col("curve.loss") >= 0
    ).count() == len(curves)
