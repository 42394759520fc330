"""Load and forecast the half-yearly computer ranking lists in ``perf_series``.

The forecast jobs first deduplicate to one row per list and month. Years have four digits, so a list then has at most
120,000 rows regardless of how many corrections it received, and windows partitioned by list are safe.
"""

import math
from collections.abc import Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.sources.schemas import PERF_SERIES
from fitloom.storage import ensure_checkpoint_dir, next_version_path

# January of the base year has month index 1.
BASE_YEAR = 1993
# Five years in half-year steps, as month indexes: December 2020 to June 2025.
FORECAST_MONTHS = range(336, 391, 6)
# In gigaflops: an exaflop for a list's top-ranked machine, ten petaflops for its last-ranked one.
MILESTONE_TARGETS = {"first": 1e9, "last": 1e7}
MEASURES = ("first", "last", "total")
FORECAST_MEASURES = ("first", "last")
MAX_KNOTS = 10
MIN_CURVE_POINTS = 12

# Columns are matched by position. The first has a blank header, and a single-list file may omit the last.
CSV_SCHEMA = "row_no int, edition string, first_gflops double, last_gflops double, total_gflops double, list_id bigint"
# Escape quotes by doubling and disable trimming, so commas, quotes, line breaks and surrounding spaces round-trip.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a null sentinel that no file contains, so an unquoted empty field reads as null and a quoted one as ''.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": True, "nullValue": "\0null\0"}

_GFLOPS_COLUMNS = [f"{measure}_gflops" for measure in MEASURES]
_SERIES_KEYS = ["list_id", "measure"]
# Absorbs rounding error in the fitted line, so a series exactly at its target counts as reaching it.
_LOG_TARGET_TOLERANCE = 1e-12
_MIN_SEGMENT_POINTS = 3
_EPSILON = 1e-10
# Bound on log values that keeps both exp(x) and exp(-x) finite positive doubles.
_MAX_LOG = 700.0


def _parse_rows(raw_df: DataFrame) -> DataFrame:
    """Parse ``edition`` into ``month_index`` and null out measures that are not finite and positive.

    ``month_index`` is null unless the edition has the format M/YYYY or MM/YYYY.
    """
    edition_pattern = r"\A *(0?[1-9]|1[0-2])/([0-9]{4}) *\z"
    month, year = (
        F.regexp_extract("edition", edition_pattern, group).try_cast("int")
        for group in (1, 2)
    )
    measure_cols = [
        F.when((F.col(name) > 0) & (F.col(name) < math.inf), F.col(name)).alias(name)
        for name in _GFLOPS_COLUMNS
    ]
    return raw_df.select(
        "list_id",
        "row_no",
        ((year - BASE_YEAR) * 12 + month).alias("month_index"),
        *measure_cols,
    )


def _get_monthly_values(raw_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return ``actual`` and ``log_value`` per list, measure and valid month, taken from that month's latest row.

    Both are null if the latest row has no valid value.
    """
    return (
        _parse_rows(raw_df)
        .filter(F.col("month_index").isNotNull())
        .groupBy("list_id", "month_index")
        .agg(
            *(
                F.max_by(f"{measure}_gflops", "row_no").alias(measure)
                for measure in measures
            )
        )
        .unpivot(["list_id", "month_index"], list(measures), "measure", "actual")
        .select(
            *_SERIES_KEYS, "month_index", "actual", F.log("actual").alias("log_value")
        )
    )


def _standardize(values: DataFrame) -> DataFrame:
    """Drop null values and standardise the log value and month per series, keeping the means and scales as columns.

    A constant column gets a scale of 1. It is detected by ``min == max``, since its computed standard deviation may
    be rounding noise.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS)
    scaling_cols = {}
    for prefix, column in (("log", "log_value"), ("month", "month_index")):
        is_constant = F.min(column).over(series_window) == F.max(column).over(
            series_window
        )
        scaling_cols[f"{prefix}_mean"] = F.when(is_constant, F.col(column)).otherwise(
            F.avg(column).over(series_window)
        )
        scaling_cols[f"{prefix}_std"] = F.when(is_constant, 1.0).otherwise(
            F.stddev_pop(column).over(series_window)
        )
    return (
        values.filter(F.col("actual").isNotNull())
        .withColumns(scaling_cols)
        .withColumn(
            "z_value", (F.col("log_value") - F.col("log_mean")) / F.col("log_std")
        )
        .withColumn(
            "z_month", (F.col("month_index") - F.col("month_mean")) / F.col("month_std")
        )
    )


def series_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the lists as CSV and load those files into a typed table, quarantining rows with malformed editions.

    The table is partitioned by ``status``: 'ok', 'replaced' by a later row of the same month, or 'bad_edition'.
    """
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/series-{uuid4().hex}"
    )
    source_df = spark.read.schema(PERF_SERIES).parquet(
        f"{data_dir}/perf_series.parquet"
    )
    export_df = source_df.select(
        F.col("row_no").alias(""), "edition", *_GFLOPS_COLUMNS, "list_id"
    )
    export_df.write.options(**CSV_WRITE_OPTIONS).csv(f"{run_dir}/csv")

    parsed_df = _parse_rows(
        spark.read.schema(CSV_SCHEMA).options(**CSV_READ_OPTIONS).csv(f"{run_dir}/csv")
    )
    latest_df = parsed_df.groupBy("list_id", "month_index").agg(
        F.max("row_no").alias("latest_row")
    )
    status = (
        F.when(F.col("month_index").isNull(), "bad_edition")
        .when(F.col("row_no") < F.col("latest_row"), "replaced")
        .otherwise("ok")
    )
    # Spark cannot split a skewed join if one side is already partitioned by the join key, so repartition that side.
    validated_df = (
        parsed_df.distinct()
        .join(
            latest_df.repartition(F.xxhash64("list_id", "month_index")),
            ["list_id", "month_index"],
            "left",
        )
        .select(
            "list_id", "row_no", "month_index", status.alias("status"), *_GFLOPS_COLUMNS
        )
    )
    validated_df.write.partitionBy("status").parquet(f"{run_dir}/rows")
    return (
        spark.read.schema(validated_df.schema)
        .parquet(f"{run_dir}/rows")
        .select(*validated_df.columns)
    )


def series_latest_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the last ``n`` distinct raw rows of every list, including malformed ones.

    Spark applies the per-list limit within each partition before the shuffle for the window.
    """
    raw_df = spark.read.schema(PERF_SERIES).parquet(f"{data_dir}/perf_series.parquet")
    latest_first_window = Window.partitionBy("list_id").orderBy(F.desc("row_no"))
    return (
        raw_df.distinct()
        .withColumn("from_end", F.row_number().over(latest_first_window))
        .filter(F.col("from_end") <= n)
        .select("list_id", "row_no", "from_end", "edition", *_GFLOPS_COLUMNS)
    )


def series_long_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three measures in long format, with the log value and month standardised per series."""
    raw_df = spark.read.schema(PERF_SERIES).parquet(f"{data_dir}/perf_series.parquet")
    scaled_df = _standardize(_get_monthly_values(raw_df, MEASURES))
    return scaled_df.select(
        *_SERIES_KEYS,
        "month_index",
        "log_value",
        "log_mean",
        "log_std",
        "z_value",
        "z_month",
    )


def series_forecast_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Fit each list's exponential trends and write a five-year forecast with one column per measure.

    The lists are read from the CSV files in ``csv_dir``, by default from an export of the table. A file without a
    ``list_id`` column is treated as one list, identified by a hash of its path. The forecast is null for a series
    with fewer than two values.
    """
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/forecast-{uuid4().hex}"
    )
    if csv_dir is None:
        csv_dir = f"{run_dir}/csv"
        source_df = spark.read.schema(PERF_SERIES).parquet(
            f"{data_dir}/perf_series.parquet"
        )
        export_df = source_df.select(
            F.col("row_no").alias(""), "edition", *_GFLOPS_COLUMNS, "list_id"
        )
        export_df.write.options(**CSV_WRITE_OPTIONS).csv(csv_dir)

    csv_df = spark.read.schema(CSV_SCHEMA).options(**CSV_READ_OPTIONS).csv(csv_dir)
    raw_df = csv_df.withColumn(
        "list_id", F.coalesce("list_id", F.xxhash64("_metadata.file_path"))
    )

    month = F.col("month_index")
    trend_aggs = []
    forecast_cols = []
    for measure in FORECAST_MEASURES:
        log_value = F.when(F.col("measure") == measure, F.col("log_value"))
        trend_aggs.append(F.regr_slope(log_value, month).alias(f"{measure}_slope"))
        trend_aggs.append(
            F.regr_intercept(log_value, month).alias(f"{measure}_intercept")
        )
        trend = F.col(f"{measure}_intercept") + F.col(f"{measure}_slope") * month
        forecast_cols.append(F.exp(trend).alias(f"{measure}_forecast"))
    report_df = (
        _get_monthly_values(raw_df, FORECAST_MEASURES)
        .groupBy("list_id")
        .agg(*trend_aggs)
        .withColumn("month_index", F.explode(F.lit(list(FORECAST_MONTHS))))
        .select(
            "list_id",
            "month_index",
            (BASE_YEAR + month / 12).alias("year_point"),
            *forecast_cols,
        )
    )
    report_df.write.parquet(f"{run_dir}/forecast")
    return spark.read.schema(report_df.schema).parquet(f"{run_dir}/forecast")


def series_fitted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' actual values and fitted exponential trend, with the fit's mean squared log error."""
    raw_df = spark.read.schema(PERF_SERIES).parquet(f"{data_dir}/perf_series.parquet")
    series_window = Window.partitionBy(*_SERIES_KEYS)
    slope = F.regr_slope("log_value", "month_index").over(series_window)
    intercept = F.regr_intercept("log_value", "month_index").over(series_window)
    log_mse = F.avg((F.col("log_value") - F.col("log_fit")) ** 2).over(series_window)
    return (
        _get_monthly_values(raw_df, FORECAST_MEASURES)
        .filter(F.col("actual").isNotNull())
        .withColumn("log_fit", intercept + slope * F.col("month_index"))
        .filter(F.col("log_fit").isNotNull())
        .select(
            *_SERIES_KEYS,
            "month_index",
            "actual",
            F.exp("log_fit").alias("fitted"),
            log_mse.alias("log_mse"),
        )
    )


def series_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast when each list's top-ranked machine reaches an exaflop, and its last-ranked one ten petaflops."""
    raw_df = spark.read.schema(PERF_SERIES).parquet(f"{data_dir}/perf_series.parquet")
    trends_df = (
        _get_monthly_values(raw_df, FORECAST_MEASURES)
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.regr_slope("log_value", "month_index").alias("slope"),
            F.regr_intercept("log_value", "month_index").alias("intercept"),
        )
        .filter(F.col("slope").isNotNull())
    )
    slope = F.col("slope")
    intercept = F.col("intercept")
    log_target = (
        F.log(
            F.when(F.col("measure") == "first", MILESTONE_TARGETS["first"]).otherwise(
                MILESTONE_TARGETS["last"]
            )
        )
        - _LOG_TARGET_TOLERANCE
    )
    reached_month = F.array_min(
        F.filter(
            F.lit(list(FORECAST_MONTHS)),
            lambda month: intercept + slope * month >= log_target,
        )
    )
    return trends_df.select(
        *_SERIES_KEYS,
        reached_month.alias("reached_month"),
        (BASE_YEAR + reached_month / 12).alias("reached_year"),
        F.exp(intercept + slope * FORECAST_MONTHS[-1]).alias("final_forecast"),
    )


def _compute_hinge_gains(
    x: np.ndarray, basis: np.ndarray, residual: np.ndarray
) -> np.ndarray:
    """Return the reduction in squared error from adding a hinge at each x.

    ``basis`` is an orthonormal basis of the current fit. The dot products of all hinges with a column are computed
    from suffix sums in linear time.
    """
    columns = np.column_stack([residual, x, np.ones_like(x), basis])
    suffix_sums, weighted_sums = (
        np.cumsum(values[::-1], axis=0)[::-1]
        for values in (columns, columns * x[:, None])
    )
    dot_products = weighted_sums - x[:, None] * suffix_sums
    squared_norms = dot_products[:, 1] - x * dot_products[:, 2]
    orthogonal_sq_norms = squared_norms - np.square(dot_products[:, 3:]).sum(axis=1)
    is_independent = orthogonal_sq_norms > _EPSILON * (1 + squared_norms)
    return np.divide(
        np.square(dot_products[:, 0]),
        orthogonal_sq_norms,
        out=np.zeros_like(x),
        where=is_independent,
    )


def fit_piecewise_linear(
    x: np.ndarray, y: np.ndarray, max_bends: int = MAX_KNOTS
) -> dict:
    """Fit a line plus hinges ``change × max(x - knot, 0)`` to one series with ascending ``x``.

    This is the same family of curves as a ReLU network with one hidden layer. Hinges are added greedily by least
    squares (Friedman, "Multivariate Adaptive Regression Splines", 1991), which needs no random initialisation.

    Forecasts extrapolate the last segment, so knots must be a minimum number of points from the ends and from each
    other, and every knot after the first must improve the Bayesian information criterion, at a penalty of two
    parameters. The first knot is exempt from the spacing rule if it would lose over a third of the best possible gain.
    """
    n, knots = len(x), []
    is_candidate = (np.arange(n) >= _MIN_SEGMENT_POINTS) & (
        np.arange(n) < n - _MIN_SEGMENT_POINTS
    )
    while True:
        basis, r_factor = np.linalg.qr(
            np.column_stack([np.ones(n), x, np.maximum(x[:, None] - x[knots], 0)])
        )
        residual = y - basis @ (basis.T @ y)
        sse = residual @ residual
        if len(knots) == max_bends or sse <= _EPSILON:
            break
        gains = _compute_hinge_gains(x, basis, residual)
        best_idx = np.argmax(gains * is_candidate)
        if not knots and gains[best_idx] < gains.max() * 2 / 3:
            best_idx = np.argmax(gains)
        if gains[best_idx] <= sse * (1 - n ** (-2 / n) if knots else _EPSILON):
            break
        knots.append(best_idx)
        is_candidate &= np.abs(np.arange(n) - best_idx) >= _MIN_SEGMENT_POINTS
    intercept, slope, *slope_changes = np.linalg.solve(r_factor, basis.T @ y)
    hinges = [
        {"knot": knot, "change": change}
        for knot, change in sorted(zip(x[knots], slope_changes))
    ]
    return {"intercept": intercept, "slope": slope, "bends": hinges, "loss": sse / n}


def series_bent_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_bends: int = MAX_KNOTS,
) -> DataFrame:
    """Return the fitted history and a five-year forecast from a deterministic piecewise linear fit of the log values.

    Each series of twelve or more values is saved with its scaling parameters and its ``curve`` in standardised units;
    ``curve.loss`` is the final training loss, the mean squared error in those units.
    """
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/forecast-{uuid4().hex}"
    )

    @F.arrow_udf(
        "intercept double, slope double, bends array<struct<knot: double, change: double>>, loss double"
    )
    def fit_curves(months: pa.Array, values: pa.Array) -> pa.Array:
        histories = zip(
            months.to_numpy(zero_copy_only=False), values.to_numpy(zero_copy_only=False)
        )
        return pa.array([fit_piecewise_linear(x, y, max_bends) for x, y in histories])

    raw_df = spark.read.schema(PERF_SERIES).parquet(f"{data_dir}/perf_series.parquet")
    curves_df = (
        _standardize(_get_monthly_values(raw_df, FORECAST_MEASURES))
        .groupBy(*_SERIES_KEYS, "log_mean", "log_std", "month_mean", "month_std")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("month_index", "actual", "z_month", "z_value"))
            ).alias("history")
        )
        .filter(F.size("history") >= MIN_CURVE_POINTS)
        .withColumns(
            {"months": F.col("history.month_index"), "actuals": F.col("history.actual")}
        )
        .withColumn("curve", fit_curves("history.z_month", "history.z_value"))
        .drop("history")
    )
    curves_df.write.parquet(f"{run_dir}/curves")

    z_month = (F.col("month_index") - F.col("month_mean")) / F.col("month_std")

    def add_hinge(z_value: Column, hinge: Column) -> Column:
        return z_value + hinge["change"] * F.greatest(
            z_month - hinge["knot"], F.lit(0.0)
        )

    linear_term = F.col("curve.intercept") + F.col("curve.slope") * z_month
    log_value = F.aggregate("curve.bends", linear_term, add_hinge) * F.col(
        "log_std"
    ) + F.col("log_mean")
    predicted = F.exp(F.greatest(F.least(log_value, F.lit(_MAX_LOG)), F.lit(-_MAX_LOG)))
    months_and_actuals = F.arrays_zip(
        F.array_union("months", F.lit(list(FORECAST_MONTHS))), "actuals"
    )
    return (
        spark.read.schema(curves_df.schema)
        .parquet(f"{run_dir}/curves")
        .select("*", F.inline(months_and_actuals).alias("month_index", "actual"))
        .select(*_SERIES_KEYS, "month_index", "actual", predicted.alias("predicted"))
    )
