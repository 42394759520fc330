"""Linear regression by full-batch gradient descent: a Spark ML estimator, and jobs over ``feature_vectors``.

The jobs train on rows with 32 finite features and a finite response, running 101 updates with step size 0.01 from
zero-initialised parameters.

A training row is the array ``[features..., 1, label]``. The mean gradient depends on the rows only through their
second moments, so a single pass over the table is enough for all updates.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator
from typing import Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import all_finite, sum_batches, to_list_array, to_matrix
from fitloom.operators.estimators import STAGE_METADATA_GLOB, VECTOR_COL, VectorStage
from fitloom.operators.ordering import positional_split
from fitloom.sources.schemas import FEATURE_VECTORS
from fitloom.storage import (
    ensure_checkpoint_dir,
    latest_version_path,
    next_version_path,
)

N_FEATURES = 32
STEP_SIZE = 0.01
N_UPDATES = 101
SCORER_NAME = "predict_response"
ADDITIVE, BROADCAST = "additive", "broadcast"

_BIAS_SLOT = -2
# The JVM does not JIT-compile methods over 8,000 bytes, which is about a hundred terms of an unrolled dot product.
_MAX_UNROLLED_WIDTH = 64


def _error_coefficients(
    parameters: np.ndarray, intercept_form: str = ADDITIVE
) -> np.ndarray:
    """Return the coefficient vectors whose dot product with a training row is its prediction error.

    ``parameters`` holds the weights and then the intercept along its last axis. An additive intercept is added to
    the dot product; a broadcast one is added to every weight.
    """
    weights = parameters[..., :-1]
    intercept = parameters[..., -1:]
    if intercept_form == BROADCAST:
        weights = weights + intercept
        intercept = np.zeros_like(intercept)
    elif intercept_form != ADDITIVE:
        raise ValueError(
            f"the intercept form must be {ADDITIVE!r} or {BROADCAST!r}, not {intercept_form!r}"
        )
    return np.concatenate([weights, intercept, -np.ones_like(intercept)], axis=-1)


def _run_gradient_descent(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    parameters: np.ndarray,
    step_size: float,
    n_updates: int,
    intercept_form: str = ADDITIVE,
) -> Iterator[np.ndarray]:
    """Yield the parameters before the first update and after each one.

    ``gradient_fn`` maps error coefficients to the mean of ``row * error``; the label's entry is discarded.
    """
    yield parameters
    for _ in range(n_updates):
        with np.errstate(over="ignore", invalid="ignore"):
            gradient = gradient_fn(_error_coefficients(parameters, intercept_form))[
                ..., :-1
            ]
            parameters = parameters - step_size * gradient
        yield parameters


def _compute_means_and_scales(
    rows: DataFrame, row_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and population standard deviation of every feature and of the label.

    A constant slot gets a scale of 1 and is detected by ``min == max``. Its computed standard deviation may be
    rounding noise rather than zero, and dividing by that would turn the noise into values near ±1.
    """
    slot_stats = (
        rows.select(F.posexplode("row").alias("slot", "value"))
        .groupBy("slot")
        .agg(F.min("value"), F.max("value"), F.avg("value"), F.stddev_pop("value"))
    )
    means = np.zeros(row_width)
    scales = np.ones(row_width)
    for slot, min_value, max_value, mean, stddev in slot_stats.collect():
        means[slot], scales[slot] = (
            (min_value, 1.0) if min_value == max_value else (mean, stddev)
        )
    means[_BIAS_SLOT] = 0.0
    return means, scales


class _RegressionParams(VectorStage):
    labelCol = Param(
        Params._dummy(),
        "labelCol",
        "label column; if unset, each vector's last entry",
        TypeConverters.toString,
    )
    stepSize = Param(
        Params._dummy(),
        "stepSize",
        "factor on the mean gradient",
        TypeConverters.toFloat,
    )
    numUpdates = Param(
        Params._dummy(),
        "numUpdates",
        "number of gradient updates",
        TypeConverters.toInt,
    )
    seed = Param(
        Params._dummy(),
        "seed",
        "if set, start from uniform draws in [0, 1), not zeros",
        TypeConverters.toInt,
    )
    initialParameters = Param(
        Params._dummy(),
        "initialParameters",
        "starting weights followed by the intercept",
        TypeConverters.toListFloat,
    )
    interceptForm = Param(
        Params._dummy(),
        "interceptForm",
        "'additive' for x·w + b, 'broadcast' for x·(w + b)",
        TypeConverters.toString,
    )
    standardization = Param(
        Params._dummy(),
        "standardization",
        "descend on standardised features and label; the model is in the original units",
        TypeConverters.toBoolean,
    )
    maxMomentFeatures = Param(
        Params._dummy(),
        "maxMomentFeatures",
        "widest input that is fitted in one pass; a wider one takes a pass per update",
        TypeConverters.toInt,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            outputCol="prediction",
            stepSize=STEP_SIZE,
            numUpdates=N_UPDATES,
            interceptForm=ADDITIVE,
            standardization=False,
            maxMomentFeatures=2048,
        )


class GradientRegression(Estimator, _RegressionParams):
    """Fits ``label ≈ features · weights + intercept`` by a fixed number of full-batch gradient updates.

    Rows without exactly ``numFeatures`` finite features and a finite label are ignored. A broadcast intercept is
    folded into the model's weights.
    """

    def __init__(self, **params) -> None:
        super().__init__()
        self._set(**params)

    def setLabelCol(self, value: str) -> Self:
        return self._set(labelCol=value)

    def _fit(self, dataset: DataFrame) -> "GradientRegressionModel":
        self._check_output(dataset, "double")
        coef_history, n_rows = self._path(*self._training_rows(dataset))
        model = self._copyValues(GradientRegressionModel())
        if n_rows:
            *weights, intercept, _ = coef_history[-1].tolist()
            model.setParams(weights=weights, intercept=intercept, numRows=n_rows)
        return model

    def lossCurve(self, dataset: DataFrame) -> DataFrame:
        """Return the training error after 0, 1, ... updates as ``updates, mse, mae``.

        Takes one pass to fit and another to evaluate.
        """
        rows, width = self._training_rows(dataset)
        coef_history, _ = self._path(rows, width)

        def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                errors = np.abs(coef_history @ to_matrix(batch["row"], width + 2).T)
                yield pa.record_batch(
                    {
                        "updates": np.arange(len(errors), dtype=np.int32),
                        "squared": np.square(errors).sum(axis=1),
                        "absolute": errors.sum(axis=1),
                        "n": np.full(len(errors), batch.num_rows),
                    }
                )

        return (
            rows.mapInArrow(
                sum_errors, "updates int, squared double, absolute double, n bigint"
            )
            .groupBy("updates")
            .agg(
                (F.sum("squared") / F.sum("n")).alias("mse"),
                (F.sum("absolute") / F.sum("n")).alias("mae"),
            )
        )

    def _training_rows(self, dataset: DataFrame) -> tuple[DataFrame, int]:
        """Return the valid training rows as the array column ``row``, and the number of features."""
        vector = F.col(VECTOR_COL)
        if self.isDefined(self.labelCol):
            features = vector
            label = dataset[self.getOrDefault(self.labelCol)].cast("double")
        else:
            features = F.slice(
                vector, 1, F.greatest(F.array_size(vector) - 1, F.lit(0))
            )
            label = F.try_element_at(vector, F.lit(-1))
        labelled_df = self._with_vector(dataset).select(
            features.alias(VECTOR_COL), label.alias("label")
        )
        width = self._width(labelled_df)
        valid_df = labelled_df.filter(
            (F.abs("label") < math.inf) & all_finite(vector, width)
        )
        return (
            valid_df.select(
                F.concat(vector, F.array(F.lit(1.0), "label")).alias("row")
            ),
            width,
        )

    def _start(self, width: int) -> np.ndarray:
        if self.isDefined(self.initialParameters):
            initial_params = np.array(self.getOrDefault(self.initialParameters))
            if len(initial_params) != width + 1:
                raise ValueError(
                    f"initialParameters needs {width + 1} entries, not {len(initial_params)}"
                )
            return initial_params
        if self.isDefined(self.seed):
            return np.random.default_rng(self.getOrDefault(self.seed)).random(width + 1)
        return np.zeros(width + 1)

    def _path(self, rows: DataFrame, width: int) -> tuple[np.ndarray, int]:
        """Return the error coefficients after 0, 1, ... updates, in the original units, and the row count."""
        row_width = width + 2
        form = self.getOrDefault(self.interceptForm)
        descent_args = (
            self._start(width),
            self.getOrDefault(self.stepSize),
            self.getOrDefault(self.numUpdates),
            form,
        )
        means, scales = np.zeros(row_width), np.ones(row_width)
        if self.getOrDefault(self.standardization):
            means, scales = _compute_means_and_scales(rows, row_width)

        def compute_gram_product(
            batch: pa.RecordBatch, coefficients: np.ndarray | None = None
        ) -> np.ndarray:
            matrix = (to_matrix(batch["row"], row_width) - means) / scales
            return matrix.T @ (
                matrix if coefficients is None else matrix @ coefficients
            )

        if width <= self.getOrDefault(self.maxMomentFeatures):
            gram = sum_batches(rows, compute_gram_product)
            gram = (
                np.zeros((row_width, row_width))
                if gram is None
                else gram.reshape(row_width, row_width)
            )
            n_rows = int(gram[_BIAS_SLOT, _BIAS_SLOT])
            param_history = list(
                _run_gradient_descent((gram / max(n_rows, 1)).dot, *descent_args)
            )
        else:

            def compute_gradient(coefficients: np.ndarray) -> np.ndarray:
                return (
                    sum_batches(
                        rows, lambda batch: compute_gram_product(batch, coefficients)
                    )
                    / n_rows
                )

            try:
                n_rows = rows.persist().count()
                param_history = list(
                    _run_gradient_descent(
                        compute_gradient if n_rows else np.zeros_like, *descent_args
                    )
                )
            finally:
                rows.unpersist()

        coef_history = _error_coefficients(np.array(param_history), form)
        if self.getOrDefault(self.standardization):
            coef_history = coef_history / scales * scales[-1]
            coef_history[:, _BIAS_SLOT] -= coef_history @ means
        return coef_history, n_rows


class GradientRegressionModel(Model, _RegressionParams):
    """Scores rows with a native Spark expression.

    The prediction is null for invalid vectors, and for every row if the training set was empty.
    """

    weights = Param(
        Params._dummy(),
        "weights",
        "fitted weight of each feature",
        TypeConverters.toListFloat,
    )
    intercept = Param(
        Params._dummy(), "intercept", "fitted intercept", TypeConverters.toFloat
    )
    numRows = Param(
        Params._dummy(), "numRows", "number of training rows", TypeConverters.toInt
    )

    def __init__(self, **params) -> None:
        super().__init__()
        self._setDefault(weights=[], intercept=0.0, numRows=0)
        self._set(**params)

    def getWeights(self) -> list[float]:
        return self.getOrDefault(self.weights)

    def getIntercept(self) -> float:
        return self.getOrDefault(self.intercept)

    def getNumRows(self) -> int:
        return self.getOrDefault(self.numRows)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self._check_output(dataset, "double")
        vector = F.col(VECTOR_COL)
        weights = self.getWeights()
        if not weights:
            dot = F.lit(None).cast("double")
        elif len(weights) <= _MAX_UNROLLED_WIDTH:
            dot = sum(
                F.get(vector, slot) * weight for slot, weight in enumerate(weights)
            )
        else:
            terms = F.zip_with(
                vector, F.lit(weights), lambda feature, weight: feature * weight
            )
            dot = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        score = F.when(all_finite(vector, len(weights)), dot + self.getIntercept())
        return (
            self._with_vector(dataset)
            .withColumn(self.getOutputCol(), score)
            .drop(VECTOR_COL)
        )

    def register(self, spark: SparkSession, name: str | None = None) -> str:
        """Register the scorer as a SQL UDF of one ``array<double>`` and return its name. Spark inlines the UDF."""
        name = name or f"{self.uid}_score"
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a valid function name")
        weights = [f"double('{weight!r}')" for weight in self.getWeights()] or [
            "double(NULL)"
        ]
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(features ARRAY<DOUBLE>) RETURNS DOUBLE
            RETURN CASE WHEN size(features) = {len(weights)} AND forall(features, x -> abs(x) < double('inf')) THEN
                aggregate(zip_with(features, array({", ".join(weights)}), (x, w) -> x * w), 0D, (a, b) -> a + b)
                + double('{self.getIntercept()!r}')
            END""")
        return name


def linreg_train_and_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the model, and predict the response for every row where it is null.

    Each run saves a new model version, which supersedes earlier ones for readers that load the latest. The scorer
    is also registered as the SQL function ``predict_response``.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/regression-{uuid4().hex}"
    vectors_df = spark.read.schema(FEATURE_VECTORS).parquet(
        f"{data_dir}/feature_vectors.parquet"
    )

    fitted_model = GradientRegression(labelCol="response", numFeatures=N_FEATURES).fit(
        vectors_df
    )
    fitted_model.save(next_version_path(spark, f"{out_dir}/model"))

    model = GradientRegressionModel.load(
        latest_version_path(spark, f"{out_dir}/model", STAGE_METADATA_GLOB)
    )
    model.register(spark, SCORER_NAME)
    return model.transform(vectors_df.filter(F.col("response").isNull())).select(
        "vec_id", "prediction"
    )


def linreg_fit_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a reloaded estimator on vectors whose last element is the label; return the weights, then the intercept."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/regression-{uuid4().hex}"
    estimator_path = next_version_path(spark, f"{out_dir}/estimator")
    GradientRegression(inputCol="labelled", numFeatures=N_FEATURES).save(estimator_path)

    vectors_df = spark.read.schema(FEATURE_VECTORS).parquet(
        f"{data_dir}/feature_vectors.parquet"
    )
    labelled_df = vectors_df.select(
        F.array_append("features", F.col("response")).alias("labelled")
    )
    model = GradientRegression.load(estimator_path).fit(labelled_df)

    parameters = (
        [*model.getWeights(), model.getIntercept()] if model.getNumRows() else []
    )
    weight_cols = F.posexplode(F.lit(parameters).cast("array<double>")).alias(
        "slot", "weight"
    )
    return spark.range(1, numPartitions=1).select(
        weight_cols, F.lit(model.getNumRows()).cast("bigint").alias("n_rows")
    )


def linreg_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training error before the first update and after each one, for checking convergence."""
    vectors_df = spark.read.schema(FEATURE_VECTORS).parquet(
        f"{data_dir}/feature_vectors.parquet"
    )
    return GradientRegression(labelCol="response", numFeatures=N_FEATURES).lossCurve(
        vectors_df
    )


def linreg_intercept_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare convergence with the intercept added to the dot product and with it added to every weight."""
    vectors_df = spark.read.schema(FEATURE_VECTORS).parquet(
        f"{data_dir}/feature_vectors.parquet"
    )
    additive_df, broadcast_df = (
        GradientRegression(
            labelCol="response", numFeatures=N_FEATURES, interceptForm=form
        )
        .lossCurve(vectors_df)
        .select(F.lit(form).alias("form"), "updates", "mse", "mae")
        for form in (ADDITIVE, BROADCAST)
    )
    return additive_df.unionByName(broadcast_df)


def linreg_scaled_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation error of a fit on standardised data, split 80/20 in ``vec_id`` order."""
    ensure_checkpoint_dir(spark)
    vectors_df = spark.read.schema(FEATURE_VECTORS).parquet(
        f"{data_dir}/feature_vectors.parquet"
    )
    valid_df = vectors_df.filter(
        (F.abs("response") < math.inf) & all_finite(F.col("features"), N_FEATURES)
    )
    # The split takes several passes, so checkpoint the IDs to avoid rescanning the features.
    split_df = valid_df.withColumn(
        "split_name", positional_split(valid_df.select("vec_id").checkpoint(), "vec_id")
    )

    estimator = GradientRegression(
        labelCol="response", numFeatures=N_FEATURES, standardization=True
    )
    model = estimator.fit(split_df.filter(F.col("split_name") == "train"))

    error = F.col("prediction") - F.col("response")
    return (
        model.transform(split_df)
        .groupBy("split_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(error * error).alias("mse"),
            F.avg(F.abs(error)).alias("mae"),
        )
        .filter(F.col("mse").isNotNull())
    )


def linreg_fit_per_dataset(
    spark: SparkSession,
    data_dir: str,
    step_size: float = STEP_SIZE,
    n_updates: int = N_UPDATES,
) -> DataFrame:
    """Fit one regression per dataset and return its weights and intercept by slot, row count and training error.

    Before the shuffle, each task replaces the rows of its large datasets with their triangular QR factor, which has
    the same Gram matrix in 34 rows. This reduces a very large dataset to a few rows per task. A small dataset, whose
    Gram matrix would be larger than its rows, is shuffled unchanged.
    """
    row_width = N_FEATURES + 2

    def compress_large_datasets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        r_factors: dict[int, np.ndarray] = {}
        for unsorted_batch in batches:
            batch = unsorted_batch.sort_by("dataset_id")
            rows = to_matrix(batch["row"], row_width)
            ids, starts, sizes = np.unique(
                batch["dataset_id"], return_index=True, return_counts=True
            )
            is_large = sizes > row_width
            for dataset_id, start, size in zip(
                ids[is_large], starts[is_large], sizes[is_large]
            ):
                stacked = np.vstack(
                    [r_factors.get(dataset_id, rows[:0]), rows[start : start + size]]
                )
                r_factors[dataset_id] = np.linalg.qr(stacked, mode="r")
            yield batch.filter(np.repeat(~is_large, sizes))
        if r_factors:
            ids = np.repeat(list(r_factors), row_width)
            rows = np.vstack(list(r_factors.values()))
            yield pa.record_batch({"dataset_id": ids, "row": to_list_array(rows)})

    def fit_datasets(gram_by_dataset: dict[int, np.ndarray]) -> pa.RecordBatch:
        grams = np.stack(list(gram_by_dataset.values()))
        n_rows = np.rint(grams[:, _BIAS_SLOT, _BIAS_SLOT]).astype(np.int64)
        moments = grams / n_rows[:, None, None]

        def compute_gradient(coefficients: np.ndarray) -> np.ndarray:
            return (moments @ coefficients[..., None])[..., 0]

        iterates = _run_gradient_descent(
            compute_gradient,
            np.zeros((len(grams), N_FEATURES + 1)),
            step_size,
            n_updates,
        )
        parameters = deque(iterates, maxlen=1).pop()
        coefficients = _error_coefficients(parameters)
        mse = np.maximum(
            (coefficients * compute_gradient(coefficients)).sum(axis=1), 0.0
        )
        return pa.record_batch(
            {
                "dataset_id": list(gram_by_dataset),
                "parameters": to_list_array(parameters),
                "n_rows": n_rows,
                "mse": mse,
            }
        )

    def fit_sorted_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_by_dataset: dict[int, np.ndarray] = {}
        for batch in batches:
            ids, starts = np.unique(batch["dataset_id"], return_index=True)
            for dataset_id, rows in zip(
                ids, np.split(to_matrix(batch["row"], row_width), starts[1:])
            ):
                gram_by_dataset[dataset_id] = (
                    gram_by_dataset.get(dataset_id, 0.0) + rows.T @ rows
                )
            pending = dict([gram_by_dataset.popitem()])
            if gram_by_dataset:
                yield fit_datasets(gram_by_dataset)
            gram_by_dataset = pending
        if gram_by_dataset:
            yield fit_datasets(gram_by_dataset)

    return (
        spark.read.schema(FEATURE_VECTORS)
        .parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(
            (F.abs("response") < math.inf) & all_finite(F.col("features"), N_FEATURES)
        )
        .select(
            "dataset_id",
            F.concat("features", F.array(F.lit(1.0), "response")).alias("row"),
        )
        .mapInArrow(compress_large_datasets, "dataset_id bigint, row array<double>")
        .repartition("dataset_id")
        .sortWithinPartitions("dataset_id")
        .mapInArrow(
            fit_sorted_partition,
            "dataset_id bigint, parameters array<double>, n_rows bigint, mse double",
        )
        .select(
            "dataset_id",
            F.posexplode("parameters").alias("slot", "weight"),
            "n_rows",
            "mse",
        )
    )
