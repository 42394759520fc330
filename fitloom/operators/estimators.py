"""Shared column parameters, type validation and persistence for the vector estimators and their models."""

from typing import Self

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

VECTOR_COL = "_vector"
# A file matching this pattern indicates that a stage was saved completely.
STAGE_METADATA_GLOB = "metadata/part-*"


class _StageWriter(DefaultParamsWriter):
    """Write the standard Spark ML metadata file from a literal. The default writer starts a Python worker per core."""

    def saveImpl(self, path: str) -> None:
        metadata = self._get_metadata_to_save(self.instance, self.sparkSession)
        self.sparkSession.range(1, numPartitions=1).select(F.lit(metadata)).write.text(
            f"{path}/metadata"
        )


class VectorStage(
    HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base class for Spark ML stages over a single column of numeric arrays or dense or sparse ML vectors.

    All state is held in parameters, so stages can be saved alone or inside a ``Pipeline``.
    """

    numFeatures = Param(
        Params._dummy(),
        "numFeatures",
        "number of features; by default the commonest width",
        TypeConverters.toInt,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(inputCol="features")

    def setInputCol(self, value: str) -> Self:
        return self._set(inputCol=value)

    def setOutputCol(self, value: str) -> Self:
        return self._set(outputCol=value)

    def setParams(self, **params) -> Self:
        """Set any parameters by name."""
        return self._set(**params)

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    def _with_vector(self, df: DataFrame) -> DataFrame:
        """Add the input column as VECTOR_COL, converted to ``array<double>``. Raise TypeError for unsupported types."""
        col_name = self.getInputCol()
        if col_name not in df.columns:
            raise ValueError(
                f"input column {col_name!r} is missing; found {df.columns}"
            )
        data_type = df.schema[col_name].dataType
        if isinstance(data_type, VectorUDT):
            # Exploding a one-element array keeps the optimiser from repeating the conversion at every reference.
            return df.withColumn(
                VECTOR_COL,
                F.explode(
                    F.array(
                        F.when(df[col_name].isNotNull(), vector_to_array(df[col_name]))
                    )
                ),
            )
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            return df.withColumn(VECTOR_COL, df[col_name].cast("array<double>"))
        raise TypeError(
            f"input column {col_name!r} must hold vectors or numeric arrays, not {data_type.simpleString()}"
        )

    def _check_output(self, df: DataFrame, expected_type: str) -> None:
        """Raise TypeError if the output column already exists with a type other than ``expected_type``."""
        col_name = self.getOutputCol()
        if (
            col_name in df.columns
            and (actual_type := df.schema[col_name].dataType.simpleString())
            != expected_type
        ):
            raise TypeError(
                f"existing output column {col_name!r} must be {expected_type}, not {actual_type}"
            )

    def _width(self, vectors: DataFrame) -> int:
        """Return ``numFeatures`` if set, else the most common vector size in VECTOR_COL (0 if there are no vectors)."""
        if self.isDefined(self.numFeatures):
            return self.getOrDefault(self.numFeatures)
        widths = vectors.select(F.array_size(VECTOR_COL).alias("width")).filter(
            F.col("width") > 0
        )
        return widths.agg(F.mode("width", deterministic=True)).first()[0] or 0
