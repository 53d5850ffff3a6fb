"""The dense network as a Spark ML stage.

``DenseRegressor`` fits inside a ``Pipeline`` next to assemblers and scalers, and
a fitted pipeline is saved and loaded as one unit, so a score never mixes the
weights of one run with the scalers of another.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasSeed, HasStepSize, HasValidationIndicatorCol)
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from barcast.operators import network as nn
from barcast.operators.parallel_training import data_parallel_fit


def _numbers(df: DataFrame, col: str) -> Column:
    """A vector or array column as an array; NULL where it is missing or holds a missing number."""
    values = vector_to_array(F.col(col)) if isinstance(df.schema[col].dataType, VectorUDT) else F.col(col).cast("array<double>")
    return F.when(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x)), values)


class _RegressorParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed, HasMaxIter, HasStepSize, HasValidationIndicatorCol):
    hidden: Param[list[int]] = Param(Params._dummy(), "hidden", "widths of the hidden layers", TypeConverters.toListInt)
    batchSize: Param[int] = Param(Params._dummy(), "batchSize", "rows per training step", TypeConverters.toInt)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(hidden=[128, 256, 128], batchSize=32, maxIter=46, stepSize=0.001, seed=42)


class DenseRegressor(Estimator, _RegressorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a dense network (ReLU layers, linear output) on squared error with Adam, data-parallel.

    ``featuresCol`` is a vector or array, ``labelCol`` a number or a vector or array of one. Rows
    where ``validationIndicatorCol`` holds choose the best epoch; without that column every tenth row
    by hash does. Rows with a missing label or feature are left out. ``maxIter`` is the number of
    passes over the data.
    """

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)

    def _fit(self, df: DataFrame) -> DenseRegressorModel:
        label = self.getLabelCol()
        y = F.col(label).cast("double") if isinstance(df.schema[label].dataType, NumericType) else F.get(_numbers(df, label), F.lit(0))
        rows = df.select(_numbers(df, self.getFeaturesCol()).alias("x"), y.alias("y"), *(
            [F.col(self.getValidationIndicatorCol()).alias("held_out")] if self.isSet("validationIndicatorCol") else []))
        if "held_out" not in rows.columns:
            rows = rows.withColumn("held_out", F.pmod(F.xxhash64(F.lit(self.getSeed() + 1), "x", "y"), F.lit(10)) == 0)
        rows = rows.where("x IS NOT NULL AND y IS NOT NULL AND NOT isnan(y)").withColumn("split", F.when(F.col("held_out"), "val").otherwise("train"))
        first = rows.select(F.size("x")).first()
        if first is None:
            raise ValueError("no row has all features and a label")
        best, history, _ = data_parallel_fit(
            df.sparkSession, rows, first[0], self.getOrDefault("hidden"), self.getMaxIter(), None, self.getSeed(),
            lr=self.getStepSize(), batch=self.getOrDefault("batchSize"), id_cols=("x", "y"))
        return self._copyValues(DenseRegressorModel(best, history))


class DenseRegressorModel(Model, _RegressorParams, MLReadable, MLWritable):
    """A fitted network. Rows with a missing feature get no prediction."""

    def __init__(self, network: nn.Network | None = None, history: Sequence[dict] = ()) -> None:
        super().__init__()
        self.network = network
        self.history = list(history)

    def _transform(self, df: DataFrame) -> DataFrame:
        shared = df.sparkSession.sparkContext.broadcast(self.network)

        @F.pandas_udf("double")
        def predict(x: pd.Series) -> pd.Series:
            known = x[x.notna()]
            return pd.Series(nn.scores(shared.value, known), index=known.index, dtype="float64").reindex(x.index)

        return df.withColumn(self.getPredictionCol(), predict(_numbers(df, self.getFeaturesCol())))

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: DenseRegressorModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark = SparkSession.active()
        DefaultParamsWriter.saveMetadata(self.model, path, spark)
        nn.networks_frame(spark, {1: self.model.network}).write.parquet(os.path.join(path, "layers"))


class _ModelReader(MLReader):
    def load(self, path: str) -> DenseRegressorModel:
        spark = SparkSession.active()
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        model = DenseRegressorModel(nn.load_networks(spark.read.parquet(os.path.join(path, "layers")))[1])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
