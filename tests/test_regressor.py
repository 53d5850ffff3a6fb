"""The dense network as a pipeline stage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from barcast.operators.regressor import DenseRegressor


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows with a nearly linear target."""
    x = np.random.default_rng(3).uniform(0, 100, (600, 2))
    data = [(i, float(a), float(b), float(0.02 * a - 0.01 * b)) for i, (a, b) in enumerate(x)]
    return spark.createDataFrame(data, "id long, a double, b double, label double").cache()


def stages(**params):
    return [VectorAssembler(inputCols=["a", "b"], outputCol="raw"), MinMaxScaler(inputCol="raw", outputCol="features"),
            DenseRegressor(hidden=[16, 8], maxIter=25, stepSize=0.01, **params)]


def test_saved_pipeline_predicts_the_same(spark, rows, tmp_path):
    fitted = Pipeline(stages=stages()).fit(rows)
    fitted.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    before, after = ([r.prediction for r in m.transform(rows).orderBy("id").collect()] for m in (fitted, loaded))
    assert before == after
    errors = [r.prediction - r.label for r in loaded.transform(rows).collect()]
    assert np.sqrt(np.mean(np.square(errors))) < 0.2 * np.std([r.label for r in rows.collect()])
    assert loaded.stages[-1].getOrDefault("hidden") == [16, 8] and len(fitted.stages[-1].history) == 25


def test_unfitted_pipeline_is_saved_with_its_settings(rows, tmp_path):
    Pipeline(stages=stages(seed=5)).save(str(tmp_path / "plan"))
    assert Pipeline.load(str(tmp_path / "plan")).getStages()[-1].getSeed() == 5


def test_missing_values(spark):
    data = [([1.0, 2.0], [1.0]), ([None, 1.0], [1.0]), (None, [2.0]), ([float("nan"), 1.0], [0.0]), ([0.0, 1.0], None), ([2.0, 1.0], [0.5])]
    df = spark.createDataFrame(data, "features array<double>, label array<double>")
    model = DenseRegressor(hidden=[4], maxIter=1).fit(df)
    got = [(r.features, r.prediction is None) for r in model.transform(df).collect()]
    assert [missing for _, missing in got] == [False, True, True, True, False, False]
    with pytest.raises(ValueError):
        DenseRegressor().fit(df.limit(0))
