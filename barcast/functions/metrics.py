"""Regression error metrics as aggregate expressions.

All metrics are built-in aggregates, so they run partially on each input
partition and finish after a small shuffle (or none, for whole-table
results). R squared is the true coefficient 1 - SSE / SST, which can be
negative; it is NULL when the labels have no variance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def squared_error(label: str, prediction: str) -> Column:
    return F.pow(F.col(label) - F.col(prediction), 2)


def mse(label: str, prediction: str) -> Column:
    return F.avg(squared_error(label, prediction))


def rmse(label: str, prediction: str) -> Column:
    return F.sqrt(mse(label, prediction))


def mae(label: str, prediction: str) -> Column:
    return F.avg(F.abs(F.col(label) - F.col(prediction)))


def r2(label: str, prediction: str) -> Column:
    """1 - SSE / SST with SST around the label mean; NULL when SST is 0."""
    return F.lit(1.0) - F.try_divide(mse(label, prediction), F.var_pop(F.col(label)))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both sides are present.

    NULL when either side has zero variance or there are no such rows.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    denom = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(denom > 0, F.try_divide(F.covar_pop(x, y), denom))


def regression_metrics(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    metrics: Sequence[str] = ("rows", "mse", "rmse", "mae", "r2"),
) -> DataFrame:
    """Rows, MSE, RMSE, MAE and R squared of ``prediction`` against ``label``, per ``by``."""
    exprs = {
        "rows": F.count(F.lit(1)),
        "mse": mse(label, prediction),
        "rmse": rmse(label, prediction),
        "mae": mae(label, prediction),
        "r2": r2(label, prediction),
    }
    agg = [exprs[m].alias(m) for m in metrics]
    return df.groupBy(*by).agg(*agg) if by else df.agg(*agg)
