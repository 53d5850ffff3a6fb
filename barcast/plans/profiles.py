"""Profiling and error-measurement jobs over the vendor bars.

Each job is one or two aggregations; wide aggregates are reshaped into one
row per column with ``inline``. Per-instrument results group by instrument,
which the frame is already clustered on, so they add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.columns import (
    FEATURE_SOURCES,
    INDICATORS,
    LAG_FEATURES,
    NUMERIC_BAR_COLUMNS,
    PRICES,
    TRACE_COLUMNS,
    lag_name,
)
from barcast.functions.metrics import pearson, regression_metrics
from barcast.operators import frame as fr
from barcast.operators import profiling as pf
from barcast.operators import splits as sp
from barcast.plans.frames import bars, frame
from barcast.sources.sql_parts import FRAME_CTE, LATEST_BARS_CTE, lag_select, present_all
from barcast.sources.storage import run_dir
from barcast.sources.tables import read_table


def bar_table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the bars as delivered ('raw') and as current bars ('bars')."""
    feed = read_table(spark, root, "bar_feed")
    width = len(feed.columns)
    counts = feed.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_distinct("instrument_id", "date").alias("bars"),
    )
    rows = [F.struct(F.lit(v).alias("view"), F.col(v).alias("rows"), F.lit(width).alias("columns"))
            for v in ("raw", "bars")]
    return counts.select(F.inline(F.array(*rows)))


BAR_TABLE_SHAPE_SQL = """
SELECT 'raw' AS view, count(*)::BIGINT AS rows, 30::INTEGER AS columns FROM bar_feed
UNION ALL
SELECT 'bars', count(*)::BIGINT, 30::INTEGER FROM (SELECT DISTINCT instrument_id, date FROM bar_feed)
"""


def bar_column_info(spark: SparkSession, root: str) -> DataFrame:
    """Position, type, present values and NaN count of each delivered column."""
    return pf.column_info(read_table(spark, root, "bar_feed"))


def _column_info_sql() -> str:
    types = {"instrument_id": "bigint", "date": "timestamp_ntz", "volume": "bigint", "loaded_at": "timestamp"}
    cols = ["instrument_id", "date", *PRICES, "volume", *INDICATORS, "loaded_at"]
    parts = []
    for i, c in enumerate(cols):
        t = types.get(c, "double")
        if t == "double":
            nn = f'count(*) FILTER (WHERE "{c}" IS NOT NULL AND NOT isnan("{c}"))'
            nan = f'count(*) FILTER (WHERE isnan("{c}"))'
        else:
            nn = f'count("{c}")'
            nan = "0"
        parts.append(
            f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, '{t}' AS data_type, "
            f"({nn})::BIGINT AS non_null, ({nan})::BIGINT AS nan_count FROM bar_feed"
        )
    return "\nUNION ALL\n".join(parts)


BAR_COLUMN_INFO_SQL = _column_info_sql()


def bar_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Exact summary statistics of every numeric column of the current bars."""
    return pf.describe(bars(spark, root, NUMERIC_BAR_COLUMNS), NUMERIC_BAR_COLUMNS, exact=True)


def bar_statistics_approx(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics with approximate quartiles (bounded memory per column)."""
    return pf.describe(bars(spark, root, NUMERIC_BAR_COLUMNS), NUMERIC_BAR_COLUMNS, exact=False)


def _describe_sql() -> str:
    parts = []
    for c in NUMERIC_BAR_COLUMNS:
        v = f'CASE WHEN "{c}" IS NOT NULL AND NOT isnan("{c}"::DOUBLE) THEN "{c}"::DOUBLE END'
        parts.append(
            f"SELECT '{c}' AS column_name, count({v})::BIGINT AS count, avg({v}) AS mean, "
            f"stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS q25, "
            f"quantile_cont({v}, 0.5) AS q50, quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM bars"
        )
    return "WITH " + LATEST_BARS_CTE + "\n" + "\nUNION ALL\n".join(parts)


BAR_STATISTICS_SQL = _describe_sql()


def lag_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of each of the 23 lags with the current close, all instruments pooled."""
    return pf.target_correlation(frame(spark, root), LAG_FEATURES).select("feature", "corr")


def _corr_sql(col: str, target: str = "close") -> str:
    return (f'CASE WHEN stddev_pop({target}) * stddev_pop("{col}") > 0 THEN '
            f'covar_pop({target}, "{col}") / (stddev_pop({target}) * stddev_pop("{col}")) END')


LAG_CORRELATIONS_SQL = (
    "WITH " + FRAME_CTE + "\n"
    + "\nUNION ALL\n".join(f"SELECT '{f}' AS feature, {_corr_sql(f)} AS corr FROM frame" for f in LAG_FEATURES)
)


def selected_lags(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Lags whose signed correlation with close is strictly above ``threshold``."""
    scores = pf.target_correlation(frame(spark, root), LAG_FEATURES)
    return pf.select_by_correlation(scores, threshold).select("feature", "position", "corr")


SELECTED_LAGS_SQL = (
    "WITH " + FRAME_CTE + ",\nscores AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, {i}::INTEGER AS position, {_corr_sql(f)} AS corr FROM frame"
        for i, f in enumerate(LAG_FEATURES))
    + "\n)\nSELECT * FROM scores WHERE corr > 0.7"
)


def lag_correlations_by_instrument(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Per instrument and lag: rows, correlation with close, and the selection."""
    scores = pf.target_correlation(frame(spark, root), LAG_FEATURES, by=["instrument_id"])
    return scores.select(
        "instrument_id", "feature", "rows", "corr",
        F.coalesce(F.col("corr") > threshold, F.lit(False)).alias("selected"),
    )


LAG_CORRELATIONS_BY_INSTRUMENT_SQL = (
    "WITH " + FRAME_CTE + ",\nscores AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT instrument_id, '{f}' AS feature, count(*)::BIGINT AS rows, {_corr_sql(f)} AS corr "
        f"FROM frame GROUP BY instrument_id" for f in LAG_FEATURES)
    + "\n)\nSELECT instrument_id, feature, rows, corr, coalesce(corr > 0.7, false) AS selected FROM scores"
)


def lag_leak(spark: SparkSession, root: str) -> DataFrame:
    """Previous-close correlation by time versus by close order, per instrument."""
    b = bars(spark, root, ["close"]).where(F.col("close").isNotNull())
    b = fr.add_lags(b, ["close"], ["date"], ["instrument_id"], prefix="time_")
    b = fr.add_lags(b, ["close"], [F.col("close").asc_nulls_first(), F.col("date")], ["instrument_id"],
                    prefix="value_")
    return b.groupBy("instrument_id").agg(
        F.count("time_close").alias("rows"),
        pearson("close", F.col("time_close")).alias("corr_time"),
        pearson("close", F.col("value_close")).alias("corr_value"),
    )


LAG_LEAK_SQL = (
    "WITH " + LATEST_BARS_CTE + """,
b AS (
  SELECT instrument_id, close,
         lag(close) OVER (PARTITION BY instrument_id ORDER BY date) AS prev_time,
         lag(close) OVER (PARTITION BY instrument_id ORDER BY close ASC NULLS FIRST, date) AS prev_value
  FROM bars WHERE close IS NOT NULL
)
SELECT instrument_id, count(prev_time)::BIGINT AS rows,
  CASE WHEN stddev_pop(close) FILTER (WHERE prev_time IS NOT NULL) * stddev_pop(prev_time) > 0 THEN
    covar_pop(close, prev_time) / (stddev_pop(close) FILTER (WHERE prev_time IS NOT NULL) * stddev_pop(prev_time)) END
    AS corr_time,
  CASE WHEN stddev_pop(close) FILTER (WHERE prev_value IS NOT NULL) * stddev_pop(prev_value) > 0 THEN
    covar_pop(close, prev_value) / (stddev_pop(close) FILTER (WHERE prev_value IS NOT NULL) * stddev_pop(prev_value)) END
    AS corr_value
FROM b GROUP BY instrument_id"""
)


def column_ranges_by_instrument(spark: SparkSession, root: str) -> DataFrame:
    """Minimum and maximum of close and each lag, per instrument, over its frame rows."""
    cols = ("close",) + LAG_FEATURES
    wide = frame(spark, root).groupBy("instrument_id").agg(
        *[F.min(c).alias(f"min__{c}") for c in cols], *[F.max(c).alias(f"max__{c}") for c in cols]
    )
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"min__{c}").alias("col_min"),
                     F.col(f"max__{c}").alias("col_max")) for c in cols]
    return wide.select("instrument_id", F.inline(F.array(*rows)))


COLUMN_RANGES_BY_INSTRUMENT_SQL = (
    "WITH " + FRAME_CTE + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT instrument_id, '{c}' AS column_name, min(\"{c}\") AS col_min, max(\"{c}\") AS col_max "
        f"FROM frame GROUP BY instrument_id" for c in ("close",) + LAG_FEATURES)
)


def _last_close_errors(spark: SparkSession, root: str, metrics) -> DataFrame:
    return regression_metrics(frame(spark, root), "close", "Lag_close", by=["instrument_id"], metrics=metrics)


def last_close_rmse(spark: SparkSession, root: str) -> DataFrame:
    """MSE and RMSE of predicting each close by the previous close, per instrument."""
    return _last_close_errors(spark, root, ["rows", "mse", "rmse"])


def last_close_mae(spark: SparkSession, root: str) -> DataFrame:
    """MAE of predicting each close by the previous close, per instrument."""
    return _last_close_errors(spark, root, ["rows", "mae"])


def last_close_r2(spark: SparkSession, root: str) -> DataFrame:
    """R squared of predicting each close by the previous close, per instrument."""
    return _last_close_errors(spark, root, ["rows", "r2"])


_ERR = "(close - Lag_close)"
_R2 = (f"CASE WHEN var_pop(close) > 0 THEN 1 - avg({_ERR} * {_ERR}) / var_pop(close) END")

LAST_CLOSE_RMSE_SQL = (
    "WITH " + FRAME_CTE + f"\nSELECT instrument_id, count(*)::BIGINT AS rows, avg({_ERR} * {_ERR}) AS mse, "
    f"sqrt(avg({_ERR} * {_ERR})) AS rmse FROM frame GROUP BY instrument_id"
)
LAST_CLOSE_MAE_SQL = (
    "WITH " + FRAME_CTE + f"\nSELECT instrument_id, count(*)::BIGINT AS rows, avg(abs{_ERR}) AS mae "
    "FROM frame GROUP BY instrument_id"
)
LAST_CLOSE_R2_SQL = (
    "WITH " + FRAME_CTE + f"\nSELECT instrument_id, count(*)::BIGINT AS rows, {_R2} AS r2 "
    "FROM frame GROUP BY instrument_id"
)


def last_close_baseline_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Error of the last-close forecast on each time-ordered 60/20/20 split, pooled."""
    split = sp.split_ordered_three(frame(spark, root))
    return regression_metrics(split, "close", "Lag_close", by=["split"], metrics=["rows", "rmse", "mae", "r2"])


def _baseline_by_split_sql() -> str:
    from barcast.plans.frames import THREE_WAY_SPLIT_CTE

    return (
        "WITH " + THREE_WAY_SPLIT_CTE + f"\nSELECT split, count(*)::BIGINT AS rows, "
        f"sqrt(avg({_ERR} * {_ERR})) AS rmse, avg(abs{_ERR}) AS mae, {_R2} AS r2 FROM split_frame GROUP BY split"
    )


LAST_CLOSE_BASELINE_BY_SPLIT_SQL = _baseline_by_split_sql()


def daily_trace(spark: SparkSession, root: str) -> DataFrame:
    """Per instrument, plotted column and local day: first, last, min, max, points."""
    return pf.series_trace(bars(spark, root, TRACE_COLUMNS), TRACE_COLUMNS)


DAILY_TRACE_SQL = (
    "WITH " + LATEST_BARS_CTE + ",\nlong AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT instrument_id, date, '{c}' AS column_name, \"{c}\" AS value FROM bars "
        f"WHERE \"{c}\" IS NOT NULL AND NOT isnan(\"{c}\")" for c in TRACE_COLUMNS)
    + """
)
SELECT instrument_id, column_name, CAST(date AS DATE) AS day,
       arg_min(value, date) AS first_value, arg_max(value, date) AS last_value,
       min(value) AS min_value, max(value) AS max_value, count(*)::BIGINT AS points
FROM long GROUP BY instrument_id, column_name, CAST(date AS DATE)"""
)

# The analysis lags every price and indicator, the oscillators included.
ANALYSIS_SOURCES = FEATURE_SOURCES + ("ADX5", "ROC5", "CCI5")


def analysis_correlations(spark: SparkSession, root: str, threshold: float = 0.7, out_dir: str | None = None):
    """The exploratory analysis: profile the bars, lag in time order, correlate, select.

    The profile (shape, column inventory, statistics and chart data) is
    written as Parquet under ``out_dir`` (default: a new folder under the
    shared checkpoint folder); the returned frame has one row per lag with
    its correlation with close and whether it passes ``threshold``.
    """
    current = bars(spark, root)
    out = out_dir or run_dir(spark, "analysis")
    profile = {
        "shape": bar_table_shape(spark, root),
        "columns": pf.column_info(fr.drop_columns(current, ["date", "volume"])),
        "statistics": pf.describe(current, NUMERIC_BAR_COLUMNS),
        "trace": pf.series_trace(current, TRACE_COLUMNS),
    }
    for name, df in profile.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    lagged = fr.lag_by_time(current, ANALYSIS_SOURCES)
    lags = [lag_name(c) for c in ANALYSIS_SOURCES]
    complete = fr.drop_incomplete(lagged.select("instrument_id", "date", "close", *lags), ["close", *lags])
    scores = pf.target_correlation(complete, lags)
    return scores.select(
        "feature", "corr", F.coalesce(F.col("corr") > threshold, F.lit(False)).alias("selected")
    )


ANALYSIS_CORRELATIONS_SQL = (
    "WITH " + LATEST_BARS_CTE + ",\nlagged AS (\n  SELECT instrument_id, date, close,\n    "
    + lag_select(ANALYSIS_SOURCES)
    + "\n  FROM bars WINDOW w AS (PARTITION BY instrument_id ORDER BY date)\n),\ncomplete AS (\n"
    + "  SELECT * FROM lagged WHERE " + present_all(("close",) + tuple(lag_name(c) for c in ANALYSIS_SOURCES))
    + "\n),\nscores AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{lag_name(c)}' AS feature, {_corr_sql(lag_name(c))} AS corr FROM complete" for c in ANALYSIS_SOURCES)
    + "\n)\nSELECT feature, corr, coalesce(corr > 0.7, false) AS selected FROM scores"
)
