"""Scaling and storage jobs: scalers, scaled frames, CSV exports, split folders.

Whole-table scalers are fitted with one aggregation and applied as
literals; per-instrument scalers are joined on the instrument. Jobs whose
purpose is to store something write under a fresh folder of the shared
checkpoint location and return what they read back.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler as SparkMinMaxScaler
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.columns import FEATURE_SOURCES, KEEP_LIST, LAG_FEATURES
from barcast.operators import frame as fr
from barcast.operators import scaling as sc
from barcast.operators import splits as sp
from barcast.plans.frames import THREE_WAY_SPLIT_CTE, bars, frame
from barcast.sources import stores as st
from barcast.sources.sql_parts import FRAME_CTE, LATEST_BARS_CTE, lag_select, present_all
from barcast.sources.storage import run_dir
from barcast.sources.tables import read_table

log = logging.getLogger(__name__)


# ----------------------------------------------------------------- scalers


def stored_scalers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit min-max scalers for the 23 lags and the close target; store and reload them.

    One aggregation fits all 24 columns; the stored table keeps each
    feature's input position next to its range.
    """
    fitted = sc.MinMaxScaler.fit(frame(spark, root), ["close", *LAG_FEATURES])
    features = sc.MinMaxScaler({c: fitted.ranges[c] for c in LAG_FEATURES})
    target = sc.MinMaxScaler({"close": fitted.ranges["close"]})
    table = features.to_frame(spark, "feature").unionByName(target.to_frame(spark, "target"))
    path = f"{out_dir or run_dir(spark, 'scalers')}/scalers"
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*sc.SCALER_COLUMNS)


STORED_SCALERS_SQL = (
    "WITH " + FRAME_CTE + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, 'feature' AS role, {i}::INTEGER AS position, min(\"{c}\") AS col_min, "
        f"max(\"{c}\") AS col_max FROM frame" for i, c in enumerate(LAG_FEATURES))
    + "\nUNION ALL\nSELECT 'close', 'target', 0::INTEGER, min(close), max(close) FROM frame"
)


def scaled_lag_features(spark: SparkSession, root: str) -> DataFrame:
    """The 23 lags scaled to [0, 1] by their range over all frame rows (0 if constant)."""
    f = frame(spark, root)
    scaler = sc.MinMaxScaler.fit(f, LAG_FEATURES)
    return scaler.transform(f.select("instrument_id", "date", *LAG_FEATURES))


def _scaled_sql(c: str, constant: str = "0.0") -> str:
    return (f"CASE WHEN max(\"{c}\") OVER () = min(\"{c}\") OVER () THEN {constant} ELSE "
            f"(\"{c}\" - min(\"{c}\") OVER ()) / (max(\"{c}\") OVER () - min(\"{c}\") OVER ()) END")


SCALED_LAG_FEATURES_SQL = (
    "WITH " + FRAME_CTE + "\nSELECT instrument_id, date, "
    + ", ".join(f"{_scaled_sql(c)} AS \"{c}\"" for c in LAG_FEATURES) + " FROM frame"
)


def scaled_target(spark: SparkSession, root: str) -> DataFrame:
    """close scaled to [0, 1] by its own range over all frame rows."""
    f = frame(spark, root)
    scaler = sc.MinMaxScaler.fit(f, ["close"])
    return f.select("instrument_id", "date", scaler.column("close").alias("target"))


SCALED_TARGET_SQL = "WITH " + FRAME_CTE + f"\nSELECT instrument_id, date, {_scaled_sql('close')} AS target FROM frame"


def scaling_round_trip(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """Scale each close with a stored target scaler and restore it to price units."""
    row = (read_table(spark, root, "model_inputs")
           .where((F.col("model_id") == model_id) & (F.col("role") == "target")).first())
    scaler = sc.MinMaxScaler({"close": (row["col_min"], row["col_max"])})
    b = bars(spark, root, ["close"]).where(F.col("close").isNotNull())
    out = b.select("instrument_id", "date", "close", scaler.column("close").alias("scaled"))
    return out.withColumn("restored", scaler.inverse("scaled", "close"))


SCALING_ROUND_TRIP_SQL = (
    "WITH " + LATEST_BARS_CTE + """,
t AS (SELECT col_min, col_max FROM model_inputs WHERE model_id = 1 AND role = 'target' LIMIT 1),
s AS (SELECT b.instrument_id, b.date, b.close, (b.close - t.col_min) / (t.col_max - t.col_min) AS scaled,
             t.col_min, t.col_max FROM bars b, t WHERE b.close IS NOT NULL)
SELECT instrument_id, date, close, scaled, scaled * (col_max - col_min) + col_min AS restored FROM s"""
)


def feature_stages_model(keep: list[str] | None = None) -> Pipeline:
    """The four feature stages as a Spark ML pipeline.

    Assemble close and scale it; assemble the kept columns and scale them.
    Spark ML's scaler maps a constant column to 0.5.
    """
    keep = keep or list(KEEP_LIST)
    return Pipeline(stages=[
        VectorAssembler(inputCols=["close"], outputCol="target_vector"),
        SparkMinMaxScaler(inputCol="target_vector", outputCol="target_scaled"),
        VectorAssembler(inputCols=keep, outputCol="kept_vector"),
        SparkMinMaxScaler(inputCol="kept_vector", outputCol="kept_scaled"),
    ])


def fitted_feature_stages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit the four stages on the frame, store the fitted model, apply the stored one."""
    f = frame(spark, root)
    path = f"{out_dir or run_dir(spark, 'feature_stages')}/model"
    feature_stages_model().fit(f).write().overwrite().save(path)
    model = PipelineModel.load(path)
    return model.transform(f).select(
        "instrument_id", "date",
        vector_to_array("kept_scaled").alias("scaled_features"),
        vector_to_array("target_scaled").alias("target_close"),
    )


FITTED_FEATURE_STAGES_SQL = (
    "WITH " + FRAME_CTE + "\nSELECT instrument_id, date, ["
    + ", ".join(_scaled_sql(c, "0.5") for c in KEEP_LIST)
    + f"] AS scaled_features, [{_scaled_sql('close', '0.5')}] AS target_close FROM frame"
)


# --------------------------------------------------------------- CSV files


def csv_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the supervised frame as CSV with a header and read it back by name."""
    f = frame(spark, root)
    path = f"{out_dir or run_dir(spark, 'csv')}/frame"
    st.write_csv(f, path)
    return st.read_csv(spark, path, f.schema)


CSV_ROUND_TRIP_SQL = "WITH " + FRAME_CTE + "\nSELECT * FROM frame"


def close_order_frame(spark: SparkSession, root: str) -> DataFrame:
    """Close-order frame: lags taken in order of close, complete rows only."""
    return fr.supervised_frame(bars(spark, root, FEATURE_SOURCES, by_series=False), by_value=True, chunked=True)


def close_order_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export the close-order frame as CSV with a header and read it back.

    Lagging in close order leaks the target: each row's lags come from the
    next-cheaper bar. The export exists to measure and reproduce that leak.
    """
    f = close_order_frame(spark, root)
    path = f"{out_dir or run_dir(spark, 'close_order_export')}/data"
    st.write_csv(f, path)
    return st.read_csv(spark, path, f.schema)


CLOSE_ORDER_CTE = (
    LATEST_BARS_CTE
    + """,
vlagged AS (
  SELECT instrument_id, date, close,
    """
    + lag_select(FEATURE_SOURCES)
    + """
  FROM bars
  WINDOW w AS (PARTITION BY instrument_id ORDER BY close ASC NULLS FIRST, date)
),
export AS (
  SELECT * FROM vlagged WHERE """
    + present_all(("close",) + LAG_FEATURES)
    + """
)"""
)

CLOSE_ORDER_EXPORT_SQL = "WITH " + CLOSE_ORDER_CTE + "\nSELECT * FROM export"


# ------------------------------------------------------------ split folders


def _split_rows(spark: SparkSession, root: str) -> DataFrame:
    split = sp.split_ordered_three(frame(spark, root))
    return fr.features_and_label(split, LAG_FEATURES, ids=("instrument_id", "date", "split")).select(
        "instrument_id", "date", "features", "label", "split")


def stored_splits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store features, label and 60/20/20 time split of every frame row, by split folder."""
    path = f"{out_dir or run_dir(spark, 'splits')}/splits"
    st.write_splits(_split_rows(spark, root), path)
    return spark.read.parquet(path).select("instrument_id", "date", "features", "label", "split")


SPLIT_ROWS_SQL = (
    "WITH " + THREE_WAY_SPLIT_CTE + "\nSELECT instrument_id, date, ["
    + ", ".join(f'"{c}"' for c in LAG_FEATURES) + "] AS features, close AS label, split FROM split_frame"
)


def stored_test_split(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store the split folders, then read back only the test rows."""
    path = f"{out_dir or run_dir(spark, 'splits')}/splits"
    st.write_splits(_split_rows(spark, root), path)
    return st.read_split(spark, path, "test").select("instrument_id", "date", "features", "label")


STORED_TEST_SPLIT_SQL = (
    "WITH " + THREE_WAY_SPLIT_CTE + "\nSELECT instrument_id, date, ["
    + ", ".join(f'"{c}"' for c in LAG_FEATURES) + "] AS features, close AS label FROM split_frame "
    "WHERE split = 'test'"
)


# ------------------------------------------------- close-order scaling and split


def close_order_scaled_split(spark: SparkSession, root: str) -> DataFrame:
    """Scale the exported close-order rows and split each instrument 80/20 by position.

    Min-max over all rows (0.5 for a constant column) of the 24 kept columns
    and of close; positions follow close order, ties by date. The split
    sizes and the vector width are logged.
    """
    rows = close_order_export(spark, root)
    scaler = sc.MinMaxScaler.fit(rows, list(KEEP_LIST), constant=0.5)
    scaled = rows.select(
        "instrument_id", "date", "close",
        F.array(*[scaler.column(c) for c in KEEP_LIST]).alias("scaled_features"),
        scaler.column("close").alias("target_close"),
    )
    out = sp.split_ordered(scaled, order_by=["close", "date"], chunked=True).drop("close")
    sizes = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    log.info("train size %s, test size %s, input width %d", sizes.get("train", 0), sizes.get("test", 0),
             len(KEEP_LIST))
    return out


CLOSE_ORDER_SCALED_SPLIT_SQL = (
    "WITH " + CLOSE_ORDER_CTE + """,
s AS (
  SELECT instrument_id, date, close, ["""
    + ", ".join(_scaled_sql(c, "0.5") for c in KEEP_LIST)
    + f"""] AS scaled_features, {_scaled_sql('close', '0.5')} AS target_close,
         row_number() OVER (PARTITION BY instrument_id ORDER BY close, date) AS pos,
         count(*) OVER (PARTITION BY instrument_id) AS n
  FROM export
)
SELECT instrument_id, date, scaled_features, target_close,
       CASE WHEN pos <= (8 * n) // 10 THEN 'train' ELSE 'test' END AS split FROM s"""
)


def prepared_training_data(spark: SparkSession, root: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Per instrument: scale label and 23 lags by the instrument's range, split at random.

    Uses the exported close-order rows. Ranges of 0 width scale to 0. The
    60/20/20 split has exact sizes and is repeatable for ``seed``. Splits
    are stored by split folder, scalers as (instrument_id, column, min, max).
    """
    rows = close_order_export(spark, root)
    cols = ["close", *LAG_FEATURES]
    stats = sc.fit_by_key(rows, cols, ["instrument_id"])
    scaled = sc.transform_by_key(rows, stats, cols, ["instrument_id"])
    split = sp.split_random(scaled, seed=seed)
    out = fr.features_and_label(split, LAG_FEATURES, ids=("instrument_id", "date", "split"))
    base = out_dir or run_dir(spark, "training_data")
    st.write_splits(out, f"{base}/splits")
    scalers = sc.long_stats(stats, LAG_FEATURES, ["instrument_id"], "feature").unionByName(
        sc.long_stats(stats, ["close"], ["instrument_id"], "target"))
    scalers.write.mode("overwrite").parquet(f"{base}/scalers")
    return spark.read.parquet(f"{base}/splits").select("instrument_id", "date", "features", "label", "split")
