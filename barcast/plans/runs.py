"""Jobs over the training logs: clean history, best epochs, leaderboards.

A run that stopped and resumed logs some epochs again under a higher
attempt; the latest attempt of each epoch is the one that counts. Runs with
NaN validation metrics diverged; NaN never counts as a best value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.operators.profiling import exact_quantiles
from barcast.sources.tables import latest_rows, read_table

HISTORY_COLUMNS = ("run_id", "epoch", "attempt", "loss", "rmse", "mae", "val_loss", "val_rmse", "val_mae", "logged_at")


def history(spark: SparkSession, root: str) -> DataFrame:
    """One row per (run_id, epoch): the latest attempt; repeated rows collapse."""
    return latest_rows(read_table(spark, root, "epoch_log"), ["run_id", "epoch"], "attempt").select(*HISTORY_COLUMNS)


HISTORY_CTE = """history AS (
  SELECT * FROM epoch_log QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY attempt DESC) = 1
)"""

HISTORY_SQL = "WITH " + HISTORY_CTE + "\nSELECT " + ", ".join(HISTORY_COLUMNS) + " FROM history"


def best_epochs(h: DataFrame) -> DataFrame:
    """Per run: the epoch with the lowest non-NaN val_rmse (earliest on ties) and its epoch count."""
    valid = F.when(~F.isnan("val_rmse"), F.col("val_rmse"))
    return (
        h.groupBy("run_id")
        .agg(
            F.min(valid).alias("val_rmse"),
            F.min_by("epoch", F.when(valid.isNotNull(), F.struct(valid, F.col("epoch")))).alias("epoch"),
            F.count_distinct("epoch").cast("int").alias("epochs"),
        )
        .where(F.col("val_rmse").isNotNull())
        .select("run_id", "epoch", "val_rmse", "epochs")
    )


def best_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """Each run's best epoch by validation RMSE, with the run's number of epochs."""
    return best_epochs(history(spark, root))


BEST_CTE = (
    HISTORY_CTE
    + """,
best AS (
  SELECT run_id, arg_min(epoch, (val_rmse, epoch)) FILTER (WHERE NOT isnan(val_rmse)) AS epoch,
         min(val_rmse) FILTER (WHERE NOT isnan(val_rmse)) AS val_rmse, count(DISTINCT epoch)::INTEGER AS epochs
  FROM history GROUP BY run_id
)"""
)

BEST_CHECKPOINTS_SQL = "WITH " + BEST_CTE + "\nSELECT run_id, epoch, val_rmse, epochs FROM best WHERE val_rmse IS NOT NULL"


def leaderboard(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """Top ``top`` runs per instrument by best validation RMSE (ties: smaller run_id)."""
    best = best_checkpoints(spark, root)
    runs = read_table(spark, root, "train_runs").select("run_id", "instrument_id", "hidden", "lag_order", "split_kind")
    ranked = best.join(runs, "run_id").withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("instrument_id").orderBy("val_rmse", "run_id")),
    )
    return ranked.where(F.col("rank") <= top).select(
        "instrument_id", "rank", "run_id", F.col("epoch").alias("best_epoch"),
        F.col("val_rmse").alias("best_val_rmse"), "hidden", "lag_order", "split_kind",
    )


LEADERBOARD_SQL = (
    "WITH " + BEST_CTE + """,
ranked AS (
  SELECT r.instrument_id, row_number() OVER (PARTITION BY r.instrument_id ORDER BY b.val_rmse, b.run_id)::INTEGER
         AS rank, b.run_id, b.epoch AS best_epoch, b.val_rmse AS best_val_rmse, r.hidden, r.lag_order, r.split_kind
  FROM best b JOIN train_runs r USING (run_id) WHERE b.val_rmse IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 3"""
)


def config_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per (hidden, lag_order, split_kind): runs, runs with history, diverged, median best."""
    h = history(spark, root)
    per_run = h.groupBy("run_id").agg(
        F.min(F.when(~F.isnan("val_rmse"), F.col("val_rmse"))).alias("best"),
        F.max(F.isnan("val_rmse").cast("int")).alias("diverged"),
    )
    runs = read_table(spark, root, "train_runs").select("run_id", "hidden", "lag_order", "split_kind")
    joined = runs.join(per_run, "run_id", "left")
    config = ["hidden", "lag_order", "split_kind"]
    counts = joined.groupBy(*config).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("diverged").alias("with_history"),
        F.count_if(F.col("diverged") == 1).alias("diverged"),
    )
    medians = exact_quantiles(joined, "best", config, (0.5,)).select(*config, F.col("q0").alias("median_best"))
    return counts.join(medians, config, "left")


CONFIG_COMPARISON_SQL = (
    "WITH " + HISTORY_CTE + """,
per_run AS (
  SELECT run_id, min(val_rmse) FILTER (WHERE NOT isnan(val_rmse)) AS best, bool_or(isnan(val_rmse)) AS diverged
  FROM history GROUP BY run_id
)
SELECT r.hidden, r.lag_order, r.split_kind, count(*)::BIGINT AS runs, count(p.run_id)::BIGINT AS with_history,
       count(*) FILTER (WHERE p.diverged)::BIGINT AS diverged, quantile_cont(p.best, 0.5) AS median_best
FROM train_runs r LEFT JOIN per_run p USING (run_id)
GROUP BY r.hidden, r.lag_order, r.split_kind"""
)
