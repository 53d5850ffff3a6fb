"""Summary statistics over data that grows by days, without rereading earlier days.

Each day is stored as one small row per column: counts, moments, range and a
quantile sketch. All of them merge, so the statistics over any number of days
come from those rows alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCHEMA = ("day date, column_name string, n long, mean double, squares double, low double, high double, "
          "sketch binary, outside long")

# Keeps the rank error of a merged sketch well below one percent.
SKETCH_SIZE = 1000


def stored_days(spark: SparkSession, table: str) -> DataFrame:
    """The stored daily summaries; a table that nothing has written yet reads as empty."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(table)


def add_days(rows: DataFrame, cols: Sequence[str], table: str) -> None:
    """Summarise the days of ``rows`` (column ``day``) that come after the last stored one, and store them.

    NULL and NaN values are skipped. Only the new days' rows are read: twice,
    because counting values outside the earlier range needs that range first.
    A day stays as it was stored, so adding it again changes nothing.
    """
    earlier = stored_days(rows.sparkSession, table)
    last = earlier.agg(F.max("day")).first()[0]
    if last is not None:
        rows = rows.where(F.col("day") > F.lit(last))
    values = rows.select("day", *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        "day", list(cols), "column_name", "value").where("value IS NOT NULL AND NOT isnan(value)")
    days = values.groupBy("day", "column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), (F.var_pop("value") * F.count("value")).alias("squares"),
        F.min("value").alias("low"), F.max("value").alias("high"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
    ranges = earlier.select("day", "column_name", "low", "high").unionByName(days.select("day", "column_name", "low", "high"))
    before = Window.partitionBy("column_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = ranges.select("day", "column_name", F.min("low").over(before).alias("least"), F.max("high").over(before).alias("most"))
    outside = values.join(known, ["day", "column_name"]).groupBy("day", "column_name").agg(
        F.count_if(F.expr("value < least OR value > most")).alias("outside"))
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    days.join(outside, ["day", "column_name"]).select(*names).write.mode("append").parquet(table)


def profile_by_day(spark: SparkSession, table: str) -> DataFrame:
    """Statistics over each stored day and all days before it, one row per day and column.

    Returns ``day, column_name, count, mean, std, min, q25, q50, q75, max,
    outside``. Quartiles are values of the column with a small rank error; the
    rest is exact. A column without values on a day keeps its statistics of the day before.
    """
    stored = stored_days(spark, table)
    grid = stored.select("day").distinct().join(stored.groupBy("column_name").agg(F.min("day").alias("since")), F.expr("day >= since"))
    one = Window.partitionBy("column_name").orderBy("day")
    every = one.rowsBetween(Window.unboundedPreceding, 0)
    # Moments are taken around the first day's mean, which avoids differences of large sums.
    shifted = grid.join(stored, ["day", "column_name"], "left").withColumn("base", F.first("mean").over(every)).withColumn(
        "shift", F.col("mean") - F.col("base"))
    total = F.sum("n").over(every)
    merged = shifted.select(
        "day", "column_name", "base", total.alias("count"), (F.sum(F.expr("n * shift")).over(every) / total).alias("shift"),
        F.sum(F.expr("squares + n * shift * shift")).over(every).alias("squares"), F.min("low").over(every).alias("min"),
        F.max("high").over(every).alias("max"), F.kll_merge_agg_double("sketch").over(every).alias("sketch"),
        F.coalesce("outside", F.lit(0)).alias("outside"))
    spread = F.greatest(F.expr("squares - count * shift * shift"), F.lit(0.0))
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(f"q{int(100 * p)}") for p in (0.25, 0.5, 0.75)]
    return merged.select(
        "day", "column_name", "count", (F.col("base") + F.col("shift")).alias("mean"),
        F.when(F.col("count") > 1, F.sqrt(F.try_divide(spread, F.col("count") - 1))).alias("std"), "min", *quartiles, "max", "outside")
