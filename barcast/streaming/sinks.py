"""Idempotent merge sinks for streaming jobs, on plain Parquet tables.

A streaming job hands each micro-batch to ``foreachBatch``; these helpers
merge it into a table partitioned by day. Only the day partitions the batch
touches are read and rewritten (dynamic partition overwrite), so a batch
costs the size of the days it changes, not of the table. The merged rows are
first written to a staging folder: that cuts the lineage to the partitions
being replaced and makes the final overwrite a plain copy.

Merging is idempotent: replaying a batch after a failure, before the stream
committed it, rewrites the same rows to the same result. A job can also die
while partitions are being replaced, when an old partition is gone and its new
rows are only in the staging folder. Every merge therefore first finishes a
replacement that was not marked as done.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.sources.tables import latest_rows

PART = "part_day"
DONE = "_COPIED"


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a sink table or staging folder with a known schema, so an empty one reads as empty."""
    return spark.read.schema(schema).parquet(path)


def _rewrite(spark: SparkSession, merged: DataFrame, table: str, staging: str) -> None:
    merged.write.mode("overwrite").parquet(staging)
    _replace_partitions(spark, merged.schema, table, staging)


def _replace_partitions(spark: SparkSession, schema, table: str, staging: str) -> None:
    """Copy complete staged partitions over those of the table, then mark the staging folder as done."""
    (_read(spark, staging, schema).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(table))
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{staging}/{DONE}")
    done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(done, True).close()


def finish_replacement(spark: SparkSession, schema, table: str, staging: str) -> None:
    """Repeat the last copy from ``staging`` if a job died in it.

    A staging folder without Spark's success marker was never complete, and then
    the table was not touched yet.
    """
    if table_exists(spark, f"{staging}/_SUCCESS") and not table_exists(spark, f"{staging}/{DONE}"):
        _replace_partitions(spark, schema, table, staging)


def _touched_days(df: DataFrame) -> list:
    """Day partitions a batch touches: one value per day, bounded by the batch's time span."""
    return [r[0] for r in df.select(PART).distinct().collect()]


def partition_of(col: str, granularity: str = "day"):
    """Partition value of a time column: its day, or its hour for busier tables."""
    if granularity == "hour":
        return F.date_format(F.col(col), "yyyy-MM-dd'T'HH")
    return F.to_date(F.col(col))


def upsert_latest(
    spark: SparkSession, batch: DataFrame, table: str, staging: str, keys: Sequence[str], order: str, day: str,
    granularity: str = "day",
) -> None:
    """Merge rows keyed by ``keys``: the row with the greatest ``order`` wins; repeats collapse.

    Rows are partitioned by the day (or hour) of ``day``; a key must always
    fall in the same partition.
    """
    updates = batch.withColumn(PART, partition_of(day, granularity))
    finish_replacement(spark, updates.schema, table, staging)
    days = _touched_days(updates)
    if not days:
        return
    if table_exists(spark, table):
        existing = _read(spark, table, updates.schema).where(F.col(PART).isin(days))
        updates = existing.unionByName(updates)
    _rewrite(spark, latest_rows(updates, list(keys), order), table, staging)


def replace_ranges(
    spark: SparkSession, rows: DataFrame, ranges: DataFrame, table: str, staging: str, key: str, time: str,
) -> None:
    """Replace, per ``key``, every stored row at or after its ``from_time`` by ``rows``.

    ``ranges`` has one row per key (``key``, ``from_time``): the earliest
    time whose derived values the batch may have changed. ``rows`` are the
    recomputed rows from that time on.
    """
    rows = rows.withColumn(PART, F.to_date(F.col(time)))
    finish_replacement(spark, rows.schema, table, staging)
    ranges = ranges.select(F.col(key).alias("_range_key"), F.col("from_time").alias("_range_from"))
    if table_exists(spark, table):
        stored = _read(spark, table, rows.schema)
        cond = (stored[key] == ranges["_range_key"]) & (stored[time] >= ranges["_range_from"])
        stale = stored.join(ranges, cond, "left_semi")
        days = sorted(set(_touched_days(rows)) | set(_touched_days(stale)))
        if not days:
            return
        kept = stored.where(F.col(PART).isin(days)).join(ranges, cond, "left_anti")
        merged = kept.unionByName(rows)
    else:
        merged = rows
    _rewrite(spark, merged, table, staging)


def read_partitions(spark: SparkSession, table: str, schema, parts: list) -> DataFrame:
    """The rows of the given partitions of a merged table (partition pruning)."""
    return _read(spark, table, schema).where(F.col(PART).isin(parts)).drop(PART)


def read_table(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """A merged table without its partition column.

    A table no batch has written yet reads as empty with ``schema``.
    """
    if schema is None:
        return spark.read.parquet(table).drop(PART)
    empty = spark.createDataFrame([], schema)
    if not table_exists(spark, table):
        return empty
    return _read(spark, table, empty.withColumn(PART, F.lit(None).cast("date")).schema).drop(PART)
