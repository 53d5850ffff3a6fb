"""Readers for the input tables and the two reductions every job starts from.

Vendor bars arrive as deliveries: a bar can be delivered again later with
revised values, and a delivery can repeat. Trades arrive as feed messages: a
message can be delivered twice and a trade can be corrected by a later
message. ``latest_bars`` and ``current_trades`` turn both into their current
state with one aggregation each, so repeats are collapsed map-side before the
shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def latest_rows(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value.

    Rows equal in keys and order are copies, so the result is exact. The
    aggregation is partial: copies and older deliveries that meet in one
    input partition are merged before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_row")
    return (
        df.groupBy(*keys)
        .agg(latest)
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
        .select(*df.columns)
    )


def latest_bars(feed: DataFrame) -> DataFrame:
    """One row per (instrument_id, date): the delivery with the greatest loaded_at."""
    return latest_rows(feed, ["instrument_id", "date"], "loaded_at")


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    """Current vendor bars: the latest delivery of each bar."""
    return latest_bars(read_table(spark, root, "bar_feed"))


def current_trades(ticks: DataFrame) -> DataFrame:
    """One row per trade: its message with the highest msg_seq, bad prices dropped.

    A correction repeats the trade_id with a later msg_seq, so the highest
    msg_seq is the trade's state; if that state has no price the trade is
    void and dropped, even when an earlier message had one.
    """
    return latest_rows(ticks, ["trade_id"], "msg_seq").where(F.col("price").isNotNull())


def read_trades(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Current trades; ``columns`` prunes the scan before the reduction."""
    ticks = read_table(spark, root, "ticks")
    if columns is not None:
        keep = ["trade_id", "msg_seq", "price"]
        ticks = ticks.select(*keep, *[c for c in columns if c not in keep])
    return current_trades(ticks)
