"""Jobs over the raw trade feed: clean trades, bars, lateness and monitoring.

The feed repeats messages and corrects trades with later messages.
``current_trades`` reduces it to one row per trade with a partial
aggregation keyed by trade id (a fine-grained key, so no hot spot); bars
then aggregate by instrument and bucket, again partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.operators import trades as tr
from barcast.operators.profiling import chart_points
from barcast.sources.storage import run_dir
from barcast.sources.tables import read_table, read_trades

BAR_INPUTS = ["instrument_id", "ts", "size"]

CURRENT_TRADES_CTE = """current AS (
  SELECT * FROM ticks
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY msg_seq DESC) = 1
),
trades AS (SELECT * FROM current WHERE price IS NOT NULL)"""


def clean_trades(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One current row per trade, written as a clean trades table and read back.

    Repeats collapse, the highest msg_seq wins, void trades (no price) are
    dropped and venue codes are normalised.
    """
    cleaned = read_trades(spark, root).select(
        "trade_id", "msg_seq", "instrument_id", "ts", "price", "size", tr.normalised_venue().alias("venue")
    )
    path = f"{out_dir or run_dir(spark, 'clean_trades')}/trades"
    cleaned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CLEAN_TRADES_SQL = (
    "WITH " + CURRENT_TRADES_CTE + "\nSELECT trade_id, msg_seq, instrument_id, ts, price, size, "
    "upper(trim(venue)) AS venue FROM trades"
)


def five_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """5-minute OHLCV bars per instrument from current trades, buckets aligned in UTC."""
    return tr.ohlcv(read_trades(spark, root, BAR_INPUTS), tr.FIVE_MINUTES)


def _ohlcv_sql(seconds: int) -> str:
    us = seconds * 1_000_000
    return (
        "WITH " + CURRENT_TRADES_CTE + f""",
b AS (SELECT *, make_timestamp(epoch_us(ts) - (epoch_us(ts) % {us})) AS bucket_start FROM trades)
SELECT instrument_id, bucket_start,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close, sum(size)::BIGINT AS volume, count(*)::BIGINT AS trades
FROM b GROUP BY instrument_id, bucket_start"""
    )


FIVE_MINUTE_BARS_SQL = _ohlcv_sql(300)


def hourly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OHLCV bars per instrument from current trades, hours aligned in UTC."""
    return tr.ohlcv(read_trades(spark, root, BAR_INPUTS), tr.ONE_HOUR)


HOURLY_BARS_SQL = _ohlcv_sql(3600)


def equal_volume_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars that close after equal traded volume, so busy hours give more rows than quiet ones."""
    path = run_dir(spark, "volume_bars")
    read_trades(spark, root, BAR_INPUTS).write.parquet(path)
    return tr.volume_bars(spark.read.parquet(path))


EQUAL_VOLUME_BARS_SQL = (
    "WITH " + CURRENT_TRADES_CTE + """,
targets AS (
  SELECT instrument_id, greatest(1, (sum(size) + n - 1) // n) AS target
  FROM (SELECT *, (SELECT count(DISTINCT epoch_us(x.ts) // 300000000) FROM trades x WHERE x.instrument_id = t.instrument_id) AS n FROM trades t)
  GROUP BY instrument_id, n
),
placed AS (
  SELECT t.*, (coalesce(sum(size) OVER w, 0) // target)::BIGINT AS bar_no
  FROM trades t JOIN targets USING (instrument_id)
  WINDOW w AS (PARTITION BY instrument_id ORDER BY ts, trade_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT instrument_id, bar_no, min(ts) AS start_ts, max(ts) AS end_ts, arg_min(price, (ts, trade_id)) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, (ts, trade_id)) AS close, sum(size)::BIGINT AS volume, count(*)::BIGINT AS trades
FROM placed GROUP BY instrument_id, bar_no"""
)


def feed_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per instrument and UTC day: messages, late ones, corrections, worst delay.

    Messages are distinct msg_seq. The feed is clustered by trade id once:
    repeated deliveries collapse and each trade's first message is found in
    that partitioning, then the report aggregates by instrument and day.
    """
    ticks = read_table(spark, root, "ticks").repartition("trade_id")
    messages = ticks.groupBy("trade_id", "msg_seq").agg(
        F.first("instrument_id").alias("instrument_id"),
        F.first("ts").alias("ts"),
        F.first("received_at").alias("received_at"),
    )
    first_msg = F.min("msg_seq").over(Window.partitionBy("trade_id"))
    messages = messages.withColumn("is_correction", F.col("msg_seq") > first_msg)
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / tr.MICROS_PER_SECOND
    return messages.groupBy("instrument_id", tr.utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(tr.lateness(messages)).alias("late"),
        F.count_if("is_correction").alias("corrections"),
        F.max(delay).alias("max_delay_s"),
    )


FEED_LATENESS_SQL = """
WITH messages AS (
  SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY msg_seq ORDER BY received_at) = 1
),
m AS (
  SELECT *, msg_seq > min(msg_seq) OVER (PARTITION BY trade_id) AS is_correction,
         epoch_us(received_at) > epoch_us(ts) - (epoch_us(ts) % 300000000) + 300000000 + 600000000 AS is_late
  FROM messages
)
SELECT instrument_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE is_late)::BIGINT AS late, count(*) FILTER (WHERE is_correction)::BIGINT AS corrections,
       max((epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS max_delay_s
FROM m GROUP BY instrument_id, CAST(make_timestamp(epoch_us(ts)) AS DATE)
"""


def distinct_counts(spark: SparkSession, root: str, relative_error: float | None = None) -> DataFrame:
    """Per instrument and UTC day: rows, distinct trades and distinct messages.

    By default the distinct counts are exact. The feed is clustered by trade
    once, into more partitions the larger it is, and each partition reduces its
    trades and their messages to counts, so a task's memory does not grow with
    the feed. Repeats of a message are copies, so they meet in one partition.
    Spark's HyperLogLog keeps a dense register array per group, which misses by
    a few values on small groups; pass ``relative_error`` to use it anyway.
    """
    ticks = read_table(spark, root, "ticks")
    keys = ["instrument_id", "day"]
    ticks = ticks.select("instrument_id", tr.utc_day("ts").alias("day"), "trade_id", "msg_seq")
    if relative_error is not None:
        return ticks.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("trade_id", relative_error).alias("trades"),
            F.approx_count_distinct("msg_seq", relative_error).alias("messages"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * ticks.rdd.getNumPartitions())
    messages = ticks.repartition(tasks, "trade_id").groupBy(*keys, "trade_id", "msg_seq").agg(F.count(F.lit(1)).alias("rows"))
    trades = messages.groupBy(*keys, "trade_id").agg(F.sum("rows").alias("rows"), F.count("msg_seq").alias("messages"))
    return trades.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.count("trade_id").alias("trades"), F.sum("messages").alias("messages"))


DISTINCT_COUNTS_SQL = """
SELECT instrument_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, count(*)::BIGINT AS rows,
       count(DISTINCT trade_id)::BIGINT AS trades, count(DISTINCT msg_seq)::BIGINT AS messages
FROM ticks GROUP BY 1, 2
"""


def trade_size_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per instrument: current trades and approximate 50th, 90th and 99th size percentiles."""
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (
        read_trades(spark, root, ["instrument_id", "size"])
        .groupBy("instrument_id")
        .agg(F.count(F.lit(1)).alias("trades"), q.alias("q"))
        .select("instrument_id", "trades", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def price_chart(spark: SparkSession, root: str, width: int = 800) -> DataFrame:
    """Each instrument's whole trade history, reduced to the points that draw its price line."""
    return chart_points(read_trades(spark, root, ["instrument_id", "ts"]), width, "ts", "price", "trade_id")


PRICE_CHART_SQL = (
    "WITH " + CURRENT_TRADES_CTE + """,
placed AS (
  SELECT instrument_id, trade_id, ts, price,
         least(799, (800 * (epoch_us(ts) - min(epoch_us(ts)) OVER s))
                    // greatest(max(epoch_us(ts)) OVER s - min(epoch_us(ts)) OVER s, 1))::INTEGER AS pixel
  FROM trades WINDOW s AS (PARTITION BY instrument_id)
)
SELECT instrument_id, trade_id, pixel, ts, price FROM placed
WINDOW p AS (PARTITION BY instrument_id, pixel)
QUALIFY row_number() OVER (p ORDER BY ts, trade_id) = 1 OR row_number() OVER (p ORDER BY ts DESC, trade_id DESC) = 1
     OR row_number() OVER (p ORDER BY price, ts, trade_id) = 1 OR row_number() OVER (p ORDER BY price DESC, ts, trade_id) = 1"""
)
