"""Streaming jobs over the trade feed.

The feed is a stream of Parquet files of ticks, landed in arrival order.
``received_at`` is each message's arrival time, so it never runs backwards
in the stream; it is the event time for watermarks. Both jobs keep their
progress and state in a checkpoint folder, so a stopped job restarts where
it left off, and both sinks are exactly-once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from barcast.operators import trades as tr
from barcast.sources.tables import latest_rows
from barcast.streaming import sinks

BAR_SCHEMA = (
    "instrument_id long, bucket_start timestamp, open double, high double, low double, close double, "
    "volume long, trades long"
)
TRADE_STATE_SCHEMA = "trade_ids array<long>, msg_seqs array<long>, ts_us array<long>, prices array<double>, " \
                     "sizes array<long>, deadline_ms long"
TRADE_COLUMNS = ["trade_id", "msg_seq", "ts_us", "price", "size"]


def tick_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_dedup(
    spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str, delay: str = "1 hour",
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append each distinct feed message to ``table`` exactly once.

    A repeated delivery is an identical row, so it carries the same arrival
    time; deduplication by msg_seq therefore only needs to remember a
    message until the watermark on received_at passes it plus ``delay``,
    which bounds the state. Corrections have new msg_seq and are kept.
    """
    ticks = tick_stream(spark, source, schema, files_per_batch)
    deduped = ticks.withWatermark("received_at", delay).dropDuplicatesWithinWatermark(["msg_seq"])
    writer = deduped.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.outputMode("append").start()


def _bucket_bars(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep each trade's latest counted message for one (instrument, bucket); emit its bar.

    A bucket holds few trades, so the state is merged with plain dicts
    rather than DataFrame operations, which cost more per call than the
    work itself.
    """
    instrument_id, bucket_us = key
    if state.hasTimedOut:
        state.remove()
        return
    latest: dict[int, tuple] = {}
    deadline = None
    if state.exists:
        ids, seqs, ts_us, prices, sizes, deadline = state.get
        latest = {t: (q, u, p, z) for t, q, u, p, z in zip(ids, seqs, ts_us, prices, sizes)}
    for f in frames:
        if not len(f):
            continue
        deadline = int(f["deadline_ms"].iat[0])
        cols = [f[c].tolist() for c in TRADE_COLUMNS]
        for t, q, u, p, z in zip(*cols):
            if t not in latest or q > latest[t][0]:
                latest[t] = (q, u, None if p != p else p, z)
    ids = list(latest)
    state.update((ids, [latest[t][0] for t in ids], [latest[t][1] for t in ids], [latest[t][2] for t in ids],
                  [latest[t][3] for t in ids], deadline))
    state.setTimeoutTimestamp(deadline + 1)
    live = sorted((u, t, p, z) for t, (q, u, p, z) in latest.items() if p is not None)
    bar = {"instrument_id": [instrument_id], "bucket_us": [bucket_us], "open": [None], "high": [None],
           "low": [None], "close": [None], "volume": [None], "trades": [len(live)]}
    if live:
        prices = [p for _, _, p, _ in live]
        bar.update(open=[prices[0]], high=[max(prices)], low=[min(prices)], close=[prices[-1]],
                   volume=[sum(z for *_, z in live)])
    yield pd.DataFrame(bar)


def start_stream_bars(
    spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str, allowance_seconds: int = 600,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """5-minute bars from the tick stream, corrections applied, late messages dropped.

    A message counts only when it arrives within ``allowance_seconds`` after
    its bucket ends. Each micro-batch keeps every trade's latest counted
    message in a trade-state table (hour partitions; only the hours the
    batch touches are rewritten), then recomputes the bars of the buckets it
    touched from that table with the batch bar aggregate, and merges them
    into ``table``. A correction never moves a trade to another bucket, so
    untouched buckets never change. A bucket left with only void trades is
    kept as an empty marker and hidden by ``stream_bars_table``. Everything
    runs in the JVM; offsets are checkpointed and both merges are
    idempotent, so a replayed batch changes nothing.
    """
    ticks = tick_stream(spark, source, schema, files_per_batch)
    counted = ticks.where(~tr.lateness(ticks, allowance_seconds)).select(
        "instrument_id", "trade_id", "msg_seq", "ts", "price", "size",
        tr.bucket_start("ts", tr.FIVE_MINUTES).alias("bucket_start"))
    trades_table = f"{table}-trades"
    keys = ["instrument_id", "bucket_start"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = latest_rows(batch, ["trade_id"], "msg_seq").persist()
        try:
            sinks.upsert_latest(spark, latest, trades_table, f"{checkpoint}-staging/trades", ["trade_id"], "msg_seq",
                                "bucket_start", granularity="hour")
            touched = latest.select(*keys).distinct()
            hours = [r[0] for r in latest.select(sinks.partition_of("bucket_start", "hour")).distinct().collect()]
            current = sinks.read_partitions(spark, trades_table, latest.withColumn(sinks.PART, F.lit("")).schema,
                                            hours).join(touched, keys, "left_semi")
            live = tr.ohlcv(current.where(F.col("price").isNotNull()), tr.FIVE_MINUTES)
            bars = touched.join(live, keys, "left").fillna({"trades": 0}).withColumn("_batch", F.lit(batch_id))
            sinks.upsert_latest(spark, bars, table, f"{checkpoint}-staging/bars", keys, "_batch", "bucket_start")
        finally:
            latest.unpersist()

    writer = counted.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_stream_bars_stateful(
    spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str, allowance_seconds: int = 600,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """The same bars with the trade state in the stream's state store.

    A message counts only when it arrives within ``allowance_seconds`` after
    its bucket ends. State is kept per (instrument, bucket): each trade's
    latest counted message. Every batch emits the current bar of the buckets
    it touched and merges it into ``table``; a bucket's state is dropped
    once the watermark passes its deadline, after which no message can
    count for it. This calls Python once per touched bucket and batch, which
    costs more than the table-based ``start_stream_bars`` on small buckets.
    """
    ticks = tick_stream(spark, source, schema, files_per_batch)
    bucket_us = F.unix_micros(tr.bucket_start("ts", tr.FIVE_MINUTES))
    # Keys and values are plain numbers: the per-group cost of the pandas
    # state operator grows with timestamp columns to convert.
    counted = ticks.where(~tr.lateness(ticks, allowance_seconds)).select(
        "instrument_id", "trade_id", "msg_seq", "price", "size", "received_at",
        bucket_us.alias("bucket_us"),
        F.unix_micros("ts").alias("ts_us"),
        ((bucket_us / 1000).cast("long") + (tr.FIVE_MINUTES + allowance_seconds) * 1000).alias("deadline_ms"),
    )
    state_out = BAR_SCHEMA.replace("bucket_start timestamp", "bucket_us long")
    bars = (counted.withWatermark("received_at", "1 minute")
            .groupBy("instrument_id", "bucket_us")
            .applyInPandasWithState(_bucket_bars, state_out, TRADE_STATE_SCHEMA, "update",
                                    GroupStateTimeout.EventTimeTimeout)
            .withColumn("bucket_start", F.timestamp_micros("bucket_us")).drop("bucket_us"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert_latest(spark, batch.withColumn("_batch", F.lit(batch_id)), table, f"{checkpoint}-staging",
                            ["instrument_id", "bucket_start"], "_batch", "bucket_start")

    writer = bars.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_bars_table(spark: SparkSession, table: str) -> DataFrame:
    """The bars table without bookkeeping columns and without void buckets."""
    return sinks.read_table(spark, table).where(F.col("trades") > 0).drop("_batch")
