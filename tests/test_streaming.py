"""Streaming jobs on small feeds built by the tests, landed in slices and
replayed with a stop and restart; results are compared with batch versions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.functions.columns import FEATURE_SOURCES
from barcast.operators.indicators import ema_series
from barcast.sources.tables import latest_bars
from barcast.streaming import bars as sb
from barcast.streaming import ticks as st

TICK_SCHEMA = ("msg_seq long, trade_id long, instrument_id long, ts timestamp, price double, size long, "
               "venue string, received_at timestamp")


def _land(df, landing, slices, order, prefix="slice"):
    """Write ``df`` as ``slices`` files of consecutive ``order`` ranges, in order."""
    key = F.unix_micros(order) if dict(df.dtypes)[order] == "timestamp" else F.col(order)
    keyed = df.withColumn("_k", key)
    lo, hi = keyed.agg(F.min("_k"), F.max("_k")).first()
    width = (hi - lo + 1) / slices
    for i in range(slices):
        part = keyed.where((F.col("_k") - lo >= i * width) & (F.col("_k") - lo < (i + 1) * width)).drop("_k")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"{prefix}_{i:04d}"))


def _ticks(spark):
    # Made-up feed: two instruments, repeated deliveries, corrections, a void trade and late messages.
    base = dt.datetime(2026, 1, 5, 9, 15)
    rows, seq = [], 0
    rng = np.random.default_rng(4)
    for k in range(300):
        seq += 1
        inst = 1 if k % 3 else 2
        ts = base + dt.timedelta(seconds=int(k * 7))
        arrive = ts + dt.timedelta(seconds=1 + (900 if k % 37 == 0 else 0))
        price = None if k % 53 == 0 else float(100 + rng.normal())
        rows.append((seq, 1000 + k, inst, ts, price, int(rng.integers(1, 50)), "exa", arrive))
        if k % 11 == 0:
            rows.append(rows[-1])
        if k % 13 == 0:
            seq += 1
            rows.append((seq, 1000 + k, inst, ts, float(101 + rng.normal()), 7, " EXA", arrive + dt.timedelta(seconds=30)))
    rows.sort(key=lambda r: (r[0], r[7]))
    return spark.createDataFrame(rows, TICK_SCHEMA)


def test_dedup_stream_restart_loses_nothing(spark):
    ticks = _ticks(spark)
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, table, ckpt = (os.path.join(work, x) for x in ("landing", "table", "ckpt"))
    lo, hi = ticks.agg(F.min("msg_seq"), F.max("msg_seq")).first()
    mid = (lo + hi) // 2
    _land(ticks.where(F.col("msg_seq") <= mid), landing, 3, "msg_seq")
    st.start_dedup(spark, f"{landing}/*", ticks.schema, table, ckpt).awaitTermination()
    _land(ticks.where(F.col("msg_seq") > mid), landing, 3, "msg_seq", prefix="slice_later")
    st.start_dedup(spark, f"{landing}/*", ticks.schema, table, ckpt).awaitTermination()
    out = spark.read.parquet(table)
    expected = ticks.dropDuplicates(["msg_seq"])
    assert out.count() == expected.count() == out.select("msg_seq").distinct().count()
    assert out.exceptAll(expected).count() == 0


def _bars(spark):
    # Made-up vendor deliveries: one instrument, a few revisions and a repeated delivery.
    base = dt.datetime(2026, 1, 5, 9, 15)
    rows = []
    close = 100.0
    for i in range(40):
        close += (-1) ** i * 0.5 + (i % 5) * 0.1
        d = base + dt.timedelta(minutes=5 * i)
        loaded = dt.datetime(2026, 1, 5, 16, 0) + dt.timedelta(minutes=i)
        vals = [close + 0.1, close + 0.3, close - 0.3, close]
        rows.append((7, d, *vals, 100 + i, *[close] * 19, loaded))
        if i in (5, 17):
            later = loaded + dt.timedelta(hours=3)
            rows.append((7, d, *vals[:3], close + 2.0, 100 + i, *[close] * 19, later))
        if i == 9:
            rows.append(rows[-1])
    cols = ", ".join(f"{c} double" for c in FEATURE_SOURCES[4:])
    schema = (f"instrument_id long, date timestamp_ntz, open double, high double, low double, close double, "
              f"volume long, {cols}, loaded_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_bar_merge_and_averages_match_batch(spark):
    feed = _bars(spark)
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, table, ind_table, ckpt = (os.path.join(work, x) for x in ("landing", "bars", "ind", "ckpt"))
    _land(feed, landing, 4, "loaded_at")
    sb.start_bar_merge(spark, f"{landing}/*", feed.schema, table, ckpt,
                       derived={ind_table: sb.short_averages}, files_per_batch=1).awaitTermination()
    current = sb.current_bars(spark, table).select(*feed.columns)
    expected = latest_bars(feed)
    assert current.exceptAll(expected).count() == 0 and expected.exceptAll(current).count() == 0
    rows = sorted(spark.read.parquet(ind_table).drop("part_day").collect(), key=lambda r: r["date"])
    closes = np.array([r["close"] for r in sorted(expected.collect(), key=lambda r: r["date"])])
    want = ema_series(closes, 5)
    assert len(rows) == len(closes)
    for r, e in zip(rows, want):
        assert (r["ema5"] is None and np.isnan(e)) or r["ema5"] == pytest.approx(e)


def test_stop_while_partitions_are_replaced_loses_no_row(spark, tmp_path, monkeypatch):
    from barcast.streaming import sinks

    table, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    day = dt.datetime(2026, 1, 5, 9)
    schema = "k long, v long, t timestamp_ntz"

    def merge(rows):
        sinks.upsert_latest(spark, spark.createDataFrame(rows, schema), table, staging, ["k"], "v", "t")

    merge([(1, 1, day), (2, 1, day)])
    copy = sinks._replace_partitions

    def dies(spark, schema, table, staging):
        # Stands for a job that dies after the old partition was deleted.
        empty = spark.createDataFrame([], schema)
        empty.write.mode("overwrite").partitionBy(sinks.PART).parquet(table)
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "_replace_partitions", dies)
    with pytest.raises(RuntimeError):
        merge([(3, 1, day)])
    monkeypatch.setattr(sinks, "_replace_partitions", copy)
    merge([(3, 1, day)])
    merge([(2, 5, day)])
    assert sorted((r.k, r.v) for r in sinks.read_table(spark, table).collect()) == [(1, 1), (2, 5), (3, 1)]


def test_late_revisions_count_once(spark, tmp_path):
    # Made-up deliveries: bar times in exchange time, deliveries in UTC; the session closes at 10:00 UTC.
    bar, next_bar = dt.datetime(2026, 1, 5, 9, 15), dt.datetime(2026, 1, 6, 9, 15)
    rows = [(1, 7, bar, dt.datetime(2026, 1, 5, 3, 50)), (2, 7, bar, dt.datetime(2026, 1, 5, 9, 59)), (3, 7, bar, dt.datetime(2026, 1, 5, 10, 0)),
            (4, 7, next_bar, dt.datetime(2026, 1, 6, 11, 0)), (3, 7, bar, dt.datetime(2026, 1, 5, 10, 0)),
            (5, 7, bar, dt.datetime(2026, 1, 6, 19, 0)), (6, 7, next_bar, dt.datetime(2026, 1, 6, 19, 30))]
    feed = spark.createDataFrame(rows, "delivery_seq long, instrument_id long, date timestamp_ntz, delivered_at timestamp")
    landing, tables, checkpoint = (str(tmp_path / x) for x in ("landing", "tables", "checkpoint"))
    for i, part in enumerate(("delivery_seq < 4", "delivery_seq >= 3")):
        feed.where(part).coalesce(1).write.parquet(f"{landing}/slice_{i}")
        sb.start_revision_counts(spark, f"{landing}/*", feed.schema, tables, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in sb.revision_counts(spark, tables).collect())
    assert got == [(7, dt.date(2026, 1, 5), 1, bar, 0), (7, dt.date(2026, 1, 7), 2, bar, 2)]
