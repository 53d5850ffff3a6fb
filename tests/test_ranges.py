"""Order across tasks: ranges of a long series give the same lags and splits as one window."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barcast.operators import frame as fr
from barcast.operators import splits as sp
from barcast.operators.ranges import with_ranges

BASE = dt.datetime(2026, 1, 5, 9, 15)
SCHEMA = "k long, date timestamp_ntz, close double, volume long"


@pytest.fixture(scope="module")
def series(spark):
    """Made-up bars: many tied closes, some missing or NaN, one long series and some short ones, one without a key."""
    closes = [None, float("nan"), 7.0, 7.0, 7.0, 7.0, 3.5, -1.0]
    rows = [(1, BASE + dt.timedelta(minutes=i), closes[i % 8] if i % 3 else float(i * 7919 % 500), i) for i in range(900)]
    rows += [(2, BASE, 4.0, 1), (None, BASE, 2.0, 2), (None, BASE + dt.timedelta(minutes=1), 1.0, 3)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def same_rows(a, b):
    return a.exceptAll(b.select(*a.columns)).count() == 0 and b.select(*a.columns).exceptAll(a).count() == 0


@pytest.mark.parametrize("keys", [["k"], []])
def test_lags_equal_one_window(series, keys):
    df = series if keys else series.where("k = 1")
    got = fr.add_lags_ranged(df, ["close", "volume"], ["close", "date"], keys, rows_per_range=40)
    want = fr.add_lags(df, ["close", "volume"], [F.col("close").asc_nulls_first(), "date"], keys)
    assert same_rows(want, got)


def test_ranges_follow_the_order_without_gaps(series):
    rows = with_ranges(series.where("k = 1"), ["close", "date"], ["k"], rows_per_range=40).groupBy("_range").agg(
        F.min("_order").alias("low"), F.max("_order").alias("high"), F.count("*").alias("n")).orderBy("_range")
    found = rows.withColumn("after", F.lead("low").over(fr.series_window([], ["_range"]))).collect()
    assert [r._range for r in found] == list(range(len(found))) and len(found) > 10
    assert max(r.n for r in found) < 200
    assert rows.withColumn("after", F.lead("low").over(fr.series_window([], ["_range"]))).where("high >= after").count() == 0


def test_one_key_many_repeated_rows(spark):
    df = spark.createDataFrame([(1, BASE, 5.0, 1)] * 300 + [(1, BASE, 6.0, 2)], SCHEMA)
    got = fr.add_lags_ranged(df, ["close"], ["close", "date"], ["k"], rows_per_range=20).where("volume = 2").first()
    assert got.Lag_close == 5.0


@pytest.mark.parametrize("keys", [["k"], []])
def test_ordered_split_equals_one_window(series, monkeypatch, keys):
    df = series if keys else series.where("k = 1")
    want = sp.split_ordered(df, ["close", "date"], keys)
    monkeypatch.setattr(sp, "positions_ranged", lambda d, order, k: fr.positions_ranged(d, order, k, rows_per_range=40))
    assert same_rows(want, sp.split_ordered(df, ["close", "date"], keys, chunked=True))


def test_long_series_is_lagged_by_many_tasks(spark, series):
    plan = fr.add_lags_ranged(series.where("k = 1"), ["close"], ["close", "date"], rows_per_range=40)
    text = plan._jdf.queryExecution().executedPlan().toString()
    lag = next(x for x in text.splitlines() if "Window" in x and "Lag_close" in x)
    assert "_chunk" in lag or "_range" in lag


@pytest.mark.parametrize("keys", [["k"], []])
def test_random_split_is_exact_and_ignores_partitioning(series, keys):
    df = series if keys else series.where("k = 1")
    split = sp.split_random(df, ["date"], keys)
    assert same_rows(split, sp.split_random(df.repartition(3, "volume"), ["date"], keys))
    sizes = {(r.k, r.split): r["count"] for r in split.groupBy("k", "split").count().collect()}
    for k, n in ((1, 900), (2, 1), (None, 2)) if keys else ((1, 900),):
        held = math.ceil(0.4 * n)
        test = math.ceil(held / 2)
        assert [sizes.get((k, s), 0) for s in ("train", "val", "test")] == [n - held, held - test, test]
    other = sp.split_random(df, ["date"], keys, seed=43)
    assert not same_rows(split, other)


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    for keys in (["k"], []):
        assert fr.add_lags_ranged(df, ["close"], ["close", "date"], keys).count() == 0
        assert sp.split_random(df, ["date"], keys).count() == 0
        assert sp.split_ordered(df, ["close", "date"], keys, chunked=True).count() == 0
