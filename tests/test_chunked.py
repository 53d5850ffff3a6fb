"""Chunked lags and positions equal their single-window versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barcast.functions.columns import FEATURE_SOURCES
from barcast.operators import frame as fr
from barcast.operators import splits as sp
from barcast.plans.frames import bars


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_chunked_frame_equals_global(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    b = bars(spark, root, FEATURE_SOURCES)
    one = fr.supervised_frame(b)
    chunked = fr.supervised_frame(b, chunked=True)
    assert one.count() == chunked.count()
    assert one.exceptAll(chunked.select(*one.columns)).count() == 0


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_chunked_splits_equal_global(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    f = fr.supervised_frame(bars(spark, root, FEATURE_SOURCES))
    for split in (sp.split_ordered, sp.split_ordered_three):
        a = split(f).select("instrument_id", "date", "split")
        b = split(f, chunked=True).select("instrument_id", "date", "split")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_chunk_carry_skips_empty_days(spark):
    # Made-up series with an empty day between two trading days.
    rows = [(1, dt.datetime(2026, 1, 5, 15, 25), 1.0), (1, dt.datetime(2026, 1, 7, 9, 15), 2.0),
            (1, dt.datetime(2026, 1, 7, 9, 20), 3.0), (2, dt.datetime(2026, 1, 6, 9, 15), 9.0)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, v double")
    got = {(r.k, r.t): r.Lag_v for r in fr.add_lags_chunked(df, ["v"], "t", ["k"]).collect()}
    assert got == {(1, dt.datetime(2026, 1, 5, 15, 25)): None, (1, dt.datetime(2026, 1, 7, 9, 15)): 1.0,
                   (1, dt.datetime(2026, 1, 7, 9, 20)): 2.0, (2, dt.datetime(2026, 1, 6, 9, 15)): None}


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_chunked_ema_equals_sequential(spark, request, root_name):
    from barcast.operators.recurrence import ema_chunked
    from barcast.plans.indicators import exponential_averages, priced_bars

    root = request.getfixturevalue(root_name)
    b = priced_bars(spark, root).select("instrument_id", "date", "close")
    seq = {(r.instrument_id, r.date): r for r in exponential_averages(spark, root).collect()}
    for n in (5, 20):
        got = {(r.instrument_id, r.date): r[f"ema{n}"] for r in ema_chunked(b, n).collect()}
        assert got.keys() == seq.keys()
        for k, v in got.items():
            want = seq[k][f"ema{n}"]
            assert (v is None and want is None) or v == pytest.approx(want, rel=1e-9)


def test_linear_recurrence_matches_loop(spark):
    from barcast.operators.recurrence import linear_recurrence

    # Made-up coefficients over three days, including an empty day.
    rows, y, want = [], 0.0, {}
    days = [dt.datetime(2026, 1, 5, 9, 15), dt.datetime(2026, 1, 6, 9, 15), dt.datetime(2026, 1, 8, 9, 15)]
    for d0 in days:
        for i in range(7):
            t = d0 + dt.timedelta(minutes=5 * i)
            a, b = 0.5 + 0.05 * i, float(i - 3)
            y = a * y + b
            rows.append((1, t, a, b))
            want[t] = y
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, a double, b double")
    got = {r.t: r.y for r in linear_recurrence(df, F.col("a"), F.col("b"), "t", ["k"]).collect()}
    assert got.keys() == want.keys()
    for t in want:
        assert got[t] == pytest.approx(want[t], rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_chunked_kama_equals_sequential(spark, request, root_name):
    from barcast.operators.recurrence import kama_chunked
    from barcast.plans.indicators import adaptive_averages, priced_bars

    root = request.getfixturevalue(root_name)
    b = priced_bars(spark, root).select("instrument_id", "date", "close")
    seq = {(r.instrument_id, r.date): r for r in adaptive_averages(spark, root).collect()}
    for n in (10, 30):
        got = {(r.instrument_id, r.date): r[f"KAMA{n}"] for r in kama_chunked(b, n).collect()}
        assert got.keys() == seq.keys()
        for k, v in got.items():
            want = seq[k][f"KAMA{n}"]
            assert (v is None and want is None) or v == pytest.approx(want, rel=1e-9)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_chunked_adx_equals_sequential(spark, request, root_name):
    from barcast.operators import indicators as ind
    from barcast.operators.recurrence import adx_chunked
    from barcast.plans.frames import bars as current_bars
    from barcast.plans.indicators import directional_index

    root = request.getfixturevalue(root_name)
    b = ind.priced(current_bars(spark, root, ("high", "low", "close")), ("high", "low", "close")).select(
        "instrument_id", "date", "high", "low", "close")
    seq = {(r.instrument_id, r.date): r.ADX5 for r in directional_index(spark, root).collect()}
    got = {(r.instrument_id, r.date): r.ADX5 for r in adx_chunked(b).collect()}
    assert got.keys() == seq.keys()
    for k, v in got.items():
        assert (v is None and seq[k] is None) or v == pytest.approx(seq[k], rel=1e-9, abs=1e-9)
