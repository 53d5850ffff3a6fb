"""Indicator jobs: rolling ones against reference SQL, recursive ones against
plain-Python loops written straight from their definitions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from barcast.operators import indicators as ind
from barcast.plans import indicators as jobs
from tests.oracle import assert_matches_sql, assert_same_rows, duck, rows_of_spark

SQL_CASES = [
    (jobs.simple_averages, jobs.SIMPLE_AVERAGES_SQL),
    (jobs.volatility_bands, jobs.VOLATILITY_BANDS_SQL),
    (jobs.triangular_averages, jobs.TRIANGULAR_AVERAGES_SQL),
    (jobs.typical_prices, jobs.TYPICAL_PRICES_SQL),
    (jobs.rate_of_change, jobs.RATE_OF_CHANGE_SQL),
    (jobs.channel_index, jobs.CHANNEL_INDEX_SQL),
    (jobs.indicator_audit, jobs.INDICATOR_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


CLOSES = [100, 104, 101, 107, 103, 110, 106, 112]


def test_small_series_examples():
    c = np.array(CLOSES, dtype=float)
    e = ind.ema_series(c, 5)
    assert np.isnan(e[:4]).all()
    assert e[4:7] == pytest.approx([103, 105.333333, 105.555556], abs=1e-6)
    assert e[7] == pytest.approx(107.703704, abs=1e-6)


def _ema_loop(c, n):
    a = 2 / (n + 1)
    out = [None] * len(c)
    if len(c) >= n:
        out[n - 1] = sum(c[:n]) / n
        for t in range(n, len(c)):
            out[t] = a * c[t] + (1 - a) * out[t - 1]
    return out


def _kama_loop(c, n):
    out = [None] * len(c)
    if len(c) > n:
        k = c[n - 1]
        for t in range(n, len(c)):
            vol = sum(abs(c[i] - c[i - 1]) for i in range(t - n + 1, t + 1))
            er = abs(c[t] - c[t - n]) / vol if vol != 0 else 0.0
            sc = (er * (2 / 3 - 2 / 31) + 2 / 31) ** 2
            k = k + sc * (c[t] - k)
            out[t] = k
    return out


def _adx_loop(h, low, c, n=5):
    size = len(c)
    out = [None] * size
    if size < 2 * n:
        return out
    tr, pdm, mdm = [None] * size, [None] * size, [None] * size
    for t in range(1, size):
        tr[t] = max(h[t] - low[t], abs(h[t] - c[t - 1]), abs(low[t] - c[t - 1]))
        up, dn = h[t] - h[t - 1], low[t - 1] - low[t]
        pdm[t] = up if up > max(dn, 0) else 0.0
        mdm[t] = dn if dn > max(up, 0) else 0.0
    s = {}
    dx = [None] * size
    for t in range(n, size):
        for name, x in (("tr", tr), ("p", pdm), ("m", mdm)):
            s[name] = sum(x[1:n + 1]) if t == n else s[name] * (1 - 1 / n) + x[t]
        pdi = 100 * s["p"] / s["tr"] if s["tr"] else 0.0
        mdi = 100 * s["m"] / s["tr"] if s["tr"] else 0.0
        dx[t] = 100 * abs(pdi - mdi) / (pdi + mdi) if pdi + mdi else 0.0
    out[2 * n - 1] = sum(dx[n:2 * n]) / n
    for t in range(2 * n, size):
        out[t] = ((n - 1) * out[t - 1] + dx[t]) / n
    return out


def _series(root, required):
    con = duck(root)
    cond = " AND ".join(f"{c} IS NOT NULL" for c in required)
    rows = con.execute(
        "WITH bars AS (SELECT * FROM bar_feed QUALIFY row_number() OVER "
        "(PARTITION BY instrument_id, date ORDER BY loaded_at DESC) = 1) "
        f"SELECT instrument_id, date, high, low, close FROM bars WHERE {cond} ORDER BY instrument_id, date"
    ).fetchall()
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    return by


def _expected(by, fn):
    out = []
    for inst, rows in by.items():
        cols = fn([r[2] for r in rows], [r[3] for r in rows], [r[4] for r in rows])
        for i, r in enumerate(rows):
            out.append((inst, r[1], *[col[i] for col in cols]))
    return out


def _nulls(rows):
    return [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows]


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_exponential_averages_match_loop(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    by = _series(root, ["open", "high", "low", "close"])
    expected = _expected(by, lambda h, lo, c: [_ema_loop(c, n) for n in (5, 10, 15, 20)])
    assert_same_rows(_nulls(rows_of_spark(jobs.exponential_averages(spark, root))), expected)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_adaptive_averages_match_loop(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    by = _series(root, ["open", "high", "low", "close"])
    expected = _expected(by, lambda h, lo, c: [_kama_loop(c, n) for n in (10, 20, 30)])
    assert_same_rows(_nulls(rows_of_spark(jobs.adaptive_averages(spark, root))), expected)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_directional_index_matches_loop(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    by = _series(root, ["high", "low", "close"])
    expected = _expected(by, lambda h, lo, c: [_adx_loop(h, lo, c)])
    assert_same_rows(_nulls(rows_of_spark(jobs.directional_index(spark, root))), expected)


def test_hilbert_trendline_tracks_price(spark, sf001):
    rows = rows_of_spark(jobs.hilbert_trendline(spark, sf001))
    by = _series(sf001, ["open", "high", "low", "close"])
    assert len(rows) == sum(len(v) for v in by.values())
    closes = {(r[0], r[1]): r[4] for v in by.values() for r in v}
    values = [(closes[(i, d)], v) for i, d, v in rows if v is not None and not math.isnan(v)]
    assert values, "trendline never warmed up"
    for close, trend in values:
        assert abs(trend - close) / close < 0.2


def test_indicator_frame_agrees_with_single_jobs(spark, sf001):
    full = jobs.indicator_frame(spark, sf001)
    assert full.columns[:7] == ["instrument_id", "date", "open", "high", "low", "close", "volume"]
    assert len(full.columns) == 7 + 22
    joined = full.join(jobs.exponential_averages(spark, sf001).withColumnRenamed("ema10", "e10"),
                       ["instrument_id", "date"])
    bad = joined.where("NOT (ema10 <=> e10)").count()
    assert bad == 0


RECURSIVE_SQL = [
    (jobs.exponential_averages, jobs.EXPONENTIAL_AVERAGES_SQL),
    (jobs.adaptive_averages, jobs.ADAPTIVE_AVERAGES_SQL),
    (jobs.directional_index, jobs.DIRECTIONAL_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", RECURSIVE_SQL, ids=[c[0].__name__ for c in RECURSIVE_SQL])
@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_recursive_indicators_match_recursive_sql(spark, request, root_name, job, sql):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(job(spark, root), root, sql)


@pytest.mark.parametrize("job", [jobs.exponential_averages, jobs.directional_index], ids=["ema", "adx"])
def test_chunked_jobs_equal_default(spark, sf001, job):
    a = {(r[0], r[1]): tuple(r[2:]) for r in rows_of_spark(job(spark, sf001))}
    b = {(r[0], r[1]): tuple(r[2:]) for r in rows_of_spark(job(spark, sf001, chunked=True))}
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert (x is None and y is None) or y == pytest.approx(x, rel=1e-9, abs=1e-9)


def test_hilbert_trendline_in_pieces_equals_the_whole_series(spark):
    """Series that reach a task in pieces of 37 rows give the values of one pass."""
    rnd = np.random.default_rng(8)
    series = {k: 50 + np.cumsum(rnd.normal(size=n)) for k, n in ((1, 400), (2, 63), (3, 64), (None, 90))}
    rows = [(k, t, float(x), "x") for k, values in series.items() for t, x in enumerate(values)]
    df = spark.createDataFrame(rows, "instrument_id long, date long, close double, _key string").repartition(5)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        got = {(r[0], r[1]): r[2] for r in ind.ht_trendline(df).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(got) == len(rows)
    for k, values in series.items():
        whole = ind.ht_trendline_series(values)
        assert np.array_equal(whole, [np.nan if got[k, t] is None else got[k, t] for t in range(len(values))], equal_nan=True)
