"""Technical indicators computed from bars, per instrument in date order.

Rolling indicators (simple averages, bands, triangular averages, rate of
change, commodity channel index, typical price) are window expressions:
they stay in the JVM, share one sort per instrument and need no Python.

Recursive indicators (exponential and adaptive averages, the directional
index and the Hilbert trendline) depend on their own previous value, which
no window frame can express. They run in one grouped pandas pass per
instrument, on the rows Spark has already clustered by instrument. Each
instrument's series is bounded by the trading calendar (one bar per five
minutes of session time), so a group always fits in a task's memory.

Indices ``t`` count an instrument's bars from 0 in date order, whatever the
time gap between them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from barcast.functions.columns import all_present

SMA_PERIODS = (5, 10, 15, 20)
EMA_PERIODS = (5, 10, 15, 20)
TRIMA_PERIODS = (5, 10, 20)
KAMA_PERIODS = (10, 20, 30)
KAMA_FAST, KAMA_SLOW = 2, 30
ADX_PERIOD = 5
ROC_PERIOD = 5
CCI_PERIOD = 5
BAND_PERIOD, BAND_WIDTH = 20, 2.0


def _w(keys: Sequence[str], time: str) -> Window:
    return Window.partitionBy(*keys).orderBy(time)


def _rows(keys, time, n: int) -> Window:
    return _w(keys, time).rowsBetween(-(n - 1), 0)


def priced(bars: DataFrame, required: Sequence[str] = ("open", "high", "low", "close")) -> DataFrame:
    """Bars whose ``required`` prices are all present (not NULL, not NaN)."""
    return bars.where(all_present(bars, required))


def with_index(df: DataFrame, keys=("instrument_id",), time="date") -> DataFrame:
    """Add ``t``: the 0-based position of each bar in its instrument's date order."""
    return df.withColumn("t", F.row_number().over(_w(keys, time)) - 1)


def rolling_mean(col: str | Column, n: int, keys, time) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(c).over(_rows(keys, time, n))


def sma(df: DataFrame, periods=SMA_PERIODS, price="close", keys=("instrument_id",), time="date") -> DataFrame:
    """``sma<n>``: mean of the last n closes, NULL for t < n - 1. Needs ``t``."""
    return df.withColumns(
        {f"sma{n}": F.when(F.col("t") >= n - 1, rolling_mean(price, n, keys, time)) for n in periods}
    )


def bollinger(df: DataFrame, n=BAND_PERIOD, k=BAND_WIDTH, price="close", keys=("instrument_id",), time="date"):
    """Bands: mean of the last n closes plus and minus k population deviations."""
    w = _rows(keys, time, n)
    full = F.col("t") >= n - 1
    m = F.avg(price).over(w)
    sd = F.stddev_pop(price).over(w)
    return df.withColumns(
        {
            "upperband": F.when(full, m + k * sd),
            "middleband": F.when(full, m),
            "lowerband": F.when(full, m - k * sd),
        }
    )


def trima(df: DataFrame, periods=TRIMA_PERIODS, price="close", keys=("instrument_id",), time="date"):
    """Triangular average: a simple average of a simple average.

    s is the mean of the last ceil(n/2) closes; TRIMA<n> is the mean of the
    last floor(n/2) + 1 values of s, NULL for t < n - 1. Both averages are
    window expressions over the same sort.
    """
    inner = {f"_s{n}": rolling_mean(price, (n + 1) // 2, keys, time) for n in periods}
    out = df.withColumns(inner)
    out = out.withColumns(
        {f"TRIMA{n}": F.when(F.col("t") >= n - 1, rolling_mean(f"_s{n}", n // 2 + 1, keys, time)) for n in periods}
    )
    return out.drop(*inner)


def typical_price(df: DataFrame) -> DataFrame:
    """TYPPRICE = (high + low + close) / 3."""
    return df.withColumn("TYPPRICE", (F.col("high") + F.col("low") + F.col("close")) / 3)


def roc(df: DataFrame, n=ROC_PERIOD, price="close", keys=("instrument_id",), time="date") -> DataFrame:
    """ROC<n> = 100 (close_t / close_{t-n} - 1); NULL for t < n or a zero base."""
    base = F.lag(price, n).over(_w(keys, time))
    ratio = F.when(base != 0, F.try_divide(F.col(price), base))
    return df.withColumn(f"ROC{n}", F.when(F.col("t") >= n, 100 * (ratio - 1)))


def cci(df: DataFrame, n=CCI_PERIOD, keys=("instrument_id",), time="date", flat: float = 0.0) -> DataFrame:
    """CCI<n> = (p_t - m) / (0.015 d) over the typical price p of the last n bars.

    m is the mean of p over the window and d the mean absolute deviation
    from m; the n window values are taken with lags, so all stays in the JVM.
    The index is NULL where d is not above ``flat``.
    """
    p = (F.col("high") + F.col("low") + F.col("close")) / 3
    out = df.withColumn("_p", p)
    w = _w(keys, time)
    lags = [F.col("_p")] + [F.lag("_p", i).over(w) for i in range(1, n)]
    out = out.withColumns({f"_p{i}": c for i, c in enumerate(lags)}).withColumn(
        "_m", sum(F.col(f"_p{i}") for i in range(n)) / n
    )
    d = sum(F.abs(F.col(f"_p{i}") - F.col("_m")) for i in range(n)) / n
    out = out.withColumn("_d", d)
    value = F.when((F.col("t") >= n - 1) & (F.col("_d") > flat), (F.col("_p") - F.col("_m")) / (0.015 * F.col("_d")))
    return out.withColumn(f"CCI{n}", value).drop("_p", "_m", "_d", *[f"_p{i}" for i in range(n)])


# ---------------------------------------------------------------- recursive


def ema_series(c: np.ndarray, n: int) -> np.ndarray:
    """EMA with weight 2/(n+1), seeded at t = n - 1 with the mean of the first n values."""
    out = np.full(len(c), np.nan)
    if len(c) < n:
        return out
    a = 2.0 / (n + 1)
    e = float(np.mean(c[:n]))
    out[n - 1] = e
    for t in range(n, len(c)):
        e = a * c[t] + (1 - a) * e
        out[t] = e
    return out


def kama_series(c: np.ndarray, n: int, fast: int = KAMA_FAST, slow: int = KAMA_SLOW) -> np.ndarray:
    """Kaufman adaptive average, seeded with close_{n-1}; NULL for t < n."""
    out = np.full(len(c), np.nan)
    if len(c) <= n:
        return out
    fast_sc, slow_sc = 2.0 / (fast + 1), 2.0 / (slow + 1)
    step = np.abs(np.diff(c))
    volatility = np.lib.stride_tricks.sliding_window_view(step, n).sum(axis=1)
    k = float(c[n - 1])
    for t in range(n, len(c)):
        vol = volatility[t - n]
        er = abs(c[t] - c[t - n]) / vol if vol != 0 else 0.0
        sc = (er * (fast_sc - slow_sc) + slow_sc) ** 2
        k = k + sc * (c[t] - k)
        out[t] = k
    return out


def adx_series(h: np.ndarray, low: np.ndarray, c: np.ndarray, n: int = ADX_PERIOD) -> np.ndarray:
    """Average directional index with Wilder smoothing; first value at t = 2n - 1."""
    size = len(c)
    out = np.full(size, np.nan)
    if size < 2 * n:
        return out
    prev_c, prev_h, prev_l = c[:-1], h[:-1], low[:-1]
    hh, ll = h[1:], low[1:]
    tr = np.maximum.reduce([hh - ll, np.abs(hh - prev_c), np.abs(ll - prev_c)])
    up, dn = hh - prev_h, prev_l - ll
    pdm = np.where(up > np.maximum(dn, 0), up, 0.0)
    mdm = np.where(dn > np.maximum(up, 0), dn, 0.0)
    # index i of tr/pdm/mdm is bar t = i + 1
    s_tr, s_p, s_m = tr[:n].sum(), pdm[:n].sum(), mdm[:n].sum()
    dx = np.full(size, np.nan)
    for t in range(n, size):
        if t > n:
            i = t - 1
            s_tr = s_tr * (1 - 1 / n) + tr[i]
            s_p = s_p * (1 - 1 / n) + pdm[i]
            s_m = s_m * (1 - 1 / n) + mdm[i]
        pdi = 100 * s_p / s_tr if s_tr != 0 else 0.0
        mdi = 100 * s_m / s_tr if s_tr != 0 else 0.0
        dx[t] = 100 * abs(pdi - mdi) / (pdi + mdi) if (pdi + mdi) != 0 else 0.0
    a = float(np.mean(dx[n: 2 * n]))
    out[2 * n - 1] = a
    for t in range(2 * n, size):
        a = ((n - 1) * a + dx[t]) / n
        out[t] = a
    return out


HT_LOOKBACK = 63
HT_KEPT = 64


class HilbertTrendline:
    """Hilbert-transform instantaneous trendline (Ehlers, 2001), fed piece by piece in time order.

    The dominant cycle period is measured with a Hilbert transform of the
    smoothed price; the trendline is the price averaged over that period and
    smoothed with a 4-bar weighted average. The first 63 bars are a warm-up
    and give NaN. Between pieces only the filter's last 64 bars are kept, which
    no later value reaches beyond: cycles last 50 bars at most.
    """

    def __init__(self) -> None:
        self.seen = 0
        self.kept = np.zeros((12, HT_KEPT))

    def extend(self, prices: np.ndarray) -> np.ndarray:
        """The trendline of the next bars."""
        state = np.concatenate([self.kept, np.zeros((len(self.kept), len(prices)))], axis=1)
        state[0, HT_KEPT:] = prices
        p, smooth, detrender, i1, q1, i2, q2, re, im, period, smooth_period, itrend = state
        out = np.full(len(prices), np.nan)

        def hilbert(x, t, adj):
            return (0.0962 * x[t] + 0.5769 * x[t - 2] - 0.5769 * x[t - 4] - 0.0962 * x[t - 6]) * adj

        for bar, t in enumerate(range(HT_KEPT, HT_KEPT + len(prices)), self.seen):
            if bar >= 3:
                smooth[t] = (4 * p[t] + 3 * p[t - 1] + 2 * p[t - 2] + p[t - 3]) / 10
            if bar < 6:
                continue
            adj = 0.075 * period[t - 1] + 0.54
            detrender[t] = hilbert(smooth, t, adj)
            q1[t] = hilbert(detrender, t, adj)
            i1[t] = detrender[t - 3]
            ji = hilbert(i1, t, adj)
            jq = hilbert(q1, t, adj)
            i2[t] = 0.2 * (i1[t] - jq) + 0.8 * i2[t - 1]
            q2[t] = 0.2 * (q1[t] + ji) + 0.8 * q2[t - 1]
            re[t] = 0.2 * (i2[t] * i2[t - 1] + q2[t] * q2[t - 1]) + 0.8 * re[t - 1]
            im[t] = 0.2 * (i2[t] * q2[t - 1] - q2[t] * i2[t - 1]) + 0.8 * im[t - 1]
            prev = per = period[t - 1]
            if im[t] != 0 and re[t] != 0:
                per = 360.0 / np.degrees(np.arctan(im[t] / re[t]))
            if prev > 0:
                per = min(max(per, 0.67 * prev), 1.5 * prev)
            per = min(max(per, 6.0), 50.0)
            period[t] = 0.2 * per + 0.8 * prev
            smooth_period[t] = 0.33 * period[t] + 0.67 * smooth_period[t - 1]
            cycle = max(1, min(int(smooth_period[t] + 0.5), bar + 1))
            itrend[t] = float(np.mean(p[t - cycle + 1: t + 1]))
            if bar >= HT_LOOKBACK:
                out[t - HT_KEPT] = (4 * itrend[t] + 3 * itrend[t - 1] + 2 * itrend[t - 2] + itrend[t - 3]) / 10
        self.seen += len(prices)
        self.kept = state[:, -HT_KEPT:].copy()
        return out


def ht_trendline_series(p: np.ndarray) -> np.ndarray:
    """The Hilbert trendline of a whole series."""
    return HilbertTrendline().extend(p)


def ht_trendline(df: DataFrame, price: str = "close", keys: Sequence[str] = ("instrument_id",), time: str = "date",
                 out: str = "HT_TRENDLINE") -> DataFrame:
    """``keys``, ``time`` and the Hilbert trendline of ``price``, for series of any length.

    Spark sorts each series, spilling to disk where needed, and passes it
    through a task in pieces; the task holds one piece and the filter's state.
    Times must be unique within a series and prices present.
    """
    schema = StructType([*[df.schema[k] for k in [*keys, time]], StructField(out, DoubleType())])

    def run(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, line = None, HilbertTrendline()
        for piece in pieces:
            for series, rows in piece.groupby("_series", sort=False):
                if series != current:
                    current, line = series, HilbertTrendline()
                values = line.extend(rows["_price"].to_numpy("float64"))
                yield rows[[*keys, time]].assign(**{out: values})

    ordered = (df.select(*keys, time, F.col(price).alias("_price"), F.to_json(F.struct(*keys)).alias("_series"))
               .repartition("_series").sortWithinPartitions("_series", time))
    return ordered.mapInPandas(run, schema).withColumn(out, F.nanvl(F.col(out), F.lit(None).cast("double")))


RECURSIVE_OUTPUTS = {
    "ema": tuple(f"ema{n}" for n in EMA_PERIODS),
    "kama": tuple(f"KAMA{n}" for n in KAMA_PERIODS),
    "adx": ("ADX5",),
    "ht": ("HT_TRENDLINE",),
}


def _recursive_frame(pdf: pd.DataFrame, families: Sequence[str], keys, time, carry) -> pd.DataFrame:
    pdf = pdf.sort_values(time, kind="mergesort")
    c = pdf["close"].to_numpy(dtype="float64")
    out = pdf[[*keys, time, *carry]].copy()
    for fam in families:
        if fam == "ema":
            for n in EMA_PERIODS:
                out[f"ema{n}"] = ema_series(c, n)
        elif fam == "kama":
            for n in KAMA_PERIODS:
                out[f"KAMA{n}"] = kama_series(c, n)
        elif fam == "adx":
            h = pdf["high"].to_numpy(dtype="float64")
            low = pdf["low"].to_numpy(dtype="float64")
            out["ADX5"] = adx_series(h, low, c)
        elif fam == "ht":
            out["HT_TRENDLINE"] = ht_trendline_series(c)
    return out


def recursive_indicators(
    df: DataFrame,
    families: Sequence[str] = ("ema", "kama", "adx", "ht"),
    keys=("instrument_id",),
    time="date",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Recursive indicators per instrument: one grouped pandas pass for all families.

    Only keys, time, the prices the families need and the ``carry`` columns
    are sent to Python; the result has keys, time, ``carry`` and one double
    column per indicator (NaN during warm-up becomes NULL). Carrying columns
    through avoids joining the result back to the bars.
    """
    carry = [c for c in carry if c not in (*keys, time)]
    need = [c for c in ["close"] + (["high", "low"] if "adx" in families else []) if c not in carry]
    fields = [df.schema[k] for k in [*keys, time, *carry]]
    outputs = [name for fam in families for name in RECURSIVE_OUTPUTS[fam]]
    schema = StructType(fields + [StructField(o, DoubleType()) for o in outputs])
    keys, fams = list(keys), list(families)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _recursive_frame(pdf, fams, keys, time, carry)

    res = df.select(*keys, time, *carry, *need).groupBy(*keys).applyInPandas(run, schema)
    return res.withColumns({o: F.nanvl(F.col(o), F.lit(None).cast("double")) for o in outputs})
