"""Indicator jobs: each vendor indicator recomputed from the current bars.

Rolling indicators are window expressions; the recursive ones run in one
grouped pandas pass per instrument (see ``barcast.operators.indicators``).
The bars arrive clustered by instrument, so neither adds a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.columns import INDICATORS, present
from barcast.operators import indicators as ind
from barcast.operators import recurrence as rc
from barcast.plans.frames import bars
from barcast.sources.sql_parts import LATEST_BARS_CTE, PRICED_BARS_CTE

KEYS = ("instrument_id", "date")
OHLC = ("open", "high", "low", "close")


def priced_bars(spark: SparkSession, root: str, extra=()) -> DataFrame:
    """Current bars with all four prices present, indexed by ``t``."""
    return ind.with_index(ind.priced(bars(spark, root, (*OHLC, *extra))))


def simple_averages(spark: SparkSession, root: str) -> DataFrame:
    """sma5, sma10, sma15 and sma20 of close."""
    out = ind.sma(priced_bars(spark, root))
    return out.select(*KEYS, *[f"sma{n}" for n in ind.SMA_PERIODS])


def _sma_sql(n: int) -> str:
    return (f"CASE WHEN t >= {n - 1} THEN avg(close) OVER (PARTITION BY instrument_id ORDER BY date "
            f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) END")


SIMPLE_AVERAGES_SQL = (
    "WITH " + PRICED_BARS_CTE + "\nSELECT instrument_id, date, "
    + ", ".join(f"{_sma_sql(n)} AS sma{n}" for n in ind.SMA_PERIODS) + " FROM priced"
)


def exponential_averages(spark: SparkSession, root: str, chunked: bool = False) -> DataFrame:
    """ema5, ema10, ema15 and ema20 of close, seeded with the first simple average.

    ``chunked`` scans each instrument per day with a carried state instead of
    one task per instrument, for series too long for one task.
    """
    if chunked:
        base = priced_bars(spark, root).select(*KEYS, "close")
        return _join_each(base, [rc.ema_chunked(base, n) for n in ind.EMA_PERIODS], ind.RECURSIVE_OUTPUTS["ema"])
    return ind.recursive_indicators(priced_bars(spark, root), ["ema"]).select(
        *KEYS, *ind.RECURSIVE_OUTPUTS["ema"])


def _join_each(base: DataFrame, parts: list[DataFrame], names) -> DataFrame:
    """Combine one-indicator results that share the bar keys."""
    out = base.select(*KEYS)
    for part, name in zip(parts, names):
        out = out.join(part.select(*KEYS, name), list(KEYS), "left")
    return out.select(*KEYS, *names)


def volatility_bands(spark: SparkSession, root: str) -> DataFrame:
    """Upper, middle and lower 20-bar bands of close, two population deviations wide."""
    return ind.bollinger(priced_bars(spark, root)).select(*KEYS, "upperband", "middleband", "lowerband")


_BAND_W = "OVER (PARTITION BY instrument_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"
VOLATILITY_BANDS_SQL = (
    "WITH " + PRICED_BARS_CTE + f"""
SELECT instrument_id, date,
  CASE WHEN t >= 19 THEN avg(close) {_BAND_W} + 2 * stddev_pop(close) {_BAND_W} END AS upperband,
  CASE WHEN t >= 19 THEN avg(close) {_BAND_W} END AS middleband,
  CASE WHEN t >= 19 THEN avg(close) {_BAND_W} - 2 * stddev_pop(close) {_BAND_W} END AS lowerband
FROM priced"""
)


def triangular_averages(spark: SparkSession, root: str) -> DataFrame:
    """TRIMA5, TRIMA10 and TRIMA20 of close."""
    return ind.trima(priced_bars(spark, root)).select(*KEYS, *[f"TRIMA{n}" for n in ind.TRIMA_PERIODS])


def _trima_sql() -> str:
    inner = ", ".join(
        f"avg(close) OVER (PARTITION BY instrument_id ORDER BY date ROWS BETWEEN {(n + 1) // 2 - 1} PRECEDING "
        f"AND CURRENT ROW) AS s{n}" for n in ind.TRIMA_PERIODS)
    outer = ", ".join(
        f"CASE WHEN t >= {n - 1} THEN avg(s{n}) OVER (PARTITION BY instrument_id ORDER BY date ROWS BETWEEN "
        f"{n // 2} PRECEDING AND CURRENT ROW) END AS TRIMA{n}" for n in ind.TRIMA_PERIODS)
    return ("WITH " + PRICED_BARS_CTE + f",\ns AS (SELECT *, {inner} FROM priced)\n"
            f"SELECT instrument_id, date, {outer} FROM s")


TRIANGULAR_AVERAGES_SQL = _trima_sql()


def typical_prices(spark: SparkSession, root: str) -> DataFrame:
    """TYPPRICE = (high + low + close) / 3 of every current bar; NULL without a close."""
    return ind.typical_price(bars(spark, root, ("high", "low", "close"))).select(*KEYS, "TYPPRICE")


TYPICAL_PRICES_SQL = "WITH " + LATEST_BARS_CTE + "\nSELECT instrument_id, date, (high + low + close) / 3 AS TYPPRICE FROM bars"


def adaptive_averages(spark: SparkSession, root: str, chunked: bool = False) -> DataFrame:
    """KAMA10, KAMA20 and KAMA30 of close (fast constant 2, slow 30); ``chunked`` as for the EMAs."""
    if chunked:
        base = priced_bars(spark, root).select(*KEYS, "close")
        return _join_each(base, [rc.kama_chunked(base, n) for n in ind.KAMA_PERIODS],
                          ind.RECURSIVE_OUTPUTS["kama"])
    return ind.recursive_indicators(priced_bars(spark, root), ["kama"]).select(
        *KEYS, *ind.RECURSIVE_OUTPUTS["kama"])


def rate_of_change(spark: SparkSession, root: str) -> DataFrame:
    """ROC5: five-bar percentage change of close."""
    return ind.roc(priced_bars(spark, root)).select(*KEYS, "ROC5")


RATE_OF_CHANGE_SQL = (
    "WITH " + PRICED_BARS_CTE + ",\nl AS (SELECT *, lag(close, 5) OVER (PARTITION BY instrument_id ORDER BY date) "
    "AS base FROM priced)\nSELECT instrument_id, date, CASE WHEN t >= 5 AND base <> 0 THEN "
    "100 * (close / base - 1) END AS ROC5 FROM l"
)


def channel_index(spark: SparkSession, root: str) -> DataFrame:
    """CCI5: commodity channel index of the typical price over five bars."""
    return ind.cci(priced_bars(spark, root)).select(*KEYS, "CCI5")


CHANNEL_INDEX_SQL = (
    "WITH " + PRICED_BARS_CTE + """,
p AS (SELECT *, (high + low + close) / 3 AS p FROM priced),
w AS (
  SELECT *, lag(p, 1) OVER o AS p1, lag(p, 2) OVER o AS p2, lag(p, 3) OVER o AS p3, lag(p, 4) OVER o AS p4
  FROM p WINDOW o AS (PARTITION BY instrument_id ORDER BY date)
),
m AS (SELECT *, (p + p1 + p2 + p3 + p4) / 5 AS m FROM w),
d AS (SELECT *, (abs(p - m) + abs(p1 - m) + abs(p2 - m) + abs(p3 - m) + abs(p4 - m)) / 5 AS d FROM m)
SELECT instrument_id, date, CASE WHEN t >= 4 AND d <> 0 THEN (p - m) / (0.015 * d) END AS CCI5 FROM d"""
)


def directional_index(spark: SparkSession, root: str, chunked: bool = False) -> DataFrame:
    """ADX5: five-bar average directional index, Wilder smoothing.

    Uses bars with high, low and close present (open is not needed);
    ``chunked`` as for the EMAs.
    """
    b = ind.priced(bars(spark, root, ("high", "low", "close")), ("high", "low", "close"))
    if chunked:
        return rc.adx_chunked(b.select(*KEYS, "high", "low", "close")).select(*KEYS, "ADX5")
    return ind.recursive_indicators(b, ["adx"]).select(*KEYS, "ADX5")


def hilbert_trendline(spark: SparkSession, root: str) -> DataFrame:
    """HT_TRENDLINE: close averaged over its dominant cycle, per instrument."""
    return ind.ht_trendline(priced_bars(spark, root))


def indicator_frame(spark: SparkSession, root: str) -> DataFrame:
    """The 22 indicators recomputed from bars, in the vendor's column order.

    Window indicators are computed first in the JVM and carried through the
    single grouped pass that adds the recursive ones, so the bars are
    shuffled once and never joined back.
    """
    b = priced_bars(spark, root, ("volume",))
    b = ind.typical_price(ind.cci(ind.roc(ind.trima(ind.bollinger(ind.sma(b))))))
    window_cols = [c for c in INDICATORS if c in b.columns]
    carry = ["open", "high", "low", "close", "volume", *window_cols]
    full = ind.recursive_indicators(b, ["ema", "kama", "adx", "ht"], carry=carry)
    return full.select(*KEYS, "open", "high", "low", "close", "volume", *INDICATORS)


AUDITED = ("sma5", "sma20", "TYPPRICE", "ROC5")


def indicator_audit(spark: SparkSession, root: str, tolerance: float = 0.001) -> DataFrame:
    """Vendor sma5, sma20, TYPPRICE and ROC5 against values recomputed from its bars.

    Per instrument and column: bars with a recomputed value, vendor values
    missing where one exists, and vendor values off by more than ``tolerance``.
    """
    b = bars(spark, root, ("high", "low", "close", *AUDITED))
    b = b.where(F.col("close").isNotNull())
    vendor = b.select(*KEYS, "high", "low", "close", *[F.col(c).alias(f"v_{c}") for c in AUDITED])
    mine = ind.roc(ind.typical_price(ind.sma(ind.with_index(vendor), periods=(5, 20))))
    long = mine.select(
        "instrument_id",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("mine"), F.col(f"v_{c}").alias("vendor"),
                     present(mine, f"v_{c}").alias("has_vendor"))
            for c in AUDITED
        ])),
    ).where(F.col("mine").isNotNull())
    return long.groupBy("instrument_id", "column_name").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(~F.col("has_vendor")).alias("missing"),
        F.count_if(F.col("has_vendor") & (F.abs(F.col("mine") - F.col("vendor")) > tolerance)).alias("wrong"),
    )


def _audit_sql() -> str:
    mine = {
        "sma5": "CASE WHEN t >= 4 THEN avg(close) OVER (PARTITION BY instrument_id ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END",
        "sma20": "CASE WHEN t >= 19 THEN avg(close) OVER (PARTITION BY instrument_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END",
        "TYPPRICE": "(high + low + close) / 3",
        "ROC5": "CASE WHEN t >= 5 AND lag(close, 5) OVER (PARTITION BY instrument_id ORDER BY date) <> 0 THEN 100 * (close / lag(close, 5) OVER (PARTITION BY instrument_id ORDER BY date) - 1) END",
    }
    recomputed = ", ".join(f"{e} AS m_{c}" for c, e in mine.items())
    parts = "\nUNION ALL\n".join(
        f"SELECT instrument_id, '{c}' AS column_name, m_{c} AS mine, \"{c}\" AS vendor, "
        f"(\"{c}\" IS NOT NULL AND NOT isnan(\"{c}\")) AS has_vendor FROM r WHERE m_{c} IS NOT NULL"
        for c in mine)
    return (
        "WITH " + LATEST_BARS_CTE + ",\n"
        "c AS (SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY date) - 1 AS t FROM bars "
        "WHERE close IS NOT NULL),\n"
        f"r AS (SELECT *, {recomputed} FROM c),\nlong AS (\n{parts}\n)\n"
        "SELECT instrument_id, column_name, count(*)::BIGINT AS checked, "
        "count(*) FILTER (WHERE NOT has_vendor)::BIGINT AS missing, "
        "count(*) FILTER (WHERE has_vendor AND abs(mine - vendor) > 0.001)::BIGINT AS wrong "
        "FROM long GROUP BY instrument_id, column_name"
    )


INDICATOR_AUDIT_SQL = _audit_sql()


# Reference SQL for the recursive indicators: recursive CTEs that advance one
# bar per step, straight from the definitions.


def _ema_cte(n: int) -> str:
    a = 2.0 / (n + 1)
    return f"""e{n}(instrument_id, t, v) AS (
  SELECT instrument_id, {n - 1}, avg(close) FROM priced WHERE t < {n} GROUP BY instrument_id HAVING count(*) = {n}
  UNION ALL
  SELECT p.instrument_id, p.t, {a!r} * p.close + (1 - {a!r}) * e.v
  FROM e{n} e JOIN priced p ON p.instrument_id = e.instrument_id AND p.t = e.t + 1
)"""


EXPONENTIAL_AVERAGES_SQL = (
    "WITH RECURSIVE " + PRICED_BARS_CTE + ",\n" + ",\n".join(_ema_cte(n) for n in ind.EMA_PERIODS)
    + "\nSELECT p.instrument_id, p.date, "
    + ", ".join(f"e{n}.v AS ema{n}" for n in ind.EMA_PERIODS) + " FROM priced p "
    + " ".join(f"LEFT JOIN e{n} ON e{n}.instrument_id = p.instrument_id AND e{n}.t = p.t" for n in ind.EMA_PERIODS)
)


def _kama_cte(n: int) -> str:
    return f"""k{n}(instrument_id, t, v) AS (
  SELECT instrument_id, t, close FROM steps WHERE t = {n - 1}
  UNION ALL
  SELECT s.instrument_id, s.t, k.v + s.sc{n} * (s.close - k.v)
  FROM k{n} k JOIN steps s ON s.instrument_id = k.instrument_id AND s.t = k.t + 1
)"""


def _kama_sql() -> str:
    w = "OVER (PARTITION BY instrument_id ORDER BY t"
    sc = []
    for n in ind.KAMA_PERIODS:
        change = f"abs(close - lag(close, {n}) {w}))"
        vol = f"sum(step) {w} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        er = f"CASE WHEN {vol} = 0 THEN 0 ELSE {change} / {vol} END"
        sc.append(f"power(({er}) * (2.0 / 3 - 2.0 / 31) + 2.0 / 31, 2) AS sc{n}")
    return (
        "WITH RECURSIVE " + PRICED_BARS_CTE + f""",
diffs AS (SELECT *, abs(close - lag(close) {w})) AS step FROM priced),
steps AS (SELECT instrument_id, t, close, {", ".join(sc)} FROM diffs),
""" + ",\n".join(_kama_cte(n) for n in ind.KAMA_PERIODS)
        + "\nSELECT p.instrument_id, p.date, "
        + ", ".join(f"CASE WHEN k{n}.t >= {n} THEN k{n}.v END AS KAMA{n}" for n in ind.KAMA_PERIODS)
        + " FROM priced p "
        + " ".join(f"LEFT JOIN k{n} ON k{n}.instrument_id = p.instrument_id AND k{n}.t = p.t"
                   for n in ind.KAMA_PERIODS)
    )


ADAPTIVE_AVERAGES_SQL = _kama_sql()

DIRECTIONAL_INDEX_SQL = (
    "WITH RECURSIVE " + LATEST_BARS_CTE + """,
hlc AS (
  SELECT instrument_id, date, high, low, close,
         row_number() OVER (PARTITION BY instrument_id ORDER BY date) - 1 AS t
  FROM bars WHERE high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
),
moves AS (
  SELECT *, greatest(high - low, abs(high - lag(close) OVER o), abs(low - lag(close) OVER o)) AS tr,
         high - lag(high) OVER o AS up, lag(low) OVER o - low AS dn
  FROM hlc WINDOW o AS (PARTITION BY instrument_id ORDER BY t)
),
x AS (
  SELECT instrument_id, t, tr, CASE WHEN up > greatest(dn, 0) THEN up ELSE 0 END AS pdm,
         CASE WHEN dn > greatest(up, 0) THEN dn ELSE 0 END AS mdm
  FROM moves WHERE t >= 1
),
s(instrument_id, t, str, sp, sm) AS (
  SELECT instrument_id, 5, sum(tr), sum(pdm), sum(mdm) FROM x WHERE t <= 5 GROUP BY instrument_id
  HAVING count(*) = 5
  UNION ALL
  SELECT x.instrument_id, x.t, s.str * (1 - 1.0 / 5) + x.tr, s.sp * (1 - 1.0 / 5) + x.pdm, s.sm * (1 - 1.0 / 5) + x.mdm
  FROM s JOIN x ON x.instrument_id = s.instrument_id AND x.t = s.t + 1
),
di AS (
  SELECT instrument_id, t, CASE WHEN str = 0 THEN 0 ELSE 100 * sp / str END AS pdi,
         CASE WHEN str = 0 THEN 0 ELSE 100 * sm / str END AS mdi FROM s
),
dx AS (SELECT instrument_id, t, CASE WHEN pdi + mdi = 0 THEN 0 ELSE 100 * abs(pdi - mdi) / (pdi + mdi) END AS dx FROM di),
a(instrument_id, t, v) AS (
  SELECT instrument_id, 9, avg(dx) FROM dx WHERE t <= 9 GROUP BY instrument_id HAVING count(*) = 5
  UNION ALL
  SELECT d.instrument_id, d.t, ((5 - 1) * a.v + d.dx) / 5 FROM a JOIN dx d ON d.instrument_id = a.instrument_id AND d.t = a.t + 1
)
SELECT h.instrument_id, h.date, a.v AS ADX5 FROM hlc h LEFT JOIN a ON a.instrument_id = h.instrument_id AND a.t = h.t"""
)
