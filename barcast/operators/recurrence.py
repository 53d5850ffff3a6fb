"""Linear recurrences over long series, computed in chunks.

Many recursive indicators are linear recurrences y_t = a_t y_{t-1} + b_t
(an exponential average has a = 1 - alpha and b = alpha x_t). Run in one
task per series they put a whole series in one task. Here each (series,
day) chunk is scanned from a zero start in its own small task, which also
records the running product of a; one row per chunk then carries the state
across chunks in time order, and each row adds its chunk's carried-in state
times its running product. The result equals the sequential scan up to
rounding, and a series of any length spreads over as many tasks as it has
days.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from barcast.operators.frame import add_lags_chunked, positions_chunked


def linear_recurrence(
    df: DataFrame, a: Column, b: Column, time: str, keys: Sequence[str] = (), chunk: Column | None = None,
    out: str = "y",
) -> DataFrame:
    """Add ``out`` = y_t = a_t y_{t-1} + b_t per series in ``time`` order, starting from y = 0."""
    keys = list(keys)
    chunk = F.to_date(F.col(time)) if chunk is None else chunk
    d = df.withColumn("_chunk", chunk).withColumn("_a", a.cast("double")).withColumn("_b", b.cast("double"))
    ck = [*keys, "_chunk"]
    local_schema = StructType(d.schema.fields + [StructField("_local", DoubleType()), StructField("_prod", DoubleType())])

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time, kind="mergesort")
        av, bv = pdf["_a"].to_numpy(dtype="float64"), pdf["_b"].to_numpy(dtype="float64")
        y, p = np.empty(len(av)), np.empty(len(av))
        acc, prod = 0.0, 1.0
        for i in range(len(av)):
            acc = av[i] * acc + bv[i]
            prod *= av[i]
            y[i], p[i] = acc, prod
        return pdf.assign(_local=y, _prod=p)

    local = d.groupBy(*ck).applyInPandas(scan, local_schema)
    ends = local.groupBy(*ck).agg(
        F.max_by("_local", time).alias("_end_local"), F.max_by("_prod", time).alias("_end_prod"))
    carry_fields = [ends.schema[c] for c in ck] + [StructField("_carry", DoubleType())]

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk", kind="mergesort")
        state, carried = 0.0, []
        for end_local, end_prod in zip(pdf["_end_local"], pdf["_end_prod"]):
            carried.append(state)
            state = end_prod * state + end_local
        return pdf[ck].assign(_carry=carried)

    carries = ends.groupBy(*keys).applyInPandas(carry, StructType(carry_fields)) if keys else \
        ends.groupBy(F.lit(0)).applyInPandas(carry, StructType(carry_fields))
    res = local.join(carries, ck).withColumn(out, F.col("_local") + F.col("_prod") * F.col("_carry"))
    return res.drop("_chunk", "_a", "_b", "_local", "_prod", "_carry")


def ema_chunked(
    df: DataFrame, n: int, price: str = "close", keys: Sequence[str] = ("instrument_id",), time: str = "date",
    out: str | None = None,
) -> DataFrame:
    """Exponential average of ``price`` with weight 2/(n+1), seeded with the mean of the first n values.

    NULL before the n-th row; equals the sequential definition. Positions
    and the seed come from per-day counts, so no step holds a whole series.
    """
    out = out or f"ema{n}"
    alpha = 2.0 / (n + 1)
    pos = positions_chunked(df, time, keys)
    seed = pos.where(F.col("_pos") <= n).groupBy(*keys).agg(
        F.avg(price).alias("_seed"), F.count(F.lit(1)).alias("_have"))
    d = pos.join(seed, list(keys), "left")
    p = F.col("_pos")
    a = F.when(p <= n, F.lit(0.0)).otherwise(F.lit(1 - alpha))
    b = F.when(p < n, F.lit(0.0)).when(p == n, F.col("_seed")).otherwise(alpha * F.col(price))
    res = linear_recurrence(d, a, b, time, keys, out="_y")
    return res.withColumn(out, F.when((p >= n) & (F.col("_have") == n), F.col("_y"))).drop(
        "_y", "_pos", "_n", "_seed", "_have")


def kama_chunked(
    df: DataFrame, n: int, price: str = "close", keys: Sequence[str] = ("instrument_id",), time: str = "date",
    fast: int = 2, slow: int = 30, out: str | None = None,
) -> DataFrame:
    """Kaufman adaptive average of ``price`` over ``n`` bars, without one task per series.

    The efficiency ratio needs the value n rows back and a rolling sum of
    absolute one-row changes. The running sum is a chunked recurrence (a =
    1), and the values n rows back come from an equi-join on (series,
    position - n), a fine-grained key with no hot spot. The average itself is
    the recurrence k_t = (1 - sc_t) k_{t-1} + sc_t x_t seeded with x at the
    n-th row. NULL before row n + 1; equals the sequential definition.
    """
    out = out or f"KAMA{n}"
    keys = list(keys)
    fast_sc, slow_sc = 2.0 / (fast + 1), 2.0 / (slow + 1)
    pos = positions_chunked(add_lags_chunked(df, [price], time, keys, prefix="_prev_"), time, keys)
    step = F.coalesce(F.abs(F.col(price) - F.col(f"_prev_{price}")), F.lit(0.0))
    run = linear_recurrence(pos, F.lit(1.0), step, time, keys, out="_run")
    back = run.select(*keys, (F.col("_pos") + n).alias("_pos"), F.col(price).alias("_x_back"),
                      F.col("_run").alias("_run_back"))
    joined = run.join(back, [*keys, "_pos"], "left")
    vol = F.col("_run") - F.col("_run_back")
    er = F.when(vol != 0, F.abs(F.col(price) - F.col("_x_back")) / vol).otherwise(F.lit(0.0))
    sc = F.pow(er * (fast_sc - slow_sc) + slow_sc, 2)
    p = F.col("_pos")
    a = F.when(p <= n, F.lit(0.0)).otherwise(1 - sc)
    b = F.when(p < n, F.lit(0.0)).when(p == n, F.col(price)).otherwise(sc * F.col(price))
    res = linear_recurrence(joined, a, b, time, keys, out="_k")
    return res.withColumn(out, F.when(p > n, F.col("_k"))).drop(
        "_k", "_pos", "_n", "_run", "_x_back", "_run_back", f"_prev_{price}")


def adx_chunked(
    df: DataFrame, n: int = 5, keys: Sequence[str] = ("instrument_id",), time: str = "date", out: str | None = None,
) -> DataFrame:
    """Average directional index with Wilder smoothing, without one task per series.

    True range and directional movements need only the previous bar (a
    chunked lag); the three Wilder sums and the final smoothing are linear
    recurrences, and the directional index between them is row-local. The
    seed of the final smoothing is a per-series mean over positions n + 1 ..
    2n. Equals the sequential definition; NULL before position 2n.
    """
    out = out or f"ADX{n}"
    keys = list(keys)
    d = positions_chunked(add_lags_chunked(df, ["high", "low", "close"], time, keys, prefix="_p_"), time, keys)
    p = F.col("_pos")
    h, lo, c_prev = F.col("high"), F.col("low"), F.col("_p_close")
    up, dn = h - F.col("_p_high"), F.col("_p_low") - lo
    d = d.withColumns({
        "_tr": F.greatest(h - lo, F.abs(h - c_prev), F.abs(lo - c_prev)),
        "_pdm": F.when(up > F.greatest(dn, F.lit(0.0)), up).otherwise(F.lit(0.0)),
        "_mdm": F.when(dn > F.greatest(up, F.lit(0.0)), dn).otherwise(F.lit(0.0)),
    })
    a = F.when(p <= n + 1, F.lit(1.0)).otherwise(F.lit(1 - 1.0 / n))
    for x in ("_tr", "_pdm", "_mdm"):
        d = linear_recurrence(d, a, F.when(p >= 2, F.col(x)).otherwise(F.lit(0.0)), time, keys, out=f"_s{x}")
    pdi = F.when(F.col("_s_tr") != 0, 100 * F.col("_s_pdm") / F.col("_s_tr")).otherwise(F.lit(0.0))
    mdi = F.when(F.col("_s_tr") != 0, 100 * F.col("_s_mdm") / F.col("_s_tr")).otherwise(F.lit(0.0))
    d = d.withColumn("_pdi", pdi).withColumn("_mdi", mdi).withColumn(
        "_dx", F.when(F.col("_pdi") + F.col("_mdi") != 0,
                      100 * F.abs(F.col("_pdi") - F.col("_mdi")) / (F.col("_pdi") + F.col("_mdi"))).otherwise(0.0))
    seed = d.where((p > n) & (p <= 2 * n)).groupBy(*keys).agg(
        F.avg("_dx").alias("_seed"), F.count(F.lit(1)).alias("_have"))
    d = d.join(seed, keys, "left")
    a2 = F.when(p <= 2 * n, F.lit(0.0)).otherwise(F.lit((n - 1) / n))
    b2 = F.when(p < 2 * n, F.lit(0.0)).when(p == 2 * n, F.col("_seed")).otherwise(F.col("_dx") / n)
    res = linear_recurrence(d, a2, b2, time, keys, out="_adx")
    helpers = ["_adx", "_pos", "_n", "_seed", "_have", "_tr", "_pdm", "_mdm", "_s_tr", "_s_pdm", "_s_mdm",
               "_pdi", "_mdi", "_dx", "_p_high", "_p_low", "_p_close"]
    return res.withColumn(out, F.when((p >= 2 * n) & (F.col("_have") == n), F.col("_adx"))).drop(*helpers)
