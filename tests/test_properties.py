"""Property tests: laws that must hold for any input, on small generated frames."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barcast.operators import frame as fr
from barcast.operators import scaling as sc
from barcast.operators import splits as sp
from barcast.sources import stores

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
BASE = dt.datetime(2026, 1, 5, 9, 15)


def _series(spark, closes, key=1):
    rows = [(key, BASE + dt.timedelta(minutes=5 * i), float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "instrument_id long, date timestamp_ntz, close double")


@SETTINGS
@given(n=st.integers(min_value=1, max_value=60))
def test_split_sizes_exact_and_covering(spark, n):
    df = _series(spark, range(n))
    two = {r.split: r["count"] for r in sp.split_ordered(df).groupBy("split").count().collect()}
    three = {r.split: r["count"] for r in sp.split_ordered_three(df).groupBy("split").count().collect()}
    rnd = {r.split: r["count"] for r in sp.split_random(df).groupBy("split").count().collect()}
    t = (8 * n) // 10
    assert (two.get("train", 0), two.get("test", 0)) == (t, n - t)
    t3 = (6 * n) // 10
    v3 = (n - t3) // 2
    assert (three.get("train", 0), three.get("val", 0), three.get("test", 0)) == (t3, v3, n - t3 - v3)
    h = math.ceil(0.4 * n)
    assert (rnd.get("train", 0), rnd.get("val", 0), rnd.get("test", 0)) == (n - h, h - math.ceil(h / 2),
                                                                            math.ceil(h / 2))


@SETTINGS
@given(values=st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=30))
def test_scaling_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    scaler = sc.MinMaxScaler.fit(df, ["x"])
    back = df.select("x", scaler.inverse(scaler.column("x"), "x").alias("back"),
                     scaler.column("x").alias("z")).collect()
    lo, hi = min(values), max(values)
    for r in back:
        if hi != lo:
            assert math.isclose(r.back, r.x, rel_tol=1e-9, abs_tol=1e-6 * (hi - lo))
            assert -1e-12 <= r.z <= 1 + 1e-12
        else:
            assert r.z == 0.0


@SETTINGS
@given(closes=st.lists(st.integers(min_value=1, max_value=500), min_size=3, max_size=25),
       cut=st.integers(min_value=1, max_value=24), bump=st.integers(min_value=1, max_value=50))
def test_later_bar_never_changes_earlier_lags(spark, closes, cut, bump):
    cut = min(cut, len(closes) - 1)
    changed = closes[:cut] + [c + bump for c in closes[cut:]]
    a = {r.date: r.Lag_close for r in fr.add_lags(_series(spark, closes), ["close"], ["date"], ["instrument_id"])
         .collect()}
    b = {r.date: r.Lag_close for r in fr.add_lags(_series(spark, changed), ["close"], ["date"], ["instrument_id"])
         .collect()}
    for d in sorted(a)[: cut + 1]:
        assert a[d] == b[d]


@SETTINGS
@given(closes=st.lists(st.integers(min_value=1, max_value=500), min_size=1, max_size=40),
       parts=st.integers(min_value=1, max_value=7))
def test_lags_ignore_partitioning_and_chunking(spark, closes, parts):
    df = _series(spark, closes).unionByName(_series(spark, closes[::-1], key=2))
    base = fr.add_lags(df, ["close"], ["date"], ["instrument_id"])
    shuffled = fr.add_lags(df.repartition(parts), ["close"], ["date"], ["instrument_id"])
    chunked = fr.add_lags_chunked(df.repartition(parts), ["close"], "date", ["instrument_id"])
    for other in (shuffled, chunked.select(*base.columns)):
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_csv_inference_reads_lower_case_nan(spark, tmp_path):
    path = tmp_path / "bars.csv"
    path.write_text("date,close,volume\n2026-01-05 09:15:00,100.5,10\n2026-01-05 09:20:00,nan,11\n")
    df = stores.read_csv(spark, str(path))
    assert dict(df.dtypes)["close"] == "double" and dict(df.dtypes)["volume"] in ("int", "bigint")
    vals = [r.close for r in df.orderBy("date").collect()]
    assert vals[0] == 100.5 and math.isnan(vals[1])


def test_sized_conf_scales_partitions(spark, sf001):
    from barcast.sources.session import input_bytes, sized_conf

    small = sized_conf(input_bytes(spark, sf001, ["ticks", "bar_feed"]), cores=8)
    assert small["spark.sql.shuffle.partitions"] == "8"
    big = sized_conf(100 * 1024 ** 4, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (128 * 1024 ** 2)
