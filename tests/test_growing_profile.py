"""Daily summaries against plain statistics over all values up to each day."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pytest
from barcast.operators.daily_profile import add_days, profile_by_day


def check(rows, values):
    """``values`` maps a column to its present values by day."""
    got = {(r.day, r.column_name): r for r in rows}
    want = {(day, c) for c, days in values.items() for day in sorted({d for x in values.values() for d in x}) if day >= min(days)}
    assert got.keys() == want
    for (day, c), r in got.items():
        before = np.concatenate([[], *[v for d, v in values[c].items() if d < day]])
        own = np.array(values[c].get(day, []))
        both = np.sort(np.concatenate([before, own]))
        assert (r["count"], r.min, r.max) == (len(both), both[0], both[-1])
        assert r.outside == (((own < before.min()) | (own > before.max())).sum() if len(before) else 0)
        assert r.mean == pytest.approx(both.mean(), rel=1e-9)
        assert r.std == (pytest.approx(both.std(ddof=1), rel=1e-6, abs=1e-9) if len(both) > 1 else None)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            low, high = np.searchsorted(both, q, "left"), np.searchsorted(both, q, "right")
            assert low < high and low - max(1, 0.01 * len(both)) <= p * len(both) <= high + max(1, 0.01 * len(both))


def test_day_by_day_equals_history_at_once(spark, tmp_path):
    # Made-up values: a constant column far from zero, and one that is missing on the second day.
    start = dt.date(2026, 1, 5)
    rows = [(start + dt.timedelta(days=d), 25000.1, float(i * d) if d != 1 else float("nan")) for d in range(4) for i in range(50)]
    df = spark.createDataFrame(rows, "day date, a double, b double")
    for d in range(4):
        add_days(df.where(f"day = date'{start + dt.timedelta(days=d)}'"), ["a", "b"], str(tmp_path / "days"))
    add_days(df, ["a", "b"], str(tmp_path / "days"))
    add_days(df, ["a", "b"], str(tmp_path / "once"))
    values = {"a": {}, "b": {}}
    for day, a, b in rows:
        values["a"].setdefault(day, []).append(a)
        if b == b:
            values["b"].setdefault(day, []).append(b)
    for table in ("days", "once"):
        check(profile_by_day(spark, str(tmp_path / table)).collect(), values)
