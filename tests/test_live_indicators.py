"""Indicators on a live feed equal those of a batch run over the final bars."""

from __future__ import annotations

import math

import pytest
from barcast.operators.running_indicators import OUTPUTS, RunningIndicators
from barcast.sources.tables import read_table
from barcast.streaming.live_indicators import live_indicators, start_live_indicators


def test_stored_state_continues_exactly():
    bars = [(100 + 3 * math.sin(i) + 1, 100 + 3 * math.sin(i) - 1, 100 + 3 * math.sin(i + 0.3)) for i in range(120)]
    whole, parts = RunningIndicators(), RunningIndicators()
    for bar in bars:
        expected = whole.add(*bar)
        parts = RunningIndicators(parts.state())
        assert parts.add(*bar) == expected
    flat = RunningIndicators()
    values = [dict(zip(OUTPUTS, flat.add(5.0, 5.0, 5.0))) for _ in range(40)]
    assert values[-1]["CCI5"] is None and values[-1]["ADX5"] == 0 and values[-1]["KAMA30"] == 5
