"""Technical indicators bar by bar, from a small state that can be stored and resumed.

The state holds what later values depend on: the latest bars, for indicators over
a fixed number of bars, and the running values of the recursive ones. Continuing
from a stored state gives the same values as starting at the first bar.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from barcast.operators.indicators import (
    ADX_PERIOD, BAND_PERIOD, BAND_WIDTH, CCI_PERIOD, EMA_PERIODS, KAMA_FAST, KAMA_PERIODS, KAMA_SLOW, ROC_PERIOD, SMA_PERIODS,
    TRIMA_PERIODS)

OUTPUTS = (
    *[f"sma{n}" for n in SMA_PERIODS], *[f"ema{n}" for n in EMA_PERIODS], "upperband", "middleband", "lowerband",
    *[f"KAMA{n}" for n in KAMA_PERIODS], *[f"TRIMA{n}" for n in TRIMA_PERIODS], "TYPPRICE", f"ADX{ADX_PERIOD}", f"ROC{ROC_PERIOD}",
    f"CCI{CCI_PERIOD}")
KEPT = max(*SMA_PERIODS, *KAMA_PERIODS, *TRIMA_PERIODS, BAND_PERIOD, ROC_PERIOD) + 1
RUNNING = len(EMA_PERIODS) + len(KAMA_PERIODS) + 4
# Below this, prices do not move and a ratio would divide rounding errors.
FLAT = 1e-9


def mean(values: Sequence[float]) -> float:
    return math.fsum(values) / len(values)


class RunningIndicators:
    """Feed bars in time order to ``add``; ``state`` is a flat list of numbers from which to continue."""

    def __init__(self, state: Sequence[float] | None = None) -> None:
        state = list(state or [0.0] * (1 + RUNNING))
        self.seen = int(state[0])
        self.running = state[1:1 + RUNNING]
        tail = state[1 + RUNNING:]
        self.high, self.low, self.close = (tail[i::3] for i in range(3))

    def state(self) -> list[float]:
        return [float(self.seen), *self.running, *[x for bar in zip(self.high, self.low, self.close) for x in bar]]

    def add(self, high: float, low: float, close: float) -> list[float | None]:
        """The indicators of the next bar in the order of ``OUTPUTS``; None until an indicator has enough bars."""
        t, c = self.seen, [*self.close, close]
        self.seen += 1
        before = (self.high[-1], self.low[-1], self.close[-1]) if t else None
        self.high, self.low, self.close = [*self.high, high][-KEPT:], [*self.low, low][-KEPT:], c[-KEPT:]
        emas, kamas = len(EMA_PERIODS), len(KAMA_PERIODS)

        sma = [mean(c[-n:]) if t >= n - 1 else None for n in SMA_PERIODS]
        for i, n in enumerate(EMA_PERIODS):
            if t >= n:
                self.running[i] += 2 / (n + 1) * (close - self.running[i])
            elif t == n - 1:
                self.running[i] = mean(c)
        ema = [self.running[i] if t >= n - 1 else None for i, n in enumerate(EMA_PERIODS)]
        for i, n in enumerate(KAMA_PERIODS, emas):
            if t >= n:
                path = math.fsum(abs(b - a) for a, b in zip(c[-n - 1:], c[-n:]))
                ratio = abs(close - c[-n - 1]) / path if path else 0.0
                speed = ratio * (2 / (KAMA_FAST + 1) - 2 / (KAMA_SLOW + 1)) + 2 / (KAMA_SLOW + 1)
                self.running[i] += speed ** 2 * (close - self.running[i])
            elif t == n - 1:
                self.running[i] = close
        kama = [self.running[i] if t >= n else None for i, n in enumerate(KAMA_PERIODS, emas)]

        bands = [None] * 3
        if t >= BAND_PERIOD - 1:
            middle = mean(c[-BAND_PERIOD:])
            width = BAND_WIDTH * math.sqrt(mean([(x - middle) ** 2 for x in c[-BAND_PERIOD:]]))
            bands = [middle + width, middle, middle - width]
        trima = [None if t < n - 1 else mean([mean(c[len(c) - k - (n + 1) // 2:len(c) - k]) for k in range(n // 2 + 1)]) for n in TRIMA_PERIODS]
        typical = [(h + lo + x) / 3 for h, lo, x in zip(self.high[-CCI_PERIOD:], self.low[-CCI_PERIOD:], self.close[-CCI_PERIOD:])]
        base = c[-ROC_PERIOD - 1] if t >= ROC_PERIOD else None
        roc = 100 * (close / base - 1) if base else None
        cci = None
        if t >= CCI_PERIOD - 1:
            middle = mean(typical)
            spread, off = mean([abs(p - middle) for p in typical]), typical[-1] - middle
            if spread >= FLAT:
                cci = 0.0 if abs(off) < FLAT else off / (0.015 * spread)
        return [*sma, *ema, *bands, *kama, *trima, typical[-1], self._direction(t, high, low, before, emas + kamas), roc, cci]

    def _direction(self, t: int, high: float, low: float, before: tuple[float, float, float] | None, at: int) -> float | None:
        if before is None:
            return None
        n, (last_high, last_low, last_close) = ADX_PERIOD, before
        up, down = high - last_high, last_low - low
        moves = (max(high - low, abs(high - last_close), abs(low - last_close)), up if up > max(down, 0) else 0.0, down if down > max(up, 0) else 0.0)
        for i, x in enumerate(moves, at):
            self.running[i] = self.running[i] * (1 - 1 / n if t > n else 1) + x
        if t < n:
            return None
        span, plus, minus = self.running[at:at + 3]
        plus, minus = (100 * x / span if span else 0.0 for x in (plus, minus))
        index = 100 * abs(plus - minus) / (plus + minus) if plus + minus else 0.0
        # The first value is the mean of n indexes; until then the running value is their sum so far, divided by n.
        self.running[at + 3] = self.running[at + 3] + index / n if t < 2 * n else ((n - 1) * self.running[at + 3] + index) / n
        return self.running[at + 3] if t >= 2 * n - 1 else None
