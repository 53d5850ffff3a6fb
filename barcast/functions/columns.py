"""Column lists of the bar layout and NaN-aware column predicates.

Vendor bars carry four prices, a volume and 22 precomputed indicators. The
lists below fix their names and order once, so every job lags, keeps, packs
and scales columns in the same order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

KEYS = ("instrument_id", "date")

PRICES = ("open", "high", "low", "close")

# The 22 vendor indicators, in the vendor file's column order.
INDICATORS = (
    "sma5", "sma10", "sma15", "sma20",
    "ema5", "ema10", "ema15", "ema20",
    "upperband", "middleband", "lowerband",
    "HT_TRENDLINE",
    "KAMA10", "KAMA20", "KAMA30",
    "TRIMA5", "TRIMA10", "TRIMA20",
    "TYPPRICE",
    "ADX5", "ROC5", "CCI5",
)

# Every numeric bar column: prices, volume, indicators.
NUMERIC_BAR_COLUMNS = PRICES + ("volume",) + INDICATORS

# Columns lagged into the supervised frame: the prices and the 19
# indicators from sma5 through TYPPRICE (the oscillators are left out).
FEATURE_SOURCES = PRICES + INDICATORS[: INDICATORS.index("TYPPRICE") + 1]

LAG_PREFIX = "Lag_"


def lag_name(column: str, prefix: str = LAG_PREFIX) -> str:
    return f"{prefix}{column}"


# The 23 lag features in bar column order.
LAG_FEATURES = tuple(lag_name(c) for c in FEATURE_SOURCES)

# The 24 columns of the close-order feature set, in keep-list order: the
# current close, the lagged prices in the order close, high, low, open,
# then the lagged indicators in bar column order.
KEEP_LIST = (
    "close", "Lag_close", "Lag_high", "Lag_low", "Lag_open",
    "Lag_sma5", "Lag_sma10", "Lag_sma15", "Lag_sma20",
    "Lag_ema5", "Lag_ema10", "Lag_ema15", "Lag_ema20",
    "Lag_upperband", "Lag_middleband", "Lag_lowerband",
    "Lag_HT_TRENDLINE", "Lag_KAMA10", "Lag_KAMA20", "Lag_KAMA30",
    "Lag_TRIMA5", "Lag_TRIMA10", "Lag_TRIMA20", "Lag_TYPPRICE",
)

# Columns drawn by the analysis charts.
TRACE_COLUMNS = ("open", "high", "low", "close", "sma5", "ema5", "ADX5", "ROC5", "CCI5")


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def present(df: DataFrame, name: str) -> Column:
    """True when a value is neither NULL nor, for floating columns, NaN."""
    c = F.col(name)
    if is_floating(df, name):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def all_present(df: DataFrame, names: Iterable[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & present(df, n)
    return cond


def nan_to_null(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating columns, so aggregates skip them."""
    names = [n for n in (names or df.columns) if is_floating(df, n)]
    return df.withColumns({n: F.nanvl(F.col(n), F.lit(None).cast("double")) for n in names})


# The feed's bar times are wall time at this offset.
EXCHANGE_OFFSET = "+05:30"


def exchange_time(instant: str) -> Column:
    """An instant as wall time at the exchange."""
    return F.convert_timezone(F.current_timezone(), F.lit(EXCHANGE_OFFSET), F.col(instant).cast("timestamp_ntz"))
