"""SQL building blocks shared by the reference queries that test each job.

Each job with an exact answer carries a reference SQL text (DuckDB dialect)
over tables registered under their own names. These common table
expressions state the inputs once: the current bars and the time-ordered
supervised frame.
"""

from __future__ import annotations

from barcast.functions.columns import FEATURE_SOURCES, LAG_FEATURES, NUMERIC_BAR_COLUMNS

# Current bars: the latest delivery of each (instrument_id, date).
LATEST_BARS_CTE = """bars AS (
  SELECT * FROM bar_feed
  QUALIFY row_number() OVER (PARTITION BY instrument_id, date ORDER BY loaded_at DESC) = 1
)"""


def lag_select(cols, window: str = "w") -> str:
    return ",\n    ".join(f'lag("{c}") OVER {window} AS "Lag_{c}"' for c in cols)


def present_all(cols) -> str:
    return " AND ".join(f'"{c}" IS NOT NULL AND NOT isnan("{c}")' for c in cols)


# Time-ordered supervised frame: close plus the previous bar's 23 sources,
# complete rows only.
FRAME_CTE = (
    LATEST_BARS_CTE
    + """,
lagged AS (
  SELECT instrument_id, date, close,
    """
    + lag_select(FEATURE_SOURCES)
    + """
  FROM bars
  WINDOW w AS (PARTITION BY instrument_id ORDER BY date)
),
frame AS (
  SELECT * FROM lagged WHERE """
    + present_all(("close",) + LAG_FEATURES)
    + """
)"""
)

# Bars with all four prices present, numbered per instrument in date order.
PRICED_BARS_CTE = (
    LATEST_BARS_CTE
    + """,
priced AS (
  SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY date) - 1 AS t
  FROM bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
)"""
)

ALL_NUMERIC = NUMERIC_BAR_COLUMNS
