"""Jobs over the vendor bars: lags, the supervised frame, column selection, splits.

Every job reads ``bar_feed`` under ``root``, reduces it to current bars and
returns a lazy DataFrame. The bars are clustered by instrument once, so the
latest-delivery reduction, the lag window and the split windows all run on
that single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.columns import (
    FEATURE_SOURCES,
    INDICATORS,
    KEEP_LIST,
    LAG_FEATURES,
    NUMERIC_BAR_COLUMNS,
    PRICES,
)
from barcast.operators import frame as fr
from barcast.operators import splits as sp
from barcast.sources.sql_parts import FRAME_CTE, LATEST_BARS_CTE, lag_select
from barcast.sources.tables import latest_bars, read_table

LAGGED_COLUMNS = PRICES + ("volume",) + INDICATORS


def bars(spark: SparkSession, root: str, columns=None, by_series: bool = True) -> DataFrame:
    """Current bars, clustered by instrument for the per-series windows that follow.

    Jobs that spread one series over several tasks leave out ``by_series``.

    ``columns`` prunes the scan before the latest-delivery reduction, which
    packs the remaining columns into one value and so would otherwise keep
    every column alive.
    """
    feed = read_table(spark, root, "bar_feed")
    if columns is not None:
        keep = ["instrument_id", "date", "loaded_at"]
        feed = feed.select(*keep, *[c for c in columns if c not in keep])
    return latest_bars(feed.repartition("instrument_id") if by_series else feed)


def frame(spark: SparkSession, root: str) -> DataFrame:
    """The time-ordered supervised frame: close and 23 lags, complete rows."""
    return fr.supervised_frame(bars(spark, root, FEATURE_SOURCES))


def lags_in_time_order(spark: SparkSession, root: str) -> DataFrame:
    """Every price, volume and indicator of the previous bar, per instrument by date."""
    lagged = fr.lag_by_time(bars(spark, root), LAGGED_COLUMNS)
    return lagged.select("instrument_id", "date", *[fr.lag_name(c) for c in LAGGED_COLUMNS])


LAGS_IN_TIME_ORDER_SQL = (
    "WITH "
    + LATEST_BARS_CTE
    + "\nSELECT instrument_id, date,\n    "
    + lag_select(LAGGED_COLUMNS)
    + "\nFROM bars WINDOW w AS (PARTITION BY instrument_id ORDER BY date)"
)


def lags_in_close_order(spark: SparkSession, root: str) -> DataFrame:
    """Lags taken in order of close (NULL first, ties by date): the leaking variant."""
    lagged = fr.lag_by_value(bars(spark, root, by_series=False), LAGGED_COLUMNS, chunked=True)
    return lagged.select("instrument_id", "date", "close", *[fr.lag_name(c) for c in LAGGED_COLUMNS])


LAGS_IN_CLOSE_ORDER_SQL = (
    "WITH "
    + LATEST_BARS_CTE
    + "\nSELECT instrument_id, date, close,\n    "
    + lag_select(LAGGED_COLUMNS)
    + "\nFROM bars WINDOW w AS (PARTITION BY instrument_id ORDER BY close ASC NULLS FIRST, date)"
)


def time_ordered_frame(spark: SparkSession, root: str) -> DataFrame:
    return frame(spark, root)


TIME_ORDERED_FRAME_SQL = "WITH " + FRAME_CTE + "\nSELECT * FROM frame"


def first_bars(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The first ``k`` bars of each instrument by date, all columns."""
    return fr.head(bars(spark, root), k)


FIRST_BARS_SQL = (
    "WITH " + LATEST_BARS_CTE + "\nSELECT * FROM bars "
    "QUALIFY row_number() OVER (PARTITION BY instrument_id ORDER BY date) <= 5"
)


def last_bars(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The last ``k`` bars of each instrument, listed in ascending date."""
    return fr.tail(bars(spark, root), k).orderBy("instrument_id", "date")


LAST_BARS_SQL = (
    "WITH " + LATEST_BARS_CTE + "\nSELECT * FROM bars "
    "QUALIFY row_number() OVER (PARTITION BY instrument_id ORDER BY date DESC) <= 5\n"
    "ORDER BY instrument_id, date"
)


def ordered_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 split of each instrument's frame rows by time."""
    return sp.split_ordered(frame(spark, root)).select("instrument_id", "date", "split")


ORDERED_SPLIT_SQL = (
    "WITH "
    + FRAME_CTE
    + """,
ranked AS (
  SELECT instrument_id, date,
         row_number() OVER (PARTITION BY instrument_id ORDER BY date) AS pos,
         count(*) OVER (PARTITION BY instrument_id) AS n
  FROM frame
)
SELECT instrument_id, date, CASE WHEN pos <= (8 * n) // 10 THEN 'train' ELSE 'test' END AS split
FROM ranked"""
)


def ordered_three_way_split(spark: SparkSession, root: str) -> DataFrame:
    """60/20/20 split of each instrument's frame rows by time."""
    return sp.split_ordered_three(frame(spark, root)).select("instrument_id", "date", "split")


THREE_WAY_SPLIT_CTE = (
    FRAME_CTE
    + """,
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY instrument_id ORDER BY date) AS pos,
         count(*) OVER (PARTITION BY instrument_id) AS n
  FROM frame
),
split_frame AS (
  SELECT *, CASE WHEN pos <= (6 * n) // 10 THEN 'train'
                 WHEN pos <= (6 * n) // 10 + (n - (6 * n) // 10) // 2 THEN 'val'
                 ELSE 'test' END AS split
  FROM ranked
)"""
)

ORDERED_THREE_WAY_SPLIT_SQL = "WITH " + THREE_WAY_SPLIT_CTE + "\nSELECT instrument_id, date, split FROM split_frame"


def random_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Seeded 60/20/20 random split with exact per-instrument sizes."""
    return sp.split_random(frame(spark, root), seed=seed).select("instrument_id", "date", "split")


def assembled_keep_list(spark: SparkSession, root: str) -> DataFrame:
    """The 24 kept columns packed into one array per row, in keep-list order."""
    packed = fr.assemble(frame(spark, root), KEEP_LIST)
    return packed.select("instrument_id", "date", "features", F.size("features").alias("width"))


ASSEMBLED_KEEP_LIST_SQL = (
    "WITH " + FRAME_CTE + "\nSELECT instrument_id, date, ["
    + ", ".join(f'"{c}"' for c in KEEP_LIST)
    + "]::DOUBLE[] AS features, 24::INTEGER AS width FROM frame"
)


def unpacked_keep_list(spark: SparkSession, root: str) -> DataFrame:
    """Packs the 24 kept columns and unpacks them again by position."""
    packed = fr.assemble(frame(spark, root), KEEP_LIST, "packed")
    out = fr.unpack(packed.select("instrument_id", "date", "packed"), "packed", KEEP_LIST)
    return out.select("instrument_id", "date", F.size("packed").alias("width"), *KEEP_LIST)


UNPACKED_KEEP_LIST_SQL = (
    "WITH " + FRAME_CTE + "\nSELECT instrument_id, date, 24::INTEGER AS width, "
    + ", ".join(f'"{c}"' for c in KEEP_LIST)
    + " FROM frame"
)


def bars_without_date_volume(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered row with date and volume removed, as the analysis profiles it."""
    return fr.drop_columns(read_table(spark, root, "bar_feed"), ["date", "volume", "not_a_column"])


BARS_WITHOUT_DATE_VOLUME_SQL = "SELECT * EXCLUDE (date, volume) FROM bar_feed"

KEEP_LIST_SAMPLE = ("close", "TYPPRICE", "open", "sma5", "Lag_close")


def kept_columns(spark: SparkSession, root: str) -> DataFrame:
    """Only the listed columns that exist, in the table's own order."""
    return fr.keep_columns(read_table(spark, root, "bar_feed"), KEEP_LIST_SAMPLE)


KEPT_COLUMNS_SQL = "SELECT open, close, sma5, TYPPRICE FROM bar_feed"


def split_features_and_label(spark: SparkSession, root: str) -> DataFrame:
    """The 23 lags as one features array and close as the label."""
    return fr.features_and_label(frame(spark, root), LAG_FEATURES)


FEATURES_AND_LABEL_SQL = (
    "WITH " + FRAME_CTE + "\nSELECT instrument_id, date, ["
    + ", ".join(f'"{c}"' for c in LAG_FEATURES)
    + "] AS features, close AS label FROM frame"
)


def complete_bars(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows with no NULL and no NaN anywhere, repeats kept."""
    return fr.drop_incomplete(read_table(spark, root, "bar_feed"))


COMPLETE_BARS_SQL = (
    "SELECT * FROM bar_feed WHERE instrument_id IS NOT NULL AND date IS NOT NULL AND volume IS NOT NULL "
    "AND loaded_at IS NOT NULL AND "
    + " AND ".join(f'"{c}" IS NOT NULL AND NOT isnan("{c}")' for c in NUMERIC_BAR_COLUMNS if c != "volume")
)

FRAME_COLUMNS = ("instrument_id", "date", "close") + LAG_FEATURES
