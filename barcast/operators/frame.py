"""Frame operators: lags, column selection, complete rows, head and tail.

Every operator takes and returns a lazy DataFrame. Order is always explicit
(``order_by``) and per series (``keys``): a DataFrame has no row order, so a
"previous row" only exists inside a window partitioned by series.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.columns import (
    FEATURE_SOURCES,
    KEEP_LIST,
    LAG_PREFIX,
    all_present,
    lag_name,
)
from barcast.operators.ranges import ROWS_PER_RANGE, join_series, with_ranges


def _order_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def series_window(keys: Sequence[str], order_by: Sequence[str | Column]):
    return Window.partitionBy(*keys).orderBy(*_order_cols(order_by))


def add_lags(
    df: DataFrame,
    cols: Sequence[str],
    order_by: Sequence[str | Column],
    keys: Sequence[str] = (),
    offset: int = 1,
    prefix: str = LAG_PREFIX,
) -> DataFrame:
    """Add ``<prefix><col>``: the value ``offset`` rows earlier in the series.

    The lag counts rows, so it steps across gaps in time. It is NULL on the
    first ``offset`` rows of each series and copies NULL and NaN as they are.
    All lags share one window specification, so Spark evaluates them in one
    Window operator after a single shuffle by ``keys``.
    """
    w = series_window(keys, order_by)
    return df.withColumns({lag_name(c, prefix): F.lag(F.col(c), offset).over(w) for c in cols})


def add_lags_chunked(
    df: DataFrame, cols: Sequence[str], time: str, keys: Sequence[str] = (), chunk: Column | None = None,
    prefix: str = LAG_PREFIX,
) -> DataFrame:
    """One-row lags of a long series, computed in chunks of its time column.

    A single window over a whole series puts the series in one task. Here
    the window runs per (series, chunk) -- by default per day -- and the
    first row of each chunk takes its values from the last row of the
    previous non-empty chunk, found in a small per-chunk table. The result
    equals ``add_lags(df, cols, [time], keys)``; a series of any length is
    spread over as many tasks as it has chunks.
    """
    chunk = F.to_date(F.col(time)) if chunk is None else chunk
    d = df.withColumn("_chunk", chunk)
    ck = [*keys, "_chunk"]
    w = Window.partitionBy(*ck).orderBy(time)
    d = d.withColumns({lag_name(c, prefix): F.lag(F.col(c)).over(w) for c in cols}).withColumn(
        "_first", F.row_number().over(w) == 1)
    last = d.groupBy(*ck).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(time)).alias("_last"))
    prev = last.withColumn("_prev", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_chunk"))).drop("_last")
    out = join_series(d, prev, ck)
    out = out.withColumns({
        lag_name(c, prefix): F.when(F.col("_first"), F.col("_prev")[c]).otherwise(F.col(lag_name(c, prefix)))
        for c in cols
    })
    return out.drop("_chunk", "_first", "_prev")


def add_lags_ranged(
    df: DataFrame, cols: Sequence[str], order_by: Sequence[str], keys: Sequence[str] = (), prefix: str = LAG_PREFIX,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """One-row lags of a long series in any ascending order (NULL first), computed in ranges of that order.

    Equals ``add_lags(df, cols, order_by, keys)``. The first row of each range
    takes its values from the last row of the range before it.
    """
    ranged = with_ranges(df, order_by, keys, rows_per_range)
    return add_lags_chunked(ranged, cols, "_order", keys, F.col("_range"), prefix).drop("_order", "_range")


def positions_ranged(
    df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = (), rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """``positions_chunked`` for any ascending order (NULL first)."""
    ranged = with_ranges(df, order_by, keys, rows_per_range)
    return positions_chunked(ranged, "_order", keys, F.col("_range")).drop("_order", "_range")


def positions_chunked(
    df: DataFrame, time: str, keys: Sequence[str] = (), chunk: Column | None = None
) -> DataFrame:
    """Add ``_pos`` (1-based position in the series by time) and ``_n`` (series length), in chunks.

    The position is the row number within the chunk plus the number of rows
    of all earlier chunks, from a small per-chunk count table.
    """
    chunk = F.to_date(F.col(time)) if chunk is None else chunk
    d = df.withColumn("_chunk", chunk)
    ck = [*keys, "_chunk"]
    d = d.withColumn("_rn", F.row_number().over(Window.partitionBy(*ck).orderBy(time)))
    sizes = d.groupBy(*ck).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *ck,
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
        F.sum("_size").over(Window.partitionBy(*keys)).alias("_n"),
    )
    out = join_series(d, sizes, ck).withColumn("_pos", (F.col("_rn") + F.col("_before")).cast("long"))
    return out.drop("_chunk", "_rn", "_before")


def lag_by_time(
    bars: DataFrame, cols: Sequence[str], keys=("instrument_id",), time="date", chunked: bool = False
) -> DataFrame:
    """Lags in time order: each bar receives the previous bar's values.

    ``chunked`` computes them per day with a boundary carry, for series too
    long for one task.
    """
    if chunked:
        return add_lags_chunked(bars, cols, time, keys)
    return add_lags(bars, cols, [time], keys)


def lag_by_value(
    bars: DataFrame, cols: Sequence[str], keys=("instrument_id",), value="close", tie="date", chunked: bool = False
) -> DataFrame:
    """Lags in order of ``value`` (NULL first, ties by ``tie``).

    Each bar receives the values of the next-cheaper bar. Ordering the lag
    window by the target leaks the target into the features; this variant
    exists to measure that leak, and time order is the sound choice.
    ``chunked`` computes the lags in ranges of the value, for series too long
    for one task.
    """
    if chunked:
        return add_lags_ranged(bars, cols, [value, tie], keys)
    return add_lags(bars, cols, [F.col(value).asc_nulls_first(), F.col(tie)], keys)


def keep_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep the named columns in the frame's own order; unknown names are ignored."""
    wanted = set(cols)
    return df.select(*[c for c in df.columns if c in wanted])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove the named columns; names the frame lacks are ignored."""
    return df.drop(*cols)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a NULL in any column of ``subset`` or a NaN in a double one."""
    return df.where(all_present(df, subset or df.columns))


def supervised_frame(
    bars: DataFrame,
    sources: Sequence[str] = FEATURE_SOURCES,
    target: str = "close",
    keys: Sequence[str] = ("instrument_id",),
    time: str = "date",
    by_value: bool = False,
    chunked: bool = False,
) -> DataFrame:
    """Current target plus the previous bar's ``sources``, complete rows only.

    Lagging happens before the filter: dropping rows first would change
    which bar is "previous". The filter stays above the window in the plan.
    ``chunked`` lags long series per day, or in ranges of the target if ``by_value``.
    """
    lagged = (
        lag_by_value(bars, sources, keys, target, time, chunked)
        if by_value
        else lag_by_time(bars, sources, keys, time, chunked)
    )
    lags = [lag_name(c) for c in sources]
    framed = lagged.select(*keys, time, target, *lags)
    return drop_incomplete(framed, [target, *lags])


def first_rows(df: DataFrame, k: int, order_by: Sequence[str | Column], keys: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows of each series by ``order_by``.

    Planned as a per-partition group limit before the shuffle, so each
    series sends at most ``k`` rows from each input partition.
    """
    rn = F.row_number().over(series_window(keys, order_by))
    return df.withColumn("_rn", rn).where(F.col("_rn") <= k).drop("_rn")


def head(df: DataFrame, k: int = 5, order_by=("date",), keys=("instrument_id",)) -> DataFrame:
    return first_rows(df, k, order_by, keys)


def tail(df: DataFrame, k: int = 5, order_by=("date",), keys=("instrument_id",)) -> DataFrame:
    """The last ``k`` rows of each series; sort by ``order_by`` to list them ascending."""
    return first_rows(df, k, [F.col(c).desc() for c in order_by], keys)


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack columns, in list order, into one array<double> column."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))


def unpack(df: DataFrame, col: str, names: Sequence[str]) -> DataFrame:
    """Turn an array column back into named columns, by position."""
    return df.withColumns({n: F.col(col)[i] for i, n in enumerate(names)})


def features_and_label(df: DataFrame, features: Sequence[str], target: str = "close", ids=("instrument_id", "date")):
    """Separate the label from the features: ``ids``, ``features`` array, ``label``."""
    return df.select(
        *ids,
        F.array(*[F.col(c) for c in features]).alias("features"),
        F.col(target).alias("label"),
    )


__all__ = [
    "KEEP_LIST",
    "add_lags",
    "add_lags_ranged",
    "assemble",
    "drop_columns",
    "drop_incomplete",
    "features_and_label",
    "first_rows",
    "head",
    "keep_columns",
    "lag_by_time",
    "lag_by_value",
    "series_window",
    "supervised_frame",
    "tail",
    "unpack",
]
