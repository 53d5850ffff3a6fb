"""Exact, per-series train/validation/test splits.

Sizes are computed with integer arithmetic from each series' row count, so
they never depend on floating-point rounding or on partitioning. Ordered
splits cut by position in time; the random split ranks rows by a seeded
hash of their identity, so a seed reproduces the same assignment on any
cluster layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.frame import positions_chunked, positions_ranged, series_window
from barcast.operators.ranges import join_series


def _floor_frac(n: Column, tenths: int) -> Column:
    """floor(tenths / 10 * n), exactly."""
    return F.floor((n * tenths) / 10).cast("long")


def _ceil_frac(n: Column, tenths: int) -> Column:
    return F.ceil((n * tenths) / 10).cast("long")


def _label(position: Column, cuts: Sequence[tuple[Column, str]], last: str) -> Column:
    out = None
    for limit, name in cuts:
        out = F.when(position <= limit, F.lit(name)) if out is None else out.when(position <= limit, F.lit(name))
    return out.otherwise(F.lit(last))


def _position_and_count(df: DataFrame, order_by, keys, chunked: bool = False):
    if chunked and len(order_by) == 1:
        return positions_chunked(df, order_by[0], keys)
    if chunked:
        return positions_ranged(df, order_by, keys)
    pos = F.row_number().over(series_window(keys, order_by)).cast("long")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return df.withColumn("_pos", pos).withColumn("_n", n)


def split_ordered(
    df: DataFrame, order_by=("date",), keys=("instrument_id",), train_tenths: int = 8, chunked: bool = False
) -> DataFrame:
    """First floor(0.8 n) rows of each series are 'train', the rest 'test'.

    ``chunked`` is for series too long for one task: it numbers rows per day (one
    time column) or per range of the order (several columns), and adds the
    counts of earlier days or ranges.
    """
    d = _position_and_count(df, order_by, keys, chunked)
    t = _floor_frac(F.col("_n"), train_tenths)
    return d.withColumn("split", _label(F.col("_pos"), [(t, "train")], "test")).drop("_pos", "_n")


def split_ordered_three(
    df: DataFrame, order_by=("date",), keys=("instrument_id",), train_tenths: int = 6, chunked: bool = False
) -> DataFrame:
    """First t = floor(0.6 n) rows 'train', next floor((n - t) / 2) 'val', rest 'test'.

    An odd remainder's extra row goes to test, so the splits always cover
    the series.
    """
    d = _position_and_count(df, order_by, keys, chunked)
    n = F.col("_n")
    t = _floor_frac(n, train_tenths)
    v = F.floor((n - t) / 2).cast("long")
    return d.withColumn("split", _label(F.col("_pos"), [(t, "train"), (t + v, "val")], "test")).drop("_pos", "_n")


def split_random(
    df: DataFrame,
    id_cols: Sequence[str] = ("instrument_id", "date"),
    keys: Sequence[str] = ("instrument_id",),
    seed: int = 42,
    holdout_tenths: int = 4,
) -> DataFrame:
    """Random split with exact sizes: h = ceil(0.4 n) held out, ceil(h / 2) of them test.

    Rows are ordered within their series by a hash of the seed and the row's
    identity (ties by identity), which is a pure function of the row, so the
    assignment is repeatable whatever the partitioning. No series is sorted:
    row counts per leading 12 bits of the hash tell which buckets hold the last
    training and the last validation row; only those are ranked, and every row
    is then compared with the two rows found. Identities
    must be unique for the sizes to be exact.
    """
    place = F.struct(F.xxhash64(F.lit(seed), *id_cols).alias("h"), *id_cols)
    rows = df.withColumn("_place", place).withColumn("_bucket", F.shiftright("_place.h", 52))
    n, series = F.col("_n"), Window.partitionBy(*keys)
    held_out = _ceil_frac(n, holdout_tenths)
    ends = F.array(n - held_out, n - F.ceil(held_out / 2).cast("long"))
    buckets = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size")).withColumns({
        "_upto": F.sum("_size").over(series.orderBy("_bucket")), "_n": F.sum("_size").over(series)})
    ending = buckets.select(*keys, "_bucket", "_size", "_upto", F.posexplode(ends).alias("_part", "_end")).where(
        "_end <= _upto AND _end > _upto - _size").withColumn("_rank", F.expr("_end - _upto + _size"))
    ranked = join_series(rows.select(*keys, "_bucket", "_place"), ending, [*keys, "_bucket"], "inner").withColumn(
        "_pos", F.row_number().over(Window.partitionBy(*keys, "_bucket", "_part").orderBy("_place")))
    last = ranked.where("_pos = _rank").groupBy(*keys).agg(
        F.max(F.when(F.col("_part") == 0, F.col("_place"))).alias("_train"),
        F.max(F.when(F.col("_part") == 1, F.col("_place"))).alias("_val"))
    out = join_series(rows, last, keys)
    return out.withColumn("split", _label(F.col("_place"), [(F.col("_train"), "train"), (F.col("_val"), "val")], "test")).drop(
        "_place", "_bucket", "_train", "_val")
