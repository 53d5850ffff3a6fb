"""Order within a series that is too long for one task.

A window over a whole series runs in one task. ``with_ranges`` cuts the order
into ranges of similar size instead, at points drawn from the data, so that ties
and skewed values make no range much larger than others. Work inside a range
then needs only the range itself and a small table with one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_RANGE = 1_000_000
DRAWN_PER_RANGE = 32
STRIDES = [1 << k for k in range(20, -1, -1)]


def join_series(df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Add the columns of a table about whole series; a NULL key is a series too.

    Without ``keys`` the table must have exactly one row.
    """
    if not keys:
        return df.crossJoin(F.broadcast(table))
    renamed = table.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    same = reduce(and_, [df[k].eqNullSafe(renamed[f"_key_{k}"]) for k in keys])
    return df.join(renamed, same, how).drop(*[f"_key_{k}" for k in keys])


def with_ranges(
    df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = (), rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Add ``_order``, the row's place as one comparable value, and ``_range``, its range (from 0).

    Order is ascending with NULL first and NaN last. All rows of a range come
    before those of the next one in their series. Rows equal in ``order_by``
    stay in one range, so ``order_by`` should tell the rows of a series apart.
    Cut points are chosen by the rows' hash: equal tables give equal ranges, and
    no range is ever empty. There is about one cut point per
    ``rows_per_range`` rows, which bounds the table that is sent to every task.
    """
    df = df.withColumn("_order", F.struct(*order_by))
    every = max(1, rows_per_range // DRAWN_PER_RANGE)
    drawn = df.where(F.pmod(F.xxhash64(*keys, "_order"), F.lit(every)) == 0)
    per_cut = max(1, rows_per_range // every)
    cuts = drawn.groupBy(*keys).agg(F.array_sort(F.collect_set("_order")).alias("_drawn")).select(
        *keys, F.filter("_drawn", lambda _, i: (i > 0) & (i % per_cut == 0)).alias("_cuts"))
    if keys:
        cuts = F.broadcast(cuts.where(F.size("_cuts") > 0))
    # Binary search: how many cut points are not above the row.
    below = F.aggregate(
        F.array(*[F.lit(s) for s in STRIDES]), F.lit(0),
        lambda at, stride: F.when(F.get("_cuts", at + stride - 1) <= F.col("_order"), at + stride).otherwise(at))
    return join_series(df, cuts, keys).withColumn(
        "_range", F.when(F.col("_cuts").isNull(), 0).otherwise(below)).drop("_cuts")
