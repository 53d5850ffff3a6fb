"""Min-max scaling: fit, apply, invert, store.

A fitted scaler is a small table of (column, min, max), optionally per
series key. Fitting is one aggregation; applying is column arithmetic, so
scaling stays inside whole-stage code generation and never calls Python.

A scaler fitted over a whole table has one row per column: it is collected
(its size is the number of columns, not of rows) and applied as literals.
A per-series scaler has one row per series; it is joined on the key, and
adaptive execution broadcasts it only when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCALER_COLUMNS = ("column_name", "role", "position", "col_min", "col_max")


def scaled(x: Column, lo: Column, hi: Column, constant: float = 0.0) -> Column:
    """(x - lo) / (hi - lo), or ``constant`` when hi equals lo; not clipped."""
    return F.when(hi == lo, F.lit(constant)).otherwise((x - lo) / (hi - lo))


def unscaled(z: Column, lo: Column, hi: Column) -> Column:
    """z (hi - lo) + lo: the inverse of ``scaled``."""
    return z * (hi - lo) + lo


@dataclass
class MinMaxScaler:
    """Scaler fitted over a whole table: column -> (min, max), in fit order."""

    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)
    constant: float = 0.0

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str], constant: float = 0.0) -> MinMaxScaler:
        row = df.agg(*[F.min(c).alias(f"min__{c}") for c in cols], *[F.max(c).alias(f"max__{c}") for c in cols]).first()
        return cls({c: (row[f"min__{c}"], row[f"max__{c}"]) for c in cols}, constant)

    def column(self, name: str, source: str | Column | None = None) -> Column:
        lo, hi = self.ranges[name]
        x = F.col(name) if source is None else (F.col(source) if isinstance(source, str) else source)
        if lo is None or hi is None:
            return F.lit(None).cast("double")
        return scaled(x, F.lit(float(lo)), F.lit(float(hi)), self.constant)

    def transform(self, df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
        """Replace each column by its scaled value."""
        return df.withColumns({c: self.column(c) for c in (cols or list(self.ranges))})

    def inverse(self, z: str | Column, like: str) -> Column:
        """Return a scaled value to the units of column ``like``."""
        lo, hi = self.ranges[like]
        zc = F.col(z) if isinstance(z, str) else z
        return unscaled(zc, F.lit(float(lo)), F.lit(float(hi)))

    def to_frame(self, spark: SparkSession, role: str = "feature") -> DataFrame:
        rows = [(c, role, i, float(lo) if lo is not None else None, float(hi) if hi is not None else None)
                for i, (c, (lo, hi)) in enumerate(self.ranges.items())]
        return spark.createDataFrame(
            rows, "column_name string, role string, position int, col_min double, col_max double"
        )

    @classmethod
    def from_frame(cls, df: DataFrame, role: str = "feature", constant: float = 0.0) -> MinMaxScaler:
        """Read a stored scaler table back, in its stored position order."""
        rows = df.where(F.col("role") == role).orderBy("position").collect()
        return cls({r["column_name"]: (r["col_min"], r["col_max"]) for r in rows}, constant)


def fit_by_key(df: DataFrame, cols: Sequence[str], keys: Sequence[str], where: Column | None = None) -> DataFrame:
    """Per-key minimum and maximum of each column, one wide row per key.

    ``where`` restricts the rows the scaler learns from (e.g. training rows).
    """
    src = df if where is None else df.where(where)
    return src.groupBy(*keys).agg(
        *[F.min(c).alias(f"min__{c}") for c in cols], *[F.max(c).alias(f"max__{c}") for c in cols]
    )


def transform_by_key(
    df: DataFrame, stats: DataFrame, cols: Sequence[str], keys: Sequence[str], constant: float = 0.0
) -> DataFrame:
    """Scale each column with the stats of its row's key; the stats columns are dropped."""
    joined = df.join(stats, list(keys), "left")
    out = joined.withColumns(
        {c: scaled(F.col(c), F.col(f"min__{c}"), F.col(f"max__{c}"), constant) for c in cols}
    )
    return out.drop(*[x for x in stats.columns if x not in keys])


def long_stats(stats: DataFrame, cols: Sequence[str], keys: Sequence[str], role: str = "feature") -> DataFrame:
    """Reshape wide per-key stats into (keys, column_name, role, position, col_min, col_max)."""
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.lit(role).alias("role"), F.lit(i).alias("position"),
                 F.col(f"min__{c}").alias("col_min"), F.col(f"max__{c}").alias("col_max"))
        for i, c in enumerate(cols)
    ]
    return stats.select(*keys, F.inline(F.array(*rows)))
