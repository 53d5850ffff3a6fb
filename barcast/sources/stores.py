"""Storage formats of the workflow: CSV frames, split folders, scaler tables.

CSV is written with a header and read back by header name, each column cast
to the type it was written from, so a frame survives the round trip
exactly (Spark writes doubles with enough digits to read back unchanged).
Splits are stored partitioned by ``split``, so reading one split touches
only its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header row and no index column."""
    (df.write.mode("overwrite").option("header", True).option("timestampNTZFormat", NTZ_FORMAT)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ",") -> DataFrame:
    """Read delimited text with a header: columns found by header name.

    With ``schema`` each named column is cast to its type (an explicit schema
    avoids the extra pass of inference and keeps ``nan`` from turning a
    column into text). Without one, types are inferred, and lower-case
    ``nan`` is read as NaN.
    """
    if schema is None:
        return (spark.read.option("header", True).option("inferSchema", True).option("sep", sep)
                .option("nanValue", "nan").csv(path))
    raw = (spark.read.option("header", True).option("inferSchema", False).option("nanValue", "NaN")
           .option("sep", sep).csv(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_splits(df: DataFrame, path: str) -> None:
    """Store rows partitioned by their ``split`` column."""
    df.write.mode("overwrite").partitionBy("split").parquet(path)


def read_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read one stored split; the partition filter prunes the other folders."""
    return spark.read.parquet(path).where(F.col("split") == split).drop("split")
