"""Session settings sized to the input.

Shuffle partitions are sized so each holds about 128 MB of the input, file
splits stay at 128 MB, and adaptive execution coalesces small partitions,
splits skewed join partitions and turns joins into broadcasts only when a
side's measured size is under the threshold.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def input_bytes(spark: SparkSession, root: str, tables: list[str]) -> int:
    """Total size on storage of ``<root>/<table>.parquet`` for the given tables."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(os.path.join(root, f"{name}.parquet"))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total


def sized_conf(total_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a job reading ``total_bytes`` on ``cores`` executor cores."""
    partitions = max(cores, -(-total_bytes // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_sized_conf(spark: SparkSession, root: str, tables: list[str], cores: int) -> dict[str, str]:
    """Apply ``sized_conf`` for the given input tables to a running session."""
    conf = sized_conf(input_bytes(spark, root, tables), cores)
    for k, v in conf.items():
        spark.conf.set(k, v)
    return conf
