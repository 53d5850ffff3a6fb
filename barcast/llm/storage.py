"""Intermediate tables of the corpus jobs.

They are written under the cluster's shared checkpoint folder and read back,
so a lost executor costs a re-read and not a recomputation. Once a table is
written, the shuffle files that led to it are of no more use; Spark removes
them at the end of the write instead of at some later garbage collection.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from barcast.sources.storage import run_dir

FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Whole texts sent to Python at a time; both sides hold several copies of a batch.
TEXT_ROWS = 1000


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run a block with a session setting, then restore what was set before."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def limit_text_batches(spark: SparkSession) -> None:
    """Send Python functions at most ``TEXT_ROWS`` rows at a time for the rest of the session.

    For results that run such functions on whole texts only when their caller
    writes them. Python processes keep the memory of their largest batch and
    are used again by later jobs.
    """
    rows = int(spark.conf.get(BATCH_ROWS))
    if not 0 < rows <= TEXT_ROWS:
        spark.conf.set(BATCH_ROWS, str(TEXT_ROWS))


def stored(df: DataFrame, job: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` to a new shared folder and return it as read from there.

    ``batch_rows`` bounds the rows that Python functions in ``df`` get at a time.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    rows = str(batch_rows or spark.conf.get(BATCH_ROWS))
    with setting(spark, CLEAN_UP, "true"), setting(spark, BATCH_ROWS, rows):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    FOLDERS[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that ``stored`` wrote and that no later step reads."""
    context = table.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(FOLDERS.pop(table))
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
