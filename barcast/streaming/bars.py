"""Streaming jobs over vendor bar deliveries.

Deliveries arrive as a stream of Parquet files in delivery order. Every
micro-batch is merged into a current-bars table (the latest delivery of each
bar wins); derived tables are then brought up to date for the instruments
the batch touched, from the earliest bar it revised onwards, because a
revised close changes every later recursive average and the next bar's
lags. Instruments the batch did not touch are never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barcast.functions.columns import exchange_time
from barcast.operators import frame as fr
from barcast.operators import indicators as ind
from barcast.streaming import sinks

KEYS = ["instrument_id", "date"]

# A derived table: recompute(current bars of touched instruments) -> rows keyed by instrument and date.
Derivation = Callable[[DataFrame], DataFrame]


def short_averages(bars: DataFrame) -> DataFrame:
    """5-bar simple and exponential averages of close over bars with a close."""
    b = ind.with_index(bars.where(F.col("close").isNotNull() & ~F.isnan("close")).select(*KEYS, "close"))
    b = ind.sma(b, periods=(5,))
    emas = ind.recursive_indicators(b.select(*KEYS, "close", "sma5"), ["ema"], carry=["close", "sma5"])
    return emas.select(*KEYS, "close", "sma5", "ema5")


def scores_with(prediction_of: Callable[[], object]) -> Derivation:
    """Derivation scoring each supervised row with a stored model's prediction column."""
    def derive(bars: DataFrame) -> DataFrame:
        f = fr.supervised_frame(bars)
        return f.select(*KEYS, "close", prediction_of().alias("pred"))

    return derive


def start_bar_merge(
    spark: SparkSession, source: str, schema: StructType, bars_table: str, checkpoint: str,
    derived: dict[str, Derivation] | None = None, files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Merge bar deliveries into ``bars_table`` and refresh each derived table.

    ``derived`` maps a table path to the function that recomputes its rows
    from the current bars of the touched instruments.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    deliveries = reader.parquet(source)
    derived = derived or {}

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            sinks.upsert_latest(spark, batch, bars_table, f"{checkpoint}-staging/bars", KEYS, "loaded_at", "date")
            if not derived:
                return
            touched = batch.groupBy("instrument_id").agg(F.min("date").alias("from_time"))
            current = sinks.read_table(spark, bars_table).join(touched.select("instrument_id"), "instrument_id",
                                                                "left_semi")
            for i, (table, derive) in enumerate(derived.items()):
                rows = derive(current).join(touched, "instrument_id").where(F.col("date") >= F.col("from_time"))
                sinks.replace_ranges(spark, rows.drop("from_time"), touched, table,
                                     f"{checkpoint}-staging/derived{i}", "instrument_id", "date")
        finally:
            batch.unpersist()

    writer = deliveries.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_revision_counts(
    spark: SparkSession, source: str, schema: StructType, tables: str, checkpoint: str, closes: str = "15:30:00",
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep count of the bar revisions that a live feed delivers after the bar's session has closed.

    A revision is a delivery of a bar that was delivered before. Three tables
    under ``tables`` carry the job from batch to batch: each bar's first
    delivery, the late revisions themselves by ``delivery_seq``, and their counts
    per instrument and day of delivery. Each is merged by key, so a repeated
    delivery or batch counts once. Files must arrive in order of ``delivery_seq``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    deliveries = reader.parquet(source).select(
        *KEYS, "delivery_seq", exchange_time("delivered_at").alias("delivered"), (-F.col("delivery_seq")).alias("earliness"))
    first, late, counts = (f"{tables}/{name}" for name in ("first", "late", "counts"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            def staging(name: str) -> str:
                return f"{checkpoint}-staging/{name}"

            sinks.upsert_latest(spark, batch.select(*KEYS, "delivery_seq", "earliness"), first, staging("first"), KEYS, "earliness", "date")
            known = sinks.read_table(spark, first).select(*KEYS, F.col("delivery_seq").alias("first_seq"))
            closed = F.to_timestamp_ntz(F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit(f" {closes}")))
            revisions = batch.join(known, KEYS).where((F.col("delivery_seq") > F.col("first_seq")) & (F.col("delivered") >= closed))
            sinks.upsert_latest(spark, revisions.select("delivery_seq", *KEYS, "delivered"), late, staging("late"), ["delivery_seq"], "delivered", "delivered")
            if not sinks.table_exists(spark, late):
                return
            days = revisions.select(F.to_date("delivered").alias("day")).distinct()
            now = sinks.read_table(spark, late).withColumn("day", F.to_date("delivered")).join(days, "day", "left_semi").groupBy(
                "instrument_id", "day").agg(F.count(F.lit(1)).alias("revisions"), F.min("date").alias("oldest_bar"))
            sinks.upsert_latest(spark, now, counts, staging("counts"), ["instrument_id", "day"], "revisions", "day")
        finally:
            batch.unpersist()

    writer = deliveries.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def revision_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Late revisions per instrument and day of delivery, and how far back they reach."""
    counts = sinks.read_table(spark, f"{tables}/counts", "instrument_id long, day date, revisions long, oldest_bar timestamp_ntz")
    return counts.withColumn("days_back", F.date_diff("day", F.to_date("oldest_bar")))


def current_bars(spark: SparkSession, table: str) -> DataFrame:
    """The merged bars table, one row per bar, without its partition column."""
    return sinks.read_table(spark, table)
