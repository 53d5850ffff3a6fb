"""All indicators of every instrument, kept current on a live feed with revisions.

Spark's state store holds, per instrument and day, the day's bars and the
indicator state at its end. A new bar continues from the state of the day before;
a late revision goes back to the day before the revised bar and computes forward
from there, so earlier history is never read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StructType

from barcast.functions.columns import PRICES
from barcast.operators.running_indicators import OUTPUTS, RunningIndicators
from barcast.streaming import sinks

KEYS = ["instrument_id", "date"]
ROWS = "instrument_id long, date timestamp_ntz, version long, complete boolean, " + ", ".join(f"{c} double" for c in OUTPUTS)
DAY = "times array<long>, deliveries array<long>, " + ", ".join(f"{c} array<double>" for c in PRICES) + ", after array<double>"
PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class InstrumentIndicators(StatefulProcessor):
    """The state and update rule of one instrument."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getMapState("days", "day long", DAY)
        self.progress = handle.getValueState("progress", "version long, days array<long>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        version, known = self.progress.get() or (0, [])
        known = set(known)
        changed: dict[int, dict[int, tuple]] = {}
        for row in pd.concat(list(rows)).sort_values("delivery_seq")[["time", "delivery_seq", *PRICES]].itertuples(index=False, name=None):
            day = row[0] // 86_400_000_000
            if day not in changed:
                changed[day] = self.bars(day) if day in known else {}
            held = changed[day].get(row[0])
            if held is None or held[0] < row[1]:
                changed[day][row[0]] = row[1:]
        known |= changed.keys()
        days = sorted(known)
        first = days.index(min(changed))
        running = RunningIndicators(self.days.getValue((days[first - 1],))[-1] if first else None)
        out = []
        for day in days[first:]:
            bars = changed[day] if day in changed else self.bars(day)
            for time in sorted(bars):
                prices = bars[time][1:]
                complete = all(p == p for p in prices)
                out.append((key[0], time, version + 1, complete, *(running.add(*prices[1:]) if complete else [None] * len(OUTPUTS))))
            times = sorted(bars)
            self.days.updateValue((day,), (times, *[list(x) for x in zip(*[bars[t] for t in times])], running.state()))
        self.progress.update((version + 1, days))
        table = pd.DataFrame(out, columns=["instrument_id", "date", "version", "complete", *OUTPUTS])
        table["date"] = pd.to_datetime(table["date"], unit="us")
        yield table.astype({c: "float64" for c in OUTPUTS})

    def bars(self, day: int) -> dict[int, tuple]:
        """A stored day's bars by time: delivery number and prices."""
        times, *columns, _ = self.days.getValue((day,))
        return dict(zip(times, zip(*columns)))

    def close(self) -> None:
        pass


def start_live_indicators(
    spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str, files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``table`` at the indicators of every bar's latest delivery (greatest ``delivery_seq``).

    Repeated rows, other batch limits and restarts give the same table. The
    session needs the RocksDB state store (``PROVIDER``), which is set here.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", PROVIDER)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', date)")
    prices = [F.coalesce(c, F.lit(float("nan"))).alias(c) for c in PRICES]
    deliveries = reader.parquet(source).select("instrument_id", micros.alias("time"), "delivery_seq", *prices)
    values = deliveries.groupBy("instrument_id").transformWithStateInPandas(
        statefulProcessor=InstrumentIndicators(), outputStructType=ROWS, outputMode="Update", timeMode="None")

    def merge(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert_latest(spark, batch, table, f"{checkpoint}-staging", KEYS, "version", "date")

    writer = values.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def live_indicators(spark: SparkSession, table: str) -> DataFrame:
    """The current indicators of all complete bars."""
    found = sinks.read_table(spark, table, ROWS).where("complete")
    return found.select(*KEYS, *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in OUTPUTS])
