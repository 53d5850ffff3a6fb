"""Vendor bar quality jobs: hourly roll-up, rule validation, missing bars.

All three work on current bars (latest delivery) clustered by instrument.
Validation writes two tables, clean bars and quarantined bars with their
reasons, and returns the quarantine as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.plans.frames import bars
from barcast.sources import csv_types
from barcast.sources.sql_parts import LATEST_BARS_CTE
from barcast.sources.storage import run_dir
from barcast.sources.tables import read_table


def hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Vendor 5-minute bars rolled up to local clock hours per instrument.

    Bars without a close are skipped; open is the earliest bar's, close the
    latest bar's, volume summed as delivered.
    """
    b = bars(spark, root, ("open", "high", "low", "close", "volume")).where(F.col("close").isNotNull())
    return b.groupBy("instrument_id", F.date_trunc("hour", "date").alias("hour_start")).agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


HOURLY_ROLLUP_SQL = (
    "WITH " + LATEST_BARS_CTE + """
SELECT instrument_id, date_trunc('hour', date) AS hour_start, arg_min(open, date) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, date) AS close, sum(volume)::BIGINT AS volume, count(*)::BIGINT AS bars
FROM bars WHERE close IS NOT NULL GROUP BY 1, 2"""
)

# Rule codes, in alphabetical order, with the condition that breaks each rule.
RULES = (
    ("close_missing", "close IS NULL OR isnan(close)"),
    ("close_outside", "close IS NOT NULL AND NOT isnan(close) AND (close < low OR close > high)"),
    ("high_below_low", "high < low"),
    ("negative_volume", "volume < 0"),
    ("open_outside", "open < low OR open > high"),
)


def failed_rules():
    """Array of the codes of the rules a bar breaks, alphabetical; empty when clean."""
    checks = [F.when(F.coalesce(F.expr(cond), F.lit(False)), F.lit(code)) for code, cond in RULES]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def validated_bars(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split current bars into a clean table and a quarantine with reasons.

    Both tables are written under ``out_dir``; the quarantine is returned.
    """
    b = bars(spark, root).withColumn("reasons", failed_rules())
    out = out_dir or run_dir(spark, "bar_validation")
    checked = b.persist()
    try:
        checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{out}/clean")
        checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out}/quarantine")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{out}/quarantine").select("instrument_id", "date", "reasons")


def _validation_sql() -> str:
    cases = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{code}' END" for code, cond in RULES)
    return (
        "WITH " + LATEST_BARS_CTE + f""",
r AS (SELECT instrument_id, date, list_filter([{cases}], lambda x: x IS NOT NULL) AS reasons FROM bars)
SELECT instrument_id, date, reasons FROM r WHERE len(reasons) > 0"""
    )


VALIDATED_BARS_SQL = _validation_sql()


def missing_bars(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    """Gaps between consecutive bars of one instrument on the same local day.

    Each gap of more than ``minutes`` gives its first missing bar time, the
    next present bar time and the number of missing bars in between.
    """
    step = minutes * 60
    d = read_table(spark, root, "bar_feed").select("instrument_id", "date").distinct()
    w = Window.partitionBy("instrument_id", F.to_date("date")).orderBy("date")
    d = d.withColumn("next", F.lead("date").over(w))
    secs = F.expr("timestampdiff(SECOND, date, next)")
    return d.where(F.col("next").isNotNull() & (secs > step)).select(
        "instrument_id",
        (F.col("date") + F.make_dt_interval(mins=F.lit(minutes))).alias("gap_start"),
        F.col("next").alias("gap_end"),
        (F.floor(secs / step) - 1).cast("long").alias("missing"),
    )


MISSING_BARS_SQL = """
WITH d AS (SELECT DISTINCT instrument_id, date FROM bar_feed),
n AS (SELECT *, lead(date) OVER (PARTITION BY instrument_id, CAST(date AS DATE) ORDER BY date) AS next FROM d)
SELECT instrument_id, date + INTERVAL 5 MINUTE AS gap_start, next AS gap_end,
       (floor(epoch(next - date) / 300) - 1)::BIGINT AS missing
FROM n WHERE next IS NOT NULL AND epoch(next - date) > 300
"""


def ingested_vendor_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw vendor CSV lines into a typed bars table; quarantine bad lines.

    Both tables are written under ``out_dir`` with overwrite, so re-running
    on the same files leaves them unchanged. Returns the bars table.
    """
    from barcast.sources import vendor_csv as vc

    lines = vc.clean_lines(read_table(spark, root, "bar_files"))
    parsed = vc.parse_lines(lines, read_table(spark, root, "instruments")).persist()
    out = out_dir or run_dir(spark, "vendor_csv")
    try:
        vc.good_bars(parsed).write.mode("overwrite").parquet(f"{out}/bars")
        vc.bad_lines(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/bars").select(*vc.OUTPUT_COLUMNS)


def _ingest_sql() -> str:
    from barcast.sources.vendor_csv import NUMBER_COLUMNS

    def field(c):
        return f"CASE WHEN len(f) = len(names) THEN trim(f[list_position(names, '{c}')]) END"

    texts = ",\n    ".join(f"{field(c)} AS \"t_{c}\"" for c in ("date", *NUMBER_COLUMNS))
    values = []
    fails = []
    for c in NUMBER_COLUMNS:
        kind = "BIGINT" if c == "volume" else "DOUBLE"
        present = f"(\"t_{c}\" IS NOT NULL AND \"t_{c}\" NOT IN ('', 'nan', 'NaN'))"
        values.append(f"CASE WHEN {present} THEN TRY_CAST(\"t_{c}\" AS {kind}) END AS \"{c}\"")
        fails.append(f"({present} AND TRY_CAST(\"t_{c}\" AS {kind}) IS NULL)")
    dt = "regexp_replace(t_date, '\\+05:30$', '')"
    values.insert(0, f"CASE WHEN t_date IS NOT NULL AND {dt} <> '' THEN TRY_CAST({dt} AS TIMESTAMP) END AS date")
    fails.append(f"(t_date IS NOT NULL AND {dt} <> '' AND TRY_CAST({dt} AS TIMESTAMP) IS NULL)")
    return f"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, chr(13) || '$', '') AS line FROM bar_files
),
l2 AS (SELECT * FROM l WHERE line <> ''),
prints AS (SELECT file_name, bit_xor(hash(line_no, line)) AS p, count(*) AS n FROM l2 GROUP BY file_name),
keep AS (SELECT file_name FROM prints QUALIFY row_number() OVER (PARTITION BY p, n ORDER BY file_name) = 1),
hdr AS (SELECT file_name, list_transform(string_split(line, ','), lambda x: trim(x)) AS names FROM l2 WHERE line_no = 1),
d AS (
  SELECT l2.file_name, l2.line_no, h.names, string_split(l2.line, ',') AS f
  FROM l2 JOIN keep USING (file_name) JOIN hdr h USING (file_name) WHERE l2.line_no > 1
),
t AS (SELECT file_name, line_no, len(f) = len(names) AS width_ok,
    {texts}
  FROM d),
v AS (SELECT file_name, regexp_extract(file_name, '^vendor/([^/]+)/', 1) AS symbol,
    NOT width_ok OR {" OR ".join(fails)} AS bad,
    {", ".join(values)}
  FROM t)
SELECT i.instrument_id, v.date, {", ".join(f'v."{c}"' for c in NUMBER_COLUMNS)}, v.file_name
FROM v LEFT JOIN instruments i USING (symbol) WHERE NOT v.bad
"""


INGESTED_VENDOR_FILES_SQL = _ingest_sql()


def inferred_vendor_columns(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load raw vendor files of unknown layout: infer every column's type from all values, write a typed table.

    Returns the column report; the table lies in the run folder's ``rows``.
    """
    raw = read_table(spark, root, "bar_files")
    base = out_dir or run_dir(spark, "inferred_vendor_columns")
    csv_types.infer_columns(raw).write.mode("overwrite").parquet(f"{base}/columns")
    columns = spark.read.parquet(f"{base}/columns")
    # As many rows as the files have different column names.
    types = {r["column_name"]: r["data_type"] for r in columns.orderBy("column_name").collect()}
    csv_types.typed_rows(raw, types).write.mode("overwrite").parquet(f"{base}/rows")
    return columns


INFERRED_VENDOR_COLUMNS_SQL = r"""
WITH lines AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS fields FROM bar_files
  WHERE regexp_replace(line, '\r$', '') <> ''
),
headers AS (SELECT file_name, fields AS names FROM lines WHERE line_no = 1),
values_ AS (
  SELECT unnest(names) AS column_name, unnest(fields) AS text
  FROM lines JOIN headers USING (file_name) WHERE line_no > 1 AND len(fields) = len(names)
),
votes AS (
  SELECT column_name, count(*) AS fields, count(*) FILTER (WHERE text NOT IN ('', 'nan', 'NaN')) AS present,
         bool_and(regexp_full_match(text, '-?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL)
           FILTER (WHERE text NOT IN ('', 'nan', 'NaN')) AS is_bigint,
         bool_and(regexp_full_match(text, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
           FILTER (WHERE text NOT IN ('', 'nan', 'NaN')) AS is_double,
         bool_and(regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\+05:30)?')
                  AND TRY_CAST(text[:19] AS TIMESTAMP) IS NOT NULL) FILTER (WHERE text NOT IN ('', 'nan', 'NaN')) AS is_time
  FROM values_ GROUP BY column_name
),
columns_ AS (SELECT column_name, count(*) AS files FROM (SELECT file_name, unnest(list_distinct(names)) AS column_name FROM headers) GROUP BY 1)
SELECT column_name,
       CASE WHEN is_bigint THEN 'bigint' WHEN is_double THEN 'double' WHEN is_time THEN 'timestamp_ntz' ELSE 'string' END AS data_type,
       files, coalesce(present, 0) AS present, coalesce(fields - present, 0) AS missing
FROM columns_ LEFT JOIN votes USING (column_name)
"""


def vendor_tick_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Vendor 5-minute bars against bars rebuilt from current trades, per instrument.

    Vendor bar times are local wall times; each is placed on the UTC
    timeline with its instrument's time zone and matched to the trade bar of
    the same 5-minute bucket. Per instrument: bars on each side, matched
    bars, and the mean and largest absolute close difference over matched
    bars with both closes. The trade bars keep their aggregation
    partitioning, so only the vendor side moves for the join.
    """
    from barcast.operators.trades import FIVE_MINUTES, ohlcv
    from barcast.plans.trades import BAR_INPUTS
    from barcast.sources.tables import read_trades

    tick = ohlcv(read_trades(spark, root, BAR_INPUTS), FIVE_MINUTES).select(
        "instrument_id", "bucket_start", F.col("close").alias("tick_close"), F.lit(True).alias("_tick"))
    zones = read_table(spark, root, "instruments").select("instrument_id", "tz")
    instant = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', "
                     "convert_timezone(tz, 'UTC', date))")
    vendor = bars(spark, root, ["close"]).join(zones, "instrument_id", "left").select(
        "instrument_id", F.timestamp_micros(instant).alias("bucket_start"), F.col("close").alias("vendor_close"),
        F.lit(True).alias("_vendor"))
    both = vendor.join(tick, ["instrument_id", "bucket_start"], "full")
    diff = F.abs(F.col("vendor_close") - F.col("tick_close"))
    return both.groupBy("instrument_id").agg(
        F.count_if(F.col("_vendor").isNotNull()).alias("vendor_bars"),
        F.count_if(F.col("_tick").isNotNull()).alias("tick_bars"),
        F.count_if(F.col("_vendor").isNotNull() & F.col("_tick").isNotNull()).alias("matched"),
        F.avg(diff).alias("mean_abs_close_diff"),
        F.max(diff).alias("max_abs_close_diff"),
    )


VENDOR_TICK_RECONCILIATION_SQL = (
    "WITH " + LATEST_BARS_CTE + """,
current AS (SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY msg_seq DESC) = 1),
trades AS (SELECT * FROM current WHERE price IS NOT NULL),
tick AS (
  SELECT instrument_id, epoch_us(ts) - (epoch_us(ts) % 300000000) AS start_us,
         arg_max(price, (ts, trade_id)) AS tick_close
  FROM trades GROUP BY 1, 2
),
vendor AS (
  SELECT b.instrument_id, epoch_us(timezone(i.tz, b.date)) AS start_us, b.close AS vendor_close
  FROM bars b LEFT JOIN instruments i USING (instrument_id)
),
both_sides AS (
  SELECT coalesce(v.instrument_id, t.instrument_id) AS instrument_id, v.start_us AS v_us, t.start_us AS t_us,
         abs(v.vendor_close - t.tick_close) AS diff
  FROM vendor v FULL JOIN tick t ON v.instrument_id = t.instrument_id AND v.start_us = t.start_us
)
SELECT instrument_id, count(v_us)::BIGINT AS vendor_bars, count(t_us)::BIGINT AS tick_bars,
       count(*) FILTER (WHERE v_us IS NOT NULL AND t_us IS NOT NULL)::BIGINT AS matched,
       avg(diff) AS mean_abs_close_diff, max(diff) AS max_abs_close_diff
FROM both_sides GROUP BY instrument_id"""
)
