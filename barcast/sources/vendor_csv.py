"""Parse raw vendor CSV lines into typed bars.

The raw table holds one row per physical line of each vendor file (one file
per instrument and trading day). Parsing is plain Spark SQL, so it runs
wherever the lines are:

* a trailing carriage return is removed and empty lines are skipped;
* a file resent under another name with identical lines is loaded once, as
  the copy with the smaller name; files are compared by a fingerprint, the
  XOR of a 64-bit hash of each (line number, text) plus the line count,
  which is an ordinary aggregate and needs no file in one task;
* each data line's fields are mapped to names by its own file's header, so
  both vendor layouts load alike and extra fields are ignored;
* empty, ``nan`` and ``NaN`` numbers are NULL; a ``+05:30`` suffix is dropped
  from the local time without shifting it;
* a line whose field count differs from its header's, or with a non-empty
  number or time that does not parse, is bad and goes to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.columns import INDICATORS, PRICES

NUMBER_COLUMNS = PRICES + ("volume",) + INDICATORS
OUTPUT_COLUMNS = ("instrument_id", "date", *NUMBER_COLUMNS, "file_name")
MISSING = ("", "nan", "NaN")


def clean_lines(raw: DataFrame) -> DataFrame:
    """Lines without a trailing carriage return; empty lines dropped."""
    lines = raw.select("file_name", "line_no", F.regexp_replace("line", "\r$", "").alias("line"))
    return lines.where(F.col("line") != "")


def first_copies(lines: DataFrame) -> DataFrame:
    """Names of the files to load: of files with identical lines, the smallest name."""
    prints = lines.groupBy("file_name").agg(
        F.bit_xor(F.xxhash64("line_no", "line")).alias("print"),
        F.count(F.lit(1)).alias("lines"),
    )
    rank = F.row_number().over(Window.partitionBy("print", "lines").orderBy("file_name"))
    return prints.withColumn("_r", rank).where(F.col("_r") == 1).select("file_name")


def parse_lines(lines: DataFrame, instruments: DataFrame) -> DataFrame:
    """Typed values and a ``bad`` flag for every data line of the files to load."""
    keep = first_copies(lines)
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.transform(F.split("line", ","), lambda x: F.trim(x)).alias("names"))
    data = lines.where(F.col("line_no") > 1).join(keep, "file_name", "left_semi").join(headers, "file_name")
    fields = F.split("line", ",", -1)
    data = data.withColumn("_width_ok", F.size(fields) == F.size("names")).withColumn(
        "_fields", F.when(F.col("_width_ok"), F.map_from_arrays("names", fields)))
    values, failed = {}, []
    for c in NUMBER_COLUMNS:
        text = F.trim(F.col("_fields")[c])
        present = text.isNotNull() & ~text.isin(*MISSING)
        values[c] = F.when(present, text.try_cast("bigint" if c == "volume" else "double"))
        failed.append(present & values[c].isNull())
    date_text = F.regexp_replace(F.trim(F.col("_fields")["date"]), r"\+05:30$", "")
    date_present = date_text.isNotNull() & (date_text != "")
    values["date"] = F.when(date_present, date_text.try_cast("timestamp_ntz"))
    failed.append(date_present & values["date"].isNull())
    bad = ~F.col("_width_ok")
    for f in failed:
        bad = bad | f
    symbol = F.regexp_extract("file_name", r"^vendor/([^/]+)/", 1)
    parsed = data.select("file_name", "line_no", "line", symbol.alias("symbol"), bad.alias("bad"),
                         *[v.alias(c) for c, v in values.items()])
    return parsed.join(instruments.select("symbol", "instrument_id"), "symbol", "left")


def good_bars(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("bad")).select(*OUTPUT_COLUMNS)


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("bad")).select("file_name", "line_no", "line")
