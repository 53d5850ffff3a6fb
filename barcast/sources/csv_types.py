"""Typed tables from raw CSV lines whose layout isn't known beforehand.

Sampling a file to guess its types breaks when a late value doesn't fit. Here
every value votes: a column's type is the first in ``TYPES`` that fits all of
its values in all files. Each value is reduced to the set of types that it
fits, and the sets of a column are intersected, which is an ordinary aggregate
that needs one pass in any order and combines before the shuffle.

Lines come as ``(file_name, line_no, line)``; line 1 of a file is its header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPES = ("bigint", "double", "timestamp_ntz")
MISSING = ("", "nan", "NaN")
INTEGER = r"^-?[0-9]+$"
DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _value(text: Column) -> Column:
    """A field's text, or NULL where it is missing."""
    return F.when(~text.isin(*MISSING), text)


def _converted(text: Column, data_type: str, offset: str) -> Column:
    """The value as ``data_type``, or NULL where it doesn't fit; a time keeps its wall time."""
    if data_type == "timestamp_ntz":
        text = F.when(text.endswith(offset), F.left(text, F.length(text) - len(offset))).otherwise(text)
    form = {"bigint": INTEGER, "double": DECIMAL, "timestamp_ntz": TIME}.get(data_type)
    return text if form is None else F.when(text.rlike(form), text.try_cast(data_type))


def split_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers ``(file_name, names)`` and data lines ``(file_name, line_no, names, fields)``.

    A trailing carriage return is removed. Empty lines, files without a header, and
    lines with another number of fields than their header are left out.
    """
    lines = raw.select("file_name", "line_no", F.split(F.regexp_replace("line", "\r$", ""), ",", -1).alias("fields")).where(
        "size(fields) > 1 OR fields[0] != ''")
    headers = lines.where("line_no = 1").select("file_name", F.col("fields").alias("names")).dropDuplicates(["file_name"])
    data = lines.where("line_no > 1").join(headers, "file_name").where("size(fields) = size(names)")
    return headers, data


def infer_columns(raw: DataFrame, offset: str = "+05:30") -> DataFrame:
    """One row per column name in any header: ``column_name, data_type, files, present, missing``.

    ``files`` counts the headers that have the column, ``present`` and
    ``missing`` its fields; a missing field is empty or not a number, and fits
    every type. Times may end in ``offset``. A column is a string if nothing else
    fits or if it has no value at all. Names match exactly.
    """
    headers, data = split_lines(raw)
    value = _value(F.col("text"))
    fits = sum((F.when(_converted(value, t, offset).isNotNull(), 1 << i).otherwise(0) for i, t in enumerate(TYPES)), F.lit(0))
    votes = data.select(F.inline(F.arrays_zip(F.col("names").alias("column_name"), F.col("fields").alias("text")))).groupBy("column_name").agg(
        F.bit_and(F.when(value.isNotNull(), fits)).alias("fits"), F.count(value).alias("present"), F.count(F.lit(1)).alias("fields"))
    data_type = F.lit("string")
    for i, t in reversed(list(enumerate(TYPES))):
        data_type = F.when(F.col("fits").bitwiseAND(1 << i) != 0, t).otherwise(data_type)
    columns = headers.select(F.explode(F.array_distinct("names")).alias("column_name")).groupBy("column_name").agg(F.count(F.lit(1)).alias("files"))
    return columns.join(votes, "column_name", "left").select(
        "column_name", data_type.alias("data_type"), "files", F.coalesce("present", F.lit(0)).alias("present"),
        F.coalesce(F.col("fields") - F.col("present"), F.lit(0)).alias("missing"))


def typed_rows(raw: DataFrame, types: dict[str, str], offset: str = "+05:30") -> DataFrame:
    """The data lines with one column per entry of ``types``, after ``file_name`` and ``line_no``.

    Columns that a file lacks are NULL. Positions are looked up once per
    header, not per line. Of columns with the same name in one header, the first counts.
    """
    headers, data = split_lines(raw)
    at = headers.select("file_name", F.array(*[F.array_position("names", F.lit(c)).cast("int") for c in types]).alias("at"))
    # Position 0 stands for a column that the file lacks.
    fields = [F.when(F.col("at")[i] > 0, F.get("fields", F.col("at")[i] - 1)) for i in range(len(types))]
    taken = {"file_name", "line_no"}
    out = []
    for (name, data_type), field in zip(types.items(), fields):
        label = name or "unnamed"
        while label.lower() in taken:
            label += "_"
        taken.add(label.lower())
        out.append(_converted(_value(field), data_type, offset).alias(label))
    return data.select("file_name", "line_no", "fields").join(at, "file_name").select("file_name", "line_no", *out)
