"""Column types of raw CSV lines."""

from __future__ import annotations

import datetime as dt

import pytest

from barcast.plans import quality
from barcast.sources.csv_types import infer_columns, typed_rows
from tests.oracle import assert_matches_sql

LINES = "file_name string, line_no long, line string"


@pytest.mark.parametrize("root_name", ["sf0001", "odd"])
def test_vendor_files_match_sql(spark, request, root_name, tmp_path):
    root = request.getfixturevalue(root_name)
    columns = quality.inferred_vendor_columns(spark, root, str(tmp_path))
    assert_matches_sql(columns, root, quality.INFERRED_VENDOR_COLUMNS_SQL)
    rows = spark.read.parquet(str(tmp_path / "rows"))
    types = {r.column_name: (r.data_type, r.present) for r in columns.collect()}
    assert dict(rows.dtypes) == {"file_name": "string", "line_no": "bigint"} | {c: t for c, (t, _) in types.items()}
    counts = rows.selectExpr(*[f"count(`{c}`) AS `{c}`" for c in types]).first().asDict()
    assert counts == {c: n for c, (_, n) in types.items()}


def test_one_late_value_changes_the_type(spark):
    # Made-up files: the value that does not fit is the last line of the last file.
    files = {"a.csv": ["id,when,price,note,ID", *[f"{i},2026-01-05 09:15:00,nan,,1" for i in range(500)]],
             "b.csv": ["price,id\r", "1.5e3,9223372036854775807\r", "", "2,9223372036854775808", "broken"],
             "c.csv": ["when,late", "2026-01-05T09:15:00+05:30,7", "2026-02-29 00:00:00,x"], "d.csv": [""]}
    raw = spark.createDataFrame([(f, i + 1, x) for f, lines in files.items() for i, x in enumerate(lines)], LINES).repartition(4)
    found = infer_columns(raw)
    got = {r.column_name: tuple(r)[1:] for r in found.collect()}
    assert got == {"id": ("double", 2, 502, 0), "when": ("string", 2, 502, 0), "price": ("double", 2, 2, 500),
                   "note": ("string", 1, 0, 500), "ID": ("bigint", 1, 500, 0), "late": ("string", 1, 2, 0)}
    rows = typed_rows(raw.where("file_name != 'c.csv'"), {"id": "bigint", "ID": "bigint", "when": "timestamp_ntz", "price": "double"})
    assert rows.columns == ["file_name", "line_no", "id", "ID_", "when", "price"]
    by_place = {(r.file_name, r.line_no): tuple(r)[2:] for r in rows.collect()}
    assert by_place[("a.csv", 3)] == (1, 1, dt.datetime(2026, 1, 5, 9, 15), None)
    assert by_place[("b.csv", 2)] == (2**63 - 1, None, None, 1500.0)
    assert len(by_place) == 502


def test_no_lines(spark):
    assert infer_columns(spark.createDataFrame([], LINES)).count() == 0
