"""Ranked search against reference SQL and on odd rows."""

from __future__ import annotations

import pytest

from barcast.llm.ranked_search import DOCUMENTS_FOR_BENCHMARK_SQL, documents_for_benchmark, search
from tests.oracle import assert_matches_sql

DOCS = "doc_id long, text string, extra string"
ITEMS = "item_id long, text string, score string"


@pytest.mark.parametrize("root_name", ["sf0001", "sf001"])
def test_ranking_equals_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(documents_for_benchmark(spark, root), root, DOCUMENTS_FOR_BENCHMARK_SQL)


def test_copies_expand_by_ascending_id(spark):
    copies = [(i, "Red apples, red apples!", "x") for i in range(40, 0, -1)]
    docs = spark.createDataFrame([*copies, (99, "red", "x"), (100, "green pears " * 3, "x"), (101, None, "x"), (102, "", "x")], DOCS)
    items = spark.createDataFrame([(1, "apples", "s"), (1, "APPLES pears", "s"), (2, None, "s"), (None, "Green", "s")], ITEMS)
    got = {}
    for r in sorted(search(docs, items).collect(), key=lambda r: r.rank):
        got.setdefault(r.item_id, []).append(r.doc_id)
    assert got == {1: [100, *range(1, 10)], None: [100]}


def test_repeated_rows_and_missing_ids_rank_one_by_one(spark):
    docs = spark.createDataFrame([(5, "one two", ""), (5, "one two", ""), (None, "one two", ""), (7, "other", ""), (8, "more", "")], DOCS)
    rows = search(docs, spark.createDataFrame([(1, "two", "")], ITEMS)).orderBy("rank").collect()
    assert [(r["rank"], r.doc_id) for r in rows] == [(1, 5), (2, 5), (3, None)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    full_docs, full_items = spark.createDataFrame([(1, "a", "")], DOCS), spark.createDataFrame([(1, "a", "")], ITEMS)
    for some in ((docs, items), (full_docs, items), (docs, full_items)):
        out = search(*some)
        assert out.columns == ["item_id", "rank", "doc_id", "score"] and out.count() == 0
