from __future__ import annotations

import random

from pyspark.sql import functions as F

from barcast.llm.fingerprint import fingerprint, likeness, similar_documents
from tests.llm.test_ngram_join import brute_force, make_rows, shingles


def test_likeness_estimates_jaccard(spark):
    rnd = random.Random(1)
    words = [f"w{k}" for k in range(5000)]
    base = [rnd.choice(words) for _ in range(400)]
    texts = [" ".join(base[:400 - cut] + [rnd.choice(words) for _ in range(cut)]) for cut in range(0, 401, 20)]
    rows = [(t, texts[0]) for t in texts] + [(None, ""), ("a b", "A  b\n"), ("a b", "a c"), (None, "a")]
    got = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("l")).collect()
    for r in got[:len(texts)]:
        a, b = shingles(r.a, 5), shingles(r.b, 5)
        assert abs(r.l - len(a & b) / len(a | b)) < 0.16
    assert [r.l for r in got[len(texts):]] == [1.0, 1.0, 0.0, 0.0]


def test_groups_equal_brute_force(spark):
    rows = make_rows()
    docs = spark.createDataFrame([(i, t, "p") for i, t in rows], "doc_id long, text string, print string")
    got = {r.doc_id: r.component_id for r in similar_documents(docs).collect()}
    assert got == {i: c for i, (_, c) in brute_force(rows, 5, 80).items()}


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
