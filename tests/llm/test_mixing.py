from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barcast.llm.mixing import mix_plan, mixed_documents


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, active = {}, float(sum(sizes.values())), set(order)
    while active:
        total = sum(weight[s] for s in active)
        over = {s for s in active if left * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in active}
        for s in over:
            target[s] = most * sizes[s]
        left -= sum(target[s] for s in over)
        active -= over
    return target


def make_docs(spark):
    """Made-up documents: one dominant source, small ones, a null source, null and blank texts."""
    rnd = random.Random(1)
    rows = []
    for i in range(600):
        source = rnd.choice(["a"] * 12 + ["b", "c", "d", "é", "\U0001F600", None])
        text = rnd.choice([None, "", " \t\n"]) if i % 40 == 0 else "".join(
            rnd.choice(["w", "word", "x y"]) + rnd.choice([" ", "\n", "\t "]) for _ in range(rnd.randrange(1, 60)))
        rows.append((i, text, source, "size"))
    rows.append((999, None, "void", None))
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, stretch string")


def test_budgets(spark):
    rows, docs = make_docs(spark)
    count = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    by_source = defaultdict(int)
    for i, _, s, _ in rows:
        by_source[s] += count[i]
    targets = expected_targets(by_source)
    plan = mix_plan(docs).collect()
    assert len(plan) == len(rows)
    taken = defaultdict(int)
    for r in plan:
        assert r["size"] == count[r.doc_id] and r.source_size == by_source[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert all(taken[s] == pytest.approx(targets[s], abs=1) for s in by_source)
    assert sorted(map(str, mix_plan(docs.repartition(5)).collect())) == sorted(map(str, plan))
    mix = mixed_documents(docs)
    assert mix.columns == docs.columns
    words = defaultdict(int)
    for r in mix.collect():
        words[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert words == {r.doc_id: r.taken for r in plan if r.taken}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_plan(docs).collect() == [] and mixed_documents(docs).collect() == []


def test_each_language_keeps_its_share(spark):
    rows = [(i, "some words here now", ("en", "fr")[i % 4 == 0], "ab"[i % 3 == 0]) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixed_documents(docs, within="lang")
    assert {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("n")).collect()} == {"en": 720, "fr": 240}
