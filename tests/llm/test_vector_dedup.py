from __future__ import annotations

import numpy as np

from barcast.llm import vector_dedup
from barcast.llm.vector_dedup import near_duplicate_vectors


def brute_force(rows, similarity):
    good = {i: np.array(v, float) / np.linalg.norm(v) for i, v, label in rows
            if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    labels = {i: label for i, _, label in rows}
    near = {i: [j for j in good if j != i and labels[i] == labels[j] and len(good[i]) == len(good[j]) and good[i] @ good[j] >= similarity]
            if i in good else [] for i in labels}
    out = {}
    for i in labels:
        seen, todo = {i}, [i]
        while todo:
            for j in near[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        out[i] = (len(near[i]), min(seen), min(seen) == i)
    return out


def test_equals_brute_force(spark, monkeypatch):
    """Made-up vectors: a large family of near copies over several blocks, small families, copies, odd vectors."""
    monkeypatch.setattr(vector_dedup, "BLOCK", 64)
    rnd = np.random.default_rng(3)
    centre = rnd.standard_normal((30, 24))
    rows = []
    for i in range(700):
        c = 0 if i < 250 else int(rnd.integers(30))
        v = centre[c] + rnd.standard_normal(24) * rnd.choice([0.0, 0.1, 0.25, 2.0])
        rows.append((i, [float(np.float32(x)) for x in v * rnd.choice([1, 5])], int(rnd.integers(2)) if c else 0))
    bad = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [1.0, 2.0], [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(bad)] + [(2000, rows[0][1], None)]
    rows = [(i, v, label) for i, v, label in rows]
    rnd.shuffle(rows := [tuple(r) for r in rows])
    table = spark.createDataFrame([(int(i), v, None if label is None else int(label), "x") for i, v, label in rows],
                                  "vec_id long, embedding array<float>, label int, id string")
    want = brute_force(rows, 0.93)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, *_ in got.values()) >= 0.99 * sum(n for n, *_ in want.values())
    assert sum(got[i][1:] == want[i][1:] for i in want) >= 0.99 * len(want)


def test_isolated_pairs_in_a_large_table(spark, monkeypatch):
    """Made-up pairs just over the similarity, with as many filters as 75 million vectors get."""
    pairs, dims, cosine = 1500, 64, 0.9301
    monkeypatch.setattr(vector_dedup, "PER_FILTER", 64 * 2 * pairs / 75e6)
    rnd = np.random.default_rng(8)
    x, y = (np.linalg.qr(rnd.standard_normal((pairs, dims, 2)))[0]).transpose(2, 0, 1)
    y = cosine * x + np.sqrt(1 - cosine**2) * y
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([x, y]))],
                                  "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert sum(got[pairs + i] == (1, i) for i in range(pairs)) >= 0.995 * pairs


def test_short_vectors(spark):
    """Made-up vectors of one to three numbers."""
    rnd = np.random.default_rng(9)
    rows = [(i, rnd.standard_normal(1 + i % 3).tolist(), 0) for i in range(240)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    want = brute_force(rows, 0.93)
    assert sum(n for n, *_ in got.values()) >= 0.99 * sum(n for n, *_ in want.values())


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
