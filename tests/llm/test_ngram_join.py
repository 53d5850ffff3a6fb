from __future__ import annotations

import random

from barcast.llm.ngram_join import near_duplicate_groups, one_per_group


def shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]):
                a, b = sorted((root(x), root(y)))
                group[b] = a
    return {i: (len(sets[i]), root(i)) for i in ids}


def make_rows():
    """Made-up word sequences: a family of edited copies, exact copies, short and odd texts."""
    rnd = random.Random(7)
    vocabulary = [f"w{k}" for k in range(300)]
    base = [rnd.choice(vocabulary) for _ in range(120)]
    texts = [None, "", "  \n ", "one", "ONE", "one two", "one two three", "x" * 5000]
    for k in range(60):
        words = list(base)
        for _ in range(rnd.randrange(5)):
            words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [" ".join(rnd.choice(vocabulary[:12]) for _ in range(rnd.randrange(1, 40))) for _ in range(80)]
    texts += texts[10:20]
    rnd.shuffle(texts)
    return [(i * 3 - 5, t) for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    rows = make_rows()
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], "doc_id long, text string, token string, n int")
    for width, percent in ((3, 90), (5, 80), (1, 60)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, width, percent).collect()}
        assert got == brute_force(rows, width, percent)
    kept = one_per_group(docs, 3, 90)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in brute_force(rows, 3, 90).items() if i == c}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).collect() == []
