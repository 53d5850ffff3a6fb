"""Language-model scores: word counts by brute force, normalisation, and quality on unseen texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.llm import language_model as lm

TEXTS = ["The cat sat on the mat.", "the dog\tsat on THE log", None, "", "unseen words only", "Ünï cödé ünï", "the " * 500, "the cat sat on the mat."]


@pytest.mark.parametrize("broadcast", [lm.BROADCAST_WORDS, 4])
def test_word_counts_equal_plain_counting(spark, monkeypatch, broadcast):
    monkeypatch.setattr(lm, "BROADCAST_WORDS", broadcast)
    rows = [(i, t, 1.5) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(3)
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in TEXTS]
    counts = Counter(w for i, text in enumerate(words) if i != 4 for w in text)
    total = sum(counts.values())
    got = {r.doc_id: r for r in lm.score_texts(docs, F.col("doc_id") != 4).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(words):
        r = got[i]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in text)
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (i != 4, len(text), sum(w in counts for w in text), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score < 0
    assert got[0].score == pytest.approx(got[7].score, rel=1e-6)


def test_probabilities_of_all_next_words_add_up_to_one():
    n = 50
    flat = np.random.default_rng(1).normal(0, 0.5, lm.Network.size(n)).astype(np.float32)
    ids = np.array([[7, 3, w] for w in range(n)])
    last = lm.text_scores(flat, n, ids.ravel(), np.arange(n + 1) * 3) - lm.text_scores(flat, n, ids[:, :2].ravel(), np.arange(n + 1) * 2)
    assert (10.0 ** last).sum() == pytest.approx(1, abs=1e-4)


def test_step_follows_the_slope_of_the_contrastive_loss():
    rng, n = np.random.default_rng(2), 12
    flat = rng.normal(0, 0.3, lm.Network.size(n)).astype(np.float32)
    before, word, noise = rng.integers(0, n + 1, (6, 2)), rng.integers(0, n, 6), rng.integers(0, n, 5)
    shares = np.full(n, 1 / n, np.float32)

    def loss(weights):
        net = lm.Network(weights.astype(float), n)
        want, shift = net.predict(before), math.log(5 / n)
        true = (want * net.write[word]).sum(axis=1) + net.bias[word] - shift
        fake = want @ net.write[noise].T + net.bias[noise] - shift
        return np.log1p(np.exp(-true)).sum() + np.log1p(np.exp(fake)).sum()

    squares = np.zeros_like(flat)
    lm.learn(flat.copy(), squares, before, word, np.log(shares), noise)
    for i in rng.choice(len(flat), 200, replace=False):
        up, down = flat.astype(float), flat.astype(float)
        up[i] += 1e-4
        down[i] -= 1e-4
        assert math.sqrt(squares[i]) == pytest.approx(abs(loss(up) - loss(down)) / 2e-4, abs=2e-3)


def test_unseen_documents_score_above_word_counts(spark, sf001):
    unseen = lm.document_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert unseen[0] > unseen[1] + 0.05 * unseen[2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score_texts(docs, F.lit(True)).count() == 0
    nothing_learned = lm.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(False)).first()
    assert (nothing_learned.n_tokens, nothing_learned.n_known, nothing_learned.train_tokens) == (3, 0, 0)
    assert nothing_learned.base_score == pytest.approx(0) and nothing_learned.score == pytest.approx(0, abs=1e-5)
