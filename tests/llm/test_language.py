from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from barcast.llm.language import STRETCH, Parser, held_out_predictions, language_samples, predict_language


def greedy_phrases(text, sample):
    """Longest phrases of ``text`` found in ``sample``, by substring search."""
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end <= len(text) and text[at:end] in sample:
            end += 1
        at = max(end - 1, at + 1)
        count += 1
    return count


def test_phrases_equal_substring_search():
    rnd = random.Random(4)
    samples = tuple((lang, "".join(rnd.choice(chars) for _ in range(400))) for lang, chars in (("x", "aab c"), ("y", "abbé ")))
    samples = tuple((lang, " ".join(t.split())) for lang, t in samples)
    texts = [" ".join("".join(rnd.choice("abcé ") for _ in range(n)).split()) for n in (1, 7, 60, STRETCH - 5)]
    rates, _ = Parser(samples).rates(pa.array(texts))
    for i, text in enumerate(texts):
        for k, (_, sample) in enumerate(samples):
            assert round(rates[i, k] * max(len(text), 1)) == max(greedy_phrases(text, sample), 1)


def test_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, "the cat and the dog with the bird " * 5, "en"), (2, "le chat et le chien avec des oiseaux " * 5, "fr"), (3, None, "en"),
         (4, " 12 .,", None), (5, "", "fr"), (6, "漢字", None), (7, "LE CHIEN ET LE CHAT " * 900, None), (8, "the dog", None)],
        "doc_id long, text string, lang string")
    got = {r.doc_id: r.p for r in docs.select("doc_id", predict_language(F.col("text"), language_samples(docs)).alias("p")).collect()}
    assert {i: p.lang for i, p in got.items()} == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "und", 6: "en", 7: "fr", 8: "en"}
    assert all(0 <= p.score <= 1 for p in got.values())
    assert docs.select(predict_language(F.col("text"), ()).alias("p")).select("p.lang").distinct().collect()[0][0] == "und"


def test_samples_reach_the_end_of_long_texts(spark):
    text = "".join(chr(97 + i // 1000) for i in range(9500))
    docs = spark.createDataFrame([(1, text, "x", 0), (1, text, "x", 0), (None, "zz", "y", 0)], "doc_id long, text string, lang string, place int")
    (x, sample), y = language_samples(docs, snippets=64)
    assert (x, y) == ("x", ("y", "zz"))
    assert set(sample) == set(text + "\n") and all(len(part) == 1000 for part in sample.split("\n"))
    assert language_samples(docs.limit(0)) == ()


def test_many_languages_do_not_disturb_each_other():
    rnd = random.Random(5)
    letters = [chr(0x4E00 + i) for i in range(2000)]
    samples = tuple((f"l{i}", "".join(rnd.choices(letters[10 * i:10 * i + 12], k=300))) for i in range(190))
    rates, _ = Parser(samples).rates(pa.array([text[50:150] for _, text in samples]))
    assert (rates.argmin(axis=1) == np.arange(len(samples))).all()


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = held_out_predictions(spark, sf001).join(truth, "doc_id").where("held_out AND lang IS NOT NULL AND lang_pred != 'und'").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
