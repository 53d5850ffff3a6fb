from __future__ import annotations

import os
import re
from html import unescape
from itertools import product
from math import exp

import pytest

from pyspark.sql import functions as F

from barcast.llm.main_text import STATES, Model, Tree, main_text, page_texts
from barcast.llm.page_layouts import example_pages


@pytest.fixture(scope="module")
def model():
    return Model(example_pages())


def test_marginals_equal_enumeration(model):
    """Summing over all state assignments of a small page gives the same probabilities."""
    tree = Tree("<nav><a>x y</a></nav><div><p>some words here</p>tail</div>")
    weights, n = [0.0] * len(tree.parent), len(tree.parent)
    total = 0.0
    for states in product(STATES, repeat=n):
        if any(states[i] == 2 for i in range(n) if tree.text[i] is not None):
            continue
        p = [-1e9, -3.0, 0.0][states[0]]
        for i in range(1, n):
            p += model.step[states[tree.parent[i]]][states[i]] + sum(model.trait[t][states[i]] for t in tree.traits(i) if t in model.trait)
        total += exp(p)
        for i in range(n):
            weights[i] += exp(p) * (states[i] == 1)
    assert model.article_probability(tree) == pytest.approx([w / total for w in weights])


def test_held_out_layouts(model):
    """Word-level precision and recall on pages that the model was not trained on."""
    right = found = wanted = 0
    for html in example_pages(150, seed=99):
        tree = Tree(html)
        truth = " ".join("".join(t) for t, main in zip(tree.text, tree.main) if t and main).split()
        got = model.main_text(html.replace(" data-main", "")).split()
        right += len(set(truth) & set(got))
        found += len(set(got))
        wanted += len(set(truth))
    assert right > 0.97 * found and right > 0.97 * wanted


def test_odd_pages(spark, model):
    page = ("<body><nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav><article><h1>A &amp;\n B</h1><p>One<b>two</b> &eacute;&nbsp;three " + "word " * 40
            + "<br>next<p>last<script>var x='<p>no</p>'</script><!-- no --></article><footer>&copy; me</footer>")
    rows = [(1, page), (2, None), (3, ""), (4, "<div"), (5, "<div>" * 3000 + "x" + "<p>" * 3000)]
    docs = spark.createDataFrame(rows, "page_id long, html string")
    got = {r.page_id: r.t for r in docs.select("page_id", main_text(F.col("html"), model).alias("t")).collect()}
    assert got[1] == "A & B Onetwo é three " + "word " * 40 + "next last"
    assert got[2] == got[3] == ""


@pytest.mark.parametrize("before,within,after", [
    ("<head><title>T</title><meta charset=utf-8>", "", ""),
    ("<head><title>T</title></head>", "<svg/>", ""),
    ("", "<svg viewBox='0 0 1 1'><path d=''/><foreignObject><div>no<p>no</div></foreignObject></svg>", ""),
    ("", "<noscript><div>no</div><p>no</noscript>", ""),
    ("", "<select><optgroup label=x><option>no<option>no</select>", ""),
    ("", "<datalist><option>no<option>no</datalist>", ""),
    ("", "", "<div><select><option>no</div>"),
])
def test_hidden_elements_leave_the_text_around_them(model, before, within, after):
    words = "some more words of this article, " * 10
    page = f"<html>{before}<body><article><p>{words}be{within}fore</p>{after}<p>{words}</p></article></body></html>"
    assert model.main_text(page) == f"{words}before {words.strip()}"


def test_empty_table(spark, model):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert pages.select(main_text(F.col("html"), model)).collect() == []


def test_stored_pages(spark, sf001):
    rows = page_texts(spark, sf001).join(spark.read.parquet(os.path.join(sf001, "pages.parquet")).select("page_id", "html"), "page_id").collect()
    same = 0
    for r in rows:
        inner = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        inner = re.sub(r"<[^>]*>", " ", re.sub(r"</?(?:b|i|em|a|strong|span)\b[^>]*>", "", inner))
        same += r.text == " ".join(unescape(inner).split())
    assert same > 0.97 * len(rows)
