from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from barcast.llm.storage import BATCH_ROWS, TEXT_ROWS, setting


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), name)
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        assert now and now <= ids
        ids = now
        if name != "packing":
            assert docs.columns == columns
            assert docs.where("n_chars != length(text)").count() == 0
    words = before.count()
    assert docs.where("start = 0").count() == words


def test_missing_languages(spark):
    """Made-up texts, with some languages given and with none."""
    english, french = "the cat and the dog with the bird " * 5, "le chat et le chien avec des oiseaux " * 5
    rows = [(1, english, "en"), (2, french, "fr"), (3, french[20:90], None), (4, english[10:80], None), (5, " 12 .,", None), (6, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.readable(spark, docs, "").collect()}
    assert kept == {1: "en", 2: "fr", 3: "fr", 4: "en"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id: r.lang for r in corpus_pipeline.readable(spark, unlabelled, "").collect()}
    assert kept == dict.fromkeys([1, 2, 3, 4])


def test_language_comes_from_the_text(spark):
    """Made-up texts, one of them with a wrong label."""
    english, french = "the cat and the dog with the bird ", "le chat et le chien avec des oiseaux "
    rows = [(i, english * 5, "en") for i in range(400)] + [(400 + i, french * 5, "fr") for i in range(400)] + [(800, french, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert corpus_pipeline.readable(spark, docs, "").where("doc_id = 800").first().lang == "fr"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "none")
    assert docs.count() == 0


def test_texts_reach_python_in_small_batches(spark):
    """Made-up texts in one partition, larger than a batch may be."""
    docs = spark.range(2 * TEXT_ROWS + 1).repartition(1).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("the cat and the dog "), "id").alias("text"), F.lit("en").alias("lang"),
        F.lit(1).alias("n_chars"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    for stage in (corpus_pipeline.readable, corpus_pipeline.without_repeated_lines):
        with setting(spark, BATCH_ROWS, "10000"):
            assert stage(spark, docs, "").mapInArrow(sizes, "n long").agg(F.max("n")).first()[0] <= TEXT_ROWS


def test_lines_are_taken_out_once(spark, capsys):
    """Made-up texts. Dropping empty documents must not run the Python function on every text a second time."""
    docs = spark.createDataFrame([(1, "a b\nc d", 7), (2, "a b", 3), (3, "a b\ne f", 7)], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.without_repeated_lines(spark, docs, "")
    kept.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython [without_lines") == 1
    assert {tuple(r) for r in kept.collect()} == {(1, "a b\nc d", 7), (3, "e f", 3)}
