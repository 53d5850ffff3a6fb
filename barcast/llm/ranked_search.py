"""Ranked lexical search: the best documents of a whole corpus for every item of a query set.

Only terms that items use can add to a score, so each document shrinks to its
bag of item terms. Documents with the same bag and length factor score the same
for every item: such a class is scored once, and only the classes that reach a
top list are expanded into their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.llm.storage import stored
from barcast.llm.words import buffers, hash_words, slices
from barcast.sources.tables import read_table

TOP = 10
ITEM_BYTES = 1 << 24
CELLS = 1 << 22

# Terms are made of ASCII letters, digits and all other non-ASCII characters; any other byte separates them.
_TERM_BYTE = np.full(256, 32, np.uint8)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _TERM_BYTE[_first:_last + 1] = np.arange(_first, _last + 1)


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term of a text column, letters A to Z in lower case, and each text's bounds."""
    data, offsets = buffers(texts)
    return hash_words(_TERM_BYTE[data], offsets)


def item_bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``(id, n, bag)``: a document's number of terms, and its item terms with their occurrences.

    A bag holds pairs of 32-bit numbers, the term's place in the sorted
    ``vocabulary`` and its occurrences, ordered by term; equal bags are equal bytes.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(known.value)
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                found, bounds = terms_of(batch.column("text").slice(start, stop - start))
                place = np.minimum(np.searchsorted(known.value, found), size - 1)
                hit = known.value[place] == found
                rows = np.repeat(np.arange(stop - start), np.diff(bounds))
                keys, times = np.unique(rows[hit] * size + place[hit], return_counts=True)
                pairs = np.column_stack([keys % size, times]).astype("<i4")
                ends = np.searchsorted(keys // size, np.arange(stop - start + 1)) * 8
                bag = pa.Array.from_buffers(
                    pa.binary(), stop - start, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(pairs.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, stop - start), pa.array(np.diff(bounds)), bag], ["id", "n", "bag"])

    return docs.mapInArrow(restrict, "id long, n long, bag binary")


def open_bags(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and occurrences of every pair in a column of bags."""
    pairs = np.frombuffer(b"".join(bags.to_pylist()), "<i4").reshape(-1, 2).astype(np.int64)
    sizes = pc.binary_length(bags).to_numpy(zero_copy_only=False) // 8
    return np.repeat(np.arange(len(bags)), sizes), pairs[:, 0], pairs[:, 1]


def holders(bags: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(open_bags(batch.column("bag"))[1], minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    sums = bags.select("bag").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size, np.int64)
    out[sums["term"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return out


def best_classes(classes: DataFrame, ids: pa.Array, items: list[np.ndarray], weights: np.ndarray, top: int) -> DataFrame:
    """The ``top`` classes of each item in each partition: ``(item_id, score, first, h, m)``.

    Equal scores go by the class's smallest document. A class outside an
    item's ``top`` cannot hold any of its ``top`` documents, because the
    smallest document of every class before it comes first.
    """
    shared = classes.sparkSession.sparkContext.broadcast((ids, items, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items, weights = shared.value
        width = max(1, CELLS // len(weights))
        best = [np.empty((4, 0), np.int64)] * len(items)
        for batch in batches:
            for at in range(0, batch.num_rows, width):
                part = batch.slice(at, width)
                first, h, m = (part.column(c).to_numpy() for c in ("first", "h", "m"))
                row, term, times = open_bags(part.column("bag"))
                gain = np.zeros((len(weights), len(m)), np.int64)
                gain[term, row] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * m[row]))
                for i, terms in enumerate(items):
                    score = gain[terms].sum(axis=0)
                    low = max(1, best[i][0, -1]) if best[i].shape[1] == top else 1
                    new = np.flatnonzero(score >= low)
                    if len(new):
                        both = np.hstack([best[i], np.stack([score[new], first[new], h[new], m[new]])])
                        best[i] = both[:, np.lexsort((both[1], -both[0]))[:top]]
        rows = np.repeat(np.arange(len(items)), [x.shape[1] for x in best])
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(rows)), *[pa.array(x) for x in np.hstack(best)]], ["item_id", "score", "first", "h", "m"])

    kind = {"int64": "long", "int32": "int"}.get(str(ids.type), str(ids.type).removeprefix("large_"))
    return classes.select("first", "h", "m", "bag").mapInArrow(
        rank, f"item_id {kind}, score long, first long, h long, m long")


def search_block(docs: DataFrame, items: pa.Table, top: int) -> DataFrame | None:
    """The ranking for items that fit in the driver's memory; None if they have no terms."""
    found, bounds = terms_of(items.column("text").combine_chunks())
    vocabulary = np.unique(found)
    if not len(vocabulary):
        return None
    texts = items.column("id").combine_chunks().dictionary_encode(null_encoding="encode")
    ids, owner = texts.dictionary, texts.indices.to_numpy()
    term_lists = [np.empty(0, np.int64)] * len(ids)
    for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        term_lists[owner[row]] = np.union1d(term_lists[owner[row]], np.searchsorted(vocabulary, found[a:b]))

    bags = stored(item_bags(docs, vocabulary), "search-bags")
    n_docs, n_terms = bags.agg(F.expr("count_if(n > 0)"), F.sum("n")).first()
    if not n_docs:
        return None
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders(bags, len(vocabulary)) + 1))).astype(np.int64)
    bags = bags.where("length(bag) > 0").select(
        "id", "bag", F.xxhash64("bag").alias("h"), F.expr(f"100 - 90 + (90 * n * {n_docs}L) div {n_terms}L").alias("m"))
    # The bag is part of the key, so two bags with the same hash stay two classes.
    classes = bags.groupBy("h", "m", "bag").agg(F.coalesce(F.min("id"), F.lit(2**63 - 1)).alias("first"))
    one_item = Window.partitionBy("item_id").orderBy(F.desc("score"), "first", "h", "m")
    chosen = stored(best_classes(classes, ids, [x.astype(np.int64) for x in term_lists], weights, top)
                    .withColumn("place", F.row_number().over(one_item)).where(f"place <= {top}").drop("place"), "search-classes")

    wanted = classes.join(chosen.select("first", "h", "m").distinct(), ["first", "h", "m"], "left_semi")
    one_class = Window.partitionBy("first", "h", "m").orderBy(F.asc_nulls_last("id"))
    members = bags.join(wanted, ["h", "m", "bag"]).select("first", "h", "m", "id").withColumn(
        "place", F.row_number().over(one_class)).where(f"place <= {top}").drop("place")
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return chosen.join(members, ["first", "h", "m"]).withColumn("rank", F.row_number().over(by_score)).where(
        f"rank <= {top}").select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns ``item_id, rank, doc_id, score``, best first, equal scores by
    ascending ``doc_id`` (null last); documents that share no weighted term
    with an item are not listed. Scores are whole numbers that rise with a
    term's rarity and occurrences and fall with the document's length.

    Documents have whole-number ids; rows that repeat an id rank one by one. Rows of
    ``items`` with the same id form one item with the terms of all. Null texts
    have no terms, other columns are ignored, and an empty table on either side gives
    an empty result. Items are worked on in blocks of about ``ITEM_BYTES`` of
    text, with one pass over the documents each. Terms are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    items = items.select(F.col("item_id").alias("id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // ITEM_BYTES)
    found = [search_block(docs, items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).toArrow(), top) for k in range(blocks)]
    out = None
    for part in found:
        if part is not None:
            out = part if out is None else out.unionByName(part)
    if out is None:
        return items.limit(0).select(F.col("id").alias("item_id"), F.lit(0).alias("rank"),
                                     F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return out


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to spot benchmark text in a corpus."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


DOCUMENTS_FOR_BENCHMARK_SQL = """
WITH doc_terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
  FROM documents
),
item_terms AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                     '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
  FROM benchmark
),
lengths AS (SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
counts AS (SELECT doc_id, term, count(*) AS tf FROM doc_terms GROUP BY doc_id, term),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM counts, totals GROUP BY term
),
scores AS (
  SELECT item_id, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (100 - 90 + (90 * n * docs) // terms))))::BIGINT AS score
  FROM item_terms JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""
