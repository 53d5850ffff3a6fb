"""Near-duplicate documents by an exact Jaccard join of word n-gram sets.

Candidates must pass the prefix filter under several unrelated token orders:
two similar sets share most of their leading tokens in every order, while
chance candidates of one order rarely survive the next. The first order, rarest
n-gram first, generates the candidates; the others are checked on them before
the full sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import setjoin
from barcast.llm.storage import TEXT_ROWS, stored
from barcast.llm.words import buffers, hash_shingles, hash_words, mix, slices
from barcast.sources.tables import read_table

ORDERS = 2


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by n-gram similarity: ``(id_col, n_shingles, component_id)``.

    A document's set holds the distinct runs of ``width`` words of its whole
    text; a shorter text counts as one run, and a null or blank text has an
    empty set that matches nothing. Documents link when their sets' Jaccard
    similarity is ``percent`` or more, equal texts included; ``component_id``
    is the smallest id reachable by links. Other columns are ignored. Ids
    should be unique; a row with a null id gets a null component. An empty
    table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return hash_shingles(*hash_words(*buffers(column)), width, whole_if_short=True)

    counts = docs.sparkSession.sparkContext.broadcast(setjoin.count_buckets(texts.select("text"), tokens))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column("text"), setjoin.SLICE_BYTES):
                rows = stop - start
                found, bounds = setjoin.rare_first(*tokens(batch.column("text").slice(start, rows)), counts.value, rows)
                sizes = np.diff(bounds)
                lead = setjoin.prefix_sizes(sizes, percent)
                h1, h2 = setjoin.fingerprints(found, bounds)
                others = [other_order(found, bounds, lead, k) for k in range(ORDERS)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, rows), pa.array(sizes), pa.array(h1), pa.array(h2),
                     setjoin.leading(found, bounds, lead), *others],
                    ["id", "n", "h1", "h2", "heads", *[f"order{k}" for k in range(ORDERS)]])

    id_type = texts.schema["id"].dataType.simpleString()
    more = ", ".join(f"order{k} array<int>" for k in range(ORDERS))
    sets = stored(texts.mapInArrow(describe, f"id {id_type}, n long, h1 long, h2 long, heads array<long>, {more}"), "ngram-sets", TEXT_ROWS)
    classes = stored(sets.where("n > 0 AND id IS NOT NULL").groupBy("n", "h1", "h2").agg(F.min("id").alias("first")), "ngram-classes")
    firsts = sets.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    shared = setjoin.shared_tokens(firsts.where("size(heads) > 0"), "ngram-tokens")

    def check(pairs: DataFrame) -> DataFrame:
        """Pairs that pass the other orders' prefix filters and then the full comparison."""
        orders = [f"order{k}" for k in range(ORDERS)]
        cut = sets.select("id", "n", *orders, *[F.array_max(x).alias(f"{x}_end") for x in orders])
        for side in ("a", "b"):
            pairs = pairs.join(cut.select(*[F.col(c).alias(side if c == "id" else f"{side}_{c}") for c in cut.columns]), side)
        for order in orders:
            pairs = pairs.where(prefixes_agree(order, percent))
        pairs = stored(pairs.select("a", "b"), "ngram-candidates")
        return setjoin.compared_in_full(pairs, texts, tokens, percent, "ngram")

    found = setjoin.linked_groups(shared, check, percent, "ngram")
    groups = classes.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "n", "h1", "h2", F.coalesce("component_id", "first").alias("component_id"))
    return sets.select("id", "n", "h1", "h2").join(groups, ["n", "h1", "h2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def prefixes_agree(order: str, percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar, given their leading tokens in one order.

    Up to the point where the shorter prefix ends, both sets are fully known.
    The tokens that only one of them has there must not outnumber those that
    two similar sets of these sizes may differ by.
    """
    end = F.least(f"a_{order}_end", f"b_{order}_end")
    alone = [F.size(F.filter(F.array_except(f"{x}_{order}", f"{y}_{order}"), lambda token: token <= end)) for x, y in ("ab", "ba")]
    may_differ = F.expr(f"a_n + b_n - 2 * ceil({percent} * (a_n + b_n) / {100 + percent})")
    return alone[0] + alone[1] <= may_differ


def other_order(tokens: np.ndarray, bounds: np.ndarray, lead: np.ndarray, k: int) -> pa.ListArray:
    """The leading tokens of each set in the ``k``-th hashed order, cut to 31 bits.

    Cutting can only make sets look more alike, which the full comparison corrects.
    """
    keys = mix(tokens ^ mix(np.array([k + 11], np.uint64))[0]) >> np.uint64(33)
    parts = [np.partition(keys[a:b], n - 1)[:n] for a, b, n in zip(bounds[:-1], bounds[1:], lead) if n]
    values = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    return setjoin.lists(values.astype(np.int32), np.append(0, np.cumsum(lead)))


def one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: each group keeps its smallest ``doc_id``, all columns unchanged."""
    groups = near_duplicate_groups(docs, width, percent).where("doc_id != component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, similarity of 90% or more."""
    return near_duplicate_groups(read_table(spark, root, "documents"), width=3, percent=90)
