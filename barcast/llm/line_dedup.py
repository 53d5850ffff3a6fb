"""Removal of repeated lines by an exact set-similarity join.

A line's tokens are its runs of ``width`` words; a shorter line is one token as
a whole. Tokens are ordered by rarity over the whole corpus; lines that may be
similar share one of their rarest tokens (prefix filter) and have fitting sizes
(length filter) and enough tokens left after the shared one (positional
filter). What passes is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from barcast.llm import setjoin
from barcast.llm.storage import TEXT_ROWS, discard, stored
from barcast.llm.words import buffers, hash_shingles, hash_words, slices
from barcast.sources.tables import read_table

LINE_STEP = 40503
SLICE_BYTES = 1 << 20


def cut_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets of every line, its text's row, and its number within the text."""
    breaks = np.flatnonzero(data == 10)
    rows = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    starts = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    numbers = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return np.append(starts, offsets[-1]), rows, numbers


def repeated_lines(docs: DataFrame, width: int = 5, percent: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines that resemble an earlier one: ``(id, cut)``, the numbers (from 0) of each document's repeated lines.

    Lines are ordered by document id and position. A line is repeated if any
    earlier line's token set has a Jaccard similarity of ``percent`` or more
    with its own. Lines of fewer than ``width`` words only match lines of the
    same words. Lines without words are never repeated; neither are lines of a
    document without an id or text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    id_type = texts.schema["id"].dataType.simpleString()

    def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = buffers(column)
        return hash_shingles(*hash_words(data, cut_lines(data, offsets)[0]), width, whole_if_short=True)

    counts = docs.sparkSession.sparkContext.broadcast(setjoin.count_buckets(texts.select("text"), tokens, SLICE_BYTES))

    def line_sets(column: pa.Array, common: np.ndarray):
        data, offsets = buffers(column)
        cuts, rows, numbers = cut_lines(data, offsets)
        found, bounds = setjoin.rare_first(*hash_shingles(*hash_words(data, cuts), width, True), common, len(rows))
        return found, bounds, rows, numbers

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column("text"), SLICE_BYTES):
                found, bounds, rows, numbers = line_sets(batch.column("text").slice(start, stop - start), counts.value)
                sizes = np.diff(bounds)
                h1, h2 = setjoin.fingerprints(found, bounds)
                table = pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, stop - start).take(pa.array(rows)), pa.array(numbers.astype(np.int32)),
                     pa.array(sizes.astype(np.int32)), pa.array(h1), pa.array(h2),
                     setjoin.leading(found, bounds, setjoin.prefix_sizes(sizes, percent))],
                    ["doc", "line", "n", "h1", "h2", "heads"])
                yield table.filter(pa.array(sizes > 0))

    lines = stored(texts.mapInArrow(
        describe, f"doc {id_type}, line int, n int, h1 long, h2 long, heads array<long>"), "line-sets", TEXT_ROWS)
    sets = stored(lines.groupBy("n", "h1", "h2").agg(F.min(F.struct("doc", "line")).alias("id"), F.first("heads").alias("heads")),
                  "line-classes")
    shared = setjoin.shared_tokens(sets.where("size(heads) > 0"), "line-tokens")

    def later_matches(pairs: DataFrame) -> DataFrame:
        """The later line of each pair that is similar in full."""
        pairs = stored(pairs, "line-candidates")
        context = docs.sparkSession.sparkContext
        doc = F.pmod(F.xxhash64("at.doc"), F.lit(setjoin.MARKS))
        spots = pairs.select(F.explode(F.array("a", "b")).alias("at")).select(
            doc.alias("doc"), F.pmod(doc + F.col("at.line").cast("long") * LINE_STEP, F.lit(setjoin.MARKS)).alias("line"))
        wanted_docs, wanted_lines = (context.broadcast(setjoin.mark(spots.select(c))) for c in ("doc", "line"))

        def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            flat = np.zeros(setjoin.BUCKETS, np.int64)
            for batch in batches:
                batch = batch.filter(pa.array(setjoin.marked(wanted_docs.value, batch.column("bit").to_numpy())))
                for start, stop in slices(batch.column("text"), SLICE_BYTES):
                    found, bounds, rows, numbers = line_sets(batch.column("text").slice(start, stop - start), flat)
                    spots = batch.column("bit").to_numpy()[start:stop][rows] + numbers * LINE_STEP
                    table = pa.RecordBatch.from_arrays(
                        [batch.column("id").slice(start, stop - start).take(pa.array(rows)), pa.array(numbers.astype(np.int32)),
                         setjoin.lists(found.view(np.int64), bounds)], ["doc", "line", "tokens"])
                    yield table.filter(pa.array(setjoin.marked(wanted_lines.value, spots % setjoin.MARKS)))

        full = texts.withColumn("bit", F.pmod(F.xxhash64("id"), F.lit(setjoin.MARKS))).mapInArrow(
            full_sets, f"doc {id_type}, line int, tokens array<long>")
        full = stored(full.select(F.struct("doc", "line").alias("id"), "tokens"), "line-full", TEXT_ROWS)
        matches = stored(setjoin.verified(pairs, full, percent).select(F.col("b").alias("id")).distinct(), "line-matches")
        discard(full)
        discard(pairs)
        return matches

    gone = later_matches(setjoin.leader_pairs(shared, percent))
    still = shared.join(gone, "id", "left_anti").select("token", "id", "n", "rank")
    rest = later_matches(setjoin.open_pairs(shared.select("token", "id", "n", "rank"), still, percent, "x.id < y.id"))
    gone = gone.union(rest).withColumn("gone", F.lit(True))
    classes = sets.select("n", "h1", "h2", "id").join(gone, "id", "left")
    cuts = stored(lines.select("doc", "line", "n", "h1", "h2").join(classes, ["n", "h1", "h2"])
                  .where("gone OR struct(doc, line) != id")
                  .groupBy(F.col("doc").alias("id")).agg(F.collect_set("line").alias("cut")), "line-cuts")
    for table in (lines, sets, shared):
        discard(table)
    return cuts


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, cuts: pd.Series) -> pd.Series:
    def clean(text, cut):
        if cut is None or text is None:
            return text
        cut = set(cut)
        return "\n".join(x for k, x in enumerate(text.split("\n")) if k not in cut)
    return pd.Series([clean(*x) for x in zip(texts, cuts)], dtype=object)


# Otherwise Spark would move a later filter on the text below this function and run it twice, in two Python processes per task.
without_lines = without_lines.asNondeterministic()


def remove_repeated_lines(docs: DataFrame, width: int = 5, percent: int = 80,
                          removed_col: str | None = None) -> DataFrame:
    """The documents with every repeated line taken out of ``text``; other columns stay as they are.

    See ``repeated_lines`` for what counts as repeated. A document keeps its
    row even if no line is left (its text is then empty); null texts stay null.
    Rows that repeat a ``doc_id`` should hold equal texts. ``removed_col`` adds
    the number of lines removed. An empty table gives an empty result.
    """
    cuts = repeated_lines(docs, width, percent).select(F.col("id").alias("doc_id"), F.col("cut").alias("__cut"))
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(setjoin.MARKS))
    marks = docs.sparkSession.sparkContext.broadcast(setjoin.mark(cuts.select(bit.alias("bit"))))

    def may_change(bits: pa.Array) -> pa.Array:
        return pa.array(setjoin.marked(marks.value, bits.to_numpy(zero_copy_only=False)))

    may_change.__annotations__ = {"bits": pa.Array, "return": pa.Array}
    marked = docs.withColumn("__changes", F.arrow_udf(may_change, "boolean")(bit))
    # Only texts that may change are shuffled. The cuts grow with the corpus, so they are never broadcast.
    changed = marked.where("__changes").join(cuts.hint("shuffle_hash"), "doc_id", "left").withColumn("text", without_lines("text", "__cut"))
    rest = marked.where("NOT __changes").withColumn("__cut", F.lit(None).cast("array<int>"))
    more = [] if removed_col is None else [F.coalesce(F.size("__cut"), F.lit(0)).alias(removed_col)]
    columns = [*[F.col(f"`{c}`") for c in docs.columns], *more]
    return changed.select(*columns).unionByName(rest.select(*columns))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without repeated lines, and how many were removed."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, removed_col="lines_removed")
