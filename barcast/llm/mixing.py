"""Mixing corpus sources to target weights, counted in words.

Every document gets a random key from a hash of its id. Within its source,
documents are sorted by key in ``RANGES`` key ranges; prefix sums over the
ranges and inside each range place every document on its source's word axis.
The mix walks that axis, again and again if needed, and stops at the source's
exact budget. All steps are DataFrame operations, and no source is ever
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.llm.storage import stored
from barcast.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 4096


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """Add each source's ``target`` to a table of ``pool``, ``source`` and ``source_size``; pools are apart.

    Sources in code-point order, null last, take the weights in turn. They
    share ``share`` of all words by weight; none gets more than ``most`` times
    its own size, and what that leaves over goes to the others by weight.

    Sources are capped in order of how soon they fill up, so one running sum
    finds the level at which the rest share what remains.
    """
    turn = (F.row_number().over(Window.partitionBy("pool").orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    filling = Window.partitionBy("pool").orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy("pool")
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
        .withColumn("limit", most * F.col("source_size").cast("double"))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("left_over", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("sharing", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left_over") / F.col("sharing"))
        .withColumn("full", F.col("level") >= F.col("fills_at"))
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * F.col("level")))
        .select("pool", "source", "source_size", "target"))


def mix_plan(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, most: int = 3, within: str | None = None,
) -> DataFrame:
    """How much of each document the mix takes.

    Returns ``doc_id, source, size, source_size, target, taken``: words in the
    document and its source, the source's target, and the words taken from the
    document, repeats counted. Each source's taken words add up to its target,
    rounded. The last document of a source is taken in part. A null text has
    size 0 and is never taken; null sources form a source of their own. Rows
    with equal ids are ordered by size. The plan depends only on the rows, so
    reruns agree. An empty table gives an empty plan.

    ``within`` names a column, such as the language, whose values each get a
    mix of their own and so keep their share of all words.
    """
    pool = F.col(within).cast("string") if within else F.lit(None).cast("string")
    sizes = stored(docs.select("doc_id", pool.alias("pool"), "source", count_words(F.col("text")).alias("size"),
                               F.xxhash64("doc_id").alias("draw")), "mix-sizes")
    sizes = sizes.withColumn("stretch", F.pmod(F.shiftrightunsigned("draw", 20), F.lit(RANGES)))
    stretches = sizes.groupBy("pool", "source", "stretch").agg(F.sum("size").alias("words"))
    totals = stretches.groupBy("pool", "source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(totals, weights, share, most).withColumnsRenamed({"source": "of", "pool": "in"})
    earlier = Window.partitionBy("pool", "source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("ahead", F.coalesce(F.sum("words").over(earlier), F.lit(0))).join(
        targets, F.col("source").eqNullSafe(F.col("of")) & F.col("pool").eqNullSafe(F.col("in"))).select(
        "in", "of", F.col("stretch").alias("part"), "ahead", "source_size", "target")
    inside = Window.partitionBy("pool", "source", "stretch").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    budget, size = F.round("target").cast("long"), F.col("size")
    rest = budget % F.greatest("source_size", F.lit(1))
    epochs = F.floor(budget / F.greatest("source_size", F.lit(1)))
    return (
        sizes.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(stretches, F.col("pool").eqNullSafe(F.col("in")) & F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("part")))
        .withColumn("taken", epochs * size + F.least(size, F.greatest(F.lit(0), rest - F.col("ahead") - F.col("within"))))
        .select("doc_id", "source", "size", "source_size", "target", F.col("taken").cast("long").alias("taken")))


def mixed_documents(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, most: int = 3, within: str | None = None,
) -> DataFrame:
    """The mix itself: documents repeated as often as the plan takes them, columns unchanged.

    The copy that meets a source's budget keeps only the words within it.
    """
    plan = mix_plan(docs, weights, share, most, within).where("taken > 0").select(
        F.col("doc_id").alias("__id"), F.col("size").alias("__size"), F.col("taken").alias("__taken"))
    whole = F.floor(F.col("__taken") / F.col("__size")).cast("int")
    part = F.col("__taken") % F.col("__size")
    copies = F.concat(F.array_repeat(F.lit(-1).cast("long"), whole), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<long>")))
    words = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.array_join(F.slice(words, F.lit(1), F.col("__words").cast("int") + leading), "")
    out = docs.join(plan.dropDuplicates(["__id"]), F.col("doc_id") == F.col("__id")).withColumn("__words", F.explode(copies))
    return out.withColumn("text", F.when(F.col("__words") < 0, F.col("text")).otherwise(cut)).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents by source at weights 5, 2, 1 and at most three epochs."""
    return mix_plan(read_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")
