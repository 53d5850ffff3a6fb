"""Exact Jaccard joins of token sets by prefix filtering.

Two sets can only reach a similarity of ``percent`` if their first tokens in
some common order overlap. Ordered by rarity, those prefixes hold tokens that
few other sets have, so grouping sets by prefix token yields few candidates.
How common a token is comes from a table of ``BUCKETS`` hash-bucket counts
over all texts: its size is fixed, and any order gives the same result.

A token list may still hold a large family of near copies. Such a family is
never expanded into all its pairs: each member is first compared with two
leaders of the list, and only what that leaves open is paired up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast.llm.components import connected_components
from barcast.llm.storage import BATCH_ROWS, TEXT_ROWS, discard, setting, stored
from barcast.llm.words import mix, slices

BUCKETS = 1 << 16
MARKS = 1 << 24
#: Text hashed at a time; its words, shingles and sort order take about 50 times as much memory.
SLICE_BYTES = 1 << 20

Tokens = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def count_buckets(texts: DataFrame, tokens: Tokens, slice_bytes: int = SLICE_BYTES) -> np.ndarray:
    """Occurrences of tokens per hash bucket over a one-column table of texts.

    Each partition sends at most one row per bucket, and the driver receives
    ``BUCKETS`` numbers whatever the size of the input.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for start, stop in slices(batch.column(0), slice_bytes):
                found, _ = tokens(batch.column(0).slice(start, stop - start))
                total += np.bincount((found >> np.uint64(48)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    with setting(texts.sparkSession, BATCH_ROWS, str(TEXT_ROWS)):
        sums = texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


def rare_first(tokens: np.ndarray, rows: np.ndarray, counts: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct tokens, rarest first; returns the tokens and each row's bounds.

    A token's place in the order is its bucket's rank followed by its other
    bits. Row and place are sorted as one number; where that cuts off bits
    that matter, the slower sort by both decides.
    """
    rank = np.empty(BUCKETS, np.uint64)
    rank[np.argsort(counts, kind="stable")] = np.arange(BUCKETS, dtype=np.uint64)
    place = (rank[tokens >> np.uint64(48)] << np.uint64(48)) | (tokens & np.uint64((1 << 48) - 1))
    bits = max(1, n_rows.bit_length())
    joint = (rows.astype(np.uint64) << np.uint64(64 - bits)) | (place >> np.uint64(bits))
    order = np.argsort(joint)
    joint, sorted_tokens = joint[order], tokens[order]
    if np.any((joint[1:] == joint[:-1]) & (sorted_tokens[1:] != sorted_tokens[:-1])):
        order = np.lexsort((place, rows))
        sorted_tokens = tokens[order]
    tokens, rows = sorted_tokens, rows[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (rows[1:] != rows[:-1])
    tokens, rows = tokens[new], rows[new]
    return tokens, np.searchsorted(rows, np.arange(n_rows + 1))


def prefix_sizes(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many leading tokens a set must expose; none if only an equal set can match it."""
    lead = sizes - -(-percent * sizes // 100) + 1
    return np.where((sizes > 0) & ((lead > 1) | (100 * sizes // percent > sizes)), lead, 0)


def fingerprints(tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums per set that are equal for equal sets."""
    out = []
    for seed in (1, 2):
        sums = np.append(np.uint64(0), np.cumsum(mix(tokens + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)), dtype=np.uint64))
        out.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
    return out[0], out[1]


def leading(tokens: np.ndarray, bounds: np.ndarray, lead: np.ndarray) -> pa.ListArray:
    """The first ``lead`` tokens of each set as a list column."""
    at = np.repeat(bounds[:-1] - (np.cumsum(lead) - lead), lead) + np.arange(int(lead.sum()))
    return lists(tokens[at].view(np.int64), np.append(0, np.cumsum(lead)))


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def shared_tokens(sets: DataFrame, job: str, ordered: bool = True) -> DataFrame:
    """Rows ``(token, id, n, rank)`` of prefix tokens that two or more sets expose, with two leaders each.

    ``sets`` holds ``id``, size ``n`` and the prefix ``heads``, one row per
    different set. Unless the heads are ``ordered``, their rank says nothing and is 0. Most tokens have one holder, so rows are shuffled in a flat,
    short form, and leaders are sought only for the tokens that are shared.
    """
    same = Window.partitionBy("token")
    id_type = sets.schema["id"].dataType
    nested = isinstance(id_type, StructType)
    parts = id_type.names if nested else ["id"]
    rows = sets.select("id.*" if nested else "id", "n", F.posexplode("heads").alias("rank", "token")).select(
        *parts, "token", F.expr("shiftleft(bigint(n), 32)" + " + rank" * ordered).alias("n_rank"))
    shared = rows.withColumn("holders", F.count("*").over(same)).where("holders > 1").select(
        "token", (F.struct(*parts) if nested else F.col("id")).alias("id"),
        F.expr("shiftright(n_rank, 32)").alias("n"), F.expr("int(n_rank & 2147483647)").alias("rank"))
    return stored(
        shared.withColumns({
            "leader": F.min(F.struct("id", "n", "rank")).over(same),
            "other": F.min(F.struct(F.xxhash64("id").alias("h"), "id", "n", "rank")).over(same),
        }), job)


def sizes_fit(a: str, b: str, percent: int) -> str:
    return f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})"


def suffice(x: str, y: str, percent: int) -> str:
    """Whether the tokens from a shared one on can still make up the overlap that two sets need."""
    return f"least({x}n - {x}rank, {y}n - {y}rank) * {100 + percent} >= {percent} * ({x}n + {y}n)"


def leader_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``(a, b)``, a before b, of each set with the leaders of its token lists."""
    pairs = None
    for lead in ("leader", "other"):
        some = shared.where(
            f"id != {lead}.id AND {sizes_fit('n', lead + '.n', percent)} AND {suffice('', lead + '.', percent)}").select(
            F.least("id", f"{lead}.id").alias("a"), F.greatest("id", f"{lead}.id").alias("b"))
        pairs = some if pairs is None else pairs.union(some)
    return pairs.distinct()


def open_pairs(left: DataFrame, right: DataFrame, percent: int, also: str) -> DataFrame:
    """Distinct pairs of ``left`` and ``right`` rows that share a prefix token and can still match.

    The sets' sizes must fit, and the tokens that follow the shared one must
    suffice for the overlap. ``also`` is a further condition on ``x`` and ``y``.
    """
    fits = F.expr(f"{sizes_fit('x.n', 'y.n', percent)} AND {suffice('x.', 'y.', percent)} AND {also}")
    return left.alias("x").join(right.alias("y"), (F.col("x.token") == F.col("y.token")) & fits).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def mark(bits: DataFrame) -> np.ndarray:
    """A bitmap of ``MARKS`` bits from a one-column table of bit numbers.

    It lets a scan pick out the few texts it needs without a shuffle of all
    texts. Its size is fixed; the fuller it gets, the more texts pass that no
    pair asks for, which the next join drops.
    """
    bit = F.col(bits.columns[0])
    words = bits.groupBy((F.shiftright(bit, 5)).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int({bits.columns[0]} & 31))")).alias("bits")).toPandas()
    out = np.zeros(MARKS >> 5, np.uint32)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return out


def marked(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 5] >> (bits & 31).astype(np.uint32) & np.uint32(1)).astype(bool)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full token sets ``(id, tokens)`` reach the similarity."""
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("tokens").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("tokens").alias("of_b")), "b")
            .withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
            .where(F.expr(f"common * {100 + percent} >= {percent} * (size(of_a) + size(of_b))"))
            .select("a", "b"))


def compared_in_full(pairs: DataFrame, texts: DataFrame, tokens: Tokens, percent: int, job: str) -> DataFrame:
    """The pairs of texts ``(id, text)`` whose full token sets reach the similarity."""
    context = texts.sparkSession.sparkContext
    bit = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    wanted = context.broadcast(mark(pairs.select(F.explode(F.array("a", "b")).alias("id")).select(bit.alias("bit"))))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            batch = batch.filter(pa.array(marked(wanted.value, batch.column("bit").to_numpy())))
            for start, stop in slices(batch.column("text"), SLICE_BYTES):
                found, bounds = rare_first(*tokens(batch.column("text").slice(start, stop - start)), flat, stop - start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, stop - start), lists(found.view(np.int64), bounds)], ["id", "tokens"])

    id_type = texts.schema["id"].dataType.simpleString()
    full = stored(texts.withColumn("bit", bit).mapInArrow(full_sets, f"id {id_type}, tokens array<long>"), f"{job}-full", TEXT_ROWS)
    links = stored(verified(pairs, full, percent), f"{job}-links")
    discard(full)
    return links


def linked_groups(shared: DataFrame, check: Callable[[DataFrame], DataFrame], percent: int, job: str) -> DataFrame:
    """Components ``(id, component_id)`` of all pairs that share a token and pass ``check``.

    Pairs with the leaders come first; then only sets that are still in
    different components are paired up.
    """
    links = check(leader_pairs(shared, percent))
    found = connected_components(links)
    now = shared.join(found, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    mixed = now.groupBy("token").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high")
    now = stored(now.join(mixed.select("token"), "token", "left_semi").select("token", "id", "n", "rank", "component_id"), f"{job}-open")
    rest = check(open_pairs(now, now, percent, "x.id < y.id AND x.component_id != y.component_id"))
    return connected_components(links.union(rest))
