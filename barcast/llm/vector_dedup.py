"""Near-duplicate vectors by spherical-cap filters.

Filter directions come from a random product code: a direction is a pair of
code words, one per half of the (rotated) space. A vector belongs to a fixed
number of filters, those whose directions are nearest to it; because of the
product structure these are listed without looking at all directions (Becker,
Ducas, Gama and Laarhoven 2016). A larger table has more filters, and each
vector then joins more of them, so that similar vectors share one with the
same chance at every size. Only vectors within a filter are compared, in
double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.components import connected_components
from barcast.llm.storage import stored
from barcast.sources.tables import read_table

BLOCK = 1024
PER_FILTER = 64
TRIAL_PAIRS = 10_000
#: Shorter vectors are placed in a space of this size, where filters have no ties.
LEAST_DIMS = 16


@lru_cache(maxsize=8)
def code(dims: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and the code words of both halves; equal arguments give equal codes."""
    rnd = np.random.default_rng(dims * 1_000_003 + words)
    turn, _ = np.linalg.qr(rnd.standard_normal((dims, dims)))
    halves = [rnd.standard_normal((words, size)) for size in (dims - dims // 2, dims // 2)]
    return turn, *[h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-300) / np.sqrt(2) for h in halves]


def nearest_filters(vectors: np.ndarray, words: int, n: int) -> np.ndarray:
    """The ``n`` nearest of the ``words`` squared filters of each unit vector, nearest first."""
    dims = max(LEAST_DIMS, vectors.shape[1])
    turn, left, right = code(dims, words)
    # The n nearest pairs of words only hold the i-th and j-th nearest words of their halves if i * j <= n.
    i, j = (np.concatenate(x) for x in zip(*(
        (np.full(min(words, n // k), k - 1), np.arange(min(words, n // k))) for k in range(1, min(words, n) + 1))))
    out = [np.empty((0, n), np.int64)]
    step = max(1, (1 << 22) // max(words, len(i)))
    for at in range(0, len(vectors), step):
        turned = vectors[at:at + step] @ turn[:vectors.shape[1]]
        first, second = turned[:, :dims - dims // 2] @ left.T, turned[:, dims - dims // 2:] @ right.T
        a, b = (np.argsort(-x, axis=1)[:, :n] for x in (first, second))
        near = np.take_along_axis(first, a, 1)[:, i] + np.take_along_axis(second, b, 1)[:, j]
        best = np.argsort(-near, axis=1)[:, :n]
        out.append(np.take_along_axis(a, i[best], 1) * words + np.take_along_axis(b, j[best], 1))
    return np.concatenate(out)


@lru_cache(maxsize=64)
def filters_needed(dims: int, words: int, similarity: float, recall: float) -> int:
    """How many of its nearest filters each vector must join for a pair to meet with a chance of ``recall``.

    Measured on random pairs that are just similar enough. The filters are
    random as well, so the chance is the same for any such pair.
    """
    rnd = np.random.default_rng(dims)
    x, y = rnd.standard_normal((2, TRIAL_PAIRS, dims))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y *= np.sqrt(max(0, 1 - similarity**2)) / np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-300)
    y += similarity * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    n, pair = 8, np.arange(TRIAL_PAIRS)[:, None] * words**2
    while True:
        n = min(2 * n, words**2)
        of_x, of_y = ((nearest_filters(v, words, n) + pair).ravel() for v in (x, y))
        _, at_x, at_y = np.intersect1d(of_x, of_y, assume_unique=True, return_indices=True)
        needed = np.full(TRIAL_PAIRS, words**2)
        np.minimum.at(needed, at_x // n, np.maximum(at_x % n, at_y % n) + 1)
        enough = int(np.sort(needed)[int(np.ceil(recall * TRIAL_PAIRS)) - 1])
        if enough <= n:
            return enough


def linked_in_block(unit: np.ndarray, ids: np.ndarray, copies: np.ndarray, chunk: np.ndarray, filters: list[np.ndarray],
                    own: int, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links within one block of a filter.

    Returns ids with the number of vectors linked to them, counting a pair
    only in the first filter it shares, and a spanning set of links.
    """
    links = unit @ unit.T >= similarity
    np.fill_diagonal(links, False)
    if chunk.min() != chunk.max():
        links &= chunk[:, None] != chunk[None, :]
    some = np.flatnonzero(links.any(axis=1))
    links, ids, copies = links[np.ix_(some, some)], ids[some], copies[some]
    earlier = [filters[i][filters[i] < own] for i in some]
    known, place = np.unique(np.concatenate(earlier) if earlier else np.empty(0, np.int64), return_inverse=True)
    member = np.zeros((len(some), len(known)), np.float32)
    member[np.repeat(np.arange(len(some)), [len(x) for x in earlier]), place] = 1
    counts = (links & (member @ member.T == 0)) @ copies
    root = np.arange(len(some))
    while len(some):
        near = np.minimum(root, np.where(links, root[None, :], len(some)).min(axis=1))
        near = near[near]
        if (near == root).all():
            break
        root = near
    return ids[counts > 0], counts[counts > 0], ids[root != np.arange(len(some))], ids[root[root != np.arange(len(some))]]


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.93, recall: float = 0.999) -> DataFrame:
    """Link vectors ``(vec_id, embedding, label)`` of equal label whose cosine is at least ``similarity``.

    Returns ``vec_id, n_links, component_id, kept``: how many other vectors it
    is linked to directly, the smallest id reachable by links, and whether
    that is its own. Vectors with a null label and vectors that are null,
    empty, zero or hold null or non-finite components have no links; neither do
    vectors of different lengths. Equal vectors are compared as one. Every
    link reported is exact; ``recall`` is the chance that a pair just similar
    enough is compared, whatever the table's size. An empty table gives an empty result.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    sound = rows.where("label IS NOT NULL AND vec_id IS NOT NULL AND forall(v, x -> x IS NOT NULL AND abs(x) < double('Infinity')) AND exists(v, x -> x != 0)")
    kinds = stored(sound.groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-kinds")
    words = int(np.ceil(np.sqrt(max(1024, kinds.count() / PER_FILTER))))

    def find_caps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = units(batch.column("v"))
            lists = [None] * len(unit)
            for dims in {len(x) for x in unit}:
                which = [i for i, x in enumerate(unit) if len(x) == dims]
                each = filters_needed(dims, words, similarity, recall)
                for i, found in zip(which, nearest_filters(np.array([unit[i] for i in which]), words, each)):
                    lists[i] = found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int64()))], [*batch.schema.names, "caps"])

    kind = kinds.schema["label"].dataType.simpleString()
    id_type = kinds.schema["id"].dataType.simpleString()
    full = stored(kinds.mapInArrow(find_caps, f"label {kind}, v array<double>, id {id_type}, copies long, caps array<long>"), "vector-caps")
    spots = full.select("id", "label", F.size("v").alias("dims"), F.explode("caps").alias("cap"))
    sizes = stored(spots.groupBy("label", "dims", "cap").agg(F.ceil(F.count("*") / BLOCK).alias("chunks"), F.count("*").alias("n")).where("n > 1"),
                   "vector-filters")
    parts = max(1, int((sizes.agg(F.sum(F.col("n") * F.col("chunks"))).first()[0] or 0) // (4 * BLOCK)))
    blocks = (spots.join(sizes, ["label", "dims", "cap"]).withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
              .select("id", "cap", "chunk", F.xxhash64("label", "dims", "cap", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("block")))
    blocks = blocks.join(full.select("id", "v", "copies", "caps"), "id").withColumn("part", F.pmod("block", F.lit(parts)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("id", "ascending")]).combine_chunks()
        block, unit = table["block"].to_numpy(), units(table["v"])
        ids, copies, chunk, cap = (table[c].to_numpy() for c in ("id", "copies", "chunk", "cap"))
        offsets, flat = table["caps"].combine_chunks().offsets.to_numpy(), table["caps"].combine_chunks().values.to_numpy()
        edges = np.append(np.flatnonzero(np.append(True, block[1:] != block[:-1])), len(block))
        found = []
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a > 1:
                found.append(linked_in_block(np.array(unit[a:b]), ids[a:b], copies[a:b], chunk[a:b],
                                             [flat[offsets[i]:offsets[i + 1]] for i in range(a, b)], cap[a], similarity))
        who, n, x, y = (np.concatenate(p) for p in zip(*found)) if found else (np.empty(0, np.int64),) * 4
        return pa.table({"a": pa.array(np.concatenate([who, x]), table.schema.field("id").type),
                         "b": pa.array([None] * len(who) + y.tolist(), table.schema.field("id").type),
                         "n": pa.array(np.concatenate([n, np.zeros(len(x), np.int64)]), pa.int64())})

    found = stored(blocks.groupBy("part").applyInArrow(compare, f"a {id_type}, b {id_type}, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    kinds = kinds.join(counts, "id", "left").join(groups, "id", "left").select(
        "label", "v", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return rows.join(kinds, ["label", "v"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def units(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Vectors of a list column at length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
    rows = (values[a:b] for a, b in zip(offsets[:-1], offsets[1:]))
    return [x / np.linalg.norm(x / np.abs(x).max()) / np.abs(x).max() for x in rows]


def distinct_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all embeddings of equal label, from a cosine of 0.93."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
