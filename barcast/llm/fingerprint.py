"""MinHash fingerprints of documents.

A fingerprint holds, for each of ``HASHES`` universal hash functions, the
smallest value over the text's runs of five words, cut to 16 bits. The share
of equal places in two fingerprints estimates the Jaccard similarity of the
texts. Near duplicates are found by joining bands of places and comparing the
candidates' full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from barcast.llm import setjoin
from barcast.llm.storage import stored
from barcast.llm.words import buffers, hash_shingles, hash_words, mix, slices

HASHES = 128
WIDTH = 5
BANDS, ROWS = 25, 5

_FACTOR = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFT = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_shingles(*hash_words(*buffers(texts)), WIDTH, whole_if_short=True)


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of ``HASHES`` 16-bit values per text; texts without words get zeros."""
    out = np.zeros((len(texts), HASHES), ">u2")
    for start, stop in slices(texts, 1 << 20):
        tokens, rows = shingles(texts.slice(start, stop - start))
        if len(tokens):
            order = np.argsort(rows, kind="stable")
            tokens, rows = tokens[order], rows[order]
            heads = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            for k in range(HASHES):
                least = np.minimum.reduceat((tokens * _FACTOR[k] + _SHIFT[k]) >> np.uint64(24), heads)
                out[start + rows[heads], k] = least & np.uint64(0xFFFF)
    return out


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column as hexadecimal text, read in full.

    Equal texts have equal fingerprints. A text of fewer than five words counts
    as one run; null and blank texts share the fingerprint of zeros.
    """
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes().hex() for row in signatures(texts)], pa.string())

    encode.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(encode, StringType())(text)


def places(prints: pa.Array) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(prints.to_pylist())), ">u2").reshape(-1, HASHES)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal places of two fingerprints, from 0 to 1; null if either is null."""
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        there = a.is_valid().to_numpy(zero_copy_only=False) & b.is_valid().to_numpy(zero_copy_only=False)
        out = np.full(len(a), np.nan)
        keep = pa.array(there)
        out[there] = (places(a.filter(keep)) == places(b.filter(keep))).mean(axis=1)
        return pa.array(out, pa.float64(), mask=~there)

    compare.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}
    return F.arrow_udf(compare, DoubleType())(one, other)


def bands(prints: Column) -> Column:
    """A 64-bit key for each band of a fingerprint."""
    def keys(values: pa.Array) -> pa.Array:
        rows = places(values)[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
        out = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(rows), 1))
        for k in range(ROWS):
            out = mix(out + (rows[:, :, k] << np.uint64(8)))
        return setjoin.lists(out.ravel().view(np.int64), np.arange(len(rows) + 1) * BANDS)

    keys.__annotations__ = {"values": pa.Array, "return": pa.Array}
    return F.arrow_udf(keys, ArrayType(LongType()))(prints)


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups ``(doc_id, component_id)`` of documents whose five-word shingle sets are ``percent`` similar or more.

    Pairs that agree in any of 25 bands are compared in full, so no link is
    wrong; a pair at 80% meets in a band with a probability of 99.99%. Null
    and blank texts match nothing. ``component_id`` is the smallest id of the
    group. Ids must be unique; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    prints = stored(texts.select("id", fingerprint(F.col("text")).alias("print"), F.lit(1).alias("n")), "minhash-prints")
    same = stored(prints.where(F.col("print") != "0" * 4 * HASHES).groupBy("print").agg(F.min("id").alias("id")), "minhash-kinds")
    keys = same.select("id", F.lit(1).alias("n"), bands(F.col("print")).alias("heads"))
    shared = setjoin.shared_tokens(keys, "minhash-bands", ordered=False)

    def check(pairs: DataFrame) -> DataFrame:
        return setjoin.compared_in_full(stored(pairs, "minhash-candidates"), texts, shingles, percent, "minhash")

    groups = setjoin.linked_groups(shared, check, percent, "minhash")
    groups = same.join(groups, "id", "left").select("print", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(groups, "print", "left").select(F.col("id").alias("doc_id"), F.coalesce("component_id", "id").alias("component_id"))
