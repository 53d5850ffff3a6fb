"""Alignment of two tokenizers' tokens over the same texts, and how firmly their tokens belong together.

Both tokenizers cut the same bytes, so their tokens can be merged like two
sorted lists of end positions. One NumPy state vector holds a pointer into
either list for every document of a batch and advances all of them in lockstep:
each step links the two tokens under a document's pointers, notes a cut where
both end, and drops the documents that are done. A long document takes part
with several pairs of pointers, so that it does not hold up the others.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.llm.frequent import frequent_and_rare, places, tally
from barcast.llm.storage import stored
from barcast.llm.words import slices
from barcast.sources.tables import read_table

SLICE_BYTES = 1 << 21
STRIDE = 256
BROADCAST_PAIRS = 1 << 20

# The pre-tokenisation rule of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves, the other bytes in
    order for the characters from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """A byte-level BPE vocabulary file (JSON); strings of special tokens are plain text."""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"] for t in content["added_tokens"]}
        byte = byte_characters()
        ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.model = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.model.encode_to_numpy(" " + t).astype(np.int64) for t in texts]


class PieceTokenizer:
    """A SentencePiece model file; it puts a space before each text by itself."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = [
            bytes([int(self.model.id_to_piece(i)[1:-1], 16)]) if self.model.is_byte(i)
            else self.model.id_to_piece(i).replace("▁", " ").encode() for i in range(self.model.get_piece_size())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


@dataclass
class Aligned:
    """Tokens and links of a batch of texts, one text after the other.

    ``bounds_a`` and ``bounds_b`` hold each text's token range, ``cuts_a`` and
    ``cuts_b`` the number of tokens before the end of each group, ``link_a`` and
    ``link_b`` the linked tokens in no fixed order.
    """

    a: np.ndarray
    b: np.ndarray
    bounds_a: np.ndarray
    bounds_b: np.ndarray
    cuts_a: np.ndarray
    cuts_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray

    def per_text(self, bounds: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How many of the given token places each text has."""
        return np.bincount(np.searchsorted(bounds, places, "right") - 1, minlength=len(bounds) - 1)


def merge(ends_a: np.ndarray, ends_b: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links and cuts of two token lists given by end positions over the same bytes.

    ``heads`` are the ``a`` tokens at which a pair of pointers sets out; each
    pair stops where the next one began.
    """
    a, stop = heads, np.append(heads[1:], len(ends_a))
    b = np.searchsorted(ends_b, np.where(a > 0, ends_a[a - 1], 0), "right")
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        end_a, end_b = ends_a[a], ends_b[b]
        both = end_a == end_b
        cuts.append((a[both] + 1, b[both] + 1))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    if not links:
        return (np.empty(0, np.int64),) * 4
    return *map(np.concatenate, zip(*links)), *(np.sort(np.concatenate(x)) for x in zip(*cuts))


class Aligner:
    """Both tokenizers of this Python process."""

    _loaded: dict[tuple[str, str], "Aligner"] = {}

    @classmethod
    def load(cls, first: str | None, second: str | None) -> "Aligner":
        """By default the byte and piece vocabularies in the folder ``TOKENIZER_DIR``."""
        paths = (first or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                 second or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        if paths not in cls._loaded:
            cls._loaded[paths] = cls(*paths)
        return cls._loaded[paths]

    def __init__(self, first: str, second: str) -> None:
        self.first, self.second = ByteTokenizer(first), PieceTokenizer(second)
        self.widths = [np.array([len(t) for t in x.tokens], np.int64) for x in (self.first, self.second)]
        self.names = [np.array([f"{i}{end}".encode() for end in ends for i in range(len(x.tokens))], object)
                      for x, ends in ((self.first, ",|"), (self.second, ",;"))]

    def align(self, texts: pa.Array) -> Aligned:
        """Align whole texts; a null or empty text, or one that a tokenizer alters, has no tokens."""
        texts = pc.fill_null(texts, "").to_pylist()
        sides = [x.encode(texts) for x in (self.first, self.second)]
        for row, text in enumerate(texts):
            want = b" " + text.encode()
            if not text or any(b"".join(map(x.tokens.__getitem__, side[row].tolist())) != want
                               for x, side in zip((self.first, self.second), sides)):
                for side in sides:
                    side[row] = np.empty(0, np.int64)
        (a, bounds_a), (b, bounds_b) = ((np.concatenate([np.empty(0, np.int64), *side]), np.append(0, np.cumsum([len(x) for x in side]))) for side in sides)
        heads = np.unique(np.concatenate([np.arange(0, len(a), STRIDE), bounds_a[:-1]]))
        found = merge(np.cumsum(self.widths[0][a]), np.cumsum(self.widths[1][b]), heads[heads < len(a)].astype(np.int64))
        return Aligned(a, b, bounds_a, bounds_b, found[2], found[3], found[0], found[1])

    def digests(self, x: Aligned) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3`` with the tokens' ids; '' without tokens."""
        group_a = np.searchsorted(x.cuts_a, np.arange(len(x.a)), "right")
        group_b = np.searchsorted(x.cuts_b, np.arange(len(x.b)), "right")
        words = np.empty(len(x.a) + len(x.b), object)
        last_a, last_b = np.zeros(len(x.a), np.int64), np.zeros(len(x.b), np.int64)
        last_a[x.cuts_a - 1], last_b[x.cuts_b - 1] = len(self.first.tokens), len(self.second.tokens)
        words[np.arange(len(x.a)) + np.append(0, x.cuts_b)[group_a]] = self.names[0][x.a + last_a]
        words[np.arange(len(x.b)) + x.cuts_a[group_b]] = self.names[1][x.b + last_b]
        bounds = x.bounds_a + x.bounds_b
        return [hashlib.sha256(b"".join(words[s:e])[:-1]).hexdigest() if e > s else "" for s, e in zip(bounds[:-1], bounds[1:])]


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int32)))


def align_tokens(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """Both tokenizations of every whole text, cut into groups that cover the same bytes.

    Returns ``doc_id, a, b, groups_a, groups_b``: the token ids, and for each
    group the number of tokens up to its end. Texts are read with a space in
    front. A null or empty text, and one that a tokenizer does not give back
    byte for byte, has empty lists. Repeated rows stay, other columns are
    ignored, and an empty table gives an empty result. ``first`` and ``second`` are
    a byte-level and a SentencePiece vocabulary file on the executors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.load(first, second)
        for batch in batches:
            for start, stop in slices(batch.column("text"), SLICE_BYTES):
                x = aligner.align(batch.column("text").slice(start, stop - start))
                columns = [lists(x.a, x.bounds_a), lists(x.b, x.bounds_b)]
                for cuts, bounds in ((x.cuts_a, x.bounds_a), (x.cuts_b, x.bounds_b)):
                    ends = np.searchsorted(cuts, bounds, "right")
                    columns.append(lists(cuts - np.repeat(bounds[:-1], np.diff(ends)), ends))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, stop - start), *columns],
                                                 ["doc_id", "a", "b", "groups_a", "groups_b"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, a array<int>, b array<int>, groups_a array<int>, groups_b array<int>")


def linked_pairs(docs: DataFrame, first: str | None, second: str | None) -> DataFrame:
    """One row per document: its numbers of tokens, groups and links, its groups' digest and its different links.

    ``pair_a``, ``pair_b`` and ``times`` list the different pairs of ids and their links.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.load(first, second)
        for batch in batches:
            for start, stop in slices(batch.column("text"), SLICE_BYTES):
                x = aligner.align(batch.column("text").slice(start, stop - start))
                row = np.searchsorted(x.bounds_a, x.link_a, "right") - 1
                keys, times = np.unique(row << 40 | x.a[x.link_a] << 20 | x.b[x.link_b], return_counts=True)
                ends = np.searchsorted(keys >> 40, np.arange(stop - start + 1))
                numbers = (np.diff(x.bounds_a), np.diff(x.bounds_b), x.per_text(x.bounds_a, x.cuts_a - 1), x.per_text(x.bounds_a, x.link_a))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, stop - start), *map(pa.array, numbers), pa.array(aligner.digests(x), pa.string()),
                     lists(keys >> 20 & 0xFFFFF, ends), lists(keys & 0xFFFFF, ends), lists(times, ends)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pair_a", "pair_b", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "pair_a array<int>, pair_b array<int>, times array<int>")


def pair_keys(batch: pa.RecordBatch) -> np.ndarray:
    a, b = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("pair_a", "pair_b"))
    return a << 32 | b


def link_strength(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """How well each document's links agree with the links of the whole corpus.

    A pair of token ids counts as often as documents hold it linked. Returns
    ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``:
    ``n_best`` links have the highest count of their first tokenizer's id (ties
    included), and ``count_sum`` adds up the counts of all links. See
    ``align_tokens`` for odd rows; documents without tokens have zeros.
    """
    pairs = stored(linked_pairs(docs, first, second).withColumn("row", F.monotonically_increasing_id()), "align-pairs")
    counts = pairs.select("pair_a", "pair_b").mapInArrow(
        lambda batches: tally(map(pair_keys, batches)), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    # At most one row per id of the second tokenizer.
    same_id = Window.partitionBy(F.shiftright("key", 32))
    counts = stored(counts.withColumn("best", F.col("n") == F.max("n").over(same_id)), "align-counts")
    frequent, rare = frequent_and_rare(counts, BROADCAST_PAIRS)
    table = frequent.orderBy("key").toArrow()
    known = docs.sparkSession.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("key", "n", "best")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = known.value
        for batch in batches:
            wanted, times = pair_keys(batch), batch.column("times").flatten().to_numpy().astype(np.int64)
            ends = np.append(0, np.cumsum(pc.list_value_length(batch.column("times")).to_numpy()))
            at, found = places(keys, wanted)
            sums = [np.append(0, np.cumsum(np.where(found, x, 0))) for x in ((times * best[at], times * n[at]) if len(keys) else (times * 0,) * 2)]
            missing = np.append(0, np.cumsum(~found))[ends].astype(np.int32)
            rest = pa.StructArray.from_arrays([pa.array(wanted[~found]), pa.array(times[~found])], ["key", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *[pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums], pa.ListArray.from_arrays(pa.array(missing), rest)],
                ["row", "n_best", "count_sum", "rest"])

    sums = stored(pairs.select("row", "pair_a", "pair_b", "times").mapInArrow(
        add_up, "row long, n_best long, count_sum long, rest array<struct<key:long,times:long>>"), "align-sums")
    others = sums.select("row", F.inline("rest")).join(rare, "key").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    return pairs.drop("pair_a", "pair_b", "times").join(sums.drop("rest"), "row").join(others, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def document_token_links(spark: SparkSession, root: str) -> DataFrame:
    """Link every document's byte-level tokens to its piece tokens, weighed by the whole corpus."""
    return link_strength(read_table(spark, root, "documents"))
