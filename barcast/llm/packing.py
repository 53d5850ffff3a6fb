"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most ``capacity`` tokens. Only the
histogram of piece lengths decides how sequences are made up
(shortest-pack-first histogram packing, Krell et al. 2021), so planning costs
the same for any number of documents. Each piece then finds its place from its
rank among pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.llm.storage import TEXT_ROWS, stored
from barcast.llm.words import buffers, hash_words, slices, word_starts
from barcast.sources.tables import read_table

CAPACITY = 2048
END_ID = 1
RANGES = 1024
CACHED_WORDS = 3_000_000

_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True
_ASCII_OTHER = np.zeros(128 * 2, bool)
_ASCII_OTHER[33:127] = ~_ASCII_LETTER[33:127]
_ASCII_OTHER[39] = False


class WordTokenizer:
    """Token ids of whole texts, tokenising every different word once.

    The vocabulary's pre-tokeniser never joins text across white space or
    between a letter and a symbol other than the apostrophe, and it ignores
    case, so a text's ids are those of its parts in a row. Parts are looked up
    by a 64-bit hash; the table starts afresh when it is full.
    """

    _loaded: dict[str, "WordTokenizer"] = {}

    @classmethod
    def load(cls, path: str | None) -> "WordTokenizer":
        """The tokenizer of this Python process; by default the word vocabulary in ``TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.keys, self.place = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.widths, self.ids = np.empty(0, np.int64), np.empty(0, np.uint32)

    def learn(self, keys: np.ndarray, parts: list[str]) -> None:
        if len(self.keys) > CACHED_WORDS:
            self.forget()
        found = [x.ids for x in self.model.encode_batch_fast(parts, add_special_tokens=False)]
        widths = np.fromiter(map(len, found), np.int64, len(found))
        place = len(self.ids) + np.cumsum(widths) - widths
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(widths.sum()))])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.place, self.widths = (
            np.insert(old, at, new) for old, new in ((self.keys, keys), (self.place, place), (self.widths, widths)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's bounds; a null text has none."""
        data, offsets = buffers(texts)
        first = word_starts(data, offsets)
        if len(data):
            first[1:] |= (_ASCII_LETTER[data[1:]] & _ASCII_OTHER[data[:-1]]) | (_ASCII_OTHER[data[1:]] & _ASCII_LETTER[data[:-1]])
        hashes, bounds = hash_words(data, offsets, first)
        different, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        known = np.isin(different, self.keys, assume_unique=True)
        if not known.all():
            if len(self.keys) > CACHED_WORDS:
                self.forget()
                known[:] = False
            starts = np.append(np.flatnonzero(first), len(data))
            raw = data.tobytes()
            self.learn(different[~known], [raw[starts[i]:starts[i + 1]].decode() for i in example[~known]])
        at = np.searchsorted(self.keys, different)[which]
        widths = self.widths[at]
        ends = np.append(0, np.cumsum(widths))
        ids = self.ids[np.repeat(self.place[at] - ends[:-1], widths) + np.arange(ends[-1])]
        return self.with_special(texts, ids, ends[bounds])

    def with_special(self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts that spell out a special token are tokenised as a whole."""
        has = np.zeros(len(texts), bool)
        for token in self.special:
            has |= pc.fill_null(pc.match_substring(texts, token, ignore_case=True), False).to_numpy(zero_copy_only=False)
        if not has.any():
            return ids, bounds
        each = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i in np.flatnonzero(has):
            each[i] = np.array(self.model.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(each), np.append(0, np.cumsum([len(x) for x in each]))


def cut_pieces(docs: DataFrame, capacity: int, tokenizer: str | None) -> DataFrame:
    """Tokenise whole texts, end each with ``END_ID``, and describe their pieces.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer.load(tokenizer)
        for batch in batches:
            for begin, stop in slices(batch.column("text"), 1 << 21):
                ids, bounds = words.encode(batch.column("text").slice(begin, stop - begin))
                rows, starts, lengths, sums, totals = [], [], [], [], []
                for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                    for start in range(0, len(own), capacity):
                        piece = own[start:start + capacity]
                        rows.append(row)
                        starts.append(start)
                        lengths.append(len(piece))
                        sums.append(zlib.crc32(piece.tobytes()))
                        totals.append(len(own))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, stop - begin).take(pa.array(rows, pa.int64())),
                     *[pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)]],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Packing patterns ``(lengths, how many sequences)`` for a histogram of piece lengths.

    Lengths are placed longest first, each into the emptiest pattern, and a
    new pattern opens only when a length fits in none.
    """
    by_room: dict[int, list[tuple[list[int], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        waiting = histogram[length]
        while waiting:
            room = max((r for r, packs in by_room.items() if packs), default=0)
            if room < length:
                by_room[capacity - length].append(([length], waiting))
                break
            pattern, count = by_room[room].pop()
            used = min(count, waiting)
            if count > used:
                by_room[room].append((pattern, count - used))
            by_room[room - length].append((pattern + [length], used))
            waiting -= used
    return [pack for packs in by_room.values() for pack in packs]


def places(patterns: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """For each length and rank from which a slot is filled: the slot's first sequence and its offset."""
    rows, used, sequence = [], defaultdict(int), 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    rows.sort()
    return tuple(np.array(x, np.int64) for x in zip(*rows)) if rows else (np.empty(0, np.int64),) * 4


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents; one row per piece.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``: the piece's token range within its document, a checksum of its
    ids (little-endian, 32 bits each), and where it lies. Pieces of a sequence
    follow each other without gaps from offset 0. A null or blank text is one
    piece that holds only the end id. Repeated rows are packed once each;
    other columns are ignored, and an empty table gives an empty result.
    ``tokenizer`` is the vocabulary file on the executors.
    """
    pieces = stored(cut_pieces(docs, capacity, tokenizer), "pack-pieces", TEXT_ROWS).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANGES)))
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = docs.sparkSession.sparkContext.broadcast(places(plan_packs(histogram, capacity)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "start")
    ranked = pieces.withColumn("rank", F.row_number().over(order) - 1).join(parts, ["length", "part"]).withColumn(
        "rank", F.col("rank") + F.col("ahead")).drop("part", "ahead")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, offsets = table.value
        keys = lengths << 48 | ranks
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            slot = np.searchsorted(keys, batch.column("length").to_numpy() << 48 | rank, "right") - 1
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(sequences[slot] + rank - ranks[slot]), pa.array(offsets[slot])],
                [*names, "sequence_id", "offset"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                    "sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document into sequences of up to 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
