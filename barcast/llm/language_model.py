"""Log-probabilities of whole texts under a log-bilinear language model trained on the corpus.

The model predicts a word's vector as a linear function of the vectors of the
two words before it (Mnih and Hinton 2007). It is trained by noise-contrastive
estimation, which tells true words from words drawn by frequency and so never
sums over the vocabulary; scoring then normalises with one matrix product per
different context. The network knows the most frequent words by themselves and
all others as one; among those, a word is as likely as its count in the whole
corpus makes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.frequent import frequent_and_rare, places, tally
from barcast.llm.storage import stored
from barcast.llm.words import buffers, hash_words, slices
from barcast.sources.tables import read_table

END = np.uint64(0x5851F42D4C957F2D)
SMOOTH = 0.1
BROADCAST_WORDS = 1 << 20
SHORTLIST = 2000
WIDTH = 32
ROUNDS = 4
BATCH = 2048
NOISE = 64
RATE = 0.05
AVERAGERS = 16
CONTEXTS = 2048
STRETCH = 1 << 16
ID_BYTES = 1 << 20


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and, after each text's words, one end token; and each text's bounds."""
    words, bounds = hash_words(*buffers(texts))
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


@dataclass
class Vocabulary:
    """Frequent words in order of hash, their counts, and their place in the network (0: not by itself)."""

    keys: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    total: int
    different: int

    @property
    def log_total(self) -> float:
        """Log10 of the smoothed size of the corpus, with room for one unknown word."""
        return float(np.log10(self.total + SMOOTH * (self.different + 1)))

    def log_other(self) -> float:
        """Log10 of the smoothed count of all words that the network does not know by themselves."""
        own = self.counts[self.ids > 0]
        return float(np.log10(self.total + SMOOTH * (self.different + 1) - (own + SMOOTH).sum()))

    def frequencies(self) -> np.ndarray:
        """Share of each of the network's words, the others first."""
        n = np.zeros(int(self.ids.max(initial=0)) + 1)
        n[self.ids[self.ids > 0]] = self.counts[self.ids > 0] + SMOOTH
        n[0] = 10 ** self.log_other()
        return n / n.sum()


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences ``(key, n)`` of every token of a one-column table of texts."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for start, stop in slices(batch.column(0)):
                yield tokens_of(batch.column(0).slice(start, stop - start))[0].view(np.int64)

    return stored(texts.mapInArrow(lambda batches: tally(keys(batches)), "key long, n long").groupBy("key").agg(
        F.sum("n").alias("n")), "words")


def vocabulary(counts: DataFrame, frequent: DataFrame) -> Vocabulary:
    table = frequent.orderBy("key").toArrow()
    keys, n = table.column("key").to_numpy(), table.column("n").to_numpy()
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ids = np.zeros(len(keys), np.int16)
    first = np.lexsort((keys, -n))[:SHORTLIST]
    ids[first] = np.arange(1, len(first) + 1)
    return Vocabulary(keys, n, ids, total, different)


class Network:
    """The model's weights as views of one flat vector, so that states can be averaged."""

    def __init__(self, flat: np.ndarray, words: int) -> None:
        at = 0
        for name, shape in (("read", (words + 1, WIDTH)), ("write", (words, WIDTH)), ("bias", (words,)), ("mix", (2, WIDTH, WIDTH))):
            size = int(np.prod(shape))
            setattr(self, name, flat[at:at + size].reshape(shape))
            at += size

    @staticmethod
    def size(words: int) -> int:
        return (2 * words + 1) * WIDTH + words + 2 * WIDTH * WIDTH

    @classmethod
    def fresh(cls, shares: np.ndarray) -> np.ndarray:
        """Weights that start out as the word frequencies, whatever the context."""
        flat = np.random.default_rng(7).normal(0, 0.1, cls.size(len(shares))).astype(np.float32)
        net = cls(flat, len(shares))
        net.bias[:] = np.log(shares)
        net.mix[:] += np.eye(WIDTH, dtype=np.float32) / 2
        return flat

    def predict(self, before: np.ndarray) -> np.ndarray:
        """The expected word vector after each pair of words."""
        return self.read[before[:, 0]] @ self.mix[0] + self.read[before[:, 1]] @ self.mix[1]


def contexts(ids: np.ndarray, bounds: np.ndarray, begin: int) -> np.ndarray:
    """The two words before each token; ``begin`` stands before a text."""
    before = np.full((len(ids), 2), begin)
    before[1:, 1], before[2:, 0] = ids[:-1], ids[:-2]
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    before[starts] = begin
    seconds = starts[np.isin(starts + 1, bounds, invert=True)] + 1
    before[seconds, 0] = begin
    return before


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def summed(ids: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of each id."""
    at = ids[:, None] * rows.shape[1] + np.arange(rows.shape[1])
    return np.bincount(at.ravel(), rows.ravel(), size * rows.shape[1]).reshape(size, rows.shape[1]).astype(np.float32)


def learn(flat: np.ndarray, squares: np.ndarray, before: np.ndarray, word: np.ndarray, log_shares: np.ndarray, noise: np.ndarray) -> None:
    """One noise-contrastive step (AdaGrad) on a batch, in place; the batch shares its noise words."""
    n = len(log_shares)
    net = Network(flat, n)
    want = net.predict(before)
    shift = log_shares + np.float32(np.log(len(noise)))
    off = sigmoid((want * net.write[word]).sum(axis=1) + net.bias[word] - shift[word]) - 1
    fake = sigmoid(want @ net.write[noise].T + net.bias[noise] - shift[noise])
    pull = off[:, None] * net.write[word] + fake @ net.write[noise]

    step = np.empty_like(flat)
    slope = Network(step, n)
    slope.read[:] = summed(before.T.ravel(), np.vstack([pull @ net.mix[0].T, pull @ net.mix[1].T]), n + 1)
    slope.write[:] = summed(word, off[:, None] * want, n) + summed(noise, fake.T @ want, n)
    slope.bias[:] = np.bincount(word, off, n) + np.bincount(noise, fake.sum(axis=0), n)
    for k in (0, 1):
        slope.mix[k] = net.read[before[:, k]].T @ pull
    squares += step * step
    flat -= RATE * step / np.sqrt(squares + 1e-6)


def train(encoded: DataFrame, words: Vocabulary) -> np.ndarray:
    """Fit the network to all texts of ``encoded``, one pass over the corpus.

    The texts are dealt into ``ROUNDS`` by hash. In each round every task trains
    on its own texts from the same start; the weights are then averaged, each
    task counting by its tokens. The driver receives ``AVERAGERS`` states.
    """
    context = encoded.sparkSession.sparkContext
    shares = words.frequencies()
    log_shares = np.log(shares).astype(np.float32)
    state = np.concatenate([Network.fresh(shares), np.zeros(Network.size(len(shares)), np.float32)])

    def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weight = np.zeros(len(state)), 0
        for batch in batches:
            for n, values in zip(batch.column("tokens").to_pylist(), batch.column("state").to_pylist()):
                total += n * np.frombuffer(values, np.float32).astype(float)
                weight += n
        if weight:
            yield packed(weight, total / weight)

    for k in range(ROUNDS):
        start = context.broadcast(state)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            flat, squares = (x.copy() for x in np.split(start.value, 2))
            draw, seen = np.random.default_rng(k), 0
            for batch in batches:
                for ids, bounds in open_ids(batch.column("ids")):
                    before = contexts(ids, bounds, len(shares))
                    for at in np.array_split(draw.permutation(len(ids)), -(-len(ids) // BATCH)):
                        learn(flat, squares, before[at], ids[at], log_shares, draw.choice(len(shares), NOISE, p=shares))
                    seen += len(ids)
            if seen:
                yield packed(seen, np.concatenate([flat, squares]))

        part = encoded.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == k).select("ids")
        kind = "tokens long, state binary"
        states = part.mapInArrow(run, kind).repartition(AVERAGERS).mapInArrow(averaged, kind).collect()
        if states:
            state = np.average([np.frombuffer(s.state, np.float32) for s in states], axis=0, weights=[s.tokens for s in states]).astype(np.float32)
        start.unpersist()
    return np.split(state, 2)[0]


def packed(tokens: int, state: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([state.astype(np.float32).tobytes()])], ["tokens", "state"])


def open_ids(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word ids of a column of encoded texts and each text's bounds, in parts of bounded size."""
    for start, stop in slices(column, ID_BYTES):
        texts = column.slice(start, stop - start).to_pylist()
        yield np.frombuffer(b"".join(texts), "<i2").astype(np.int64), np.append(0, np.cumsum([len(t) // 2 for t in texts]))


def encode(docs: DataFrame, words: Vocabulary) -> DataFrame:
    """Each text as the network's word ids, with the sums that need only word counts.

    ``frequent`` and ``other`` add up log10 of the smoothed counts of the
    frequent words, and of those among them that the network does not know;
    ``rest`` lists the hashes of all words that are not frequent.
    """
    known = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known.value
        log_counts = np.append(np.log10(words.counts + SMOOTH), 0.0)
        ids = np.append(words.ids, np.int16(0)).astype("<i2")
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                found, bounds = tokens_of(batch.column("text").slice(start, stop - start))
                at, here = places(words.keys, found.view(np.int64))
                at = np.where(here, at, len(words.keys))
                own, logs = ids[at], log_counts[at]
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (here.astype(np.int64), logs, np.where(own == 0, logs, 0.0), (own == 0).astype(np.int64))]
                text_ids = pa.Array.from_buffers(pa.binary(), stop - start, [None, pa.py_buffer((bounds * 2).astype(np.int32)), pa.py_buffer(own.tobytes())])
                missing = np.append(0, np.cumsum(~here))[bounds].astype(np.int32)
                rest = pa.ListArray.from_arrays(pa.array(missing), pa.array(found.view(np.int64)[~here]))
                keep = [batch.column(c).slice(start, stop - start) for c in ("doc_id", "learn")]
                yield pa.RecordBatch.from_arrays(
                    [*keep, pa.array(np.diff(bounds)), *map(pa.array, sums), text_ids, rest],
                    ["doc_id", "learn", "n_tokens", "n_known", "frequent", "other", "n_other", "ids", "rest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, learn boolean, n_tokens long, n_known long, frequent double, other double, "
                                "n_other long, ids binary, rest array<long>")


def text_scores(flat: np.ndarray, n_words: int, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log10 probability of each text's word ids; the vocabulary is summed once per different context."""
    net = Network(flat, n_words)
    before = contexts(ids, bounds, n_words)
    different, which = np.unique(before[:, 0] * (n_words + 1) + before[:, 1], return_inverse=True)
    want = net.predict(np.column_stack(np.divmod(different, n_words + 1)))
    norm = np.empty(len(different), np.float32)
    for at in range(0, len(different), CONTEXTS):
        logits = want[at:at + CONTEXTS] @ net.write.T + net.bias
        top = logits.max(axis=1)
        norm[at:at + CONTEXTS] = top + np.log(np.exp(logits - top[:, None]).sum(axis=1))
    out = np.empty(len(ids))
    for at in range(0, len(ids), STRETCH):
        word, here = ids[at:at + STRETCH], which[at:at + STRETCH]
        out[at:at + STRETCH] = np.einsum("ij,ij->i", want[here], net.write[word]) + net.bias[word] - norm[here]
    return np.add.reduceat(out, bounds[:-1]) / np.log(10) if len(out) else out


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Score every whole text by a model of the texts where ``learn_from`` holds.

    Returns ``doc_id, learned, n_tokens, n_known, train_tokens, base_score,
    score``. Tokens are words in lower case (A to Z) and one end per text; known
    are those that a learned text has. ``base_score`` is the text's log10
    probability by smoothed word counts alone, ``score`` that by the network. A
    null text counts as empty, that is as one end. Repeated rows are scored and
    learned each, other columns are ignored, and an empty table gives an empty
    result. If no text is learned, both scores treat all words as equally unknown.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learn"))
    counts = count_words(docs.where("learn").select("text"))
    frequent, rare = frequent_and_rare(counts, BROADCAST_WORDS)
    words = vocabulary(counts, frequent)
    encoded = stored(encode(docs, words).withColumn("row", F.monotonically_increasing_id()), "word-ids")
    n_words = len(words.frequencies())
    network = docs.sparkSession.sparkContext.broadcast(train(encoded.where("learn"), words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [text_scores(network.value, n_words, *part) for part in open_ids(batch.column("ids"))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.concatenate([np.empty(0), *scores]))], ["row", "network"])

    scores = encoded.select("row", "ids").mapInArrow(run, "row long, network double")
    log_count = F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTH))
    others = encoded.select("row", F.explode("rest").alias("key")).join(rare, "key", "left").groupBy("row").agg(
        F.sum(log_count).alias("rare"), F.count("n").alias("rare_known"))
    rare_sum = F.coalesce("rare", F.lit(0.0))
    return encoded.drop("ids", "rest").join(scores, "row").join(others, "row", "left").select(
        "doc_id", F.col("learn").alias("learned"), "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("frequent") + rare_sum - F.col("n_tokens") * words.log_total).alias("base_score"),
        (F.col("network") + F.col("other") + rare_sum - F.col("n_other") * words.log_other()).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a model of nine tenths of them; the others show how well it generalises."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = score_texts(read_table(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
