"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur somewhere in a
language's sample text. The better the sample fits, the longer the phrases, so
the language that needs the fewest phrases per letter wins (Ziv and Merhav
1993). A suffix automaton per language finds the phrases in one pass; many
stretches of text are parsed side by side in NumPy.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from barcast.llm.words import buffers, slices
from barcast.sources.tables import read_table

UNKNOWN = "und"
STRETCH = 512
BEGIN = np.int32(1 << 30)
SYMBOLS = 250
PREDICTION = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])

Samples = tuple[tuple[str, str], ...]


def language_samples(labelled: DataFrame, snippets: int = 32, length: int = 1000) -> Samples:
    """Sample text per language from labelled documents ``(doc_id, text, lang)``.

    Whole texts are cut into snippets of ``length`` characters, so every passage
    can be drawn. At most ``snippets`` are taken per language, each the one whose
    hashed place comes first in its group, so the driver receives a bounded
    amount for any corpus. Rows without a text or language are ignored. Equal
    tables give equal samples; an empty table gives none.
    """
    texts = labelled.where("lang IS NOT NULL AND length(trim(text)) > 0").select("doc_id", "lang", "text")
    last = F.floor((F.length("text") - 1) / length).cast("int")
    places = texts.select("doc_id", "lang", F.explode(F.sequence(F.lit(0), last)).alias("place"))
    draw = F.xxhash64("doc_id", "place")
    drawn = (places.groupBy("lang", F.pmod(draw, F.lit(snippets)).alias("part"))
             .agg(F.min(F.struct(draw.alias("draw"), "doc_id", "place")).alias("first"))
             .select(F.col("lang").alias("of"), "part", F.col("first.doc_id").alias("id"), "first.place"))
    # The last snippet of a text reaches back, so that it is as long as the others.
    begin = F.greatest(F.lit(0), F.least(F.col("place") * length, F.length("text") - length)) + 1
    rows = (texts.join(F.broadcast(drawn), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("lang") == F.col("of")))
            .groupBy("lang", "part").agg(F.min(F.substring("text", begin, F.lit(length))).alias("snippet")).orderBy("lang", "part").collect())
    found: dict[str, list[str]] = {}
    for r in rows:
        found.setdefault(r.lang, []).append(r.snippet)
    return tuple((lang, "\n".join(parts)) for lang, parts in sorted(found.items()))


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transition table of all substrings of ``symbols``: ``table[state, symbol]``, -1 where none."""
    steps, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new, at = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at != -1 and c not in steps[at]:
            steps[at][c] = new
            at = link[at]
        if at != -1:
            to = steps[at][c]
            if length[at] + 1 == length[to]:
                link[new] = to
            else:
                copy = len(steps)
                steps.append(dict(steps[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at != -1 and steps[at].get(c) == to:
                    steps[at][c] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    table = np.full((len(steps), width), -1, np.int32)
    for state, out in enumerate(steps):
        table[state, list(out)] = list(out.values())
    return table


@lru_cache(maxsize=1)
def alphabet() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, its lower-case form, and whether it is a letter."""
    size = 0x110000
    lower = np.fromiter((ord(chr(i).lower()[0]) for i in range(size)), np.int32, size)
    return lower, np.fromiter((chr(i).isalpha() for i in range(size)), bool, size)


class Parser:
    """Counts phrases of texts against every language's sample."""

    def __init__(self, samples: Samples) -> None:
        lower, letter = alphabet()
        used, times = np.unique(lower[code_points("".join(t for _, t in samples))], return_counts=True)
        used, times = used[letter[used]], times[letter[used]]
        ranked = used[np.argsort(-times, kind="stable")]
        # 0 pads, 1 stands for anything but letters, 2 for letters that no sample has; rare letters share symbols.
        symbol = np.full(0x110000, 2, np.int32)
        symbol[ranked] = 3 + np.arange(len(ranked)) % SYMBOLS
        self.symbol = np.where(letter, symbol[lower], 1).astype(np.uint8)
        self.languages = [self.automaton(text) for _, text in samples]

    def automaton(self, sample: str) -> tuple[np.ndarray, np.ndarray]:
        """A column for each symbol, and the flat table of where each state goes, for one language.

        Only symbols of the sample have columns of their own; all others share
        one that leads nowhere, which keeps the table small.
        """
        symbols = self.clean(code_points(sample), np.array([0]))[0]
        own = np.unique(symbols)
        column = np.ones(256, np.uint8)
        column[0] = 0
        column[own] = 2 + np.arange(len(own))
        table = suffix_automaton(column[symbols].tolist(), 2 + len(own))
        if table.size >= BEGIN:
            raise ValueError(f"a sample of {len(sample)} characters is too long")
        root = np.where(table[0] < 0, 0, table[0])
        # A phrase begins at the root and wherever the phrase before it cannot go on.
        begins = table < 0
        begins[0] = True
        width = table.shape[1]
        table = (np.where(table < 0, root, table) * width + begins * BEGIN).astype(np.int32)
        table[:, 0] = np.arange(len(table)) * width
        return column, table.ravel()

    def clean(self, points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols with each run of non-letters as one, and which code points are kept."""
        symbols = self.symbol[points]
        keep = np.ones(len(symbols), bool)
        keep[1:] = (symbols[1:] != 1) | (symbols[:-1] != 1)
        keep[starts[starts < len(keep)]] = True
        return symbols[keep], keep

    def phrases(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Phrases per text (row) and language (column); the parse restarts every ``STRETCH`` symbols."""
        sizes = np.diff(bounds)
        parts = -(-sizes // STRETCH)
        rows = np.repeat(np.arange(len(sizes)), parts)
        inside = np.arange(len(rows)) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, stops = bounds[rows] + inside * STRETCH, bounds[rows + 1]
        out = np.zeros((len(sizes), len(self.languages)))
        padded = np.append(symbols, np.uint8(0))
        if not len(rows):
            return out
        state = np.zeros((len(self.languages), len(rows)), np.int32)
        count = np.zeros(state.shape, np.int32)
        for step in range(int(min(STRETCH, sizes.max()))):
            at = starts + step
            read = padded[np.where(at < stops, at, len(symbols))]
            for lang, (column, table) in enumerate(self.languages):
                to = table[state[lang] + column[read]]
                count[lang] += to >> 30
                state[lang] = to & (BEGIN - 1)
        for lang, phrases in enumerate(count):
            out[:, lang] = np.bincount(rows, phrases, len(sizes))
        return out

    def rates(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per symbol for each text and language, and which texts have a letter."""
        data, offsets = buffers(texts)
        points = code_points(data.tobytes().decode())
        chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
        symbols, keep = self.clean(points, chars[:-1])
        bounds = np.append(0, np.cumsum(keep))[chars]
        letters = np.append(0, np.cumsum(symbols > 1))
        return self.phrases(symbols, bounds) / np.maximum(np.diff(bounds), 1)[:, None], letters[bounds[1:]] > letters[bounds[:-1]]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


@lru_cache(maxsize=1)
def parser(samples: Samples) -> Parser:
    """The parser of this Python process; automata are built once and not shipped."""
    return Parser(samples)


def predict_language(text: Column, samples: Samples) -> Column:
    """``struct<lang, score>`` of a text column, read in full.

    ``lang`` is one of the sampled languages, or ``und`` for a null text, one
    without letters, or when there are no samples. ``score`` is how much fewer
    phrases the winner needs than the runner-up, from 0 (tie; the first
    language in order wins) to 1.
    """
    languages = np.array([lang for lang, _ in samples] + [UNKNOWN], dtype=object)

    def predict(texts: pa.Array) -> pa.Array:
        lang, score = [], []
        for start, stop in slices(texts, 1 << 20):
            if not samples:
                best, sure = np.full(stop - start, len(samples)), np.zeros(stop - start)
            else:
                rates, readable = parser(samples).rates(texts.slice(start, stop - start))
                best = np.where(readable, rates.argmin(axis=1), len(samples))
                two = np.sort(np.column_stack([rates, np.full(len(rates), rates.max(initial=1))]), axis=1)
                sure = np.where(readable, 1 - two[:, 0] / np.maximum(two[:, 1], 1e-12), 0)
            lang.append(languages[best])
            score.append(np.clip(sure, 0, 1))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(lang) if lang else [], pa.string()), pa.array(np.concatenate(score) if score else [], pa.float64())],
            ["lang", "score"])

    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(predict, PREDICTION)(text)


def held_out_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language, learning only from two thirds of the labelled documents."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    samples = language_samples(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), samples).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
