"""Words and word shingles of whole Arrow text columns, hashed in NumPy.

A word is a run of characters other than space and the control characters
tab to carriage return; letters A to Z count as lower case. Texts are worked
on as one byte buffer, so no Python code runs per word. Hashes have 64 bits
and do not change between runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = [9, 10, 11, 12, 13, 32]
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE = mix(_LOWER.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
_BYTE[SEPARATORS] = 0
_IS_WORD = np.ones(256, bool)
_IS_WORD[SEPARATORS] = False
_STEP = np.uint64(0xD1342543DE82EF95)
_PLACE = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, nulls as empty, and the offset of each text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def slices(texts: pa.Array, size: int = 4 * BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``size`` bytes of text each, so working memory stays bounded."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + size, "right")))
        yield row, stop
        row = stop


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flags the first byte of every word.

    ``offsets`` cut the buffer into texts (or lines); no word crosses a cut.
    """
    word = _IS_WORD[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = word[heads]
    return first


def hash_words(data: np.ndarray, offsets: np.ndarray, first: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the buffer, and for each text the index of its first word.

    ``first`` replaces the word starts where texts are cut more finely.
    """
    starts = np.flatnonzero(word_starts(data, offsets) if first is None else first)
    hashes = np.empty(len(starts), np.uint64)
    stops = np.append(starts[1:], len(data))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(stops, starts[at] + BLOCK_BYTES, "right")))
        begin, widths = starts[at], stops[at:to] - starts[at:to]
        place = np.arange(stops[to - 1] - begin) - np.repeat(starts[at:to] - begin, widths)
        power = np.multiply.accumulate(np.full(int(widths.max()), _STEP))
        hashes[at:to] = np.add.reduceat(_BYTE[data[begin:stops[to - 1]]] * power[place], starts[at:to] - begin)
        at = to
    return mix(hashes), np.searchsorted(starts, offsets)


def hash_shingles(words: np.ndarray, bounds: np.ndarray, width: int, whole_if_short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside each text, and the text's row of each.

    A text with fewer words gives one hash of its whole sequence when
    ``whole_if_short`` is set, otherwise none; a text without words gives none.
    """
    counts = np.diff(bounds)
    if len(words) >= width:
        runs = np.zeros(len(words) - width + 1, np.uint64)
        for k in range(width):
            runs += words[k:len(words) - width + 1 + k] * _PLACE[k % 64]
        runs = mix(runs)
    else:
        runs = np.empty(0, np.uint64)
    each = np.maximum(counts - width + 1, 0)
    rows = np.repeat(np.arange(len(counts)), each)
    inside = np.arange(len(rows)) - np.repeat(np.cumsum(each) - each, each)
    tokens = runs[bounds[:-1][rows] + inside] if len(rows) else np.empty(0, np.uint64)
    if whole_if_short:
        short = np.flatnonzero((counts > 0) & (counts < width))
        whole = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            has = counts[short] > k
            whole[has] += words[bounds[:-1][short[has]] + k] * _PLACE[k % 64]
        tokens = np.concatenate([tokens, mix(whole + counts[short].astype(np.uint64))])
        rows = np.concatenate([rows, short])
    return tokens, rows
