"""Corpus-wide counts of very many keys, looked up without a hot key in any shuffle.

Keys are first added up inside each task. Of the finished counts, a bounded
number of the most frequent keys is broadcast; what is left is rare by
definition, so a join spreads it evenly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WAITING = 1 << 21


def combined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and the sum of each one's counts."""
    keys, times = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(times, first) if len(keys) else times


def tally(parts: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Count 64-bit keys ``(key, n)``; a key returns more than once if a task sees too many different ones."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for part in parts:
        held.append(np.unique(part, return_counts=True))
        if sum(len(k) for k, _ in held) > WAITING:
            held = [combined(held)]
            if len(held[0][0]) > WAITING // 2:
                yield counted(*held.pop())
    if held:
        yield counted(*combined(held))


def counted(keys: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], ["key", "n"])


def frequent_and_rare(counts: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Split ``counts`` by its column ``n`` into at most ``limit`` of the most frequent rows and the others."""
    level = F.floor(F.log2("n") * 8)
    sizes = counts.where("n > 0").groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    cut, total = float("inf"), 0
    for row in sizes:
        total += row["count"]
        if total > limit:
            break
        cut = row.level
    is_frequent = (level >= F.lit(cut)) & (F.col("n") > 0)
    return counts.where(is_frequent), counts.where(~is_frequent)


def places(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key lies in ``sorted_keys``, and whether it is there at all."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys
