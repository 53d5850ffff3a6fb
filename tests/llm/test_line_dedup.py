from __future__ import annotations

import random

from barcast.llm.line_dedup import remove_repeated_lines


def brute_force(rows, width, percent):
    """Drop each line that resembles any earlier line."""
    seen, out = [], {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        if text is None:
            out[doc_id] = (None, 0)
            continue
        kept, lines = [], text.split("\n")
        for line in lines:
            words = line.lower().split()
            own = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
            if not own or not any(100 * len(own & x) >= percent * len(own | x) for x in seen):
                kept.append(line)
            if own:
                seen.append(own)
        out[doc_id] = ("\n".join(kept), len(lines) - len(kept))
    return out


def test_equals_brute_force(spark):
    """Made-up lines: exact and edited repeats, short lines, blank lines, one long line."""
    rnd = random.Random(3)
    vocabulary = [f"t{k}" for k in range(200)]
    pool = [" ".join(rnd.choice(vocabulary) for _ in range(rnd.choice([1, 2, 4, 5, 8, 40, 60]))) for _ in range(40)]
    rows = [(900, None), (901, ""), (902, "\n\n"), (903, " ".join(vocabulary * 50))]
    for doc_id in range(80):
        lines = []
        for _ in range(rnd.randrange(1, 8)):
            words = rnd.choice(pool).split(" ")
            if rnd.random() < 0.6:
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
            lines.append(" ".join(words).upper() if rnd.random() < 0.1 else " ".join(words))
        rows.append((doc_id, "\n".join(lines)))
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in rows], "doc_id long, text string, line string, id string")
    got = {r.doc_id: (r.text, r.removed) for r in remove_repeated_lines(docs, removed_col="removed").collect()}
    assert got == brute_force(rows, 5, 80)
    assert sum(n for _, n in got.values()) > 50


def test_similar_lines_far_into_a_document(spark):
    """Made-up lines after 60,000 blank ones; the second differs in its last word."""
    words = [f"t{k}" for k in range(60)]
    first, second = " ".join(words), " ".join(words[:-1] + ["other"])
    docs = spark.createDataFrame([(1, "\n" * 60_000 + first + "\n" + second)], "doc_id long, text string")
    row = remove_repeated_lines(docs, removed_col="removed").first()
    assert (row.text, row.removed) == ("\n" * 60_000 + first, 1)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_lines(docs).collect() == []
