from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from barcast.llm.packing import pack_documents, plan_packs


def make_texts():
    """Made-up texts with mixed scripts, contractions, odd spaces, symbols and special tokens."""
    rnd = random.Random(5)
    parts = ["it's", "IT'S", "we'll,", "don't!?", "naïve", "Ǆ", "éa", "x.́y", "“quote”,", "a1b22", "&amp;", "...'s", "'", "''ve",
             "東京", " ", " pad", "ΟΔΟΣ", "ß", "İ", "\U0001F600!", "(a)", "a-b_c", "<|endoftext|>", "\x1c", "'S,a", "mot"]
    texts = [None, "", " \n", "x" * 9000, "<|ENDOFTEXT|>"]
    for _ in range(150):
        texts.append("".join(rnd.choice(parts) + rnd.choice([" ", "\n", "", "\t"]) for _ in range(rnd.randrange(1, 500))))
    return texts


def test_pieces_cover_every_token_once(spark):
    texts = make_texts()
    docs = spark.createDataFrame([(i, t, "n", 1) for i, t in enumerate(texts)], "doc_id long, text string, length string, part int")
    rows = pack_documents(docs, capacity=512).collect()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: np.array(model.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in enumerate(texts)}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r["length"]].tobytes())
        by_doc[r.doc_id].append((r.start, r["length"]))
        by_sequence[r.sequence_id].append((r.offset, r["length"]))
    for groups in (by_doc, by_sequence):
        for spans in groups.values():
            at = 0
            for start, length in sorted(spans):
                assert start == at
                at += length
            assert at <= 512 or groups is by_doc
    assert all(sum(n for _, n in by_doc[i]) == len(x) for i, x in ids.items())


def test_padding_is_small():
    rnd = random.Random(2)
    histogram = defaultdict(int)
    for _ in range(20000):
        histogram[min(2048, int(rnd.lognormvariate(6, 1)) + 1)] += 1
    packs = plan_packs(dict(histogram), 2048)
    assert all(sum(p) <= 2048 for p, _ in packs)
    placed = defaultdict(int)
    for pattern, count in packs:
        for length in pattern:
            placed[length] += count
    assert placed == histogram
    used = sum(k * n for k, n in histogram.items())
    assert used > 0.97 * 2048 * sum(n for _, n in packs)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
