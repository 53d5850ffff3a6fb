"""Token alignment against a plain per-document loop."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from barcast.llm import token_alignment as ta

TEXTS = [
    "Two tokenizers cut the same words differently.", "  leading, trailing \n\n and tabs\t\t ", "naïve café — 東京 🙂🙂", "<|endoftext|> is <s> text </s>",
    None, "", " ", "▁ is not a space", "x" * 3000, "a1b2 " * 900, "Two tokenizers cut the same words differently.",
]


def plain_links(text: str):
    """Tokens, links and groups of one text by comparing all byte ranges near each other."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    bytes_of = {c: b for c, b in ta.byte_characters().items()}
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    if not text:
        return None
    a = a_model.encode(" " + text, add_special_tokens=False).ids
    b = b_model.encode(text)
    parts_a = [bytes(bytes_of[c] for c in a_model.id_to_token(i)) for i in a]
    parts_b = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in zip(b, b_model.id_to_piece(b))]
    if any(b"".join(p) != (" " + text).encode() for p in (parts_a, parts_b)):
        return None
    ends_a, ends_b = ([0, *np.cumsum([len(p) for p in parts])] for parts in (parts_a, parts_b))
    links = Counter((x, y) for i, x in enumerate(a) for j, y in enumerate(b)
                    if ends_a[i] < ends_b[j + 1] and ends_b[j] < ends_a[i + 1])
    groups, at = [], (0, 0)
    for end in sorted(set(ends_a[1:]) & set(ends_b[1:])):
        to = (ends_a.index(end), ends_b.index(end))
        groups.append("|".join(",".join(map(str, ids[s:e])) for ids, s, e in zip((a, b), at, to)))
        at = to
    return len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()


@pytest.mark.parametrize("broadcast", [ta.BROADCAST_PAIRS, 3])
def test_links_equal_plain_loop(spark, monkeypatch, broadcast):
    monkeypatch.setattr(ta, "BROADCAST_PAIRS", broadcast)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    plain = [plain_links(t) for t in TEXTS]
    held = Counter(pair for p in plain if p for pair in p[3])
    top = {}
    for (a, _), n in held.items():
        top[a] = max(n, top.get(a, 0))
    rows = {r.doc_id: r for r in ta.link_strength(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, p in enumerate(plain):
        got = tuple(rows[i])[1:]
        if p is None:
            assert got == (0, 0, 0, 0, 0, 0, "")
            continue
        links = p[3]
        assert got == (*p[:3], sum(links.values()), sum(n for pair, n in links.items() if held[pair] == top[pair[0]]),
                       sum(n * held[pair] for pair, n in links.items()), p[4])


def test_groups_cover_the_same_text(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    aligner = ta.Aligner.load(None, None)
    for r in ta.align_tokens(docs).collect():
        assert len(r.groups_a) == len(r.groups_b)
        for s, e, u, v in zip([0, *r.groups_a], r.groups_a, [0, *r.groups_b], r.groups_b):
            assert b"".join(aligner.first.tokens[i] for i in r.a[s:e]) == b"".join(aligner.second.tokens[i] for i in r.b[u:v])
        assert (r.groups_a or [0])[-1] == len(r.a) and (r.groups_b or [0])[-1] == len(r.b)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ta.link_strength(docs).count() == 0 and ta.align_tokens(docs).count() == 0
