"""Phrase mining and phrase fingerprints against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tessera.llm import collocations, phrase_prints

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def plain_collocations(rows, longest, least, covered, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts[lang].update(" ".join(own[i:i + k]) for k in range(1, longest + 1) for i in range(len(own) - k + 1))
    out = []
    for lang, n in counts.items():
        phrases = {p: a for p, a in n.items() if a >= least and " " in p}
        inner = {" ".join(w[i:j]) for p, a in phrases.items() for w in [p.split(" ")] for i in range(len(w)) for j in range(i + 2, len(w) + 1)
                 if j - i < len(w) and 100 * a >= covered * n[" ".join(w[i:j])]}
        scored = []
        for p, a in phrases.items():
            w = p.split(" ")
            cuts = [(" ".join(w[:k]), " ".join(w[k:])) for k in range(1, len(w))]
            score, _, l, r = min((2000000 * a // (n[x] + n[y]), k, n[x], n[y]) for k, (x, y) in enumerate(cuts))
            if p not in inner:
                scored.append((-score, -a, p.encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, words[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    draw = random.Random(3)
    vocabulary = ["new", "York", "the", "é", "Ünit", "a-b", "of", "\xa0x", " "]
    rows = [("".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r"]) for _ in range(draw.randrange(60))),
             draw.choice(["en", "fr", None, "und"])) for _ in range(120)]
    rows += [(None, "en"), ("", None), ("word " * 40, "xx"), (" . ,", "yy"), rows[0], rows[0]]
    docs = spark.createDataFrame([(None, t, lang, "clash", 1) for t, lang in rows], SCHEMA).repartition(3)
    found = collocations.collocations(docs, least=4, top=40)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 4, 4, 80, 40)
    assert collocations.collocations(docs.where("false")).count() == 0


def test_blocks_end_where_a_piece_ends(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(collocations, "BLOCK_BYTES", 10)
    blocks = list(collocations._blocks(pa.array([b"One two. three", b"a very long piece without an end, b", b""])))
    assert b"".join(blocks) == b"one two\n three\na very long piece without an end\n b\n"
    assert all(b.startswith(b"\n") for b in blocks[1:])


def prints(*texts):
    return [x.hex() for x in phrase_prints.prints(list(texts))]


def test_equal_passages_share_phrases_wherever_they_stand():
    draw = random.Random(1)
    passage, other, before = ("".join(draw.choices("abcdefghij ", k=n)) for n in (3000, 3000, 777))
    a, b, c, d = prints(passage, before + passage, other, passage)
    assert a == d and phrase_prints.common_share(a, d) == 1
    assert phrase_prints.common_share(a, b) > 0.75  # 3000 of 3777 characters are shared
    assert phrase_prints.common_share(a, c) < 0.1
    inner = [set(phrase_prints.next_level(*phrase_prints.next_level(*symbols(t)))[0].tolist()) for t in (passage, before + passage)]
    assert len(inner[0] - inner[1]) <= 4  # only phrases at the ends differ


def symbols(text):
    import numpy as np

    return np.array([ord(c) for c in text], np.uint32), np.zeros(len(text), np.int32)


def test_odd_texts_have_fingerprints(spark):
    texts = [None, "", "a", "a" * 100_000, "a" * 100_001, "ab" * 50_000, "😀 é", "😀 é"]
    rows = spark.createDataFrame([(t, "x") for t in texts], "text string, fingerprint string")
    found = [r.p for r in rows.select(phrase_prints.fingerprint()("text").alias("p")).collect()]
    assert found == prints(*(t or "" for t in texts))
    assert found[0] == found[1] == "" and all(found[2:]) and found[6] == found[7]
    assert found[3] != found[4]
    compared = rows.select(phrase_prints.likeness()(phrase_prints.fingerprint()("text"), phrase_prints.fingerprint()("text")).alias("s"))
    assert {r.s for r in compared.collect()} == {1.0}
    assert phrase_prints.common_share("", found[2]) == 0
    assert rows.where("false").select(phrase_prints.fingerprint()("text")).count() == 0


def test_other_texts_in_the_batch_do_not_matter():
    draw = random.Random(2)
    texts = ["".join(draw.choices("abc", k=draw.randrange(40))) for _ in range(200)]
    assert prints(*texts) == [prints(t)[0] for t in texts]
