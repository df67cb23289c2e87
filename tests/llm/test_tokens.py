"""Tokenizing operators against the library, on texts made up to hit odd cases."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import merge_rounds, packing, token_counts
from tessera.llm.merge_rounds import tokenizer_path

PARTS = ["a", "b", " ", "  ", "\n", "\t", "'s", "é", "É", "Σ", "İ", "1", "23", "!!", "===", "<|endoftext|>", "<|end", "漢字", "😀",
         "\x00", "\x1c", "\x85", " ", " ", "don't", "aaaaaaa", "Hello", "the"]


@pytest.fixture(scope="module")
def texts(spark):
    draw = random.Random(5)
    rows = ["".join(draw.choices(PARTS, k=draw.randint(0, 14))) for _ in range(3000)] + [None, "", "x" * 5000, "ab " * 400_000]
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(4).cache()


def expected(texts, name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    rows = texts.select("doc_id", "text").collect()
    found = tokenizer.encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    return tokenizer, {r.doc_id: x.ids for r, x in zip(rows, found)}


def test_ids_and_decoded_text(texts):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer, ids = expected(texts, "byte_bpe_50k.json")
    rows = merge_rounds.decode(merge_rounds.encode(texts, path, decoded="same"), path, to="decoded").collect()
    assert {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in rows} == ids
    assert all(r.decoded == r.same == tokenizer.decode(ids[r.doc_id], skip_special_tokens=False) for r in rows)


def test_counts(texts):
    _, ids = expected(texts, "byte_bpe_50k.json")
    rows = token_counts.count_tokens(texts.withColumn("n_tokens", F.lit("clash")), tokenizer_path("byte_bpe_50k.json")).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {k: len(x) for k, x in ids.items()}


def test_packing_keeps_every_token_once(texts):
    _, ids = expected(texts, "word_bpe_49k.json")
    rows = packing.pack(texts.withColumn("start", F.lit("clash")), tokenizer_path("word_bpe_49k.json")).collect()
    pieces = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        own = pieces.setdefault(r.doc_id, [])
        assert r.start == len(own) and r.length & (r.length - 1) == 0 and r.length <= 2048 and r.offset == 0
        own += np.frombuffer(r.token_ids, "<u4").tolist()
        assert r.doc_tokens == len(ids[r.doc_id]) + 1
    assert pieces == {k: x + [1] for k, x in ids.items()}
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_words_are_encoded_once():
    cache, encoded = packing.NormalisedTokenCache(tokenizer_path("word_bpe_49k.json")), []
    encode = cache.table.encode_words
    cache.table.encode_words = lambda words: encoded.extend(words) or encode(words)
    for text in ["Hello there", "hello, THERE!", None, "there hello"]:
        cache.encode([text])
    assert sorted(encoded) == [b"!", b",", b"hello", b"there"]


def test_full_caches_start_anew():
    path = tokenizer_path("word_bpe_49k.json")
    cache, tokenizer = packing.NormalisedTokenCache(path), Tokenizer.from_file(path)
    cache.limit = 3
    for text in ["one two three four", "Five, six.", "two <|endoftext|> one", "four five six seven", "one, two"]:
        assert cache.encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_tables(texts):
    none = texts.where("false")
    assert merge_rounds.encode(none, tokenizer_path("byte_bpe_50k.json")).count() == 0
    assert packing.pack(none, tokenizer_path("word_bpe_49k.json")).count() == 0
