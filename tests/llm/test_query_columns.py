"""Digests and flags of the whole-table queries against plain calculations."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import queries
from tessera.llm.merge_rounds import tokenizer_path


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}


def tokenizer(name):
    found = Tokenizer.from_file(tokenizer_path(name))
    found.no_truncation()
    found.no_padding()
    return found


def sha256(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_token_columns(spark, sf001, texts):
    bpe = tokenizer("byte_bpe_50k.json")
    ids = {k: bpe.encode(t, add_special_tokens=False).ids for k, t in texts.items()}
    assert {tuple(r) for r in queries.token_lengths(spark, sf001).collect()} == {
        (k, len(t.encode()), len(ids[k]), len(ids[k]) > 512) for k, t in texts.items()}
    assert {tuple(r) for r in queries.token_round_trip(spark, sf001).collect()} == {
        (k, len(x), sha256(np.array(x, "<u4").tobytes()), sha256(bpe.decode(x, skip_special_tokens=False))) for k, x in ids.items()}


def test_packing_columns(spark, sf001, texts):
    words = tokenizer("word_bpe_49k.json")
    ids = {k: [*words.encode(t, add_special_tokens=False).ids, 1] for k, t in texts.items()}
    places = defaultdict(list)
    covered = defaultdict(int)
    for r in queries.packed_sequences(spark, sf001).collect():
        own = ids[r.doc_id]
        assert r.doc_tokens == len(own) and r.ids_crc32 == zlib.crc32(np.array(own[r.start:r.start + r.length], "<u4").tobytes())
        covered[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    assert covered == {k: len(x) for k, x in ids.items()}
    for pieces in places.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048


def test_duplicate_and_language_columns(spark, sf001, texts):
    plain = {k: re.sub("[\x20\x09-\x0d]+", " ", t) for k, t in texts.items()}
    groups = defaultdict(list)
    for k, t in plain.items():
        groups[t].append(k)
    rows = queries.exact_duplicate_groups(spark, sf001).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert {tuple(r) for r in rows} == {(k, min(groups[t]), len(groups[t]), k == min(groups[t]), sha256(t)) for k, t in plain.items()}
    held = {r.doc_id: r.held_out for r in queries.document_languages(spark, sf001).collect()}
    assert held == {k: zlib.crc32(str(k).encode()) % 3 == 1 for k in texts}
