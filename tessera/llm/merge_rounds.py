"""Byte-pair encoding and decoding by merge rounds over numpy arrays.

The symbols of many words lie in one flat array.  Each round finds the lowest-ranked adjacent
pair of every word and merges all places where it occurs; ranks are found by binary search over
sorted pair keys.  A word leaves the array when none of its pairs can merge.

Texts are cut into words, and distinct words are encoded once for each worker's cache.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.chunks import ChunkCache, Numbering, arrow_column, binary_array, slices, spans, sums, worker_cache
from tessera.session import ship_package

# How byte-level vocabularies cut a text into words.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself
    where it is printable in Latin-1, else the next unused one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class MergeTable:
    """Vocabulary and merges of one byte-pair tokenizer file (``tokenizers`` JSON)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model, symbols = config["model"], byte_symbols()
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {x["content"]: x["id"] for x in config["added_tokens"]}
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        left = np.array([self.vocab[a] for a, _ in pairs], np.int64)
        right = np.array([self.vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([self.vocab[a + b] for a, b in pairs], np.int64)
        self.size = max(*self.vocab.values(), *self.special.values()) + 1
        born = np.full(self.size, -1)
        born[self.merged] = np.arange(len(pairs))
        if len({*self.merged.tolist()}) < len(pairs) or (np.maximum(born[left], born[right]) >= np.arange(len(pairs))).any():
            raise ValueError(f"{path}: a merge uses a token that a later merge makes")
        keys = left * self.size + right
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]
        self.first = np.array([self.vocab[x] for x in symbols], np.int64)
        self.last = np.array([self.vocab[x + suffix] for x in symbols], np.int64)
        of = {x: b for b, x in enumerate(symbols)}
        names = {i: bytes(of[c] for c in x.removesuffix(suffix)) + b" " * bool(suffix and x.endswith(suffix))
                 for x, i in self.vocab.items()}
        names |= {i: x.encode() for x, i in self.special.items()}
        spelled = [names.get(i, b"") for i in range(self.size)]
        self.token_bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.token_lengths = np.array([len(x) for x in spelled])
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, by binary search; ``NEVER`` for pairs that do not merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], NEVER)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in one array, and the number of tokens of each word.

        Every token is made by one merge, learnt after those of its parts, so new pairs rank
        above the pair just merged: merging all its places at once gives the same tokens as
        merging them one by one.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, word = self.first[data], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths)[lengths > 0] - 1
        symbols[ends] = self.last[data[ends]]
        rank = np.full(len(symbols), NEVER)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            live = lowest < NEVER
            if not live.all():
                done.append((word[~live], symbols[~live]))
                word, symbols, rank, lowest = word[live], symbols[live], rank[live], lowest[live]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == lowest)
            # In a run such as "aaa" the pair's places overlap; every second one is merged.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, at, 0))
            at = at[(at - run) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            word, symbols, rank = word[keep], symbols[keep], rank[keep]
            at = at - np.arange(len(at))
            touched = np.concatenate([at, at[at > 0] - 1])
            rank[touched] = NEVER
            touched = touched[touched + 1 < len(word)]
            touched = touched[word[touched] == word[touched + 1]]
            rank[touched] = self.ranks(symbols[touched], symbols[touched + 1])
        if not done:
            return np.empty(0, np.int64), np.zeros(len(words), np.int64)
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


class TokenRuns:
    """Runs of token ids in one array, numbered in the order in which they were added."""

    def __init__(self) -> None:
        self.ids, self.starts, self.lengths = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered runs, one after another, and the length of each run."""
        lengths = self.lengths[numbers]
        return self.ids[spans(self.starts[numbers], lengths)], lengths


class TokenCache(ChunkCache):
    """The token ids of every chunk seen so far.

    Many chunks differ only in case or punctuation, so their words are kept too and outlast them.
    """

    def __init__(self, table: MergeTable, words: str = BYTE_LEVEL_WORDS) -> None:
        self.table, self.words = table, regex.compile(words)
        self.clear_words()
        super().__init__(tuple(table.special))

    def clear(self) -> None:
        super().clear()
        self.tokens = TokenRuns()

    def clear_words(self) -> None:
        self.word_numbers, self.word_tokens = Numbering(), TokenRuns()

    def split(self, chunks: list[str]) -> tuple[list[str], list[int]]:
        """The words of all chunks, and how many each chunk has."""
        found = [self.words.findall(x) for x in chunks]
        return [*itertools.chain.from_iterable(found)], [*map(len, found)]

    def learn(self, chunks: list[str], special: list[bool]) -> None:
        if len(self.word_numbers) > self.limit // 2:
            self.clear_words()
        words, counts = self.split(["" if whole else chunk for chunk, whole in zip(chunks, special, strict=True)])
        numbers = np.fromiter(map(self.word_numbers.__getitem__, words), np.int64, len(words))
        self.word_tokens.add(*self.table.encode_words([x.encode() for x in self.word_numbers.new()]))
        ids, sizes = self.word_tokens.take(numbers)
        lengths = sums(sizes, np.array(counts, np.int64))
        for k in np.flatnonzero(special):
            ids = np.insert(ids, int(lengths[:k].sum()), self.table.special[chunks[k]])
            lengths[k] = 1
        self.tokens.add(ids, lengths)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in one array, and the number of tokens of each text."""
        chunks, counts = self.batch(texts)
        ids, lengths = self.tokens.take(chunks)
        return ids, sums(lengths, counts)


@functools.cache
def _table(path: str) -> MergeTable:
    return MergeTable(path)


def _cache(path: str) -> TokenCache:
    return TokenCache(_table(path))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names.  The file
    must be at the same path on every machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _decoded(table: MergeTable, ids: np.ndarray, counts: np.ndarray) -> list[str]:
    """The texts that the ids stand for; ``counts`` has the number of ids of each."""
    lengths = table.token_lengths[ids]
    data = table.token_bytes[spans(table.token_starts[ids], lengths)].tobytes()
    ends = np.cumsum(sums(lengths, counts)).tolist()
    return [data[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends], ends)]


def encode(docs: DataFrame, path: str, text: str | Column = "text", to: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of a text column as binary: little-endian unsigned 32-bit integers.

    Ids equal those of the ``tokenizers`` library without added special tokens.  Special tokens
    that stand in a text become their own id.  Null and empty texts have no ids.  ``decoded``
    names a further column for the text that the ids decode to.  Columns that already have one
    of these names are replaced.
    """
    ship_package(docs.sparkSession)
    kind = pa.struct([("ids", pa.binary()), ("text", pa.string())])

    @arrow_column("ids binary, text string")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = worker_cache(_cache, path)
        for batch in batches:
            out = [pa.array([], kind)]
            for part in slices(batch):
                found, counts = cache.encode(part.to_pylist())
                texts = pa.array(_decoded(cache.table, found, counts) if decoded else [None] * len(part), pa.string())
                out.append(pa.StructArray.from_arrays([binary_array(found.astype("<u4"), counts * 4), texts], fields=[*kind]))
            yield pa.concat_arrays(out)

    columns = [c for c in docs.columns if c not in (to, decoded)]
    found = docs.select(*columns, ids(text).alias("encoded text"))
    return found.select(*columns, F.col("`encoded text`.ids").alias(to), *([F.col("`encoded text`.text").alias(decoded)] if decoded else []))


def decode(docs: DataFrame, path: str, ids: str | Column = "token_ids", to: str = "text") -> DataFrame:
    """Add the text that binary token ids stand for, special tokens included.

    Null ids give an empty text; bytes that are no UTF-8 become U+FFFD.
    """
    ship_package(docs.sparkSession)

    @arrow_column("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(path)
        for batch in batches:
            out = [pa.array([], pa.string())]
            for part in slices(batch):
                rows = [x or b"" for x in part.to_pylist()]
                found = np.frombuffer(b"".join(rows), "<u4").astype(np.int64)
                out.append(pa.array(_decoded(table, found, np.array([len(x) // 4 for x in rows])), pa.string()))
            yield pa.concat_arrays(out)

    return docs.withColumn(to, texts(ids))
