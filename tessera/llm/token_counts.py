"""Token counts of byte-pair tokenizers, by merging with a heap and a linked list.

The symbols of a word form a doubly linked list.  A heap holds the ranks of adjacent pairs; the
lowest is popped and merged until no pair can merge.  A word has as many tokens as it had
symbols, less the merges made, so no token ids are kept or returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame

from tessera.llm.chunks import ChunkCache, arrow_column, slices, sums, worker_cache
from tessera.llm.merge_rounds import BYTE_LEVEL_WORDS, MergeTable
from tessera.session import ship_package


class PairRanks:
    """Rank and result of every merge, by pair of symbols."""

    def __init__(self, table: MergeTable) -> None:
        pairs = (divmod(key, table.size) for key in table.keys.tolist())
        results = table.merged[table.rank].tolist()
        self.merges = dict(zip(pairs, zip(table.rank.tolist(), results), strict=True))
        self.first, self.last = table.first.tolist(), table.last.tolist()

    def count(self, word: bytes) -> int:
        """The number of tokens of one word."""
        if len(word) < 2:
            return len(word)
        merges = self.merges
        symbols = [self.first[b] for b in word]
        symbols[-1] = self.last[word[-1]]
        left = [*range(-1, len(word) - 1)]
        right = [*range(1, len(word)), -1]
        heap = [(found[0], at, pair) for at, pair in enumerate(zip(symbols, symbols[1:]))
                if (found := merges.get(pair))]
        heapify(heap)
        done = 0
        while heap:
            _, at, pair = heappop(heap)
            after = right[at]
            if after < 0 or (symbols[at], symbols[after]) != pair:
                continue  # one of the two symbols has merged with another since
            symbols[at] = new = merges[pair][1]
            symbols[after] = -1
            done += 1
            right[at] = after = right[after]
            if after >= 0:
                left[after] = at
                if found := merges.get(pair := (new, symbols[after])):
                    heappush(heap, (found[0], at, pair))
            before = left[at]
            if before >= 0 and (found := merges.get(pair := (symbols[before], new))):
                heappush(heap, (found[0], before, pair))
        return len(word) - done


class CountCache(ChunkCache):
    """The number of tokens of every chunk seen so far."""

    def __init__(self, path: str) -> None:
        table = MergeTable(path)
        self.ranks, self.words = PairRanks(table), regex.compile(BYTE_LEVEL_WORDS)
        super().__init__(tuple(table.special))

    def clear(self) -> None:
        super().clear()
        self.counts = np.empty(0, np.int64)
        self.word_counts: dict[str, int] = {}

    def word_count(self, word: str) -> int:
        count = self.word_counts.get(word)
        if count is None:
            count = self.word_counts[word] = self.ranks.count(word.encode())
        return count

    def learn(self, chunks: list[str], special: list[bool]) -> None:
        counts = [1 if whole else sum(map(self.word_count, self.words.findall(chunk)))
                  for chunk, whole in zip(chunks, special, strict=True)]
        self.counts = np.concatenate([self.counts, np.array(counts, np.int64)])


def count_tokens(docs: DataFrame, path: str, text: str | Column = "text", to: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of a text column, as the tokenizer file at ``path`` cuts it.

    No begin, end or other tokens are added; special tokens that stand in a text count as one.
    Null and empty texts have 0 tokens.  A column that is already called ``to`` is replaced.
    """
    ship_package(docs.sparkSession)

    @arrow_column("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = worker_cache(CountCache, path)
        for batch in batches:
            out = [pa.array([], pa.int64())]
            for part in slices(batch):
                chunks, lengths = cache.batch(part.to_pylist())
                out.append(pa.array(sums(cache.counts[chunks], lengths)))
            yield pa.concat_arrays(out)

    return docs.withColumn(to, counts(text))
