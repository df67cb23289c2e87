"""Texts as numbered chunks, so that per-word work is done once for each distinct chunk.

A chunk is a space and what follows it up to the next space.  Tokenizers whose words start
with at most one space never join text across such a cut, so a text's tokens are those of its
chunks.  The exception is a space in the middle of longer white space; texts that have one are
cut by a slower pattern.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

# Characters with the Unicode property White_Space.
WHITE = r"\t-\r \x85\xa0  -     　"
_INNER_SPACE = re.compile(f"[{WHITE}] (?:[{WHITE}]|\\Z)")
_CHUNK = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
_SAFE_CUT = re.compile(f"(?<=[^{WHITE}]) (?=[^{WHITE}])")

SLICE_BYTES = 2 << 20
SEGMENT_CHARS = 1 << 20


def arrow_column(kind: str | DataType) -> Callable:
    """An Arrow function of columns that Spark runs once for a row, however often the result is
    used.  Spark may otherwise repeat a function in each expression that refers to its column."""
    return lambda function: arrow_udf(function, kind).asNondeterministic()


class Numbering(defaultdict):
    """Numbers keys in the order in which they are first asked for."""

    def __init__(self) -> None:
        super().__init__(itertools.count().__next__)
        self.listed = 0

    def new(self) -> list:
        """The keys numbered since the last call, in order."""
        keys = [*itertools.islice(self, self.listed, None)]
        self.listed = len(self)
        return keys


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The array in runs of rows of at most ``limit`` bytes each; a longer text comes alone."""
    if not len(texts):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def segments(text: str) -> Iterator[str]:
    """A long text in pieces of about ``SEGMENT_CHARS``, cut only where no token can cross."""
    start = 0
    while len(text) - start > SEGMENT_CHARS:
        cut = _SAFE_CUT.search(text, start + SEGMENT_CHARS)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class ChunkCache:
    """Numbers the chunks of texts and keeps what a subclass has worked out for each of them.

    Keys are the text after a chunk's space; ``(text,)`` for one without a leading space and
    ``(token, True)`` for a special token.  The cache starts anew when it holds ``limit``
    chunks, which bounds a worker's memory.
    """

    def __init__(self, special: tuple[str, ...] = (), limit: int = 400_000) -> None:
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.numbers = Numbering()

    def learn(self, chunks: list[str], special: list[bool]) -> None:
        """Work out and keep what is wanted of new chunks, in order."""
        raise NotImplementedError

    def numbered(self, text: str) -> np.ndarray:
        """The chunk numbers of one segment."""
        if self.special and self.special.search(text):
            parts = []
            for k, part in enumerate(self.special.split(text)):
                parts.append(np.array([self.numbers[part, True]]) if k % 2 else self._plain(part))
            return np.concatenate(parts)
        return self._plain(text)

    def _plain(self, text: str) -> np.ndarray:
        if _INNER_SPACE.search(text):
            pieces = [x[1:] if x[0] == " " else (x,) for x in _CHUNK.findall(text)]
        else:
            pieces = text.split(" ")
            pieces[0] = (pieces[0],)
        return np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))

    def batch(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The chunk numbers of all texts in one array, and how many each text has."""
        if len(self.numbers) > self.limit:
            self.clear()
        found, counts = [np.empty(0, np.int64)], []
        for text in texts:
            own = [self.numbered(x) for x in segments(text)] if text else []
            found += own
            counts.append(sum(map(len, own)))
        if new := self.numbers.new():
            plain = [" " + x if isinstance(x, str) else x[0] for x in new]
            self.learn(plain, [isinstance(x, tuple) and len(x) == 2 for x in new])
        return np.concatenate(found), np.array(counts, np.int64)


_LATEST: dict[tuple, ChunkCache] = {}


def worker_cache(make: Callable[..., ChunkCache], *arguments) -> ChunkCache:
    """The cache that ``make(*arguments)`` gives, kept between the tasks of a Python worker.  Only
    the latest is kept, so that those of operators that follow each other do not add up."""
    key = (make, *arguments)
    if key not in _LATEST:
        _LATEST.clear()
        _LATEST[key] = make(*arguments)
    return _LATEST[key]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of all spans, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; ``counts`` has the length of each run."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column from the bytes of all rows and the number of bytes of each row."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
