"""Fingerprints of texts that name the phrases of a locally consistent parsing.

A text is cut into phrases of two or more symbols, each phrase gets a name, and the row of names
is cut again, level by level.  Where to cut is decided by deterministic coin tossing: symbols
become labels by the lowest bit in which they differ from their left neighbour, a few times over,
and a phrase starts at each label larger than both neighbours.  A cut thus depends on a handful
of symbols around it, so equal passages get the same names inside, wherever they stand.

A fingerprint lists the smallest names of the levels whose phrases span some letters to a few
words.  The smallest names are a fair sample, so two fingerprints tell what share of their phrases
two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tessera.llm.chunks import arrow_column, slices

# Mean phrases span about 6, 15 and 37 characters at these levels.
LEVELS = (2, 3, 4)
NAMES = 64
TOSSES = 4
# Small enough for the working arrays to stay in a core's cache.
SLICE_BYTES = 256 << 10


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def toss(labels: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit that differs from the label before, plus that bit.
    Neighbours that differ stay different, with far fewer labels.  ``firsts`` have none before."""
    one = labels.dtype.type(1)
    before = np.empty_like(labels)
    before[1:] = labels[:-1]
    before[firsts] = ~labels[firsts]
    differ = labels ^ before
    lowest = differ & (~differ + one)
    return (np.bitwise_count(lowest - one) * np.uint8(2) + ((labels & lowest) != 0)).astype(np.uint8)


def next_level(symbols: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the phrases that rows of symbols are cut into, and the text of each."""
    n = len(symbols)
    if not n:
        return symbols, texts
    # A run of one symbol, of any length, counts as one symbol of its own.
    runs = np.flatnonzero(np.concatenate([[True], (symbols[1:] != symbols[:-1]) | (texts[1:] != texts[:-1])]))
    lengths, symbols, texts = np.diff(runs, append=n), symbols[runs].astype(np.uint64), texts[runs]
    symbols = mix(symbols + ((lengths - 1).astype(np.uint64) << np.uint64(32)))

    first = np.concatenate([[True], texts[1:] != texts[:-1]])
    firsts = np.flatnonzero(first)
    labels = (symbols >> np.uint64(32)).astype(np.uint32)
    for _ in range(TOSSES):
        labels = toss(labels, firsts)
    larger = labels[1:] > labels[:-1]
    top = np.concatenate([[False], larger]) & np.concatenate([~larger, [True]])
    starts = np.flatnonzero(top | first)
    place = np.arange(len(symbols)) - np.repeat(starts, np.diff(starts, append=len(symbols)))
    upto = np.cumsum(symbols * _PLACES[place & 63], dtype=np.uint64)  # wraps around, and so do differences
    sums = np.diff(upto[np.append(starts[1:], len(symbols)) - 1], prepend=np.uint64(0))
    return (mix(sums) >> np.uint64(32)).astype(np.uint32), texts[starts]


def prints(texts: list[str], names: int = NAMES) -> list[bytes]:
    """The smallest ``names`` phrase names of each text, ascending, as 32-bit big-endian numbers."""
    symbols = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.fromiter(map(len, texts), np.int64, len(texts)))
    found = [np.empty(0, np.uint64)]
    for level in range(1, max(LEVELS) + 1):
        symbols, owner = next_level(symbols, owner)
        if level in LEVELS:
            found.append(owner.astype(np.uint64) << np.uint64(32) | symbols)
    every = np.unique(np.concatenate(found))
    cuts = np.searchsorted(every, np.arange(len(texts) + 1).astype(np.uint64) << np.uint64(32))
    data = every.astype(">u4").tobytes()
    return [data[4 * a:4 * min(b, a + names)] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def common_share(a: str, b: str, names: int = NAMES) -> float:
    """The share of phrases that the texts of two fingerprints have in common, 0 to 1."""
    if a == b:
        return 1.0
    x, y = ({z[k:k + 8] for k in range(0, len(z), 8)} for z in (a, b))
    sample = sorted(x | y)[:names]  # the smallest names of both texts together
    alike = sum(z in x and z in y for z in sample) / len(sample)
    return 2 * alike / (1 + alike)


def fingerprint():
    """A column function: the fingerprint of a text as hex digits.  Null and empty texts have an
    empty one; texts of any length are parsed whole."""
    @arrow_column("string")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [x.hex() for part in slices(batch, SLICE_BYTES) for x in prints([t or "" for t in part.to_pylist()])]
            yield pa.array(found, pa.string())

    return of_texts


def likeness():
    """A column function: the share of phrases in common, from two fingerprints.  Two empty texts
    are alike; an empty and another one are not."""
    @arrow_column("double")
    def of_prints(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([common_share(x or "", y or "") for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return of_prints
