"""The language of every word, by a linear-chain conditional random field.

A word's score for each language is a sum of weights of its prefixes, suffixes and character
n-grams, and of whether the word is in a language's lexicon.  Weights for the change from one
language to another are learned with them, from chains in which windows of differently labelled
texts follow each other.  The forward-backward algorithm then gives each word of a text the
probability of each language, given all its other words, so text that switches languages is
labelled part by part.  A text's own language is the one with most of its words.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.chunks import ChunkCache, arrow_column, slices, spans, sums, worker_cache
from tessera.session import ship_package

LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 400
WINDOW_WORDS = 60
FEATURES = 1 << 16
NGRAMS = (2, 3, 4)
BLOCK = 64


def ngram_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the n-grams of all words, one word after another, and how many each has.

    A word is marked at both ends, so n-grams that hold a mark are its affixes.  Places where an
    n-gram would leave its word have the number ``FEATURES``, whose weights are always 0.
    """
    codes = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
    found, grams = np.full((len(codes), len(NGRAMS)), FEATURES), codes
    for n in range(2, max(NGRAMS) + 1):
        grams = grams[:-1] * np.uint64(1_000_003) + codes[n - 1:]
        if n in NGRAMS:
            hashed = (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(FEATURES)
            found[:len(grams), NGRAMS.index(n)] = np.where(left[:len(grams)] >= n, hashed, FEATURES)
    return found.ravel(), lengths * len(NGRAMS)


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def forward(emit: np.ndarray, active: np.ndarray, entry: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Probabilities of each word's language given the words before it, for chains side by side.

    ``emit`` is (chains, words, languages), longest chains first; ``active`` has the number of
    chains that are longer than each position; ``entry`` is the state before the first word.
    """
    out = np.zeros_like(emit)
    for t, n in enumerate(active):
        before = out[:n, t - 1] if t else entry[:n]
        out[:n, t] = _scaled(before @ change * emit[:n, t])
    return out


def backward(emit: np.ndarray, active: np.ndarray, after: np.ndarray, change: np.ndarray) -> np.ndarray:
    """What the words after each word say of its language; ``after`` is that of the last words."""
    out = np.repeat(after[:, None], emit.shape[1], axis=1)
    for t in range(len(active) - 2, -1, -1):
        n = active[t + 1]
        out[:n, t] = _scaled((emit[:n, t + 1] * out[:n, t + 1]) @ change.T)
    return out


def posteriors(scores: np.ndarray, counts: np.ndarray, change: np.ndarray) -> np.ndarray:
    """The probability of each language for the words of all texts, one text after another.

    Texts are cut into blocks that are worked through side by side.  The product of a block's
    matrices carries the chain over it, so the result is that of one pass over the whole text.
    """
    if not len(scores):
        return scores
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    blocks = -(-counts // BLOCK)
    first = np.cumsum(blocks) - blocks
    inner = np.arange(int(blocks.sum())) - np.repeat(first, blocks)
    lengths = np.minimum(np.repeat(counts, blocks) - inner * BLOCK, BLOCK)
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    place = np.argsort(order)
    active = np.array([(lengths > t).sum() for t in range(lengths.max())])
    rows = np.minimum(starts[order, None] + np.arange(len(active)), len(emit) - 1)
    lanes = emit[rows]
    size = change.shape[0]
    across = np.repeat(np.eye(size)[None], len(lanes), axis=0)
    for t, n in enumerate(active):
        step = across[:n] @ change * lanes[:n, t, None]
        across[:n] = step / step.max(axis=(1, 2), keepdims=True)
    entry, after = np.full((len(lanes), size), 1 / size), np.ones((len(lanes), size))
    for k in range(1, int(blocks.max())):
        at = first[blocks > k] + k
        entry[place[at]] = _scaled(np.einsum("ni,nij->nj", entry[place[at - 1]], across[place[at - 1]]))
    for k in range(int(blocks.max()) - 2, -1, -1):
        at = first[blocks > k + 1] + k
        after[place[at]] = _scaled(np.einsum("nij,nj->ni", across[place[at + 1]], after[place[at + 1]]))
    both = forward(lanes, active, entry, change) * backward(lanes, active, after, change)
    out = np.empty_like(emit)
    valid = np.arange(len(active)) < lengths[order, None]
    out[rows[valid]] = _scaled(both[valid])
    return out


class LanguageModel:
    """Weights of word features and of changes between languages."""

    def __init__(self, languages: list[str], windows: list[list[str]], labels: np.ndarray, steps: int = 80, rate: float = 0.1) -> None:
        """Learn from windows of words and the language number of each."""
        self.key, self.languages = uuid.uuid4().hex, languages
        size = len(languages)
        seen = [Counter() for _ in languages]
        for words, label in zip(windows, labels):
            seen[label].update(set(words))
        self.lexicon: dict[str, int] = {}
        for k, words in enumerate(seen):
            for word, n in words.items():
                if n > 1:
                    self.lexicon[word] = self.lexicon.get(word, 0) | 1 << k
        self.weights = np.zeros((FEATURES + 1 + size, size))
        self.change = np.full((size, size), 0.1)
        if size > 1:
            self._learn(*self._chains(windows, labels), steps, rate)
        self.weights = self.weights.astype(np.float32)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, LanguageModel) and other.key == self.key

    def __hash__(self) -> int:
        return hash(self.key)

    def _chains(self, windows: list[list[str]], labels: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Words, labels and lengths of chains; each has thirds of three windows."""
        draw = np.random.default_rng(0)
        orders = [draw.permutation(len(windows)) for _ in range(3)]
        words, marks, lengths = [], [], []
        for picked in zip(*orders):
            parts = [windows[w][k * WINDOW_WORDS // 3:(k + 1) * WINDOW_WORDS // 3] or windows[w][:WINDOW_WORDS // 3] for k, w in enumerate(picked)]
            words += [x for part in parts for x in part]
            marks += [labels[w] for part, w in zip(parts, picked) for _ in part]
            lengths.append(sum(map(len, parts)))
        return words, np.array(marks), np.array(lengths)

    def _known(self, words: list[str]) -> np.ndarray:
        """For each word and language, whether the word is in that language's lexicon."""
        bits = np.fromiter((self.lexicon.get(x, 0) for x in words), np.int64, len(words))
        return (bits[:, None] >> np.arange(len(self.languages)) & 1).astype(np.float32)

    def _learn(self, words: list[str], marks: np.ndarray, lengths: np.ndarray, steps: int, rate: float) -> None:
        """Gradient ascent on the likelihood of the marks, with Adam and a quadratic penalty."""
        size = len(self.languages)
        distinct = {w: k for k, w in enumerate(dict.fromkeys(words))}
        number = np.array([distinct[w] for w in words])
        features, counts = ngram_features([*distinct])
        inside = features < FEATURES
        owner = np.repeat(np.arange(len(distinct)), counts)[inside]
        features = features[inside]
        known = self._known([*distinct])
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        active = np.array([(lengths > t).sum() for t in range(lengths.max())])
        valid = np.arange(len(active)) < lengths[order, None]
        rows = np.minimum(starts[:, None] + np.arange(len(active)), len(words) - 1)
        truth = np.eye(size)[marks]
        follows = valid[:, 1:]
        seen = truth[rows[:, :-1][follows]].T @ truth[rows[:, 1:][follows]]
        log_change = np.zeros((size, size))
        values, moments = [self.weights, log_change], [(np.zeros_like(v), np.zeros_like(v)) for v in (self.weights, log_change)]
        uniform = np.full((len(lengths), size), 1 / size)
        for step in range(1, steps + 1):
            total = np.stack([np.bincount(owner, self.weights[features, k], len(distinct)) for k in range(size)], axis=1)
            scores = (total + known @ self.weights[FEATURES + 1:])[number]
            emit = np.exp(scores - scores.max(axis=1, keepdims=True))[rows]
            change = np.exp(log_change)
            left, right = forward(emit, active, uniform, change), backward(emit, active, np.ones_like(uniform), change)
            both = np.zeros((len(words), size))
            both[rows[valid]] = _scaled((left * right)[valid])
            pairs = left[:, :-1][follows][:, :, None] * change * (emit * right)[:, 1:][follows][:, None]
            pairs = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            error = truth - both
            by_word = np.stack([np.bincount(number, error[:, k], len(distinct)) for k in range(size)], axis=1)
            slope = np.stack([np.bincount(features, by_word[owner, k], FEATURES + 1) for k in range(size)], axis=1)
            slope = np.concatenate([slope, known.T @ by_word])
            slopes = [slope / len(words) - 1e-6 * self.weights, (seen - pairs) / len(words) - 1e-6 * log_change]
            for value, g, (m, v) in zip(values, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g ** 2 - v)
                value += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        self.change = np.exp(log_change)

    def scores(self, words: list[str]) -> np.ndarray:
        """The score of each word for each language, without its context."""
        if not words:
            return np.empty((0, len(self.languages)), np.float32)
        features, counts = ngram_features(words)
        return np.add.reduceat(self.weights[features], np.cumsum(counts) - counts) + self._known(words) @ self.weights[FEATURES + 1:]

    def tag(self, text: str) -> list[tuple[str, str]]:
        """The words of a text, each with its most probable language."""
        words = LETTERS.findall(text)
        found = posteriors(self.scores([x.lower() for x in words]).astype(float), np.array([len(words)]), self.change)
        return [(word, self.languages[k]) for word, k in zip(words, found.argmax(axis=1) if words else [])]


class ScoreCache(ChunkCache):
    """The language scores of the words of every chunk seen so far."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        super().__init__()

    def clear(self) -> None:
        super().clear()
        self.scores = np.empty((0, len(self.model.languages)), np.float32)
        self.starts, self.lengths = np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self, chunks: list[str], special: list[bool]) -> None:
        words = [LETTERS.findall(x.lower()) for x in chunks]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.concatenate([self.starts, len(self.scores) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.scores = np.concatenate([self.scores, self.model.scores([x for row in words for x in row])])

    def shares(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's number of words, and the share of each language in them."""
        chunks, counts = self.batch(texts)
        lengths = self.lengths[chunks]
        words = sums(lengths, counts)
        found = posteriors(self.scores[spans(self.starts[chunks], lengths)].astype(float), words, self.model.change)
        total = np.stack([sums(found[:, k], words) for k in range(found.shape[1])], axis=1)
        return words, total / np.maximum(words, 1)[:, None]


def fit_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", key: str | Column = "doc_id",
                 rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from labelled texts: about ``rows_per_language`` rows of each language, drawn by a
    hash of ``key``, and of each a window of 60 words from anywhere in it.  Rows without a text
    or language are left out."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = labelled.groupBy(F.col(lang_col).alias("lang")).count()
    share = F.least(F.lit(1.0), rows_per_language / F.col("count"))
    chosen = F.broadcast(counts.select("lang", (share * 1_000_000).cast("long").alias("below")))  # a row for each language
    place = F.xxhash64(key, F.lit("window"))
    rows = (labelled.select(F.col(lang_col).alias("lang"), F.xxhash64(key, F.lit("row")).alias("draw"), place.alias("place"),
                            F.col(text_col).alias("text"))
            .join(chosen, "lang").where(F.pmod("draw", F.lit(1_000_000)) < F.col("below"))
            .select("lang", "place", F.split(F.lower("text"), r"\s+").alias("words")))
    start = F.pmod("place", F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0)) + 1).cast("int") + 1
    drawn = rows.select("lang", F.concat_ws(" ", F.slice("words", start, WINDOW_WORDS)).alias("window")).orderBy("lang", "place").toPandas()
    windows = [LETTERS.findall(x)[:WINDOW_WORDS] for x in drawn["window"]]
    languages = sorted(set(drawn["lang"]))
    kept = [(w, languages.index(x)) for w, x in zip(windows, drawn["lang"]) if w]
    return LanguageModel(languages, [w for w, _ in kept], np.array([x for _, x in kept], int))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", to: str = "language") -> DataFrame:
    """Add the language of each text as a struct: ``lang``, ``score`` (the share of its words,
    0 to 1) and ``shares``, that of each language in the order of ``model.languages``.

    Null texts and texts without letters are ``und``, with score 0 and no shares, as are all
    texts if the model has seen no language.  A column already called ``to`` is replaced.
    """
    ship_package(docs.sparkSession)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("shares", pa.list_(pa.float64()))])

    @arrow_column("lang string, score double, shares array<double>")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = worker_cache(ScoreCache, model)
        for batch in batches:
            out = []
            for part in slices(batch):
                if not model.languages:
                    out += [(UNDETERMINED, 0.0, [])] * len(part)
                    continue
                words, shares = cache.shares(part.to_pylist())
                best = shares.argmax(axis=1)
                out += [(model.languages[k], min(float(row[k]), 1.0), row) if n else (UNDETERMINED, 0.0, [])
                        for n, k, row in zip(words, best, shares)]
            yield pa.array([dict(zip(("lang", "score", "shares"), x)) for x in out], kind)

    return docs.withColumn(to, language(text_col))
