"""Document quality by co-training on two views.

One classifier sees the text, the other only what is known about the page: its source, language
and length.  In each round both are trained and score all unlabelled documents, and those that one is
surest of join the other's training rows.  In the end both are calibrated on labelled rows that
neither has seen, and their scores are combined for every document.

Words are counted once and stored; rounds read the stored numbers.  Only the labelled rows and
the few surest documents of each round reach the driver, where the classifiers are trained.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.chunks import ChunkCache, arrow_column, slices, spans, sums, worker_cache
from tessera.session import new_work_dir, ship_package

SAMPLE_ROWS = 4000
ROUNDS = 5
SURE = 0.95
ADDED_ROWS = 200
WORDS = 1 << 16
SHAPES = 6
METADATA = 1 << 12
# Scripts written without spaces between words; each of their letters counts as a word.
_UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
_FIRST_UNSPACED = "\u0e00"  # no character before this one belongs to them
_WORD = regex.compile(rf"(?:(?![{_UNSPACED}])\p{{L}})+|\p{{L}}")


class WordCache(ChunkCache):
    """For every chunk seen so far the numbers of its words and the shape of its characters.

    Figures are taken from runs without white space, which no cut into chunks divides, so they do
    not depend on where a text is cut.  A run without letters counts as one empty word.
    """

    def clear(self) -> None:
        super().clear()
        self.words, self.shapes = np.empty(0, np.int64), np.empty((0, 5))
        self.starts, self.lengths = np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self, chunks: list[str], special: list[bool]) -> None:
        words, lengths, shapes = [], [], []
        for chunk in chunks:
            word = chunk.removeprefix(" ")
            if word.isalpha() and (word.isascii() or max(word) < _FIRST_UNSPACED):  # most chunks: one plain word
                size = len(word)
                words.append(word.lower())
                lengths.append(1)
                shapes.append((size, size, size > 1 and word.isupper(), 0, 1))
                continue
            before, shape = len(words), [0, 0, 0, 0, 0]
            for run in chunk.split():
                found = _WORD.findall(run)
                letters = sum(map(len, found))
                words += [x.lower() for x in found] or [""]
                own = (len(run), letters, letters > 1 and run.isupper(), len(run) - letters > 1, 1)
                shape = [a + b for a, b in zip(shape, own)]
            lengths.append(len(words) - before)
            shapes.append(shape)
        hashed = pd.util.hash_array(np.array(words, object), categorize=False) % np.uint64(WORDS)
        added = np.array(lengths, np.int64)
        self.starts = np.concatenate([self.starts, len(self.words) + np.cumsum(added) - added])
        self.lengths = np.concatenate([self.lengths, added])
        self.words = np.concatenate([self.words, hashed.astype(np.int64)])
        self.shapes = np.concatenate([self.shapes, np.array(shapes, float).reshape(-1, 5)])

    def features(self, texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
        """For each text the numbers of its distinct words, and figures on its shape: the share
        of letters, of upper-case and of symbol-laden runs, of words like the one before, and of
        distinct words by the square root of all, and 1 for a text without words."""
        chunks, counts = self.batch(texts)
        bare, letters, upper, symbols, runs = (sums(self.shapes[chunks, k], counts) for k in range(5))
        lengths = self.lengths[chunks]
        words, counts = self.words[spans(self.starts[chunks], lengths)], sums(lengths, counts)
        total, runs = np.maximum(counts, 1), np.maximum(runs, 1)
        ends = np.cumsum(counts)
        again = np.concatenate([[False], words[1:] == words[:-1]])[:len(words)]
        again[(ends - counts)[counts > 0]] = False  # the word before is another text's
        distinct = [np.unique(words[a:b]) for a, b in zip(ends - counts, ends)]
        sizes = np.fromiter(map(len, distinct), float, len(distinct))
        return distinct, np.stack([letters / np.maximum(bare, 1), upper / runs, symbols / runs, sums(again.astype(float), counts) / total,
                                   np.minimum(sizes / np.sqrt(total) / 10, 2), (letters == 0).astype(float)], axis=1)


class Logistic:
    """Logistic regression on rows of feature numbers, with further real-valued columns."""

    def __init__(self, size: int, dense: int) -> None:
        self.weights, self.dense, self.bias = np.zeros(size), np.zeros(dense), 0.0

    def fit(self, rows: list[np.ndarray], dense: np.ndarray, labels: np.ndarray, steps: int = 150, rate: float = 0.1, least_rows: int = 3, penalty: float = 5e-3) -> None:
        """Features of fewer than ``least_rows`` rows keep weight 0.  Both classes weigh the same."""
        features, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(x) for x in rows])
        common = np.bincount(features, minlength=len(self.weights)) >= least_rows
        inside = common[features]
        features, owner = features[inside], owner[inside]
        weight = np.where(labels > 0, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
        values = np.zeros(len(self.weights) + len(self.dense) + 1)
        first, second = np.zeros_like(values), np.zeros_like(values)
        n = len(self.weights)
        for step in range(1, steps + 1):
            logit = np.bincount(owner, values[features], len(rows)) + dense @ values[n:-1] + values[-1]
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) * weight
            slope = np.concatenate([np.bincount(features, error[owner], n), dense.T @ error, [error.sum()]])
            slope[:n] += penalty * values[:n]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope ** 2 - second)
            values -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        values[:n][~common] = 0
        self.weights, self.dense, self.bias = values[:n], values[n:-1], values[-1]

    def logits(self, rows: list[np.ndarray], dense: np.ndarray) -> np.ndarray:
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
        return sums(self.weights[flat], sizes) + dense @ self.dense + self.bias


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


class QualityModel:
    """The two classifiers and their calibration."""

    def __init__(self, labelled: pd.DataFrame, surest: Callable[[QualityModel], pd.DataFrame], rounds: int = ROUNDS) -> None:
        """``labelled`` has ``words``, ``shape``, ``metadata`` and a ``label`` of 0 or 1.  ``surest`` gives such
        rows for the model as it is, labelled by it, with the ``view`` (0 or 1) that is sure of each."""
        self.text, self.metadata = Logistic(WORDS, SHAPES), Logistic(METADATA, 0)
        self.calibration = [(1.0, 0.0), (1.0, 0.0)]
        self.mixture = np.array([1.0, 0.0, 0.0])
        if not len(labelled):
            return
        held = np.arange(len(labelled)) % 4 == 3
        known, unseen = labelled[~held], labelled[held]
        extra = [known.iloc[:0], known.iloc[:0]]
        views = (self.text, self.metadata)
        for _ in range(rounds):
            for k, view in enumerate(views):
                rows = pd.concat([known, extra[k]]) if len(extra[k]) else known
                view.fit(*self._view(rows, k), rows["label"].to_numpy(float))
            self._calibrate(unseen)
            found = surest(self)
            extra = [found[found["view"] == 1 - k] for k in range(2)]  # what one view is sure of teaches the other
        raw = self._calibrate(unseen)
        if len(unseen):
            both = Logistic(0, 2)
            both.fit([np.empty(0, np.int64)] * len(unseen), np.stack([a * x + b for (a, b), x in zip(self.calibration, raw)], axis=1),
                     unseen["label"].to_numpy(float))
            self.mixture = np.append(np.maximum(both.dense, 0), both.bias)

    def _calibrate(self, unseen: pd.DataFrame) -> list[np.ndarray]:
        """Fit each view's scale on rows that it has not seen, and return its raw scores there.  A
        view that tells nothing gets a scale near 0, so it is never sure."""
        raw = [view.logits(*self._view(unseen, k)) for k, view in enumerate((self.text, self.metadata))] if len(unseen) else []
        for k, logits in enumerate(raw):
            scale = Logistic(0, 1)
            scale.fit([np.empty(0, np.int64)] * len(unseen), logits[:, None], unseen["label"].to_numpy(float))
            self.calibration[k] = (max(float(scale.dense[0]), 0.0), float(scale.bias))
        return raw

    @staticmethod
    def _view(rows: pd.DataFrame, k: int) -> tuple[list[np.ndarray], np.ndarray]:
        return ([*rows["metadata"]], np.empty((len(rows), 0))) if k else ([*rows["words"]], np.stack([*rows["shape"]]))

    def scores(self, words: list[np.ndarray], shape: np.ndarray, metadata: list[np.ndarray]) -> np.ndarray:
        """Probabilities of the text view, the metadata view and both, for each row."""
        raw = (self.text.logits(words, shape), self.metadata.logits(metadata, np.empty((len(metadata), 0))))
        views = np.stack([a * x + b for (a, b), x in zip(self.calibration, raw)], axis=1)
        return _probability(np.column_stack([views, views @ self.mixture[:2] + self.mixture[2]]))


def metadata_numbers(categories: list[str], size_col: str) -> Column:
    """A document's metadata as feature numbers: each category's value and the magnitude of its size."""
    values = [F.xxhash64(F.lit(c), F.coalesce(F.col(c).cast("string"), F.lit("\0"))) for c in categories]
    size = F.floor(F.log2(F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)) + 1)).cast("int")
    return F.array(*(F.pmod(v, F.lit(METADATA)).cast("int") for v in (*values, F.xxhash64(F.lit(size_col), size))))


def _features():
    @arrow_column("words array<int>, shape array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("words", pa.list_(pa.int32())), ("shape", pa.list_(pa.float64()))])
        for batch in batches:
            out = []
            for part in slices(batch):
                words, shape = worker_cache(WordCache).features(part.to_pylist())
                out += [{"words": w.astype(np.int32), "shape": s} for w, s in zip(words, shape)]
            yield pa.array(out, kind)

    return features


def _sample(rows: DataFrame, count: int, n: int, salt: str) -> DataFrame:
    """About ``n`` of ``count`` rows, at most a tenth more, drawn by a hash of their id."""
    share = int(min(1.0, n / max(count, 1)) * 1_000_000)
    return rows.where(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1_000_000)) < share).limit(n + n // 10)


def _surest(rows: DataFrame, model: QualityModel, sure: float, added: int) -> pd.DataFrame:
    """Of all rows, the ``added`` that each view of the model is surest to keep, and as many that it
    is surest not to keep, if it is ``sure`` of them."""
    @arrow_column("array<double>")
    def scores(words: pa.Array, shape: pa.Array, metadata: pa.Array) -> pa.Array:
        columns = [[x.values.to_numpy() for x in column] for column in (words, shape, metadata)]
        found = model.scores(columns[0], np.stack(columns[1]), columns[2])[:, :2] if len(words) else np.empty((0, 2))
        return pa.array([*found], pa.list_(pa.float64()))

    seen = rows.select("id", F.posexplode(scores("words", "shape", "metadata")).alias("view", "p"))
    surety = F.greatest("p", 1 - F.col("p"))
    first = Window.partitionBy("view", "label").orderBy(F.desc(surety), "id")
    chosen = (seen.where(surety >= sure).withColumn("label", (F.col("p") > 0.5).cast("int"))
              .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= added).select("id", "view", "label"))
    return (rows.join(F.broadcast(chosen), "id").toPandas()  # at most four times ``added`` rows
            .drop_duplicates(["id", "view"]).sort_values(["view", "id"], ignore_index=True))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                categories: tuple[str, ...] = ("source", "lang"), size_col: str = "n_chars", sample_rows: int = SAMPLE_ROWS,
                sure: float = SURE, added: int = ADDED_ROWS) -> QualityModel:
    """Learn from ``labels`` (the id column and ``label``, 1 for documents to keep, 0 for others).

    ``sample_rows`` bounds the labelled rows, which are drawn by a hash of their id.  Every other
    document that has an id can teach.  Labels that are null or have no document are left out, and
    of repeated ones one counts.  Without labels the model tells nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.where(F.col("label").isNotNull()).select(F.col(id_col).alias("id"), "label").dropDuplicates(["id"])
    path = new_work_dir(spark, "quality-features")
    (docs.select(F.col(id_col).alias("id"), metadata_numbers([*categories], size_col).alias("metadata"), _features()(text_col).alias("features"))
     .where("id is not null").select("id", "metadata", "features.*").write.option("compression", "zstd").parquet(path))
    rows = spark.read.parquet(path)
    chosen = F.broadcast(_sample(known, known.count(), sample_rows, "labelled"))  # at most a tenth over sample_rows
    labelled = rows.join(chosen, "id").toPandas().drop_duplicates("id").sort_values("id", ignore_index=True)
    others = rows.join(chosen, "id", "left_anti")
    return QualityModel(labelled, lambda model: _surest(others, model, sure, added))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", categories: tuple[str, ...] = ("source", "lang"),
                  size_col: str = "n_chars", to: str = "quality") -> DataFrame:
    """Add a struct with the probability that a document is worth keeping: ``text_score``,
    ``metadata_score`` and ``score``, which combines them.

    Null metadata is a value of its own; null texts count as empty.  A model without labels
    gives 0.5.  A column already called ``to`` is replaced.
    """
    ship_package(docs.sparkSession)

    @arrow_column("text_score double, metadata_score double, score double")
    def scores(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, metadata in batches:
            out, at = [np.empty((0, 3))], 0
            for part in slices(texts):
                own = metadata.slice(at, len(part))
                at += len(part)
                out.append(model.scores(*worker_cache(WordCache).features(part.to_pylist()), [x.values.to_numpy() for x in own]))
            columns = np.concatenate(out).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["text_score", "metadata_score", "score"])

    return docs.withColumn(to, scores(text_col, metadata_numbers([*categories], size_col)))
