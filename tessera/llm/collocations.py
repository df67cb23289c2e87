"""Phrases whose words keep company, mined level by level from relations of their occurrences.

The relation of a length lists, sorted by position, which phrase starts at each word.  It is stored
in blocks, cut only where no phrase can cross.  To get the next length, neighbouring positions of
the same piece are joined and the new phrases counted, first within the block.  Blocks then send
hashes of their phrases with these counts; those that add up to a frequent phrase come back, and
the relation is joined with them before it is extended.  Only phrases that pass are named and
counted exactly, so a hash that two phrases share changes no result.

What is shuffled for a phrase is a few bytes from each block, so a common one gathers nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.chunks import Numbering
from tessera.session import new_work_dir, ship_package

BLOCK_BYTES = 16 << 20
# Hashes are compared in ranges; so many words of the corpus make another range.
RANGE_WORDS = 1 << 20
UNDETERMINED = "und"
# What ends a piece becomes a line feed, what ends a word a space.
_MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
_RELATION = "block long, lang string, words long, cells binary, phrases string, counts array<int>"


def _blocks(texts: pa.Array) -> Iterator[bytes]:
    """Texts joined as pieces of lower-case words, in blocks that end where a piece ends."""
    joined = b"\n".join(texts.to_pylist()).translate(_MARKS).lower()  # touches ASCII letters only
    start = 0
    while len(joined) - start > BLOCK_BYTES:
        cut = joined.rfind(b"\n", start, start + BLOCK_BYTES)
        cut = cut if cut > start else joined.find(b"\n", start + BLOCK_BYTES)
        if cut < 0:
            break
        yield joined[start:cut]
        start = cut
    yield joined[start:]


def _row(block: int, lang: str, words: int, cells: np.ndarray, phrases: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
    """One block: which phrase starts at each position or -1, and the phrases with their counts.
    Positions are stored byte by byte, all first bytes first, as the last ones are mostly equal."""
    planes = cells.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.RecordBatch.from_arrays(
        [pa.array([block]), pa.array([lang]), pa.array([words]), pa.array([planes], pa.binary()), pa.array([b"\n".join(phrases).decode()]),
         pa.array([counts.astype(np.int32)], pa.list_(pa.int32()))], ["block", "lang", "words", "cells", "phrases", "counts"])


def _single_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The occurrences of single words."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for pieces in _blocks(batch["text"].filter(pc.equal(batch["lang"], lang))):
                tokens = pieces.replace(b"\n", b" \n ").split(b" ")
                numbers = Numbering()
                numbers[b"\n"], numbers[b""]
                cells = np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens))
                cells = np.maximum(cells[cells != 1] - 2, -1)  # the end of a piece is -1; nothing stands between two spaces
                counts = np.bincount(cells[cells >= 0], minlength=len(numbers) - 2)
                yield _row(block, lang, int(counts.sum()), cells, numbers.new()[2:], counts)
                block += 1


def _candidates(row: dict, joined: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """The phrases that a stored block offers for the next level: which starts at each position,
    their counts, their hashes, and for each its two parts among the block's phrases.

    At the first level these are its words.  After that, they are ``joined`` from phrases that
    start at neighbouring positions, which overlap in all but one word.
    """
    cells = np.ascontiguousarray(np.frombuffer(row["cells"], np.uint8).reshape(4, -1).T).view("<i4").ravel()
    phrases = row["phrases"].encode().split(b"\n") if row["phrases"] else []
    seed = xxhash.xxh32_intdigest(row["lang"])
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, seed) for x in phrases), np.uint64, len(phrases))
    if not joined:
        parts = np.arange(len(phrases))
        return cells, np.array(row["counts"]), hashes, np.stack([parts, parts]), phrases
    both = np.flatnonzero((cells[:-1] >= 0) & (cells[1:] >= 0))
    pairs, which, counts = np.unique(cells[both].astype(np.int64) * len(phrases) + cells[both + 1], return_inverse=True, return_counts=True)
    longer = np.full(len(cells), -1)
    longer[both] = which
    parts = np.stack(np.divmod(pairs, max(len(phrases), 1)))
    mixed = (hashes[parts[0]] * np.uint64(0x9E3779B97F4A7C15) + hashes[parts[1]]) * np.uint64(0xC2B2AE3D27D4EB4F)
    return longer, counts, mixed ^ (mixed >> np.uint64(32)), parts, phrases


def _address(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each hash, and 32 other bits of it to tell it from others there."""
    return (hashes % np.uint64(ranges)) << np.uint64(32) | hashes >> np.uint64(32)


def _offered(joined: bool, ranges: int):
    """What each block sends to each range: hashes of its phrases and their counts."""
    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            _, counts, hashes, _, _ = _candidates(row, joined)
            order = np.argsort(addresses := _address(hashes, ranges))
            addresses, counts = addresses[order], counts[order]
            own, starts = np.unique(addresses >> np.uint64(32), return_index=True)
            ends = [*starts[1:], len(addresses)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.astype(np.int32)), pa.array([row["block"]] * len(own), pa.int64()),
                 pa.array([addresses[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)], pa.binary()),
                 pa.array([counts[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)], pa.binary())], ["range", "block", "hashes", "counts"])

    return offer


def _returned(least: int):
    """Of the hashes sent to a range, those whose counts add up to ``least``, for each block."""
    def add(sent: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x.as_buffer(), "<u4") for x in sent["hashes"]]
        counts = np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in sent["counts"]])
        which = np.unique(np.concatenate(hashes), return_inverse=True)[1]
        enough = np.split(np.bincount(which, counts)[which] >= least, np.cumsum([len(x) for x in hashes])[:-1])
        kept = [(block, h[ok].tobytes()) for block, h, ok in zip(sent["block"].to_pylist(), hashes, enough) if ok.any()]
        return pa.table({"range": pa.array([sent["range"][0].as_py()] * len(kept), pa.int32()), "block": pa.array([b for b, _ in kept], pa.int64()),
                         "hashes": pa.array([h for _, h in kept], pa.binary())})

    return add


def _extended(joined: bool, ranges: int):
    """The relation of the next level: only phrases whose hashes came back, now with their names."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            cells, counts, hashes, parts, phrases = _candidates(row, joined)
            back = [np.frombuffer(x["hashes"], "<u4").astype(np.uint64) | np.uint64(x["range"]) << np.uint64(32) for x in row["back"]]
            kept = np.flatnonzero(np.isin(_address(hashes, ranges), np.concatenate(back)))
            number = np.full(len(hashes) + 1, -1)  # the last entry serves -1
            number[kept] = np.arange(len(kept))
            names = [phrases[a] + b" " + phrases[b].rsplit(b" ", 1)[-1] if joined else phrases[a] for a, b in parts[:, kept].T.tolist()]
            cells = number[cells]
            apart = (cells >= 0) | (np.concatenate([[0], cells[:-1]]) >= 0)  # one -1 is enough between phrases
            yield _row(row["block"], row["lang"], row["words"], cells[apart], names, counts[kept])

    return extend


def _named(ranges: int):
    """The phrases of each block by ranges of their hashes, with their names and counts."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            phrases, counts = np.array(row["phrases"].encode().split(b"\n"), object), np.array(row["counts"])
            own = np.fromiter((xxhash.xxh64_intdigest(x) % ranges for x in phrases), np.int64, len(phrases))
            for k in np.unique(own).tolist():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["lang"]]), pa.array([k], pa.int32()), pa.array([b"\n".join(phrases[own == k]).decode()]),
                     pa.array([counts[own == k].astype("<u4").tobytes()], pa.binary())], ["lang", "range", "phrases", "counts"])

    return send


def _counted(least: int):
    """The exact counts of the phrases of a range, of those that reach ``least``."""
    def add(sent: pa.Table) -> pa.Table:
        names = pa.array([x for phrases in sent["phrases"].to_pylist() for x in phrases.split("\n")]).dictionary_encode()
        counts = np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in sent["counts"]])
        n = np.bincount(names.indices.to_numpy(), counts).astype(np.int64)
        enough = pa.array(n >= least)
        return pa.table({"lang": pa.array([sent["lang"][0].as_py()] * int((n >= least).sum()), pa.string()),
                         "phrase": names.dictionary.filter(enough), "n": pa.array(n).filter(enough)})

    return add


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a language:
    ``lang``, ``phrase``, ``words``, ``n``; and the number of all words by ``lang``.

    Words are runs of characters between spaces and tabs, with A-Z in lower case; phrases do not
    cross sentence marks, commas, colons or line ends.  Overlapping occurrences all count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = new_work_dir(spark, "phrases")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNDETERMINED)).alias("lang"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    relation = stored(texts.mapInArrow(_single_words, _RELATION), "occurrences")
    totals = relation.groupBy("lang").agg(F.sum("words").alias("n"))
    ranges = 1 + (relation.agg(F.sum("words")).first()[0] or 0) // RANGE_WORDS
    found = None
    for words in range(1, longest + 1):
        sent = relation.mapInArrow(_offered(words > 1, ranges), "range int, block long, hashes binary, counts binary")
        back = (sent.groupBy("range").applyInArrow(_returned(least), "range int, block long, hashes binary")
                .groupBy("block").agg(F.collect_list(F.struct("range", "hashes")).alias("back")))
        relation = stored(relation.join(back, "block").mapInArrow(_extended(words > 1, ranges), _RELATION), f"occurrences-{words}")
        exact = (relation.where("phrases != ''").mapInArrow(_named(ranges), "lang string, range int, phrases string, counts binary")
                 .groupBy("lang", "range").applyInArrow(_counted(least), "lang string, phrase string, n long")
                 .select("lang", "phrase", F.lit(words).alias("words"), "n"))
        found = exact if found is None else found.union(exact)
    return stored(found, "counts"), totals


def _part(start: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose parts occur least without each other: ``lang``,
    ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its two parts, the number
    ``n`` of words of the language, and ``score``.

    A phrase is cut in two where ``2a / (l + r)`` is lowest; the score is that value in millionths.
    Phrases that lie inside a longer one in ``covered`` percent of their occurrences are left
    out.  Ties go to the more frequent phrase, then by bytes.  A missing language counts as "und",
    a missing text as empty; other columns play no part.
    """
    counts, totals = frequent_phrases(docs, longest, least, text_col, lang_col)
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _part(F.lit(1), F.col("cut")).alias("first"), _part(F.col("cut") + 1, F.col("words")).alias("rest"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst")))
    inner = (phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
             .groupBy("lang", _part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    best = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    return (scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(F.broadcast(totals), "lang")  # one row for each language
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "worst.l", "worst.r", "n", "worst.score"))
