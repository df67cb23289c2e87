"""Documents packed into training sequences by powers of two.

A document of n tokens is cut into pieces whose lengths are the powers of two that add up to n,
longest first, with as many pieces of the full sequence length as fit.  Every piece is a
sequence of its own, so no sequence crosses documents and none needs padding.  Sequences of
equal length share a bucket; training batches are drawn from one bucket at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.chunks import arrow_column, binary_array, slices, worker_cache
from tessera.llm.merge_rounds import MergeTable, TokenCache
from tessera.session import ship_package

# The bucket stands in the bits of a sequence id above these.
BUCKET_SHIFT = 58


class NormalisedTokenCache(TokenCache):
    """Token ids of a tokenizer that normalises its text and drops white space.

    The ``tokenizers`` library normalises each distinct chunk, all new ones in one call.
    """

    def __init__(self, path: str) -> None:
        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)["pre_tokenizer"]["pretokenizers"]
        super().__init__(MergeTable(path), steps[0]["pattern"]["Regex"])

    def split(self, chunks: list[str]) -> tuple[list[str], list[int]]:
        normal = self.normalize("\0".join(chunks)).split("\0")
        if len(normal) != len(chunks):  # a text has this character itself, or it is dropped
            normal = [*map(self.normalize, chunks)]
        return super().split(normal)


def _token_ids(path: str, end_id: int):
    @arrow_column("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = worker_cache(NormalisedTokenCache, path)
        for batch in batches:
            out = [pa.array([], pa.binary())]
            for part in slices(batch):
                found, counts = cache.encode(part.to_pylist())
                found = np.insert(found, np.cumsum(counts), end_id)
                out.append(binary_array(found.astype("<u4"), (counts + 1) * 4))
            yield pa.concat_arrays(out)

    return ids


def binary_pieces(n: Column, max_length: int) -> Column:
    """The pieces ``(start, length)`` of a document of ``n`` tokens, in order."""
    powers = F.array(*(F.lit(1 << k).cast("long") for k in reversed(range(max_length.bit_length() - 1))))
    rest = n % max_length
    whole = F.when(n >= max_length, F.sequence(F.lit(0).cast("long"), n - rest - max_length, F.lit(max_length).cast("long")))
    full = F.transform(F.coalesce(whole, F.array().cast("array<bigint>")),
                       lambda s: F.struct(s.alias("start"), F.lit(max_length).cast("long").alias("length")))
    # What is left from a piece on is the remainder without its higher bits.
    parts = F.transform(F.filter(powers, lambda p: rest.bitwiseAND(p) > 0),
                        lambda p: F.struct((n - rest % (p * 2)).alias("start"), p.alias("length")))
    return F.concat(full, parts)


def pack(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
         max_length: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and cut it into power-of-two sequences.

    Returns one row per piece: the id column, ``start`` (tokens before the piece), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence, always 0.  The ids of a bucket's sequences lie in one range.
    Null and empty texts give the one piece ``[end_id]``; repeated rows are packed each for
    itself; other columns are left out.  ``max_length`` must be a power of two.

    There is no shuffle: sequence ids come from the partition and the row in it.
    """
    if max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    ship_package(docs.sparkSession)
    ids = docs.select(F.col(id_col).alias("doc"), _token_ids(path, end_id)(text_col).alias("ids"))
    n = F.shiftright(F.octet_length("ids"), 2).cast("long")
    cut = F.transform(binary_pieces(n, max_length), lambda p: F.struct(
        p["start"].alias("start"), p["length"].alias("length"),
        F.substring("ids", (p["start"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int")).alias("token_ids")))
    pieces = (ids.select("doc", n.alias("doc_tokens"), cut.alias("pieces"))
              .select("doc", "doc_tokens", F.explode("pieces").alias("piece")))
    bucket = F.log2("piece.length").cast("long")
    return pieces.select(
        F.col("doc").alias(id_col), "piece.start", "piece.length", "piece.token_ids", "doc_tokens",
        (F.shiftleft(bucket, BUCKET_SHIFT) + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))


def write_buckets(packed: DataFrame, path: str) -> None:
    """Store packed sequences with one folder for each length, which training reads by itself."""
    packed.write.partitionBy("length").parquet(path)
