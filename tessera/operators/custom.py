"""Caller-supplied Python functions as Spark operators.

Built-in expressions stay the fast path; these operators are for logic a caller writes in
Python.  Values cross to Python in Arrow batches (pandas UDFs, ``mapInPandas``,
``applyInPandas``), never one row at a time through pickling.

* :func:`map_rows` / :func:`filter_rows` -- a function of one row's values as a mapper or a
  predicate;
* :func:`explode_rows` -- a function returning any number of rows per input row;
* :func:`fold_by_key` -- a fold with zero, step and merge: each task folds its own rows per
  key, and only those partial results are shuffled and merged, so no key's rows are ever held
  together in memory;
* keyed streaming state is in :func:`tessera.streaming.jobs.keyed_state`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tessera.session import ship_package


def map_rows(df: DataFrame, fn: Callable, input_cols: Sequence[str], return_type: str | T.DataType,
             output_col: str) -> DataFrame:
    """Add ``output_col`` = ``fn(*values)`` for each row."""
    ship_package(df.sparkSession)
    @F.pandas_udf(return_type)
    def apply(*series: pd.Series) -> pd.Series:
        return pd.Series([fn(*vals) for vals in zip(*series)], dtype="object")

    return df.withColumn(output_col, apply(*[F.col(c) for c in input_cols]))


def filter_rows(df: DataFrame, predicate: Callable[..., bool], input_cols: Sequence[str]) -> DataFrame:
    """Keep rows for which ``predicate(*values)`` is true."""
    ship_package(df.sparkSession)
    @F.pandas_udf("boolean")
    def keep(*series: pd.Series) -> pd.Series:
        return pd.Series([bool(predicate(*vals)) for vals in zip(*series)], dtype="bool")

    return df.where(keep(*[F.col(c) for c in input_cols]))


def explode_rows(df: DataFrame, fn: Callable[..., Iterable[tuple]], input_cols: Sequence[str],
                 keep_cols: Sequence[str], output_schema: str) -> DataFrame:
    """One output row per tuple that ``fn(*values)`` yields, with ``keep_cols`` copied from the
    input row.  ``output_schema`` names the kept columns followed by the generated ones."""
    ship_package(df.sparkSession)
    names = [f.name for f in T.DataType.fromDDL(output_schema).fields]
    keep, inputs = list(keep_cols), list(input_cols)

    def run(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for pdf in batches:
            out = []
            for kept, vals in zip(pdf[keep].itertuples(index=False, name=None),
                                  pdf[inputs].itertuples(index=False, name=None)):
                for produced in fn(*vals):
                    out.append((*kept, *produced))
            yield pd.DataFrame(out, columns=names)

    return df.select(*dict.fromkeys(keep + inputs)).mapInPandas(run, output_schema)


def fold_by_key(df: DataFrame, key: str, value_col: str, zero: Callable[[], tuple],
                step: Callable[[tuple, object], tuple], merge: Callable[[tuple, tuple], tuple],
                acc_schema: str, max_keys: int = 100_000) -> DataFrame:
    """``(key, *acc)`` per key: ``step`` folds values into an accumulator that starts at
    ``zero()``, ``merge`` combines two accumulators.  ``acc_schema`` types the accumulator's
    fields (e.g. ``"n long, total double"``).

    Memory stays bounded: a task keeps at most ``max_keys`` partial accumulators and emits them
    early when it has more; after the shuffle the partials of each partition are sorted by key
    (Spark's sort spills to disk) and merged one key at a time.  Null is one key.
    """
    ship_package(df.sparkSession)
    acc_type = T.DataType.fromDDL(acc_schema)
    out = T.StructType([df.schema[key], *acc_type.fields])
    types = [(f.name, to_arrow_type(f.dataType)) for f in out.fields]

    def rows(found: Iterable[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, types)], [n for n, _ in types])

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        accs: dict = {}
        for batch in batches:
            for k, v in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                accs[k] = step(accs[k] if k in accs else zero(), v)
            if len(accs) >= max_keys:
                yield rows((k, *a) for k, a in accs.items())
                accs = {}
        if accs:
            yield rows((k, *a) for k, a in accs.items())

    def final(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        # Rows arrive sorted by key, so one accumulator is open at a time.
        current_key, acc, done = None, None, []
        for batch in batches:
            for k, *rest in zip(*(c.to_pylist() for c in batch.columns)):
                if acc is not None and k != current_key:
                    done.append((current_key, *acc))
                    acc = None
                current_key = k
                acc = tuple(rest) if acc is None else merge(acc, tuple(rest))
            if done:
                yield rows(done)
                done = []
        if acc is not None:
            yield rows([(current_key, *acc)])

    # Arrow keeps nulls and large integers as they are, where pandas would turn them into floats.
    partials = df.select(F.col(key), F.col(value_col).alias("folded value")).mapInArrow(partial, out)
    return partials.repartition(key).sortWithinPartitions(key).mapInArrow(final, out)
