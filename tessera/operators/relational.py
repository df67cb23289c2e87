"""Relational building blocks that need more than one built-in call.

Plain joins, unions, intersections and filters are DataFrame methods and are used directly
(``join(..., 'left_anti')``, ``unionByName``, ``intersect``, ``where``).  What lives here:

* :func:`ordered_concat` -- comma-joined values per group in a given order, built in two levels
  so one huge group is concatenated by many tasks;
* :func:`multiples_of` -- divisibility with the sign rules of floor division;
* :func:`key_value` -- key a record by one of its fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_concat(df: DataFrame, group_cols: Sequence[str], value: Column, order: Sequence[str],
                   bucket: Column, sep: str = ",", out_col: str = "joined") -> DataFrame:
    """``sep``-joined ``value`` per group in ``order``.

    ``bucket`` must be monotone in ``order`` (e.g. the hour of an arrival time): rows are first
    concatenated per (group, bucket) -- many tasks share a hot group -- and the pieces are then
    joined per group in bucket order.  Only the final string of a group, which is the output
    itself, is assembled in one place.  Also returns ``n``, the number of rows per group.
    """
    keys = list(group_cols)
    piece_sort = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order],
                                                      value.cast("string").alias("_v"))))
    pieces = (df.groupBy(*keys, bucket.alias("_b"))
              .agg(F.array_join(F.transform(piece_sort, lambda s: s["_v"]), sep).alias("_piece"),
                   F.count(F.lit(1)).alias("_n")))
    merged = pieces.groupBy(*keys).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_b", "_piece"))),
                                 lambda s: s["_piece"]), sep).alias(out_col),
        F.sum("_n").alias("n"))
    return merged


def multiples_of(value: Column, divisor: int) -> Column:
    """True for multiples of ``divisor``, negatives included (``pmod`` keeps the divisor's sign,
    so -3 is a multiple of 3 and -4 is not)."""
    return F.pmod(value, F.lit(divisor)) == 0


def key_value(df: DataFrame, key: str) -> DataFrame:
    """``(key, value)`` with the whole record as a struct value."""
    return df.select(F.col(key).alias("key"), F.struct(*df.columns).alias("value"))
