"""What was known before each row: figures over earlier rows of the same key.

A busy key is split by day: whole earlier days are added up once, and only the rows of one day
are put in order.  No task orders all rows of a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_earlier(rows: DataFrame, keys: Sequence[str], time: str, figures: dict[str, tuple[Callable, Column]]) -> DataFrame:
    """Add figures over the rows with equal ``keys`` and a smaller ``time``; null where there are none.

    ``figures`` maps a name to ``(F.sum or F.max, value)``: functions that also combine the figures
    of parts.  Rows of the same instant do not see each other.  Keys and times are never null."""
    day, parts = F.to_date(F.timestamp_seconds(F.floor(F.unix_micros(time) / 86_400_000_000) * 86_400)), [*keys, "_day"]
    dated = rows.withColumns({"_day": day, "_at": F.unix_micros(time)})
    days = dated.groupBy(*parts).agg(*[total(value).alias(f"_{name}") for name, (total, value) in figures.items()])
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    past = days.select(*parts, *[total(f"_{name}").over(before).alias(f"_{name}") for name, (total, _) in figures.items()])
    earlier = Window.partitionBy(*parts).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)

    def combined(name: str, total: Callable, value: Column) -> Column:
        old, today = F.col(f"_{name}"), F.col(f"_{name}_today")
        return F.greatest(old, today) if total is F.max else F.coalesce(old + today, old, today)

    return (dated.withColumns({f"_{name}_today": total(value).over(earlier) for name, (total, value) in figures.items()})
            .join(past, parts).select(*rows.columns, *[combined(name, *f).alias(name) for name, f in figures.items()]))
