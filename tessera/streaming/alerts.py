"""Alerts on bursts: several events of one key within a span, raised while the stream runs.

The state of a key is the short list of events that may still count for its next alert.  A timer
clears it once the stream's time has moved past them, so quiet keys take no room.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tessera.functions.timefmt import microseconds
from tessera.session import ship_package

OUTPUT = "key string, position long, at long, first_at long, labels long"


class BurstDetector(StatefulProcessor):
    """Raises an alert when ``least`` events of a key lie within ``span`` microseconds.  An event counts
    for one alert at most.  Each batch is put in order; batches are taken as they come."""

    def __init__(self, least: int, span: int) -> None:
        self.least, self.span = least, span

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.recent = handle.getListState("recent", "at long, label string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(rows).sort_values(["at", "position"])
        recent, alerts = [tuple(r) for r in self.recent.get()], []
        for at, position, label in zip(new["at"].tolist(), new["position"].tolist(), new["label"].tolist()):
            recent = [r for r in recent if r[0] >= at - self.span] + [(at, label)]
            if len(recent) >= self.least:
                alerts.append((key[0], position, at, recent[0][0], len({r[1] for r in recent})))
                recent = []
        if recent:
            self.recent.put(recent)
            self.handle.registerTimer((recent[-1][0] + self.span) // 1000 + 1)
        else:
            self.recent.clear()
        yield pd.DataFrame(alerts, columns=["key", "position", "at", "first_at", "labels"])

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = expiredTimerInfo.getExpiryTimeInMs() * 1000 - self.span
        kept = [tuple(r) for r in self.recent.get() if r[0] > passed]
        if kept:
            self.recent.put(kept)
        else:
            self.recent.clear()
        return iter([])

    def close(self) -> None:
        pass


def bursts(events: DataFrame, key: str, time: str, position: str, label: str, least: int, span: str, disorder: str = "1 day") -> DataFrame:
    """``(key, position, at, first_at, labels)``: an alert for every ``least`` events of a key within
    ``span``, with the number of distinct labels among them.

    Events are ordered by time, then position, within a batch; ``disorder`` is how far behind the
    latest one a batch may still start.  Needs the RocksDB state store."""
    ship_package(events.sparkSession)
    rows = events.withWatermark(time, disorder).select(
        F.col(key).alias("key"), F.col(time), F.unix_micros(time).alias("at"), F.col(position).alias("position"), F.col(label).alias("label"))
    found = rows.groupBy("key").transformWithStateInPandas(BurstDetector(least, microseconds(events.sparkSession, span)), OUTPUT, "append", "EventTime")
    return found.withColumns({c: F.timestamp_micros(c) for c in ("at", "first_at")})
