"""Timestamp text in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
FOLDER_TIME = "yyyy-MM-dd'T'HH-mm-ss"

# yyyy-MM-dd HH:mm:ss with an optional fraction of 1 to 6 digits, nothing around it.
DATETIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Timestamps count microseconds in 64 bits; seconds beyond this do not fit.
_MAX_UNIX_SECONDS = (2**63 - 1) // 1_000_000


def utc_text(ts: Column, fmt: str = MICROS_FORMAT) -> Column:
    """Render an instant as UTC wall-clock text, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def parse_utc_datetime(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` read as UTC; anything else, or an impossible calendar
    time, gives null and never an error."""
    padded = F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(F.concat(text, F.lit(".000000")))
    local = F.try_to_timestamp(padded, F.lit(MICROS_FORMAT))
    return F.when(text.rlike(DATETIME_TEXT),
                  F.from_utc_timestamp(local, F.current_timezone()))


def parse_unix_seconds(text: Column) -> Column:
    """Optionally signed decimal Unix seconds; out-of-range or non-numeric text gives null."""
    secs = text.try_cast("bigint")
    ok = text.rlike(r"\A[+-]?[0-9]+\z") & secs.between(-_MAX_UNIX_SECONDS, _MAX_UNIX_SECONDS)
    return F.when(ok, F.timestamp_seconds(F.when(ok, secs)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def microseconds(spark: SparkSession, span: str) -> int:
    """The length of a span such as "10 minutes"."""
    return spark.range(1).select(F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {span}"))).first()[0]
