"""Record parsers for the feeds: event lines, access-log lines, rating lines and JSON envelopes.

Each parser is a set of built-in column expressions (split, regexp, try_cast), so it runs inside
whole-stage codegen on batch and streaming frames alike.  Bad input never raises: every parser
adds ``is_valid`` and leaves the parsed fields null on invalid rows, and :func:`split_valid`
separates the reject rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.timefmt import parse_utc_datetime, utc_text


def _once(value: Column, fields: Callable[[Column], dict[str, Column]]) -> Column:
    """The columns that ``fields`` makes of a value.  However often they refer to it, Spark works it
    out once a row: as an element of an array, it cannot be copied into each of them."""
    return F.inline(F.transform(F.array(value), lambda v: F.struct(*[c.alias(name) for name, c in fields(v).items()])))


# ---------------------------------------------------------------------------------------------
# Event lines: "yyyy-MM-dd HH:mm:ss[.ffffff];eventN"


def _event_parts(parts: Column) -> dict[str, Column]:
    """``dt`` and ``event`` of a line split at every semicolon.

    The first field must be exactly a calendar time with an optional 1-6 digit fraction, the second
    (CR and LF removed, nothing else changed) is the event name.  Further fields are ignored.
    """
    return {"dt": F.when(F.size(parts) >= 2, parse_utc_datetime(F.get(parts, 0))), "event": F.translate(F.get(parts, 1), "\r\n", "")}


def parse_event_lines(df: DataFrame, line_col: str = "line",
                      keep: tuple[str, ...] = ("feed_offset", "source", "arrived_at")) -> DataFrame:
    parsed = df.select(*keep, _once(F.split(F.col(line_col), ";", -1), _event_parts))
    valid = F.col("dt").isNotNull()
    return parsed.select(*keep, "dt", F.when(valid, F.col("event")).alias("event"), valid.alias("is_valid"))


# ---------------------------------------------------------------------------------------------
# Access-log lines: IP - [time] "PATH" STATUS BYTES "AGENT"

_WS = r"[\s\x{1c}-\x{1f}]+"


def access_log_pattern(allow_root_path: bool = True) -> str:
    """The access-log pattern, unanchored: the leftmost match wins and the free-text date and
    agent are greedy.  ``(?d)`` makes LF the only line break, so ``.`` stops there; ``(?U)``
    gives Unicode whitespace while digits stay ASCII through explicit ``[0-9]``."""
    path_tail = "*" if allow_root_path else "+"
    return ("(?dU)"
            r"([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})" + _WS + "-" + _WS +
            r"\[(.*)\]" + _WS +
            r'"(/[/.a-zA-Z0-9-]' + path_tail + ')"' + _WS +
            "([0-9]{3})" + _WS + "([0-9]+)" + _WS + '"(.*)"')


LOG_FIELDS = ("ip", "date", "path", "status", "bytes_sent", "agent")


def _log_groups(line: Column, allow_root_path: bool) -> Column:
    """All groups from one match: the whole line is replaced by them, one on each row, as no group
    can hold a line feed.  A line that does not match leaves all of them empty."""
    whole = r"\A(?:(?s:.*?)" + access_log_pattern(allow_root_path) + r"(?s:.*)|(?s:.*))\z"
    return F.split(F.regexp_replace(line, whole, "$1\n$2\n$3\n$4\n$5\n$6"), "\n", -1)


def _log_fields(groups: Column) -> dict[str, Column]:
    valid = F.coalesce(F.get(groups, 0) != "", F.lit(False))
    fields = {name: F.when(valid, F.get(groups, i)) for i, name in enumerate(LOG_FIELDS)}
    return fields | {"status": fields["status"].try_cast("int"), "bytes_sent": fields["bytes_sent"].try_cast("bigint"), "is_valid": valid}


def parse_access_logs(df: DataFrame, line_col: str = "line", allow_root_path: bool = True,
                      keep: tuple[str, ...] = ("feed_offset", "source", "arrived_at")) -> DataFrame:
    return df.select(*keep, _once(_log_groups(F.col(line_col), allow_root_path), _log_fields))


# ---------------------------------------------------------------------------------------------
# Rating lines: "user:movie:rating"

_TRIM_WS = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _TRIM_WS, "")


def rating_fields(line: Column, stamp: Column) -> dict[str, Column]:
    """Typed fields of a ``user:movie:rating`` line; ``stamp`` is the time the message was
    read, rendered as ``yyyy-MM-dd HH:mm:ss.ffffff`` UTC."""
    parts = F.split(line, ":", -1)
    user_t, movie_t, rating_t = (_strip(F.get(parts, i)) for i in range(3))
    user = user_t.try_cast("int")
    movie = movie_t.try_cast("int")
    rating = rating_t.try_cast("float")
    valid = F.coalesce(
        (F.size(parts) >= 3)
        & user_t.rlike(r"^[+-]?[0-9]+$") & user.isNotNull()
        & movie_t.rlike(r"^[+-]?[0-9]+$") & movie.isNotNull()
        & rating_t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$") & rating.isNotNull(),
        F.lit(False))
    return {
        "user_id": F.when(valid, user),
        "movie_id": F.when(valid, movie),
        "rating": F.when(valid, rating),
        "rated_at": utc_text(stamp),
        "is_valid": valid,
    }


def parse_rating_lines(df: DataFrame, line_col: str = "line", stamp_col: str = "arrived_at",
                       keep: tuple[str, ...] = ("feed_offset", "arrived_at")) -> DataFrame:
    fields = rating_fields(F.col(line_col), F.col(stamp_col))
    return df.select(*keep, *[c.alias(n) for n, c in fields.items()])


# ---------------------------------------------------------------------------------------------
# Envelopes: {"value": LINE, "timestamp": "...", "id": UUID}

def _envelope_fields(records: Column) -> dict[str, Column]:
    """``value``, ``timestamp`` and ``id`` of the only record, null unless it has them as text."""
    alone = F.try_variant_get(records, "$[1]", "variant").isNull()

    def text(name: str) -> Column:
        is_text = F.schema_of_variant(F.try_variant_get(records, f"$[0].{name}", "variant")) == "STRING"
        return F.when(alone & is_text, F.try_variant_get(records, f"$[0].{name}", "string"))

    return {f"_{name}": text(name) for name in ("value", "timestamp", "id")}


def _decoded(data: Column) -> Column:
    # Spark ignores text after the first JSON value; in brackets it is an error.
    whole = F.rtrim(F.translate(data, "\r\n\t", "   ")).endswith("}")
    return _once(F.when(whole, F.try_parse_json(F.concat(F.lit("["), data, F.lit("]")))), _envelope_fields)


def parse_event_envelopes(df: DataFrame,
                          keep: tuple[str, ...] = ("shard_id", "seq_no", "arrived_at")) -> DataFrame:
    """Event-feed envelopes -> (id, dt, event, produced_at, is_valid)."""
    decoded = df.select(*keep, _decoded(F.col("data")))
    record = F.struct(F.split("_value", ";", -1).alias("parts"), "_timestamp")
    parsed = decoded.select(*keep, "_id", _once(record, lambda r: _event_parts(r["parts"]) | {"produced_at": parse_utc_datetime(r["_timestamp"])}))
    valid = F.col("dt").isNotNull() & F.col("produced_at").isNotNull()
    return parsed.select(*keep, F.col("_id").alias("id"), *[F.when(valid, F.col(c)).alias(c) for c in ("dt", "event", "produced_at")],
                         valid.alias("is_valid"))


def parse_log_envelopes(df: DataFrame, allow_root_path: bool = True,
                        keep: tuple[str, ...] = ("shard_id", "seq_no", "arrived_at",
                                                 "partition_key")) -> DataFrame:
    """Log-feed envelopes -> the access-log fields of the carried line, plus ``is_valid``."""
    decoded = df.select(*keep, _decoded(F.col("data")))
    return decoded.select(*keep, _once(_log_groups(F.col("_value"), allow_root_path), _log_fields))


# ---------------------------------------------------------------------------------------------


def split_valid(parsed: DataFrame, flag: str = "is_valid") -> tuple[DataFrame, DataFrame]:
    """(valid rows, reject rows) of a parsed frame; works on streams too."""
    return parsed.where(F.col(flag)), parsed.where(~F.col(flag))
