"""Record parsers and relational building blocks on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.catalog import catalog_id, rating_time
from tessera.functions.records import (_decoded, parse_access_logs, parse_event_envelopes, parse_event_lines,
                                       parse_log_envelopes, parse_rating_lines)
from tessera.operators.relational import key_value, ordered_concat
from tessera.plans import feeds
from tests.conftest import assert_same, duckdb_rows

STAMP = dt.datetime(2026, 6, 1, 12, 0, 0)


def _lines(spark, lines, extra="source int"):
    rows = [(i, 1, STAMP, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, f"feed_offset long, {extra}, arrived_at timestamp, line string")


def test_event_lines(spark):
    lines = ["2026-06-01 10:00:00.123456;event1", "2026-06-01 10:00:00;event2\r\n",
             "2026-06-01 10:00:00.5;EVENT3;extra", "2026-06-01 10:00:00: event4",
             "2026-02-30 10:00:00;event5", "event6", "", " 2026-06-01 10:00:00;event7",
             "2026-06-01 10:00:00; event8 "]
    got = parse_event_lines(_lines(spark, lines)).orderBy("feed_offset").collect()
    assert [r.is_valid for r in got] == [True, True, True, False, False, False, False, False, True]
    assert [r.event for r in got] == ["event1", "event2", "EVENT3", None, None, None, None, None, " event8 "]
    assert got[0].dt == dt.datetime(2026, 6, 1, 10, 0, 0, 123456)
    assert got[2].dt == dt.datetime(2026, 6, 1, 10, 0, 0, 500000)


def test_access_log_paths(spark):
    base = '10.0.0.1 - [2026-06-01 10:00:00] "{}" 200 512 "agent/1"'
    lines = [base.format("/"), base.format("/home"), base.format("/a_b"), "not a log line",
             '2001:db8::1 - [x] "/a" 200 1 "b"', '10.0.0.1 - [x] "/a" 200 - "b"',
             'x 1234.5.6.7 - [a] [b] "/p" 404 99 "c" d "e"\n"tail"']
    strict = parse_access_logs(_lines(spark, lines), allow_root_path=False).orderBy("feed_offset").collect()
    loose = parse_access_logs(_lines(spark, lines)).orderBy("feed_offset").collect()
    assert [r.is_valid for r in strict][:3] == [False, True, False]
    assert [r.is_valid for r in loose] == [True, True, False, False, False, False, True]
    last = loose[-1]
    # Leftmost match, greedy date and agent, stopping at the line break.
    assert (last.ip, last.date, last.path, last.status, last.bytes_sent, last.agent) == \
        ("234.5.6.7", "a] [b", "/p", 404, 99, 'c" d "e')


def test_rating_lines(spark):
    lines = ["120:50:4", " 12 : 5 : 4.5\r", "1:2", "1:2:3:4", "a:b:c", "", "99999999999:1:1",
             "+5:-3:-1.5", "1:2:4.", "1:2:.5"]
    got = parse_rating_lines(_lines(spark, lines, "source int")).orderBy("feed_offset").collect()
    assert [r.is_valid for r in got] == [True, True, False, True, False, False, False, True, False, False]
    assert (got[1].user_id, got[1].movie_id, got[1].rating) == (12, 5, 4.5)
    assert (got[7].user_id, got[7].movie_id, got[7].rating) == (5, -3, -1.5)
    assert got[0].rated_at == "2026-06-01 12:00:00.000000"


def test_envelopes(spark):
    # Made-up envelopes for the test, including damaged ones.
    good = '{"value": "2026-06-01 10:00:00.1;event1\\n", "timestamp": "2026-06-01 10:00:01", "id": "u1"}'
    rows = [good,
            '{"value": "2026-06-01 10:00:00;event2", "timestamp": "2026-06-01 10:00:01.25", "id": "u2", "producer": "p"}',
            '{\n  "id": "u3",\n  "value": "2026-06-01 10:00:00;event3",\n  "timestamp": "2026-06-01 10:00:01"\n}',
            '{"value": "2026-06-01 10:00:00;event4", "timestamp": "2026-06-0',
            '{"value": null, "timestamp": "2026-06-01 10:00:01", "id": "u5"}',
            '{"timestamp": "2026-06-01 10:00:01", "id": "u6"}',
            '[1, 2]']
    df = spark.createDataFrame([("s", str(i), STAMP, "k", d) for i, d in enumerate(rows)],
                               "shard_id string, seq_no string, arrived_at timestamp, partition_key string, data string")
    got = parse_event_envelopes(df).orderBy(F.col("seq_no").cast("int")).collect()
    assert [r.is_valid for r in got] == [True, True, True, False, False, False, False]
    assert [r.id for r in got] == ["u1", "u2", "u3", None, "u5", "u6", None]
    assert got[0].event == "event1" and got[1].produced_at == dt.datetime(2026, 6, 1, 10, 0, 1, 250000)
    log = '{"value": "10.0.0.1 - [t] \\"/\\" 200 5 \\"a\\"", "timestamp": "2026-06-01 10:00:01", "id": "x"}'
    df2 = spark.createDataFrame([("s", "1", STAMP, "a", log), ("s", "2", STAMP, "a", "{bad")],
                                "shard_id string, seq_no string, arrived_at timestamp, partition_key string, data string")
    got2 = parse_log_envelopes(df2).orderBy("seq_no").collect()
    assert [r.is_valid for r in got2] == [True, False] and got2[0].path == "/"


@pytest.mark.parametrize("job,sql,table", [
    (feeds.rating_lines_parse, feeds.RATING_LINES_PARSE_SQL, "rating_lines"),
    (feeds.user_rating_trail, feeds.USER_RATING_TRAIL_SQL, "rating_lines"),
])
def test_feed_jobs_match_duckdb_sql(spark, sf001, job, sql, table):
    assert_same(job(spark, sf001), duckdb_rows(sf001, sql, [table]))


def test_key_value_joins_with_null_and_repeated_keys(spark):
    left = spark.createDataFrame([("x", 1), ("x", 2), ("x", 3), ("y", 4), (None, 5)], "key string, value long")
    right = spark.createDataFrame([("x", 10), ("x", 20), (None, 30), ("z", 40)], "key string, value long")
    counts = [left.join(right, "key", how).count() for how in ("inner", "left", "right", "full")]
    assert counts == [6, 8, 8, 10]  # null keys match nothing
    kept = key_value(left.where("value = 4"), "key").first()
    assert kept.key == "y" and kept.value.value == 4


def test_envelopes_hold_one_object_with_text_fields(spark):
    good = '{"value": "v", "timestamp": "t", "id": "7"}'
    lines = [good, good + " more", good + good, "[1]", '{"value": "v", "timestamp": "t", "id": 7}', "{", "", None, good + "\n"]
    df = spark.createDataFrame([(k, x) for k, x in enumerate(lines)], "k int, data string")
    rows = df.select("k", _decoded(F.col("data"))).orderBy("k").collect()
    assert [r._value for r in rows] == ["v", None, None, None, "v", None, None, None, "v"]
    assert [r._id for r in rows] == ["7", None, None, None, None, None, None, None, "7"]


def test_a_line_feed_makes_ids_and_times_invalid(spark):
    df = spark.createDataFrame([("12\n",), ("-9223372036854775808",), ("2026-06-01 10:00:00.123456\n",), ("12",)], "t string")
    rows = df.select(catalog_id(F.col("t")).alias("id"), rating_time(F.col("t")).isNotNull().alias("time")).collect()
    assert [tuple(r) for r in rows] == [(None, False), (None, False), (None, False), (12, True)]


def test_ordered_concat_spans_buckets(spark):
    rows = [(1, t, i, m) for i, (t, m) in enumerate([(5, 10), (1, 11), (1, 12), (30, 13), (2, 14)])]
    df = spark.createDataFrame(rows, "u int, t int, off int, m int")
    out = ordered_concat(df, ["u"], F.col("m"), ["t", "off"], F.floor(F.col("t") / 10), ",", "movies").first()
    assert (out.movies, out.n) == ("11,12,14,10,13", 5)


def test_access_log_parser_matches_python_re(spark):
    import random
    import re

    ws = r"[\s\x1c-\x1f]+"
    pattern = re.compile(r"([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})" + ws + "-" + ws + r"\[(.*)\]"
                         + ws + r'"(/[/.a-zA-Z0-9-]*)"' + ws + "([0-9]{3})" + ws + "([0-9]+)" + ws + '"(.*)"')
    rng = random.Random(11)
    base = ['10.0.{}.{} - [2026-06-01 10:00:{:02d}] "/p{}" {} {} "agent/{}"'.format(
        rng.randint(0, 300), rng.randint(0, 9), rng.randint(0, 59), rng.choice(["", "/x", "_y", "?q", " s"]),
        rng.choice([200, 404, 5000]), rng.randint(0, 99999), rng.randint(0, 3)) for _ in range(300)]
    noise = [" ", "\t", "\u3000", "]", "[", '"', "\n", "\r", "-", "\u00e9", "1234."]
    lines = []
    for line in base:
        chars = list(line)
        for _ in range(rng.randint(0, 3)):
            chars.insert(rng.randint(0, len(chars)), rng.choice(noise))
        lines.append("".join(chars))
    got = parse_access_logs(_lines(spark, lines)).orderBy("feed_offset").collect()
    for row, line in zip(got, lines):
        m = pattern.search(line)
        assert row.is_valid == (m is not None), line
        if m:
            assert (row.ip, row.date, row.path, row.status, row.bytes_sent, row.agent) == \
                (m.group(1), m.group(2), m.group(3), int(m.group(4)), int(m.group(5)), m.group(6)), line


def _python_rating(line: str):
    parts = line.split(":")
    if len(parts) < 3:
        return None
    u, m, r = (p.strip() for p in parts[:3])
    import re

    if not (re.fullmatch(r"[+-]?[0-9]+", u) and re.fullmatch(r"[+-]?[0-9]+", m)
            and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", r)):
        return None
    if not all(-2**31 <= int(x) < 2**31 for x in (u, m)):
        return None
    return int(u), int(m), float(r)


def _python_event(line: str):
    import re

    parts = line.split(";")
    if len(parts) < 2 or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", parts[0]):
        return None
    stamp = parts[0] if "." in parts[0] else parts[0] + ".0"
    try:
        when = dt.datetime.strptime(stamp, "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None
    return when, parts[1].replace("\r", "").replace("\n", "")


def test_rating_and_event_parsers_match_python(spark):
    import random

    rng = random.Random(5)
    pieces = ["1", "42", "-7", "+3", " 5 ", "4.5", "4.", ".5", "x", "", "99999999999", "2147483647",
              "2147483648", "\r", "3\r"]
    ratings = [":".join(rng.choice(pieces) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    got = parse_rating_lines(_lines(spark, ratings)).orderBy("feed_offset").collect()
    for row, line in zip(got, ratings):
        want = _python_rating(line)
        assert row.is_valid == (want is not None), line
        if want:
            assert (row.user_id, row.movie_id) == want[:2] and abs(row.rating - want[2]) <= 1e-6 * max(1, abs(want[2]))

    stamps = ["2026-06-01 10:00:00", "2026-06-01 10:00:00.5", "2026-02-29 10:00:00", "2024-02-29 23:59:59.999999",
              "2026-13-01 00:00:00", "2026-06-31 00:00:00", "2026-06-01 24:00:00", " 2026-06-01 10:00:00",
              "2026-06-01T10:00:00", "2026-06-01 10:00:00.1234567"]
    names = ["event1", " EVENT2 ", "", "e\r\n", "a;b"]
    events = [rng.choice(stamps) + rng.choice([";", ":", ""]) + rng.choice(names) for _ in range(400)]
    got = parse_event_lines(_lines(spark, events)).orderBy("feed_offset").collect()
    for row, line in zip(got, events):
        want = _python_event(line)
        assert row.is_valid == (want is not None), line
        if want:
            assert (row.dt, row.event) == want, line
