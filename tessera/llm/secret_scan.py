"""Secrets in texts: known forms, and strings whose characters look random.

Known forms are assignments to names such as ``token``, access keys and long hexadecimal
strings.  Beside them, every long run of a character class is a candidate.  A window slides
over it while counts of its characters are kept up to date: each step adds one character,
removes one and changes the entropy's sum by their two terms.  Known forms and what is on the
allow list (identifiers, checksums, placeholders) are blanked out first, so that what a
separator joins to them is still looked at.

Everything is a column expression, so the scan stays inside the JVM and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 6
# Written with their least length, these two match what a plain run of 20 or 24 and more does.
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
# Quick tests that every match passes: an assigned value, and a run as long as the shortest key.
ASSIGNED = r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""
LONG_RUN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20}"
BASE_KINDS = ("assign", "access", "hex")

WINDOW = 20
# Character class: its characters, kinds of which a candidate must hold each, and the least bits a character.
CLASSES = {
    "entropy_hex": ("0123456789abcdefABCDEF", ("[0-9]", "[A-Fa-f]"), 3.0),
    "entropy_base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", ("[a-z]", "[A-Z]", "[0-9]"), 3.7),
}
# Long strings are scanned in blocks of characters, long lists of matches worked off in groups.
BLOCK_CHARS = 2048
GROUP = 256
# The counts of a window's characters are kept in bits of a few numbers.
COUNT_BITS = 5
COUNTS_PER_NUMBER = 12
# Stretches that are no secrets: UUIDs, integrity checksums, the secret key that AWS documents as
# an example, and words that hold a placeholder.
ALLOWED = "|".join((
    "(?<![0-9A-Za-z])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9A-Za-z])",
    "(?<![0-9A-Za-z])sha(?:256-[A-Za-z0-9+/_-]{43}|384-[A-Za-z0-9+/_-]{64}|512-[A-Za-z0-9+/_-]{86})(?![A-Za-z0-9+])=*",
    "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
    "(?<![A-Za-z0-9+])[A-Za-z0-9+]*?(?i:example|sample|placeholder|changeme|dummy)[A-Za-z0-9+]*+"))
KINDS = (*BASE_KINDS, *CLASSES)

_PARTS = "array<struct<gap:int,value:string>>"
_FOUND = "array<struct<start:int,end:int,value:string>>"
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is referred to."""
    return F.transform(F.array(value), use)[0]


def _groups(items: Column, kind: str, advance: Callable[[Column, Column], Column]) -> Column:
    """Items in groups, each as ``(at, items)``, where ``at`` is what ``advance(at, group)`` makes of the
    groups before, from 0.  A running list is copied whenever it grows, so it must stay short."""
    def pieces(every: Column) -> Column:
        last = F.floor((F.greatest(F.size(every), F.lit(1)) - 1) / GROUP).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(every, k * GROUP + 1, F.lit(GROUP)))

    groups = f"array<struct<at:int,items:{kind}>>"

    def step(state: Column, group: Column) -> Column:
        one = F.array(F.struct(state["at"].alias("at"), group.alias("items")))
        return F.struct(advance(state["at"], group).alias("at"), F.concat(state["groups"], one).cast(groups).alias("groups"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(groups).alias("groups"))
    return F.aggregate(_let(items, pieces), begin, step, lambda s: s["groups"])


def _matches(text: Column, pattern: str, quick: str = LONG_RUN) -> Column:
    """Start, end and text of all matches, leftmost first, in texts that match ``quick``.  Spark returns the matches and the
    text between them; their running lengths give the positions."""
    between = F.transform(F.split(text, pattern, -1), F.length)
    parts = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")).cast(_PARTS)

    def end_of(at: Column, group: Column) -> Column:
        return F.aggregate(group, at, lambda end, part: end + part["gap"] + F.coalesce(F.length(part["value"]), F.lit(0)))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        one = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        return F.struct(end.alias("at"), F.concat(state["found"], one).cast(_FOUND).alias("found"))

    placed = F.flatten(F.transform(_groups(parts, _PARTS, end_of), lambda g: F.aggregate(
        g["items"], F.struct(g["at"].alias("at"), F.array().cast(_FOUND).alias("found")), step, lambda s: s["found"])))
    found = F.filter(placed, lambda m: m["value"].isNotNull())
    return F.when(text.rlike(quick) & text.rlike(pattern), found).otherwise(F.array().cast(_FOUND))


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))).cast(_SPANS)


def _slide(codes: Column, alphabet: str, least: float, window: int) -> Column:
    """``(first, last)`` for one block of character codes: each step adds a character to the counts,
    or takes one out once the window has passed it."""
    numbers = -(-len(alphabet) // COUNTS_PER_NUMBER)
    steps = F.flatten(F.transform(codes, lambda code, i: F.array(
        F.struct((i + 1).alias("at"), code.alias("code"), F.lit(1).alias("change")),
        F.struct((i + 1).alias("at"), F.when(i >= window, F.get(codes, i - window)).otherwise(F.lit(0)).alias("code"), F.lit(-1).alias("change")))))

    terms = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)))

    def slide(state: Column, step: Column) -> Column:
        place = step["code"] - 1
        number, bits = F.floor(place / COUNTS_PER_NUMBER), F.pmod(place, F.lit(COUNTS_PER_NUMBER)) * COUNT_BITS
        held = reduce(lambda other, k: F.when(number == k, state[f"n{k}"]).otherwise(other), range(numbers), F.lit(0).cast("long"))
        n = F.call_function("shiftright", held, bits).bitwiseAND((1 << COUNT_BITS) - 1).cast("int")
        changed = _let(F.struct(n.alias("n"), number.alias("number"), F.call_function("shiftleft", step["change"].cast("long"), bits).alias("by")), lambda x: F.struct(
            *(F.when(x["number"] == k, state[f"n{k}"] + x["by"]).otherwise(state[f"n{k}"]).alias(f"n{k}") for k in range(numbers)),
            (state["total"] + F.get(terms, x["n"] + step["change"]) - F.get(terms, x["n"])).alias("total")))
        moved = F.when(step["code"] > 0, changed).otherwise(F.struct(*(state[f].alias(f) for f in (*(f"n{k}" for k in range(numbers)), "total"))))

        def noted(now: Column) -> Column:
            high = (step["change"] < 0) & (step["at"] >= window) & (math.log2(window) - now["total"] / window >= least)
            return F.struct(*(now[f].alias(f) for f in (*(f"n{k}" for k in range(numbers)), "total")),
                            F.when(high & (state["last"] == 0), step["at"] - window).otherwise(state["first"]).alias("first"),
                            F.when(high, step["at"]).otherwise(state["last"]).alias("last"))

        return _let(moved, noted)

    begin = F.struct(*(F.lit(0).cast("long").alias(f"n{k}") for k in range(numbers)), F.lit(0.0).alias("total"),
                     F.lit(0).alias("first"), F.lit(0).alias("last"))
    return F.aggregate(steps, begin, slide, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def random_part(value: Column, alphabet: str, least: float, window: int = WINDOW) -> Column:
    """First start and last end of the windows of ``value`` with an entropy of ``least`` bits
    or more, as a struct ``(first, last)``; ``last`` is 0 if there is none.  Blocks of a long value
    overlap, so that every window lies in one."""
    last_block = F.floor(F.greatest(F.length(value) - window, F.lit(0)) / BLOCK_CHARS).cast("int")

    def scanned(block: Column) -> Column:
        own = F.split(F.substring(value, block * BLOCK_CHARS + 1, F.lit(BLOCK_CHARS + window - 1)), "")
        codes = F.transform(own, lambda c: F.when(c != "", F.instr(F.lit(alphabet), c)).otherwise(F.lit(0)))
        return F.transform(F.transform(F.array(codes), lambda x: _slide(x, alphabet, least, window)), lambda p: F.struct(
            (p["first"] + block * BLOCK_CHARS).alias("first"), F.when(p["last"] > 0, p["last"] + block * BLOCK_CHARS).otherwise(F.lit(0)).alias("last")))[0]

    found = F.filter(F.transform(F.sequence(F.lit(0), last_block), scanned), lambda p: p["last"] > 0)
    return _let(found, lambda x: F.struct(F.coalesce(F.get(x, F.lit(0))["first"], F.lit(0)).alias("first"),
                                          F.coalesce(F.get(x, F.size(x) - 1)["last"], F.lit(0)).alias("last")))


def _random_spans(text: Column, kind: str) -> Column:
    alphabet, needed, least = CLASSES[kind]
    found = F.filter(_matches(text, f"[{alphabet}]{{{WINDOW},}}"), lambda m: reduce(Column.__and__, (m["value"].rlike(x) for x in needed)))
    parts = F.transform(found, lambda m: F.struct(m["start"].alias("start"), random_part(m["value"], alphabet, least).alias("part")))
    return _spans(F.transform(F.filter(parts, lambda p: p["part"]["last"] > 0), lambda p: F.struct(
        (p["start"] + p["part"]["first"]).alias("start"), (p["start"] + p["part"]["last"]).alias("end"))), kind)


def find_secrets(docs: DataFrame, text_col: str = "text", to: str = "secrets") -> DataFrame:
    """Add all secrets of a text: an array of ``(start, rank, end, kind)``, by start and kind.

    Positions count code points from 0; ``end`` is exclusive.  Matches of one kind do not
    overlap.  Random-looking strings are looked for in what the other kinds leave of a text.
    Null and empty texts have an empty array.  A column already called ``to`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = F.filter(_matches(text, ASSIGNMENT, ASSIGNED), lambda m: F.length(F.regexp_extract(m["value"], ASSIGNMENT, 2)) >= ASSIGNED_CHARS)
    base = F.concat(_spans(assigned, "assign"), _spans(_matches(text, ACCESS_KEY), "access"), _spans(_matches(text, HEX), "hex"))
    found, rest = docs.withColumn(to, base), "\0rest"
    allowed = _spans(_matches(text, ALLOWED), BASE_KINDS[0])
    found = found.withColumn(rest, F.when(text.rlike(LONG_RUN), blank(text, F.array_sort(F.concat(to, allowed)))))
    for kind in CLASSES:
        found = found.withColumn(kind_col := f"\0{kind}", _random_spans(F.coalesce(rest, F.lit("")), kind))
        found = found.withColumn(rest, blank(F.col(rest), F.col(kind_col))).withColumn(to, F.concat(to, kind_col)).drop(kind_col)
    found = found.drop(rest)
    return found.withColumn(to, F.array_sort(to))


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _replaced(text: Column, spans: Column, put: Callable[[Column, Column], Column]) -> Column:
    """The text with ``put(at, span)`` in place of each span, where ``at`` is the end of those before.

    Finding a position takes longer the further on it is, so each group of spans works on its own
    stretch of the text."""
    def end_of(at: Column, group: Column) -> Column:
        return F.aggregate(group, at, lambda end, span: F.greatest(end, span["end"]))

    def filled(group: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            kept = F.substring(group["text"], state["at"] - group["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], kept, put(state["at"], span)).alias("out"))

        return F.aggregate(group["items"], F.struct(group["at"].alias("at"), F.lit("").alias("out")), step, lambda s: s["out"])

    def cut(both: Column) -> Column:
        groups = F.transform(_groups(both["spans"], _SPANS, end_of), lambda g: F.struct(
            g["at"].alias("at"), g["items"].alias("items"), F.substring(both["text"], g["at"] + 1, end_of(g["at"], g["items"]) - g["at"]).alias("text")))
        rest = F.substring(both["text"], end_of(F.lit(0), both["spans"]) + 1, F.length(both["text"]))
        return F.when(F.size(both["spans"]) > 0, F.concat(F.array_join(F.transform(groups, filled), ""), rest)).otherwise(both["text"])

    return _let(F.struct(text.alias("text"), spans.alias("spans")), cut)


def blank(text: Column, spans: Column) -> Column:
    """The text with spaces in place of all characters covered by spans."""
    return _replaced(text, spans, lambda at, span: F.repeat(F.lit(" "), F.greatest(span["end"] - F.greatest(at, span["start"]), F.lit(0))))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every stretch covered by spans replaced by ``mark``; null stays null."""
    return _replaced(text, spans, lambda at, span: F.when(span["start"] >= at, F.lit(mark)).otherwise(F.lit("")))
