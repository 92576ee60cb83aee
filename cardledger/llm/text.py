"""Column helpers shared by the text operators (JVM expressions only)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def texts(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns with ``text`` last; a null text reads as empty."""
    return docs.select(*columns, F.coalesce(F.col("text"), F.lit("")).alias("text"))


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


#: Arrays that grow item by item are copied for each, so they grow in blocks.
BLOCK = 256


def blocks(n: Column) -> Column:
    """Numbers of the blocks that ``n`` items (at least one) fill."""
    return F.sequence(F.lit(0), F.floor((n - 1) / BLOCK).cast("int"))


def running(items: Column, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step`` makes of ``zero`` and all items up to each one."""

    def scan(x: Column) -> Column:
        block = lambda k: F.slice(x, k * BLOCK + 1, F.lit(BLOCK))
        last = lambda found: F.element_at(found, -1)
        starts = F.aggregate(blocks(F.size(x)), F.array(zero), lambda found, k: F.concat(found, F.array(F.aggregate(block(k), last(found), step))))
        within = lambda start, k: F.aggregate(block(k), F.array(start), lambda found, i: F.concat(found, F.array(step(last(found), i))))
        return let(starts, lambda s: F.flatten(F.transform(blocks(F.size(x)), lambda k: F.slice(within(F.get(s, k), k), F.lit(2), F.lit(BLOCK)))))

    return let(items, lambda x: F.when(F.size(x) > 0, scan(x)).otherwise(F.slice(F.array(zero), 1, 0)))


#: How much of the text before a match is kept with it.
BEFORE = 40


def located(text: Column, pattern: str, found: Column) -> Column:
    """``found`` (from ``matches``) with code-point positions, as an array of
    ``(start, end, match, before)``; the text between two matches is what ``split``
    leaves, so its length gives the distance between them, and its end is what
    stands ``before`` the match."""
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(
        F.slice(gaps, F.lit(1), F.size(found)),
        found,
        lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match"), F.right(gap, F.lit(BEFORE)).alias("before")),
    )

    def place(x: Column) -> Column:
        ends = running(x, F.lit(0), lambda at, s: at + s["gap"] + F.length(s["match"]))
        span = lambda s, end: F.struct(
            (end - F.length(s["match"])).alias("start"), end.alias("end"), s["match"].alias("match"), s["before"].alias("before")
        )
        return F.zip_with(x, ends, span)

    return let(steps, place)


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``; both have ``start`` and
    ``end``, and no span is empty."""
    mark = lambda s, i: F.struct(s["start"].alias("start"), s["end"].alias("end"), i.alias("i"))
    # The furthest end of others up to a span, and the next start of others from it.
    reach = lambda x: running(x, F.lit(0), lambda at, s: F.when(s["i"] < 0, F.greatest(at, s["end"])).otherwise(at))
    after = lambda x: running(F.reverse(x), F.lit(2**31 - 1), lambda at, s: F.when(s["i"] < 0, F.least(at, s["start"])).otherwise(at))

    def free(x: Column) -> Column:
        bounds = F.zip_with(reach(x), F.reverse(after(x)), lambda end, start: F.struct(end.alias("end"), start.alias("start")))
        marked = F.zip_with(x, bounds, lambda s, b: F.when((s["i"] >= 0) & (b["end"] <= s["start"]) & (b["start"] >= s["end"]), s["i"]))
        return F.filter(marked, lambda i: i.isNotNull())

    def kept(a: Column, b: Column) -> Column:
        both = F.array_sort(F.concat(F.transform(a, mark), F.transform(b, lambda s: mark(s, F.lit(-1)))))
        return F.transform(let(both, free), lambda i: F.get(a, i))

    pair = F.struct(spans.alias("a"), others.alias("b"))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(let(pair, lambda p: kept(p["a"], p["b"])))


def replaced(text: Column, spans: Column, name: Callable[[Column], Column]) -> Column:
    """``text`` with ``name(span)`` for each span; ``spans`` are in order.  Where
    some overlap, the first one names the joint stretch."""

    def join(x: Column, ends: Column) -> Column:
        end = lambda i: F.coalesce(F.when(i >= 0, F.get(ends, i)), F.lit(0))

        def piece(block: Column, i: Column) -> Column:
            at, start = end(i - 1), F.get(x, i)["start"]
            gap = F.substring(block["text"], at - block["at"] + 1, F.greatest(start - at, F.lit(0)))
            return F.when(start >= at, F.concat(gap, name(F.get(x, i)))).otherwise("")

        def pieces(k: Column) -> Column:
            first, last = k * BLOCK, F.least((k + 1) * BLOCK, F.size(x)) - 1
            at = end(first - 1)
            block = F.struct(at.alias("at"), F.substring(text, at + 1, end(last) - at).alias("text"))
            return let(block, lambda b: F.array_join(F.transform(F.sequence(first, last), lambda i: piece(b, i)), ""))

        rest = F.substring(text, end(F.size(x) - 1) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(blocks(F.size(x)), pieces), ""), rest)

    ends = lambda x: running(x, F.lit(0), lambda at, s: F.greatest(at, s["end"]))
    return let(spans, lambda x: F.when(F.size(x) == 0, text).otherwise(let(ends(x), lambda e: join(x, e))))
