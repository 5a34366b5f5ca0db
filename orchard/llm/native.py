"""Column expressions shared by the operators that run without Python on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The white space that separates words: the blank and U+0009 to U+000D.
SPACE = r"[ \t-\r]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text that is not null."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over each element and all before it.

    Each pass combines every element with the one 1, 2, 4 ... places before it, so the work grows with
    n log n and no array is copied for each of its elements.
    """
    def one_pass(v: Column, k: Column) -> Column:
        distance = F.pow(F.lit(2), k).cast("int")
        return F.transform(v, lambda x, i: F.when(i < distance, x).otherwise(combine(F.get(v, i - distance), x)))

    return let(values, lambda v: F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(F.size(v) + 1)).cast("int")), v, one_pass))


def spans_of(text: Column, pattern: str, kind: str, rank: int, keep: Callable[[Column], Column] | None = None) -> Column:
    """All leftmost non-overlapping matches: array of (start, rank, end, kind, value).

    Positions are code points, the end exclusive. ``keep`` drops matches by their text after
    matching, so a dropped match still uses up its characters.
    """
    def placed(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(hits))
        ends = running(F.zip_with(gaps, hits, lambda gap, hit: F.length(gap) + F.length(hit)), lambda a, b: a + b)
        return let(ends, lambda e: F.transform(hits, lambda hit, i: _span(F.get(e, i) - F.length(hit), hit, kind, rank)))

    spans = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    if keep is not None:
        spans = F.filter(spans, lambda s: keep(s["value"]))
    return F.when(text.rlike(pattern), spans).otherwise(no_spans())


def touching(spans: Column, known: Column) -> Column:
    """For each of ``spans`` whether it overlaps one of ``known``: an array of booleans in the same order.

    Both are sorted together. A span overlaps one that starts before it if the furthest end so far lies
    behind its start, and one that starts later if the next start lies before its end.
    """
    mark = lambda s, own, i: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s["end"].alias("end"), i.alias("i"))

    def flags(m: Column) -> Column:
        ends = running(F.transform(m, lambda x: F.when(x["own"], -1).otherwise(x["end"])), F.greatest)
        starts = F.reverse(running(F.reverse(F.transform(m, lambda x: F.when(x["own"], 2**31 - 1).otherwise(x["start"]))), F.least))
        told = lambda e, s: F.transform(m, lambda x, k: F.struct(
            x["own"].alias("own"), x["i"].alias("i"), ((F.get(e, k) > x["start"]) | (F.get(s, k) < x["end"])).alias("touches")))
        pairs = let(F.struct(ends.alias("e"), starts.alias("s")), lambda es: told(es["e"], es["s"]))
        return F.transform(F.sort_array(F.filter(pairs, lambda x: x["own"])), lambda x: x["touches"])

    def told(both: Column) -> Column:
        spans, known = both["spans"], both["known"]
        marks = F.sort_array(F.concat(F.transform(known, lambda s, i: mark(s, False, i)), F.transform(spans, lambda s, i: mark(s, True, i))))
        none = F.transform(spans, lambda _: F.lit(False))
        return F.when((F.size(spans) == 0) | (F.size(known) == 0), none).otherwise(let(marks, flags))

    return let(F.struct(spans.alias("spans"), known.alias("known")), told)


#: Characters of a text's blocks.
BLOCK = 1024


def blocks_of(text: Column) -> Column:
    """The text in blocks of ``BLOCK`` characters, from which ``piece`` cuts without counting from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def piece(blocks: Column, start: Column, length: Column) -> Column:
    """``length`` characters from ``start`` (from 0) on."""
    first = F.floor(start / BLOCK).cast("int")
    count = F.floor((start + length) / BLOCK).cast("int") - first + 1
    return F.substring(F.array_join(F.slice(blocks, first + 1, count), ""), start % BLOCK + 1, length)


SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def _span(start: Column, hit: Column, kind: str, rank: int) -> Column:
    return F.struct(
        start.cast("int").alias("start"), F.lit(rank).alias("rank"),
        (start + F.length(hit)).cast("int").alias("end"), F.lit(kind).alias("kind"), hit.alias("value"),
    ).cast(SPAN)


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then rank, joined by commas."""
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def redacted(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """The text with each span replaced by ``label(kind)``; spans that overlap are replaced as one."""
    def joined_up(x: Column) -> Column:
        spans, blocks, ends = x["spans"], x["blocks"], x["ends"]
        before = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        parts = F.transform(spans, lambda s, i: F.when(s["start"] < before(i), "").otherwise(
            F.concat(piece(blocks, before(i), s["start"] - before(i)), label(s["kind"]))))
        last = F.element_at(ends, -1)
        return F.concat(F.array_join(parts, ""), piece(blocks, last, F.length(text) - last))

    ready = lambda s: F.struct(s.alias("spans"), blocks_of(text).alias("blocks"), running(F.transform(s, lambda x: x["end"]), F.greatest).alias("ends"))
    return let(F.sort_array(spans), lambda s: F.when(F.size(s) == 0, text).otherwise(let(ready(s), joined_up)))
