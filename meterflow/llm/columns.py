"""Column expressions on whole texts, shared by operators that stay inside Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.binding import let

#: Position of a match in its text, in characters, the end exclusive.
SPAN = "struct<start:int,end:int,value:string>"


def scan(items: Column, begin: Column, add: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """The states after each of ``items``, starting from ``begin``.

    An array is copied for every element that is added to it, so long ones are
    put together from blocks.
    """
    last = lambda states: F.element_at(states, -1)

    def through(state: Column, part: Column) -> Column:
        return F.slice(F.aggregate(part, F.array(state), lambda done, x: F.concat(done, F.array(add(last(done), x)))),
                       F.lit(2), F.size(part))

    def of_blocks(all_items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(block))
        blocks = F.transform(firsts, lambda first: F.slice(all_items, first, F.lit(block)))
        states = F.aggregate(blocks, F.array(F.array(begin)),
                             lambda done, part: F.concat(done, F.array(through(last(last(done)), part))))
        return F.flatten(F.slice(states, F.lit(2), F.size(states)))

    return F.when(F.size(items) > 0, let(items, of_blocks)).otherwise(F.slice(F.array(begin), F.lit(1), F.lit(0)))


def match_spans(text: Column, pattern: str | Column) -> Column:
    """All matches of ``pattern``, leftmost first and without overlap, as an array of spans."""
    none = F.array().cast(f"array<{SPAN}>")
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern

    def place(found: Column) -> Column:
        # the texts before the matches tell where each one begins
        before = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        steps = F.zip_with(before, found, lambda b, v: F.char_length(b) + F.char_length(v))
        return F.zip_with(found, scan(steps, F.lit(0), lambda at, step: at + step), lambda v, end: F.struct(
            (end - F.char_length(v)).alias("start"), end.alias("end"), v.alias("value")))

    return F.when(F.rlike(text, pattern), let(F.regexp_extract_all(text, pattern, F.lit(0)), place)).otherwise(none)


def with_text(text: Column, spans: Column, reach: int, use: Callable[[Column, Column, Column], Column], block: int = 256) -> Column:
    """``use(piece, offset, span)`` for each of ``spans``, which are in order.

    ``piece`` is the text from ``offset`` on, with at least ``reach`` characters
    on both sides of the span.  A place in a text is found by counting from its
    start, so blocks of spans share a piece.
    """
    def of_block(part: Column) -> Column:
        return let(F.greatest(F.get(part, F.lit(0))["start"] - reach, F.lit(0)), lambda offset: let(
            F.substr(text, offset + 1, F.element_at(part, -1)["end"] + reach - offset),
            lambda piece: F.transform(part, lambda span: use(piece, offset, span))))

    return let(spans, lambda every: F.flatten(F.transform(
        F.filter(F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(block)), lambda first: first <= F.size(every)),
        lambda first: let(F.slice(every, first, F.lit(block)), of_block))))


def with_kind(spans: Column, kinds: list[str], kind: str) -> Column:
    """Spans as sortable rows of start, rank of the kind, end and kind."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kinds.index(kind)).alias("rank"),
                                                 s["end"].alias("end"), F.lit(kind).alias("kind")))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of rows from ``with_kind``, by start and then kind, joined by commas."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that have no character in common with one of ``others``, by start.

    One pass in each direction, whatever the number of spans.
    """
    def mark(kind: int) -> Callable[[Column, Column], Column]:
        return lambda s, i: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), i.alias("place"))

    def choose(spans: Column, others: Column) -> Column:
        every = F.sort_array(F.concat(F.transform(others, mark(0)), F.transform(spans, mark(1))))
        return F.when((F.size(spans) > 0) & (F.size(others) > 0), let(every, lambda e: free(spans, e))).otherwise(spans)

    def free(spans: Column, every: Column) -> Column:
        # the furthest end of others up to each place, and their nearest start from there on
        reach = scan(every, F.lit(0), lambda far, s: F.when(s["kind"] == 0, F.greatest(far, s["end"])).otherwise(far))
        following = F.reverse(scan(F.reverse(every), F.lit(2 ** 31 - 1), lambda near, s: F.when(
            s["kind"] == 0, s["start"]).otherwise(near)))
        places = F.zip_with(every, F.arrays_zip(reach.alias("reach"), following.alias("following")), lambda s, x: F.when(
            (s["kind"] == 1) & (x["reach"] <= s["start"]) & (x["following"] >= s["end"]), s["place"]))
        return F.transform(F.filter(places, lambda i: i.isNotNull()), lambda i: F.get(spans, i))

    return let(spans, lambda own: let(others, lambda rest: choose(own, rest)))
