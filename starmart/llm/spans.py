"""Spans of a text as arrays of structs, found and applied with built-in functions only.

A span has a `start` from 0 and an exclusive `end`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from starmart.llm.expressions import let, running_totals

CONTEXT_CHARS = 40


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def to_spans(found: Column, kind: str) -> Column:
    """Matches as spans of `kind`, `start` and `end`."""
    return transform(
        found,
        lambda one: struct(
            lit(kind).alias("kind"),
            one["start"].alias("start"),
            one["end"].alias("end"),
        ),
    )


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that never matches the empty string.

    Each has its `value`, its `start` and `end` in code points, and the text just `before` it, back
    to the previous match at most. Positions are sums of the lengths of matches and gaps, since
    looking each one up would scan the text again and again.
    """

    def located(values: Column, gaps: Column) -> Column:
        steps = transform(values, lambda value, at: length(gaps[at]) + length(value))
        return transform(
            running_totals(steps),
            lambda end, at: struct(
                values[at].alias("value"),
                (end - length(values[at])).alias("start"),
                end.alias("end"),
                right(gaps[at], lit(CONTEXT_CHARS)).alias("before"),
            ),
        )

    def if_any(values: Column) -> Column:
        found = let(split(text, pattern), lambda gaps: located(values, gaps))
        return when(size(values) > 0, found).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), if_any)


def merge_spans(spans: Column) -> Column:
    """The maximal ranges that `spans` cover, in order."""

    def outer(starts: Column, ends: Column) -> Column:
        opening = F.filter(
            starts, lambda one, at: (at == 0) | (one > get(ends, at - 1))
        )
        closing = F.filter(
            ends, lambda one, at: coalesce(one < get(starts, at + 1), lit(True))
        )
        return zip_with(opening, closing, span)

    def by_sorted_bounds(given: Column) -> Column:
        bounds = array(sort_array(given["start"]), sort_array(given["end"]))
        return let(bounds, lambda both: outer(both[0], both[1]))

    return let(spans, by_sorted_bounds)


def exclude_overlapping(spans: Column, others: Column) -> Column:
    """Those `spans` that overlap none of `others`, by start. Both have the same fields.

    Starts and ends are sorted into one list, with ends first on a tie. A span is clear if as many
    of the others have started by its end as had ended by its start.
    """

    def passed(own: Column, bounds: Column, bounds_first: bool) -> Column:
        """For each of the `own` positions, the number of `bounds` before it."""

        def event(position: Column, is_late: bool, owner: Column) -> Column:
            return struct(
                position.alias("at"), lit(is_late).alias("late"), owner.alias("own")
            )

        events = concat(
            transform(own, lambda position, at: event(position, bounds_first, at)),
            transform(
                bounds, lambda position: event(position, not bounds_first, lit(-1))
            ),
        )
        placed = transform(sort_array(events), lambda one, at: array(one["own"], at))
        counted = transform(
            F.filter(placed, lambda one: one[0] >= 0),
            lambda one, at: array(one[0], one[1] - at),
        )
        return transform(sort_array(counted), lambda one: one[1])

    def swept(own: Column) -> Column:
        clear = zip_with(
            passed(own["end"], others["start"], False),
            passed(own["start"], others["end"], True),
            lambda started, ended: started == ended,
        )
        return let(clear, lambda flags: F.filter(own, lambda _, at: flags[at]))

    return let(spans, swept)


def by_start(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans in order of their start, and then in the order of `kinds`."""
    listed = array(*map(lit, kinds))
    keyed = transform(
        spans,
        lambda one: struct(
            one["start"], array_position(listed, one["kind"]), one.alias("one")
        ),
    )
    return sort_array(keyed)["one"]


def between(value: Column, spans: Column) -> Column:
    """The pieces of a string or binary value before, between and after sorted spans."""

    def pieces(whole: Column, cuts: Column) -> Column:
        starts = concat(array(lit(0)), cuts["end"])
        ends = concat(cuts["start"], array(length(whole)))
        return zip_with(
            starts, ends, lambda low, high: substring(whole, low + 1, high - low)
        )

    return let(value, lambda whole: let(spans, lambda cuts: pieces(whole, cuts)))


def redact_spans(text: Column, spans: Column, mask: str) -> Column:
    """`text` with `mask` in place of each range that `spans` cover. A null text stays null."""
    masked = array_join(between(text, merge_spans(spans)), mask)
    return when(size(spans) > 0, masked).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return array_join(
        transform(
            spans, lambda one: concat_ws(":", one["kind"], one["start"], one["end"])
        ),
        ",",
    )
