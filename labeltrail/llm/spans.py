"""Finding and rewriting stretches of text with SQL functions alone.

A span is a struct that begins with ``start`` and ``end``: code points from zero, end excluded.
Nothing here is quadratic in the length of a text or in the number of its spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from labeltrail.functions.rows import alias_columns

_UTF32_BOM = b"\x00\x00\xfe\xff"


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once; inside an array function it would be once per element."""
    return transform(array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of non-negative integers, in a logarithmic number of passes over the array."""

    def widen(totals: Column, level: Column) -> Column:
        reach = call_function("shiftleft", lit(1), level)
        return transform(
            totals,
            lambda total, at: combine(total, coalesce(get(totals, at - reach), lit(0))),
        )

    def scan(known: Column) -> Column:
        return aggregate(sequence(lit(0), length(F.bin(size(known))) - 1), known, widen)

    return evaluate_once(values, scan)


def count_below(ordered: Column, limit: Column) -> Column:
    """How many elements of an ascending array are less than ``limit``, by binary search."""

    def advance(count: Column, level: Column) -> Column:
        further = count + call_function("shiftleft", lit(1), level)
        return when(get(ordered, further - 1) < limit, further).otherwise(count)

    return aggregate(
        sequence(length(F.bin(size(ordered))) - 1, lit(0)), lit(0), advance
    )


def find_spans(
    text: Column,
    kind: str,
    pattern: str,
    accept: Callable[[Column], Column] | None = None,
    group: int = 0,
    whole_match: bool = False,
) -> Column:
    """Spans, with ``kind`` and ``value``, of the leftmost non-overlapping matches whose value is accepted.

    The value is the given ``group``, which must end where the match ends. The span is that of the
    value, or with ``whole_match`` that of the match.
    """

    def span(value: Column, end: Column) -> Column:
        return struct(
            *alias_columns(
                start=end - length(value), end=end, kind=lit(kind), value=value
            )
        )

    def locate(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        spans = zip_with(
            regexp_extract_all(text, lit(pattern), group) if group else matches,
            ends,
            span,
        )
        if whole_match:
            spans = zip_with(
                spans,
                matches,
                lambda own, match: own.withField("start", own["end"] - length(match)),
            )
        accepted = (
            F.filter(spans, lambda found: accept(found["value"])) if accept else spans
        )
        return when(size(matches) > 0, accepted).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate)


def merge(spans: Column) -> Column:
    """The spans in order, with those that overlap made one. Other fields come from the first of them."""

    def join_up(ordered: Column, reach: Column) -> Column:
        opens = transform(
            ordered,
            lambda span, at: when(
                (at == 0) | (span["start"] >= get(reach, at - 1)), at
            ),
        )

        def extend(heads: Column) -> Column:
            def whole(head: Column, at: Column) -> Column:
                return ordered[head].withField(
                    "end", reach[coalesce(get(heads, at + 1), size(ordered)) - 1]
                )

            return transform(heads, whole)

        return evaluate_once(F.filter(opens, lambda at: at.isNotNull()), extend)

    def sweep(ordered: Column) -> Column:
        return evaluate_once(
            running(ordered["end"], greatest), lambda reach: join_up(ordered, reach)
        )

    return evaluate_once(sort_array(spans), sweep)


def with_substring_lookup(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """``body(excerpt)``, where ``excerpt(start, end)`` costs its own length rather than a walk through the text."""

    def over(wide: Column) -> Column:
        def excerpt(start: Column, end: Column) -> Column:
            # The decoder drops a leading byte order mark, so it gets one that is not the text's own.
            return decode(
                concat(
                    lit(_UTF32_BOM), substring(wide, 4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        return body(excerpt)

    return evaluate_once(encode(text, "UTF-32"), over)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with ``replacement(span)`` in the place of each span. Spans are in order and do not overlap."""

    def assemble(known: Column, excerpt: Callable[[Column, Column], Column]) -> Column:
        def gap(at: Column, end: Column) -> Column:
            return excerpt(coalesce(get(known, at - 1)["end"], lit(0)), end)

        parts = transform(
            known, lambda span, at: concat(gap(at, span["start"]), replacement(span))
        )
        return concat(array_join(parts, ""), gap(size(known), length(text)))

    return evaluate_once(
        spans,
        lambda known: with_substring_lookup(
            text, lambda excerpt: assemble(known, excerpt)
        ),
    )
