"""Locating and replacing the matches of a pattern with built-in functions, inside each row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    element_at,
    exists,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

# Appending to an array copies it, so running sums are built in blocks of this length.
_SUM_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even if ``body`` reads it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def all_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches."""
    return regexp_extract_all(text, lit(pattern), 0)


def match_spans(text: Column, pattern: str, matches: Column, kinds: Column) -> Column:
    """``struct<kind, start, end>`` for those of ``all_matches`` whose entry in ``kinds`` is set.

    Positions count code points from 0, and the end is exclusive. Bind the two arrays with ``let``.
    """
    gaps = split(text, pattern)
    strides = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))

    def spans(ends: Column) -> Column:
        def span(kind: Column, at: Column) -> Column:
            start = ends[at + 1] - length(matches[at])
            return struct(
                kind.alias("kind"), start.alias("start"), ends[at + 1].alias("end")
            )

        return F.filter(transform(kinds, span), lambda found: found["kind"].isNotNull())

    any_wanted = exists(kinds, lambda kind: kind.isNotNull())
    return when(any_wanted, let(_prefix_sums(strides), spans)).otherwise(array())


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """The text with its n-th match replaced by the n-th of as many replacements."""
    gaps = split(text, pattern)
    pieces = zip_with(gaps, replacements, lambda gap, new: concat_ws("", gap, new))
    return array_join(pieces, "")


def _prefix_sums(values: Column) -> Column:
    """0, and the sum up to and with each value."""

    def append(sums: Column, value: Column) -> Column:
        return concat(sums, array(element_at(sums, -1) + value))

    def in_blocks(addends: Column) -> Column:
        def append_block(sums: Column, first: Column) -> Column:
            block = aggregate(
                F.slice(addends, first, _SUM_BLOCK), F.slice(sums, -1, 1), append
            )
            return concat(sums, F.slice(block, 2, _SUM_BLOCK))

        firsts = sequence(lit(1), size(addends), lit(_SUM_BLOCK))
        return aggregate(firsts, array(lit(0)), append_block)

    return let(values, in_blocks)
