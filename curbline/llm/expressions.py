"""Array expression helpers for operators that use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column, sql_type: str = "long") -> Column:
    return F.aggregate(numbers, F.lit(0).cast(sql_type), lambda acc, x: acc + x)


def array_cumsum(numbers: Column) -> Column:
    """Return the inclusive cumulative sum of a non-empty array.

    The array is summed in blocks of sqrt(n) elements, because appending one sum at a time takes quadratic time.
    """

    def cumsum_by_blocks(values: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(values))).cast("int")

        def cumsum_block(start: Column) -> Column:
            lengths = F.sequence(
                F.lit(1), F.least(block_size, F.size(values) - start + 1)
            )
            return let(
                array_sum(F.slice(values, 1, start - 1)),
                lambda prefix_sum: F.transform(
                    lengths, lambda n: prefix_sum + array_sum(F.slice(values, start, n))
                ),
            )

        return F.flatten(
            F.transform(F.sequence(F.lit(1), F.size(values), block_size), cumsum_block)
        )

    return let(numbers, cumsum_by_blocks)


def matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Find the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match is a struct of its ``value``, its ``start`` and exclusive ``end`` in code points, and up to
    ``context_chars`` characters ``before`` and ``after`` it, truncated at the adjacent matches.
    """

    def build_match_structs(match_values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            match_values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            array_cumsum(segment_lengths),
            lambda end, index: F.struct(
                match_values[index].alias("value"),
                (end - F.length(match_values[index])).alias("start"),
                end.alias("end"),
                F.right(gaps[index], F.lit(context_chars)).alias("before"),
                F.left(gaps[index + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    def locate_matches(match_values: Column) -> Column:
        match_structs = let(
            F.split(text, pattern, -1),
            lambda gaps: build_match_structs(match_values, gaps),
        )
        return F.when(F.size(match_values) > 0, match_structs).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
