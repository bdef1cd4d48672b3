"""Column expressions for text spans. They run in near-linear time regardless of the number of spans."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladderworks.functions.binding import let

_BYTE_ORDER_MARK = "﻿".encode("utf-32-be")

# Returns the substring from a start offset to an exclusive end offset.
SliceFn = Callable[[Column, Column], Column]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array (running totals by default) in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(x, acc[i - stride])).otherwise(x),
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(items))) - 1), items, scan_step
        )

    return let(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as structs of ``start, end, value``.

    The pattern must never produce an empty match. Offsets are zero-based, in code points, and ``end`` is exclusive.
    """

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(values, gaps, lambda value, gap: F.length(gap) + F.length(value))
        )
        return F.zip_with(values, ends, build_span)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def with_slices(text: Column, body: Callable[[SliceFn], Column]) -> Column:
    """Return ``body(slice_text)``, where ``slice_text(start, end)`` extracts that span of the text.

    ``substring`` scans a string from the start on every call, so slices are read from a fixed-width copy instead.
    """

    def apply_body(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text itself.
            span_bytes = F.substring(utf32_bytes, start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

        return body(slice_text)

    return let(F.encode(text, "UTF-32"), apply_body)
