"""Prefix scans and sliding windows over array columns, using built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    log2,
    sequence,
    transform,
    when,
    zip_with,
)

from mienframe.functions.expressions import let


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine(left, right)``.

    Appending to an array copies it, so a plain fold would be quadratic. Doubling the stride on each
    pass takes O(n log n) instead.
    """

    def scan_step(items: Column, stride: Column) -> Column:
        def combine_with_preceding(item: Column, i: Column) -> Column:
            return when(i < stride, item).otherwise(combine(items[i - stride], item))

        return transform(items, combine_with_preceding)

    def scan(items: Column) -> Column:
        levels = sequence(lit(0), log2(F.size(items) + 1).cast("int"))
        strides = transform(levels, lambda level: F.pow(2, level).cast("int"))
        return aggregate(strides, items, scan_step)

    return let(values, scan)


def sliding_reduce(
    values: Column, width: int, merge: Callable[[Column, Column, int], Column]
) -> Column:
    """Reduce each sliding window of ``width`` items to one value. A shorter array is one window.

    ``merge(left, right, n)`` combines a window with the following window of ``n`` items. ``right``
    is null past the end of the array. Windows grow by doubling, so this takes log(width) passes.
    """

    def merge_adjacent(
        left: Column, right: Column, left_width: int, right_width: int
    ) -> Column:
        shifted = F.slice(right, left_width + 1, F.size(right))
        return zip_with(left, shifted, lambda x, y: merge(x, y, right_width))

    def reduce_windows(items: Column, size: int) -> Column:
        if size == 1:
            return items
        if size % 2:
            return merge_adjacent(reduce_windows(items, size - 1), items, size - 1, 1)
        return let(
            reduce_windows(items, size // 2),
            lambda half: merge_adjacent(half, half, size // 2, size // 2),
        )

    def reduce_full_windows(items: Column) -> Column:
        return F.slice(
            reduce_windows(items, width), 1, greatest(F.size(items) - width + 1, lit(1))
        )

    return let(values, reduce_full_windows)
