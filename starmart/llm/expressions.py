"""Helpers for per-row computations with Spark's higher-order array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Inside a lambda, Spark would otherwise re-evaluate it on every use.
    """
    return transform(array(value), lambda x: body(x))[0]


def total(numbers: Column, data_type: str = "long") -> Column:
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def _running_totals_from(initial_value: Column, numbers: Column) -> Column:
    return aggregate(
        numbers,
        array(initial_value),
        lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
    )


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending copies the array, so sums are computed in short blocks, each starting from the total
    of the preceding blocks.
    """

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))

    def compute_prefix_sums(blocks: Column) -> Column:
        offsets = _running_totals_from(
            lit(0).cast("long"), transform(blocks, lambda block: total(block))
        )
        return zip_with(
            blocks,
            F.slice(offsets, 1, size(blocks)),
            lambda block, offset: F.slice(
                _running_totals_from(offset, block), 2, _BLOCK_SIZE
            ),
        )

    return flatten(let(let(numbers, split_into_blocks), compute_prefix_sums))
