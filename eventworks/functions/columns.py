"""Small general-purpose column helpers."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    length,
    lit,
    lpad,
    pmod,
    transform,
    when,
)

ColumnOrName = Column | str
Number = Column | float


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions, lit(True))


def let_bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive value only once even if it is referenced multiple times."""
    return transform(array(value), func)[0]


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Spark sorts NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < float("inf"), as_column(value))


def finite_or_zero(value: ColumnOrName) -> Column:
    return coalesce(finite(value), lit(0.0))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide an integer by a positive divisor with full 64-bit precision."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def folded_literal(value: list | dict, ddl: str) -> Column:
    """Convert a list or dict of any size to a single constant-folded literal."""
    return from_json(lit(json.dumps(value)), ddl)


def count_at_most(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements less than or equal to ``value`` in an ascending array using binary search."""
    strides = [1 << bit for bit in reversed(range(max_length.bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(folded_literal(strides, "array<int>"), lit(0), advance)


def zero_pad(number: Column, width: Column | int) -> Column:
    """Left-pad a number with zeros to at least ``width`` digits. Unlike ``lpad``, this never truncates."""
    text = number.cast("string")
    return lpad(text, greatest(length(text), lit(width)), "0")
