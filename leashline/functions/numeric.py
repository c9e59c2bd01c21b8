"""Numeric column helpers with consistent handling of rounding, empty sums and division by zero."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

# Multiplying by this splits a double into two 26-bit halves (Dekker, 1971).
_VELTKAMP_SPLITTER = 2.0**27 + 1


def round_exact(value: Column, places: int) -> Column:
    """Round a double by its exact binary value, ties to even, matching Python's `round`.

    Spark's `round` and `bround` use the shortest decimal representation instead, which shifts some prices
    by a cent: 55 x 1.101 is just below 60.555 and must round to 60.55. Scaling only affects the result when
    the product is exactly on a half, in which case the multiplication's rounding error breaks the tie.
    """
    factor = 10.0**places
    scaled = value * factor
    split_product = value * _VELTKAMP_SPLITTER
    high_part = split_product - (split_product - value)
    error = (high_part * factor - scaled) + (value - high_part) * factor
    tie_correction = when(
        F.abs(scaled - rint(scaled)) == 0.5, signum(error) / 4
    ).otherwise(0.0)
    return rint(scaled + tie_correction) / factor + 0.0


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the result of the first true condition."""
    case_expr = None
    for condition, result in cases:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def bucket_index(value: Column, ascending_bounds: Iterable[float]) -> Column:
    """Return the bucket index of `value`, i.e. the number of bounds less than or equal to it."""
    cases = [
        (value >= bound, index) for index, bound in enumerate(ascending_bounds, start=1)
    ]
    return first_match(reversed(cases), 0)


def holds(condition: Column) -> Column:
    """Return `condition` with nulls treated as false."""
    return coalesce(condition, lit(False))


def literal_array(values: list[float], element_type: str) -> Column:
    """Build an array literal from a single JSON string, since `lit` makes one JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
