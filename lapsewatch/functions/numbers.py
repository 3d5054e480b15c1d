"""Numeric column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when


def is_finite(value: Column) -> Column:
    """Return true for finite numbers and false (never null) for null, NaN and infinities."""
    # Spark orders NaN above infinity, so the upper bound rejects it as well.
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to the range from ``low`` to ``high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def weighted_sum(weights: Iterable[float], terms: Iterable[str]) -> str:
    """Return SQL for the weighted sum of ``terms``, with weights in full double precision."""
    weighted_terms = (
        f"{float(weight)!r}D * ({term})"
        for weight, term in zip(weights, terms, strict=True)
    )
    return f"({' + '.join(weighted_terms)})"


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))
