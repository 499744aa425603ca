"""Expressions for exact monetary sums, ratios and conversion to and from cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(18,2)"


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def as_total(value: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, treating null as 0."""
    return zero_if_null(value).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum a monetary column, returning 0 for empty or all-null input."""
    return as_total(F.sum(amount))


def integer_sum(quantity: Column | str) -> Column:
    """Sum an integer column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(quantity))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(14,0)") / 100).cast(AMOUNT_TYPE)
