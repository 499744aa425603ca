"""Helpers for evaluating ordered business rules as a single column expression."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_rule(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first matching rule, or ``default``. Null conditions do not match."""
    (name, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, name)
    for name, condition in remaining_rules:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(default)


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules as an array, in rule order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in rules.items()])
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def describe_rule(code: Column, descriptions: Mapping[str, str]) -> Column:
    """Map a rule code to its human-readable description."""
    return first_matching_rule(
        {description: code == name for name, description in descriptions.items()}
    )
