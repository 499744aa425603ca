"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import pytest
from pyspark.sql import DataFrame


def assert_same_rows(
    actual: Iterable[Mapping], expected: Iterable[Mapping], columns: Sequence[str]
) -> None:
    """Assert that the rows match, including duplicate counts, with a rounding tolerance for floats."""
    actual_counts, expected_counts = (
        Counter(tuple(row[name] for name in columns) for row in rows)
        for rows in (actual, expected)
    )
    extra, missing = (
        sort_rows(diff.elements())
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    message = (
        f"{len(extra)} surplus: {extra[:4]}\n{len(missing)} lacking: {missing[:4]}"
    )
    assert extra == [_with_tolerance(row) for row in missing], message


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    rows = sort_rows(map(tuple, df.select(*columns).collect()))
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _with_tolerance(row: tuple) -> tuple:
    return tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
