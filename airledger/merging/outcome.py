"""Per-date validation, results and logging for merges.

A merge applies the staged rows of several file dates in one pass, with the same result as applying
them sequentially. A date that would violate a core table constraint is rolled back entirely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators.parallel import run_in_parallel
from airledger.sources.tables import ERROR_LOG, IMPORT_LOG, TABLE_LABELS, Table
from airledger.sources.warehouse import Transaction

ROLLBACK_REASONS = {
    "NEGATIVE_RATE": "a tariff has a negative rate",
    "NEGATIVE_LIMIT": "a tariff has a negative allowance",
    "NAME_TOO_LONG": "a plan name is too long for the price list",
    "DUPLICATE_NAME": "two plans would have the same name",
    "AMBIGUOUS_UPDATE": "several records would update one enrolment",
    "UNKNOWN_PLAN": "an enrolment names a plan that the price list lacks",
    "NEGATIVE_COST": "a new usage record has a negative cost",
    "MERGE_FAILED": "the merge broke off",
}


@dataclass(frozen=True)
class MergeOutcome:
    """The result of a merge.

    Attributes:
        touched: The inserted or updated rows, with their post-merge values.
        applied: The number of rows inserted or updated for each applied date.
        rolled_back: The reason code for each rolled-back date.
        failures: The error message for each date on which the merge failed.
    """

    table: Table
    staging: Table
    touched: DataFrame
    applied: Mapping[date, int]
    rolled_back: Mapping[date, str]
    failures: Mapping[date, str] = field(default_factory=dict)

    def explain(self, file_date: date) -> str:
        cause = f"The date was rolled back: {ROLLBACK_REASONS[self.rolled_back[file_date]]}."
        return f"{cause} {self.failures.get(file_date, '')}".rstrip()


def split_dates_by_validity(
    dates: list[date], find_violations: Callable[[list[date]], DataFrame]
) -> tuple[list[date], dict[date, str]]:
    """Return the valid dates and a mapping of rolled-back dates to their reason codes.

    ``find_violations`` returns a ``file_date`` and ``reason`` for each violation that applying only
    the given dates would cause. Only the earliest violation is definite, since no prior date fails.
    Removing that date can add or resolve later violations, so the remaining dates are revalidated.
    This takes one pass if all dates are valid, plus up to one per rolled-back date.
    """
    valid_dates, rolled_back = sorted(dates), {}
    while valid_dates:
        violation = (
            find_violations(valid_dates)
            .agg(F.min(F.struct("file_date", "reason")))
            .first()[0]
        )
        if violation is None:
            break
        rolled_back[violation.file_date] = violation.reason
        valid_dates.remove(violation.file_date)
        if all(file_date < violation.file_date for file_date in valid_dates):
            break
    return valid_dates, rolled_back


def count_by_date(changes: DataFrame, dates: Iterable[date]) -> dict[date, int]:
    counts = dict(changes.groupBy("file_date").count().collect())
    return {file_date: counts.get(file_date, 0) for file_date in dates}


def merge_action() -> Column:
    """Derive each row's merge action from the ``is_new`` flag joined from the affected rows."""
    is_new = F.col("is_new")
    return (
        F.when(is_new, "INSERTED")
        .when(~is_new, "UPDATED")
        .otherwise("KEPT")
        .alias("action")
    )


def log_merges(tx: Transaction, *outcomes: MergeOutcome) -> None:
    """Append an import log entry per applied date and an error per rolled-back date."""
    imports = [
        {
            "file_date": file_date,
            "source": outcome.staging.name.upper(),
            "record_count": row_count,
            "status": "SUCCESS",
        }
        for outcome in outcomes
        for file_date, row_count in outcome.applied.items()
    ]
    errors = [
        {
            "process": f"merge_{outcome.table.name}",
            "file_date": file_date,
            "affected_table": TABLE_LABELS[outcome.table],
            "reason": reason,
            "error_message": outcome.explain(file_date),
            "source_file": outcome.staging.name,
        }
        for outcome in outcomes
        for file_date, reason in outcome.rolled_back.items()
    ]
    run_in_parallel(
        tx.spark,
        partial(tx.append_records, IMPORT_LOG, imports),
        partial(tx.append_records, ERROR_LOG, errors),
    )
