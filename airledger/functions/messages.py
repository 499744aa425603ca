"""Customer notification templates. Output is independent of locale and time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _format_fixed_width(text: Column, width: int) -> Column:
    """Right-align a number, reserving one character for the sign. Fill with ``#`` on overflow."""
    return F.when(F.length(text) < width, F.lpad(text, width, " ")).otherwise(
        "#" * width
    )


def _format_short_date(date_col: Column) -> Column:
    return F.date_format(date_col, "dd-MMM-yyyy")


def bill_message(period_start: Column, amount: Column, due_date: Column) -> Column:
    return F.format_string(
        "Your bill for %s %s is R%s. Due date: %s",
        F.rpad(F.date_format(period_start, "MMMM"), 9, " "),
        F.date_format(period_start, "yyyy"),
        _format_fixed_width(F.format_number(amount, 2), 11),
        _format_short_date(due_date),
    )


def receipt_message(amount: Column) -> Column:
    return F.format_string(
        "Payment received: R%s Thank you :)",
        _format_fixed_width(amount.cast("string"), 8),
    )


def reminder_message(
    invoice_count: Column, amount: Column, oldest_due_date: Column
) -> Column:
    return F.format_string(
        "R%s is overdue on %s of your bills, the oldest since %s. Please pay as soon as you can.",
        F.format_number(amount, 2),
        invoice_count.cast("string"),
        _format_short_date(oldest_due_date),
    )


def spending_message(limit: Column) -> Column:
    return F.format_string(
        "Your usage this month has passed R%s.", F.format_number(limit, 2)
    )


def fraud_message(findings: Column) -> Column:
    return F.format_string(
        "We noticed unusual activity on your line (%s). Please contact us if it was not you.",
        findings,
    )
