"""The text formats of feed fields.

Parsing gives null for text that is not exactly in its format, and never raises an error.
Patterns end in ``\\z`` because ``$`` would let a trailing line break through.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shapes of field text: phone numbers, addresses, ids, numbers, dates and times of day.
MSISDN_PATTERN = r"\+27[0-9]{9}"
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
ID_PATTERN = r"[0-9]{1,18}"
NUMBER_PATTERN = r"[+-]?[0-9]{1,18}(?:\.[0-9]{1,18})?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_valid_msisdn(text: Column) -> Column:
    """Whether the text is ``+27`` and nine digits; null for null."""
    return _full_match(text, MSISDN_PATTERN)


def is_foreign(number: Column) -> Column:
    """Whether a dialled number has a country code other than ``+27``; short codes have none."""
    return number.startswith("+") & ~number.startswith("+27")


def is_valid_email(text: Column) -> Column:
    """The strict address rule that a feed record must pass."""
    return _full_match(text, EMAIL_PATTERN)


def has_email_shape(text: Column) -> Column:
    """The loose address rule of the subscriber table: an at sign with a dot after it."""
    return text.like("%@%.%")


class Format(NamedTuple):
    """Text that matches ``pattern`` and, unless the pattern makes that ``certain``, has a value."""

    pattern: str
    kind: str
    certain: bool = False

    def parse(self, text: Column) -> Column:
        """The value; numbers are rounded to the type's scale, halves away from zero."""
        return F.when(_full_match(text, self.pattern), text.try_cast(self.kind))

    def fits(self, text: Column) -> Column:
        return (
            _full_match(text, self.pattern)
            if self.certain
            else self.parse(text).isNotNull()
        )


ID = Format(ID_PATTERN, "bigint", certain=True)
NUMBER = Format(NUMBER_PATTERN, "decimal(38,18)", certain=True)
MONEY = Format(NUMBER_PATTERN, "decimal(10,2)")
DATE = Format(DATE_PATTERN, "date")
TIME = Format(f"{DATE_PATTERN} {TIME_OF_DAY_PATTERN}", "timestamp_ntz")


def is_negative(number: Column) -> Column:
    """Whether the text of a number is below 0 before any rounding, which would make -0.004 a 0."""
    return number.startswith("-") & number.rlike("[1-9]")


def ascii_upper(text: Column) -> Column:
    """Raise ASCII letters only; ``upper`` would also fold accented and special letters."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
