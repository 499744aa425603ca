"""File names, schemas and validation rules for the four daily feeds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.formats import DATE, MONEY, NUMBER, TIME, Format
from airledger.functions.rules import any_of
from airledger.sources import tables
from airledger.sources.tables import Table


@dataclass(frozen=True)
class Field:
    """A CSV field, constrained by either a maximum length (``width``) or a ``format``."""

    name: str
    width: int | None = None
    format: Format | None = None
    required: bool = False

    def problems(self) -> dict[str, Column]:
        """Return this field's validation failure conditions, keyed by error code."""
        raw_col = F.col(self.name)
        checks = {"MISSING": raw_col.isNull()} if self.required else {}
        if self.format:
            return checks | {
                "BAD_FORMAT": raw_col.isNotNull() & ~self.format.fits(raw_col)
            }
        return checks | {
            "TOO_LONG": F.expr(f"(length({self.name}) > {self.width}) is true")
        }

    def typed(self) -> Column:
        raw_col = F.col(self.name)
        return (self.format.parse(raw_col) if self.format else raw_col).alias(self.name)


@dataclass(frozen=True, eq=False)
class Feed:
    """A daily CSV feed and its target staging table.

    A feed's *records* are a DataFrame with ``file_date`` and every field as a string, with empty
    strings converted to null. ``ordered`` feeds also have a ``position`` that preserves file order.
    """

    name: str
    stem: str
    staging: Table
    fields: tuple[Field, ...]
    ordered: bool = False

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def csv_schema(self) -> str:
        """An all-string DDL schema, so that malformed values cannot fail the read."""
        return ", ".join(f"{name} string" for name in self.field_names)

    def file_name(self, file_date: date) -> str:
        return f"{self.stem}_data_{file_date.isoformat().replace('-', '')}.csv"

    def file_name_column(self) -> Column:
        """Derive each record's source file name from its ``file_date``."""
        date_str = F.date_format("file_date", "yyyyMMdd")
        return F.concat(F.lit(f"{self.stem}_data_"), date_str, F.lit(".csv"))

    def texts(self) -> list[Column]:
        return [F.expr(f"nullif({name}, '') as {name}") for name in self.field_names]

    def unreadable(self) -> Column:
        """Flag records with a missing required field, an invalid format or an overlong value."""
        return any_of(
            check for field in self.fields for check in field.problems().values()
        )


_SOURCE_FILE_FIELD = Field("source_file_name", width=255)

SUBSCRIBER_FEED = Feed(
    "subscriber_feed",
    "subscriber",
    tables.STAGED_SUBSCRIBERS,
    (
        Field("msisdn", width=20, required=True),
        Field("first_name", width=100),
        Field("last_name", width=100),
        Field("date_of_birth", format=DATE),
        Field("email_address", width=100),
        Field("registration_date", format=DATE),
        Field("status", width=20),
        _SOURCE_FILE_FIELD,
    ),
    ordered=True,
)
TARIFF_FEED = Feed(
    "tariff_feed",
    "tariff_plan",
    tables.STAGED_TARIFFS,
    (
        Field("plan_id", width=20, required=True),
        Field("plan_name", width=100),
        Field("description", width=255),
        Field("monthly_fee", format=MONEY),
        Field("call_rate_per_minute", format=MONEY),
        Field("sms_rate_per_message", format=MONEY),
        Field("data_rate_per_mb", format=MONEY),
        Field("data_limit_mb", format=MONEY),
        Field("voice_limit_minutes", format=MONEY),
        Field("sms_limit", format=MONEY),
        Field("valid_from", format=DATE),
        Field("valid_to", format=DATE),
        _SOURCE_FILE_FIELD,
    ),
    ordered=True,
)
ENROLMENT_FEED = Feed(
    "plan_feed",
    "subscriber_plan",
    tables.STAGED_ENROLMENTS,
    (
        Field("subscriber_msisdn", width=20, required=True),
        Field("plan_id", width=20, required=True),
        Field("plan_start_date", format=DATE),
        Field("plan_end_date", format=DATE),
        _SOURCE_FILE_FIELD,
    ),
)
CDR_FEED = Feed(
    "cdr_feed",
    "cdr",
    tables.STAGED_CDRS,
    (
        Field("subscriber_msisdn", width=20, required=True),
        Field("call_type", width=20),
        Field("call_start_time", format=TIME),
        Field("call_end_time", format=TIME),
        Field("call_duration_sec", format=NUMBER),
        Field("destination_number", width=20),
        Field("call_cost", format=NUMBER),
        Field("call_direction", width=10),
        _SOURCE_FILE_FIELD,
    ),
)

# In dependency order: enrolments and CDRs reference the subscribers and tariffs loaded first.
FEEDS = (SUBSCRIBER_FEED, TARIFF_FEED, ENROLMENT_FEED, CDR_FEED)
