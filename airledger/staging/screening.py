"""Validation rules for feed records.

Validation adds an ``outcome`` column without removing any rows. Each record is *staged*,
*dropped* (unreadable, a duplicate, or referencing an MSISDN that was not staged), or *rejected*
by a business rule. The first matching rule determines the outcome. Null values only fail rules
that explicitly check for nulls.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.formats import (
    ID,
    NUMBER,
    is_negative,
    is_valid_email,
    is_valid_msisdn,
)
from airledger.functions.rules import first_matching_rule
from airledger.operators.running import with_preceding_aggregates
from airledger.operators.skew import with_exists_flag
from airledger.sources.feeds import (
    CDR_FEED,
    ENROLMENT_FEED,
    SUBSCRIBER_FEED,
    TARIFF_FEED,
    Feed,
)
from airledger.sources.tables import CALL_DIRECTIONS, CALL_TYPES

STAGED = "STAGED"
DROPPED = ("UNREADABLE", "REPEAT", "UNKNOWN_SUBSCRIBER")
REJECTED = {
    "BAD_MSISDN": "The phone number is not +27 and nine digits.",
    "BAD_STATUS": "A feed may not set this status.",
    "BAD_EMAIL": "The e-mail address is malformed.",
    "MISSING_NAME": "The first or the last name is missing.",
    "BAD_FEE": "The monthly fee is missing or not above 0.",
    "BAD_DATES": "The end date does not follow the start date.",
    "BAD_PLAN_ID": "The plan id is not a whole number.",
    "MISSING_FIELD": "The plan has no name or no first valid day.",
    "DUPLICATE_ID": "An earlier line of the file has the same plan id.",
    "MISSING_START": "The start is missing.",
    "UNKNOWN_PLAN": "No staged tariff has this plan id.",
    "BAD_TYPE": "The type of usage is unknown.",
    "NEGATIVE_DURATION": "The duration is below 0.",
    "BAD_DIRECTION": "The direction is unknown.",
    "BAD_TIMES": "The end time does not follow the start time.",
    "OVERFLOW": "The duration or the cost is too large to store.",
    "ALREADY_STAGED": "Staging still holds this key from an earlier load.",
}

# Subscribers can only be terminated in the billing system, never through a feed.
FEED_STATUSES = ("ACTIVE", "SUSPENDED", "INACTIVE")
MAX_DURATION_SEC = 99_999


def is_staged() -> Column:
    return F.col("outcome") == STAGED


def is_rejected() -> Column:
    return ~F.col("outcome").isin(STAGED, *DROPPED)


def screen_subscribers(records: DataFrame) -> DataFrame:
    """Validate subscriber records and flag duplicate MSISDNs within each file.

    Only the first readable record per MSISDN is considered, even if it is then rejected.
    """
    unreadable = F.col("_unreadable")
    with_prior_counts = with_preceding_aggregates(
        records.withColumn("_unreadable", SUBSCRIBER_FEED.unreadable()),
        ["msisdn", "file_date"],
        ["position"],
        sums={"_earlier": (~unreadable).cast("int")},
    )
    rules = {
        "UNREADABLE": unreadable,
        "REPEAT": F.col("_earlier") > 0,
        "BAD_MSISDN": ~is_valid_msisdn(F.col("msisdn")),
        "BAD_STATUS": ~F.col("status").isin(*FEED_STATUSES),
        "BAD_EMAIL": ~is_valid_email(F.col("email_address")),
        "MISSING_NAME": F.col("first_name").isNull() | F.col("last_name").isNull(),
    }
    return with_prior_counts.select(*records.columns, _evaluate_rules(rules))


def validate_tariffs(records: DataFrame) -> DataFrame:
    """Validate tariff records, accepting the first *valid* record per plan id in each file.

    Rejected records are ignored when checking for duplicates.
    """
    rules = {
        "UNREADABLE": TARIFF_FEED.unreadable(),
        "BAD_FEE": F.col("monthly_fee").isNull()
        | (_cast_field(TARIFF_FEED, "monthly_fee") <= 0),
        "BAD_DATES": _cast_field(TARIFF_FEED, "valid_to")
        < _cast_field(TARIFF_FEED, "valid_from"),
        "BAD_PLAN_ID": F.col("_id").isNull(),
        "MISSING_FIELD": F.col("plan_name").isNull() | F.col("valid_from").isNull(),
    }
    with_prior_counts = with_preceding_aggregates(
        records.withColumn("_id", ID.parse(F.col("plan_id"))).select(
            "*", _evaluate_rules(rules)
        ),
        ["_id", "file_date"],
        ["position"],
        sums={"_earlier": is_staged().cast("int")},
    )
    return with_prior_counts.select(
        *records.columns, _override_outcome(F.col("_earlier") > 0, "DUPLICATE_ID")
    )


def validate_enrolments(
    records: DataFrame, subscribers: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Validate enrolments against the subscribers and tariffs staged for the same file date."""
    flagged = with_exists_flag(
        _with_known_subscriber_flag(records, subscribers).withColumn(
            "_id", ID.parse(F.col("plan_id"))
        ),
        tariffs.withColumnRenamed("plan_id", "_id"),
        ["_id", "file_date"],
        "_priced",
    )
    start, end = (
        _cast_field(ENROLMENT_FEED, name)
        for name in ("plan_start_date", "plan_end_date")
    )
    rules = {
        "UNREADABLE": ENROLMENT_FEED.unreadable(),
        "UNKNOWN_SUBSCRIBER": ~F.col("_known"),
        "MISSING_START": start.isNull(),
        "BAD_DATES": end <= start,
        "BAD_PLAN_ID": F.col("_id").isNull(),
        "UNKNOWN_PLAN": ~F.col("_priced"),
    }
    return flagged.select(*records.columns, _evaluate_rules(rules))


def validate_cdrs(records: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Validate CDRs against the subscribers staged for the same file date."""
    duration = F.col("call_duration_sec")
    cost = F.col("call_cost")
    # Decimal parsing is the most expensive load step, so skip strings too short to overflow.
    duration_overflow = (F.length(duration) > 5) & (
        F.round(NUMBER.parse(duration)) > MAX_DURATION_SEC
    )
    cost_overflow = (F.length(cost) > 8) & _cast_field(CDR_FEED, "call_cost").isNull()
    rules = {
        "UNREADABLE": CDR_FEED.unreadable(),
        "UNKNOWN_SUBSCRIBER": ~F.col("_known"),
        "MISSING_START": F.col("call_start_time").isNull(),
        "BAD_TYPE": ~F.col("call_type").isin(*CALL_TYPES),
        "NEGATIVE_DURATION": is_negative(duration),
        "BAD_DIRECTION": ~F.col("call_direction").isin(*CALL_DIRECTIONS),
        # Valid timestamps are fixed-width, so string order matches chronological order.
        "BAD_TIMES": F.col("call_end_time") <= F.col("call_start_time"),
        "OVERFLOW": duration_overflow | cost_overflow,
    }
    return _with_known_subscriber_flag(records, subscribers).select(
        *records.columns, _evaluate_rules(rules)
    )


def validate_cdrs_against_core(records: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Like ``validate_cdrs``, but match against the core subscriber table regardless of date."""
    subscriber_keys = records.select(
        "file_date", F.col("subscriber_msisdn").alias("msisdn")
    ).distinct()
    return validate_cdrs(
        records, subscriber_keys.join(subscribers, "msisdn", "left_semi")
    )


def validate_feed(
    feed: Feed, records: DataFrame, staged_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Validate any feed; ``staged_by_feed`` holds the staged rows of the feeds it depends on."""
    if feed is SUBSCRIBER_FEED:
        return screen_subscribers(records)
    if feed is TARIFF_FEED:
        return validate_tariffs(records)
    if feed is ENROLMENT_FEED:
        return validate_enrolments(
            records, staged_by_feed[SUBSCRIBER_FEED], staged_by_feed[TARIFF_FEED]
        )
    return validate_cdrs(records, staged_by_feed[SUBSCRIBER_FEED])


def validate_feeds(records: Mapping[Feed, DataFrame]) -> dict[Feed, DataFrame]:
    """Validate feeds given in dependency order, each date independently, without loading them."""
    validated_by_feed, staged_by_feed = {}, {}
    for feed, feed_records in records.items():
        validated_by_feed[feed] = validate_feed(feed, feed_records, staged_by_feed)
        staged_by_feed[feed] = select_staged_rows(feed, validated_by_feed[feed])
    return validated_by_feed


def reject_already_staged(
    feed: Feed, validated: DataFrame, existing: DataFrame
) -> DataFrame:
    """Reject subscriber or tariff records whose key is already in the ``existing`` staging rows."""
    key = feed.staging.key
    existing_keys = existing.select(F.col(key).alias("_key")).distinct()
    flagged = with_exists_flag(
        validated.withColumn("_key", _cast_field(feed, key)),
        existing_keys,
        ["_key"],
        "_held",
    )
    passthrough_cols = [name for name in validated.columns if name != "outcome"]
    return flagged.select(
        *passthrough_cols, _override_outcome(F.col("_held"), "ALREADY_STAGED")
    )


def cast_staging_columns(feed: Feed) -> dict[str, Column]:
    """Cast each field to its staging type. The values are only meaningful for staged records."""
    return {name: _cast_field(feed, name) for name in feed.field_names}


def select_staged_rows(feed: Feed, validated: DataFrame) -> DataFrame:
    """Return the staged records, cast to their staging types, with their ``file_date``."""
    typed_cols = [
        column.alias(name) for name, column in cast_staging_columns(feed).items()
    ]
    return validated.filter(is_staged()).select("file_date", *typed_cols)


def _cast_field(feed: Feed, name: str) -> Column:
    """Cast a readable field to its staging type, rounding numbers half away from zero."""
    data_type = feed.staging.columns[name]
    direct_cast = f"try_cast({name} as {data_type})"
    rounded_cast = f"cast(try_cast({name} as decimal(9,0)) as int)"
    return F.expr(
        f"if(contains({name}, '.'), {rounded_cast}, {direct_cast})"
        if data_type == "int"
        else direct_cast
    )


def _evaluate_rules(rules: Mapping[str, Column]) -> Column:
    return first_matching_rule(rules, STAGED).alias("outcome")


def _override_outcome(condition: Column, outcome: str) -> Column:
    return (
        F.when(is_staged() & condition, outcome)
        .otherwise(F.col("outcome"))
        .alias("outcome")
    )


def _with_known_subscriber_flag(
    records: DataFrame, subscribers: DataFrame
) -> DataFrame:
    known_subscribers = subscribers.withColumnRenamed("msisdn", "subscriber_msisdn")
    return with_exists_flag(
        records, known_subscribers, ["subscriber_msisdn", "file_date"], "_known"
    )
