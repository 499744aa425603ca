"""Pre-load validation of raw feed records against the core table constraints.

Each check covers all records, even those staging would reject, and evaluates rules independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.formats import ID, ascii_upper, has_email_shape, is_negative
from airledger.functions.money import zero_if_null
from airledger.operators.parallel import union_all
from airledger.quality.constraints import (
    ALLOWED_VALUES,
    NON_NEGATIVE_COLUMNS,
    REQUIRED_COLUMNS,
    INTERVAL_COLUMNS,
    MAX_LENGTHS,
)
from airledger.sources import tables
from airledger.sources.feeds import (
    CDR_FEED,
    ENROLMENT_FEED,
    SUBSCRIBER_FEED,
    TARIFF_FEED,
    Feed,
)

RecordsByFeed = Mapping[Feed, DataFrame]

_TARGET_TABLES = {
    SUBSCRIBER_FEED: tables.SUBSCRIBERS,
    TARIFF_FEED: tables.TARIFFS,
    ENROLMENT_FEED: tables.ENROLMENTS,
    CDR_FEED: tables.CDRS,
}
_BUSINESS_KEYS = {
    "SUBSCRIBER": (SUBSCRIBER_FEED, ["msisdn"]),
    "TARIFF_ID": (TARIFF_FEED, ["plan_id"]),
    "TARIFF_NAME": (TARIFF_FEED, ["plan_name"]),
    "ENROLMENT": (ENROLMENT_FEED, tables.ENROLMENT_KEY),
    "USAGE": (CDR_FEED, tables.CDR_KEY),
}


def count_missing_values(records: RecordsByFeed) -> DataFrame:
    """Count missing values per field and date, and report whether the core table allows them."""

    def build_metrics(feed: Feed, name: str) -> dict[str, Column]:
        table = _TARGET_TABLES[feed]
        is_required = F.lit(name == table.key or name in REQUIRED_COLUMNS[table])
        missing_count = F.count("*") - F.count(name)
        return {
            "feed": F.lit(feed.name),
            "file_date": F.col("file_date"),
            "field": F.lit(name),
            "records": F.count("*"),
            "missing": missing_count,
            "required": is_required,
            "passed": ~is_required | (missing_count == 0),
        }

    return union_all(
        _aggregate_metrics(
            df, ["file_date"], [build_metrics(feed, name) for name in feed.field_names]
        )
        for feed, df in records.items()
    )


def find_duplicate_keys(records: RecordsByFeed) -> DataFrame:
    """Find duplicate business keys per file date; ``variants`` > 1 means the records conflict."""

    def find_duplicates(key_name: str, feed: Feed, key_cols: list[str]) -> DataFrame:
        content_cols = [name for name in feed.field_names if name != "source_file_name"]
        return (
            records[feed]
            .dropna(subset=key_cols)
            .groupBy("file_date", *content_cols)
            .count()
            .groupBy("file_date", *key_cols)
            .agg(F.sum("count").alias("records"), F.count("*").alias("variants"))
            .filter(F.col("records") > 1)
            .withColumns(
                {"key_name": F.lit(key_name), "key_text": F.concat_ws("|", *key_cols)}
            )
            .select("key_name", "file_date", "key_text", "records", "variants")
        )

    return union_all(
        find_duplicates(name, feed, key_cols)
        for name, (feed, key_cols) in _BUSINESS_KEYS.items()
    )


def find_orphans(
    records: RecordsByFeed,
    payment_requests: DataFrame,
    subscribers: DataFrame,
    tariffs: DataFrame,
    invoices: DataFrame,
) -> DataFrame:
    """Find MSISDNs, plans and invoices that incoming data references but no table or feed has."""
    orphan_value = F.col("orphan_value")

    def find_unmatched(
        reference: str,
        child_df: DataFrame,
        parent_df: DataFrame,
        join_key: Column = orphan_value,
    ) -> DataFrame:
        return (
            child_df.toDF("orphan_value")
            .dropna()
            .groupBy(orphan_value)
            .agg(F.count("*").alias("records"))
            .join(
                parent_df.toDF("parent").distinct(),
                join_key == F.col("parent"),
                "left_anti",
            )
            .select(
                F.lit(reference).alias("reference"),
                orphan_value.cast("string"),
                "records",
            )
        )

    msisdns_df = subscribers.select("msisdn").union(
        records[SUBSCRIBER_FEED].select("msisdn")
    )
    plan_ids_df = tariffs.select("plan_id").union(
        records[TARIFF_FEED].select(ID.parse(F.col("plan_id")))
    )
    invoice_ids_df = invoices.select("invoice_id")
    usage_df = records[CDR_FEED]
    enrolments_df = records[ENROLMENT_FEED]
    return union_all(
        [
            find_unmatched(
                "USAGE_SUBSCRIBER", usage_df.select("subscriber_msisdn"), msisdns_df
            ),
            find_unmatched(
                "ENROLMENT_SUBSCRIBER",
                enrolments_df.select("subscriber_msisdn"),
                msisdns_df,
            ),
            find_unmatched(
                "ENROLMENT_PLAN",
                enrolments_df.select("plan_id"),
                plan_ids_df,
                ID.parse(orphan_value),
            ),
            find_unmatched(
                "PAYMENT_INVOICE", payment_requests.select("invoice_id"), invoice_ids_df
            ),
        ]
    )


def find_domain_violations(records: RecordsByFeed) -> DataFrame:
    """Find values the core tables disallow, and flag those that trimming and uppercasing fix."""

    def build_violation(name: str, is_valid: Column, is_repairable: Column) -> Column:
        violation = F.struct(
            F.lit(name).alias("field"),
            F.col(name).alias("bad_value"),
            is_repairable.alias("repairable"),
        )
        return F.when(~is_valid, violation)

    def find_feed_violations(feed: Feed) -> DataFrame:
        violations = [
            build_violation(
                name, F.col(name).isin(*values), ascii_upper(F.trim(name)).isin(*values)
            )
            for name, values in ALLOWED_VALUES[_TARGET_TABLES[feed]].items()
        ]
        if feed is SUBSCRIBER_FEED:
            is_valid_email = has_email_shape(F.col("email_address"))
            violations.append(
                build_violation("email_address", is_valid_email, F.lit(False))
            )
        invalid_df = records[feed].filter(F.coalesce(*violations).isNotNull())
        return invalid_df.select(
            "file_date", F.inline(F.array_compact(F.array(*violations)))
        )

    return (
        union_all(map(find_feed_violations, (SUBSCRIBER_FEED, CDR_FEED)))
        .groupBy("field", "bad_value")
        .agg(
            F.count("*").alias("records"),
            F.min("file_date").alias("first_file_date"),
            F.max("file_date").alias("last_file_date"),
            F.bool_and("repairable").alias("repairable"),
        )
    )


def count_range_violations(records: RecordsByFeed) -> DataFrame:
    """Count negative amounts and inverted intervals per date, ignoring malformed values."""

    def build_metrics(
        rule: str, is_checked: Column, is_violation: Column
    ) -> dict[str, Column]:
        return {
            "rule": F.lit(rule),
            "file_date": F.col("file_date"),
            "checked": F.count_if(is_checked),
            "violations": F.count_if(is_checked & is_violation),
        }

    def check_feed(feed: Feed) -> DataFrame:
        amount_cols = NON_NEGATIVE_COLUMNS.get(_TARGET_TABLES[feed], ())
        start, end = INTERVAL_COLUMNS[_TARGET_TABLES[feed]]
        negative_flags = [
            is_negative(F.col(name)).alias(f"{name}_below_0") for name in amount_cols
        ]
        typed_df = records[feed].select(
            "file_date", *[field.typed() for field in feed.fields], *negative_flags
        )
        ends_before_start = F.col(end) < F.col(start)
        metric_sets = [
            build_metrics(name, F.col(name).isNotNull(), F.col(f"{name}_below_0"))
            for name in amount_cols
        ]
        metric_sets.append(
            build_metrics(end, ends_before_start.isNotNull(), ends_before_start)
        )
        return _aggregate_metrics(typed_df, ["file_date"], metric_sets)

    return union_all(map(check_feed, (TARIFF_FEED, ENROLMENT_FEED, CDR_FEED)))


def profile_text_lengths(records: RecordsByFeed) -> DataFrame:
    """Report each text field's maximum length and how many values exceed the core column width."""

    def build_metrics(feed: Feed, name: str, width: int) -> dict[str, Column]:
        length = F.length(name)
        return {
            "feed": F.lit(feed.name),
            "field": F.lit(name),
            "width": F.lit(width),
            "max_length": zero_if_null(F.max(length)),
            "too_long": F.count_if(length > width),
            "too_long_in_bytes": F.count_if(
                (length <= width) & (F.octet_length(name) > width)
            ),
        }

    return union_all(
        _aggregate_metrics(
            df,
            [],
            [
                build_metrics(feed, *limit)
                for limit in MAX_LENGTHS[_TARGET_TABLES[feed]].items()
            ],
        )
        for feed, df in records.items()
    )


def _aggregate_metrics(
    df: DataFrame, keys: Sequence[str], metric_sets: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute one report row per group and metric set in a single pass.

    Each metric set maps output column names to aggregate expressions.
    """
    structs = [
        F.struct(*[expr.alias(name) for name, expr in metrics.items()])
        for metrics in metric_sets
    ]
    return (
        df.groupBy(*keys)
        .agg(F.array(*structs).alias("lines"))
        .select(F.inline("lines"))
    )
