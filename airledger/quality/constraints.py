"""Core table constraints. Parquet does not enforce them, so they are validated with queries."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.formats import has_email_shape
from airledger.functions.money import TOTAL_TYPE, total, integer_sum
from airledger.functions.rating import RATE_COLUMNS
from airledger.operators.parallel import union_all
from airledger.sources import tables
from airledger.sources.tables import (
    CDRS,
    ENROLMENTS,
    INVOICES,
    NOTIFICATIONS,
    PAYMENTS,
    SUBSCRIBERS,
    TARIFFS,
    Table,
)


class ForeignKey(NamedTuple):
    """A reference from a child column to a parent column. Deletes cascade to the child rows."""

    child: Table
    column: str
    parent: Table
    parent_column: str


# In dependency order: parent tables before child tables.
FOREIGN_KEYS = (
    ForeignKey(ENROLMENTS, "subscriber_msisdn", SUBSCRIBERS, "msisdn"),
    ForeignKey(ENROLMENTS, "plan_id", TARIFFS, "plan_id"),
    ForeignKey(CDRS, "subscriber_msisdn", SUBSCRIBERS, "msisdn"),
    ForeignKey(NOTIFICATIONS, "subscriber_id", SUBSCRIBERS, "subscriber_id"),
    ForeignKey(INVOICES, "subscriber_id", SUBSCRIBERS, "subscriber_id"),
    ForeignKey(PAYMENTS, "invoice_id", INVOICES, "invoice_id"),
)

# Each table's primary key (its first column) is implicitly required and unique.
REQUIRED_COLUMNS = {
    SUBSCRIBERS: ("msisdn", "first_name", "last_name"),
    TARIFFS: ("plan_name", "monthly_fee", "valid_from"),
    ENROLMENTS: ("subscriber_msisdn", "plan_id", "plan_start_date"),
    CDRS: ("subscriber_msisdn", "call_start_time"),
    INVOICES: (
        "subscriber_id",
        "billing_period_start",
        "billing_period_end",
        "total_amount_due",
        "due_date",
    ),
    PAYMENTS: ("invoice_id", "payment_amount"),
    NOTIFICATIONS: ("subscriber_id",),
}
UNIQUE_COLUMNS = {SUBSCRIBERS: ("msisdn",), TARIFFS: ("plan_name",)}
ALLOWED_VALUES = {
    SUBSCRIBERS: {"status": tables.SUBSCRIBER_STATUSES},
    CDRS: {"call_type": tables.CALL_TYPES, "call_direction": tables.CALL_DIRECTIONS},
    INVOICES: {"status": tables.INVOICE_STATUSES},
    NOTIFICATIONS: {
        "notification_type": tables.NOTIFICATION_TYPES,
        "status": tables.NOTIFICATION_STATUSES,
        "channel": tables.NOTIFICATION_CHANNELS,
    },
}
# Maximum length of each string column, in characters.
MAX_LENGTHS = {
    SUBSCRIBERS: {
        "msisdn": 15,
        "first_name": 100,
        "last_name": 100,
        "email_address": 100,
        "status": 20,
    },
    TARIFFS: {"plan_name": 50, "description": 255},
    ENROLMENTS: {"subscriber_msisdn": 15},
    CDRS: {
        "subscriber_msisdn": 15,
        "call_type": 20,
        "destination_number": 20,
        "call_direction": 10,
        "source_file_name": 255,
    },
    PAYMENTS: {"payment_method": 20, "reference_number": 50},
    NOTIFICATIONS: {"message": 4000},
}
NON_NEGATIVE_COLUMNS = {
    TARIFFS: ("monthly_fee", *RATE_COLUMNS, *tables.ALLOWANCES),
    CDRS: ("call_duration_sec", "call_cost"),
    INVOICES: ("total_amount_due",),
}
# (start, end) column pairs; the end must not precede the start.
INTERVAL_COLUMNS = {
    TARIFFS: ("valid_from", "valid_to"),
    ENROLMENTS: ("plan_start_date", "plan_end_date"),
    CDRS: ("call_start_time", "call_end_time"),
}
MONEY_COLUMN = {
    TARIFFS: "monthly_fee",
    CDRS: "call_cost",
    INVOICES: "total_amount_due",
    PAYMENTS: "payment_amount",
}


def build_violation_conditions(table: Table) -> dict[str, Column]:
    """Map each row-level rule of ``table`` to a predicate matching the rows that violate it."""
    rules = {
        f"{name} required": F.col(name).isNull() for name in REQUIRED_COLUMNS[table]
    }
    for name, allowed in ALLOWED_VALUES.get(table, {}).items():
        rules[f"{name} in list"] = ~F.col(name).isin(*allowed)
    for name, max_length in MAX_LENGTHS.get(table, {}).items():
        rules[f"{name} width"] = F.length(name) > max_length
    for name in NON_NEGATIVE_COLUMNS.get(table, ()):
        rules[f"{name} not negative"] = F.col(name) < 0
    if table in INTERVAL_COLUMNS:
        start, end = INTERVAL_COLUMNS[table]
        rules[f"{end} not before start"] = F.col(end) < F.col(start)
    if table is SUBSCRIBERS:
        rules["email_address shape"] = ~has_email_shape(F.col("email_address"))
    if table is INVOICES:
        start = F.col("billing_period_start")
        end = F.col("billing_period_end")
        rules["billing_period_end after start"] = end <= start
    if table is PAYMENTS:
        rules["payment_amount positive"] = F.col("payment_amount") <= 0
    return rules


def build_constraint_report(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per table and rule, with counts of rows ``checked`` and ``violations``."""
    checks = []
    for table, df in table_dfs.items():
        checks.append(_check_rows(table, df))
        checks += [
            _check_unique(table, df, name)
            for name in (table.key, *UNIQUE_COLUMNS.get(table, ()))
        ]
    for foreign_key in FOREIGN_KEYS:
        if foreign_key.child in table_dfs and foreign_key.parent in table_dfs:
            checks.append(
                _check_foreign_key(
                    foreign_key,
                    table_dfs[foreign_key.child],
                    table_dfs[foreign_key.parent],
                )
            )
    return union_all(checks)


def compute_control_totals(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's row count, ID range and monetary total, for reconciling a load."""

    def compute_table_totals(table: Table, df: DataFrame) -> DataFrame:
        money_total = (
            total(MONEY_COLUMN[table])
            if table in MONEY_COLUMN
            else F.lit(None).cast(TOTAL_TYPE)
        )
        return df.agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(table.key).alias("min_id"),
            F.max(table.key).alias("max_id"),
            money_total.alias("money_total"),
        )

    return union_all(compute_table_totals(table, df) for table, df in table_dfs.items())


def _check_result_columns(
    table: Table, rule: str, checked_count: Column, violation_count: Column
) -> list[Column]:
    return [
        F.lit(table.name).alias("table_name"),
        F.lit(rule).alias("rule"),
        checked_count.alias("checked"),
        violation_count.alias("violations"),
    ]


def _check_rows(table: Table, df: DataFrame) -> DataFrame:
    rules = {
        f"{table.key} required": F.col(table.key).isNull(),
        **build_violation_conditions(table),
    }
    results = [
        F.struct(
            *_check_result_columns(table, rule, F.count("*"), F.count_if(is_violation))
        )
        for rule, is_violation in rules.items()
    ]
    return df.agg(F.array(*results).alias("findings")).select(F.inline("findings"))


def _check_unique(table: Table, df: DataFrame, column: str) -> DataFrame:
    duplicate_count = F.when(F.col(column).isNotNull(), F.col("count") - 1)
    result_cols = _check_result_columns(
        table, f"{column} unique", integer_sum("count"), integer_sum(duplicate_count)
    )
    return df.groupBy(column).count().agg(*result_cols)


def _check_foreign_key(
    foreign_key: ForeignKey, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    child_key = F.col(foreign_key.column)
    parent_keys_df = parent_df.select(
        F.col(foreign_key.parent_column).alias("parent")
    ).distinct()
    orphan_count = F.when(
        child_key.isNotNull() & F.col("parent").isNull(), F.col("count")
    )
    rule = f"{foreign_key.column} in {foreign_key.parent.name}"
    return (
        child_df.groupBy(foreign_key.column)
        .count()
        .join(parent_keys_df, child_key == F.col("parent"), "left")
        .agg(
            *_check_result_columns(
                foreign_key.child, rule, integer_sum("count"), integer_sum(orphan_count)
            )
        )
    )
