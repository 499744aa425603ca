"""Upserting staged enrolments by MSISDN, plan and start date."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.calendar import MIN_DATE, day, start_of_day
from airledger.functions.money import zero_if_null
from airledger.functions.rules import first_matching_rule
from airledger.merging.history import INSERT, UPDATE, record_history
from airledger.merging.outcome import (
    MergeOutcome,
    count_by_date,
    split_dates_by_validity,
)
from airledger.merging.tariffs import (
    TariffChangeSet,
    get_plan_availability_dates,
    write_tariffs,
)
from airledger.operators.parallel import run_in_parallel
from airledger.operators.skew import lookup
from airledger.sources.scratch import materialize
from airledger.sources.tables import (
    ENROLMENT_KEY,
    ENROLMENTS,
    STAGED_ENROLMENTS,
    TARIFFS,
)
from airledger.sources.warehouse import Transaction


def upsert_with_tariffs(
    tx: Transaction, staged: DataFrame, dates: list[date], change_set: TariffChangeSet
) -> list[MergeOutcome]:
    """Merge tariffs and enrolments in parallel. A new plan is only available from its file date."""
    return run_in_parallel(
        tx.spark,
        partial(write_tariffs, tx, change_set),
        partial(
            upsert_enrolments,
            tx,
            staged,
            dates,
            get_plan_availability_dates(change_set.stored, change_set.accepted),
        ),
    )


def upsert_enrolments(
    tx: Transaction,
    staged: DataFrame,
    dates: list[date],
    plans: DataFrame | None = None,
) -> MergeOutcome:
    """Update the end date of every matched row and insert all unmatched records.

    A date is rolled back if two of its records match the same row, or if it would insert an
    enrolment whose plan is not in the tariff table. ``plans`` optionally gives the date from which
    each plan is available.
    """
    existing = tx.read(ENROLMENTS)
    if plans is None:
        plans = tx.read(TARIFFS).select("plan_id", day(MIN_DATE).alias("plan_since"))
    keys = materialize(
        lookup(
            _group_deliveries_by_key(staged, existing), plans, ["plan_id"], costly=True
        )
    )
    valid_dates, rolled_back = split_dates_by_validity(
        dates, partial(_find_violations, keys)
    )
    deliveries = keys.select(
        *ENROLMENT_KEY, "is_stored", _filter_deliveries(valid_dates).alias("sent")
    )
    deliveries = deliveries.filter(F.size("sent") > 0)

    first_date = F.get("sent", 0)["file_date"]
    matched = lookup(existing, deliveries.filter("is_stored"), ENROLMENT_KEY, "inner")
    inserted = (
        lookup(staged, deliveries.filter("not is_stored"), ENROLMENT_KEY, "inner")
        .filter(F.col("file_date") == first_date)
        .select(*ENROLMENT_KEY, "plan_end_date", "is_stored", "sent")
        .withColumns({"created_at": start_of_day(first_date), "created_by": tx.user})
    )
    rows = matched.unionByName(inserted, allowMissingColumns=True)
    rows = rows.withColumn("is_new", ~F.col("is_stored"))
    if not valid_dates:
        return MergeOutcome(
            ENROLMENTS, STAGED_ENROLMENTS, _build_upsert_rows(rows), {}, rolled_back
        )

    rows = tx.number(ENROLMENTS, rows)
    upsert_rows = _build_upsert_rows(rows)
    changes = _build_change_records(rows)
    applied_counts, _, _ = run_in_parallel(
        tx.spark,
        partial(count_by_date, changes, valid_dates),
        partial(tx.upsert, ENROLMENTS, upsert_rows),
        partial(record_history, tx, ENROLMENTS, changes),
    )
    return MergeOutcome(
        ENROLMENTS, STAGED_ENROLMENTS, upsert_rows, applied_counts, rolled_back
    )


def find_duplicate_enrolments(staged: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Find keys duplicated within a file date. Those already in ``enrolments`` block its merge."""
    end_date = F.col("plan_end_date")
    distinct_end_count = F.count_distinct(end_date) + F.max(
        end_date.isNull().cast("int")
    )
    existing_counts = enrolments.groupBy(ENROLMENT_KEY).agg(
        F.count("*").alias("core_rows")
    )
    return (
        staged.groupBy("file_date", *ENROLMENT_KEY)
        .agg(
            F.count("*").alias("staged_records"),
            distinct_end_count.alias("distinct_ends"),
        )
        .filter(F.col("staged_records") > 1)
        .join(existing_counts, ENROLMENT_KEY, "left")
        .select(
            "file_date",
            *ENROLMENT_KEY,
            "staged_records",
            "distinct_ends",
            zero_if_null("core_rows").alias("core_rows"),
            F.col("core_rows").isNotNull().alias("blocks_merge"),
        )
    )


def _group_deliveries_by_key(staged: DataFrame, existing: DataFrame) -> DataFrame:
    """Return one row per staged key, with ``is_stored`` and its per-date deliveries in ``sent``."""
    existing_keys = existing.select(
        *ENROLMENT_KEY, F.lit(True).alias("is_stored")
    ).distinct()
    return (
        staged.groupBy(*ENROLMENT_KEY, "file_date")
        .agg(F.count("*").alias("records"), F.max("plan_end_date").alias("end"))
        .groupBy(ENROLMENT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("file_date", "records", "end"))).alias(
                "sent"
            )
        )
        .join(existing_keys, ENROLMENT_KEY, "left")
        .fillna({"is_stored": False})
    )


def _filter_deliveries(dates: list[date]) -> Column:
    return F.filter("sent", lambda delivery: delivery["file_date"].isin(dates))


def _find_violations(keys: DataFrame, dates: list[date]) -> DataFrame:
    is_update = F.col("is_stored") | (F.col("turn") > 0)
    plan_exists = F.coalesce(
        F.col("plan_since") <= F.col("delivery.file_date"), F.lit(False)
    )
    reason = first_matching_rule(
        {
            "AMBIGUOUS_UPDATE": is_update & (F.col("delivery.records") > 1),
            "UNKNOWN_PLAN": ~is_update & ~plan_exists,
        }
    )
    deliveries = keys.select(
        "*", F.posexplode(_filter_deliveries(dates)).alias("turn", "delivery")
    )
    return deliveries.select("delivery.file_date", reason.alias("reason")).dropna()


def _end_date_after_delivery(delivery_index: Column) -> Column:
    """Return a row's end date after the given delivery; index -1 gives the original end date.

    The delivery that inserts a row may contain several records for the same key, so each new row
    starts with its own end date.
    """
    use_own_end_date = (delivery_index < 0) | (F.col("is_new") & (delivery_index == 0))
    return F.when(use_own_end_date, F.col("plan_end_date")).otherwise(
        F.get("sent", delivery_index)["end"]
    )


def _build_upsert_rows(rows: DataFrame) -> DataFrame:
    updated = rows.withColumn(
        "plan_end_date", _end_date_after_delivery(F.size("sent") - 1)
    )
    return updated.select(*ENROLMENTS.columns, "is_new")


def _build_change_records(rows: DataFrame) -> DataFrame:
    delivery_index = F.col("turn")
    is_insert = F.col("is_new") & (delivery_index == 0)
    return rows.select("*", F.posexplode("sent").alias("turn", "delivery")).select(
        "subscriber_plan_id",
        *ENROLMENT_KEY,
        "delivery.file_date",
        _end_date_after_delivery(delivery_index).alias("plan_end_date"),
        F.when(~is_insert, _end_date_after_delivery(delivery_index - 1)).alias(
            "previous_end_date"
        ),
        F.when(is_insert, INSERT).otherwise(UPDATE).alias("change_type"),
        start_of_day("delivery.file_date").alias("change_timestamp"),
    )
