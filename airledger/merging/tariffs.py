"""Upsert staged tariffs by plan id."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.calendar import MAX_DATE, MIN_DATE, day, days, start_of_day
from airledger.functions.rating import RATE_COLUMNS
from airledger.functions.rules import first_matching_rule
from airledger.merging.outcome import (
    MergeOutcome,
    count_by_date,
    split_dates_by_validity,
)
from airledger.operators.parallel import run_in_parallel
from airledger.quality.constraints import MAX_LENGTHS
from airledger.sources.tables import ALLOWANCES, STAGED_TARIFFS, TARIFF_DETAILS, TARIFFS
from airledger.sources.warehouse import Transaction


@dataclass(frozen=True)
class TariffChangeSet:
    """Validated changes that have not yet been written to the ``stored`` tariff table.

    Attributes:
        accepted: The staged rows for the valid dates, which are listed in ``standing``.
        rolled_back: The reason code for each rolled-back date.
    """

    stored: DataFrame
    accepted: DataFrame
    standing: list[date]
    rolled_back: Mapping[date, str]

    def latest(self) -> DataFrame:
        """Return each accepted plan's latest details, ``first_file_date`` and ``last_file_date``."""
        return (
            self.accepted.groupBy("plan_id")
            .agg(
                F.max_by(F.struct(*TARIFF_DETAILS), "file_date").alias("details"),
                F.min("file_date").alias("first_file_date"),
                F.max("file_date").alias("last_file_date"),
            )
            .select("plan_id", "details.*", "first_file_date", "last_file_date")
        )


def get_plan_availability_dates(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return each ``plan_id`` with its earliest date in the tariff table as ``plan_since``."""
    plan_dates = accepted.select("plan_id", "file_date").union(
        stored.select("plan_id", day(MIN_DATE))
    )
    return plan_dates.groupBy("plan_id").agg(F.min("file_date").alias("plan_since"))


def upsert_tariffs(
    tx: Transaction, staged: DataFrame, dates: list[date]
) -> MergeOutcome:
    """Update existing plans and insert new ones. Staged nulls overwrite existing values."""
    return write_tariffs(tx, validate_tariff_changes(tx.read(TARIFFS), staged, dates))


def validate_tariff_changes(
    stored: DataFrame, staged: DataFrame, dates: list[date]
) -> TariffChangeSet:
    """Round the allowances to integers and determine which file dates can be applied.

    A date is rolled back if it has a negative rate or allowance, has a plan name over the length
    limit, or would result in duplicate plan names.
    """
    rounded = staged.withColumns(
        {name: F.round(name).cast("bigint") for name in ALLOWANCES}
    )
    valid_dates, rolled_back = split_dates_by_validity(
        dates, partial(_find_violations, stored, rounded)
    )
    accepted = rounded.filter(F.col("file_date").isin(valid_dates))
    return TariffChangeSet(stored, accepted, valid_dates, rolled_back)


def write_tariffs(tx: Transaction, change: TariffChangeSet) -> MergeOutcome:
    """Apply a change set. The affected rows also include their first and last file dates."""
    is_new = F.col("_stored").isNull()
    is_updated = ~is_new | (F.col("last_file_date") > F.col("first_file_date"))
    audit_cols = {
        "created_at": F.when(is_new, start_of_day("first_file_date")).otherwise(
            F.col("created_at")
        ),
        "created_by": F.when(is_new, tx.user).otherwise(F.col("created_by")),
        "updated_at": F.when(is_updated, start_of_day("last_file_date")),
        "updated_by": F.when(is_updated, tx.user),
    }
    creation_metadata = change.stored.selectExpr(
        "plan_id", "created_at", "created_by", "true as _stored"
    )
    upsert_rows = (
        change.latest()
        .join(creation_metadata, "plan_id", "left")
        .withColumns(audit_cols)
        .drop("_stored")
    )
    applied_counts = {}
    if change.standing:
        applied_counts, _ = run_in_parallel(
            tx.spark,
            partial(count_by_date, change.accepted, change.standing),
            partial(tx.upsert, TARIFFS, upsert_rows),
        )
    return MergeOutcome(
        TARIFFS, STAGED_TARIFFS, upsert_rows, applied_counts, change.rolled_back
    )


def _find_violations(
    stored: DataFrame, staged: DataFrame, dates: list[date]
) -> DataFrame:
    staged = staged.filter(F.col("file_date").isin(dates))
    reason = first_matching_rule(
        {
            "NEGATIVE_RATE": F.least(*RATE_COLUMNS) < 0,
            "NEGATIVE_LIMIT": F.least(*ALLOWANCES) < 0,
            "NAME_TOO_LONG": F.length("plan_name") > MAX_LENGTHS[TARIFFS]["plan_name"],
        }
    )
    invalid_rows = staged.select("file_date", reason.alias("reason")).dropna()

    name_history = stored.select(
        "plan_id", "plan_name", day(MIN_DATE).alias("since")
    ).union(staged.select("plan_id", "plan_name", "file_date"))
    next_version_date = F.lead("since").over(
        Window.partitionBy("plan_id").orderBy("since")
    )
    active_dates = F.filter(
        days(dates), lambda d: (d >= F.col("since")) & (d < F.col("until"))
    )
    duplicate_names = (
        name_history.withColumn("until", F.coalesce(next_version_date, day(MAX_DATE)))
        .select(F.explode(active_dates).alias("file_date"), "plan_name")
        .groupBy("file_date", "plan_name")
        .count()
        .filter(F.col("count") > 1)
    )
    return invalid_rows.union(
        duplicate_names.select("file_date", F.lit("DUPLICATE_NAME"))
    )
