"""Insert-only merges of staged CDRs into the CDR table. Existing records are never updated."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.calendar import date_of, days, start_of_day
from airledger.functions.money import zero_if_null
from airledger.merging.history import INSERT, record_history
from airledger.merging.outcome import (
    MergeOutcome,
    count_by_date,
    split_dates_by_validity,
)
from airledger.operators.bitmaps import with_bloom_filter_flag
from airledger.operators.parallel import run_in_parallel, union_all
from airledger.operators.skew import is_broadcastable, lookup
from airledger.sources.feeds import CDR_FEED
from airledger.sources.scratch import materialize
from airledger.sources.tables import CDR_KEY, CDRS, STAGED_CDRS, PartitionSpec
from airledger.sources.warehouse import Transaction
from airledger.staging.rejects import quarantine

# Limited by the bits available in a positive bigint bitmask.
_DATES_PER_PASS = 62
# A call day with less than this fraction of a batch's records is treated as late-arriving data.
_MAIN_DAY_MIN_FRACTION = 0.02
_CALL_DAY_PARTITION = PartitionSpec("call_start_time", "day")


def insert_new_cdrs(
    tx: Transaction, staged: DataFrame, dates: list[date]
) -> MergeOutcome:
    """Insert the records whose key was not in the table before their file date.

    Key comparison is not null-safe, so a record with a null call type or end time is always
    inserted. Duplicates within one date are also inserted. A date that would insert a negative
    cost is rolled back. The ``touched`` rows include their ``file_date``. ``staged`` is read more
    than once.
    """
    dates = sorted(dates)
    outcomes = [
        _insert_for_dates(tx, staged, dates[start : start + _DATES_PER_PASS])
        for start in range(0, len(dates), _DATES_PER_PASS)
    ]
    return MergeOutcome(
        CDRS,
        STAGED_CDRS,
        union_all(
            [
                _with_file_date(tx.read(CDRS, [])),
                *[outcome.touched for outcome in outcomes],
            ]
        ),
        {
            dt: row_count
            for outcome in outcomes
            for dt, row_count in outcome.applied.items()
        },
        {
            dt: reason
            for outcome in outcomes
            for dt, reason in outcome.rolled_back.items()
        },
    )


def insert_cdrs_once(tx: Transaction, staged: DataFrame) -> DataFrame:
    """Insert each new key exactly once, using null-safe equality. Safe to rerun.

    Records with a negative cost are quarantined individually, so no date is rolled back. Returns
    the inserted records, each taken from its earliest file date, with the number of staged
    occurrences in ``copies``. ``staged`` is read more than once.
    """
    has_negative_cost = F.coalesce(F.col("call_cost") < 0, F.lit(False))
    non_key_columns = [name for name in CDR_FEED.field_names if name not in CDR_KEY]
    deduplicated = (
        staged.filter(~has_negative_cost)
        .groupBy(CDR_KEY)
        .agg(
            F.min(F.struct("file_date", *non_key_columns)).alias("record"),
            F.count("*").alias("copies"),
        )
        .select(*CDR_KEY, "record.*", "copies")
    )
    existing_keys = (
        _read_existing_keys(tx, staged)
        .distinct()
        .toDF(*[f"stored_{name}" for name in CDR_KEY])
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"stored_{name}")) for name in CDR_KEY
    ]
    new_cdrs = tx.number(
        CDRS, deduplicated.join(existing_keys, join_condition, "left_anti")
    )
    rejected = staged.filter(has_negative_cost).withColumn(
        "outcome", F.lit("NEGATIVE_COST")
    )
    run_in_parallel(
        tx.spark,
        partial(_append_cdrs, tx, new_cdrs),
        partial(record_history, tx, CDRS, new_cdrs, INSERT, consecutive=True),
        partial(quarantine, tx, {CDR_FEED: rejected}),
    )
    return new_cdrs


def _read_existing_keys(tx: Transaction, staged: DataFrame) -> DataFrame:
    """Read the keys in the CDR table that may also appear in ``staged``.

    Unless the table is small enough to broadcast, only the call days in ``staged`` are read, in a
    single scan. Late-arriving records can span months, so a Bloom filter on their keys prunes the
    rows for those days before the shuffle.
    """
    existing_keys = tx.read(CDRS).select(CDR_KEY)
    if is_broadcastable(existing_keys):
        return existing_keys
    daily_counts = staged.groupBy(
        date_of(_CALL_DAY_PARTITION.column).alias(_CALL_DAY_PARTITION.column)
    ).count()
    counts = dict(daily_counts.selectExpr(_CALL_DAY_PARTITION.label, "count").collect())
    threshold = _MAIN_DAY_MIN_FRACTION * sum(counts.values())
    main_day_predicate = _CALL_DAY_PARTITION.holds(
        label for label, count in counts.items() if count >= threshold
    )
    late_counts = {label: count for label, count in counts.items() if count < threshold}
    existing_keys = tx.read(CDRS, {label[:-3] for label in counts}).select(CDR_KEY)
    flagged = with_bloom_filter_flag(
        existing_keys.filter(_CALL_DAY_PARTITION.holds(counts)),
        staged.filter(_CALL_DAY_PARTITION.holds(late_counts)),
        CDR_KEY,
        "sent_late",
        expected=sum(late_counts.values()),
    )
    return flagged.filter(F.expr(main_day_predicate) | F.col("sent_late")).select(
        CDR_KEY
    )


def _insert_for_dates(
    tx: Transaction, staged: DataFrame, dates: list[date]
) -> MergeOutcome:
    """Merge several dates in one pass, tracking each key's dates in a ``deliveries`` bitmask.

    The lowest bit represents the target table, so existing rows count as the earliest delivery.
    Only the few keys with multiple bits set are joined back to the records.
    """
    own_bit = F.col("own_bit")
    bit_position = F.array_position(days(dates), F.col("file_date")).cast("int")
    date_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
    records = staged.filter(F.col("file_date").isin(dates)).withColumn(
        "own_bit", date_bit
    )
    duplicate_keys = materialize(
        records.select(*CDR_KEY, own_bit)
        .union(_read_existing_keys(tx, records).select(*CDR_KEY, F.lit(1)))
        .dropna()
        .groupBy(CDR_KEY)
        .agg(F.bit_or(own_bit).alias("deliveries"))
        .filter(F.bit_count("deliveries") > 1)
    )
    candidates = lookup(records, duplicate_keys, CDR_KEY)

    def select_inserts(valid_dates: list[date]) -> DataFrame:
        valid_mask = 1 + sum(2 << dates.index(dt) for dt in valid_dates)
        earlier_bits = (
            zero_if_null("deliveries").bitwiseAND(own_bit - 1).bitwiseAND(valid_mask)
        )
        return candidates.filter(
            F.col("file_date").isin(valid_dates) & (earlier_bits == 0)
        )

    def find_violations(valid_dates: list[date]) -> DataFrame:
        rejected = select_inserts(valid_dates).filter(F.col("call_cost") < 0)
        return rejected.select("file_date", F.lit("NEGATIVE_COST").alias("reason"))

    valid_dates, rolled_back = split_dates_by_validity(dates, find_violations)
    if not valid_dates:
        return MergeOutcome(
            CDRS, STAGED_CDRS, _with_file_date(tx.read(CDRS, [])), {}, rolled_back
        )
    new_cdrs = tx.number(
        CDRS,
        select_inserts(valid_dates).drop("own_bit", "deliveries", "load_timestamp"),
    )
    inserted, applied_counts, _ = run_in_parallel(
        tx.spark,
        partial(_append_cdrs, tx, new_cdrs),
        partial(count_by_date, new_cdrs, valid_dates),
        partial(record_history, tx, CDRS, new_cdrs, INSERT, consecutive=True),
    )
    return MergeOutcome(CDRS, STAGED_CDRS, inserted, applied_counts, rolled_back)


def _append_cdrs(tx: Transaction, records: DataFrame) -> DataFrame:
    """Append records with ``created_at`` set to the start of their file date."""
    return _with_file_date(
        tx.append(CDRS, records.withColumn("created_at", start_of_day("file_date")))
    )


def _with_file_date(cdrs: DataFrame) -> DataFrame:
    return cdrs.withColumn("file_date", F.col("created_at").cast("date"))
