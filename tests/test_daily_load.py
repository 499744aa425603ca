"""Tests for merge, rollback and recovery in the daily load."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from airledger.merging.cdrs import insert_cdrs_once, insert_new_cdrs
from airledger.merging.core_load import MERGES, TOTAL_SOURCE, load_core, load_core_table
from airledger.merging.subscribers import upsert_subscribers
from airledger.merging.suspense import reprocess_suspended_usage
from airledger.operators.parallel import run_in_parallel
from airledger.plans.daily_load import DailyLoad
from airledger.sources import tables
from airledger.sources.feeds import CDR_FEED, SUBSCRIBER_FEED, TARIFF_FEED
from airledger.sources.inbox import Inbox
from airledger.sources.warehouse import Warehouse
from airledger.staging.late_files import LATE_DELIVERY
from airledger.staging.loader import empty_staging, stage_all
from airledger.staging.rejects import QUARANTINE, read_quarantined_records
from tests.support.compare import sort_rows, values
from tests.support.rows import (
    ANN,
    BEN,
    DAY_1,
    DAY_2,
    DAY_3,
    NOW,
    cdr,
    mark_delivery_complete,
    deliver,
    write_daily_feeds,
    write_feed_part,
    make_enrolment,
    make_tariff,
)


def counts(warehouse, *target_tables):
    return [warehouse.read(table).count() for table in target_tables]


def test_successful_core_load_writes_history_and_clears_staging(warehouse, inbox):
    write_daily_feeds(inbox, DAY_1)
    stage_all(warehouse, inbox, DAY_1)
    assert load_core_table(warehouse, tables.SUBSCRIBERS, DAY_1).applied == {DAY_1: 1}
    assert counts(warehouse, *tables.STAGING_TABLES) == [1, 1, 1, 1]

    assert load_core(warehouse, DAY_1) == (4, 0)
    assert counts(warehouse, *tables.STAGING_TABLES) == [0, 0, 0, 0]
    assert counts(warehouse, tables.ENROLMENT_HISTORY, tables.CDR_HISTORY) == [1, 1]
    changes = values(
        warehouse.read(tables.SUBSCRIBER_HISTORY), "change_type", "changed_by"
    )
    assert changes == [("INSERT", "clerk"), ("UPDATE", "clerk")]
    audit_values = values(
        warehouse.read(tables.SUBSCRIBERS), "created_by", "updated_by", "updated_at"
    )
    assert audit_values == [("clerk", "clerk", datetime(2025, 7, 1))]


def test_rollback_is_logged_and_does_not_block_other_merges(warehouse, inbox):
    write_daily_feeds(inbox, DAY_1, cost="-1")
    stage_all(warehouse, inbox, DAY_1)
    assert load_core(warehouse, DAY_1) == (3, 1)
    assert counts(warehouse, tables.ENROLMENTS, tables.CDRS, tables.CDR_HISTORY) == [
        1,
        0,
        0,
    ]
    assert counts(warehouse, *tables.STAGING_TABLES) == [1, 1, 1, 1]
    errors = values(warehouse.read(tables.ERROR_LOG), "affected_table", "reason")
    assert errors == [("CALL_DETAIL_RECORD", "NEGATIVE_COST")]

    empty_staging(warehouse)
    assert counts(warehouse, *tables.STAGING_TABLES) == [0, 0, 0, 0]


def test_usage_once_quarantines_invalid_cdr_without_rollback(warehouse, inbox):
    write_daily_feeds(inbox, DAY_1)
    deliver(
        inbox,
        CDR_FEED,
        DAY_1,
        *[f"{ANN},SMS,2025-06-01 10:00:00,,,,{cost}" for cost in (1, 1, -1)],
    )
    DailyLoad(warehouse, inbox, usage_once=True).run()
    assert counts(warehouse, tables.CDRS, tables.ERROR_LOG, tables.STAGED_CDRS) == [
        1,
        0,
        0,
    ]
    assert ("STAGING_CDR", 1) in values(
        warehouse.read(tables.IMPORT_LOG), "source", "record_count"
    )
    assert values(
        read_quarantined_records(warehouse.snapshot(), CDR_FEED), "outcome"
    ) == ["NEGATIVE_COST"]


def test_load_applies_files_exactly_once_despite_failure_at_each_step(
    warehouse, inbox, stop_in
):
    for file_date in (DAY_1, DAY_2):
        write_daily_feeds(inbox, file_date)

    def run_load():
        return DailyLoad(Warehouse(warehouse.spark, warehouse.root), inbox).run()

    for step in ("load_staging", "merge_staging", "close_dates"):
        with stop_in(f"airledger.plans.daily_load.{step}"):
            run_load()
    run_load()
    version = warehouse.version
    assert (run_load(), warehouse.version) == ([], version)
    assert DailyLoad(warehouse, inbox).states() == {DAY_1: "DONE", DAY_2: "DONE"}
    assert counts(warehouse, tables.CDRS, tables.CDR_HISTORY, tables.IMPORT_LOG) == [
        2,
        2,
        20,
    ]
    assert values(warehouse.read(tables.ERROR_LOG), "reason") == ["RUN_FAILED"] * 3
    assert inbox.dates() == []


def test_results_are_independent_of_batch_size(spark, tmp_path):
    def load_and_collect(dates_per_batch):
        folder = tmp_path / str(dates_per_batch)
        (folder / "inbox").mkdir(parents=True)
        inbox = Inbox(spark, str(folder / "inbox"))
        warehouse = Warehouse(spark, str(folder / "books"), clock=lambda: NOW)
        for file_date, name, cost in (
            (DAY_1, "Old", "-1"),
            (DAY_2, "Lost", "1"),
            (DAY_3, "New", "1"),
        ):
            write_daily_feeds(inbox, file_date, cost)
            deliver(inbox, SUBSCRIBER_FEED, file_date, f"{ANN},{name},Ash")
        deliver(inbox, TARIFF_FEED, DAY_2)
        DailyLoad(
            warehouse, inbox, needs_tariffs=True, dates_per_batch=dates_per_batch
        ).run()
        assert counts(warehouse, *tables.STAGING_TABLES) == [0, 0, 0, 0]
        load_core(warehouse, DAY_3)
        assert values(warehouse.read(tables.SUBSCRIBERS), "first_name") == ["New"]
        output_tables = [
            *MERGES,
            *tables.HISTORY_TABLES.values(),
            tables.IMPORT_LOG,
            tables.ERROR_LOG,
        ]
        surrogate_keys = ("log_id", "audit_id", "subscriber_plan_id")
        return [
            sort_rows(warehouse.read(table).drop(*surrogate_keys).collect())
            for table in output_tables
        ]

    daily_result, batch_result = run_in_parallel(
        spark, partial(load_and_collect, 1), partial(load_and_collect, 31)
    )
    assert daily_result == batch_result


def test_staging_retains_rolled_back_rows_only_for_last_date_in_batch(warehouse, inbox):
    for file_date in (DAY_1, DAY_2):
        write_daily_feeds(inbox, file_date, cost="-1")
    DailyLoad(warehouse, inbox).run()
    assert values(warehouse.read(tables.STAGED_SUBSCRIBERS), "file_date") == [DAY_2]


def test_merge_failure_is_isolated_to_its_table_and_date(warehouse, inbox, monkeypatch):
    def insert_then_fail(tx, staged_df, dates):
        outcome = insert_new_cdrs(tx, staged_df, dates)
        if DAY_2 in dates:
            raise OSError("disk gone")
        return outcome

    monkeypatch.setitem(MERGES, tables.CDRS, (tables.STAGED_CDRS, insert_then_fail))
    for file_date in (DAY_1, DAY_2):
        write_daily_feeds(inbox, file_date)
    DailyLoad(warehouse, inbox).run()
    assert counts(warehouse, *MERGES, tables.CDR_HISTORY, tables.STAGED_CDRS) == [
        1,
        1,
        2,
        1,
        1,
        1,
    ]
    (error,) = warehouse.read(tables.ERROR_LOG).collect()
    assert (error.file_date, error.reason) == (DAY_2, "MERGE_FAILED")
    assert "disk gone" in error.error_message
    totals_df = warehouse.read(tables.IMPORT_LOG).filter(
        F.col("source") == TOTAL_SOURCE
    )
    statuses = values(
        totals_df, "file_date", "status", F.col("error_message").isNotNull()
    )
    assert statuses == [(DAY_1, "SUCCESS", False), (DAY_2, "PARTIAL_SUCCESS", True)]


@pytest.mark.parametrize(
    ("reason", "table", "staged"),
    [
        ("NEGATIVE_RATE", tables.TARIFFS, [make_tariff(data_rate_per_mb=-1)]),
        ("NEGATIVE_LIMIT", tables.TARIFFS, [make_tariff(sms_limit=-1)]),
        ("NAME_TOO_LONG", tables.TARIFFS, [make_tariff(plan_name="n" * 100)]),
        ("DUPLICATE_NAME", tables.TARIFFS, [make_tariff(2, plan_name="Plan 1")]),
        ("AMBIGUOUS_UPDATE", tables.ENROLMENTS, [make_enrolment(0, ANN)] * 2),
        ("UNKNOWN_PLAN", tables.ENROLMENTS, [make_enrolment(0, ANN, plan_id=2)]),
        ("NEGATIVE_COST", tables.CDRS, [cdr(0, "2025-06-01", call_cost=-1)]),
    ],
)
def test_rollback_is_logged_with_reason(stocked, frame, reason, table, staged):
    warehouse = stocked(
        tariff_plans=[make_tariff()], subscriber_plans=[make_enrolment(1, ANN)]
    )
    staging_table = MERGES[table][0]
    original_rows = warehouse.read(table).collect()
    with warehouse.transaction() as tx:
        tx.append(
            staging_table,
            frame(staging_table, *[row | {"file_date": DAY_1} for row in staged]),
        )
    load_core_table(warehouse, table, DAY_1)
    errors = values(warehouse.read(tables.ERROR_LOG), "affected_table", "reason")
    assert (errors, warehouse.read(table).collect()) == (
        [(tables.TABLE_LABELS[table], reason)],
        original_rows,
    )


def test_late_arriving_file_is_quarantined_logged_and_reprocessed(warehouse, inbox):
    load = DailyLoad(warehouse, inbox)
    deliver(inbox, SUBSCRIBER_FEED, DAY_1, f"{ANN},Ann,Ash")
    load.run()
    deliver(inbox, SUBSCRIBER_FEED, DAY_1, f"{ANN},Again,Ash")
    late_file = deliver(
        inbox, CDR_FEED, DAY_1, f"{ANN},SMS,2025-06-01 10:00:00", f"{ANN},SMS"
    )
    assert load.late_files() == [late_file.name]
    assert [load.run(), load.run(), load.late_files()] == [[], [], []]
    assert values(
        read_quarantined_records(warehouse.snapshot(), CDR_FEED), "outcome"
    ) == [LATE_DELIVERY, LATE_DELIVERY]
    errors_df = warehouse.read(tables.ERROR_LOG).filter(
        F.col("reason") == LATE_DELIVERY
    )
    assert values(errors_df, "source_file") == [late_file.name]
    import_log = values(warehouse.read(tables.IMPORT_LOG), "source", "error_count")
    assert ("LATE_CDR_FILE", 2) in import_log
    with pytest.raises(ValueError, match="already loaded"):
        load.stage([DAY_1])

    assert reprocess_suspended_usage(warehouse).count() == 1
    assert values(
        read_quarantined_records(warehouse.snapshot(), CDR_FEED), "outcome"
    ) == ["MISSING_START"]


def test_load_waits_for_multipart_delivery_to_complete(warehouse, inbox):
    deliver(inbox, SUBSCRIBER_FEED, DAY_1, f"{ANN},Ann,Ash")
    deliver(inbox, SUBSCRIBER_FEED, DAY_2, f"{ANN},Ann,Ash")
    write_feed_part(inbox, CDR_FEED, DAY_1, 0, f"{ANN},SMS,2025-06-01 10:00:00")
    assert DailyLoad(warehouse, inbox).run() == []
    write_feed_part(inbox, CDR_FEED, DAY_1, 1, f"{ANN},SMS,2025-06-01 11:00:00")
    mark_delivery_complete(inbox, CDR_FEED, DAY_1)
    assert DailyLoad(warehouse, inbox).run() == [DAY_1, DAY_2]
    assert counts(warehouse, tables.CDRS, QUARANTINE) == [2, 0]


def test_suspended_usage_is_reprocessed_once_subscriber_exists(warehouse, inbox):
    deliver(
        inbox,
        CDR_FEED,
        DAY_1,
        *[f"{msisdn},SMS,2025-06-01 10:00:00" for msisdn in (ANN, BEN)],
        ANN,
    )
    deliver(inbox, SUBSCRIBER_FEED, DAY_2, f"{ANN},Ann,Ash")
    DailyLoad(warehouse, inbox).run()
    assert [reprocess_suspended_usage(warehouse).count() for _ in range(2)] == [1, 0]
    assert values(warehouse.read(tables.CDRS), "subscriber_msisdn") == [ANN]
    quarantined = values(
        read_quarantined_records(warehouse.snapshot(), CDR_FEED),
        "subscriber_msisdn",
        "outcome",
    )
    assert quarantined == [(ANN, "MISSING_START"), (BEN, "UNKNOWN_SUBSCRIBER")]


def test_changed_only_skips_history_for_unchanged_rows(warehouse, frame):
    names = {DAY_1: "Ann", DAY_2: "Ann", DAY_3: "Anne"}
    rows = [
        {"msisdn": ANN, "file_date": file_date, "first_name": name}
        for file_date, name in names.items()
    ]
    with warehouse.transaction() as tx:
        upsert_subscribers(
            tx, frame(tables.STAGED_SUBSCRIBERS, *rows), [*names], changed_only=True
        )
    assert values(warehouse.read(tables.SUBSCRIBER_HISTORY), "file_date") == [
        DAY_1,
        DAY_3,
    ]


def test_large_cdr_backlog_merge_matches_sequential_daily_merges(warehouse, frame):
    dates = [DAY_1 + timedelta(days=offset) for offset in range(70)]
    deliveries = [
        (0, "SMS", 1),
        (61, "SMS", 1),
        (69, "SMS", 1),
        (61, "DATA", -1),
        (62, "DATA", 1),
    ]
    rows = [
        cdr(
            0,
            "2025-06-01",
            call_type,
            call_end_time="2025-06-02",
            file_date=dates[offset],
            call_cost=cost,
        )
        for offset, call_type, cost in deliveries
    ]
    with warehouse.transaction() as tx:
        outcome = insert_new_cdrs(tx, frame(tables.STAGED_CDRS, *rows), dates)
    assert (list(outcome.rolled_back), len(outcome.applied)) == ([dates[61]], 69)
    assert values(outcome.touched, "file_date") == [dates[0], dates[62]]


def test_insert_cdrs_once_is_idempotent(warehouse, frame):
    rows = [
        cdr(0, "2025-06-01", kind=None, file_date=DAY_1, call_cost=cost)
        for cost in (1, 1, -1)
    ]
    with warehouse.transaction() as tx:
        staged_df = frame(tables.STAGED_CDRS, *rows)
        assert values(insert_cdrs_once(tx, staged_df), "copies") == [2]
        assert values(read_quarantined_records(tx, CDR_FEED), "call_cost") == ["-1.00"]
        assert insert_cdrs_once(tx, staged_df).isEmpty()
    assert counts(warehouse, tables.CDRS, tables.CDR_HISTORY) == [1, 1]
