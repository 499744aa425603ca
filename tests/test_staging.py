"""Tests for staging reads, writes, logging and archiving. All feed records are synthetic."""

from __future__ import annotations

import csv
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airledger.sources.dataset import Dataset
from airledger.sources.feeds import (
    CDR_FEED,
    ENROLMENT_FEED,
    FEEDS,
    SUBSCRIBER_FEED,
    TARIFF_FEED,
)
from airledger.sources.inbox import Inbox
from airledger.sources.tables import (
    ERROR_LOG,
    IMPORT_LOG,
    STAGED_CDRS,
    STAGED_SUBSCRIBERS,
    STAGING_TABLES,
)
from airledger.staging.archive import ARCHIVE_LEDGER, archive_queued_files
from airledger.staging.loader import LoadFailed, stage_all, stage_dates, stage_feed
from airledger.staging.rejects import read_quarantined_records
from tests.support.compare import sort_rows, values
from tests.support.exports import write_export
from tests.support.odd_books import generate_edge_case_tables
from tests.support.rows import (
    ANN,
    BEN,
    DAY_1,
    DAY_2,
    NOW,
    deliver,
    write_daily_feeds,
    write_feed_part,
)


def list_file_names(folder):
    return sorted(path.name for path in Path(folder).glob("[!.]*"))


def test_edge_case_feeds_round_trip_through_csv(spark, tmp_path):
    dataset = Dataset(spark, write_export(tmp_path, generate_edge_case_tables()))
    inbox = dataset.open_inbox()
    for feed in FEEDS:
        columns = ["file_date", *feed.field_names]
        assert values(inbox.read(feed), *columns) == values(
            dataset.records(feed), *columns
        )


def test_special_characters_round_trip_through_csv(spark, inbox):
    characters = ['"', ",", "\\", " ", "\t", "#", "\0", "\ufeff", "é"]
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(characters, repeat=size)
    ]
    rows = [(DAY_1, text, None, text, text, text) for text in texts]
    rows += [(DAY_1, *ENROLMENT_FEED.field_names), (DAY_1, *[None] * 5)]
    records_df = spark.createDataFrame(
        rows, f"file_date date, {ENROLMENT_FEED.csv_schema}"
    )
    inbox.deliver(ENROLMENT_FEED, records_df)
    assert values(inbox.read(ENROLMENT_FEED), *records_df.columns) == sort_rows(rows)

    with open(
        Path(inbox.folder, ENROLMENT_FEED.file_name(DAY_2)), "w", encoding="utf-8"
    ) as file:
        csv.writer(file).writerows(
            [ENROLMENT_FEED.field_names, *[row[1:] for row in rows]]
        )
    external_rows = values(
        inbox.read(ENROLMENT_FEED, [DAY_2]), *ENROLMENT_FEED.field_names
    )
    assert external_rows == sort_rows(row[1:] for row in rows)


def test_malformed_line_does_not_fail_read_or_consume_next_line(inbox):
    # Deliberately malformed: unclosed quote, text after a quote, invalid UTF-8, too many fields.
    malformed_lines = [
        b'a,"open',
        b'a,"shut"more,b',
        b"\xff\xfe,\x80",
        b"a" + b"," * 30_000,
    ]
    lines = [
        b"header",
        *[line for malformed in malformed_lines for line in (malformed, ANN.encode())],
    ]
    Path(inbox.folder, CDR_FEED.file_name(DAY_1)).write_bytes(b"\r\n".join(lines))
    msisdns = [
        msisdn for msisdn, *_ in values(inbox.read(CDR_FEED), *CDR_FEED.field_names)
    ]
    assert (len(msisdns), msisdns.count(ANN)) == (8, 4)


def test_line_with_over_a_million_fields_is_flagged_unreadable(inbox):
    deliver(inbox, CDR_FEED, DAY_1, ANN, "a," * 1_100_000, BEN)
    assert inbox.read(CDR_FEED).filter(CDR_FEED.unreadable()).count() == 1
    assert values(inbox.read_typed(CDR_FEED), "subscriber_msisdn") == [ANN, BEN]


def test_read_typed_parses_quoted_and_short_lines_and_drops_invalid_ones(inbox):
    lines = [
        f'{ANN},"Ann ""A"", Jo", Ash ,1990-01-31',
        f'{BEN},""',
        f"{BEN},B,B,31/01/1990",
    ]
    deliver(inbox, SUBSCRIBER_FEED, DAY_1, *lines)
    typed_df = inbox.read_typed(SUBSCRIBER_FEED)
    assert values(
        typed_df, "msisdn", "first_name", "last_name", "date_of_birth", "status"
    ) == [
        (ANN, 'Ann "A", Jo', " Ash ", date(1990, 1, 31), None),
        (BEN, None, None, None, None),
    ]
    assert inbox.read(SUBSCRIBER_FEED).count() == 3


def test_files_are_selected_by_feed_and_date(inbox):
    write_daily_feeds(inbox, DAY_1)
    deliver(inbox, SUBSCRIBER_FEED, DAY_2, BEN)
    for invalid_name in (
        "subscriber_data_20251399.csv",
        "subscriber_data_20250703.csv.tmp",
    ):
        (Path(inbox.folder) / invalid_name).touch()
    assert (inbox.dates(), inbox.dates([CDR_FEED])) == ([DAY_1, DAY_2], [DAY_1])
    assert values(inbox.read(SUBSCRIBER_FEED, [DAY_2]), "file_date", "msisdn") == [
        (DAY_2, BEN)
    ]
    assert inbox.read(CDR_FEED, [DAY_2]).isEmpty()


def test_line_order_is_preserved_across_input_partitions(spark, inbox):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    deliver(inbox, SUBSCRIBER_FEED, DAY_1, *[f"{ANN},{i}" for i in range(200)])
    records_df = Inbox(session, inbox.folder, inbox.archive_folder).read(
        SUBSCRIBER_FEED
    )
    records_df = records_df.withColumn("task", F.spark_partition_id())
    rows = values(records_df, "position", "first_name", "task")
    assert [int(text) for _, text, _ in rows] == list(range(200))
    assert len({partition_id for _, _, partition_id in rows}) > 5


def test_load_stages_logs_quarantines_and_archives(warehouse, inbox):
    write_daily_feeds(inbox, DAY_1)
    cdr_lines = [
        f"{ANN},SMS,2025-05-02 10:00:00",
        f"{ANN},FAX,2025-06-02 10:00:00",
        f"{BEN},SMS",
    ]
    deliver(inbox, CDR_FEED, DAY_1, *cdr_lines)
    original_bytes = (Path(inbox.folder) / TARIFF_FEED.file_name(DAY_1)).read_bytes()
    stage_all(warehouse, inbox, DAY_1)

    staged_df = warehouse.read(STAGED_CDRS)
    assert values(staged_df, "call_start_time", "load_timestamp") == [
        (datetime(2025, 5, 2, 10), NOW)
    ]
    assert "call_month=2025-05" in staged_df.inputFiles()[0]
    assert values(
        warehouse.read(ERROR_LOG), "affected_table", "reason", "raw_record"
    ) == [("STAGING_CDR", "BAD_TYPE", f"{ANN},FAX,2025-06-02 10:00:00,,,,,")]
    quarantined = values(
        read_quarantined_records(warehouse.snapshot(), CDR_FEED),
        "subscriber_msisdn",
        "outcome",
    )
    assert quarantined == [(ANN, "BAD_TYPE"), (BEN, "UNKNOWN_SUBSCRIBER")]
    assert ("FULL_LOAD", 4, 1) in values(
        warehouse.read(IMPORT_LOG), "source", "record_count", "error_count"
    )
    assert list_file_names(inbox.folder) == ["cdr_data_20250701.csv"]
    archived_names = values(warehouse.read(ARCHIVE_LEDGER), "file_name")
    assert list_file_names(inbox.archive_folder) == [
        f"{name}_Processed" for name in archived_names
    ]
    assert (
        Path(inbox.archive_folder) / f"{archived_names[-1]}_Processed"
    ).read_bytes() == original_bytes


def test_load_without_readable_tariffs_fails_after_staging_subscribers(
    warehouse, inbox
):
    write_daily_feeds(inbox, DAY_1)
    deliver(inbox, TARIFF_FEED, DAY_1, "1,Plan 1,,ten")
    with pytest.raises(LoadFailed, match="tariff_plan_data_20250701.csv"):
        stage_all(warehouse, inbox, DAY_1)
    assert values(warehouse.read(IMPORT_LOG), "source") == ["SUBSCRIBER_FILE"]
    assert values(warehouse.read(ERROR_LOG), "reason") == ["NO_READABLE_RECORD"]
    assert list_file_names(inbox.archive_folder) == [
        "subscriber_data_20250701.csv_Processed"
    ]
    assert warehouse.read(STAGED_CDRS).isEmpty()


@pytest.mark.parametrize(
    ("clear", "staged_on", "rejects"), [(True, DAY_2, 0), (False, DAY_1, 2)]
)
def test_staging_is_cleared_only_on_request(
    warehouse, inbox, clear, staged_on, rejects
):
    for file_date in (DAY_1, DAY_2):
        write_daily_feeds(inbox, file_date)
        stage_all(warehouse, inbox, file_date, clear_staging=clear)
    assert values(warehouse.read(STAGED_SUBSCRIBERS), "file_date") == [staged_on]
    assert values(warehouse.read(ERROR_LOG), "reason") == ["ALREADY_STAGED"] * rejects


def test_multi_date_load_keeps_only_last_date_in_staging(warehouse, inbox):
    for file_date in (DAY_1, DAY_2):
        write_daily_feeds(inbox, file_date)
    stage_dates(warehouse, inbox, [DAY_1, DAY_2])
    assert [values(warehouse.read(table), "file_date") for table in STAGING_TABLES] == [
        [DAY_2]
    ] * 4


def test_incomplete_delivery_is_not_treated_as_missing(warehouse, inbox):
    write_feed_part(inbox, CDR_FEED, DAY_1, 0, ANN)
    with pytest.raises(LoadFailed, match="not complete"):
        stage_feed(warehouse, inbox, CDR_FEED, DAY_1)
    assert warehouse.read(IMPORT_LOG).isEmpty()


def test_single_feed_is_validated_against_staged_data(warehouse, inbox):
    write_daily_feeds(inbox, DAY_1)
    for feed in (SUBSCRIBER_FEED, CDR_FEED):
        stage_feed(warehouse, inbox, feed, DAY_1)
    log_entries = values(warehouse.read(IMPORT_LOG), "source", "record_count")
    assert log_entries == [("CDR_FILE", 1), ("SUBSCRIBER_FILE", 1)]


def test_archive_failure_is_recorded_and_retried(spark, warehouse, inbox, tmp_path):
    file = deliver(inbox, SUBSCRIBER_FEED, DAY_1, f"{ANN},Ann,Ash")
    Path(inbox.archive_folder).write_text("a file where the folder should be")
    stage_feed(warehouse, inbox, SUBSCRIBER_FEED, DAY_1)
    assert warehouse.read(ARCHIVE_LEDGER).first().error_message
    assert file.exists()

    assert (
        archive_queued_files(
            warehouse, Inbox(spark, inbox.folder, str(tmp_path / "other"))
        )
        == []
    )
    assert not file.exists()


def test_redelivery_does_not_overwrite_archived_file(inbox):
    for msisdn in (ANN, BEN):
        name = deliver(inbox, CDR_FEED, DAY_1, msisdn).name
        inbox.archive(name)
        inbox.archive(name)
    archived = {
        n: Path(inbox.archive_folder, n).read_text()
        for n in list_file_names(inbox.archive_folder)
    }
    assert list(archived) == [f"{name}_Processed", f"{name}_Processed_2"]
    assert [text.split()[-1] for text in archived.values()] == [ANN, BEN]
