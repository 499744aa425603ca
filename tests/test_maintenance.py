"""Maintenance jobs lose no data: rows are retained or moved to an archive or history table."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from airledger.maintenance.compaction import compact
from airledger.maintenance.daily_summary import read_summary, refresh_summary
from airledger.maintenance.deletes import purge_terminated, delete_expired_tariffs
from airledger.maintenance.usage_table import CDR_ARCHIVE, archive_billed, remove_copies
from airledger.sources.tables import CDR_HISTORY, CDRS, ENROLMENTS, HISTORY_TABLES
from airledger.sources.warehouse import Warehouse
from tests.support.compare import values
from tests.support.odd_books import HOT_MSISDN, generate_edge_case_tables
from tests.support.rows import ANN, cdr, invoice, subscriber


@pytest.fixture
def books(stocked):
    return stocked(**generate_edge_case_tables())


def assert_rows_archived(before, after, table, deleted_df):
    """Assert that exactly ``deleted_df`` was removed and recorded in the history table, if any."""
    assert not deleted_df.isEmpty()
    combined_df = after.read(table).union(deleted_df.select(*table.columns))
    assert values(combined_df, *table.columns) == values(
        before.read(table), *table.columns
    )
    if table in HISTORY_TABLES:
        shared_columns = [
            name for name in HISTORY_TABLES[table].columns if name in table.columns
        ]
        deletions = after.read(HISTORY_TABLES[table]).filter("change_type = 'DELETE'")
        assert values(deletions, *shared_columns) == values(deleted_df, *shared_columns)


def test_subscriber_purge_cascades_to_all_six_tables(books):
    before = books.snapshot()
    deleted_by_table = purge_terminated(books)
    assert len(deleted_by_table) == 6
    for table, deleted_df in deleted_by_table.items():
        assert_rows_archived(before, books, table, deleted_df)


def test_deleting_expired_tariffs_cascades_to_enrolments(books):
    before = books.snapshot()
    deleted_by_table = delete_expired_tariffs(books, date(2025, 6, 30))
    assert set(values(deleted_by_table[ENROLMENTS], "plan_id")) == {8}
    for table, deleted_df in deleted_by_table.items():
        assert_rows_archived(before, books, table, deleted_df)


def test_archiving_is_idempotent_and_preserves_all_records(books):
    before = books.snapshot()
    archive_billed(books)
    assert archive_billed(books).isEmpty()
    assert_rows_archived(before, books, CDRS, books.read(CDR_ARCHIVE))


def test_archiving_does_not_rewrite_unbilled_partitions(stocked, frame):
    warehouse = stocked(subscribers=[subscriber(1, ANN)], invoices=[invoice(1, 1, 0)])
    with warehouse.transaction() as tx:
        tx.append(CDRS, frame(CDRS, cdr(1, "2025-05-05"), cdr(2, "2025-06-06")))
    june_files = warehouse.read(CDRS, ["2025-06"]).inputFiles()
    assert values(archive_billed(warehouse), "cdr_id") == [1]
    assert warehouse.read(CDRS).inputFiles() == june_files


def test_deduplication_is_idempotent(books):
    before = books.snapshot()
    removed_df = remove_copies(books)
    assert remove_copies(books).isEmpty()
    assert_rows_archived(before, books, CDRS, removed_df)


def test_compaction_rewrites_only_the_target_partition(warehouse, frame):
    with warehouse.transaction() as tx:
        for row_id in (1, 2, 3):
            tx.append(
                CDRS,
                frame(CDRS, cdr(row_id, "2025-05-05"), cdr(row_id + 3, "2025-06-06")),
            )
    compact(warehouse, CDRS, ["2025-05"])
    assert [
        len(warehouse.read(CDRS, [m]).inputFiles()) for m in ("2025-05", "2025-06")
    ] == [1, 3]
    assert values(warehouse.read(CDRS), "cdr_id") == [1, 2, 3, 4, 5, 6]
    with pytest.raises(ValueError, match="no partitions"):
        compact(warehouse, CDR_HISTORY, ["2025-05"])


def test_compaction_clusters_by_msisdn_and_splits_hot_keys(crowded, books):
    compacted_df = compact(Warehouse(crowded, books.root), CDRS, ["2025-06"])
    msisdn_files = compacted_df.select(
        "subscriber_msisdn", F.input_file_name()
    ).distinct()
    file_counts = dict(msisdn_files.groupBy("subscriber_msisdn").count().collect())
    assert file_counts[HOT_MSISDN] > 1
    assert (
        sum(file_counts.values())
        <= len(file_counts) + len(compacted_df.inputFiles()) - 1
    )


def test_summary_counts_each_record_once_regardless_of_created_at(stocked, frame):
    timestamps = [None, "2025-06-02", "2025-06-25"]
    warehouse = stocked(
        cdrs=[cdr(n, "2025-06-01", created_at=ts) for n, ts in enumerate(timestamps)]
    )

    def refresh_and_read(**kwargs):
        refresh_summary(warehouse, **kwargs)
        return values(read_summary(warehouse.snapshot()), "records", "refresh_action")

    assert refresh_and_read(loaded_before=datetime(2025, 6, 24)) == [(2, "INSERTED")]
    assert refresh_and_read() == [(3, "UPDATED")]
    assert refresh_and_read() == [(3, "KEPT")]
    with warehouse.transaction() as tx:
        tx.append(CDRS, frame(CDRS, cdr(9, "2025-06-01", created_at="2025-06-03")))
    assert refresh_and_read() == [(4, "UPDATED")]
