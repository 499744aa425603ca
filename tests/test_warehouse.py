"""Tests for atomic warehouse transactions and table writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from airledger.maintenance.compaction import compact
from airledger.operators.parallel import run_in_parallel
from airledger.sources.failures import logged_transaction
from airledger.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from airledger.sources.tables import CDRS, ERROR_LOG, PAYMENTS, SUBSCRIBERS
from airledger.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.support.compare import values
from tests.support.exports import write_export
from tests.support.rows import NOW, cdr

THREE_MONTH_CDRS = [
    cdr(1, "2025-04-30 23:59:59"),
    cdr(2, "2025-05-01"),
    cdr(3, "2025-06-15"),
]


def test_writes_are_invisible_until_committed(spark, warehouse, frame):
    with warehouse.transaction() as tx:
        tx.append(CDRS, frame(CDRS, *THREE_MONTH_CDRS))
        assert (tx.read(CDRS).count(), warehouse.read(CDRS).count()) == (3, 0)
    assert Warehouse(spark, warehouse.root).read(CDRS).count() == 3


def test_failed_transaction_rolls_back_and_logs_error(warehouse, frame):
    with pytest.raises(OSError), logged_transaction(warehouse, "core_load") as tx:
        tx.append(CDRS, frame(CDRS, *THREE_MONTH_CDRS))
        raise OSError("disk gone")
    assert warehouse.read(CDRS).isEmpty()
    errors = values(
        warehouse.read(ERROR_LOG), "process", "affected_table", "error_message"
    )
    assert errors == [("core_load", "ALL_CORE_TABLES", "disk gone")]
    assert [
        Path(path).parent.name for path in warehouse.snapshot().unused_folders()
    ] == ["cdrs"]


def test_second_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as slow_tx:
        slow_tx.progress["winner"] = "slow"
        with Warehouse(spark, warehouse.root).transaction() as quick_tx:
            quick_tx.progress["winner"] = "quick"
    assert warehouse.snapshot().progress == {"winner": "quick"}


def test_defaults_fill_omitted_columns_but_not_nulls(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append(SUBSCRIBERS, spark.sql("SELECT 'omitted' AS msisdn"))
        tx.append(
            SUBSCRIBERS, spark.sql("SELECT 'with null' AS msisdn, NULL AS status")
        )
    stored_rows = values(
        warehouse.read(SUBSCRIBERS), "msisdn", "status", "created_at", "created_by"
    )
    assert stored_rows == [
        ("omitted", "ACTIVE", NOW, "clerk"),
        ("with null", None, NOW, "clerk"),
    ]


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_generated_ids_are_sequential_and_never_reused(request, session, warehouse):
    spark = request.getfixturevalue(session)
    payments_df = spark.range(12, numPartitions=4).filter("id > 2").toDF("invoice_id")
    assigned_ids = []
    for _ in range(2):
        with Warehouse(spark, warehouse.root).transaction() as tx:
            assigned_ids += values(
                tx.append(PAYMENTS, payments_df), "payment_id", "invoice_id"
            )
            assigned_ids += values(
                tx.number(PAYMENTS, payments_df), "payment_id", "invoice_id"
            )
            tx.clear(PAYMENTS)
    assert assigned_ids == list(enumerate([*range(3, 12)] * 4, 1))


def test_id_sequence_advances_only_for_rows_with_null_id(spark, warehouse):
    payments_df = spark.range(8, numPartitions=3).selectExpr(
        "if(id % 2 = 0, -id, null) as payment_id"
    )
    with warehouse.transaction() as tx:
        assert values(tx.number(PAYMENTS, payments_df), "payment_id") == [
            -6,
            -4,
            -2,
            0,
            1,
            2,
            3,
            4,
        ]
        assert tx.next_id(PAYMENTS) == 5


def test_writes_produce_one_file_per_table_partition(warehouse, frame):
    repartitioned_df = frame(CDRS, *THREE_MONTH_CDRS * 8).repartition(8)
    with warehouse.transaction() as tx:
        for write in (tx.append, tx.replace):
            assert len(write(CDRS, repartitioned_df).inputFiles()) == 3


def test_revisions_are_merged_on_read_and_cleared_by_partition_compaction(
    stocked, frame
):
    warehouse = stocked(cdrs=THREE_MONTH_CDRS)
    with warehouse.transaction() as tx:
        for call_type in ("DATA", "SMS"):
            tx.revise(CDRS, frame(CDRS, cdr(2, "2025-05-01", call_type)))
        replacement_df = frame(CDRS, THREE_MONTH_CDRS[0], cdr(4, "2025-06-16"))
        tx.revise(
            CDRS, replacement_df, instead_of=tx.read(CDRS, ["2025-04", "2025-06"])
        )
    assert values(warehouse.read(CDRS.revisions), "cdr_id") == [2, 2, 3, 4]
    expected = [(1, "VOICE"), (2, "SMS"), (4, "VOICE")]
    assert values(warehouse.read(CDRS), "cdr_id", "call_type") == expected
    compact(warehouse, CDRS, ["2025-06"])
    assert values(warehouse.read(CDRS.revisions), "cdr_id") == [2, 2]
    assert values(warehouse.read(CDRS), "cdr_id", "call_type") == expected


def test_month_partitions_are_read_and_replaced_independently(warehouse, frame):
    with warehouse.transaction() as tx:
        tx.append(CDRS, frame(CDRS, *THREE_MONTH_CDRS))
    other_partition_files = warehouse.read(CDRS, ["2025-04", "2025-06"]).inputFiles()
    assert not any("2025-05" in path for path in other_partition_files)
    with warehouse.transaction() as tx:
        tx.replace(CDRS, frame(CDRS, cdr(9, "2025-05-31")), ["2025-05"])
        with pytest.raises(ValueError, match="other partitions"):
            tx.replace(CDRS, frame(CDRS, cdr(8, "2025-06-01")), ["2025-05"])
    assert values(warehouse.read(CDRS), "cdr_id") == [1, 3, 9]
    assert set(other_partition_files) < set(warehouse.read(CDRS).inputFiles())


def test_only_replaced_partition_folder_becomes_unused(warehouse, frame):
    with warehouse.transaction() as tx:
        tx.append(CDRS, frame(CDRS, *THREE_MONTH_CDRS))
        tx.replace(CDRS, frame(CDRS, cdr(9, "2025-05-31")), ["2025-05"])
    (unused_folder,) = warehouse.snapshot().unused_folders()
    assert Path(unused_folder).name == "call_month=2025-05"
    assert not any(unused_folder in path for path in warehouse.read(CDRS).inputFiles())


def test_adopted_source_file_is_never_modified(warehouse, frame, tmp_path):
    source_path = (
        Path(write_export(tmp_path / "export", {"cdrs": THREE_MONTH_CDRS}))
        / "cdrs.parquet"
    )
    original_bytes = source_path.read_bytes()
    with warehouse.transaction() as tx:
        tx.adopt(CDRS, str(source_path))
        tx.upsert(CDRS, frame(CDRS, cdr(2, "2025-05-01", kind="SMS")))
        tx.clear(CDRS, ["2025-06"])
    assert values(warehouse.read(CDRS), "cdr_id", "call_type") == [
        (1, "VOICE"),
        (2, "SMS"),
    ]
    assert source_path.read_bytes() == original_bytes


def test_intermediate_tables_persist_in_shared_folder_until_scope_exits(spark):
    with scratch_scope(spark):
        materialized_df, _ = run_in_parallel(
            spark, lambda: materialize(spark.range(3)), lambda: None
        )
        file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
        assert file.exists()
    assert not file.exists()


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
