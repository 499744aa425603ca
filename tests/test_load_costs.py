"""A load's shuffle and write costs scale with batch size rather than table size."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from airledger.merging.cdrs import _read_existing_keys, insert_new_cdrs
from airledger.operators.bitmaps import count_ids, with_bloom_filter_flag
from airledger.sources.dataset import Dataset
from airledger.sources.tables import CDR_HISTORY, CDR_KEY, CDRS
from airledger.sources.warehouse import Warehouse
from airledger.staging.loader import stage_dates
from tests.support.compare import values
from tests.support.exports import get_provided_export_path

FIRST, SECOND = date(2025, 7, 1), date(2025, 7, 2)


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast enabled but a threshold too low for any table."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


@pytest.fixture
def writes(session, monkeypatch):
    """Record the path and DataFrame of each Parquet write in the session."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        if writer._spark is session:
            recorded_writes.append((path, writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded_writes


@pytest.fixture
def books(session, tmp_path):
    warehouse = Warehouse(session, str(tmp_path / "books"))
    with warehouse.transaction() as tx:
        tx.append(CDRS, calls(session, 0, 9000))
    return warehouse


def calls(session, start, end, file_date=FIRST):
    """Generate one call per synthetic MSISDN, spread evenly over 90 days."""
    start_time_expr = (
        "timestamp_ntz'2025-04-01 12:00:00' + make_dt_interval(cast(id % 90 as int))"
    )
    return session.range(start, end, numPartitions=3).selectExpr(
        "concat('+27', lpad(id, 9, '0')) as subscriber_msisdn",
        "'VOICE' as call_type",
        f"{start_time_expr} as call_start_time",
        f"{start_time_expr} + interval 1 minute as call_end_time",
        "1.00 as call_cost",
        f"date'{file_date}' as file_date",
    )


def test_late_records_scan_existing_cdrs_once_without_shuffle(session, books, capsys):
    late_cdrs = calls(session, 0, 180)
    with books.transaction() as tx:
        existing_keys = _read_existing_keys(tx, late_cdrs)
    existing_keys.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan")
        == plan.count("Join")
        == plan.count("BroadcastHashJoin")
        == 1
    )
    assert late_cdrs.select(CDR_KEY).subtract(existing_keys).isEmpty()
    assert existing_keys.count() < 900


def test_new_cdrs_and_history_get_ids_from_one_materialized_copy(
    session, books, writes
):
    for file_date, end in ((FIRST, 9020), (SECOND, 9050), (SECOND, 9050)):
        with books.transaction() as tx:
            insert_new_cdrs(tx, calls(session, 8900, end, file_date), [file_date])
    history = books.read(CDR_HISTORY)
    columns = ["cdr_id", *CDR_KEY]
    assert values(history, "audit_id", "cdr_id") == list(
        enumerate(range(9001, 9051), 1)
    )
    assert values(history, *columns) == values(
        books.read(CDRS).filter("cdr_id > 9000"), *columns
    )
    materialized_dfs = [df for path, df in writes if not path.startswith(books.root)]
    assert sum("call_cost" in df.columns for df in materialized_dfs) == 3


def test_staging_is_written_without_a_shuffle(session, writes, capsys):
    dataset = Dataset(session, get_provided_export_path("sf0.001"))
    stage_dates(dataset.open_warehouse(), dataset.open_inbox(), [FIRST])
    staged_dfs = [df for path, df in writes if "/warehouse/staging_" in path]
    for df in staged_dfs:
        df.explain()
    assert len(staged_dfs) == 4
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("expected", [0, 100, 10**12])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, expected):
    df = spark.range(1000).selectExpr("id", "if(id % 3 = 0, null, 'SMS') as kind")
    keys_df = df.filter("id % 10 = 0").withColumn("id", F.col("id").cast("int"))
    flagged = with_bloom_filter_flag(
        df, keys_df.union(keys_df), ["id", "kind"], "met", expected
    )
    assert values(flagged, "id") == list(range(1000))
    assert set(values(flagged.filter("met"), "id")) >= set(range(0, 1000, 10))


@pytest.mark.parametrize(
    "ids",
    [[], [None], [*range(-130, 130), 0, 63, -1, None, 2**32, 2**63 - 1, -(2**63)]],
)
def test_id_counts_are_exact(spark, ids):
    counts = count_ids(
        spark.createDataFrame([(row_id,) for row_id in ids], "id bigint"), "id"
    )
    assert values(counts, "rows", "distinct_ids") == [
        (len(ids), len(set(ids) - {None}))
    ]
