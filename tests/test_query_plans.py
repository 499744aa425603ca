"""Check query plans for pruning, predicate pushdown and unnecessary broadcasts or shuffles."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from airledger.billing.payments import validate_payment_requests
from airledger.billing.usage import (
    BillingPeriod,
    read_usage,
    aggregate_usage_per_number,
)
from airledger.catalog import jobs
from airledger.maintenance.usage_table import archive_billed, remove_copies
from airledger.sources.dataset import Dataset
from airledger.sources.tables import CDRS, CORE_TABLES, INVOICES, PAYMENT_REQUESTS
from tests.support.compare import values
from tests.support.exports import get_provided_export_path
from tests.support.rows import JUNE, cdr


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_billing_scans_four_columns_of_one_partition(warehouse, frame, plan_of):
    with warehouse.transaction() as tx:
        tx.append(CDRS, frame(CDRS, cdr(1, "2025-05-31"), cdr(2, "2025-06-01")))
    period = BillingPeriod.month_of(JUNE)
    usage = aggregate_usage_per_number(read_usage(warehouse.snapshot(), period), period)
    plan = plan_of(usage)
    assert [path.split("/")[-2] for path in usage.inputFiles()] == [
        "call_month=2025-06"
    ]
    assert re.search("PushedFilters: .*GreaterThanOrEqual.call_start_time", plan)
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == 4
    assert plan.count("hashpartitioning") == 1
    assert "partial_sum" in plan


def test_month_filter_is_pushed_down_for_unpartitioned_export(stocked, plan_of):
    start_times = [
        "2025-04-30 23:59:59.999999",
        "2025-05-01",
        "2025-05-31 23:59:59.9",
        "2025-06-01",
    ]
    may_cdrs = stocked(cdrs=[cdr(*row) for row in enumerate(start_times)]).read(
        CDRS, ["2025-05"]
    )
    assert values(may_cdrs, "cdr_id") == [1, 2]
    assert re.search(
        "PushedFilters: .*LessThan.call_start_time,2025-06-01", plan_of(may_cdrs)
    )


@pytest.mark.parametrize(
    "name",
    [
        "billing_rejects",
        "cheapest_plan_per_subscriber",
        "audit_invoices",
        "usage_trend_by_plan",
        "overlapping_calls",
        "daily_spend_spikes",
    ],
)
def test_large_tables_avoid_broadcasts_and_cartesian_products(crowded, plan_of, name):
    plan = plan_of(jobs()[name](crowded, get_provided_export_path("sf0.001")))
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan)


def test_top_debtors_applies_group_limit_before_shuffle(crowded, plan_of):
    plan = plan_of(
        jobs()["top_debtors_per_plan"](crowded, get_provided_export_path("sf0.001"))
    )
    assert "row_number(), 10, Partial" in plan


def test_payment_validation_uses_no_python_udfs(spark, plan_of):
    dataset = Dataset(spark, get_provided_export_path("sf0.001"))
    plan = plan_of(
        validate_payment_requests(*dataset.read_all(PAYMENT_REQUESTS, INVOICES))
    )
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("tidy", [archive_billed, remove_copies])
def test_maintenance_shuffles_full_cdr_rows_once(spark, plan_of, monkeypatch, tidy):
    session = spark.newSession()
    plans = []
    original_write = DataFrameWriter.parquet
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain_and_write(writer, path):
        if writer._spark is session:
            plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    assert tidy(
        Dataset(session, get_provided_export_path("sf0.001")).open_warehouse(
            *CORE_TABLES
        )
    ).count()
    assert (
        len(re.findall(r"\) Exchange\nInput .*source_file_name", "".join(plans))) == 1
    )
