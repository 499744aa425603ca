"""Tests that approximate counts stay within their error bounds and samples are unbiased."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil

import pytest

from airledger.estimates.reach import (
    DAILY_ACTIVITY,
    estimate_daily_reach,
    write_daily_sketches,
)
from airledger.estimates.sampling import audit_sample
from airledger.sources.tables import CDRS
from tests.support.compare import values
from tests.support.exports import run_sql
from tests.support.rows import cdr

parametrize_datasets = pytest.mark.parametrize("case", ["large", "crowded", "empty"])


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def index_by_key(table, num_key_columns):
    rows = [tuple(row.values()) for row in table.to_pylist()]
    assert len({row[:num_key_columns] for row in rows}) == len(rows)
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


@parametrize_datasets
@pytest.mark.parametrize("job", ["approx_daily_reach"])
def test_daily_reach(export, result):
    exact_counts = run_sql(
        export,
        """SELECT call_start_time::DATE, call_type, count(*), count(DISTINCT subscriber_msisdn),
                  count(DISTINCT destination_number)
           FROM cdrs GROUP BY ALL""",
    )
    expected = {
        key: (n, approx_count(a), approx_count(b))
        for key, (n, a, b) in index_by_key(exact_counts, 2).items()
    }
    assert index_by_key(result, 2) == expected


def test_reach_is_unaffected_by_row_order_and_duplicates(spark):
    base_df = spark.range(20_000, numPartitions=1).selectExpr(
        "string(id) as subscriber_msisdn",
        "string(id % 9000) as destination_number",
        "'SMS' as call_type",
        "timestamp_ntz'2025-06-01' as call_start_time",
    )
    reordered_df = base_df.sortWithinPartitions("subscriber_msisdn").limit(20_000)
    input_dfs = (base_df, reordered_df, base_df.union(base_df).repartition(5))
    estimates = {
        values(estimate_daily_reach(df), "subscribers", "destinations")[0]
        for df in input_dfs
    }
    assert list(estimates) == [(approx_count(20_000), approx_count(9000))]


@parametrize_datasets
@pytest.mark.parametrize("job", ["approx_rolling_active_subscribers"])
def test_rolling_activity(export, result):
    daily_sql = (
        "SELECT call_start_time::DATE, list(subscriber_msisdn) FROM cdrs GROUP BY ALL"
    )
    msisdns_by_day = {
        day: msisdns
        for (day,), (msisdns,) in index_by_key(run_sql(export, daily_sql), 1).items()
    }

    def get_window_msisdns(end_date, days):
        return [
            msisdn
            for offset in range(days)
            for msisdn in msisdns_by_day.get(end_date - timedelta(days=offset), [])
        ]

    num_days = (
        (max(msisdns_by_day) - min(msisdns_by_day)).days + 1 if msisdns_by_day else 0
    )
    expected = {}
    for day in (
        min(msisdns_by_day) + timedelta(days=offset) for offset in range(num_days)
    ):
        msisdns_30d = get_window_msisdns(day, 30)
        expected[day,] = (
            approx_count(len(set(get_window_msisdns(day, 7)))),
            approx_count(len(set(msisdns_30d))),
            len(msisdns_30d),
        )
    assert index_by_key(result, 1) == expected


@parametrize_datasets
@pytest.mark.parametrize("job", ["approx_top_destinations"])
def test_top_destinations(export, result):
    outbound_cdrs = run_sql(export, "FROM cdrs WHERE call_direction = 'OUTBOUND'")
    exact_counts = Counter(outbound_cdrs["destination_number"].drop_null().to_pylist())
    total = exact_counts.total()
    actual = index_by_key(result, 1)
    assert {
        (destination,)
        for destination in exact_counts
        if exact_counts[destination] >= 0.002 * total
    } <= set(actual)
    for (destination,), metrics in actual.items():
        assert exact_counts[destination] >= 0.001 * total
        assert metrics == (
            pytest.approx(exact_counts[destination], abs=0.0005 * total),
            total,
        )


@parametrize_datasets
@pytest.mark.parametrize("job", ["sample_invoices_for_audit"])
def test_stratified_sample_has_exact_size_per_stratum(export, result):
    strata = defaultdict(set)
    samples = defaultdict(list)
    for row in run_sql(export, "FROM invoices").to_pylist():
        strata[f"{row['billing_period_end']:%Y-%m}", row["status"]].add(
            row["invoice_id"]
        )
    for row in result.to_pylist():
        samples[row["billing_month"], row["status"]].append(row)
    assert set(samples) == set(strata)
    for stratum, invoice_ids in strata.items():
        sample = samples[stratum]
        assert len({row["invoice_id"] for row in sample} & invoice_ids) == len(sample)
        assert len(sample) == ceil(len(invoice_ids) / 50)
        assert {row["stratum_size"] for row in sample} == {len(invoice_ids)}
        assert sum(row["weight"] for row in sample) == pytest.approx(len(invoice_ids))


def test_sample_depends_on_seed_not_partitioning(spark):
    invoices_df = spark.range(50_000).selectExpr(
        "id as invoice_id",
        "date'2025-05-31' as billing_period_end",
        "'PAID' as status",
        "0 as total_amount_due",
    )
    sample = values(audit_sample(invoices_df, seed=1), "invoice_id")
    assert (
        values(audit_sample(invoices_df.repartition(5), seed=1), "invoice_id") == sample
    )
    assert (
        len(set(values(audit_sample(invoices_df, seed=2), "invoice_id")) & set(sample))
        < 50
    )
    assert 450 < sum(invoice_id < 25_000 for invoice_id in sample) < 550


def test_rebuilding_sketches_for_one_month_preserves_other_months(stocked, frame):
    warehouse = stocked(cdrs=[cdr(1, "2025-05-05"), cdr(2, "2025-06-06")])
    write_daily_sketches(warehouse)
    with warehouse.transaction() as tx:
        tx.replace(CDRS, frame(CDRS, cdr(2, "2025-06-06"), cdr(3, "2025-06-06")))
    write_daily_sketches(warehouse, ["2025-06"])
    assert values(warehouse.read(DAILY_ACTIVITY), "records") == [1, 2]
