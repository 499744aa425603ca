"""Compare jobs that depend on which dates are rolled back against a row-by-row reference load."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache

import pytest

from airledger.catalog import get_sql_definition
from tests.support.compare import assert_same_rows
from tests.support.exports import run_sql
from tests.support.row_by_row import ReferenceWarehouse, compute_june_bills
from tests.support.runs import CASES

pytestmark = pytest.mark.parametrize("case", CASES)

load_reference_warehouse = cache(ReferenceWarehouse)


def assert_matches_dicts(result, expected):
    assert_same_rows(result.to_pylist(), expected, result.column_names)


def assert_matches_tuples(result, expected):
    assert_matches_dicts(
        result, [dict(zip(result.column_names, row, strict=True)) for row in expected]
    )


def mask_generated_ids(result, id_col, existing_rows):
    """Return the result rows with any ID above the existing maximum set to ``None``."""
    max_id = max((row[id_col] for row in existing_rows), default=0)
    return [
        row | {id_col: None} if row[id_col] > max_id else row
        for row in result.to_pylist()
    ]


@pytest.mark.parametrize("job", ["merge_tariff_plans"])
def test_tariff_plans_match_reference(export, result):
    plans = load_reference_warehouse(export).tables["tariff_plans"]
    assert_matches_dicts(result, [{"last_file_date": None} | plan for plan in plans])


@pytest.mark.parametrize("job", ["merge_subscriber_plans"])
def test_enrolments_match_reference(export, result):
    reference = load_reference_warehouse(export)
    actual = mask_generated_ids(
        result, "subscriber_plan_id", reference.given["subscriber_plans"]
    )
    expected = [
        {"action": "KEPT"} | row for row in reference.tables["subscriber_plans"]
    ]
    assert_same_rows(actual, expected, result.column_names)
    assert len(result["subscriber_plan_id"].unique()) == len(result)


@pytest.mark.parametrize("job", ["subscriber_plan_history"])
def test_enrolment_history_matches_reference(export, result):
    reference = load_reference_warehouse(export)
    actual = mask_generated_ids(
        result, "subscriber_plan_id", reference.given["subscriber_plans"]
    )
    assert_same_rows(actual, reference.history["subscriber_plans"], result.column_names)

    existing_rows = reference.given["subscriber_plans"]
    end_dates = {
        row["subscriber_plan_id"]: row["plan_end_date"] for row in existing_rows
    }
    for change in result.sort_by("file_date").to_pylist():
        row_id = change["subscriber_plan_id"]
        assert (row_id in end_dates) == (change["change_type"] == "UPDATE")
        assert change["previous_end_date"] == end_dates.get(row_id)
        end_dates[row_id] = change["plan_end_date"]


@pytest.mark.parametrize("job", ["merge_subscribers", "subscriber_history"])
def test_msisdn_keeps_existing_id_or_gets_one_new_id(export, result):
    existing_ids = {
        row["msisdn"]: row["subscriber_id"]
        for row in load_reference_warehouse(export).given["subscribers"]
    }
    pairs = {(row["msisdn"], row["subscriber_id"]) for row in result.to_pylist()}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    for msisdn, row_id in pairs:
        assert (
            row_id == existing_ids[msisdn]
            if msisdn in existing_ids
            else row_id > max(existing_ids.values())
        )


@pytest.mark.parametrize("job", ["merge_cdrs", "cdr_history"])
def test_inserted_cdrs_match_reference(export, result):
    reference = load_reference_warehouse(export)
    overrides = {"cdr_id": None, "change_type": "INSERT", "changed_by": "SYSTEM"}
    actual = mask_generated_ids(result, "cdr_id", reference.given["cdrs"])
    assert_same_rows(
        actual,
        [row | overrides for row in reference.history["cdrs"]],
        result.column_names,
    )
    assert len(result["cdr_id"].unique()) == len(result)


@pytest.mark.parametrize("job", ["merge_cdrs_exactly_once"])
def test_each_deduplicated_cdr_matches_an_accepted_staged_row(export, result):
    columns = [name for name in result.column_names if name != "copies"]
    staged = (
        run_sql(export, get_sql_definition("staged_cdrs")).select(columns).to_pylist()
    )
    accepted = {tuple(row.values()) for row in staged if (row["call_cost"] or 0) >= 0}
    assert {
        tuple(row.values()) for row in result.select(columns).to_pylist()
    } <= accepted


@pytest.mark.parametrize("job", ["stream_cdr_ingest"])
def test_streaming_ingest_counts_match_reference(export, result):
    assert_matches_tuples(
        result,
        [
            (*key, count)
            for key, count in load_reference_warehouse(export).dispositions.items()
        ],
    )


@pytest.mark.parametrize("job", ["load_core_tables"])
def test_core_import_log_matches_reference(export, result):
    assert_matches_dicts(
        result,
        [
            entry
            for entry in load_reference_warehouse(export).import_log
            if entry["source"] != "FULL_LOAD"
        ],
    )


@pytest.mark.parametrize("job", ["rolled_back_merges"])
def test_each_rollback_is_logged_once(export, result):
    labels = {"STAGING_CDR": "CALL_DETAIL_RECORD"}
    expected = [
        (file_date, labels.get(source, source.removeprefix("STAGING_")))
        for file_date, source in load_reference_warehouse(export).rollbacks
    ]
    assert_matches_tuples(result.select(["file_date", "affected_table"]), expected)


@pytest.mark.parametrize("job", ["daily_cycle_keeping_staging"])
def test_daily_cycle_with_retained_staging_matches_reference(export, result):
    entries = ReferenceWarehouse(export, keep_staging=True).import_log
    assert_matches_dicts(
        result,
        [entry for entry in entries if not entry["source"].startswith("STAGING")],
    )


@pytest.mark.parametrize("job", ["resume_daily_load"])
def test_resumed_load_matches_uninterrupted_load(export, result):
    reference = load_reference_warehouse(export)
    labels = {
        "subscribers": "SUBSCRIBER",
        "tariff_plans": "TARIFF_PLAN",
        "subscriber_plans": "SUBSCRIBER_PLAN",
        "cdrs": "CALL_DETAIL_RECORD",
    }
    table_sets = (
        reference.given,
        reference.tables,
        reference.tables,
        reference.history,
    )
    expected = [
        (label, *[len(tables[name]) for tables in table_sets])
        for name, label in labels.items()
    ]
    assert_matches_tuples(result, expected)


@pytest.mark.parametrize("job", ["load_bill_pay_run"])
def test_month_end_balances_match_reference(export, result):
    tables = load_reference_warehouse(export).tables
    subscriber_by_invoice = {
        row["invoice_id"]: row["subscriber_id"] for row in tables["invoices"]
    }
    amount_due, amount_paid = Counter(), Counter()
    for invoice in tables["invoices"]:
        amount_due[invoice["subscriber_id"]] += invoice["total_amount_due"]
    for request in run_sql(export, get_sql_definition("record_payments")).to_pylist():
        if request["outcome"] == "ACCEPTED":
            amount_paid[subscriber_by_invoice[request["invoice_id"]]] += request[
                "payment_amount"
            ]
    bills = {
        msisdn: amount for msisdn, (_, amount) in compute_june_bills(tables).items()
    }
    expected = []
    for row in tables["subscribers"]:
        bill = bills.get(row["msisdn"])
        subscriber_id = row["subscriber_id"]
        balance = amount_due[subscriber_id] + (bill or 0) - amount_paid[subscriber_id]
        expected.append(
            (row["msisdn"], row["status"], bill, amount_paid[subscriber_id], balance)
        )
    assert_matches_tuples(result, expected)


@pytest.mark.parametrize("job", ["tariff_change_impact"])
def test_repriced_bills_match_reference(export, result):
    reference = load_reference_warehouse(export)
    repriced = compute_june_bills(
        reference.given | {"tariff_plans": reference.tables["tariff_plans"]}
    )
    bills_by_plan = defaultdict(list)
    for msisdn, (plan, old_amount) in compute_june_bills(reference.given).items():
        bills_by_plan[plan].append(
            (old_amount, repriced.get(msisdn, (plan, old_amount))[1])
        )
    expected = []
    for plan, bills in bills_by_plan.items():
        changes = [new_amount - old_amount for old_amount, new_amount in bills]
        change_counts = sum(change > 0 for change in changes), sum(
            change < 0 for change in changes
        )
        expected.append(
            (plan, len(bills), *map(sum, zip(*bills)), *change_counts, max(changes))
        )
    assert_matches_tuples(result, expected)
