"""Tests that each job's output matches its SQL definition, where one exists."""

from __future__ import annotations

import pytest

from airledger.catalog import jobs, get_sql_definition
from tests.support.compare import assert_same_rows
from tests.support.exports import run_sql
from tests.support.runs import CASES

# Columns with implementation-defined values, excluded here and covered by other tests.
NONDETERMINISTIC_COLUMNS = {
    "generate_monthly_bills": ["invoice_id"],
    "load_error_log": ["log_id"],
    "merge_cdrs_exactly_once": ["call_duration_sec", "call_cost"],
    "merge_subscribers": ["subscriber_id"],
    "payment_audit_trail": ["payment_id"],
    "send_payment_reminders": ["message"],
    "subscriber_history": ["subscriber_id"],
}


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("job", [name for name in jobs() if get_sql_definition(name)])
def test_job_matches_sql_definition(job, export, result):
    expected = run_sql(export, get_sql_definition(job))
    actual = result.drop_columns(NONDETERMINISTIC_COLUMNS.get(job, []))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist(), expected.column_names)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize(
    ("job", "taken"),
    [
        ("generate_monthly_bills", "SELECT invoice_id FROM invoices"),
        ("payment_audit_trail", "SELECT payment_id FROM payments"),
        ("load_error_log", "SELECT NULL"),
    ],
)
def test_generated_ids_are_new_and_distinct(job, taken, export, result):
    ids = result[NONDETERMINISTIC_COLUMNS[job][0]].to_pylist()
    assert len(set(ids) - {None, *run_sql(export, taken)[0].to_pylist()}) == len(ids)
