"""The synthetic dataset covers the edge cases that other tests rely on."""

from __future__ import annotations

import pytest

from airledger.catalog import jobs, get_sql_definition
from airledger.staging.screening import DROPPED, REJECTED
from tests.support.exports import run_sql, write_export
from tests.support.odd_books import generate_edge_case_tables
from tests.support.row_by_row import ReferenceWarehouse


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


def distinct(export_dir, job_name, column):
    return set(run_sql(export_dir, get_sql_definition(job_name))[column].to_pylist())


def test_every_sql_definition_returns_rows(folder):
    jobs_with_sql = [name for name in jobs() if get_sql_definition(name)]
    assert [
        name
        for name in jobs_with_sql
        if not len(run_sql(folder, get_sql_definition(name)))
    ] == []


def test_every_validation_rule_is_triggered(folder):
    outcomes = {"STAGED", *DROPPED, *REJECTED} - {"ALREADY_STAGED"}
    assert distinct(folder, "etl_error_report", "outcome") == outcomes
    assert len(distinct(folder, "record_payments", "outcome")) == 6
    assert len(distinct(folder, "billing_rejects", "reason")) == 4
    assert len(distinct(folder, "audit_invoices", "finding")) == 6


def test_fallible_merges_fail_on_some_but_not_all_dates(folder):
    sources = [entry["source"] for entry in ReferenceWarehouse(folder).import_log]
    for source in ("STAGING_TARIFF_PLAN", "STAGING_SUBSCRIBER_PLAN", "STAGING_CDR"):
        assert 1 < sources.count(source) < sources.count("STAGING_SUBSCRIBER")
