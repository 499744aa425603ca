"""The fraud case queue prioritizes direct evidence and never sends duplicate alerts."""

from __future__ import annotations

from datetime import date

import pytest

from airledger.fraud.cases import open_cases
from airledger.sources.tables import NOTIFICATIONS
from tests.support.compare import values
from tests.support.exports import run_sql
from tests.support.rows import ANN, BEN, CAT, cdr, invoice, subscriber


def test_direct_evidence_opens_case_and_associations_only_raise_priority(
    spark, stocked
):
    # The shared email address is synthetic.
    shared_email = {"email_address": "home@x.test"}
    existing_alert = {
        "notification_id": 1,
        "subscriber_id": 1,
        "notification_type": "Fraud alert",
    }
    destinations = [BEN, *[f"+999{n}" for n in range(5)]]
    warehouse = stocked(
        subscribers=[
            subscriber(n, msisdn, **shared_email)
            for n, msisdn in enumerate([ANN, BEN, CAT])
        ],
        cdrs=[
            cdr(
                n,
                f"2025-06-02 03:0{n}",
                call_end_time="2025-06-02 04:00",
                destination_number=number,
            )
            for n, number in enumerate(destinations)
        ],
        invoices=[invoice(1, 2, 70)],
        notifications=[existing_alert],
    )
    scores = spark.sql("SELECT 0L AS subscriber_id, 0.25D AS score")
    (case,) = open_cases(warehouse, scores, date(2025, 6, 30)).collect()
    assert (case.msisdn, case.burst_windows, case.overlapping_calls) == (ANN, 2, 5)
    assert (case.flagged_relatives, case.flagged_contacts, case.group_debt) == (
        1,
        1,
        70,
    )
    assert case.priority == round(40 * 0.25 + 25 * 2 / 3 + 15 * 5 / 6 + 2.5 + 2.5, 2)
    assert case.alerted

    assert values(open_cases(warehouse, scores, date(2025, 6, 30)), "alerted") == [
        False
    ]
    assert values(warehouse.read(NOTIFICATIONS), "subscriber_id") == [0, 1]


@pytest.mark.parametrize("case", ["large", "crowded", "empty"])
@pytest.mark.parametrize("job", ["fraud_case_queue"])
def test_ranks_are_consecutive_and_ordered_by_priority(result):
    queue = result.sort_by([("priority", "descending"), ("subscriber_id", "ascending")])
    assert queue["case_rank"].to_pylist() == list(range(1, len(queue) + 1))
    assert len(queue["subscriber_id"].unique()) == len(queue)


@pytest.mark.parametrize(("job", "case"), [("fraud_case_queue", "large")])
def test_top_ranked_held_out_cases_are_mostly_known_fraud(export, result):
    alerts = run_sql(
        export, "FROM notifications WHERE notification_type = 'Fraud alert'"
    )
    fraud_ids = set(alerts["subscriber_id"].to_pylist())
    ranked_ids = result.sort_by("case_rank")["subscriber_id"].to_pylist()
    held_out_ids = [
        subscriber_id for subscriber_id in ranked_ids if subscriber_id % 5 == 0
    ]
    assert len(fraud_ids.intersection(held_out_ids[:30])) >= 20
