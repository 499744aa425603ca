"""Fraud case queue: evidence aggregated per subscriber and ranked by priority.

Only a subscriber's own usage opens a case. Flagged household members and contacts raise a case's
priority but never open one; otherwise each alert would propagate another hop through the graph.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.billing.dunning import get_recently_notified
from airledger.billing.notices import with_notice_fields, send_notices
from airledger.fraud.networks import (
    build_call_graph,
    get_flagged_subscribers,
    resolve_households,
)
from airledger.fraud.signals import (
    detect_bursts,
    count_calls_per_slot,
    assign_sliding_windows,
    detect_overlapping_calls,
    detect_spend_spikes,
)
from airledger.functions.calendar import moment
from airledger.functions.messages import fraud_message
from airledger.functions.money import zero_if_null
from airledger.functions.rules import all_matching_rules
from airledger.operators.graph import symmetrize_edges
from airledger.operators.parallel import run_in_parallel, union_all
from airledger.operators.running import number_without_gaps
from airledger.operators.skew import lookup
from airledger.sources.scratch import materialize
from airledger.sources.tables import CDRS, INVOICES, NOTIFICATIONS, SUBSCRIBERS
from airledger.sources.warehouse import Snapshot, Warehouse

# Maximum points that the model and each signal add to a case's priority; they sum to 100.
MODEL_POINTS = 40
SIGNAL_POINTS = {
    "burst_windows": 25,
    "overlapping_calls": 15,
    "spike_days": 10,
    "flagged_relatives": 5,
    "flagged_contacts": 5,
}
SUSPECT_SCORE_THRESHOLD = 0.5
ALERT_PRIORITY_THRESHOLD = 30
DAYS_BETWEEN_ALERTS = 30


def open_cases(warehouse: Warehouse, scores: DataFrame, as_of: date) -> DataFrame:
    """Rank fraud cases and alert high-priority subscribers who have no recent fraud alert.

    ``scores`` holds a ``score`` from 0 to 1 per ``subscriber_id``, as produced by the fraud model.
    Returns the case queue. Rerunning on the same day sends no further alerts.
    """
    with warehouse.transaction() as tx:
        notices = tx.read(NOTIFICATIONS)
        recently_alerted = get_recently_notified(
            notices, "Fraud alert", as_of, DAYS_BETWEEN_ALERTS
        )
        should_alert = (F.col("priority") >= ALERT_PRIORITY_THRESHOLD) & F.col(
            "warned"
        ).isNull()
        cases = materialize(
            prioritise_cases(gather_evidence(tx, scores))
            .join(
                recently_alerted.withColumn("warned", F.lit(True)),
                "subscriber_id",
                "left",
            )
            .withColumns({"alerted": should_alert, "calm": -F.col("priority")})
        )
        message = fraud_message(F.col("findings"))
        alerts = with_notice_fields(
            cases.filter("alerted"), "Fraud alert", "SMS", message
        )
        ranked, _ = run_in_parallel(
            tx.spark,
            partial(number_without_gaps, cases, ["calm", "subscriber_id"], "case_rank"),
            partial(send_notices, tx, alerts.withColumn("sent_date", moment(as_of))),
        )
    return ranked.drop("calm", "warned")


def gather_evidence(snapshot: Snapshot, scores: DataFrame) -> DataFrame:
    """Return each subscriber's model score, count per ``SIGNAL_POINTS`` signal and household debt."""
    subscribers = snapshot.read(SUBSCRIBERS)
    cdrs = snapshot.read(CDRS)
    flagged = get_flagged_subscribers(snapshot.read(NOTIFICATIONS))
    usage_signals, flagged_relatives, flagged_contacts = run_in_parallel(
        snapshot.spark,
        lambda: materialize(_count_usage_signals(cdrs)),
        lambda: _count_flagged_relatives(
            resolve_households(subscribers, snapshot.read(INVOICES)), flagged
        ),
        lambda: materialize(
            _count_flagged_contacts(build_call_graph(subscribers, cdrs), flagged)
        ),
    )
    return (
        subscribers.select("subscriber_id", "msisdn")
        .join(usage_signals, "msisdn", "left")
        .join(scores.select("subscriber_id", "score"), "subscriber_id", "left")
        .join(flagged_relatives, "subscriber_id", "left")
        .join(flagged_contacts, "subscriber_id", "left")
        .select(
            "subscriber_id",
            "msisdn",
            zero_if_null("score").alias("model_score"),
            *[zero_if_null(name).alias(name) for name in SIGNAL_POINTS],
            "group_debt",
        )
    )


def prioritise_cases(evidence: DataFrame) -> DataFrame:
    """Filter to subscribers with ``findings`` on their own usage and compute their ``priority``.

    The first occurrence of a signal scores half its points, with diminishing returns after that.
    """

    def score_signal(name: str) -> Column:
        return SIGNAL_POINTS[name] * F.col(name) / (F.col(name) + 1)

    finding_rules = {
        "many calls in a short time": F.col("burst_windows") > 0,
        "calls at the same time": F.col("overlapping_calls") > 0,
        "sudden high spending": F.col("spike_days") > 0,
        "unusual calling habits": F.col("model_score") >= SUSPECT_SCORE_THRESHOLD,
    }
    priority = sum(
        map(score_signal, SIGNAL_POINTS), MODEL_POINTS * F.col("model_score")
    )
    return evidence.withColumns(
        {
            "findings": F.array_join(all_matching_rules(finding_rules), ", "),
            "priority": F.round(priority, 2),
        }
    ).filter(F.col("findings") != "")


def _count_usage_signals(cdrs: DataFrame) -> DataFrame:
    signals = {
        "burst_windows": detect_bursts(
            assign_sliding_windows(count_calls_per_slot(cdrs))
        ),
        "overlapping_calls": detect_overlapping_calls(cdrs),
        "spike_days": detect_spend_spikes(cdrs),
    }
    detections = union_all(
        df.select(
            F.col("subscriber_msisdn").alias("msisdn"), F.lit(name).alias("signal")
        )
        for name, df in signals.items()
    )
    counts = [F.count_if(F.col("signal") == name).alias(name) for name in signals]
    return detections.groupBy("msisdn").agg(*counts)


def _count_flagged_relatives(households: DataFrame, flagged: DataFrame) -> DataFrame:
    members = materialize(
        households.join(flagged.withColumn("own", F.lit(1)), "subscriber_id", "left")
    )
    flagged_counts = members.filter(F.col("own") == 1).groupBy("group_id").count()
    flagged_relatives = (zero_if_null("count") - zero_if_null("own")).alias(
        "flagged_relatives"
    )
    return lookup(members, flagged_counts, ["group_id"]).select(
        "subscriber_id", flagged_relatives, "group_debt"
    )


def _count_flagged_contacts(edges: DataFrame, flagged: DataFrame) -> DataFrame:
    return (
        lookup(symmetrize_edges(edges), flagged.toDF("src"), ["src"], "left_semi")
        .groupBy(F.col("dst").alias("subscriber_id"))
        .agg(F.count_distinct("src").alias("flagged_contacts"))
    )
