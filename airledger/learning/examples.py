"""Feature engineering and labelling for model training.

*Examples* are a DataFrame with a struct of numeric ``features``, a target ``label`` and a
``held_out`` flag that reserves rows for evaluation. To prevent data leakage, features use only data
available before the prediction time. Examples for a future month can therefore be scored with a
saved model, although their labels are not yet meaningful.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.billing.ledger import aggregate_daily_payments
from airledger.fraud.networks import get_flagged_subscribers
from airledger.functions.calendar import date_of, day, in_month, month_start
from airledger.functions.formats import is_foreign
from airledger.functions.money import zero_if_null, total
from airledger.operators.running import preceding_rows_window
from airledger.operators.skew import lookup
from airledger.sources.scratch import materialize

HOLDOUT_MODULUS = 5
NIGHT_END_HOUR = 5
SHORT_CALL_SECS = 20

# Pseudocount added to share denominators so that a single outlier record cannot dominate a share.
_SMOOTHING_COUNT = 5


def build_fraud_examples(
    subscribers: DataFrame, cdrs: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Build usage features for every subscriber, labelled 1 if they ever received a fraud alert."""
    call_type = F.col("call_type")
    usage_conditions = {
        "voice": call_type == "VOICE",
        "data": call_type == "DATA",
        "outgoing": F.col("call_direction") == "OUTBOUND",
        "foreign": is_foreign(F.col("destination_number")),
        "night": F.hour("call_start_time") < NIGHT_END_HOUR,
        "short": (call_type == "VOICE")
        & (F.col("call_duration_sec") < SHORT_CALL_SECS),
    }
    aggs = {name: F.count_if(condition) for name, condition in usage_conditions.items()}
    aggs |= {"records": F.count("*"), "cost": total("call_cost")}
    shares = {
        f"{name}_share": F.col(name) / (F.col("records") + _SMOOTHING_COUNT)
        for name in usage_conditions
    }
    flagged = get_flagged_subscribers(notifications).withColumn("flagged", F.lit(1))
    return (
        subscribers.join(_aggregate_per_number(cdrs, aggs), "msisdn", "left")
        .join(flagged, "subscriber_id", "left")
        .select(
            "subscriber_id",
            _is_holdout_subscriber(),
            zero_if_null("flagged").alias("label"),
            _feature_struct({name: _log_scale(name) for name in aggs} | shares),
        )
    )


def build_churn_examples(
    subscribers: DataFrame, cdrs: DataFrame, month: date
) -> DataFrame:
    """Build examples for the prior month's active subscribers, labelled 1 if inactive in ``month``."""
    tenure = _log_scale(F.datediff(day(month.replace(day=1)), "registration_date"))
    return (
        _build_usage_history(subscribers, cdrs, month)
        .filter(F.col("records_1_back") > 0)
        .withColumn("features", F.col("features").withField("tenure", tenure))
        .withColumn("label", (F.col("records_now") == 0).cast("int"))
        .select("subscriber_id", "held_out", "label", "features")
    )


def build_spend_examples(
    subscribers: DataFrame, cdrs: DataFrame, month: date
) -> DataFrame:
    """Build examples for subscribers with prior usage, labelled with their cost in ``month``.

    ``previous_cost`` holds the prior month's cost.
    """
    return (
        _build_usage_history(subscribers, cdrs, month)
        .filter(F.col("days_silent").isNotNull())
        .withColumnsRenamed({"cost_1_back": "previous_cost", "cost_now": "label"})
        .select("subscriber_id", "held_out", "previous_cost", "label", "features")
    )


def build_late_payment_examples(
    invoices: DataFrame, payments: DataFrame, subscribers: DataFrame, month: date
) -> DataFrame:
    """Build examples for invoices due through ``month``, labelled 1 if not paid in full on time.

    Invoices due in ``month`` form the holdout set. Features are computed as of the first day of
    each invoice's due month.
    """
    first_day = day(month.replace(day=1))
    invoice_summary = materialize(
        _summarise_invoice_payments(
            invoices.filter(month_start("due_date") <= first_day), payments
        )
    )
    keys = ["subscriber_id", "due_month"]
    payment_aggs = {
        "bills": F.count("*"),
        "late": F.sum("label"),
        "spare_days": F.sum("days_to_spare"),
        "sizes": F.sum(_log_scale("billed")),
    }
    preceding_window = preceding_rows_window(["subscriber_id"], ["due_month"])
    payment_history = (
        invoice_summary.groupBy(keys)
        .agg(*[agg.alias(name) for name, agg in payment_aggs.items()])
        .withColumns(
            {
                name: zero_if_null(F.sum(name).over(preceding_window))
                for name in payment_aggs
            }
        )
        .join(
            subscribers.select("subscriber_id", "registration_date"),
            "subscriber_id",
            "left",
        )
    )
    invoice_count = F.col("bills")
    late_count = F.col("late")
    features = {
        "late_share": (late_count + 1) / (invoice_count + 2),
        "late_bills": _log_scale(late_count),
        "timely_bills": _log_scale(invoice_count - late_count),
        "usual_spare_days": F.col("spare_days") / (invoice_count + 1),
        "size": _log_scale("billed"),
        "size_above_usual": _log_scale("billed") - F.try_divide("sizes", invoice_count),
        "prepaid_share": F.col("prepaid") / F.col("billed"),
        "tenure": _log_scale(F.datediff("due_month", "registration_date")),
    }
    return lookup(invoice_summary, payment_history, keys).select(
        "invoice_id",
        "subscriber_id",
        (F.col("due_month") == first_day).alias("held_out"),
        "label",
        _feature_struct(features),
    )


def _summarise_invoice_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    paid_amount = F.col("paid_amount")
    paid_on = F.col("paid_on")
    due_date = F.col("due_date")
    is_paid_on_time = F.col("paid_in_time") >= F.col("billed")
    return (
        invoices.join(aggregate_daily_payments(payments), "invoice_id", "left")
        .groupBy(
            "invoice_id", "subscriber_id", month_start(due_date).alias("due_month")
        )
        .agg(
            (F.max("total_amount_due") + total(paid_amount)).alias("billed"),
            total(F.when(paid_on <= due_date, paid_amount)).alias("paid_in_time"),
            total(F.when(paid_on < month_start(due_date), paid_amount)).alias(
                "prepaid"
            ),
            F.min(F.when(paid_on <= due_date, F.datediff(due_date, paid_on))).alias(
                "days_to_spare"
            ),
        )
        .filter(F.col("billed") > 0)
        .withColumn("days_to_spare", F.when(is_paid_on_time, F.col("days_to_spare")))
        .withColumn("label", (~is_paid_on_time).cast("int"))
    )


def _build_usage_history(
    subscribers: DataFrame, cdrs: DataFrame, month: date
) -> DataFrame:
    """Build per-subscriber ``features`` from prior usage, plus record count and cost in ``month``."""
    first_day = day(month.replace(day=1))
    start = F.col("call_start_time")
    cost = F.col("call_cost")
    days_back = F.datediff(first_day, date_of(start))
    history_aggs = {"days_silent": F.min(F.when(days_back > 0, days_back))}
    for lag in (1, 2, 3):
        in_lag_month = month_start(start) == F.add_months(first_day, -lag)
        history_aggs[f"records_{lag}_back"] = F.count_if(in_lag_month)
        history_aggs[f"cost_{lag}_back"] = total(F.when(in_lag_month, cost))
    history_aggs |= {
        f"last_{window_days}_days": F.count_if(days_back.between(1, window_days))
        for window_days in (7, 14)
    }
    in_target_month = in_month(start, month)
    target_aggs = {
        "records_now": F.count_if(in_target_month),
        "cost_now": total(F.when(in_target_month, cost)),
    }
    features = {name: _log_scale(name) for name in history_aggs}
    return subscribers.join(
        _aggregate_per_number(cdrs, history_aggs | target_aggs), "msisdn"
    ).select(
        "subscriber_id",
        "registration_date",
        _is_holdout_subscriber(),
        *history_aggs,
        *target_aggs,
        _feature_struct(features),
    )


def _aggregate_per_number(cdrs: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
    by_msisdn = cdrs.groupBy(F.col("subscriber_msisdn").alias("msisdn"))
    return by_msisdn.agg(*[agg.alias(name) for name, agg in aggs.items()])


def _is_holdout_subscriber() -> Column:
    return (F.col("subscriber_id") % HOLDOUT_MODULUS == 0).alias("held_out")


def _log_scale(value: Column | str) -> Column:
    """Clip at 0 and apply ``log1p`` so that high-volume accounts do not dominate a model."""
    return F.log1p(F.greatest(value, F.lit(0)))


def _feature_struct(features: Mapping[str, Column]) -> Column:
    fields = [
        zero_if_null(value).cast("double").alias(name)
        for name, value in features.items()
    ]
    return F.struct(*fields).alias("features")
