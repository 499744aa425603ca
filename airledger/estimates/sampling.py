"""Reproducible stratified sampling for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.calendar import month_label, month_start
from airledger.functions.money import zero_if_null, ratio
from airledger.operators.running import preceding_rows_window
from airledger.operators.skew import lookup, materialize_if_large

_STRATUM_COLUMNS = ["billing_month", "status"]
_BAND_BITS = 12


def audit_sample(invoices: DataFrame, one_in_n: int = 50, seed: int = 0) -> DataFrame:
    """Sample exactly ``ceil(count / one_in_n)`` invoices from each billing month and status.

    Each invoice ID is hashed with the seed, and the lowest hashes are selected. The hash range is
    split into buckets, which are counted first. Only the buckets that contribute to the sample are
    then shuffled and sorted, each independently, so no task ever holds an entire stratum.
    """
    hashed_invoices = invoices.select(
        "invoice_id",
        month_start("billing_period_end").alias("billing_month"),
        "status",
        "total_amount_due",
        F.xxhash64(F.lit(seed), "invoice_id").alias("lot"),
    ).withColumn("band", F.shiftright("lot", 64 - _BAND_BITS))
    sampled_buckets = materialize_if_large(
        hashed_invoices.groupBy(*_STRATUM_COLUMNS, "band")
        .count()
        .withColumn(
            "lower_lots",
            zero_if_null(
                F.sum("count").over(preceding_rows_window(_STRATUM_COLUMNS, ["band"]))
            ),
        )
        .withColumn(
            "stratum_size", F.sum("count").over(Window.partitionBy(_STRATUM_COLUMNS))
        )
        .withColumn("drawn", F.ceil(F.col("stratum_size") / one_in_n))
        .filter(F.col("lower_lots") < F.col("drawn"))
    )
    bucket_window = Window.partitionBy(*_STRATUM_COLUMNS, "band").orderBy(
        "lot", "invoice_id"
    )
    return (
        lookup(
            hashed_invoices,
            sampled_buckets,
            [*_STRATUM_COLUMNS, "band"],
            "inner",
            null_safe=True,
        )
        .withColumn("place", F.col("lower_lots") + F.row_number().over(bucket_window))
        .filter(F.col("place") <= F.col("drawn"))
        .select(
            "invoice_id",
            month_label("billing_month").alias("billing_month"),
            "status",
            "total_amount_due",
            "stratum_size",
            ratio(F.col("stratum_size"), F.col("drawn")).alias("weight"),
        )
    )
