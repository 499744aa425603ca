"""Merge-on-read updates: change a few rows of a large table by appending row revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.sources.tables import Table


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the symmetric difference, with ``present`` true for rows found only in ``after``."""
    return (
        before.withColumn("present", F.lit(False))
        .union(after.withColumn("present", F.lit(True)))
        .groupBy(*after.columns)
        .agg(F.max("present").alias("present"), F.min("present").alias("only_after"))
        .filter(F.col("present") == F.col("only_after"))
        .drop("only_after")
    )


def apply_revisions(
    table: Table, base_rows: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Merge the latest revision per key into ``base_rows``: upsert if ``present``, else delete."""
    keys = list(table.identified_by or [table.key])
    latest = F.max_by(
        F.struct(*table.columns, "present"), F.struct("revision", "present")
    )
    latest_rows = revisions.groupBy(keys).agg(latest.alias("last"))
    unchanged = base_rows.join(revisions.select(keys).distinct(), keys, "left_anti")
    return (
        latest_rows.filter("last.present")
        .select("last.*")
        .drop("present")
        .unionByName(unchanged)
    )
