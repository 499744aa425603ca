"""Compaction of the small files produced by daily loads, late-arriving records and streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airledger.sources.tables import Table
from airledger.sources.warehouse import Warehouse


def compact(
    warehouse: Warehouse, table: Table, months: Sequence[str] | None = None
) -> DataFrame:
    """Rewrite a table, or the given ``yyyy-MM`` partitions, into evenly sized files.

    Each file then covers a narrow range of the table's lookup column, so a query for one MSISDN or
    invoice can skip nearly all files. Revisions added by payments and streams are merged in, so
    they no longer have to be applied on read.
    """
    range_columns = [*table.split_by, *table.searched_by, table.key]
    with warehouse.transaction() as tx:
        rows = tx.read(table, months).selectExpr("*", *table.folder_columns)
        return tx.replace(
            table, rows.repartitionByRange(*range_columns), months, rebalance=False
        )
