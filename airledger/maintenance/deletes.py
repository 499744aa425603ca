"""Cascading deletes of rows and their dependents."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.calendar import day
from airledger.merging.history import DELETE, record_history
from airledger.operators.parallel import run_in_parallel
from airledger.operators.skew import is_broadcastable, lookup
from airledger.quality.constraints import FOREIGN_KEYS, ForeignKey
from airledger.sources.scratch import materialize
from airledger.sources.tables import HISTORY_TABLES, SUBSCRIBERS, TARIFFS, Table
from airledger.sources.warehouse import Transaction, Warehouse


def purge_terminated(warehouse: Warehouse) -> dict[Table, DataFrame]:
    """Delete terminated subscribers and their enrolments, usage, invoices, payments and notices."""
    return cascade_delete(warehouse, SUBSCRIBERS, F.col("status") == "TERMINATED")


def delete_expired_tariffs(warehouse: Warehouse, as_of: date) -> dict[Table, DataFrame]:
    """Delete the tariffs that expired before ``as_of``, along with all their enrolments."""
    return cascade_delete(warehouse, TARIFFS, F.col("valid_to") < day(as_of))


def cascade_delete(
    warehouse: Warehouse, table: Table, condition: Column
) -> dict[Table, DataFrame]:
    """Delete the rows matching ``condition``, cascading to child tables through foreign keys.

    Before-images are recorded for tables that have a history table. Returns the deleted rows of
    each table, with ``root_id`` set to the key of the row that triggered the cascade.
    """
    should_delete = F.coalesce(condition, F.lit(False))
    with warehouse.transaction() as tx:
        rows = tx.read(table)
        root_rows = rows.filter(should_delete).withColumn("root_id", F.col(table.key))
        return _delete_recursive(tx, table, root_rows, rows.filter(~should_delete))


def _delete_recursive(
    tx: Transaction, table: Table, rows_to_delete: DataFrame, rows_to_keep: DataFrame
) -> dict[Table, DataFrame]:
    deleted = {table: materialize(rows_to_delete)}

    def delete_children(fk: ForeignKey) -> None:
        parents = deleted[table].select(
            F.col(fk.parent_column).alias(fk.column), "root_id"
        )
        children = lookup(tx.read(fk.child), parents, [fk.column])
        if not is_broadcastable(parents):
            children = materialize(children)
        parent_deleted = F.col("root_id").isNotNull()
        deleted.update(
            _delete_recursive(
                tx,
                fk.child,
                children.filter(parent_deleted),
                children.filter(~parent_deleted),
            )
        )

    actions = [partial(tx.replace, table, rows_to_keep, rebalance=False)]
    actions += [
        partial(delete_children, fk) for fk in FOREIGN_KEYS if fk.parent is table
    ]
    if table in HISTORY_TABLES:
        actions.append(partial(record_history, tx, table, deleted[table], DELETE))
    run_in_parallel(tx.spark, *actions)
    return deleted
