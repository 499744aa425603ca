"""Error logging for failed runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from airledger.sources.tables import ERROR_LOG
from airledger.sources.warehouse import ConcurrentWriteError, Transaction, Warehouse

# The ``affected_table`` value written to the error log when each process fails.
_AFFECTED_TABLE_BY_PROCESS = {
    "staging": "ALL_STAGING_TABLES",
    "core_load": "ALL_CORE_TABLES",
    "billing": "INVOICE",
    "payments": "PAYMENT",
}


@contextmanager
def logged_transaction(warehouse: Warehouse, process: str) -> Iterator[Transaction]:
    """Open a transaction. On failure, commit only an error log entry and re-raise."""
    entry = {
        "process": process,
        "affected_table": _AFFECTED_TABLE_BY_PROCESS[process],
        "reason": "RUN_FAILED",
    }
    try:
        with warehouse.transaction() as tx:
            yield tx
    except ConcurrentWriteError:
        # Committing a log entry would cause a write conflict for the winning writer too.
        raise
    except Exception as error:
        with warehouse.transaction() as tx:
            tx.append_records(ERROR_LOG, [entry | {"error_message": str(error)}])
        raise
