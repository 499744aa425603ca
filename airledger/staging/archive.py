"""Archive inbox files that loaded without rejects.

File moves are not transactional, so a load only queues its clean files, in the same commit as its
rows, and moves them afterwards. If a run is interrupted in between, the next run finishes the moves.
"""

from __future__ import annotations

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError

from airledger.sources.inbox import Inbox
from airledger.sources.tables import Table
from airledger.sources.warehouse import Transaction, Warehouse

ARCHIVE_LEDGER = Table(
    "archive_ledger",
    {
        "file_name": "string",
        "source_dir": "string",
        "target_dir": "string",
        "archive_timestamp": "timestamp_ntz",
        "error_message": "string",
    },
    stamped=("archive_timestamp",),
)

_PENDING_FILES_KEY = "files_to_archive"


def queue_files_for_archive(tx: Transaction, file_names: Iterable[str]) -> None:
    tx.progress[_PENDING_FILES_KEY] = sorted(
        {*tx.progress.get(_PENDING_FILES_KEY, []), *file_names}
    )


def archive_queued_files(warehouse: Warehouse, inbox: Inbox) -> list[str]:
    """Archive the queued files, log each attempt and return the names of those that failed.

    A failed move is logged with its error and retried on the next run.
    """
    if not warehouse.snapshot().progress.get(_PENDING_FILES_KEY):
        return []
    with warehouse.transaction() as tx:
        errors = {
            name: _try_to_archive(inbox, name)
            for name in tx.progress[_PENDING_FILES_KEY]
        }
        folders = {"source_dir": inbox.folder, "target_dir": inbox.archive_folder}
        tx.append_records(
            ARCHIVE_LEDGER,
            [
                {"file_name": name, **folders, "error_message": errors[name]}
                for name in errors
            ],
        )
        tx.progress[_PENDING_FILES_KEY] = [
            name for name, error in errors.items() if error
        ]
    return tx.progress[_PENDING_FILES_KEY]


def _try_to_archive(inbox: Inbox, file_name: str) -> str | None:
    try:
        inbox.archive(file_name)
    except OSError as error:
        return str(error)
    except Py4JJavaError as error:
        return error.java_exception.toString()
    return None
