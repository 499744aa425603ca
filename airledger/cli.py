"""Load feed files, bill, book payments and run reports for a mobile operator."""

from __future__ import annotations

import logging
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.billing.dunning import mark_overdue, send_reminders
from airledger.billing.invoicing import bill_month, bill_number
from airledger.billing.payments import (
    REFUSED_PAYMENTS,
    PaymentRefused,
    book_payments,
    pay_invoice,
)
from airledger.catalog import Job, jobs
from airledger.maintenance.compaction import compact
from airledger.maintenance.deletes import purge_terminated, delete_expired_tariffs
from airledger.maintenance.usage_table import (
    CDR_ARCHIVE,
    REMOVED_DUPLICATES,
    archive_billed,
    remove_copies,
)
from airledger.merging.core_load import MERGES, load_core, load_core_table
from airledger.merging.suspense import reprocess_suspended_usage
from airledger.plans.daily_load import DailyLoad
from airledger.plans.month_end import run_month_end
from airledger.session import build_session
from airledger.sources import tables
from airledger.sources.dataset import Dataset
from airledger.sources.feeds import FEEDS
from airledger.sources.inbox import Inbox
from airledger.sources.warehouse import Warehouse
from airledger.staging.archive import ARCHIVE_LEDGER
from airledger.staging.late_files import PROCESSED_FILES
from airledger.staging.loader import (
    LoadFailed,
    count_outcomes,
    empty_staging,
    stage_all,
    stage_feed,
)
from airledger.staging.rejects import QUARANTINE
from airledger.streaming import alerts, payments, usage
from airledger.streaming.feeds import DISPOSITIONS, ingest_subscribers, ingest_cdrs
from airledger.streaming.sink import run_until_caught_up


def money(text: str) -> Decimal:
    if not re.fullmatch(r"-?[0-9]{1,10}(\.[0-9]{1,2})?", text):
        raise ValueError(text)
    return Decimal(text)


_FEEDS = {feed.name: feed for feed in FEEDS}
_TABLES = {
    table.name: table
    for table in (
        *tables.CORE_TABLES,
        *tables.STAGING_TABLES,
        *tables.HISTORY_TABLES.values(),
        tables.IMPORT_LOG,
        tables.ERROR_LOG,
        ARCHIVE_LEDGER,
        QUARANTINE,
        REFUSED_PAYMENTS,
        PROCESSED_FILES,
        CDR_ARCHIVE,
        REMOVED_DUPLICATES,
        alerts.CALL_BURSTS,
        alerts.DIALLED_NUMBERS,
        alerts.USAGE_ALERTS,
        payments.RECEIPTS_SEEN,
        payments.UNCONFIRMED_PAYMENTS,
        usage.RUNNING_CHARGES,
        usage.SESSIONS,
    )
}
_ARGUMENTS = {
    "warehouse": {"help": "the folder of the tables"},
    "export": {"help": "a folder with one <table>.parquet per table"},
    "inbox": {"help": "the folder in which the dated CSV files arrive"},
    "archive": {"help": "the folder to which cleanly loaded files are moved"},
    "requests": {"help": "Parquet data with payment requests"},
    "job": {
        "choices": jobs(),
        "metavar": "job",
        "help": "a name that 'airledger jobs' lists",
    },
    "table": {"choices": _TABLES},
    "date": {"type": date.fromisoformat, "help": "as yyyy-mm-dd"},
    "msisdn": {"help": "the phone number"},
    "start": {"type": date.fromisoformat, "help": "the first day of the period"},
    "end": {"type": date.fromisoformat, "help": "the last day of the period"},
    "invoice": {"type": int},
    "amount": {"type": money, "help": "such as 4.60"},
    "method": {"help": "how the money came, such as Card"},
    "--set": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "job parameters",
    },
    "--months": {
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "only these months, or days",
    },
    "--paid-at": {"type": datetime.fromisoformat, "help": "the default is now"},
    "--feed": {"choices": _FEEDS, "help": "load only this feed"},
    "--only": {
        "choices": [table.name for table in MERGES],
        "help": "merge only this table",
    },
    "--clear-staging": {
        "action": "store_true",
        "help": "empty staging before all four feeds",
    },
    "--keep-staging": {
        "action": "store_true",
        "help": "retry the rows that a rollback left",
    },
    "--needs-tariffs": {
        "action": "store_true",
        "help": "fail a date without a price list",
    },
    "--usage-once": {
        "action": "store_true",
        "help": "store no usage key twice, roll none back",
    },
    "--skip-invoiced": {
        "action": "store_true",
        "help": "bill nobody twice for the month",
    },
    "--whole-last-day": {
        "action": "store_true",
        "help": "also bill the month's last day",
    },
}


class Commands:
    """CLI command handlers, one method per command. Each returns its result rows, if any."""

    def __init__(self, spark: SparkSession, given: Namespace):
        self.spark, self.given = spark, given
        if "warehouse" in given:
            self.warehouse = Warehouse(
                spark, given.warehouse, spark.sparkContext.sparkUser()
            )
            bootstrap_commands = (
                Commands.init,
                Commands.stage,
                Commands.load,
                Commands.month_end,
            )
            if (
                not self.warehouse.version
                and given.method_to_run not in bootstrap_commands
            ):
                raise SystemExit(f"there is no warehouse at {given.warehouse}")
        if "inbox" in given:
            self.inbox = Inbox(spark, given.inbox, getattr(given, "archive", None))
        if "requests" in given:
            reader = spark.read.schema(tables.PAYMENT_REQUESTS.schema)
            self.requests = reader.parquet(given.requests)

    def run(self) -> DataFrame:
        """Run a report, check or other named job on an export."""
        job = jobs()[self.given.job]
        return job(self.spark, self.given.export, **_parameters(job, self.given.set))

    def init(self) -> None:
        """Initialise a new warehouse with a copy of an export's core tables."""
        Dataset(self.spark, self.given.export).copy_into(self.warehouse)

    def export(self) -> None:
        """Write the core tables to a new export, for the named jobs to run on."""
        Dataset(self.spark, self.given.export).write_from(self.warehouse)

    def show(self) -> DataFrame:
        """Read a table."""
        return self.warehouse.read(_TABLES[self.given.table])

    def stage(self) -> DataFrame:
        """Validate one date's files and load them into staging."""
        args = self.given
        if args.feed:
            result = stage_feed(
                self.warehouse, self.inbox, _FEEDS[args.feed], args.date
            )
        else:
            result = stage_all(
                self.warehouse, self.inbox, args.date, args.clear_staging
            )
        return count_outcomes(result.screened)

    def merge(self) -> DataFrame:
        """Merge staging into the core tables."""
        if self.given.only:
            load_core_table(self.warehouse, _TABLES[self.given.only], self.given.date)
        else:
            load_core(self.warehouse, self.given.date)
        return self._imports([self.given.date])

    def empty_staging(self) -> None:
        """Truncate the staging tables."""
        empty_staging(self.warehouse)

    def load(self) -> DataFrame:
        """Stage and merge all pending dates, resuming any incomplete run first."""
        args = self.given
        options = (args.keep_staging, args.needs_tariffs, args.usage_once)
        return self._imports(DailyLoad(self.warehouse, self.inbox, *options).run())

    def follow(self) -> DataFrame:
        """Stream the available subscriber and usage files directly into the core tables."""
        run_until_caught_up(ingest_subscribers(self.warehouse, self.inbox))
        run_until_caught_up(ingest_cdrs(self.warehouse, self.inbox))
        return self.warehouse.read(DISPOSITIONS).orderBy(
            F.desc("file_date"), "disposition"
        )

    def release(self) -> DataFrame:
        """Reprocess suspended and late-arriving usage for MSISDNs now in the warehouse."""
        return reprocess_suspended_usage(self.warehouse)

    def bill(self) -> DataFrame:
        """Invoice every active subscriber for the month containing the given date."""
        args = self.given
        return bill_month(
            self.warehouse, args.date, args.skip_invoiced, args.whole_last_day
        )

    def bill_number(self) -> DataFrame:
        """Invoice one MSISDN for any period."""
        invoice = bill_number(
            self.warehouse, self.given.msisdn, self.given.start, self.given.end
        )
        if invoice.isEmpty():
            raise SystemExit(
                f"{self.given.msisdn} cannot be billed; the error log says why"
            )
        return invoice

    def pay(self) -> DataFrame:
        """Book one payment."""
        args = self.given
        return pay_invoice(
            self.warehouse, args.invoice, args.amount, args.method, args.paid_at
        )

    def book(self) -> DataFrame:
        """Book a batch of payment requests."""
        return book_payments(self.warehouse, self.requests).drop("invoice")

    def month_end(self) -> DataFrame:
        """Load all pending files, run monthly billing and book the payment requests."""
        args = self.given
        return run_month_end(
            self.warehouse, self.inbox, args.date, self.requests, args.skip_invoiced
        )

    def mark_overdue(self) -> DataFrame:
        """Mark open invoices due before the given date as overdue."""
        return mark_overdue(self.warehouse, self.given.date)

    def remind(self) -> DataFrame:
        """Send payment reminders to subscribers with overdue debt."""
        return send_reminders(self.warehouse, self.given.date)

    def purge(self) -> DataFrame:
        """Delete terminated subscribers, cascading to their dependent records."""
        return purge_terminated(self.warehouse)[tables.SUBSCRIBERS]

    def retire(self) -> DataFrame:
        """Delete tariffs that expired before the given date, along with their enrolments."""
        return delete_expired_tariffs(self.warehouse, self.given.date)[tables.TARIFFS]

    def archive_usage(self) -> DataFrame:
        """Move invoiced usage records to the archive table."""
        return archive_billed(self.warehouse)

    def remove_copies(self) -> DataFrame:
        """Deduplicate the stored usage records."""
        return remove_copies(self.warehouse)

    def compact(self) -> DataFrame:
        """Compact a table into evenly sized files, merging in its revisions."""
        return compact(self.warehouse, _TABLES[self.given.table], self.given.months)

    def _imports(self, dates: list[date]) -> DataFrame:
        entries = self.warehouse.read(tables.IMPORT_LOG).filter(
            F.col("file_date").isin(dates)
        )
        return entries.orderBy(F.desc("log_id"))


_COMMAND_ARGUMENTS: dict[Callable[[Commands], DataFrame | None], str] = {
    Commands.run: "job export --set",
    Commands.init: "warehouse export",
    Commands.export: "warehouse export",
    Commands.show: "warehouse table",
    Commands.stage: "warehouse inbox archive date --feed --clear-staging",
    Commands.merge: "warehouse date --only",
    Commands.empty_staging: "warehouse",
    Commands.load: "warehouse inbox archive --keep-staging --needs-tariffs --usage-once",
    Commands.follow: "warehouse inbox",
    Commands.release: "warehouse",
    Commands.bill: "warehouse date --skip-invoiced --whole-last-day",
    Commands.bill_number: "warehouse msisdn start end",
    Commands.pay: "warehouse invoice amount method --paid-at",
    Commands.book: "warehouse requests",
    Commands.month_end: "warehouse inbox archive date requests --skip-invoiced",
    Commands.mark_overdue: "warehouse date",
    Commands.remind: "warehouse date",
    Commands.purge: "warehouse",
    Commands.retire: "warehouse date",
    Commands.archive_usage: "warehouse",
    Commands.remove_copies: "warehouse",
    Commands.compact: "warehouse table --months",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if "method_to_run" not in args:
        for name, job in jobs().items():
            print(f"{name:35}{job.__doc__}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    try:
        result = args.method_to_run(Commands(build_session(), args))
    except (LoadFailed, PaymentRefused) as error:
        raise SystemExit(str(error)) from error
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)


def _parameters(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` job parameters, converting each value to the type of its default."""
    param_types = {
        name: type(param.default)
        for name, param in list(signature(job).parameters.items())[2:]
    }
    raw_values = dict(assignment.partition("=")[::2] for assignment in assignments)
    if unknown := sorted(set(raw_values) - set(param_types)):
        raise SystemExit(
            f"{job.__name__} does not take {unknown}, only {list(param_types)}"
        )
    parsers = {
        name: getattr(param_type, "fromisoformat", param_type)
        for name, param_type in param_types.items()
    }
    return {name: parsers[name](text) for name, text in raw_values.items()}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="airledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("jobs", help="List the named jobs.")
    for method, arg_spec in _COMMAND_ARGUMENTS.items():
        name = method.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        for argument in arg_spec.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.add_argument(
            "--output", help="write all rows to this new folder, as Parquet"
        )
        subparser.set_defaults(method_to_run=method)
    return parser
