"""Schema definitions for the core, staging, log and history tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from itertools import groupby

# Allowed values for the enum columns of the core tables.
SUBSCRIBER_STATUSES = ("ACTIVE", "SUSPENDED", "INACTIVE", "TERMINATED")
CALL_TYPES = ("VOICE", "SMS", "DATA")
CALL_DIRECTIONS = ("INBOUND", "OUTBOUND")
INVOICE_STATUSES = ("UNPAID", "PARTIALLY_PAID", "PAID", "OVERDUE")
NOTIFICATION_TYPES = (
    "Billing alert",
    "Payment alert",
    "Payment reminder",
    "Fraud alert",
)
NOTIFICATION_STATUSES = ("SENT", "READ", "FAILED")
NOTIFICATION_CHANNELS = ("SMS", "EMAIL", "APP")


@dataclass(frozen=True)
class PartitionSpec:
    """Builds SQL expressions to partition a date or timestamp column by ``month`` or ``day``."""

    column: str
    unit: str = "month"

    @property
    def label(self) -> str:
        pattern = "yyyy-MM" if self.unit == "month" else "yyyy-MM-dd"
        return f"date_format(cast({self.column} as date), '{pattern}')"

    def holds(self, partitions: Iterable[str]) -> str:
        """Return a SQL predicate matching the given partitions, as ranges to allow pushdown."""
        ranges = []
        for _, group in groupby(
            enumerate(sorted(partitions)), lambda x: self._number(x[1]) - x[0]
        ):
            consecutive = [partition for _, partition in group]
            end = f"date'{consecutive[-1]}' + interval 1 {self.unit}"
            ranges.append(
                f"{self.column} >= date'{consecutive[0]}' and {self.column} < {end}"
            )
        return " or ".join(ranges) or "false"

    def _number(self, value: str) -> int:
        if self.unit == "month":
            return 12 * int(value[:-3]) + int(value[-2:])
        # Python dates do not support years before 1, so use the 400-year Gregorian cycle.
        cycles, year = divmod(int(value[:-6]), 400)
        return (
            146_097 * cycles
            + date(400 + year, int(value[-5:-3]), int(value[-2:])).toordinal()
        )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, schema and the columns populated on write.

    Attributes:
        columns: Ordered mapping of column name to Spark type.
        generated_id: Surrogate key column, generated when missing from the input.
        stamped: Date or timestamp columns set to the write time when missing from the input.
        defaults: Default values for other missing columns. Explicit nulls are preserved.
        split_by: Partition specs by partition column name. Reads and writes can be restricted to
            values of the top-level column, referred to as the table's partitions.
        searched_by: Columns used for point lookups. Defaults to the first column.
        identified_by: Key columns that match a revision to its row. Defaults to the first column.
    """

    name: str
    columns: Mapping[str, str]
    generated_id: str | None = None
    stamped: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    split_by: Mapping[str, PartitionSpec] = field(default_factory=dict)
    searched_by: tuple[str, ...] = ()
    identified_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def key(self) -> str:
        """The first column, which is the primary key in core tables."""
        return next(iter(self.columns))

    @cached_property
    def revisions(self) -> Table:
        """The merge-on-read table of row-level changes, kept until their partition is rewritten."""
        columns = {**self.columns, "revision": "bigint", "present": "boolean"}
        return Table(f"{self.name}_revisions", columns, split_by=self.split_by)

    @property
    def folder_columns(self) -> list[str]:
        return [f"{spec.label} as {name}" for name, spec in self.split_by.items()]

    @property
    def partitioning(self) -> PartitionSpec:
        return next(iter(self.split_by.values()))


SUBSCRIBER_DETAILS = {
    "first_name": "string",
    "last_name": "string",
    "date_of_birth": "date",
    "email_address": "string",
    "registration_date": "date",
    "status": "string",
}
ALLOWANCES = ("data_limit_mb", "voice_limit_minutes", "sms_limit")
TARIFF_DETAILS = {
    "plan_name": "string",
    "description": "string",
    "monthly_fee": "decimal(10,2)",
    "call_rate_per_minute": "decimal(10,2)",
    "sms_rate_per_message": "decimal(10,2)",
    "data_rate_per_mb": "decimal(10,2)",
    **dict.fromkeys(ALLOWANCES, "bigint"),
    "valid_from": "date",
    "valid_to": "date",
}
ENROLMENT_DETAILS = {
    "subscriber_msisdn": "string",
    "plan_id": "bigint",
    "plan_start_date": "date",
    "plan_end_date": "date",
}
CDR_DETAILS = {
    "subscriber_msisdn": "string",
    "call_type": "string",
    "call_start_time": "timestamp_ntz",
    "call_end_time": "timestamp_ntz",
    "call_duration_sec": "int",
    "destination_number": "string",
    "call_cost": "decimal(10,2)",
    "call_direction": "string",
}
INVOICE_DETAILS = {
    "subscriber_id": "bigint",
    "billing_period_start": "date",
    "billing_period_end": "date",
    "total_amount_due": "decimal(12,2)",
    "generated_date": "timestamp_ntz",
    "due_date": "date",
    "status": "string",
}
PAYMENT_DETAILS = {
    "invoice_id": "bigint",
    "payment_date": "timestamp_ntz",
    "payment_amount": "decimal(12,2)",
    "payment_method": "string",
}

# Natural keys for enrolments and call detail records (CDRs).
ENROLMENT_KEY = ["subscriber_msisdn", "plan_id", "plan_start_date"]
CDR_KEY = ["subscriber_msisdn", "call_type", "call_start_time", "call_end_time"]

_CREATED_COLUMNS = {"created_at": "timestamp_ntz", "created_by": "string"}
_AUDIT_COLUMNS = {
    **_CREATED_COLUMNS,
    "updated_at": "timestamp_ntz",
    "updated_by": "string",
}
_CALL_MONTH_PARTITIONING = {"call_month": PartitionSpec("call_start_time")}

SUBSCRIBERS = Table(
    "subscribers",
    {
        "subscriber_id": "bigint",
        "msisdn": "string",
        **SUBSCRIBER_DETAILS,
        **_AUDIT_COLUMNS,
    },
    generated_id="subscriber_id",
    stamped=("created_at", "registration_date"),
    defaults={"status": "ACTIVE"},
)
TARIFFS = Table(
    "tariff_plans",
    {"plan_id": "bigint", **TARIFF_DETAILS, **_AUDIT_COLUMNS},
    stamped=("created_at",),
)
ENROLMENTS = Table(
    "subscriber_plans",
    {"subscriber_plan_id": "bigint", **ENROLMENT_DETAILS, **_AUDIT_COLUMNS},
    generated_id="subscriber_plan_id",
    stamped=("created_at",),
    searched_by=("subscriber_msisdn",),
)
CDRS = Table(
    "cdrs",
    {
        "cdr_id": "bigint",
        **CDR_DETAILS,
        "created_at": "timestamp_ntz",
        "source_file_name": "string",
    },
    generated_id="cdr_id",
    stamped=("created_at",),
    split_by=_CALL_MONTH_PARTITIONING,
    searched_by=("subscriber_msisdn",),
)
INVOICES = Table(
    "invoices",
    {"invoice_id": "bigint", **INVOICE_DETAILS, **_AUDIT_COLUMNS},
    generated_id="invoice_id",
    stamped=("generated_date", "created_at"),
    split_by={"billing_month": PartitionSpec("billing_period_start")},
)
PAYMENTS = Table(
    "payments",
    {
        "payment_id": "bigint",
        **PAYMENT_DETAILS,
        "reference_number": "string",
        **_CREATED_COLUMNS,
    },
    generated_id="payment_id",
    stamped=("payment_date", "created_at"),
    searched_by=("invoice_id",),
)
NOTIFICATIONS = Table(
    "notifications",
    {
        "notification_id": "bigint",
        "subscriber_id": "bigint",
        "notification_type": "string",
        "sent_date": "timestamp_ntz",
        "status": "string",
        "channel": "string",
        "message": "string",
    },
    generated_id="notification_id",
    stamped=("sent_date",),
)
CORE_TABLES = (
    SUBSCRIBERS,
    TARIFFS,
    ENROLMENTS,
    CDRS,
    INVOICES,
    PAYMENTS,
    NOTIFICATIONS,
)

PAYMENT_REQUESTS = Table(
    "payment_requests", {"request_no": "bigint", **PAYMENT_DETAILS}
)


def _staging(name: str, columns: Mapping[str, str], **split_by: PartitionSpec) -> Table:
    lineage = {
        "source_file_name": "string",
        "file_date": "date",
        "load_timestamp": "timestamp_ntz",
    }
    return Table(
        name,
        {**columns, **lineage},
        stamped=("load_timestamp",),
        split_by={"load_date": PartitionSpec("file_date", "day"), **split_by},
    )


STAGED_SUBSCRIBERS = _staging(
    "staging_subscriber", {"msisdn": "string", **SUBSCRIBER_DETAILS}
)
STAGED_TARIFFS = _staging(
    "staging_tariff_plan",
    {
        "plan_id": "bigint",
        **TARIFF_DETAILS,
        **dict.fromkeys(ALLOWANCES, "decimal(10,2)"),
    },
)
STAGED_ENROLMENTS = _staging("staging_subscriber_plan", ENROLMENT_DETAILS)
STAGED_CDRS = _staging("staging_cdr", CDR_DETAILS, **_CALL_MONTH_PARTITIONING)
STAGING_TABLES = (STAGED_SUBSCRIBERS, STAGED_TARIFFS, STAGED_ENROLMENTS, STAGED_CDRS)

ERROR_LOG = Table(
    "error_log",
    {
        "log_id": "bigint",
        "process": "string",
        "error_time": "timestamp_ntz",
        "file_date": "date",
        "affected_table": "string",
        "reason": "string",
        "error_message": "string",
        "raw_record": "string",
        "source_file": "string",
    },
    generated_id="log_id",
    stamped=("error_time",),
)
IMPORT_LOG = Table(
    "import_log",
    {
        "log_id": "bigint",
        "import_time": "timestamp_ntz",
        "file_date": "date",
        "source": "string",
        "record_count": "bigint",
        "error_count": "bigint",
        "status": "string",
        "error_message": "string",
    },
    generated_id="log_id",
    stamped=("import_time",),
    defaults={"error_count": 0},
)


def _define_history_table(
    name: str, row_columns: Mapping[str, str], **extra_columns: str
) -> Table:
    change_columns = {
        "change_type": "string",
        "change_timestamp": "timestamp_ntz",
        "changed_by": "string",
    }
    return Table(
        name,
        {"audit_id": "bigint", **row_columns, **change_columns, **extra_columns},
        generated_id="audit_id",
        stamped=("change_timestamp",),
    )


SUBSCRIBER_HISTORY = _define_history_table(
    "subscriber_history",
    {"subscriber_id": "bigint", "msisdn": "string", **SUBSCRIBER_DETAILS},
    file_date="date",
    changed="boolean",
)
ENROLMENT_HISTORY = _define_history_table(
    "subscriber_plan_history",
    {"subscriber_plan_id": "bigint", **ENROLMENT_DETAILS},
    file_date="date",
    previous_end_date="date",
)
CDR_HISTORY = _define_history_table(
    "cdr_history", {"cdr_id": "bigint", **CDR_DETAILS}, file_date="date"
)
INVOICE_HISTORY = _define_history_table(
    "invoice_history", {"invoice_id": "bigint", **INVOICE_DETAILS}, payment_id="bigint"
)
PAYMENT_HISTORY = _define_history_table(
    "payment_history",
    {"payment_id": "bigint", **PAYMENT_DETAILS, "reference_number": "string"},
)

# Tariffs and notifications have no history tables.
HISTORY_TABLES = {
    SUBSCRIBERS: SUBSCRIBER_HISTORY,
    ENROLMENTS: ENROLMENT_HISTORY,
    CDRS: CDR_HISTORY,
    INVOICES: INVOICE_HISTORY,
    PAYMENTS: PAYMENT_HISTORY,
}

# Display names for the core tables in logs and reports.
TABLE_LABELS = {
    SUBSCRIBERS: "SUBSCRIBER",
    TARIFFS: "TARIFF_PLAN",
    ENROLMENTS: "SUBSCRIBER_PLAN",
    CDRS: "CALL_DETAIL_RECORD",
    INVOICES: "INVOICE",
    PAYMENTS: "PAYMENT",
    NOTIFICATIONS: "NOTIFICATION",
}
