"""The daily load and the month-end run in plain Python, one date and one row at a time.

The jobs apply many dates in one pass and never look at a single row. This does the opposite, so
that the two share no reasoning.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

from airledger.catalog import get_sql_definition
from tests.support.exports import TABLE_SCHEMAS, read_export, run_sql

_RATE_COLUMNS = ("call_rate_per_minute", "data_rate_per_mb", "sms_rate_per_message")
_LIMIT_COLUMNS = ("data_limit_mb", "voice_limit_minutes", "sms_limit")
_FEED_TARGET_TABLES = {
    "subscriber_feed": "subscribers",
    "tariff_feed": "tariff_plans",
    "plan_feed": "subscriber_plans",
    "cdr_feed": "cdrs",
}
_enrolment_key = itemgetter("subscriber_msisdn", "plan_id", "plan_start_date")
_cdr_key = itemgetter(
    "subscriber_msisdn", "call_type", "call_start_time", "call_end_time"
)


class ReferenceWarehouse:
    """An export after all its feed files were loaded."""

    def __init__(self, folder: str, keep_staging: bool = False):
        self.given = read_export(folder)
        self.tables = read_export(folder)
        self.history = defaultdict(list)
        self.import_log, self.rollbacks = [], []
        self.dispositions = Counter()
        self._staging = defaultdict(list)
        lines = run_sql(folder, get_sql_definition("line_outcomes")).to_pylist()
        for on in sorted({line["file_date"] for line in lines}):
            if not keep_staging:
                self._staging.clear()
            self._load(
                on, [line for line in lines if line["file_date"] == on], keep_staging
            )

    def _load(self, on: date, lines: list[dict], needs_tariffs: bool) -> None:
        outcomes = self._stage("subscriber_feed", lines)
        priced = any(
            line["feed"] == "tariff_feed" and line["readable"] for line in lines
        )
        if needs_tariffs and not priced:
            return
        outcomes += self._stage("tariff_feed", lines) + self._stage("plan_feed", lines)
        usage = self._stage("cdr_feed", lines)
        outcomes += usage
        harmless = ("STAGED", "UNREADABLE", "REPEAT", "UNKNOWN_SUBSCRIBER")
        rejects = outcomes.total() - sum(outcomes[name] for name in harmless)
        self._log(on, "FULL_LOAD", outcomes["STAGED"], rejects, "COMPLETED_WITH_ERRORS")

        counts = {
            "STAGING_SUBSCRIBER": self._merge_subscribers(),
            "STAGING_TARIFF_PLAN": self._merge_tariffs(on),
            "STAGING_SUBSCRIBER_PLAN": self._merge_enrolments(on),
            "STAGING_CDR": self._merge_cdrs(on),
        }
        merged = {source: rows for source, rows in counts.items() if rows is not None}
        for source, rows in merged.items():
            self._log(on, source, rows, 0, "")
        self.rollbacks += [(on, source) for source in counts if source not in merged]
        rollbacks = len(counts) - len(merged)
        self._log(
            on, "ALL_STAGING_TABLES", sum(merged.values()), rollbacks, "PARTIAL_SUCCESS"
        )
        if not rollbacks:
            self._staging.clear()

        staged = usage.pop("STAGED", 0)
        inserted = counts["STAGING_CDR"]
        if inserted is None:
            usage["ROLLED_BACK"] = staged
        else:
            usage.update(INSERTED=inserted, SKIPPED=staged - inserted)
        self.dispositions += Counter(
            {(on, name): count for name, count in usage.items()}
        )

    def _log(
        self, on: date, source: str, rows: int, errors: int, if_errors: str
    ) -> None:
        entry = {
            "file_date": on,
            "source": source,
            "record_count": rows,
            "error_count": errors,
        }
        self.import_log.append(entry | {"status": if_errors if errors else "SUCCESS"})

    def _stage(self, feed: str, lines: list[dict]) -> Counter:
        numbers = {row["msisdn"] for row in self._staging["subscribers"]}
        plans = {row["plan_id"] for row in self._staging["tariff_plans"]}
        outcomes = Counter()
        for line in lines:
            if line["feed"] == feed:
                outcome = _validate_record(line, numbers, plans)
                outcomes[outcome] += 1
                if outcome == "STAGED":
                    self._staging[_FEED_TARGET_TABLES[feed]].append(_parse_record(line))
        return outcomes

    def _merge_subscribers(self) -> int:
        stored = {row["msisdn"]: row for row in self.tables["subscribers"]}
        for record in self._staging["subscribers"]:
            stored.setdefault(record["msisdn"], {"subscriber_id": None}).update(record)
            self.history["subscribers"].append(record)
        self.tables["subscribers"] = list(stored.values())
        return len(self._staging["subscribers"])

    def _merge_tariffs(self, on: date) -> int | None:
        plans = {row["plan_id"]: row for row in self.tables["tariff_plans"]}
        for record in self._staging["tariff_plans"]:
            row = record | {
                name: record[name] and _round_half_up(record[name], "1")
                for name in _LIMIT_COLUMNS
            }
            if (
                any((row[name] or 0) < 0 for name in _RATE_COLUMNS + _LIMIT_COLUMNS)
                or len(row["plan_name"]) > 50
            ):
                return None
            plans[row["plan_id"]] = row | {"last_file_date": on}
        if len({row["plan_name"] for row in plans.values()}) < len(plans):
            return None
        self.tables["tariff_plans"] = list(plans.values())
        return len(self._staging["tariff_plans"])

    def _merge_enrolments(self, on: date) -> int | None:
        table = self.tables["subscriber_plans"]
        records = self._staging["subscriber_plans"]
        matches = defaultdict(list)
        for row in table:
            matches[_enrolment_key(row)].append(row)
        plans = {row["plan_id"] for row in self.tables["tariff_plans"]}
        for key, count in Counter(map(_enrolment_key, records)).items():
            if count > 1 if matches[key] else key[1] not in plans:
                return None
        changes = []
        for record in records:
            for row in matches[_enrolment_key(record)]:
                before = row["plan_end_date"]
                row.update(record, action=row.get("action", "UPDATED"))
                changes.append(
                    row | {"change_type": "UPDATE", "previous_end_date": before}
                )
            if not matches[_enrolment_key(record)]:
                table.append(
                    record | {"subscriber_plan_id": None, "action": "INSERTED"}
                )
                changes.append(
                    table[-1] | {"change_type": "INSERT", "previous_end_date": None}
                )
        self.history["subscriber_plans"] += [
            change | {"file_date": on} for change in changes
        ]
        return len(changes)

    def _merge_cdrs(self, on: date) -> int | None:
        stored = {key for key in map(_cdr_key, self.tables["cdrs"]) if None not in key}
        new = [
            record for record in self._staging["cdrs"] if _cdr_key(record) not in stored
        ]
        if any((record["call_cost"] or 0) < 0 for record in new):
            return None
        self.tables["cdrs"] += new
        self.history["cdrs"] += [record | {"file_date": on} for record in new]
        return len(new)


def compute_june_bills(tables: dict[str, list[dict]]) -> dict[str, tuple[int, Decimal]]:
    """The plan and the amount of each number that gets a bill."""
    tariffs = {row["plan_id"]: row for row in tables["tariff_plans"]}
    used = defaultdict(Counter)
    enrolled = defaultdict(list)
    for cdr in tables["cdrs"]:
        if datetime(2025, 6, 1) <= cdr["call_start_time"] <= datetime(2025, 6, 30):
            units = 1 if cdr["call_type"] == "SMS" else cdr["call_duration_sec"] or 0
            used[cdr["subscriber_msisdn"]][cdr["call_type"]] += units
    for row in tables["subscriber_plans"]:
        rank = (-row["plan_start_date"].toordinal(), row["plan_end_date"] or date.max)
        enrolled[row["subscriber_msisdn"]].append((rank, row["plan_id"]))
    bills = {}
    for subscriber in tables["subscribers"]:
        msisdn = subscriber["msisdn"]
        first = [
            plan for rank, plan in enrolled[msisdn] if rank == min(enrolled[msisdn])[0]
        ]
        if subscriber["status"] == "ACTIVE" and len(first) == 1 and first[0] in tariffs:
            rates, usage = [tariffs[first[0]][name] for name in _RATE_COLUMNS], used[
                msisdn
            ]
            if None not in rates:
                quantities = ((usage["VOICE"] + 59) // 60, usage["DATA"], usage["SMS"])
                bills[msisdn] = first[0], sum(
                    n * rate for n, rate in zip(quantities, rates)
                )
    return bills


def _validate_record(line: dict, numbers: set[str], plans: set[int]) -> str:
    """A line's outcome when staging holds these numbers and plans."""
    if line["feed"] in ("subscriber_feed", "tariff_feed"):
        if line["outcome"] != "STAGED":
            return line["outcome"]
        held = (
            line["msisdn"] in numbers
            if line["msisdn"]
            else int(line["plan_id"]) in plans
        )
        return "ALREADY_STAGED" if held else "STAGED"
    if not line["readable"]:
        return "UNREADABLE"
    if line["subscriber_msisdn"] not in numbers:
        return "UNKNOWN_SUBSCRIBER"
    if line["feed"] == "plan_feed":
        start = line["plan_start_date"]
        end = line["plan_end_date"]
        numeric = re.fullmatch("[0-9]{1,18}", line["plan_id"])
        rules = {
            "MISSING_START": not start,
            "BAD_DATES": start and end and end <= start,
            "BAD_PLAN_ID": not numeric,
            "UNKNOWN_PLAN": numeric and int(line["plan_id"]) not in plans,
        }
    else:
        start = line["call_start_time"]
        end = line["call_end_time"]
        duration = Decimal(line["call_duration_sec"] or 0)
        cost = Decimal(line["call_cost"] or 0)
        rules = {
            "MISSING_START": not start,
            "BAD_TYPE": line["call_type"] not in (None, "VOICE", "SMS", "DATA"),
            "NEGATIVE_DURATION": duration < 0,
            "BAD_DIRECTION": line["call_direction"]
            not in (None, "INBOUND", "OUTBOUND"),
            "BAD_TIMES": start and end and end <= start,
            "OVERFLOW": _round_half_up(duration, "1") > 99999
            or abs(_round_half_up(cost, "0.01")) >= 10**8,
        }
    return next((name for name, broken in rules.items() if broken), "STAGED")


def _parse_record(line: dict) -> dict:
    parsers = {
        "string": str,
        "bigint": int,
        "int": lambda text: int(_round_half_up(text, "1")),
        "decimal(10,2)": lambda text: _round_half_up(text, "0.01"),
        "date": date.fromisoformat,
        "timestamp_ntz": datetime.fromisoformat,
    }
    kinds = TABLE_SCHEMAS[_FEED_TARGET_TABLES[line["feed"]]] | dict.fromkeys(
        _LIMIT_COLUMNS, "decimal(10,2)"
    )
    fields = [name for name in TABLE_SCHEMAS[line["feed"]] if name in kinds]
    return {name: line[name] and parsers[kinds[name]](line[name]) for name in fields}


def _round_half_up(number: str | Decimal, step: str) -> Decimal:
    return Decimal(number).quantize(Decimal(step), ROUND_HALF_UP)
