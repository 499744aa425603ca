"""End-to-end tests for the command-line interface."""

from __future__ import annotations

from decimal import Decimal

import pytest

from airledger.catalog import jobs
from airledger.cli import main
from airledger.sources.tables import CDRS, INVOICES
from tests.support import rows
from tests.support.compare import values
from tests.support.exports import write_export
from tests.support.rows import ANN, BEN, DAY_1, write_daily_feeds


def run(*arguments):
    main([str(argument) for argument in arguments])


def test_pipeline_from_feed_files_to_revenue_report(spark, inbox, tmp_path, capsys):
    warehouse_path = tmp_path / "books"
    write_daily_feeds(inbox, DAY_1)
    run("init", warehouse_path, write_export(tmp_path / "start", {}))
    run(
        "stage",
        warehouse_path,
        inbox.folder,
        inbox.archive_folder,
        DAY_1,
        "--clear-staging",
    )
    run("merge", warehouse_path, DAY_1)
    assert "ALL_STAGING_TABLES" in capsys.readouterr().out

    run("bill", warehouse_path, "2025-06-01", "--output", tmp_path / "bills")
    bill = spark.read.parquet(str(tmp_path / "bills")).first()
    run(
        "pay",
        warehouse_path,
        bill.invoice_id,
        "1.60",
        "Card",
        "--paid-at",
        "2025-07-03 12:00",
    )
    with pytest.raises(SystemExit, match="OVERPAYMENT"):
        run("pay", warehouse_path, bill.invoice_id, "0.41", "Card")

    run("export", warehouse_path, tmp_path / "end")
    run("run", "revenue_by_month", tmp_path / "end", "--output", tmp_path / "revenue")
    revenue = spark.read.parquet(str(tmp_path / "revenue")).collect()
    assert revenue == [("2025-07", Decimal("1.60"), 1)]
    with pytest.raises(FileExistsError):
        run("init", warehouse_path, tmp_path / "end")


def test_month_end_succeeds_after_reloading_rolled_back_date(
    warehouse, inbox, tmp_path
):
    folders = (warehouse.root, inbox.folder, inbox.archive_folder)
    write_daily_feeds(inbox, DAY_1, cost="-1")
    run("load", *folders)
    assert warehouse.read(CDRS).isEmpty()

    write_daily_feeds(inbox, DAY_1)
    run("empty-staging", warehouse.root)
    run("stage", *folders, DAY_1)
    run("merge", warehouse.root, DAY_1, "--only", "cdrs")
    requests_path = f"{write_export(tmp_path / 'export', {})}/payment_requests.parquet"
    run("month-end", *folders, "2025-06-01", requests_path)
    assert values(warehouse.read(INVOICES), "total_amount_due") == [2]


def test_subcommands_dispatch_to_their_jobs(stocked, inbox, tmp_path, capsys):
    warehouse_path = stocked(
        subscribers=[rows.subscriber(1, ANN), rows.subscriber(2, BEN, "TERMINATED")],
        tariff_plans=[rows.make_tariff(), rows.make_tariff(2, valid_to="2025-02-01")],
        subscriber_plans=[rows.make_enrolment(1, ANN)],
        cdrs=[rows.cdr(1, "2025-05-05"), rows.cdr(2, "2025-05-05")],
        invoices=[rows.invoice(1, 1, 10)],
    ).root
    requests = [rows.make_payment_request(1, 1, 3)]
    export = write_export(tmp_path / "export", {"payment_requests": requests})
    write_daily_feeds(inbox, DAY_1)
    test_cases = [
        ("follow", [inbox.folder], "INSERTED"),
        ("bill-number", [ANN, "2025-06-01", "2025-06-02"], "2025-06-16"),
        ("book", [f"{export}/payment_requests.parquet"], "PARTIALLY_PAID"),
        ("mark-overdue", ["2025-06-15"], "OVERDUE"),
        ("remind", ["2025-06-15"], "R7.00 is overdue"),
        ("purge", [], BEN),
        ("retire", ["2025-06-30"], "Plan 2"),
        ("remove-copies", [], "2025-05-05"),
        ("compact", ["cdrs", "--months", "2025-05"], "2025-05-05"),
        ("archive-usage", [], "2025-05-05"),
        ("show", ["cdr_history"], "DELETE"),
    ]
    for command, arguments, expected_output in test_cases:
        run(command, warehouse_path, *arguments)
        assert expected_output in capsys.readouterr().out, command


def test_run_passes_job_parameters(spark, tmp_path):
    export = write_export(tmp_path / "export", {"invoices": [rows.invoice(1, 1, 10)]})
    output_path = str(tmp_path / "output")
    run(
        "run",
        "debt_age_analysis",
        export,
        "--set",
        "as_of=2025-06-19",
        "--output",
        output_path,
    )
    assert spark.read.parquet(output_path).first().max_age == 5
    with pytest.raises(SystemExit, match="as_of"):
        run("run", "debt_age_analysis", export, "--set", "when=2025-06-19")


def test_rejects_invalid_arguments(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("bill", tmp_path / "boks", "2025-06-01")
    with pytest.raises(SystemExit):
        run("pay", tmp_path, 1, "4,60", "Card")
    assert "invalid money value" in capsys.readouterr().err


def test_lists_all_jobs_with_descriptions(capsys):
    run("jobs")
    listing = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert listing == [[name, job.__doc__] for name, job in jobs().items()]
