from __future__ import annotations

from contextlib import contextmanager
from pkgutil import resolve_name

import pytest

from airledger.session import build_session
from airledger.sources.inbox import Inbox
from airledger.sources.tables import CORE_TABLES
from airledger.sources.warehouse import Transaction, Warehouse
from tests.support.exports import to_arrow_table, write_export
from tests.support.rows import NOW
from tests.support.runs import Runs, create_skew_session


def pytest_collection_modifyitems(items):
    """Move tests that wait for a background job to the end of the run."""
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Tests run each plan once on small inputs, so the optimising JIT only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded(spark):
    return create_skew_session(spark)


@pytest.fixture(scope="session", autouse=True)
def runs(spark, tmp_path_factory, request):
    """Start the jobs the selected tests need in the background, to overlap with other tests."""
    background_runs = Runs(spark, tmp_path_factory.mktemp("exports"))
    for item in request.session.items:
        if "result" in item.fixturenames:
            background_runs.start(
                item.callspec.params["job"], item.callspec.params["case"]
            )
    yield background_runs
    background_runs.close()


@pytest.fixture
def result(runs, job, case):
    """Return the output of ``job`` for ``case`` as an Arrow table."""
    return runs.start(job, case).result()


@pytest.fixture
def export(runs, case):
    return runs.exports[case]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "warehouse"), user="clerk", clock=lambda: NOW
    )


@pytest.fixture
def stocked(warehouse, tmp_path):
    """Return a function that seeds the core warehouse tables with rows keyed by table name."""

    def seed_tables(**tables):
        export_dir = write_export(tmp_path / "stock", tables)
        with warehouse.transaction() as tx:
            for table in CORE_TABLES:
                tx.adopt(table, f"{export_dir}/{table.name}.parquet")
        return warehouse

    return seed_tables


@pytest.fixture
def stop_in(monkeypatch, warehouse):
    """Return a context manager that injects a failure and asserts that the block raises it.

    The target function is patched to raise after completing a call on this test's warehouse.
    """

    @contextmanager
    def inject_failure(target, seen_as=InterruptedError):
        original = resolve_name(target)

        def call_then_fail(*args, **kwargs):
            return_value = original(*args, **kwargs)
            candidate_paths = [
                arg.root if isinstance(arg, Transaction) else arg for arg in args
            ]
            if any(
                isinstance(path, str) and path.startswith(warehouse.root)
                for path in candidate_paths
            ):
                raise InterruptedError("stopped for the test")
            return return_value

        with monkeypatch.context() as patch, pytest.raises(
            seen_as, match="stopped for the test"
        ):
            patch.setattr(target, call_then_fail)
            yield

    return inject_failure


@pytest.fixture
def inbox(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return Inbox(spark, str(tmp_path / "inbox"), str(tmp_path / "archive"))


@pytest.fixture
def frame(spark):
    """Return a factory for DataFrames with a table's schema, from rows that may omit columns."""
    return lambda table, *rows: spark.createDataFrame(
        to_arrow_table(table.columns, rows), table.schema
    )
