"""Helpers for reading and writing Parquet exports of the billing tables without Spark."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from airledger.sources.feeds import FEEDS
from airledger.sources.tables import CORE_TABLES, PAYMENT_REQUESTS

TABLE_SCHEMAS = {
    table.name: table.columns for table in (*CORE_TABLES, PAYMENT_REQUESTS)
} | {
    feed.name: ({"record_no": "bigint"} if feed.ordered else {})
    | {"file_date": "date"}
    | dict.fromkeys(feed.field_names, "string")
    for feed in FEEDS
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def get_provided_export_path(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def to_arrow_table(schema: Mapping[str, str], rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the given schema. Missing columns are null; strings are cast."""

    def build_column(name: str, data_type: str) -> pa.Array:
        string_values = [
            None if row.get(name) is None else str(row[name]) for row in rows
        ]
        return pa.array(string_values, pa.string()).cast(_ARROW_TYPES[data_type])

    return pa.table(
        {name: build_column(name, data_type) for name, data_type in schema.items()}
    )


def write_export(export_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write the given rows as an export and return its path. Omitted tables are written empty."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])), export_dir / f"{name}.parquet"
        )
    return str(export_dir)


def read_export(export_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{export_dir}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }


def run_sql(export_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{export_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()
