"""Helpers for building small test tables and comparing results."""

import io
import math
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from stallbook import schemas
from stallbook.schemas import EXPORT_FILES, INVENTORY_REPORTS, Table
from stallbook.sources.store import Store

INPUT_TABLES = {
    table.name: table for table in vars(schemas).values() if isinstance(table, Table)
}
READY_TASK = '{"status": "COMPLETED", "resultFileUrl": "https://reports.example/1"}'

_BOTTLENECK_PATTERNS = {
    "all pairs": "CartesianProduct|BroadcastNestedLoopJoin",
    "Python per row": "BatchEvalPython",
    "a window in one task": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
}


class SimulatedJobFailure(Exception):
    """Raised by tests to simulate a job crash."""


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` minutes after 2025-10-01 00:00 UTC."""
    return datetime(2025, 10, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def make_df(spark, table: Table, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the table's schema, filling omitted columns with null."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_uploads_df(spark, *contents: str) -> DataFrame:
    rows = [
        {
            "file_id": file_id,
            "file_name": f"{file_id}.csv",
            "received_at": at(file_id),
            "content": content,
        }
        for file_id, content in enumerate(contents, 1)
    ]
    return make_df(spark, EXPORT_FILES, rows)


def reports(spark, *contents: str | None) -> DataFrame:
    rows = [
        {
            "report_id": report_id,
            "fetched_at": at(report_id),
            "task": READY_TASK,
            "content": content,
        }
        for report_id, content in enumerate(contents, 1)
    ]
    return make_df(spark, INVENTORY_REPORTS, rows)


def put(store: Store, table: Table, rows: list[dict]) -> None:
    with store.transaction() as transaction:
        transaction.append(table, make_df(store.spark, table, rows))


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted values if a single column is given. Nulls sort first."""
    sorted_rows = sorted(
        map(_normalize_value, df.select(*columns or ["*"]).toArrow().to_pylist()),
        key=lambda row: [(cell is not None, cell) for cell in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def to_multiset(rows: DataFrame | list[dict]) -> Counter:
    """Convert rows to a multiset in which NaNs compare equal and timestamps are naive UTC."""
    return Counter(
        map(
            _normalize_value,
            rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows,
        )
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert actual_df.columns == expected.column_names
    actual_rows = to_multiset(actual_df)
    expected_rows = to_multiset(expected.to_pylist())
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == ({}, {})


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def find_bottlenecks(df: DataFrame) -> set[str]:
    """Return the names of the scalability bottlenecks found in the physical plan."""
    plan = explain_plan(df)
    return {
        name
        for name, pattern in _BOTTLENECK_PATTERNS.items()
        if re.search(pattern, plan)
    }


def _normalize_value(value):
    if isinstance(value, dict | list):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value
