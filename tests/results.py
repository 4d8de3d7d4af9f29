"""Helpers for reading and comparing job results and stored outputs."""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from merchlake.sources.schemas import SCHEMAS

SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    records = [
        tuple(row[name] for name in columns or df.columns) for row in df.collect()
    ]
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def run_sql(lake: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a lake and return its column names and rows."""
    typed_columns, records = run_typed_sql(lake, sql)
    return [name for name, _ in typed_columns], records


def run_typed_sql(lake: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Like `run_sql`, but pair each column name with its Spark SQL type name."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{lake}/{table}.parquet'")
        result = connection.sql(sql)
        types = (SPARK_TYPES.get(name, name.lower()) for name in map(str, result.types))
        return list(zip(result.columns, types)), result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to 12 significant digits."""
    left, right = (
        Counter(tuple(map(_normalize_value, row)) for row in records)
        for records in (actual, expected)
    )
    assert (
        left == right
    ), f"unexpected: {list(left - right)[:3]}, missing: {list(right - left)[:3]}"


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value


def read_stored_rows(out: str, table: str) -> list[dict]:
    """Read a stored table's rows in file order without Spark. The partition column is not included."""
    part_files = sorted(Path(out, table).rglob("part-*.parquet"))
    return [
        row
        for part_file in part_files
        for row in pq.ParquetFile(part_file).read().to_pylist()
    ]


def list_data_files(out: str, table: str) -> set[Path]:
    """Return the paths of a table's data files. Every write generates new file names."""
    return set(Path(out, table).rglob("part-*"))


def report(out: str, name: str) -> dict:
    return json.loads(Path(out, "reports", f"{name}.json").read_text())


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
