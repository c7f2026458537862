"""Result comparison helpers that tolerate differences in floating-point summation order."""

import csv
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tierwise.sources.schemas import SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(query).to_arrow_table()


def _sort_rows(rows) -> list[tuple]:
    def non_float_sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=non_float_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} != {expected_row}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def read_report(report_dir: Path) -> list[dict[str, str]]:
    """Read a report with the standard CSV reader. The directory must hold exactly one CSV file."""
    (path,) = report_dir.glob("*.csv")
    with path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
