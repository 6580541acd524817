"""Helpers for comparing Spark results against DuckDB."""

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

from forgelake import schemas


def connect_to_snapshot(folder: str | Path):
    """Return a DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for spec in (
        *schemas.CORE_TABLES,
        schemas.ARCHIVE_FILES,
        schemas.ARCHIVE_LINES,
        schemas.LIVE_EVENTS,
    ):
        path = Path(folder) / f"{spec.name}.parquet"
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {spec.name} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def assert_same_rows(actual: pa.Table, connection, sql: str) -> None:
    """Assert that ``actual`` matches the result of ``sql``. Column order matters; row order does not."""
    reference = connection.sql(sql)
    assert actual.column_names == list(reference.columns), (
        actual.column_names,
        reference.columns,
    )
    actual_rows = _sort_rows(tuple(row.values()) for row in actual.to_pylist())
    expected_rows = _sort_rows(reference.fetchall())
    for found, expected in zip(actual_rows, expected_rows, strict=False):
        assert all(map(_values_match, found, expected)), f"{found} != {expected}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_rows(rows) -> list[tuple]:
    normalized = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(
        normalized,
        key=lambda row: [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ],
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            (value - value.utcoffset() if value.tzinfo else value)
            .replace(tzinfo=None)
            .isoformat()
        )
    return float(value) if isinstance(value, Decimal) else value


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
