"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from clicksieve.sources.tables import SCHEMAS


def collect_rows(result: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return result.toArrow().to_pylist()


def tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (tuple(row.values()) for row in collect_rows(result.select(*columns or "*")))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of all text part files in a Spark output directory."""
    part_files = sorted(Path(str(output_dir).removeprefix("file:")).glob("part-*"))
    return [
        line.decode() for path in part_files for line in path.read_bytes().splitlines()
    ]


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(statement).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that column names, column order and values match, floats to nine significant digits."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected, strict=False):
        rows_match = list(found) == list(wanted) and all(
            map(_close, found.values(), wanted.values())
        )
        assert rows_match, f"found {found}, wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def _sort_key(row: dict) -> tuple[str, str]:
    non_float_values = [value for value in row.values() if not isinstance(value, float)]
    return repr(non_float_values), repr(row)


def _close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        # Relative tolerance alone would let epoch timestamps differ by a full second.
        return abs(found - wanted) < 1e-4 and math.isclose(found, wanted, abs_tol=1e-10)
    return found == wanted
