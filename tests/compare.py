"""Helpers for comparing Spark results against reference SQL queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.definitions import get_job_sql


def run_reference_sql(job_name: str, source_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB over the raw tables in a directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(source_dir).glob("raw_*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(get_job_sql(job_name)).to_arrow_table()


def assert_matches_reference_sql(df: DataFrame, job_name: str, source_dir: str) -> None:
    """Assert that the DataFrame matches the reference result in column names, types and values."""
    assert_same_rows(df.toArrow(), run_reference_sql(job_name, source_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and floating-point rounding in sums."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert row == expected_row or _rows_approx_equal(
            row, expected_row
        ), f"\n{row}\nis not\n{expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            column.name,
            "instant" if getattr(column.type, "tz", None) else str(column.type),
        )
        for column in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[dict]:
    columns = sorted(table.schema, key=lambda column: pa.types.is_floating(column.type))
    return table.sort_by([(column.name, "ascending") for column in columns]).to_pylist()


def _rows_approx_equal(actual: dict, expected: dict) -> bool:
    # A difference of sums inherits their rounding error, so scale abs_tol by the largest value.
    max_abs = max(
        (abs(value) for value in expected.values() if isinstance(value, float)),
        default=0,
    )
    return all(
        (
            math.isclose(
                value, expected[name], rel_tol=1e-9, abs_tol=min(max_abs * 1e-14, 1e-6)
            )
            if isinstance(value, float) and isinstance(expected[name], float)
            else value == expected[name]
        )
        for name, value in actual.items()
    )
