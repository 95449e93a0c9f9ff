"""Order-insensitive row comparison: floats use a tolerance, other values must match exactly."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | list[dict]


def run_duckdb_query(query: str, source_dir: str) -> pa.Table:
    """Run `query` in DuckDB, with the tables in `source_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def as_dicts(rows: Rows) -> list[dict]:
    """Convert rows to a list of dicts, with timestamps in UTC."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    if isinstance(table, list):
        return table
    return table.cast(pa.schema(get_column_types(table))).to_pylist()


def get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    """Return (name, type) pairs in schema order, with timestamp types normalized to UTC."""
    return [
        (
            field.name,
            (
                pa.timestamp("us", "UTC")
                if pa.types.is_timestamp(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]


def values(rows: Rows, *columns: str) -> list:
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    selected = sorted(
        (tuple(row[name] for name in columns) for row in as_dicts(rows)),
        key=_null_safe_sort_key,
    )
    return selected if len(columns) > 1 else [value for (value,) in selected]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    actual = as_dicts(actual)
    expected = as_dicts(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} instead of {expected_row}"


def _sort_rows(rows: list[dict]) -> list[dict]:
    """Sort by non-float columns first, so floating-point rounding can't change the order."""
    float_columns = {
        name for row in rows for name, value in row.items() if isinstance(value, float)
    }
    sort_columns = (
        sorted(rows[0], key=lambda name: (name in float_columns, name)) if rows else []
    )
    return sorted(
        rows, key=lambda row: _null_safe_sort_key([row[name] for name in sort_columns])
    )


def _null_safe_sort_key(row: tuple | list) -> list:
    return [(value is not None, value) for value in row]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-7)
    return actual == expected
