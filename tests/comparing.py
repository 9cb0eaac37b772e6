"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def row_multiset(df: DataFrame) -> Counter:
    """Count the occurrences of each row."""
    return Counter(map(tuple, df.collect()))


def run_duckdb(statement: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
        return connection.sql(statement).to_arrow_table()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all columns, with floating-point columns last so that rounding errors don't change the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that columns, types and rows (including duplicates) match the DuckDB result, ignoring row order."""
    actual = _sort_rows(result.toArrow())
    expected = _sort_rows(run_duckdb(statement, data_dir))
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows in {data_dir}, expected {expected.num_rows}"
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for actual_value, expected_value in zip(
                actual[name].to_pylist(), expected[name].to_pylist()
            ):
                both_floats = isinstance(actual_value, float) and isinstance(
                    expected_value, float
                )
                matches = (
                    math.isclose(
                        actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
                    )
                    if both_floats
                    else actual_value == expected_value
                )
                assert (
                    matches
                ), f"{name} is {actual_value!r} in {data_dir}, expected {expected_value!r}"
