"""Helpers for collecting results into Python and comparing them regardless of row order."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_input_columns(data_dir: str, table_name: str) -> list[str]:
    return pq.read_schema(f"{data_dir}/{table_name}.parquet").names


def query_table(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB SQL query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(query))


def query_rows(data_dir: str, query: str) -> list[dict]:
    return query_table(data_dir, query).to_pylist()


def stringify_history_dates(rows: Iterable[dict]) -> list[dict]:
    """Format the effective-to and delete timestamps of history rows as strings to match the job output."""
    columns = ("deleted_at", "__effective_to_date")
    return [
        row
        | {
            name: row[name].isoformat(" ", "microseconds")
            for name in columns
            if row.get(name)
        }
        for row in rows
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order and float rounding."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    actual_counts = Counter(map(_non_float_key, actual))
    expected_counts = Counter(map(_non_float_key, expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {sorted(unexpected, key=repr)[:2]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )
    assert _float_values(actual) == pytest.approx(
        _float_values(expected), rel=1e-9, abs=1e-9
    )


def _non_float_key(row: dict) -> tuple:
    return tuple(
        (name, _to_hashable(row[name]))
        for name in sorted(row)
        if not isinstance(row[name], float)
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(value[name])) for name in sorted(value))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _float_values(rows: list[dict]) -> list[float]:
    keyed_floats = [
        (
            repr(_non_float_key(row)),
            [row[name] for name in sorted(row) if isinstance(row[name], float)],
        )
        for row in rows
    ]
    return [value for _, values in sorted(keyed_floats) for value in values]
