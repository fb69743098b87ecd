"""Helpers for order-insensitive row comparison, with a tolerance for floating-point sums."""

import io
import math
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# DuckDB has its own integer promotion rules, so integer widths are checked by tests with hand-computed results.
_INTEGER_TYPES = {"INTEGER", "BIGINT", "HUGEINT"}
_DUCKDB_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": {"DOUBLE"},
    "string": {"VARCHAR"},
    "boolean": {"BOOLEAN"},
    "date": {"DATE"},
    "timestamp_ntz": {"TIMESTAMP"},
}


def run_sql(sql: str, data_dir: str) -> tuple[dict[str, str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return the column types by name and the rows."""
    with duckdb.connect() as connection:
        # Use tables rather than views: Parquet statistics exclude NaN, which misleads DuckDB's optimizer.
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", sql):
                connection.read_parquet(str(path)).create(path.stem)
        result = connection.sql(sql)
        return dict(zip(result.columns, map(str, result.types))), result.fetchall()


def fetch_sql_records(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dicts keyed by column name."""
    columns, rows = run_sql(sql, data_dir)
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    column_types, expected_rows = run_sql(sql, data_dir)
    assert actual.columns == list(
        column_types
    ), f"{actual.columns} != {list(column_types)}"
    for name, data_type in actual.dtypes:
        assert (
            column_types[name] in _DUCKDB_TYPES[data_type]
        ), f"{name} is {data_type}, not {column_types[name]}"
    assert_same_rows(actual, expected_rows)


def assert_table(actual: DataFrame, schema_ddl: str, *expected_rows: Sequence) -> None:
    """Assert that a DataFrame has exactly the given DDL schema (``name type, ...``) and rows."""
    assert (
        actual.schema.simpleString() == StructType.fromDDL(schema_ddl).simpleString()
    ), actual.schema.simpleString()
    assert_same_rows(actual, expected_rows)


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns shuffled in the physical plan."""
    return _get_input_columns(df, "Exchange")


def get_broadcast_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns broadcast in the initial plan, before AQE has runtime statistics."""
    return _get_input_columns(df, "BroadcastExchange")


def _get_input_columns(df: DataFrame, node_name: str) -> set[str]:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(rf"\) {node_name}\nInput \[\d+\]: \[(.*)\]", plan.getvalue())
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by non-float values first, so rounding errors cannot reorder distinct rows."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected
