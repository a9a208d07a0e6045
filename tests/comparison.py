"""Order-insensitive row comparison, with a floating-point tolerance for differences in summation order."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsguard.schemas import CAPTURE_SCHEMAS


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            ),
            strict=True,
        )
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC datetimes."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def collect_dicts(df: DataFrame) -> list[dict]:
    return [dict(zip(df.columns, row, strict=True)) for row in collect_rows(df)]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row):
        non_float_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        return non_float_key, [
            (math.isnan(v), 0 if math.isnan(v) else v)
            for v in row
            if isinstance(v, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[Sequence]) -> None:
    actual_rows = collect_rows(actual)
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else _sort_rows(expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the capture files in `data_dir`."""
    with duckdb.connect() as connection:
        for name in CAPTURE_SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return pa.table(connection.sql(sql))


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _sort_rows(_to_tuples(run_sql(sql, data_dir)))


def read_parquet_rows(path: str, columns: str = "*") -> list[tuple]:
    """Recursively read all Parquet files under `path` with DuckDB, as an external reader would."""
    with duckdb.connect() as connection:
        return _sort_rows(
            _to_tuples(
                pa.table(connection.sql(f"SELECT {columns} FROM '{path}/**/*.parquet'"))
            )
        )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    spark_types = {
        "int32": "int",
        "int64": "bigint",
        "bool": "boolean",
        "date32": "date",
    }
    arrow_types = [str(field.type).partition("[")[0] for field in expected.schema]
    assert df.columns == expected.column_names
    assert [dtype for _, dtype in df.dtypes] == [
        spark_types.get(dtype, dtype) for dtype in arrow_types
    ]
    assert_rows(df, _to_tuples(expected))
