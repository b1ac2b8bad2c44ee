"""Helpers for comparing query results against their SQL definitions run in DuckDB."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hitcurve.definitions import build_sql_definition

_SPARK_TYPE_NAMES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "BOOLEAN[]": "array<boolean>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_same_rows(
    actual: Sequence[Sequence], expected: Sequence[Sequence], tolerance: float = 1e-8
) -> None:
    """Assert that the rows match in any order. Doubles may differ by the relative ``tolerance``, or by 1e-10."""

    def sort_key(row: Sequence) -> tuple:
        return [
            repr(value) for value in row if not isinstance(value, float | None)
        ], repr(tuple(row))

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-10)
        return left == right

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{tuple(left)}, but expected {tuple(right)}"


def assert_matches_definition(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the schema and rows of ``result_df`` match the SQL definition ``name`` run on ``data_dir``."""
    assert_matches_sql(result_df, build_sql_definition(name), data_dir)


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the schema and rows of ``result_df`` match ``statement`` run on the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        types = [
            _SPARK_TYPE_NAMES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, types)
        ), f"{result_df.dtypes}, but expected {types}"
        assert_same_rows(result_df.collect(), expected.fetchall())
