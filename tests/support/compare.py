"""Helpers for comparing a DataFrame against reference SQL or expected rows."""

import os
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from shoptide.plans.statements import sql_for
from shoptide.sources.tables import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def get_reference_rows(query_name: str, data_dir: str) -> list[dict]:
    """Run the reference SQL for ``query_name`` and return its rows as dicts."""
    with connect(data_dir) as connection:
        result = connection.sql(sql_for(query_name))
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def _columns(result) -> list[tuple[str, str]]:
    types = [str(sql_type).lower().replace(" ", "") for sql_type in result.types]
    return [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(result.columns, types)
    ]


def get_reference_schema(query_name: str, data_dir: str) -> list[tuple[str, str]]:
    """Return the column names and Spark types of the reference SQL result."""
    with connect(data_dir) as connection:
        return _columns(connection.sql(sql_for(query_name)))


def _to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset, rounding floats to 12 significant digits."""
    return Counter(
        tuple(f"{value:.12g}" if isinstance(value, float) else value for value in row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Iterable], expected: DataFrame | Iterable[Iterable]
) -> None:
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not extra and not missing, (
        f"{len(extra)} unexpected, such as {extra[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def assert_matches_reference(actual: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the schema (column names, order and types) and rows match the reference SQL."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql_for(query_name))
        expected_dtypes = _columns(expected)
        assert (
            actual.dtypes == expected_dtypes
        ), f"{actual.dtypes} should be {expected_dtypes}"
        assert_same_rows(actual, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
