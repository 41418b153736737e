"""Helpers for comparing job output with expected results from DuckDB or plain Python."""

import importlib
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from funnelhouse.jobs import JOBS
from funnelhouse.sources.tables import SCHEMAS


def expected_sql(job_name: str) -> str | None:
    """Return a job's reference SQL from its package's ``expected_sql`` module, or None if it has none."""
    package = JOBS[job_name].__module__.rpartition(".")[0]
    if importlib.util.find_spec(f"{package}.expected_sql") is None:
        return None
    return getattr(
        importlib.import_module(f"{package}.expected_sql"), job_name.upper(), None
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance for differences in summation order."""

    def sort_key(row: tuple) -> list[str]:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats + [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for got, want in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=False
    ):
        assert tuple(got) == tuple(want) or all(
            map(values_match, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual) == len(expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert [(column.name, column.type) for column in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert_same_rows(as_tuples(actual), as_tuples(expected))
