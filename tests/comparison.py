"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates. Floats may differ by the tolerance."""
    actual, expected = (_sorted_rows(rows) for rows in (actual, expected))
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if len(left) != len(right)
        or not all(_values_match(a, b, tolerance) for a, b in zip(left, right))
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}; first: {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first, then what was expected: {mismatches[0]}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the SQL run in DuckDB on the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = connection.sql(sql)
        types = [
            _DUCKDB_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result, expected.fetchall())


@contextmanager
def run_ahead(checks: Mapping[str, Callable[[], None]]) -> Iterator[dict[str, Future]]:
    """Run checks in a thread pool and yield their futures. On small tables, a single query leaves most cores idle."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {name: pool.submit(check) for name, check in checks.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    row_tuples = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(row_tuples, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot misalign the compared rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
