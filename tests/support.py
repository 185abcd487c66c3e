"""Helpers for building small inputs and for comparing results with DuckDB."""

import csv
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelstage.sources.datasets import TABLE_SCHEMAS


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir) -> None:
    """Assert that the result matches the query's schema and rows, rounding doubles to 9 decimal places."""
    connection = connect(data_dir)
    connection.register(
        "actual", result.toArrow() if isinstance(result, DataFrame) else result
    )
    connection.execute(f"CREATE TABLE expected AS {sql}")
    actual_schema, expected_schema = (
        [column[:2] for column in connection.execute(f"DESCRIBE {table}").fetchall()]
        for table in ("actual", "expected")
    )
    assert actual_schema == expected_schema
    columns = ", ".join(
        f'round("{name}", 9)' if dtype == "DOUBLE" else f'"{name}"'
        for name, dtype in actual_schema
    )
    extra_rows, missing_rows = (
        connection.execute(
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right} LIMIT 3"
        ).fetchall()
        for left, right in (("actual", "expected"), ("expected", "actual"))
    )
    assert (
        not extra_rows and not missing_rows
    ), f"surplus: {extra_rows}\nlacking: {missing_rows}"


class Prefetched:
    """Precomputes the results of a module's selected parametrized tests in a thread pool.

    Spark is mostly idle on small inputs, so this is much faster than running the cases sequentially.
    """

    def __init__(self, request: pytest.FixtureRequest, compute: Callable):
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.module is request.module
            and request.fixturename in item.fixturenames
        ]
        self._pool = ThreadPoolExecutor(5)
        self._futures = {
            frozenset(params.items()): self._pool.submit(compute, **params)
            for params in cases
        }

    def get(self, **params):
        return self._futures[frozenset(params.items())].result()

    def __enter__(self) -> "Prefetched":
        return self

    def __exit__(self, *_) -> None:
        self._pool.shutdown(cancel_futures=True)


def arrow_table(rows, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def frame(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from the given tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of tuples to a multiset of rows."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def write_csv_file(path: Path, rows, line_end: str = "\n") -> str:
    """Write rows (header first) as standard CSV, like a database or spreadsheet export."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


def snapshot(directory: Path) -> dict[str, bytes]:
    """Return the contents of every file under a directory, keyed by path."""
    return {
        str(path): path.read_bytes() for path in directory.rglob("*") if path.is_file()
    }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
