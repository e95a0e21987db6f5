"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from patronage.sources.tables import SCHEMAS, table_path

DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def collect_rows(frame: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in frame.toArrow().columns), strict=True)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, other in zip(actual_rows, expected_rows, strict=True):
        assert row == other or _is_close(row, other), f"{row} instead of {other}"


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``frame`` has the same columns, types and rows as ``sql`` run on the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        assert frame.dtypes == list(
            zip(
                result.columns,
                (_to_spark_type(str(dtype)) for dtype in result.types),
                strict=True,
            )
        )
        assert_rows_equal(frame, result.fetchall())


def shuffled_bytes(frame: DataFrame) -> int:
    """Return the uncompressed shuffle size of ``frame`` in bytes. The query must already have been executed."""

    def sum_shuffle_bytes(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value() if name == "Exchange" else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_bytes(frame._jdf.queryExecution().executedPlan())


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return DUCKDB_TO_SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def _sort_key(row: tuple) -> list:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | list)
    ]
    return [
        str(exact_values),
        str([value for value in row if isinstance(value, float | list)]),
    ]


def _is_close(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(value, list | tuple) and isinstance(other, list | tuple):
        return len(value) == len(other) and all(map(_is_close, value, other))
    return value == other
