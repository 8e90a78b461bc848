"""Compare results as multisets of rows."""

from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from labelmill.plans.specifications import load_specification

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, as a tuple of the given columns (all columns by default)."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        source = table / "*.parquet" if table.is_dir() else table
        conn.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{source}')")
    return conn


def assert_same_result(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the schema and rows match the DuckDB query's, with a tolerance for doubles."""
    conn = connect(data_dir)
    schema = conn.sql(f"DESCRIBE {query}").fetchall()
    assert result_df.dtypes == [
        (c[0], _SPARK_TYPES.get(c[1], c[1].lower())) for c in schema
    ]

    actual = bag(result_df)
    expected = Counter(conn.sql(query).fetchall())
    extra, missing = (
        sorted(rows.elements(), key=_non_float_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    assert len(extra) == len(missing), f"surplus {extra[:3]}, lacking {missing[:3]}"
    for row, expected_row in zip(extra, missing):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} should be {expected_row}"


def assert_meets_specification(
    spark: SparkSession, job: Callable, data_dir: str
) -> None:
    """Assert that the job's output matches its SQL specification."""
    assert_same_result(job(spark, data_dir), data_dir, load_specification(job))


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(value, expected) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-12)
    return value == expected
