"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultlog.queries.definitions import load_sql_definition, with_shared_ctes
from faultlog.runtime.sizing import (
    MAX_BROADCAST_BYTES,
    MIN_SLICE_ROWS,
    SMALL_INPUT_BYTES,
)
from faultlog.sources.tables import SCHEMAS

# Two hours before daylight saving time (DST) starts in the test session's time zone.
START = datetime(2024, 3, 10)

_REPORT_TEXT_PATTERN = re.compile(
    r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) - (-?[\d.]+(?:e[-+]?\d+)?)"
)


def make_low_threshold_session(spark: SparkSession) -> SparkSession:
    """Create a session that treats tiny groups as oversized and no lookup as broadcastable."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES, -1)
    session.conf.set(MIN_SLICE_ROWS, 3)
    session.conf.set(MAX_BROADCAST_BYTES, -1)
    return session


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``START``."""
    return START + timedelta(minutes=minutes)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows; ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows; ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_table(path: Path, schema: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_text(path: Path, text: str) -> None:
    """Write text to a file, preserving its line endings."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def list_parquet_files(directory: Path) -> set[str]:
    """List Parquet files recursively. Rewritten rows get new file names."""
    return set(map(str, directory.rglob("*.parquet")))


def read_csv_text(directory: Path) -> str:
    """Return the contents of the only CSV file in a directory."""
    (file,) = directory.glob("*.csv")
    return file.read_text()


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result as tuples, optionally selecting only ``columns``."""
    if isinstance(result, DataFrame):
        return [
            tuple(row)
            for row in (result.select(*columns) if columns else result).collect()
        ]
    return [
        tuple(row.values())
        for row in result.select(columns or result.column_names).to_pylist()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def lookup(data_dir: str | Path, sql: str) -> pd.DataFrame:
    """Run SQL with the shared CTEs bound to the log lines and the stored history."""
    bindings = "-- let lines = log_lines\n-- let series = stored_series\n"
    return run_sql(data_dir, with_shared_ctes(f"{bindings}{sql}\n")).to_pandas()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match within floating-point tolerance, ignoring row order."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_definition(
    result: pa.Table, query_name: str, data_dir: str | Path
) -> None:
    """Assert that a query result matches its SQL definition in columns, types and rows."""
    expected = run_sql(data_dir, load_sql_definition(query_name))
    assert result.column_names == expected.column_names
    assert [dtype.id for dtype in result.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(collect_rows(result), collect_rows(expected))


def _normalize_row(row: Sequence) -> list:
    """Return the row with each report string split into its timestamp and numeric value."""
    values = []
    for value in row:
        match = (
            _REPORT_TEXT_PATTERN.fullmatch(value) if isinstance(value, str) else None
        )
        values += [match[1], float(match[2])] if match else [value]
    return values


def _row_sort_key(row: list) -> tuple:
    floats = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    return [repr(value) for value in row if not isinstance(value, float)], floats


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        is_close = math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
        return is_close or (math.isnan(actual) and math.isnan(expected))
    return actual == expected
