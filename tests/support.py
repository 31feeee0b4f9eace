"""Test helpers for comparing results and accessing the sample tables."""

import math
import os
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from leaselake.schema import Schema
from leaselake.sources.tables import INPUT_SCHEMAS
from leaselake.workspace import materialize


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.001'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def build_arrow_table(rows: list[dict], schema: Schema) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with null."""
    arrow_fields = {
        name: _ARROW_TYPES.get(dtype)
        or pa.decimal128(*map(int, re.findall("[0-9]+", dtype)))
        for name, dtype in schema.items()
    }
    return pa.Table.from_pylist(rows, pa.schema(arrow_fields))


def table(spark: SparkSession, rows: list[dict], schema: Schema) -> DataFrame:
    """Build a DataFrame with the given schema, filling missing columns with null.

    Large inputs are materialized to disk because embedding them in the query plan is slow.
    """
    df = spark.createDataFrame(build_arrow_table(rows, schema))
    return materialize(df, "test-rows") if len(rows) > 100 else df


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the input tables to `data_dir` as Parquet files and return its path."""
    for name, rows in tables.items():
        pq.write_table(
            build_arrow_table(rows, INPUT_SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(
    data_dir: str | None = None, **tables: DataFrame | pa.Table
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with the input tables in `data_dir`, overridden by `tables`."""
    connection = duckdb.connect(config={"temp_directory": ""})
    connection.execute("SET TimeZone = 'UTC'")
    for name in set(INPUT_SCHEMAS).difference(tables) if data_dir else ():
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    for name, data in tables.items():
        connection.from_arrow(
            data.toArrow() if isinstance(data, DataFrame) else data
        ).create(name)
    return connection


def records(data) -> list[dict]:
    """Collect a Spark, DuckDB or Arrow table into a list of dicts."""
    if isinstance(data, DataFrame):
        data = data.toArrow()
    elif isinstance(data, duckdb.DuckDBPyRelation):
        data = data.to_arrow_table()
    return data.to_pylist() if isinstance(data, pa.Table) else list(data)


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first so that floating-point error can't misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values + [f"{value:.6g}" for value in row if isinstance(value, float)]


def values(data, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted ascending with nulls first."""
    rows = [tuple(row[column] for column in columns) for row in records(data)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
    return type(a) is type(b) and a == b


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both tables have the same columns and rows, ignoring order."""
    actual, expected = records(actual), records(expected)
    if actual and expected:
        assert set(actual[0]) == set(expected[0])
    columns = list((actual or expected or [{}])[0])
    actual_rows, expected_rows = (
        sorted(
            (tuple(row[column] for column in columns) for row in rows), key=_sort_key
        )
        for rows in (actual, expected)
    )
    for a, b in zip(actual_rows, expected_rows):
        assert all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        ), f"{columns}\n{a}\n{b}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
