"""Helpers for locating test tables, querying them with DuckDB, and comparing results."""

import contextlib
import io
import math
import os
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tidefit.passengers.tables import SCHEMAS
from tidefit.sources.local import create_local_df
from tidefit.sources.storage import Location
from tidefit.sources.versions import COMMIT_FILE

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_arrow_table(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def write_tables(output_dir, base_dir, **overrides):
    """Copy the tables from ``base_dir`` to ``output_dir``, substituting any overrides, and return the output path."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table = (
            overrides[name] if name in overrides else read_arrow_table(base_dir, name)
        )
        pq.write_table(table, Path(output_dir) / f"{name}.parquet")
    return str(output_dir)


def query(data_dir, statement):
    """Return a DuckDB relation for the SQL statement over the tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in statement:
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.sql(statement)


def create_df(spark, schema, *rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    column_names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def column(df, name):
    return [row[name] for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""

    def sort_key(row):
        non_floats = [
            (value is None, repr(value))
            for value in row
            if not isinstance(value, float)
        ]
        floats = [value for value in row if isinstance(value, float)]
        return non_floats, [
            (math.isnan(x), 0 if math.isnan(x) else float(f"{x:.9g}")) for x in floats
        ]

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = (
                (
                    pytest.approx(x, rel=1e-9, abs=1e-12, nan_ok=True)
                    if isinstance(x, float)
                    else x
                )
                for x in expected_row
            )
            assert actual_row == tuple(approx_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, statement):
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = query(data_dir, statement)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, types)
    ), f"{df.dtypes} != {expected.description}"
    assert_same_rows(df.collect(), expected.fetchall())


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def inject_commit_failure(monkeypatch, after=0):
    """Allow the first ``after`` commits, then fail every later commit once its data has been written."""
    original_write_json = Location.write_json
    commits = []

    def write_or_fail(location, value):
        if location.path.endswith(COMMIT_FILE):
            if len(commits) >= after:
                raise InterruptedError
            commits.append(location)
        original_write_json(location, value)

    monkeypatch.setattr(Location, "write_json", write_or_fail)
