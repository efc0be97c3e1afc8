"""Shared test data builders and assertion helpers."""

import math
import os
import re
import tempfile
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jamprint.frames import create_literal_df
from jamprint.schema import LINE_SCHEMA, SNAPSHOT_COLUMNS, hour_column
from jamprint.session import build_session
from jamprint.settings import PROFILE_HOURS
from jamprint.sources.tables import TABLE_SCHEMAS

HEADER = ",".join(SNAPSHOT_COLUMNS)
FEATURES = [hour_column(hour) for hour in PROFILE_HOURS]


def start_session():
    """Start an ANSI-mode session in a DST time zone; results must not depend on the time zone."""
    options = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
        "spark.buffer.pageSize": "1m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="jamprint-tests-"),
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[4]", options)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_data_folder(scale):
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_line(
    location_id,
    weight,
    captured_at,
    color="green",
    folder="d1",
    delay=timedelta(minutes=5),
):
    """Build a raw line for a snapshot file captured at the given UTC time."""
    path = f"feed/{folder}/snap_{captured_at:%Y%m%d%H%M%S}.csv"
    return (
        f"{location_id}.0",
        color,
        str(weight),
        str(weight),
        "B",
        path,
        captured_at + delay,
    )


def make_lines_df(spark, rows):
    return create_literal_df(spark, rows, LINE_SCHEMA)


def make_profiles_df(spark, matrix):
    """Create a DataFrame with one profile per row of ``matrix`` and ids starting at 0."""
    schema = ", ".join(["id INT", *(f"{name} DOUBLE" for name in FEATURES)])
    return create_literal_df(spark, [(i, *row) for i, row in enumerate(matrix)], schema)


def utc(text):
    return datetime.fromisoformat(text)


def reference_parse_number(raw_value):
    """Parse a field in plain Python, returning None unless it is a finite decimal number."""
    stripped = raw_value.strip("".join(map(chr, range(33))))
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped
    )
    return float(stripped) if is_decimal and math.isfinite(float(stripped)) else None


def write_files(root, contents):
    for name, content in contents.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(root)


def collect_multiset(df):
    """Collect the rows of ``df`` as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(sql, folder):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return pa.table(connection.sql(sql))


def assert_same_table(actual, expected):
    """Assert equal column names, types and unordered rows, allowing for float summation error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _get_sorted_columns(actual), _get_sorted_columns(expected)
    ):
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def _get_sorted_columns(table):
    non_float_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.round(column, 7)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(non_float_cols + rounded_cols)}
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return table.take(order).columns
