"""Helpers for comparing results and for building small inputs."""

import math
import os
import tracemalloc
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank import layouts

INPUT_LAYOUTS = {
    layout.name: layout
    for layout in (
        layouts.MOVIE_LINES,
        layouts.RATING_LINES,
        layouts.TAG_LINES,
        layouts.MOVIES,
        layouts.RATINGS,
        layouts.MOVIE_TAGS,
        layouts.USER_FACTORS,
        layouts.MOVIE_FACTORS,
        layouts.MOVIE_NEIGHBORS,
        layouts.RECENT_LISTS,
        layouts.APP_LOG,
        layouts.RATING_FEED,
    )
}
START = datetime(2024, 12, 31, 23, 0)
START_SECONDS = 1_735_686_000


def get_shared_tables_dir(scale: str) -> str:
    """Return the directory of the shared test tables for the given scale."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(f"Set TEST_DATA_DIR to the folder that holds {scale}")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `data_dir` as Parquet and return its path. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, layout in INPUT_LAYOUTS.items():
        schema = to_arrow_schema(StructType.fromDDL(layout.schema))
        row_dicts = [
            dict(zip(schema.names, row, strict=True)) for row in tables.pop(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema), data_dir / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def make_movie_row(
    mid: int, genres: str | None = "Drama", name: str | None = "Untitled"
) -> tuple:
    """Build a row for the movies table."""
    return (mid, name, "", "90 minutes", "", "2000", "English", genres, "", "")


def make_line_rows(*values: str) -> list[tuple]:
    """Build raw input rows with line numbers starting at 1."""
    return list(enumerate(values, 1))


def records(*values: str | None, seconds_apart: float = 1) -> list[tuple]:
    """Build sequential topic records with evenly spaced arrival times starting at `START`."""
    return [
        (seq, START + timedelta(seconds=seq * seconds_apart), value)
        for seq, value in enumerate(values)
    ]


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return _sort_rows(tuple(row) for row in df.collect())


def collect_vectors(df: DataFrame, key: str) -> dict[int, np.ndarray]:
    """Collect a factor table into a mapping from id to feature vector."""
    return {row[key]: np.array(row["features"]) for row in df.collect()}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_LAYOUTS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_rows_equal(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within `tolerance`."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(
    df: DataFrame, sql: str, tables: str | duckdb.DuckDBPyConnection
) -> int:
    """Assert that `df` matches the schema and rows of a DuckDB query on the same tables, and return the row count."""
    relation = (connect_duckdb(tables) if isinstance(tables, str) else tables).sql(sql)
    duckdb_to_spark_types = {"integer": "int", "varchar": "string"}
    expected_types = [
        duckdb_to_spark_types.get(str(dtype).lower(), str(dtype).lower())
        for dtype in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, expected_types))
    expected = relation.fetchall()
    assert_rows_equal([tuple(row) for row in df.collect()], expected)
    return len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_peak_memory(func: Callable[[], object]) -> tuple:
    """Call `func` and return its result and peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_rows(input_rows) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None:
            return (2, 0)
        return (1, 0) if isinstance(value, float) and math.isnan(value) else (0, value)

    return sorted(input_rows, key=lambda row: tuple(map(sort_key, row)))
