"""Helpers for building test tables and comparing results, ignoring row order and rounding error."""

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmood.plans.catalog import discover_queries, load_reference_sql
from reelmood.schemas import INPUT_TABLES

_STOP_MESSAGE = "stopped by the test"


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as `sf0.001`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples. `schema` is a DDL string or an input table name."""
    schema = INPUT_TABLES.get(schema, schema)
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_parquet_file(path: Path, rows: Iterable[Sequence], table_name: str) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, INPUT_TABLES[table_name]), path)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_parquet_file(folder / f"{name}.parquet", tables.get(name, ()), name)
    return str(folder)


def get_parquet_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of every Parquet file under `folder`, recursively."""
    mtimes = {file: file.stat().st_mtime_ns for file in Path(folder).rglob("*.parquet")}
    assert mtimes
    return mtimes


def breaks_midway(rows: DataFrame) -> DataFrame:
    """Inject a failure into a DataFrame so that any task that reads it raises."""
    return rows.where(
        F.assert_true(F.rand() + F.spark_partition_id() < 0, _STOP_MESSAGE).isNull()
    )


def stopped():
    """Return a context manager that expects the failure injected by `breaks_midway`."""
    return pytest.raises(Exception, match=_STOP_MESSAGE)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    """Run the named query's reference SQL in DuckDB."""
    return run_sql(data_dir, load_reference_sql(discover_queries()[query_name]))


def records(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def to_sorted_rows(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as nested tuples, sorted in a canonical order."""
    rows = records(table) if isinstance(table, (DataFrame, pa.Table)) else table
    return sorted(
        map(_normalize_value, rows),
        key=lambda row: (_sort_key(row, False), _sort_key(row, True)),
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row!r:.400} differs from {expected_row!r:.400}"
    assert len(actual) == len(expected)


def run_concurrently(work: Callable[[str], object], names: Iterable[str]) -> dict:
    """Run small Spark jobs in a thread pool, since each one uses only a few cores."""
    with ThreadPoolExecutor(6) as pool:
        return dict(zip(names, pool.map(work, names)))


@contextmanager
def started_cases(request: pytest.FixtureRequest, work: Callable) -> Iterator[Callable]:
    """Submit `work` to a thread pool for each selected test case using the requesting fixture.

    Yields a function that takes a case's parameters and blocks until its result is ready.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = [pool.submit(work, **case) for case in cases]
    try:
        yield lambda **case: futures[cases.index(case)].result()
    finally:
        pool.shutdown(cancel_futures=True)


def final_plan(result: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_rows_per_task(result: DataFrame) -> int:
    """Return the row count of the largest partition in the result's final stage."""
    return result.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().sparkPlan().toString()


@contextmanager
def watched_writes(watch: Callable[[DataFrame], object]) -> Iterator[None]:
    """Call `watch` on each DataFrame before it is written, including scratch tables."""

    def wrap_write(write: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, *args, **kwargs) -> None:
            watch(writer._df)
            write(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "saveAsTable"):
            patch.setattr(
                DataFrameWriter, method, wrap_write(getattr(DataFrameWriter, method))
            )
        yield


def assert_scalable(step: DataFrame) -> DataFrame:
    """Assert that the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    assert not re.findall(
        "CartesianProduct|NestedLoop|BatchEvalPython", get_physical_plan(step)
    )
    return step


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value, include_floats: bool) -> tuple:
    if isinstance(value, tuple):
        return (1, tuple(_sort_key(item, include_floats) for item in value))
    if value is None or (isinstance(value, float) and not include_floats):
        return (0,)
    return (1, value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
