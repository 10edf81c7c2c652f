"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.schemas import SOURCE_SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples. `schema` is a StructType, DDL string or source table name."""
    if isinstance(schema, str):
        schema = SOURCE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_sources(source_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every source table as Parquet; tables missing from `tables` are written empty."""
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def read_source_records(source_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def list_parquet_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, comparing floats last so the order tolerates rounding errors."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the DataFrame has exactly the expected rows, ignoring order and float rounding."""
    if isinstance(expected, DataFrame):
        expected = expected.collect()
    actual_rows = sort_rows(actual.collect())
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(
    source_dir: str | Path, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL on the source tables in DuckDB and return the (name, type) column pairs and rows."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        columns = [
            (name, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, dtypes)
        ]
        return columns, result.fetchall()


def assert_matches_sql(actual: DataFrame, source_dir: str | Path, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(source_dir, sql)
    assert (
        actual.dtypes == expected_dtypes
    ), f"found {actual.dtypes}, expected {expected_dtypes}"
    try:
        assert_rows_equal(actual, expected_rows)
    except AssertionError as error:
        raise AssertionError(f"over {source_dir}: {error}") from None


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file currently on disk for a local session."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_block_manager.localDirsString():
        for file in Path(local_dir).rglob("shuffle_*.data"):
            # Spark may clean up an earlier shuffle at any moment.
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the physical plan of every query or write in the block."""

    def iter_executions(min_execution_id: int = 0):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        iterator = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )
        while (
            iterator.hasNext()
            and (execution := iterator.next()).executionId() >= min_execution_id
        ):
            yield execution

    plans = []
    previous_execution = next(iter_executions(), None)
    yield plans
    min_execution_id = (
        0 if previous_execution is None else previous_execution.executionId() + 1
    )
    plans.extend(
        execution.physicalPlanDescription()
        for execution in iter_executions(min_execution_id)
    )


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
