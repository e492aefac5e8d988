"""Test helpers for comparing results and loading sample data and reference SQL."""

import importlib
import importlib.util
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.sources.tables import Table


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` for each selected ``name`` of a test class, concurrently to save time."""
    selected_tests = (item for item in request.session.items if item.cls is request.cls)
    names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(check, name) for name in names}
    pool.shutdown(cancel_futures=True)


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from tuples and a Spark DDL ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_table(path: Path, rows: list[tuple], schema: str) -> Table:
    """Write tuples to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return Table(str(path))


def write_lines(path: Path, lines: list[str]) -> Table:
    """Write lines to a single text file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return Table(str(path), "text")


def collect_sorted(df: DataFrame, digits: int = 6) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and floats rounded."""
    rows = [
        tuple(
            round(value, digits) if isinstance(value, float) else value for value in row
        )
        for row in df.collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``df`` has executed, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Capture metrics for the Spark stages run inside the block.

    The yielded dict is populated on exit with ``read`` (input records), ``shuffled``
    (shuffle write records) and ``bytes`` (shuffle write bytes).
    """
    context = spark.sparkContext._jsc.sc()

    def get_job_ids() -> set[int]:
        context.listenerBus().waitUntilEmpty()
        return set(spark.sparkContext.statusTracker().getJobIdsForGroup(None))

    metrics, previous_job_ids = {}, get_job_ids()
    yield metrics
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in get_job_ids() - previous_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics["read"] = sum(stage.inputRecords() for stage in stages)
    metrics["shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics["bytes"] = sum(stage.shuffleWriteBytes() for stage in stages)


def list_data_files(table: Table) -> list[Path]:
    """List a table's Parquet files in partition order."""
    return sorted(Path(table.path).glob("part-*.parquet"))


def get_reference_sql(query: Callable) -> str | None:
    """Return the SQL under the query's uppercased name in its sibling ``_sql`` module, if any."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert (
            pa.types.is_timestamp(field.type) or field.type == expected_col.type
        ), field.name
        if pa.types.is_floating(field.type):
            assert actual_col.is_null() == expected_col.is_null(), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            pairs = enumerate(zip(actual_col.to_pylist(), expected_col.to_pylist()))
            mismatch_index = next((index for index, (a, b) in pairs if a != b), None)
            assert mismatch_index is None, [
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            ]
