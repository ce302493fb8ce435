"""Helpers for building small tables and for comparing results."""

import math
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from loanprism.schemas import TABLES
from loanprism.sources import filesystem
from loanprism.sources.store import TableStore

# A well-formed input line for a synthetic applicant.
GOOD_LINE = (
    "A12 24 A32 A40 2500 A61 A73 3 A93 A101 2 A121 35 A143 A152 1 A173 1 A191 A201 1"
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(number: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=number)


def make_arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted columns are null; decimal columns accept plain numbers."""
    schema = TABLES[name]
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    assert all(set(record) <= set(schema.names) for record in records)
    typed_records = [
        {
            key: (
                Decimal(str(value))
                if key in decimal_columns and value is not None
                else value
            )
            for key, value in record.items()
        }
        for record in records
    ]
    return pa.Table.from_pylist(typed_records, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, records), TABLES[name])


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as a Parquet file in the folder and return the folder's path."""
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only the given columns."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def approx_rows(table_rows: list[tuple]) -> list[tuple]:
    """Wrap the floats in each row in pytest.approx so they compare equal to six digits."""
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in table_rows
    ]


def _sorted_rows(result: pa.Table) -> list[tuple]:
    is_float_column = [pa.types.is_floating(field.type) for field in result.schema]

    def floats_last_sort_key(row: tuple) -> list[tuple]:
        values = [
            value
            for _, value in sorted(zip(is_float_column, row), key=lambda pair: pair[0])
        ]
        return [(value is not None, 0 if value is None else value) for value in values]

    return sorted(
        zip(*(column.to_pylist() for column in result.columns)),
        key=floats_last_sort_key,
    )


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a data folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = f"{folder}/{name}.parquet"
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, statement: str, folder: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, comparing doubles to nine digits."""
    actual = df.toArrow()
    expected = run_sql(statement, folder)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def reopen_store(store: TableStore) -> TableStore:
    """Open a new store instance at the same root, as a newly started job would."""
    return type(store)(store.spark, store.root)


@contextmanager
def stopped_before_publishing(
    seen_as: type[Exception] = InterruptedError,
) -> Iterator[None]:
    """Interrupt the enclosed job after it writes its files but before it commits them."""
    with mock.patch.object(
        filesystem, "create_text", side_effect=InterruptedError
    ), pytest.raises(seen_as):
        yield


@contextmanager
def stopped_after_publishing(seen_as: type[Exception]) -> Iterator[None]:
    """Interrupt the enclosed stream after a batch is committed but before Spark checkpoints it as complete."""
    create_text = filesystem.create_text

    def commit_and_interrupt(*args):
        create_text(*args)
        raise InterruptedError

    with mock.patch.object(
        filesystem, "create_text", commit_and_interrupt
    ), pytest.raises(seen_as):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def work_done(spark: SparkSession) -> Iterator[list[tuple[int, int]]]:
    """Yield a list that is filled on exit with (input records, shuffle write records) for each stage in the block."""
    context, stage_metrics = spark._jsc.sc(), []
    start_stage_id = _get_next_stage_id(spark)
    yield stage_metrics
    end_stage_id = _get_next_stage_id(spark)
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(start_stage_id, end_stage_id - 1):
        try:
            stage = context.statusStore().lastStageAttempt(stage_id)
            stage_metrics.append((stage.inputRecords(), stage.shuffleWriteRecords()))
        except Py4JJavaError as error:
            if "No stage with id" not in str(error):
                raise
            stage_metrics.append((0, 0))
    # Spark evicts skipped stages first, then the oldest. If an earlier stage is retained, no executed stage is missing.
    assert spark.sparkContext.statusTracker().getStageInfo(start_stage_id - 1)


def _get_next_stage_id(spark: SparkSession) -> int:
    """Run a marker job and return the next stage ID, relying on stage IDs being sequential."""
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    spark.range(1, numPartitions=1).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    (job_id,) = tracker.getJobIdsForGroup(job_group)
    return max(tracker.getJobInfo(job_id).stageIds) + 1
