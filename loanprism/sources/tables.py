"""Readers for the input tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanprism.schemas import TABLES

DEFAULT_BATCH_BYTES = 64 << 30


class MissingColumnsError(ValueError):
    """Raised when an input table is missing columns from its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise if Parquet data is missing a column of ``schema``, which Spark would silently fill with nulls."""
    actual_columns = {column.lower() for column in spark.read.parquet(path).columns}
    if missing_columns := [
        column for column in schema.names if column not in actual_columns
    ]:
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data with the named table's schema, validating that all columns are present."""
    require_columns(spark, path, TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_portfolio(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the loans and their risk scores."""
    return read_tables(spark, data_dir, "loans", "risk_scores")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int | None = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream a table's files in micro-batches of about ``batch_bytes``, or with no size limit if it is ``None``."""
    # The file source accepts a single file only when its path is a glob pattern.
    pattern = table_path(data_dir, "{" + name + "}")
    options = {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    return spark.readStream.schema(TABLES[name]).options(**options).parquet(pattern)
