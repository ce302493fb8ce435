"""Temporary stores that let queries run jobs without modifying the data directory."""

import uuid

from pyspark.sql import SparkSession

from loanprism import scratch
from loanprism.book import LoanBook
from loanprism.sources.store import TableStore
from loanprism.sources.tables import table_path


def create_scratch_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, scratch.create_folder(spark, "store"))


def create_scratch_book(
    spark: SparkSession, data_dir: str, *table_names: str
) -> LoanBook:
    """Create a temporary loan book seeded with the named tables; all other tables start empty."""
    book = LoanBook(spark, scratch.create_folder(spark, "book"))
    book.adopt(**{name: table_path(data_dir, name) for name in table_names})
    return book


def unique_name() -> str:
    """Generate a catalog namespace or database name that is unique across runs."""
    return f"loanprism_{uuid.uuid4().hex}"
