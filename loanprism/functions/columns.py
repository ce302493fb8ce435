"""Column expressions that conform rows to a schema."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType


def conform_columns(input_columns: Collection[str], schema: StructType) -> list[Column]:
    """Return columns ordered and cast to match ``schema``. Those missing from ``input_columns`` become typed nulls."""
    return [
        (col(field.name) if field.name in input_columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema.toNullable()
    ]
