"""Readers for headerless, space-delimited applicant files with one applicant per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from loanprism import scratch
from loanprism.operators.ordering import with_preceding_sum
from loanprism.operators.parsing import validated_line_text, with_parsed_fields
from loanprism.schemas import APPLICANT_FIELDS, APPLICANT_LINES

_SPLIT_KEYS = ["source_file", "split_start"]


def _scan(spark: SparkSession, path: str) -> DataFrame:
    # File paths are URIs in which "+" is literal, so escape it to stop url_decode turning it into a space.
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return spark.read.text(path).select(
        file_path.alias("source_file"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("line_text"),
    )


def _with_line_ids(raw_lines: DataFrame) -> DataFrame:
    """Assign sequential line IDs from per-split offsets, sorting only the file splits rather than every line.

    Generated positions are consecutive within a split but vary between scans, so they are materialized first.
    """
    lines = scratch.stage(
        raw_lines.withColumn("position", monotonically_increasing_id())
    )
    split_stats = lines.groupBy(_SPLIT_KEYS).agg(
        count("*").alias("lines"), F.min("position").alias("first_position")
    )
    split_offsets = with_preceding_sum(
        split_stats, "lines", "lines_before", _SPLIT_KEYS
    )
    line_id = col("lines_before") + col("position") - col("first_position") + 1
    return lines.join(split_offsets, _SPLIT_KEYS).withColumn("line_id", line_id)


def read_applicant_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as raw lines, with a 1-based ``line_id`` in file order."""
    return _with_line_ids(_scan(spark, path)).select(APPLICANT_LINES.names)


def read_applicants(
    spark: SparkSession, path: str, id_column: str = "member_id"
) -> DataFrame:
    """Read typed records, with a 1-based ``id_column`` assigned by file name and position in the file.

    A line with the wrong number of fields, or a non-integer in an integer field, fails the read. To
    quarantine malformed lines instead, pass ``read_applicant_lines`` to the ingest job. Spark's CSV reader is
    not used because it silently skips a line whose fields are all empty.
    """
    lines = _with_line_ids(
        _scan(spark, path).withColumn("line_text", validated_line_text())
    )
    return with_parsed_fields(lines).select(
        col("line_id").alias(id_column), *APPLICANT_FIELDS
    )
