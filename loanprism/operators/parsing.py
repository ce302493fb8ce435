"""Parse raw applicant lines into typed records.

Lines are split on every space, with no trimming or unquoting. A line is well formed if it has
exactly the 21 applicant fields and each integer field is either empty or one to nine ASCII digits with an
optional leading minus sign. Empty fields become null. Codes are not validated here.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    forall,
    lit,
    raise_error,
    size,
    split,
    when,
)

from loanprism import scratch
from loanprism.operators.ordering import (
    BLOCK_COL,
    with_preceding_sum,
    fit_block_bucketizer,
)
from loanprism.schemas import APPLICANT_FIELDS, INTEGER_FIELDS

_SHORT_INTEGER = "(?:-?[0-9]{1,9})?"
_ANY_INTEGER = "(?:-?[0-9]+)?"
_INTEGER_POSITIONS = {
    name: index for index, name in enumerate(APPLICANT_FIELDS) if name in INTEGER_FIELDS
}


def _matches_line_format(integer_pattern: str) -> Column:
    line_pattern = " ".join(
        integer_pattern if name in INTEGER_FIELDS else "[^ ]*+"
        for name in APPLICANT_FIELDS
    )
    return coalesce(col("line_text").rlike(rf"\A{line_pattern}\z"), lit(False))


def is_well_formed() -> Column:
    """Check that ``line_text`` matches the expected format. The result is never null."""
    return _matches_line_format(_SHORT_INTEGER)


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Parse a well-formed ``line_text`` into 21 typed columns. All are null if ``line_text`` is null."""
    fields = {
        name: col("_fields")[index] for index, name in enumerate(APPLICANT_FIELDS)
    }
    typed_fields = {
        name: when(field != "", field).cast(APPLICANT_FIELDS[name])
        for name, field in fields.items()
    }
    return (
        lines.withColumn("_fields", split("line_text", " "))
        .withColumns(typed_fields)
        .drop("_fields")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Filter to well-formed lines and parse their fields."""
    return with_parsed_fields(lines.filter(is_well_formed()))


def number_and_validate_lines(
    lines: DataFrame, keep_accepted_text: bool = True
) -> DataFrame:
    """Assign each line a per-file ``line_no``, and accepted lines a sequential ``member_id`` by file name and line ID.

    Malformed lines are flagged ``is_rejected`` and stored in ``rejected_text``, so they can be read without scanning
    the accepted text. The text is read, validated and shuffled once, in blocks that spread a large file across tasks.
    Splitting into fields is deferred because a raw line is a quarter of the size of its parsed fields.
    """
    block_keys = ["source_file", BLOCK_COL]
    is_rejected = col("is_rejected")
    text_columns = {
        "line_text": when(~is_rejected & lit(keep_accepted_text), col("line_text")),
        "rejected_text": when(is_rejected, col("line_text")),
    }
    flagged = lines.select(
        "line_id", "source_file", "line_text", (~is_well_formed()).alias("is_rejected")
    )
    row_window = (
        Window.partitionBy(block_keys)
        .orderBy("line_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = scratch.stage(
        fit_block_bucketizer(lines, "line_id")
        .transform(flagged.withColumns(text_columns))
        .withColumns(
            {
                "line_no": count("*").over(row_window),
                "member_id": count_if(~is_rejected).over(row_window),
            }
        )
    )

    block_sizes = numbered.groupBy(block_keys).agg(
        F.max("line_no").alias("lines"), F.max("member_id").alias("members")
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy(BLOCK_COL)
    ) - col("lines")
    offsets = with_preceding_sum(
        block_sizes.withColumn("lines_before", line_offset),
        "members",
        "members_before",
        block_keys,
    )
    return numbered.join(offsets, block_keys).select(
        "line_id",
        "source_file",
        (col("lines_before") + col("line_no")).alias("line_no"),
        when(~is_rejected, col("members_before") + col("member_id")).alias("member_id"),
        "is_rejected",
        *text_columns,
    )


def get_accepted_lines(numbered_lines: DataFrame) -> DataFrame:
    """Return the well-formed lines from ``number_and_validate_lines``, with their parsed fields."""
    return with_parsed_fields(numbered_lines.filter(~col("is_rejected")))


def validated_line_text() -> Column:
    """Return ``line_text``, failing the job on an invalid field count or type. Any 32-bit integer is accepted."""
    text = col("line_text")
    integers = F.filter(
        split(text, " "),
        lambda field, index: index.isin(*_INTEGER_POSITIONS.values()) & (field != ""),
    )
    all_fit_int32 = forall(integers, lambda field: field.try_cast("int").isNotNull())
    is_valid = when(is_well_formed(), True).when(
        _matches_line_format(_ANY_INTEGER), all_fit_int32
    )
    message = concat(
        lit("malformed applicant line in "), "source_file", lit(": "), text
    )
    return when(is_valid, text).otherwise(raise_error(message))


def with_rejection_reason(malformed: DataFrame) -> DataFrame:
    """Add the first applicable ``reason``, the ``field_count`` and the ``bad_field`` to each malformed line."""
    text = col("line_text")
    fields = col("_fields")
    has_all_fields = size(fields) == len(APPLICANT_FIELDS)
    invalid_integer_fields = [
        when(~fields[index].rlike(rf"\A{_SHORT_INTEGER}\z"), name)
        for name, index in _INTEGER_POSITIONS.items()
    ]
    error_columns = {
        "reason": when(size(fields) == 0, "blank")
        .when(has_all_fields, "bad_integer")
        .otherwise("field_count"),
        "field_count": size(fields),
        "bad_field": when(has_all_fields, coalesce(*invalid_integer_fields)),
    }
    tokens = when(text != "", split(text, " ")).otherwise(array())
    return (
        malformed.withColumn("_fields", tokens)
        .withColumns(error_columns)
        .drop("_fields")
    )


def get_rejected_lines(numbered_lines: DataFrame) -> DataFrame:
    """Return the malformed lines from ``number_and_validate_lines``, with their raw text, line number and reason."""
    rejects = numbered_lines.filter("is_rejected").withColumn(
        "line_text", col("rejected_text")
    )
    return with_rejection_reason(rejects).select(
        "line_id",
        "source_file",
        "line_no",
        "reason",
        "field_count",
        "bad_field",
        "line_text",
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return only the rejected lines. Numbering requires counting every line, but only rejected text is shuffled."""
    return get_rejected_lines(
        number_and_validate_lines(lines, keep_accepted_text=False)
    )
