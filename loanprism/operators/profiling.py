"""Data quality metrics for applicants before a load and for the loans table after it."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from loanprism.functions.dates import utc_day
from loanprism.functions.measures import measure_columns, with_loan_totals
from loanprism.functions.ratios import format_percent
from loanprism.operators.decoding import decode, decode_categories, recode_target
from loanprism.operators.parsing import is_well_formed, with_parsed_fields
from loanprism.schemas import APPLICANT_FIELDS, CODED_FIELDS, NUMERIC_ATTRIBUTES

RANGE_FIELDS = ("age", "credit_amount")


def profile_aggregates() -> list[Column]:
    """Return aggregates for row counts, default rate and value ranges. The rate excludes unknown outcomes."""
    return [
        F.count("*").alias("total_rows"),
        F.count("is_default").alias("labelled_rows"),
        avg("is_default").alias("default_rate"),
        format_percent("sum(is_default)", "count(is_default)").alias(
            "default_rate_text"
        ),
        *[
            bound
            for name in RANGE_FIELDS
            for bound in (
                F.min(name).alias(f"min_{name}"),
                F.max(name).alias(f"max_{name}"),
            )
        ],
    ]


def missing_counts(columns: Sequence[str]) -> Column:
    """Return an aggregate that maps each column containing nulls to its null count."""
    null_counts = map_from_arrays(
        lit(list(columns)), array([count_if(isnull(name)) for name in columns])
    )
    return map_filter(null_counts, lambda _, count: count > 0)


def profile(applicants: DataFrame) -> DataFrame:
    """Return one row with a batch's row counts, default rate, and age and amount ranges."""
    return recode_target(applicants).agg(*profile_aggregates())


def missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count of each column with nulls. After decoding, this includes unknown codes and targets."""
    null_counts = df.agg(missing_counts(columns).alias("counts"))
    return null_counts.select(explode("counts").alias("column_name", "missing_rows"))


def value_ranges(
    df: DataFrame, columns: Sequence[str] = NUMERIC_ATTRIBUTES
) -> DataFrame:
    """Compute the minimum and maximum of each column in one pass. The columns must share a data type."""
    ranges = [
        struct(
            lit(name).alias("column_name"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in columns
    ]
    return df.agg(array(ranges).alias("ranges")).select(inline("ranges"))


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    shapes = [
        df.agg(
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, shapes)


def verify_load(loans: DataFrame) -> DataFrame:
    """Return one row with the loan count, default count and default rate of all loans, scored or not."""
    return with_loan_totals(loans).agg(
        *measure_columns("total_loans", "total_defaults", "default_rate_pct")
    )


def _mask_known_codes(records: DataFrame, code_book: DataFrame) -> DataFrame:
    """Replace every code that the code book can decode with null, leaving only unknown codes."""
    labelled = decode_categories(records, code_book, suffix="_label")
    unknown_codes = {
        name: when(isnull(f"{name}_label"), col(name)) for name in CODED_FIELDS
    }
    return labelled.withColumns(unknown_codes).select(records.columns)


def find_unknown_codes(applicants: DataFrame, code_book: DataFrame) -> DataFrame:
    """Return each undecodable code with its frequency, first occurrence and the attribute it is valid for, if any."""
    code_attributes = code_book.select(
        "code", col("attribute_name").alias("belongs_to")
    )
    return (
        _mask_known_codes(applicants, code_book)
        .unpivot("applicant_id", list(CODED_FIELDS), "attribute_name", "code")
        .filter(col("code").isNotNull())
        .groupBy("attribute_name", "code")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("applicant_id").alias("first_applicant_id"),
        )
        .join(code_attributes, "code", "left")
        .select(
            "attribute_name", "code", "occurrences", "first_applicant_id", "belongs_to"
        )
    )


def find_resubmissions(applicants: DataFrame) -> DataFrame:
    """Return one row per record submitted under multiple ids, with the exposure its duplicates would add."""
    return (
        applicants.groupBy(*APPLICANT_FIELDS)
        .agg(
            F.min("applicant_id").alias("first_applicant_id"),
            F.count("*").alias("submissions"),
            F.min("submitted_at").alias("first_submitted_at"),
            F.max("submitted_at").alias("last_submitted_at"),
            ((F.count("*") - 1) * col("credit_amount")).alias("excess_exposure"),
        )
        .filter(col("submissions") > 1)
        .drop(*APPLICANT_FIELDS)
    )


def file_quality(lines: DataFrame, code_book: DataFrame) -> DataFrame:
    """Compute rejected, duplicate and undecodable line counts and the default rate per source file.

    Grouping by file and line text first distributes a large file across all tasks, identifies duplicates
    and parses each distinct line only once. A file's rejected lines form one group.
    """
    line_counts = lines.groupBy(
        "source_file", when(is_well_formed(), col("line_text")).alias("line_text")
    ).agg(F.count("*").alias("copies"), F.min("received_at").alias("received_at"))
    records = recode_target(
        _mask_known_codes(with_parsed_fields(line_counts), code_book)
    )
    copies = col("copies")

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, copies).otherwise(0))

    return records.groupBy("source_file").agg(
        F.min("received_at").alias("first_received_at"),
        F.sum(copies).alias("total_lines"),
        count_lines_if(isnull("line_text")).alias("rejected_lines"),
        (count_lines_if(isnotnull("line_text")) - F.count("line_text")).alias(
            "repeated_lines"
        ),
        count_lines_if(coalesce(*CODED_FIELDS).isNotNull()).alias("unknown_code_lines"),
        try_divide(
            F.sum(copies * col("is_default")), count_lines_if(isnotnull("is_default"))
        ).alias("default_rate"),
    )


def daily_intake(applicants: DataFrame, code_book: DataFrame) -> DataFrame:
    """Aggregate volume, exposure, age range, default rate and undecodable records by UTC day (batch or streaming)."""
    is_undecodable = greatest(*[isnull(name) for name in CODED_FIELDS])
    return (
        decode(applicants, code_book)
        .groupBy(utc_day("submitted_at").alias("day"))
        .agg(
            F.count("*").alias("total_applicants"),
            F.sum("credit_amount").alias("total_exposure"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            avg("is_default").alias("default_rate"),
            count_if(is_undecodable).alias("undecodable_applicants"),
        )
    )
