"""Queries for parsing, decoding, profiling and loading applicant data."""

from pyspark.sql import DataFrame, SparkSession

from loanprism.operators import decoding, parsing, profiling
from loanprism.plans import ingest
from loanprism.queries import sql_fragments as sql
from loanprism.queries.workspace import create_scratch_book, create_scratch_store
from loanprism.schemas import APPLICANT_FIELDS, CODED_FIELDS, NUMERIC_ATTRIBUTES, TABLES
from loanprism.sources.tables import read_raw_table, read_table, read_tables


def parse_applicant_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed applicant lines into typed records, keeping the raw codes."""
    return parsing.parse_lines(read_table(spark, data_dir, "applicant_lines")).select(
        "line_id", *APPLICANT_FIELDS
    )


PARSE_APPLICANT_LINES_SQL = (
    f"SELECT * EXCLUDE (source_file, line_text) FROM {sql.PARSED_LINES}"
)


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed lines to a quarantine table so they can be fixed upstream."""
    return ingest.quarantine_lines(
        create_scratch_store(spark), read_table(spark, data_dir, "applicant_lines")
    )


QUARANTINE_MALFORMED_LINES_SQL = f"""
    SELECT line_id, source_file, row_number() OVER (PARTITION BY source_file ORDER BY line_id) AS line_no, reason,
           CAST(CASE WHEN reason = 'blank' THEN 0 ELSE len(fields) END AS INTEGER) AS field_count,
           bad_field, line_text
    FROM {sql.VALIDATED_LINES} QUALIFY reason IS NOT NULL
"""


def decode_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each applicant's codes to readable labels and the target to a default flag."""
    decoded = decoding.decode(*read_tables(spark, data_dir, "applicants", "code_book"))
    return decoded.select("applicant_id", *decoding.DECODED_FIELDS)


DECODE_APPLICANTS_SQL = (
    f"SELECT * EXCLUDE (submitted_at) FROM {sql.decoded('applicants')}"
)


def profile_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a batch before loading: row count, default rate, and age and credit amount ranges."""
    return profiling.profile(read_table(spark, data_dir, "applicants"))


PROFILE_APPLICANTS_SQL = """
    WITH counts AS (
        SELECT count(*) AS total_rows, count(*) FILTER (default_label IN (1, 2)) AS labelled_rows,
               count(*) FILTER (default_label = 2) AS d, nullif(labelled_rows, 0) AS n,
               min(age) AS min_age, max(age) AS max_age,
               min(credit_amount) AS min_credit_amount, max(credit_amount) AS max_credit_amount
        FROM applicants),
    tenths AS (
        SELECT *, 1000 * d // n AS whole, whole + CAST(2 * (1000 * d % n) + whole % 2 > n AS INTEGER) AS nearest
        FROM counts)
    SELECT total_rows, labelled_rows, d / n AS default_rate,
           (nearest // 10) || '.' || (nearest % 10) || '%' AS default_rate_text,
           min_age, max_age, min_credit_amount, max_credit_amount
    FROM tenths
"""


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max of each of the seven numeric attributes, to detect out-of-range values."""
    return profiling.value_ranges(read_table(spark, data_dir, "applicants"))


VALUE_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, min({name}) AS min_value, max({name}) AS max_value FROM applicants"
    for name in NUMERIC_ATTRIBUTES
)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicant columns with missing values after decoding: nulls, unknown codes and unknown outcomes."""
    return profiling.missing_values(
        decode_applicants(spark, data_dir), decoding.DECODED_FIELDS
    )


MISSING_VALUES_SQL = f"""
    WITH counts AS (SELECT count(*) - count(COLUMNS(* EXCLUDE (applicant_id))) AS "\\0" FROM ({DECODE_APPLICANTS_SQL}))
    SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE missing_rows) WHERE missing_rows > 0
"""


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes with no match in the code book, so the code book or the source data can be fixed."""
    return profiling.find_unknown_codes(
        *read_tables(spark, data_dir, "applicants", "code_book")
    )


UNKNOWN_CODES_SQL = f"""
    SELECT given.attribute_name, given.code, count(*) AS occurrences, min(applicant_id) AS first_applicant_id,
           min(code_book.attribute_name) AS belongs_to
    FROM {sql.unpivot("applicants", CODED_FIELDS, "attribute_name", "code")} given
    LEFT JOIN code_book ON code_book.code = given.code
    WHERE given.code IS NOT NULL AND code_book.attribute_name IS DISTINCT FROM given.attribute_name
    GROUP BY given.attribute_name, given.code
"""


def resubmitted_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate applications, which would be loaded as separate loans."""
    return profiling.find_resubmissions(read_table(spark, data_dir, "applicants"))


RESUBMITTED_APPLICANTS_SQL = f"""
    SELECT min(applicant_id) AS first_applicant_id, count(*) AS submissions,
           min(submitted_at) AS first_submitted_at, max(submitted_at) AS last_submitted_at,
           CAST(sum(credit_amount) - credit_amount AS BIGINT) AS excess_exposure
    FROM applicants GROUP BY {", ".join(APPLICANT_FIELDS)} HAVING count(*) > 1
"""


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, duplicate and undecodable lines per source file, to detect bad files before loading."""
    return profiling.file_quality(
        *read_tables(spark, data_dir, "applicant_lines", "code_book")
    )


FILE_QUALITY_REPORT_SQL = f"""
    WITH parsed AS {sql.PARSED_LINES},
    undecodable AS (
        SELECT DISTINCT line_id FROM {sql.unpivot("parsed", CODED_FIELDS, "attribute_name", "code")}
        ANTI JOIN code_book USING (attribute_name, code) WHERE code IS NOT NULL)
    SELECT l.source_file, min(received_at) AS first_received_at, count(*) AS total_lines,
           count(*) - count(parsed.line_id) AS rejected_lines,
           count(parsed.line_id) - count(DISTINCT parsed.line_text) AS repeated_lines,
           count(undecodable.line_id) AS unknown_code_lines,
           avg(CASE default_label WHEN 1 THEN 0 WHEN 2 THEN 1 END) AS default_rate
    FROM applicant_lines l
    LEFT JOIN parsed ON parsed.line_id = l.line_id
    LEFT JOIN undecodable ON undecodable.line_id = l.line_id
    GROUP BY l.source_file
"""


def ingest_applicant_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw applicant lines into a new loan book and return the stored loans."""
    book = create_scratch_book(spark, data_dir)
    ingest.ingest_lines(
        book, *read_tables(spark, data_dir, "applicant_lines", "code_book")
    )
    return book.loans


INGEST_APPLICANT_FILES_SQL = "SELECT * FROM " + sql.as_loans(
    sql.PARSED_LINES, "line_id", "row_number() OVER (ORDER BY source_file, line_id)"
)


def conform_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed applicant records into a new loan book and return the resulting loans."""
    book = create_scratch_book(spark, data_dir)
    ingest.reload_applicants(
        book, *read_tables(spark, data_dir, "applicants", "code_book")
    )
    return book.loans


CONFORM_LOANS_SQL = "SELECT * FROM " + sql.as_loans(
    "applicants", "applicant_id", "row_number() OVER (ORDER BY applicant_id)"
)


def append_applicants_to_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the applicants to a copy of the loans table with new IDs and return the appended loans."""
    book = create_scratch_book(spark, data_dir, "loans")
    return ingest.append_applicants(
        book, *read_tables(spark, data_dir, "applicants", "code_book")
    )


APPEND_APPLICANTS_TO_LOANS_SQL = f"""
    SELECT * REPLACE (member_id + (SELECT coalesce(max(loan_id), 0) FROM loans) AS loan_id) FROM ({CONFORM_LOANS_SQL})
"""


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for every table in ``data_dir``, as a quick completeness check."""
    return profiling.table_shapes(
        {name: read_raw_table(spark, data_dir, name) for name in TABLES}
    )


TABLE_SHAPES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
           CAST((SELECT count(*) FROM (DESCRIBE {name})) AS INTEGER) AS column_count
    FROM {name}
    """ for name in TABLES)


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored loan count, default count and default rate, for reconciliation with the source."""
    return profiling.verify_load(read_table(spark, data_dir, "loans"))


VERIFY_LOAD_SQL = f"""
    SELECT count(*) AS total_loans, {sql.DEFAULTS} AS total_defaults, {sql.DEFAULT_RATE} AS default_rate_pct
    FROM (SELECT {sql.IS_DEFAULT} AS is_default FROM loans)
"""
