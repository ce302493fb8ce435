"""Decode applicant records and map them to the loans schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from loanprism.functions.columns import conform_columns
from loanprism.functions.risk import status_label, target_flag, term_label
from loanprism.operators.lookup import translate
from loanprism.schemas import APPLICANT_FIELDS, CODED_FIELDS, LOANS

DECODED_FIELDS = tuple(
    "is_default" if name == "default_label" else name for name in APPLICANT_FIELDS
)

# Maps loans columns to their source applicant fields. The loans table has a generic schema, so some
# names are misleading: `grade` is a checking-account status and `installment` is a share of income.
LOAN_SOURCES = {
    "loan_amount": "credit_amount",
    "funded_amount": "credit_amount",
    "installment": "installment_rate",
    "grade": "checking_status",
    "sub_grade": "credit_history",
    "employment_length": "employment_since",
    "home_ownership": "housing",
    "verification_status": "foreign_worker",
    "purpose": "purpose",
    "open_accounts": "existing_credits",
    "total_accounts": "existing_credits",
}


def decode_categories(
    records: DataFrame,
    code_book: DataFrame,
    fields: Sequence[str] = CODED_FIELDS,
    suffix: str = "",
) -> DataFrame:
    """Map codes to labels. Codes with no code book entry for that attribute become null."""
    return translate(
        records, code_book.select("attribute_name", "code", "label"), fields, suffix
    )


def recode_target(records: DataFrame) -> DataFrame:
    """Replace ``default_label`` with ``is_default``: 0, 1, or null for an unknown outcome."""
    return records.withColumn("default_label", target_flag()).withColumnRenamed(
        "default_label", "is_default"
    )


def decode(records: DataFrame, code_book: DataFrame) -> DataFrame:
    """Decode all coded attributes and the target, preserving all rows and numeric attributes."""
    return recode_target(decode_categories(records, code_book))


def conform_loans(decoded: DataFrame, loan_id: Column) -> DataFrame:
    """Map decoded applicants to the loans schema. Columns with no source field are null."""
    mapped = decoded.withColumns(
        {
            "loan_id": loan_id,
            "term": term_label(col("duration_months")),
            "loan_status": status_label(col("is_default")),
            **{column: col(field) for column, field in LOAN_SOURCES.items()},
        }
    )
    return mapped.select(conform_columns(mapped.columns, LOANS))
