"""Model inputs: ordinal-encoded categorical features, raw numeric features and the default label."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit

from loanprism.functions.risk import default_flag
from loanprism.operators.decoding import LOAN_SOURCES, decode_categories
from loanprism.operators.lookup import translate
from loanprism.operators.ordering import with_row_number

LABEL = "is_default"
INTERCEPT = "intercept"
MISSING_CATEGORY = "None"

# Attributes that reveal sex, age or origin and must not be used in lending decisions.
PROTECTED_FIELDS = ("personal_status", "age", "foreign_worker")


@dataclass(frozen=True)
class FeatureSet:
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [*self.categorical, *self.numeric]

    def is_complete(self) -> Column:
        """Check that no numeric feature is null. Nulls are not imputed, so training and scoring need complete rows."""
        return reduce(and_, (isnotnull(name) for name in self.numeric), lit(True))


LOAN_FEATURES = FeatureSet(
    categorical=(
        "grade",
        "sub_grade",
        "employment_length",
        "home_ownership",
        "purpose",
    ),
    numeric=("installment", "open_accounts", "loan_amount"),
)


def _as_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with ``MISSING_CATEGORY``, so they share a category with the literal string 'None'."""
    return df.fillna(MISSING_CATEGORY, list(columns))


def fit_encoders(
    df: DataFrame, columns: Sequence[str] = LOAN_FEATURES.categorical
) -> DataFrame:
    """Return one row per feature and category, with its row count and a zero-based ``code`` in code-point order."""
    counts = (
        _as_categories(df, columns)
        .unpivot([], list(columns), "feature", "category")
        .groupBy("feature", "category")
        .agg(count("*").alias("total_loans"))
    )
    numbered = with_row_number(
        counts, "code", order_by=["category"], group_by=["feature"]
    )
    return numbered.select(
        "feature",
        "category",
        (col("code") - 1).cast("int").alias("code"),
        "total_loans",
    )


def encode(
    df: DataFrame,
    encoders: DataFrame,
    columns: Sequence[str] = LOAN_FEATURES.categorical,
) -> DataFrame:
    """Replace categories with their ordinal codes; unseen categories become null."""
    return translate(
        _as_categories(df, columns),
        encoders.select("feature", "category", "code"),
        columns,
    )


def assemble_features(loans: DataFrame, encoders: DataFrame) -> DataFrame:
    """Return each loan's eight features in numeric form, its label and an ``is_complete`` flag."""
    return encode(loans, encoders).select(
        "loan_id",
        *LOAN_FEATURES.names,
        default_flag().alias(LABEL),
        LOAN_FEATURES.is_complete().alias("is_complete")
    )


def applicant_features(
    applicants: DataFrame, code_book: DataFrame, *keep_cols: str
) -> DataFrame:
    """Decode applicants and return their ID, the model's loan features (not yet encoded) and ``keep_cols``."""
    decoded = decode_categories(
        applicants,
        code_book,
        [LOAN_SOURCES[name] for name in LOAN_FEATURES.categorical],
    )
    features = [col(LOAN_SOURCES[name]).alias(name) for name in LOAN_FEATURES.names]
    return decoded.select("applicant_id", *features, *keep_cols)
