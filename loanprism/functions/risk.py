"""Constants and column expressions for loan outcomes, risk tiers and default probabilities."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, exp, expr, floor, least, lit, rint, when

from loanprism.schemas import PROBABILITY

FULLY_PAID = "Fully Paid"
CHARGED_OFF = "Charged Off"

LOW, MEDIUM, HIGH = TIERS = ("Low", "Medium", "High")
MEDIUM_RISK_THRESHOLD = 0.25
HIGH_RISK_THRESHOLD = 0.5

IS_DEFAULT_SQL = f"CAST(loan_status <=> '{CHARGED_OFF}' AS INT)"


def default_flag() -> Column:
    """Return 1 where ``loan_status`` is exactly 'Charged Off' and 0 otherwise, including for null."""
    return expr(IS_DEFAULT_SQL)


def target_flag() -> Column:
    """Map an applicant's ``default_label`` to a binary target: 1 (good) to 0, 2 (bad) to 1, otherwise null."""
    label = col("default_label")
    return when(label.isin(1, 2), label - 1)


def status_label(is_default: Column) -> Column:
    return when(is_default == 0, FULLY_PAID).when(is_default == 1, CHARGED_OFF)


def term_label(months: Column) -> Column:
    return concat(months.cast("string"), lit(" months"))


def is_probability(value: Column) -> Column:
    """Check whether a value is in [0, 1]. NaN sorts above every number, so it returns false; null returns null."""
    return value.between(0, 1)


def from_log_odds(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def risk_tier(
    probability: Column,
    medium_threshold: float = MEDIUM_RISK_THRESHOLD,
    high_threshold: float = HIGH_RISK_THRESHOLD,
) -> Column:
    """Map an unrounded probability to a risk tier. Null and NaN are treated as high risk."""
    return (
        when(probability < medium_threshold, LOW)
        .when(probability < high_threshold, MEDIUM)
        .otherwise(HIGH)
    )


def round_probability(probability: Column) -> Column:
    """Round a double to a decimal with four places, or return null if it is not in [0, 1].

    The scaled double is rounded half to even to match NumPy. Spark's ``round`` and ``bround`` operate on
    the decimal digits instead and give different results near ties.
    """
    basis_points = rint(probability * 10_000).cast("int")
    return when(
        is_probability(probability),
        (basis_points * Decimal("0.0001")).cast(PROBABILITY),
    )


def score_columns(probability: Column) -> list[Column]:
    """``default_probability`` and ``risk_tier``. The tier is set first, so a stored 0.2500 can be Low."""
    return [
        round_probability(probability).alias("default_probability"),
        risk_tier(probability).alias("risk_tier"),
    ]


def predicted_class(probability: Column) -> Column:
    """Return 1 where the default probability exceeds 0.5, else 0."""
    return (probability > 0.5).cast("int")


def probability_band(probability: Column) -> Column:
    """Assign a probability to one of ten equal-width bins (0 to 9); 1.0 falls in the top bin."""
    return least(floor(probability * 10), lit(9)).cast("int")
