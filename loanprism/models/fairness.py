"""Disparate impact analysis for a scorecard that does not use protected attributes as features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, try_divide, when

from loanprism.functions.risk import HIGH_RISK_THRESHOLD, target_flag
from loanprism.models.features import PROTECTED_FIELDS, applicant_features
from loanprism.models.scorecard import apply_scorecard
from loanprism.operators.decoding import decode_categories
from loanprism.schemas import CODED_FIELDS

# Plausible borrower ages. Values outside this range are data entry errors or placeholders.
VALID_AGE_RANGE = (18, 120)


def high_risk_by_protected_group(
    applicants: DataFrame, code_book: DataFrame, scorecard: DataFrame
) -> DataFrame:
    """Compute the high-risk rate and false positive rate for each protected group of scorable applicants.

    ``rate_ratio`` is the group's high-risk rate divided by the overall rate. ``false_alarm_rate`` is the
    high-risk rate among group members who repaid. Unknown values and invalid ages fall into the
    null group.
    """
    age = when(col("age").between(*VALID_AGE_RANGE), col("age"))
    age_group = (
        when(age < 25, "under 25")
        .when(age < 62, "25 to 61")
        .when(age >= 62, "62 or older")
    )
    coded_cols = [name for name in PROTECTED_FIELDS if name in CODED_FIELDS]
    decoded = decode_categories(applicants, code_book, coded_cols).withColumn(
        "age", age_group
    )
    scored = apply_scorecard(
        applicant_features(decoded, code_book, "default_label", *PROTECTED_FIELDS),
        scorecard,
    )

    is_high = col("is_high")
    attribute_window = Window.partitionBy("attribute_name")
    overall_rate = F.sum("rated_high").over(attribute_window) / F.sum(
        "total_applicants"
    ).over(attribute_window)
    return (
        scored.filter(isnotnull("probability"))
        .withColumns(
            {
                "is_high": (col("probability") >= HIGH_RISK_THRESHOLD).cast("int"),
                "is_default": target_flag(),
            }
        )
        .unpivot(
            ["is_high", "is_default"],
            list(PROTECTED_FIELDS),
            "attribute_name",
            "protected_group",
        )
        .groupBy("attribute_name", "protected_group")
        .agg(
            count("*").alias("total_applicants"),
            F.sum(is_high).alias("rated_high"),
            avg(is_high).alias("high_rate"),
            avg("is_default").alias("default_rate"),
            avg(when(col("is_default") == 0, is_high)).alias("false_alarm_rate"),
        )
        .withColumn("rate_ratio", try_divide(col("high_rate"), overall_rate))
    )
