"""Metrics for setting lending limits: approval thresholds and exposure concentration."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, least, lit, struct

from loanprism.functions.measures import sum_columns, with_loan_totals
from loanprism.functions.ratios import percent
from loanprism.operators.ordering import with_running_totals, fit_block_bucketizer
from loanprism.operators.segments import with_latest_score
from loanprism.schemas import PROBABILITY


def approval_curve(
    loans: DataFrame, scores: DataFrame, step: Decimal = Decimal("0.05")
) -> DataFrame:
    """Summarize the portfolio that would be approved at each maximum default probability, in multiples of ``step``.

    Each loan is counted once, using its latest valid score. The unpartitioned windows process one row per threshold,
    which is at most 10,000 rows because probabilities have four decimal places.
    """
    probability = col("default_probability")
    threshold = least(greatest(ceil(probability / step), lit(1)) * step, lit(1)).cast(
        PROBABILITY
    )
    cumulative_window = Window.orderBy("max_probability")
    return (
        with_loan_totals(with_latest_score(loans, scores))
        .groupBy(threshold.alias("max_probability"))
        .agg(
            *sum_columns(
                "loan_rows", "default_rows", "amount_sum", "defaulted_amount_sum"
            )
        )
        .select(
            "max_probability",
            F.sum("loan_rows").over(cumulative_window).alias("approved_loans"),
            (
                F.sum("loan_rows").over(cumulative_window)
                / F.sum("loan_rows").over(Window.partitionBy())
            ).alias("approved_share"),
            F.sum("amount_sum")
            .over(cumulative_window)
            .cast("decimal(22,2)")
            .alias("approved_exposure"),
            F.sum("default_rows").over(cumulative_window).alias("approved_defaults"),
            F.sum("defaulted_amount_sum")
            .over(cumulative_window)
            .cast("decimal(22,2)")
            .alias("approved_defaulted_amount"),
        )
        .withColumn("default_rate_pct", percent("approved_defaults", "approved_loans"))
    )


def exposure_concentration(loans: DataFrame, dimension: str = "purpose") -> DataFrame:
    """Compute exposure concentration metrics per segment, over loans with a positive amount.

    ``effective_loans`` is the number of equal-sized loans with the same concentration (the inverse of the
    Herfindahl index). ``gini`` is exact: 0 for equal-sized loans, and near 1 if one loan dominates the exposure.
    """
    positive_loans = loans.filter(col("loan_amount") > 0)
    # Wrap the dimension in a struct so that a null segment is still a valid join key.
    amount_counts = positive_loans.groupBy(
        struct(dimension).alias("segment"), "loan_amount"
    ).agg(F.count("*").alias("loans"))
    ranked = with_running_totals(
        fit_block_bucketizer(positive_loans, "loan_amount").transform(amount_counts),
        ["loans"],
        ["segment"],
        "loan_amount",
    )

    amount = col("loan_amount").cast("double")
    count = col("loans")
    smaller_count = col("loans_so_far") - count
    larger_count = col("loans_overall") - col("loans_so_far")
    exposure = F.sum(count * amount)
    return ranked.groupBy(col("segment")[dimension].alias(dimension)).agg(
        F.sum(count).alias("total_loans"),
        (F.max(amount) / exposure).alias("largest_share"),
        (exposure**2 / F.sum(count * amount**2)).alias("effective_loans"),
        (
            F.sum(count * amount * (smaller_count - larger_count))
            / exposure
            / F.sum(count)
        ).alias("gini"),
    )
