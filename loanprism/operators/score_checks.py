"""Validation checks for the stored risk scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    row_number,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from loanprism.functions.measures import (
    measure_column,
    measure_columns,
    with_loan_totals,
)
from loanprism.functions.risk import (
    HIGH,
    HIGH_RISK_THRESHOLD,
    LOW,
    MEDIUM,
    MEDIUM_RISK_THRESHOLD,
    TIERS,
    default_flag,
    is_probability,
)
from loanprism.operators.kpis import segment_kpis
from loanprism.operators.segments import with_latest_score


def _rank_tiers(tiers: DataFrame, metric: str) -> DataFrame:
    """Rank tiers by ``metric`` in descending order. Expects one row per tier."""
    window = Window.orderBy(desc_nulls_last(metric), asc_nulls_last("risk_tier"))
    return tiers.select(
        "risk_tier", row_number().over(window).alias("place"), *tiers.columns[1:]
    )


def tier_distribution(scores: DataFrame) -> DataFrame:
    """Count the score rows in each tier, ranking the most frequent tier first."""
    counts = (
        scores.filter(isnotnull("risk_tier"))
        .groupBy("risk_tier")
        .agg(count("*").alias("total_scores"))
    )
    return _rank_tiers(counts, "total_scores")


def verify_scores(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Compare mean predicted probability with actual defaults per tier, ranking the riskiest tier first."""
    tiers = segment_kpis(
        loans,
        scores,
        ["risk_tier"],
        ["total_loans", "avg_default_prob_pct", "total_defaults"],
    )
    return _rank_tiers(
        tiers.withColumnRenamed("total_defaults", "actual_defaults"),
        "avg_default_prob_pct",
    )


def tier_default_z_scores(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute each tier's z-score of actual defaults against those expected from the stored probabilities.

    A loan has one outcome, so it is counted once, using its latest valid score. Defaults are assumed to be
    independent. An absolute z-score above about 3 is very unlikely to be due to chance.
    """
    probability = col("default_probability").cast("double")
    expected_defaults = F.sum(probability)
    stddev = sqrt(F.sum(probability * (1 - probability)))
    return (
        with_loan_totals(with_latest_score(loans, scores))
        .groupBy("risk_tier")
        .agg(
            *measure_columns("total_loans", "total_defaults"),
            expected_defaults.alias("expected_defaults"),
            try_divide(
                measure_column("total_defaults") - expected_defaults, stddev
            ).alias("z_score"),
        )
    )


def audit_scores(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per loan and problem that silently distorts the KPI views, with the affected score count.

    Tiers are assigned before probabilities are rounded, so a probability at a threshold is valid for both tiers.
    """
    probability = col("default_probability")
    tier = col("risk_tier")
    matches_tier = (
        when(tier == LOW, probability <= MEDIUM_RISK_THRESHOLD)
        .when(
            tier == MEDIUM,
            probability.between(MEDIUM_RISK_THRESHOLD, HIGH_RISK_THRESHOLD),
        )
        .when(tier == HIGH, probability >= HIGH_RISK_THRESHOLD)
    )
    counts_by_loan = scores.groupBy("loan_id").agg(
        count("*").alias("scores"),
        (count("*") - count_if(is_probability(probability))).alias("bad_probability"),
        (count("*") - count_if(tier.isin(*TIERS))).alias("bad_tier"),
        count_if(is_probability(probability) & ~matches_tier).alias("tier_mismatch"),
    )
    score_count = col("scores")
    problems = {
        "unscored": when(score_count.isNull(), lit(0).cast("long")),
        "orphan": when(isnull("is_booked"), score_count),
        "repeated": when(score_count > 1, score_count),
        **{
            name: nullifzero(name)
            for name in ("bad_probability", "bad_tier", "tier_mismatch")
        },
    }
    return (
        loans.select("loan_id", lit(True).alias("is_booked"))
        .join(counts_by_loan, "loan_id", "full")
        .withColumns(problems)
        .unpivot("loan_id", list(problems), "problem", "score_rows")
        .filter(isnotnull("score_rows"))
    )


def book_summary(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row with a book's loan totals, score row count and number of score rows included in the views."""
    score_counts = scores.groupBy("loan_id").agg(count("*").alias("scores"))
    return (
        loans.withColumn("is_booked", lit(True))
        .join(score_counts, "loan_id", "full")
        .agg(
            count("is_booked").alias("total_loans"),
            F.sum("loan_amount").alias("total_exposure"),
            count_if(default_flag() == 1).alias("total_defaults"),
            zeroifnull(F.sum("scores")).alias("total_scores"),
            zeroifnull(F.sum(when(col("is_booked"), col("scores")))).alias(
                "view_loans"
            ),
        )
    )
