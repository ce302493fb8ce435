"""Score monitoring over time: tier migration and backtesting against later outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    struct,
    when,
)

from loanprism.functions.dates import utc_month
from loanprism.functions.ratios import percent
from loanprism.functions.risk import default_flag, is_probability
from loanprism.operators.feeds import is_valid_update, score_event, filter_tiered_scores
from loanprism.operators.ordering import with_previous_value


def get_month_end_scores(feed: DataFrame) -> DataFrame:
    """Return each loan's latest score for every UTC month in which it was scored."""
    per_month = feed.groupBy("loan_id", utc_month("scored_at").alias("month"))
    return per_month.agg(F.max(score_event()).alias("last")).select(
        "loan_id", "month", "last.*"
    )


def tier_migration(feed: DataFrame, loans: DataFrame) -> DataFrame:
    """Aggregate loan count and exposure by month, previous month's tier and current tier.

    Tiers are not forward-filled, so ``from_tier`` is null for loans with no score in the previous month.
    """
    loan_window = Window.partitionBy("loan_id").orderBy("month")
    is_consecutive_month = lag("month").over(loan_window) == add_months("month", -1)
    transitions = (
        get_month_end_scores(filter_tiered_scores(feed))
        .withColumn(
            "from_tier", when(is_consecutive_month, lag("risk_tier").over(loan_window))
        )
        .join(loans, "loan_id")
        .groupBy("month", "from_tier", col("risk_tier").alias("to_tier"))
        .agg(
            count("*").alias("total_loans"),
            F.sum("loan_amount").alias("total_exposure"),
        )
    )
    from_tier_window = Window.partitionBy("month", "from_tier")
    return transitions.withColumn(
        "share", col("total_loans") / F.sum("total_loans").over(from_tier_window)
    )


def outcomes_with_prior_score(
    updates: DataFrame, feed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """As-of join each valid update to the given ``columns`` of its loan's latest strictly earlier score.

    Outcomes and scores are unioned into one timeline per loan instead of joined pairwise, so the cost
    stays linear for a loan with many of both. On equal timestamps, outcomes sort before scores. Duplicate
    scores do not affect the result, so the feed is not deduplicated.
    """
    outcomes = updates.filter(is_valid_update()).select(
        "loan_id",
        col("changed_at").alias("instant"),
        lit(False).alias("is_score"),
        col("update_id").alias("event_id"),
        "loan_status",
    )
    scores = filter_tiered_scores(feed).select(
        "loan_id",
        col("scored_at").alias("instant"),
        lit(True).alias("is_score"),
        col("score_id").alias("event_id"),
        struct(*columns).alias("score"),
    )
    timeline = outcomes.unionByName(scores, allowMissingColumns=True)
    return (
        with_previous_value(
            timeline, "score", "held", ["loan_id"], ["instant", "is_score", "event_id"]
        )
        .filter(~col("is_score"))
        .withColumnsRenamed({"event_id": "update_id", "instant": "changed_at"})
        .select("update_id", "loan_id", "loan_status", "changed_at", "held.*")
        .distinct()
    )


def backtest_tiers(updates: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare actual and predicted default rates by the tier before each outcome (null if there is no prior score)."""
    probability = col("default_probability")
    return (
        outcomes_with_prior_score(updates, feed, ["risk_tier", "default_probability"])
        .withColumn("is_default", default_flag())
        .withColumn(
            "usable",
            when(is_probability(probability), probability.cast("decimal(8,4)")),
        )
        .groupBy("risk_tier")
        .agg(
            count("*").alias("total_outcomes"),
            F.sum("is_default").alias("total_defaults"),
            percent("sum(is_default)", "count(*)").alias("default_rate_pct"),
            percent("sum(usable)", "count(usable)").alias("avg_default_prob_pct"),
        )
    )


def estimate_rescored_loans(feed: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return the score count and approximate monthly and cumulative distinct loan counts per tier and month.

    The cumulative count merges the monthly HyperLogLog sketches, which avoids recounting each loan for every
    later month. With 14 bits, the standard error is 0.8%.
    """
    scores = filter_tiered_scores(feed).select(
        "score_id", "loan_id", "risk_tier", utc_month("scored_at").alias("month")
    )
    cumulative_window = Window.partitionBy("risk_tier").orderBy("month")
    return (
        scores.distinct()
        .groupBy("risk_tier", "month")
        .agg(
            count("*").alias("total_scores"),
            hll_sketch_agg("loan_id", sketch_bits).alias("sketch"),
        )
        .select(
            "risk_tier",
            "month",
            "total_scores",
            hll_sketch_estimate("sketch").alias("loans_in_month"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "loans_to_date"
            ),
        )
    )
