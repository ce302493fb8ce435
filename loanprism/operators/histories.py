"""Per-loan history of risk tier changes and reported outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    struct,
    unix_micros,
    when,
)

from loanprism import scratch
from loanprism.functions.dates import MICROS_PER_DAY, utc_month
from loanprism.functions.ratios import percent
from loanprism.functions.risk import CHARGED_OFF, FULLY_PAID, HIGH
from loanprism.operators.feeds import (
    is_valid_update,
    status_event,
    filter_tiered_scores,
)
from loanprism.operators.monitoring import outcomes_with_prior_score
from loanprism.operators.ordering import with_previous_value

# Lower bounds of the buckets used to report warning lead times.
WARNING_DAYS = (0, 7, 30, 90)


def detect_tier_changes(feed: DataFrame) -> DataFrame:
    """Return each loan's first score and every score that changes its tier, with the ``previous_tier``.

    Duplicate rows sort next to each other, so a duplicate never counts as a change.
    """
    scores = filter_tiered_scores(feed).select(
        "loan_id", "score_id", "scored_at", "risk_tier"
    )
    lagged = with_previous_value(
        scores, "risk_tier", "previous_tier", ["loan_id"], ["scored_at", "score_id"]
    )
    return scratch.stage(
        lagged.filter(~col("risk_tier").eqNullSafe(col("previous_tier")))
    )


def build_tier_intervals(feed: DataFrame) -> DataFrame:
    """Return one row per continuous interval a loan spent in a tier. ``valid_to`` is null for the current one."""
    latest_first = [desc("scored_at"), desc("score_id")]
    intervals = with_previous_value(
        detect_tier_changes(feed), "scored_at", "valid_to", ["loan_id"], latest_first
    )
    return intervals.select(
        "loan_id",
        "score_id",
        "previous_tier",
        "risk_tier",
        col("scored_at").alias("valid_from"),
        "valid_to",
    )


def compute_warning_lead_times(updates: DataFrame, feed: DataFrame) -> DataFrame:
    """Count defaulted loans by their tier before the first default and, for High, by time spent in that tier.

    ``warned_days`` is the lower bound of a ``WARNING_DAYS`` bucket. Loans without a prior score are grouped
    under a null tier.
    """
    first_defaults = (
        updates.filter(is_valid_update() & (col("loan_status") == CHARGED_OFF))
        .groupBy("loan_id")
        .agg(F.min(status_event()).alias("first"))
        .select("loan_id", "first.*")
    )
    defaults = outcomes_with_prior_score(
        scratch.stage(first_defaults),
        detect_tier_changes(feed),
        ["risk_tier", "scored_at"],
    )
    lead_time_micros = unix_micros("changed_at") - unix_micros("scored_at")
    bucket = greatest(
        *[
            when(lead_time_micros >= days * MICROS_PER_DAY, days)
            for days in WARNING_DAYS
        ]
    )
    return (
        defaults.groupBy(
            "risk_tier", when(col("risk_tier") == HIGH, bucket).alias("warned_days")
        )
        .agg(count("*").alias("defaulted_loans"))
        .withColumn(
            "share",
            col("defaulted_loans")
            / F.sum("defaulted_loans").over(Window.partitionBy()),
        )
    )


def count_outcome_reversals(updates: DataFrame) -> DataFrame:
    """Count the valid updates per month that reverse the loan's previous update, in either direction."""
    valid = updates.filter(is_valid_update()).withColumn(
        "step", struct("update_id", "loan_status")
    )
    lagged = with_previous_value(
        valid, "step", "previous", ["loan_id"], ["changed_at", "update_id"]
    )
    status = col("loan_status")
    is_reversal = status != col("previous.loan_status")
    return (
        lagged.filter(~col("update_id").eqNullSafe(col("previous.update_id")))
        .groupBy(utc_month("changed_at").alias("month"))
        .agg(
            count("*").alias("total_updates"),
            count_if(is_reversal & (status == FULLY_PAID)).alias("cures"),
            count_if(is_reversal & (status == CHARGED_OFF)).alias("relapses"),
        )
        .withColumn("reversal_rate_pct", percent("cures + relapses", "total_updates"))
    )
