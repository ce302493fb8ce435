"""Kaplan-Meier default curves for monthly cohorts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    product,
    struct,
    timestamp_micros,
    unix_micros,
)

from loanprism import scratch
from loanprism.functions.dates import MICROS_PER_DAY, utc_month
from loanprism.functions.risk import default_flag
from loanprism.operators.feeds import is_valid_update, filter_tiered_scores
from loanprism.operators.skew import join_one_to_many


def default_curves(feed: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the cumulative default rate by age in days for each cohort (month and tier of the first score).

    Each loan is observed from its first score to its first subsequent outcome. Loans without an outcome are
    right-censored at the latest timestamp in either table. The windows run over aggregated data, with one row
    per cohort and day.
    """
    cohort_window = Window.partitionBy("cohort_month", "risk_tier")
    survival_rate = 1 - col("total_defaults") / col("loans_at_risk")
    return (
        _loan_survival_times(
            filter_tiered_scores(feed), updates.filter(is_valid_update())
        )
        .groupBy("cohort_month", "risk_tier", "age_days")
        .agg(count("*").alias("leaving"), F.sum("is_default").alias("total_defaults"))
        .select(
            "cohort_month",
            "risk_tier",
            "age_days",
            F.sum("leaving")
            .over(cohort_window.orderBy(desc("age_days")))
            .alias("loans_at_risk"),
            "total_defaults",
        )
        .withColumn(
            "cumulative_default_rate",
            1 - product(survival_rate).over(cohort_window.orderBy("age_days")),
        )
    )


def _earliest_value(timestamp_col: str, event_id_col: str, value_col: str) -> Column:
    """Return a struct with the earliest row's ``value_col`` and timestamp (``micros``). Ties go to the highest id."""
    return F.min(
        struct(
            unix_micros(timestamp_col).alias("micros"),
            bitwise_not(event_id_col),
            value_col,
        )
    )


def _loan_survival_times(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    event_times = scores.select("scored_at").union(outcomes.select("changed_at"))
    censoring_time = lit(event_times.agg(unix_micros(F.max("scored_at"))).first()[0])
    first_score = _earliest_value("scored_at", "score_id", "risk_tier")
    first_scores = scratch.stage(
        scores.groupBy("loan_id").agg(first_score.alias("entry"))
    )
    first_outcomes = (
        join_one_to_many(first_scores, outcomes, "loan_id")
        .filter(unix_micros("changed_at") > col("entry.micros"))
        .groupBy("loan_id")
        .agg(_earliest_value("changed_at", "update_id", "loan_status").alias("exit"))
    )
    observations = first_scores.join(first_outcomes, "loan_id", "left").select(
        timestamp_micros("entry.micros").alias("entered_at"),
        "entry.risk_tier",
        "exit.loan_status",
        (coalesce("exit.micros", censoring_time) - col("entry.micros")).alias("age"),
    )
    return observations.select(
        utc_month("entered_at").alias("cohort_month"),
        "risk_tier",
        expr(f"CAST(age DIV {MICROS_PER_DAY} AS INT)").alias("age_days"),
        default_flag().alias("is_default"),
    )
