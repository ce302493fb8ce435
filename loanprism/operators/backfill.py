"""Backfill month-end snapshots of the scored portfolio."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lead, lit

from loanprism import scratch
from loanprism.functions.dates import utc_month
from loanprism.functions.measures import (
    TOTALS,
    measure_columns,
    sum_columns,
    with_loan_totals,
)
from loanprism.operators.feeds import (
    union_scores,
    is_valid_update,
    score_event,
    status_event,
    filter_timestamped_scores,
)
from loanprism.operators.kpis import RISK_MEASURES


def month_end_history(
    loans: DataFrame, scores: DataFrame, feed: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the month-end tier summary for every UTC month in which a portfolio loan had a score or status event.

    Each loan is counted once per month from its first timestamped score, using its score and status as of month end.
    To avoid a row per loan per month, totals are aggregated by validity interval before being exploded into months.
    """
    interval_totals = scratch.stage(
        _with_totals(
            _build_validity_intervals(scores, feed, updates).join(loans, "loan_id")
        )
        .groupBy(
            "since", "until", isnotnull("score").alias("is_scored"), "score.risk_tier"
        )
        .agg(*sum_columns(*TOTALS))
    )
    # Safe to collect: at most one row per calendar month.
    months = lit(
        [month for (month,) in interval_totals.select("since").distinct().collect()]
    ).cast("array<date>")
    valid_from = col("since")
    valid_to = col("until")
    active_months = F.filter(
        months,
        lambda month: (month >= valid_from) & (valid_to.isNull() | (month < valid_to)),
    )
    grouped = (
        interval_totals.filter("is_scored")
        .withColumn("month", explode(active_months))
        .groupBy("month", "risk_tier")
    )
    return grouped.agg(
        *measure_columns("total_loans", "total_exposure", *RISK_MEASURES)
    )


def _build_validity_intervals(
    scores: DataFrame, feed: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each loan's ``score`` and ``outcome``, valid from one event month (``since``) to the next (``until``).

    Events are partially aggregated before the shuffle, so a heavily skewed loan reduces to one row per month.
    """
    score_events = filter_timestamped_scores(union_scores(scores, feed)).select(
        "loan_id", utc_month("scored_at").alias("since"), score_event().alias("score")
    )
    status_events = updates.filter(is_valid_update()).select(
        "loan_id",
        utc_month("changed_at").alias("since"),
        status_event().alias("outcome"),
    )
    loan_window = Window.partitionBy("loan_id").orderBy("since")
    return (
        score_events.unionByName(status_events, allowMissingColumns=True)
        .groupBy("loan_id", "since")
        .agg(F.max("score").alias("score"), F.max("outcome").alias("outcome"))
        .withColumns(
            {name: F.max(name).over(loan_window) for name in ("score", "outcome")}
        )
        .withColumn("until", lead("since").over(loan_window))
    )


def _with_totals(intervals: DataFrame) -> DataFrame:
    probability = col("score.default_probability")
    with_status = intervals.withColumn(
        "loan_status", coalesce("outcome.loan_status", "loan_status")
    )
    return with_loan_totals(with_status).withColumns(
        {
            "probability_rows": probability.isNotNull().cast("long"),
            "probability_sum": probability.cast("decimal(8,4)"),
        }
    )
