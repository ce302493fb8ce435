"""Datasets for the visuals on the overview and deep-dive report pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, grouping, least, lit, try_divide

from loanprism.functions.measures import (
    SCORE_TOTALS,
    TOTALS,
    measure_columns,
    sum_columns,
)
from loanprism.operators.kpis import OVERVIEW_MEASURES, compute_scored_totals
from loanprism.operators.segments import DIMENSIONS

SLICER_FLAGS = {
    "risk_tier": "tier_set",
    "purpose": "purpose_set",
    "home_ownership": "housing_set",
}


def build_overview_aggregates(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate totals by tier, purpose and employment length as the input to every overview visual."""
    return (
        compute_scored_totals(loans, scores, DIMENSIONS)
        .groupBy(*DIMENSIONS)
        .agg(*sum_columns(*TOTALS))
    )


def _unpivot_metrics(df: DataFrame) -> DataFrame:
    """Unpivot every column except ``segment`` into (segment, metric, value) rows."""
    metrics = [col(name).cast("double") for name in df.columns if name != "segment"]
    return df.select("segment", *metrics).unpivot("segment", None, "metric", "value")


def kpi_cards(totals: DataFrame) -> DataFrame:
    return _unpivot_metrics(
        totals.agg(
            lit(None).cast("string").alias("segment"),
            *measure_columns(*OVERVIEW_MEASURES)
        )
    )


def tier_share(totals: DataFrame) -> DataFrame:
    """Compute each tier's percentage of total loans and total exposure."""

    def percent_of_total(column_name: str) -> Column:
        grand_total = totals.agg(F.sum(column_name).cast("double")).scalar()
        return try_divide(100 * col(column_name).cast("double"), grand_total)

    tiers = totals.groupBy(col("risk_tier").alias("segment")).agg(
        *sum_columns("loan_rows", "amount_sum")
    )
    shares = [
        percent_of_total("loan_rows").alias("loan_share_pct"),
        percent_of_total("amount_sum").alias("exposure_share_pct"),
    ]
    return _unpivot_metrics(tiers.select("segment", *shares))


def segment_rates(totals: DataFrame, dimension: str) -> DataFrame:
    return _unpivot_metrics(
        totals.groupBy(col(dimension).alias("segment")).agg(
            *measure_columns("default_rate_pct")
        )
    )


def credit_history_chart(detail: DataFrame) -> DataFrame:
    """Compute the mean default probability per credit history, with each slicer unset or set to a single value.

    Applicants are pre-aggregated, so the cube expands only those totals into the eight slicer combinations.
    """
    totals = [expr(expression).alias(name) for name, expression in SCORE_TOTALS.items()]
    flags = [
        (grouping(slicer) == 0).alias(flag) for slicer, flag in SLICER_FLAGS.items()
    ]
    measures = ["total_loans", "avg_default_prob_pct"]
    keys = [*SLICER_FLAGS, "credit_history"]
    return (
        detail.groupBy(keys)
        .agg(*totals)
        .cube(keys)
        .agg(
            *flags,
            grouping("credit_history").alias("all_histories"),
            *measure_columns(*measures)
        )
        .filter(col("all_histories") == 0)
        .select(*SLICER_FLAGS.values(), *keys, *measures)
    )


def slicer_values(chart: DataFrame) -> DataFrame:
    """Return the distinct values of each slicer with their loan counts."""
    return (
        chart.filter(least(*SLICER_FLAGS.values()))
        .unpivot("total_loans", list(SLICER_FLAGS), "slicer", "value")
        .groupBy("slicer", "value")
        .agg(*sum_columns("total_loans"))
    )
