"""Applicant-level drill-down queries and slicer filters."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    row_number,
)

from loanprism import scratch
from loanprism.operators.kpis import applicant_detail, segment_kpis, view
from loanprism.operators.segments import filter_valid_scores


@dataclass(frozen=True)
class Slicers:
    """Allowed values per column. A row must match every active slicer; ``None`` disables a slicer."""

    risk_tier: Sequence[str] | None = None
    purpose: Sequence[str] | None = None
    home_ownership: Sequence[str] | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` by the active slicers, skipping any whose column is missing."""
        for column, values in asdict(self).items():
            if values is not None and column in df.columns:
                df = df.filter(col(column).isin(list(values)))
        return df


def filter_applicants(
    loans: DataFrame, scores: DataFrame, slicers: Slicers
) -> DataFrame:
    return slicers.apply(applicant_detail(loans, scores))


def probability_by_credit_history(
    loans: DataFrame, scores: DataFrame, slicers: Slicers
) -> DataFrame:
    """Compute the mean default probability by credit history for applicants matching the slicers."""
    measures = ["total_loans", "avg_default_prob_pct"]
    by_history = segment_kpis(
        slicers.apply(loans), slicers.apply(scores), ["sub_grade"], measures
    )
    return by_history.withColumnRenamed("sub_grade", "credit_history")


def top_risk_applicants(
    loans: DataFrame, scores: DataFrame, top_n: int = 10, overfetch: int = 90
) -> DataFrame:
    """Return the ``top_n`` scored applicants by default probability; a loan scored twice may appear twice.

    Ranking depends only on the scores, so the top ``top_n + overfetch`` are selected without a shuffle and joined
    to the loans. Falls back to joining the full tables if too few of them have a matching loan.
    """
    sort_order = [
        desc_nulls_last("default_probability"),
        asc("loan_id"),
        desc_nulls_last("scored_at"),
        asc_nulls_last("risk_tier"),
    ]
    top_scores = scratch.stage(scores.orderBy(sort_order).limit(top_n + overfetch))
    matched = view("vw_applicant_detail", loans, top_scores)
    top_df = (
        (matched if matched.count() >= top_n else applicant_detail(loans, scores))
        .orderBy(sort_order)
        .limit(top_n)
    )
    return top_df.select(
        row_number().over(Window.orderBy(sort_order)).alias("place"), "*"
    )


def top_risk_per_purpose(
    loans: DataFrame, scores: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` loans per purpose by maximum default probability; ties go to the lower id.

    Spark pushes the ``row_number`` limit below the shuffle, so each task shuffles at most ``top_n`` rows
    per purpose, regardless of skew.
    """
    max_scores = (
        filter_valid_scores(scores)
        .groupBy("loan_id")
        .agg(F.max("default_probability").alias("default_probability"))
    )
    purpose_window = Window.partitionBy("purpose").orderBy(
        desc("default_probability"), "loan_id"
    )
    return (
        loans.hint("merge")
        .join(max_scores, "loan_id")
        .withColumn("place", row_number().over(purpose_window))
        .filter(col("place") <= top_n)
        .select(
            "purpose",
            "place",
            "loan_id",
            "default_probability",
            "loan_amount",
            "loan_status",
        )
    )
