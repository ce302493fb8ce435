"""Measure applicant and score drift against stored baselines with the population stability index (PSI).

PSI sums ``(a - b) * ln(a / b)`` over categories, where ``a`` and ``b`` are a category's smoothed
shares in the month and in the baseline. By convention, a value above 0.25 calls for retraining.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    log,
    nvl2,
    transform,
    zeroifnull,
    zip_with,
)

from loanprism import scratch
from loanprism.functions.dates import utc_month
from loanprism.functions.ratios import divergence, smoothed_share
from loanprism.functions.risk import probability_band
from loanprism.operators.decoding import LOAN_SOURCES, decode_categories
from loanprism.operators.feeds import filter_timestamped_scores
from loanprism.operators.monitoring import get_month_end_scores
from loanprism.operators.segments import filter_valid_scores

BANDS = 10


def score_stability(feed: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute the monthly PSI of month-end default probabilities against the stored scores, using ten bands."""
    band = probability_band(col("default_probability"))
    histogram = array([count_if(col("band") == index) for index in range(BANDS)])
    shares = transform(
        "histogram", lambda count: smoothed_share(count, col("total_loans"), lit(BANDS))
    )
    count_aggs = [F.count("*").alias("total_loans"), histogram.alias("histogram")]

    baseline = (
        filter_valid_scores(scores)
        .withColumn("band", band)
        .agg(*count_aggs)
        .select(shares)
    )
    monthly_stats = (
        get_month_end_scores(filter_timestamped_scores(filter_valid_scores(feed)))
        .withColumn("band", band)
        .groupBy("month")
        .agg(
            *count_aggs,
            avg(col("default_probability").cast("double")).alias("mean_probability"),
        )
        .withColumn("baseline", baseline.scalar())
    )
    psi = aggregate(
        zip_with(shares, "baseline", divergence), lit(0.0), lambda acc, term: acc + term
    )
    return monthly_stats.select(
        "month", "total_loans", "mean_probability", psi.alias("stability_index")
    )


def applicant_mix_drift(
    applicants: DataFrame,
    code_book: DataFrame,
    loans: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Compute the monthly PSI of incoming applicants against the loans table for the given categorical columns."""
    source_cols = [LOAN_SOURCES[feature] for feature in features]
    monthly_counts = (
        decode_categories(
            applicants.filter(isnotnull("submitted_at")), code_book, source_cols
        )
        .select(utc_month("submitted_at"), *source_cols)
        .toDF("month", *features)
        .unpivot("month", None, "feature", "category")
        .groupBy("feature", "month", "category")
        .agg(F.count("*").alias("applicants"))
    )
    baseline_groups = loans.unpivot([], list(features), "feature", "category").groupBy(
        "feature", "category"
    )
    return _categorical_psi(
        monthly_counts, scratch.stage(baseline_groups.agg(F.count("*").alias("loans")))
    )


def _categorical_psi(monthly_counts: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute PSI from category counts without cross joining baseline categories and months.

    With smoothed counts ``x`` (month) and ``y`` (baseline) and ``r = ln(x / y)``, PSI equals
    ``sum(x * r) / sum(x) - sum(y * r) / sum(y)``. The four sums are computed once over the baseline as if the
    month were empty, then corrected for the categories present in each month.
    """

    def build_terms(applicant_count, loan_count):
        x, y = applicant_count + 0.5, loan_count + 0.5
        return {"x": x, "y": y, "xr": x * log(x / y), "yr": y * log(x / y)}

    empty_terms = build_terms(lit(0), col("loans"))
    terms = build_terms(col("applicants"), zeroifnull("loans"))
    base_sums = baseline.groupBy("feature").agg(
        *[F.sum(term).alias(f"base_{name}") for name, term in empty_terms.items()]
    )

    renamed_baseline = baseline.toDF("book_feature", "book_category", "loans")
    join_condition = (col("feature") == col("book_feature")) & col(
        "category"
    ).eqNullSafe(col("book_category"))
    corrections = (
        monthly_counts.join(renamed_baseline, join_condition, "left")
        .groupBy("feature", "month")
        .agg(
            F.sum("applicants").alias("total_applicants"),
            *[
                F.sum(terms[name] - nvl2("loans", empty_terms[name], lit(0))).alias(
                    name
                )
                for name in terms
            ],
        )
    )
    totals = {name: col(name) + zeroifnull(f"base_{name}") for name in terms}
    psi = greatest(totals["xr"] / totals["x"] - totals["yr"] / totals["y"], lit(0.0))
    return corrections.join(base_sums, "feature", "left").select(
        "feature", "month", "total_applicants", psi.alias("stability_index")
    )
