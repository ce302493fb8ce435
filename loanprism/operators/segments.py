"""Comparisons between the segments of the scored portfolio."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    grouping,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from loanprism.functions.measures import measure_column, measure_columns, sum_columns
from loanprism.functions.ratios import decile
from loanprism.functions.risk import is_probability
from loanprism.operators.kpis import join_loans_to_scores, compute_scored_totals
from loanprism.operators.ordering import with_row_number

DIMENSIONS = ("risk_tier", "purpose", "employment_length")
AMOUNT_PERCENTS = (5, 25, 50, 75, 95, 99)


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the score rows with a valid probability, excluding failed and missing scores."""
    return scores.filter(is_probability(col("default_probability")))


def get_latest_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid score per loan.

    Ties are broken by probability, then tier name, both descending with nulls last.
    """
    score = struct("scored_at", "default_probability", "risk_tier")
    return (
        filter_valid_scores(scores)
        .groupBy("loan_id")
        .agg(F.max(score).alias("score"))
        .select("loan_id", "score.*")
    )


def with_latest_score(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner join loans to their latest valid score. Both sides grow with the book, so neither is broadcast."""
    return loans.hint("merge").join(get_latest_valid_scores(scores), "loan_id")


def _segment_rates(
    loans: DataFrame, scores: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the loan count and default rate per segment, using a single join for all dimensions."""
    return (
        compute_scored_totals(loans, scores, dimensions)
        .unpivot(
            ["loan_rows", "default_rows"], list(dimensions), "dimension", "segment"
        )
        .groupBy("dimension", "segment")
        .agg(*measure_columns("total_loans", "default_rate_pct"))
    )


def rank_segments(
    loans: DataFrame, scores: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Rank each dimension's segments by descending default rate, breaking ties by name with nulls last."""
    order_by = [desc("default_rate_pct"), asc_nulls_last("segment")]
    # Purpose can be free text, so segment cardinality is unbounded.
    ranked = with_row_number(
        _segment_rates(loans, scores, dimensions),
        "place",
        order_by,
        group_by=["dimension"],
    )
    return ranked.select(
        "dimension",
        "segment",
        col("place").cast("int"),
        "total_loans",
        "default_rate_pct",
    )


def segment_contrast(
    loans: DataFrame, scores: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return each dimension's riskiest and safest non-null segments and the ratio of their default rates."""
    rate = col("default_rate_pct")
    return (
        _segment_rates(loans, scores, dimensions)
        .filter(col("segment").isNotNull())
        .groupBy("dimension")
        .agg(
            min_by("segment", struct(-rate, "segment")).alias("riskiest_segment"),
            F.max(rate).alias("riskiest_rate_pct"),
            min_by("segment", struct(rate, "segment")).alias("safest_segment"),
            F.min(rate).alias("safest_rate_pct"),
            try_divide(F.max(rate).cast("double"), F.min(rate).cast("double")).alias(
                "rate_ratio"
            ),
        )
    )


def expected_vs_actual(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Compare expected and actual default counts and amounts by purpose and tier, with subtotals."""
    keys = ["purpose", "risk_tier"]
    totals = [
        "loan_rows",
        "amount_rows",
        "amount_sum",
        "probability_sum",
        "default_rows",
        "defaulted_amount_sum",
    ]
    aggregates = (
        compute_scored_totals(
            loans.filter(isnotnull("loan_amount")), filter_valid_scores(scores), keys
        )
        .groupBy(keys)
        .agg(
            *sum_columns(*totals),
            F.sum(col("probability_sum") * col("loan_amount")).alias("expected_sum"),
        )
    )
    level = when(grouping("purpose") == 1, "total").when(
        grouping("risk_tier") == 1, "purpose"
    )
    metrics = aggregates.rollup(keys).agg(
        level.otherwise("cell").alias("level"),
        *measure_columns("total_loans", "total_exposure"),
        F.sum("probability_sum").cast("decimal(18,4)").alias("expected_defaults"),
        F.sum("expected_sum").cast("decimal(28,6)").alias("expected_defaulted_amount"),
        measure_column("total_defaults").alias("actual_defaults"),
        measure_column("total_defaulted_amount").alias("actual_defaulted_amount"),
    )
    return metrics.select("level", *metrics.drop("level").columns)


def decile_gains(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute the cumulative share of defaults captured and the lift per decile, starting from the riskiest.

    Equal probabilities share a decile. The windows run over the distinct four-decimal probabilities, of
    which there are at most 10,001.
    """
    probability_col = "default_probability"
    totals_by_score = (
        compute_scored_totals(loans, filter_valid_scores(scores), [probability_col])
        .groupBy(probability_col)
        .agg(*sum_columns("loan_rows", "default_rows"))
    )
    global_window = Window.partitionBy()
    riskier_count = F.sum("loan_rows").over(
        global_window.orderBy(desc(probability_col))
    ) - col("loan_rows")
    deciles = (
        totals_by_score.withColumns(
            {
                "riskier": riskier_count,
                "all_loans": F.sum("loan_rows").over(global_window),
            }
        )
        .groupBy(decile("riskier", "all_loans").alias("decile"))
        .agg(
            *measure_columns("total_loans", "total_defaults"),
            F.min(probability_col).alias("min_probability"),
            F.max(probability_col).alias("max_probability"),
        )
    )
    all_defaults = F.sum("total_defaults").over(global_window)
    overall_rate = all_defaults / F.sum("total_loans").over(global_window)
    return deciles.withColumns(
        {
            "captured_share": try_divide(
                F.sum("total_defaults").over(global_window.orderBy("decile")),
                all_defaults,
            ),
            "lift": try_divide(
                col("total_defaults") / col("total_loans"), overall_rate
            ),
        }
    )


def amount_quantiles(
    loans: DataFrame,
    scores: DataFrame,
    percents: Sequence[int] = AMOUNT_PERCENTS,
    accuracy: int = 4_000,
) -> DataFrame:
    """Compute approximate loan amount quantiles per tier, with a relative rank error of at most 1/``accuracy``."""
    quantiles = percentile_approx(
        "loan_amount", [percent / 100 for percent in percents], accuracy
    )
    return (
        join_loans_to_scores(loans.filter(isnotnull("loan_amount")), scores)
        .groupBy("risk_tier")
        .agg(
            count("*").alias("total_loans"),
            map_from_arrays(lit(list(percents)), quantiles).alias("amounts"),
        )
        .select(
            "risk_tier",
            "total_loans",
            explode("amounts").alias("percent", "loan_amount"),
        )
        .select("risk_tier", "percent", "total_loans", "loan_amount")
    )
