"""Exact ranking metrics for default predictions, computed for any number of models at once.

The input has ``probability`` and ``is_default`` columns; ``groups`` names the columns that identify each
model. Rows are first aggregated into class counts per distinct probability, which collapses ties of
any size. The counts are then sorted per block to avoid a single-partition sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from loanprism import scratch
from loanprism.functions.measures import sum_columns
from loanprism.functions.ratios import exact_product, fraction_digits
from loanprism.functions.risk import is_probability
from loanprism.models.classifiers import BOOSTING, LOGISTIC
from loanprism.models.features import LABEL
from loanprism.operators.kpis import compute_scored_totals
from loanprism.operators.ordering import (
    BLOCK_COL,
    with_running_totals,
    fit_block_bucketizer,
)
from loanprism.operators.segments import filter_valid_scores

CANDIDATE_KEYS = ("run_id", "model_name")
CLASS_COUNTS = ("defaults", "non_defaults")
AUC_DIMENSIONS = ("purpose", "employment_length", "home_ownership")


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows with a valid probability and a known label."""
    return predictions.filter(
        is_probability(col("probability")) & col(LABEL).isin(0, 1)
    )


def filter_latest_run(predictions: DataFrame) -> DataFrame:
    return predictions.filter(
        col("run_id") == lit(predictions.agg(F.max("run_id")).first()[0])
    )


def count_classes_by_probability(
    predictions: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Count defaults and non-defaults per distinct probability, weighted by the ``weight`` column if present."""
    weight = col("weight") if "weight" in predictions.columns else lit(1)
    label = col(LABEL)
    counts = [
        F.sum(weight * label).alias("defaults"),
        F.sum(weight * (1 - label)).alias("non_defaults"),
    ]
    return predictions.groupBy(*groups, "probability").agg(*counts)


def _blocked_class_counts(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    valid_df = filter_valid_predictions(predictions)
    return fit_block_bucketizer(valid_df, "probability").transform(
        count_classes_by_probability(valid_df, groups)
    )


def cumulative_class_counts(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return class counts with running totals of both classes and of ``points``, by descending probability."""
    class_counts = _blocked_class_counts(predictions, groups).withColumn(
        "points", lit(1)
    )
    return with_running_totals(
        class_counts, [*CLASS_COUNTS, "points"], groups, "probability", descending=True
    )


def _auc_from_counts(
    class_counts: DataFrame, groups: Sequence[str], *order_cols: str
) -> DataFrame:
    """Aggregate class counts to one row per group with its ``auc``; list ``order_cols`` from coarse to fine.

    ``half_wins`` is twice the Mann-Whitney U statistic: 2 per concordant pair and 1 per tie. Adjacent probability
    ranges are merged one sort level at a time, by summing their statistics and adding the cross-range pairs.
    """
    defaults, non_defaults = (col(name) for name in CLASS_COUNTS)
    ranges = class_counts.withColumn("half_wins", exact_product(defaults, non_defaults))
    for level in reversed(range(len(order_cols))):
        keys = [*groups, *order_cols[:level]]
        non_defaults_below = (
            F.sum(non_defaults).over(
                Window.partitionBy(keys).orderBy(order_cols[level])
            )
            - non_defaults
        )
        ranges = (
            ranges.withColumn(
                "half_wins",
                col("half_wins") + exact_product(defaults, 2 * non_defaults_below),
            )
            .groupBy(keys)
            .agg(*sum_columns(*CLASS_COUNTS, "half_wins"))
        )
    return ranges.withColumn(
        "half_pairs", exact_product(defaults, 2 * non_defaults)
    ).withColumn(
        "auc",
        try_divide(col("half_wins").cast("double"), col("half_pairs").cast("double")),
    )


def _exact_auc_stats(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    return _auc_from_counts(
        _blocked_class_counts(predictions, groups), groups, BLOCK_COL, "probability"
    )


def roc_auc(
    predictions: DataFrame, groups: Sequence[str] = CANDIDATE_KEYS
) -> DataFrame:
    """Compute the exact ROC AUC per group, counting ties as half; null if either class is missing."""
    return _exact_auc_stats(predictions, groups).select(*groups, *CLASS_COUNTS, "auc")


def select_model(
    predictions: DataFrame, runs: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Return both AUCs and the better model per run. Exact ties go to boosting, and a null AUC is never selected."""
    model_name = col("model_name")
    auc_stats = _exact_auc_stats(
        predictions.filter(model_name.isin(LOGISTIC, BOOSTING)), [*runs, "model_name"]
    )
    sort_key = when(
        isnotnull("auc"),
        struct(fraction_digits("half_wins", "half_pairs"), model_name == BOOSTING),
    )
    return auc_stats.groupBy(*runs).agg(
        *[
            F.max(when(model_name == model, col("auc"))).alias(f"auc_{model}")
            for model in (LOGISTIC, BOOSTING)
        ],
        max_by(model_name, sort_key).alias("selected_model"),
    )


def stored_score_auc(
    loans: DataFrame, scores: DataFrame, dimensions: Sequence[str] = AUC_DIMENSIONS
) -> DataFrame:
    """Compute the AUC of the stored scores for each segment of the loan columns in ``dimensions``.

    Scores have four decimal places, so a segment has at most 10,001 distinct values and needs no blocks.
    """
    class_counts = (
        compute_scored_totals(
            loans, filter_valid_scores(scores), ["default_probability"]
        )
        .unpivot(
            ["default_probability", "loan_rows", "default_rows"],
            list(dimensions),
            "dimension",
            "segment",
        )
        .groupBy("dimension", "segment", "default_probability")
        .agg(
            F.sum("default_rows").alias("defaults"),
            F.sum(col("loan_rows") - col("default_rows")).alias("non_defaults"),
        )
    )
    groups = ["dimension", "segment"]
    return _auc_from_counts(class_counts, groups, "default_probability").select(
        *groups, *CLASS_COUNTS, "auc"
    )


def auc_bounds(
    predictions: DataFrame,
    groups: Sequence[str] = CANDIDATE_KEYS,
    max_gap: float = 0.005,
    num_bins: int = 4_096,
) -> DataFrame:
    """Compute lower and upper AUC bounds at most ``max_gap`` apart, usually in one pass that shuffles only aggregates.

    Classes are counted in ``num_bins`` fixed histogram bins, which are narrower near 0. Only pairs within a bin
    have an unknown order, unless the bin holds a single value. Falls back to the exact AUC for any model whose
    probabilities are concentrated in so few bins that the gap exceeds ``max_gap``.
    """
    probability = col("probability")
    label = col(LABEL)
    counts = (
        filter_valid_predictions(predictions)
        .groupBy(*groups, floor(sqrt(probability) * num_bins).alias("cell"))
        .agg(
            F.sum(label).alias("defaults"),
            F.sum(1 - label).alias("non_defaults"),
            (F.min(probability) == F.max(probability)).cast("int").alias("is_tie"),
        )
    )
    defaults = col("defaults")
    non_defaults = col("non_defaults")
    is_tie = col("is_tie")
    non_defaults_below = (
        F.sum(non_defaults).over(Window.partitionBy(*groups).orderBy("cell"))
        - non_defaults
    )

    def compute_bound(within_bin_weight: Column) -> Column:
        numerator = F.sum(
            exact_product(defaults, 2 * col("below") + within_bin_weight * non_defaults)
        )
        denominator = exact_product(F.sum(defaults), 2 * F.sum(non_defaults))
        return try_divide(numerator.cast("double"), denominator.cast("double"))

    bound_cols = [
        compute_bound(is_tie).alias("auc_low"),
        compute_bound(2 - is_tie).alias("auc_high"),
    ]
    bounds = scratch.stage(
        counts.withColumn("below", non_defaults_below)
        .groupBy(*groups)
        .agg(*sum_columns(*CLASS_COUNTS), *bound_cols)
    )
    exceeds_max_gap = coalesce(col("auc_high") - col("auc_low") > max_gap, lit(False))
    if bounds.filter(exceeds_max_gap).isEmpty():
        return bounds
    fallback_df = (
        predictions.join(bounds.filter(exceeds_max_gap), list(groups), "left_semi")
        if groups
        else predictions
    )
    return bounds.filter(~exceeds_max_gap).union(
        roc_auc(fallback_df, groups).select("*", "auc")
    )
