"""Paired comparison of the two candidate models on the loans scored by both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from loanprism import scratch
from loanprism.functions.measures import measure_columns, with_loan_totals
from loanprism.functions.risk import is_probability, risk_tier
from loanprism.models.classifiers import BOOSTING, LOGISTIC
from loanprism.models.evaluation import (
    cumulative_class_counts,
    filter_valid_predictions,
)
from loanprism.models.features import LABEL
from loanprism.operators.skew import get_hot_key_threshold

MODELS = (LOGISTIC, BOOSTING)

# Normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96


def _pivot_by_model(predictions: DataFrame, *extra_keys: str) -> DataFrame:
    """Pivot to one row per run and loan scored by both models, with a probability column named after each model."""
    model_name = col("model_name")
    return (
        predictions.filter(
            model_name.isin(*MODELS) & is_probability(col("probability"))
        )
        .groupBy("run_id", "loan_id", *extra_keys)
        .agg(
            *[
                F.max(when(model_name == model, col("probability"))).alias(model)
                for model in MODELS
            ]
        )
        .dropna(subset=list(MODELS))
    )


def tier_swap_matrix(predictions: DataFrame, loans: DataFrame) -> DataFrame:
    """Aggregate loans, exposure and defaults by run and combination of the two models' risk tiers."""
    return (
        with_loan_totals(_pivot_by_model(predictions).join(loans, "loan_id"))
        .groupBy(
            "run_id",
            *[risk_tier(col(model)).alias(f"{model}_tier") for model in MODELS],
        )
        .agg(
            *measure_columns(
                "total_loans", "total_exposure", "total_defaults", "default_rate_pct"
            )
        )
    )


def _placements(paired: DataFrame) -> DataFrame:
    """Compute unnormalised DeLong placement values per model, class and probability.

    Each correctly ranked loan of the opposite class counts as 2, and each tie as 1.
    """
    unpivoted = paired.unpivot(
        ["run_id", LABEL], list(MODELS), "model_name", "probability"
    )
    non_defaults_below = col("non_defaults_overall") - col("non_defaults_so_far")
    return cumulative_class_counts(unpivoted, ["run_id", "model_name"]).select(
        "run_id",
        "model_name",
        "probability",
        (col("defaults") + col("non_defaults")).alias("tied"),
        array(
            2 * col("defaults_so_far") - col("defaults"),
            2 * non_defaults_below + col("non_defaults"),
        ).alias("by_class"),
    )


def _with_placement(
    pairs: DataFrame, placements: DataFrame, model: str, hot_key_threshold: float
) -> DataFrame:
    """Add ``<model>_placement`` to the distinct probability pairs.

    To avoid skew, hot keys (probabilities shared by more than ``hot_key_threshold`` loans) use a broadcast join.
    In the main join, their rows get salted negative keys that match nothing and spread across partitions.
    """
    model_placements = placements.filter(col("model_name") == model)
    hot_placements = (
        model_placements.filter(col("tied") > hot_key_threshold)
        .select("run_id", "probability", "by_class")
        .toDF("run_id", model, "hot")
    )
    salted_key = -1 - F.abs(F.hash(*MODELS).cast("double"))
    return (
        pairs.join(broadcast(hot_placements), ["run_id", model], "left")
        .withColumn(
            "probability", when(isnull("hot"), col(model)).otherwise(salted_key)
        )
        .join(model_placements, ["run_id", "probability"], "left")
        .select(
            *pairs.columns,
            coalesce("hot", "by_class")[col(LABEL)].alias(f"{model}_placement"),
        )
    )


def auc_difference(predictions: DataFrame, min_class_size: int = 10) -> DataFrame:
    """Compute boosting AUC minus logistic AUC per run, with its standard error and 95% confidence interval.

    The standard error follows DeLong, DeLong and Clarke-Pearson (1988). A loan's placement value is the fraction
    of the opposite class that a model ranks correctly against it. The variance is derived from the per-loan
    differences between the two models' placements, without resampling or enumerating pairs of loans.
    """
    paired = scratch.stage(
        _pivot_by_model(filter_valid_predictions(predictions), LABEL).drop("loan_id")
    )
    placements = scratch.stage(_placements(paired))

    pair_counts = paired.groupBy("run_id", LABEL, *MODELS).agg(
        count("*").alias("loans")
    )
    hot_key_threshold = get_hot_key_threshold(paired.sparkSession, paired.count())
    for model in MODELS:
        pair_counts = _with_placement(pair_counts, placements, model, hot_key_threshold)
    placement_diff = col(f"{BOOSTING}_placement") - col(f"{LOGISTIC}_placement")

    def compute_moments(label: int):
        weight = when(col(LABEL) == label, col("loans"))
        size = F.sum(weight)
        mean = F.sum(weight * placement_diff.cast("double")) / size
        variance = try_divide(
            F.sum(weight * placement_diff**2) - size * mean**2, size - 1
        )
        return size, mean, greatest(variance, lit(0.0))

    neg_count, _, neg_variance = compute_moments(0)
    pos_count, pos_mean, pos_variance = compute_moments(1)
    difference = pos_mean / (2 * neg_count)
    std_error = sqrt(
        pos_variance / (2 * neg_count) ** 2 / pos_count
        + neg_variance / (2 * pos_count) ** 2 / neg_count
    )
    return (
        pair_counts.groupBy("run_id")
        .agg(
            least(zeroifnull(neg_count), zeroifnull(pos_count)).alias("smaller_class"),
            (neg_count + pos_count).alias("total_loans"),
            difference.alias("auc_difference"),
            std_error.alias("standard_error"),
            (difference - Z_95 * std_error).alias("interval_low"),
            (difference + Z_95 * std_error).alias("interval_high"),
        )
        .filter(col("smaller_class") >= min_class_size)
        .drop("smaller_class")
    )
