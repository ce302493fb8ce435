"""Decision threshold analysis: confusion matrices, classification metrics, ROC curves and misclassification costs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from loanprism import scratch
from loanprism.functions.ratios import exact_product
from loanprism.functions.risk import predicted_class
from loanprism.models.evaluation import (
    CANDIDATE_KEYS,
    cumulative_class_counts,
    filter_valid_predictions,
)
from loanprism.models.features import LABEL

ACCEPTED_DEFAULT_COST = 5
REFUSED_GOOD_COST = 1

_CONFUSION_CELLS = {
    "true_negatives": (0, 0),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_positives": (1, 1),
}
_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = CANDIDATE_KEYS
) -> DataFrame:
    """Compute the confusion matrix per group, predicting default when the probability exceeds 0.5."""
    prediction = predicted_class(col("probability"))
    cells = [
        count_if((col(LABEL) == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in _CONFUSION_CELLS.items()
    ]
    return filter_valid_predictions(predictions).groupBy(*group_cols).agg(*cells)


def _class_metrics(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """Return precision, recall and F1 for one class, treating 0/0 as 0."""
    fractions = [(tp, tp + fp), (tp, tp + fn), (2 * tp, 2 * tp + fp + fn)]
    return [
        zeroifnull(try_divide(numerator, denominator))
        for numerator, denominator in fractions
    ]


def classification_report(
    predictions: DataFrame, group_cols: Sequence[str] = CANDIDATE_KEYS
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""
    true_negatives, false_positives, false_negatives, true_positives = (
        col(name) for name in _CONFUSION_CELLS
    )
    negatives = true_negatives + false_positives
    positives = true_positives + false_negatives
    total = negatives + positives
    neg_metrics = _class_metrics(true_negatives, false_negatives, false_positives)
    pos_metrics = _class_metrics(true_positives, false_positives, false_negatives)
    null_metric = lit(None).cast("double")
    report = {
        "No Default": (neg_metrics, negatives),
        "Default": (pos_metrics, positives),
        "accuracy": (
            [null_metric, null_metric, (true_negatives + true_positives) / total],
            total,
        ),
        "macro avg": ([(n + p) / 2 for n, p in zip(neg_metrics, pos_metrics)], total),
        "weighted avg": (
            [
                (n * negatives + p * positives) / total
                for n, p in zip(neg_metrics, pos_metrics)
            ],
            total,
        ),
    }
    report_rows = [
        struct(
            lit(name).alias("row_name"),
            *map(Column.alias, metrics, _METRIC_COLUMNS),
            support.alias("support"),
        )
        for name, (metrics, support) in report.items()
    ]
    return confusion_counts(predictions, group_cols).select(
        *group_cols, inline(array(report_rows))
    )


def roc_curve(
    predictions: DataFrame, group_cols: Sequence[str] = CANDIDATE_KEYS
) -> DataFrame:
    """Return one ROC point per distinct probability, numbered from the highest, and flag the maximum of TPR - FPR.

    Groups with only one class are omitted.
    """
    defaults = col("defaults_overall")
    non_defaults = col("non_defaults_overall")
    true_positives = col("defaults_so_far")
    false_positives = col("non_defaults_so_far")
    points = cumulative_class_counts(predictions, group_cols).filter(
        (defaults > 0) & (non_defaults > 0)
    )
    curve = scratch.stage(
        points.select(
            *group_cols,
            col("points_so_far").alias("point"),
            col("probability").alias("threshold"),
            true_positives.alias("true_positives"),
            false_positives.alias("false_positives"),
            (true_positives / defaults).alias("true_positive_rate"),
            (false_positives / non_defaults).alias("false_positive_rate"),
            (
                exact_product(true_positives, non_defaults)
                - exact_product(false_positives, defaults)
            ).alias("gap"),
        )
    )
    best_points = curve.groupBy(*group_cols).agg(
        max_by("point", struct("gap", -col("point"))).alias("widest")
    )
    joined = curve.join(scratch.stage(best_points), list(group_cols))
    return joined.withColumn("is_widest_gap", col("point") == col("widest")).drop(
        "gap", "widest"
    )


def min_cost_cutoff(
    predictions: DataFrame,
    group_cols: Sequence[str] = CANDIDATE_KEYS,
    accepted_default_cost: int = ACCEPTED_DEFAULT_COST,
    refused_good_cost: int = REFUSED_GOOD_COST,
) -> DataFrame:
    """Return the inclusive rejection cutoff with the lowest misclassification cost, and the cost of rejecting above 0.5.

    A null cutoff means accepting all applicants. Ties go to the cutoff with the fewest rejections.
    """

    def build_candidate(
        cutoff: Column, accepted_defaults: Column, refused_good: Column, point: Column
    ) -> Column:
        return struct(
            (
                accepted_default_cost * accepted_defaults
                + refused_good_cost * refused_good
            ).alias("total_cost"),
            point.alias("point"),
            cutoff.alias("cutoff"),
            accepted_defaults.alias("accepted_defaults"),
            refused_good.alias("refused_good"),
        )

    false_negatives = col("defaults_overall") - col("defaults_so_far")
    candidate = build_candidate(
        col("probability"),
        false_negatives,
        col("non_defaults_so_far"),
        col("points_so_far"),
    )
    zero = lit(0).cast("long")
    accept_all = build_candidate(
        lit(None).cast("double"), F.sum("defaults"), zero, zero
    )
    cost_at_half = when(
        predicted_class(col("probability")) == 1,
        refused_good_cost * col("non_defaults"),
    ).otherwise(accepted_default_cost * col("defaults"))
    return (
        cumulative_class_counts(predictions, group_cols)
        .groupBy(*group_cols)
        .agg(
            least(F.min(candidate), accept_all).alias("best"),
            F.sum(cost_at_half).alias("cost_at_half"),
        )
        .select(*group_cols, "best.*", "cost_at_half")
        .select(
            *group_cols,
            "cutoff",
            "accepted_defaults",
            "refused_good",
            "total_cost",
            "cost_at_half",
        )
    )
