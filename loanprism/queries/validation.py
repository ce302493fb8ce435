"""Queries that evaluate candidate models on holdout predictions and stored scores against outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanprism.functions.risk import score_columns
from loanprism.models import calibration, comparison, evaluation, thresholds
from loanprism.queries import sql_fragments as sql
from loanprism.sources.tables import read_portfolio, read_table

_USABLE_SQL = f"(SELECT * FROM holdout_predictions WHERE {sql.is_probability('probability')} AND is_default IN (0, 1))"


def _auc_sql(relation: str, group_by: str, score_column: str) -> str:
    """Build SQL for the AUC per group using the rank-sum formula, assigning tied scores their mean rank."""
    return f"""
        SELECT {group_by}, {sql.DEFAULTS} AS defaults, count(*) - defaults AS non_defaults,
               (sum(is_default * twice_rank) - defaults * (defaults + 1))
               / nullif(2 * defaults * non_defaults, 0) AS auc
        FROM (
            SELECT *, 2 * rank() OVER (PARTITION BY {group_by} ORDER BY {score_column})
                      + count(*) OVER (PARTITION BY {group_by}, {score_column}) - 1 AS twice_rank
            FROM {relation})
        GROUP BY {group_by}
    """


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_predictions")


def tier_and_round_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw model outputs to the stored format: a probability rounded to four decimals and a risk tier."""
    return _read_predictions(spark, data_dir).select(
        "loan_id", *evaluation.CANDIDATE_KEYS, *score_columns(col("probability"))
    )


TIER_AND_ROUND_PROBABILITIES_SQL = f"""
    SELECT loan_id, run_id, model_name, {sql.round_probability("probability")} AS default_probability,
           {sql.tier("probability")} AS risk_tier
    FROM holdout_predictions
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each candidate model."""
    return evaluation.roc_auc(_read_predictions(spark, data_dir))


ROC_AUC_SQL = _auc_sql(_USABLE_SQL, "run_id, model_name", "probability")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tight, guaranteed bounds on each candidate's AUC in a single pass, for very large holdout sets."""
    return evaluation.auc_bounds(_read_predictions(spark, data_dir))


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the higher AUC in each training run, preferring boosting on ties."""
    return evaluation.select_model(_read_predictions(spark, data_dir))


SELECT_MODEL_SQL = f"""
    SELECT run_id, max(auc) FILTER (model_name = 'logistic') AS auc_logistic,
           max(auc) FILTER (model_name = 'boosting') AS auc_boosting,
           CASE WHEN auc_boosting >= coalesce(auc_logistic, 0) THEN 'boosting'
                WHEN auc_logistic IS NOT NULL THEN 'logistic' END AS selected_model
    FROM ({ROC_AUC_SQL}) WHERE model_name IN ('logistic', 'boosting') GROUP BY run_id
"""


def auc_difference_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a confidence interval for the AUC difference between each run's two models."""
    return comparison.auc_difference(_read_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's confusion matrix, classifying probabilities above 0.5 as defaults."""
    return thresholds.confusion_counts(_read_predictions(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
    SELECT run_id, model_name,
           count(*) FILTER (is_default = 0 AND probability <= 0.5) AS true_negatives,
           count(*) FILTER (is_default = 0 AND probability > 0.5) AS false_positives,
           count(*) FILTER (is_default = 1 AND probability <= 0.5) AS false_negatives,
           count(*) FILTER (is_default = 1 AND probability > 0.5) AS true_positives
    FROM {_USABLE_SQL} GROUP BY run_id, model_name
"""


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's per-class precision, recall and F1, their macro and weighted averages, and accuracy."""
    return thresholds.classification_report(_read_predictions(spark, data_dir))


CLASS_REPORT_SQL = f"""
    WITH calls AS (
        SELECT *, CAST(probability > 0.5 AS INTEGER) AS predicted, unnest([0, 1]) AS class FROM {_USABLE_SQL}),
    classes AS (
        SELECT run_id, model_name, class, count(*) FILTER (is_default = class) AS n,
               count(*) FILTER (is_default = class AND predicted = class) AS hits,
               coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
               coalesce(hits / nullif(n, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM calls GROUP BY run_id, model_name, class)
    SELECT run_id, model_name, ['No Default', 'Default'][class + 1] AS row_name,
           p AS precision_score, r AS recall_score, f AS f1_score, n AS support
    FROM classes
    UNION ALL
    SELECT run_id, model_name, unnest(['macro avg', 'weighted avg', 'accuracy']),
           unnest([avg(p), sum(p * n) / sum(n), NULL]), unnest([avg(r), sum(r * n) / sum(n), NULL]),
           unnest([avg(f), sum(f * n) / sum(n), sum(hits) / sum(n)]), CAST(sum(n) AS BIGINT)
    FROM classes GROUP BY run_id, model_name
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's full ROC curve, flagging the threshold that maximizes Youden's J (TPR - FPR)."""
    return thresholds.roc_curve(_read_predictions(spark, data_dir))


_THRESHOLDS_SQL = f"""(
    SELECT run_id, model_name, row_number() OVER down AS point, probability AS threshold,
           CAST(sum(sum(is_default)) OVER down AS BIGINT) AS true_positives,
           CAST(sum(sum(1 - is_default)) OVER down AS BIGINT) AS false_positives,
           CAST(sum(sum(is_default)) OVER model AS BIGINT) AS defaults,
           CAST(sum(sum(1 - is_default)) OVER model AS BIGINT) AS non_defaults
    FROM {_USABLE_SQL} GROUP BY run_id, model_name, probability
    WINDOW model AS (PARTITION BY run_id, model_name),
           down AS (PARTITION BY run_id, model_name ORDER BY probability DESC))"""

ROC_CURVE_SQL = f"""
    SELECT * EXCLUDE (defaults, non_defaults), true_positives / defaults AS true_positive_rate,
           false_positives / non_defaults AS false_positive_rate,
           row_number() OVER (
               PARTITION BY run_id, model_name
               ORDER BY true_positives * non_defaults - false_positives * defaults DESC, point) = 1 AS is_widest_gap
    FROM {_THRESHOLDS_SQL} WHERE defaults > 0 AND non_defaults > 0
"""


def cheapest_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum-cost cutoff when a default costs five times as much as rejecting a good applicant."""
    return thresholds.min_cost_cutoff(_read_predictions(spark, data_dir))


CHEAPEST_CUTOFF_SQL = f"""
    WITH options AS (
        SELECT run_id, model_name, threshold AS cutoff, defaults - true_positives AS accepted_defaults,
               false_positives AS refused_good
        FROM {_THRESHOLDS_SQL}
        UNION ALL
        SELECT run_id, model_name, NULL, {sql.DEFAULTS}, 0 FROM {_USABLE_SQL} GROUP BY run_id, model_name),
    at_half AS (
        SELECT run_id, model_name,
               CAST(sum(CASE WHEN probability > 0.5 THEN 1 - is_default ELSE 5 * is_default END) AS BIGINT) AS cost
        FROM {_USABLE_SQL} GROUP BY run_id, model_name)
    SELECT options.*, 5 * accepted_defaults + refused_good AS total_cost, cost AS cost_at_half
    FROM options JOIN at_half USING (run_id, model_name)
    QUALIFY row_number() OVER (PARTITION BY run_id, model_name ORDER BY total_cost, cutoff DESC NULLS FIRST) = 1
"""


def calibration_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate's predicted and observed default rates across ten probability bands."""
    return calibration.calibration_by_band(_read_predictions(spark, data_dir))


CALIBRATION_BY_BAND_SQL = f"""
    SELECT run_id, model_name, CAST(least(floor(10 * probability), 9) AS INTEGER) AS band, count(*) AS total_loans,
           {sql.DEFAULTS} AS total_defaults, avg(probability) AS mean_probability, avg(is_default) AS default_rate,
           avg(pow(probability - is_default, 2)) AS brier_score
    FROM {_USABLE_SQL} GROUP BY run_id, model_name, band
"""


def recalibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate predicted probabilities to observed default rates, preserving the model's ranking."""
    calibrated = calibration.recalibrate(_read_predictions(spark, data_dir))
    return calibrated.select(
        "loan_id", *evaluation.CANDIDATE_KEYS, "probability", "calibrated_probability"
    )


def model_tier_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loan count and exposure that would change tier if one candidate replaced the other."""
    return comparison.tier_swap_matrix(
        _read_predictions(spark, data_dir), read_table(spark, data_dir, "loans")
    )


MODEL_TIER_SWAP_SQL = f"""
    WITH both_tiers AS (
        SELECT run_id, {sql.tier("l.probability")} AS logistic_tier, {sql.tier("b.probability")} AS boosting_tier,
               loan_amount, {sql.IS_DEFAULT} AS is_default
        FROM holdout_predictions l JOIN holdout_predictions b USING (run_id, loan_id) JOIN loans USING (loan_id)
        WHERE l.model_name = 'logistic' AND {sql.is_probability("l.probability")}
          AND b.model_name = 'boosting' AND {sql.is_probability("b.probability")})
    SELECT run_id, logistic_tier, boosting_tier, count(*) AS total_loans, {sql.EXPOSURE} AS total_exposure,
           {sql.DEFAULTS} AS total_defaults, {sql.DEFAULT_RATE} AS default_rate_pct
    FROM both_tiers GROUP BY run_id, logistic_tier, boosting_tier
"""


def stored_score_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stored-score AUC by purpose, employment length and home ownership to find poorly ranked segments."""
    return evaluation.stored_score_auc(*read_portfolio(spark, data_dir))


STORED_SCORE_AUC_BY_SEGMENT_SQL = _auc_sql(
    sql.unpivot(
        f"{sql.SCORED_LOANS} WHERE default_probability BETWEEN 0 AND 1",
        ("purpose", "employment_length", "home_ownership"),
        "dimension",
        "segment",
    ),
    "dimension, segment",
    "default_probability",
)
