"""Queries for preparing features and for training and evaluating the default prediction models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from loanprism import scratch
from loanprism.functions.risk import default_flag
from loanprism.models import classifiers, experiments, features, scorecard, splitting
from loanprism.models.classifiers import BOOSTING, LOGISTIC, SingleClassError
from loanprism.models.risk_model import RiskModel
from loanprism.models.training import standard_candidates, train, prepare_training_data
from loanprism.plans import end_to_end, renewal, scoring
from loanprism.queries import sql_fragments as sql
from loanprism.queries.workspace import (
    create_scratch_book,
    create_scratch_store,
    unique_name,
)
from loanprism.sources.literals import literal_table
from loanprism.sources.tables import read_table, read_tables


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label encoding and loan count for each category of the five categorical features."""
    return features.fit_encoders(read_table(spark, data_dir, "loans"))


ENCODE_LABELS_SQL = f"""
    SELECT feature, coalesce(value, 'None') AS category,
           CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS code,
           count(*) AS total_loans
    FROM {sql.unpivot("loans", sql.TEXT_FEATURES, "feature", "value")} GROUP BY feature, category
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input for each loan: eight numeric feature values and the default label."""
    loans = read_table(spark, data_dir, "loans")
    return features.assemble_features(loans, features.fit_encoders(loans))


_CODES_SQL = ", ".join(
    f"CAST(dense_rank() OVER (ORDER BY coalesce(loans.{name}, 'None')) - 1 AS INTEGER) AS {name}"
    for name in sql.TEXT_FEATURES
)
ASSEMBLE_FEATURES_SQL = f"""
    SELECT loan_id, {_CODES_SQL}, installment, open_accounts, loan_amount,
           {sql.IS_DEFAULT} AS is_default, {sql.IS_COMPLETE} AS is_complete
    FROM loans
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of all loans, stratified by the default label."""
    labelled = read_table(spark, data_dir, "loans").select(
        "loan_id", default_flag().alias(features.LABEL)
    )
    return splitting.stratified_split(labelled)


def _fit_single_model(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    training = train(
        read_table(spark, data_dir, "loans"),
        {model_name: standard_candidates()[model_name]},
    )
    test_auc = lit(training.aucs[model_name]).cast("double").alias("test_auc")
    return training.predictions().select(
        "loan_id", features.LABEL, "is_test", "probability", "prediction", test_auc
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression on 80% of the loans and return predictions for both splits."""
    return _fit_single_model(spark, data_dir, LOGISTIC)


def fit_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees on 80% of the loans and return predictions for both splits."""
    return _fit_single_model(spark, data_dir, BOOSTING)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on all loans and return its coefficients, or no rows if there is only one class."""
    _, training_df = prepare_training_data(read_table(spark, data_dir, "loans"))
    try:
        weights = classifiers.logistic_weights(classifiers.fit_logistic(training_df))
    except SingleClassError:
        weights = {}
    return literal_table(
        spark, weights.items(), StructType.fromDDL("feature string, weight double")
    )


def fit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new scorecard on all loans for approval, with one interpretable weight per category."""
    return scorecard.fit_scorecard(read_table(spark, data_dir, "loans"))


def retrain_and_promote_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run champion/challenger retraining on a copy of the loan book and return both scorecards' predictions."""
    book = create_scratch_book(spark, data_dir, "loans", "risk_scores", "saved_model")
    return renewal.retrain_scorecard(
        book, read_table(spark, data_dir, "status_updates"), name=data_dir
    )


def boosting_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the eight features by their importance in the boosting model."""
    return experiments.feature_importance(read_table(spark, data_dir, "loans"))


def train_and_score_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on a copy of the loans and return the stored scores, best model name and model AUCs."""
    training, report = scoring.train_and_score(
        create_scratch_book(spark, data_dir, "loans")
    )
    return report.scores.select(
        "loan_id",
        "is_test",
        "default_probability",
        "risk_tier",
        lit(training.winner).alias("model_name"),
        *[
            lit(auc).cast("double").alias(f"auc_{name}")
            for name, auc in training.aucs.items()
        ],
    )


def ingest_score_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on a new loan book and return defaults and predictions by purpose."""
    book = create_scratch_book(spark, data_dir)
    lines, code_book = read_tables(spark, data_dir, "applicant_lines", "code_book")
    end_to_end.ingest_score_and_publish(
        book, lambda: lines, code_book, load_name=data_dir, namespace=unique_name()
    )
    return book.view("vw_default_by_purpose")


def score_new_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model on the loan book, save it, and score the applicants with the reloaded model."""
    encoders, training_df = prepare_training_data(read_table(spark, data_dir, "loans"))
    model_dir = scratch.create_folder(spark, "model")
    RiskModel(encoders, classifiers.fit_logistic(training_df)).save(model_dir)
    return RiskModel.load(spark, model_dir).score_applicants(
        *read_tables(spark, data_dir, "applicants", "code_book")
    )


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two classifiers with 3-fold cross-validation, to avoid depending on a single split."""
    return experiments.cross_validate(read_table(spark, data_dir, "loans"))


def tune_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether fewer or shallower trees rank defaults as well as the baseline of 200 trees of depth 4."""
    return experiments.tune_boosting(
        read_table(spark, data_dir, "loans"), create_scratch_store(spark)
    )


def fit_wider_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether additional features, such as duration and savings, improve on the baseline model."""
    return experiments.compare_feature_sets(
        *read_tables(spark, data_dir, "applicants", "code_book")
    )
