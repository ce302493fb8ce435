"""Train candidate models and evaluate them on a hold-out set of loans."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from loanprism import scratch
from loanprism.functions.risk import predicted_class
from loanprism.models.classifiers import (
    BOOSTING,
    LOGISTIC,
    BoostingSettings,
    fit_boosting,
    fit_logistic,
    fit_concurrently,
    predict,
)
from loanprism.models.evaluation import select_model
from loanprism.models.features import LABEL, assemble_features, fit_encoders
from loanprism.models.risk_model import RiskModel
from loanprism.models.splitting import SEED, stratified_split
from loanprism.models.thresholds import classification_report

log = logging.getLogger(__name__)

FitFunction = Callable[[DataFrame], PipelineModel]


def standard_candidates(
    boosting: BoostingSettings = BoostingSettings(),
) -> dict[str, FitFunction]:
    return {LOGISTIC: fit_logistic, BOOSTING: partial(fit_boosting, settings=boosting)}


def prepare_training_data(loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return encoders fitted on all loans and a narrow, staged feature table of the loans with complete features."""
    encoders = fit_encoders(loans)
    return encoders, scratch.stage(
        assemble_features(loans, encoders).filter("is_complete").drop("is_complete")
    )


@dataclass(frozen=True)
class TrainingResult:
    """Candidate models fitted on the same 80% training split, with their metrics on the 20% hold-out set.

    ``held_out`` contains every candidate's hold-out probabilities. The same hold-out set is used for model
    selection and evaluation, so the selected model's AUC is slightly optimistic.
    """

    encoders: DataFrame
    rows: DataFrame
    models: Mapping[str, PipelineModel]
    held_out: DataFrame
    aucs: Mapping[str, float | None]
    class_reports: list[Row]
    winner: str

    def predictions(self) -> DataFrame:
        """Return the selected model's probability and predicted class for all rows, including training rows."""
        predicted = predict(self.models[self.winner], self.rows)
        return predicted.withColumn("prediction", predicted_class(col("probability")))

    def risk_model(self) -> RiskModel:
        """Return the selected model with its encoders, ready to be saved."""
        return RiskModel(self.encoders, self.models[self.winner])


def train(
    loans: DataFrame,
    candidates: Mapping[str, FitFunction] | None = None,
    seed: int = SEED,
) -> TrainingResult:
    """Fit 'logistic', 'boosting' or (by default) both, and select by hold-out AUC. Ties go to boosting."""
    candidates = candidates or standard_candidates()
    encoders, features = prepare_training_data(loans)
    split_df = stratified_split(features, seed=seed)
    fit_tasks = {
        name: partial(fit, split_df.filter(~col("is_test")))
        for name, fit in candidates.items()
    }
    models = fit_concurrently(loans.sparkSession, fit_tasks)

    model_predictions = [
        predict(model, split_df.filter("is_test")).select(
            "loan_id", lit(name).alias("model_name"), "probability", LABEL
        )
        for name, model in models.items()
    ]
    held_out = scratch.stage(reduce(DataFrame.unionByName, model_predictions))
    selection = select_model(held_out, runs=()).first()
    aucs = {name: selection[f"auc_{name}"] for name in models}
    reports = classification_report(held_out, ["model_name"]).collect()
    # AUC is undefined for a single-class hold-out set, so treat that as a tie.
    best_model_name = selection.selected_model or (
        BOOSTING if BOOSTING in models else LOGISTIC
    )

    for row in reports:
        log.info("hold-out report: %s", row.asDict())
    for name, auc in aucs.items():
        log.info(
            "hold-out ROC-AUC of %s: %s",
            name,
            "undefined" if auc is None else f"{auc:.4f}",
        )
    log.info("selected %s", best_model_name)
    return TrainingResult(
        encoders, split_df, models, held_out, aucs, reports, best_model_name
    )
