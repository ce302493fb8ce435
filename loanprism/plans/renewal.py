"""Champion/challenger retraining: a challenger replaces the approved scorecard only with a higher holdout AUC."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loanprism import scratch
from loanprism.book import LoanBook
from loanprism.functions.risk import default_flag, risk_tier
from loanprism.models.evaluation import roc_auc
from loanprism.models.features import LABEL, LOAN_FEATURES
from loanprism.models.scorecard import apply_scorecard, fit_scorecard
from loanprism.models.splitting import stratified_split
from loanprism.operators.feeds import apply_status_updates
from loanprism.plans.scoring import build_scores, replace_scores

log = logging.getLogger(__name__)

APPROVED_MODEL_TABLE = "saved_model"
CHALLENGER_MODEL_TABLE = "challenger_model"
COMPARISON_TABLE = "renewal_predictions"
_RETRAIN_MARKER = "renewal"

_MODEL_ROLES = ("champion", "challenger")


def retrain_scorecard(
    book: LoanBook, updates: DataFrame, name: str, scored_at: datetime | None = None
) -> DataFrame:
    """Refit the book's approved scorecard on corrected outcomes, and rescore the loans with the better model.

    The challenger is fitted on a stratified 80% of the loans with complete features and promoted only if its AUC on
    the other 20% is strictly higher. It is saved either way, with both AUCs and the decision on each row. The loans
    table is unchanged. All writes are committed atomically, and rerunning with the same ``name`` is a no-op.

    Return each training and holdout loan with both models' probabilities.
    """
    if book.marks.get(_RETRAIN_MARKER) == name:
        return book.read(COMPARISON_TABLE)
    if book.read(APPROVED_MODEL_TABLE).isEmpty():
        raise ValueError(f"{book.root} has no approved scorecard to challenge")

    corrected = apply_status_updates(
        book.loans.filter(LOAN_FEATURES.is_complete()), updates
    )
    labelled = corrected.select(
        "loan_id", "loan_status", default_flag().alias(LABEL), *LOAN_FEATURES.names
    )
    dataset = stratified_split(scratch.stage(labelled))
    challenger = scratch.stage(fit_scorecard(dataset.filter(~col("is_test"))))
    for role, scorecard in zip(
        _MODEL_ROLES, (book.read(APPROVED_MODEL_TABLE), challenger)
    ):
        dataset = apply_scorecard(dataset, scorecard).withColumnRenamed(
            "probability", f"probability_{role}"
        )

    probability_cols = [f"probability_{role}" for role in _MODEL_ROLES]
    holdout = dataset.filter("is_test").unpivot(
        LABEL, probability_cols, "model", "probability"
    )
    aucs = dict(roc_auc(holdout, ["model"]).select("model", "auc").collect())
    champion_auc, challenger_auc = map(aucs.get, probability_cols)
    is_promoted = (
        challenger_auc is not None
        and champion_auc is not None
        and challenger_auc > champion_auc
    )
    log.info(
        "hold-out AUC %s against the champion's %s; promoted: %s",
        challenger_auc,
        champion_auc,
        is_promoted,
    )

    decision_cols = {
        "auc_champion": lit(champion_auc).cast("double"),
        "auc_challenger": lit(challenger_auc).cast("double"),
        "is_promoted": lit(is_promoted),
    }
    selected_probability = col(
        "probability_challenger" if is_promoted else "probability_champion"
    )
    predictions = dataset.select(
        "loan_id", LABEL, "is_test", *probability_cols
    ).withColumns(decision_cols)
    with book.change() as txn:
        comparison = txn.replace(
            COMPARISON_TABLE,
            predictions.withColumn("risk_tier", risk_tier(selected_probability)),
        )
        txn.replace(CHALLENGER_MODEL_TABLE, challenger.withColumns(decision_cols))
        if is_promoted:
            txn.replace(APPROVED_MODEL_TABLE, challenger)
        replace_scores(
            txn,
            build_scores(
                comparison.withColumn("probability", selected_probability), scored_at
            ),
        )
        txn.marks[_RETRAIN_MARKER] = name
    return comparison
