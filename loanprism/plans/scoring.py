"""Jobs that compute risk scores for the stored loans. None of them modifies the loans table."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, count_if, lit

from loanprism import scratch
from loanprism.book import LoanBook
from loanprism.functions.risk import score_columns
from loanprism.models.features import LABEL, LOAN_FEATURES
from loanprism.models.scorecard import apply_scorecard
from loanprism.models.training import FitFunction, TrainingResult, train
from loanprism.operators.kpis import find_unscored_loans
from loanprism.operators.score_checks import tier_distribution, verify_scores
from loanprism.plans.ingest import SCORED_MARKER, LoadError
from loanprism.sources.store import Change

log = logging.getLogger(__name__)

UNSCORABLE = "unscorable_loans"


@dataclass(frozen=True)
class ScoringReport:
    """Scores read back from storage, with loan counts and predicted vs. actual defaults per risk tier."""

    scores: DataFrame = field(repr=False)
    unscorable_loans: int
    tier_counts: dict[str, int]
    tier_check: list[Row]


def build_scores(
    predictions: DataFrame, scored_at: datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build ``risk_scores`` rows from each loan's unrounded ``probability``, all with the same timestamp."""
    scored_at_col = lit(scored_at or datetime.now(UTC)).alias("scored_at")
    return predictions.select(
        "loan_id", *score_columns(col("probability")), scored_at_col, *keep
    )


def _find_unscorable_loans(loans: DataFrame) -> DataFrame:
    return loans.filter(~LOAN_FEATURES.is_complete()).select(
        "loan_id", *LOAN_FEATURES.numeric
    )


def replace_scores(
    change: Change, scores: DataFrame, audit: Sequence[str] = ()
) -> ScoringReport:
    """Overwrite all scores, failing before commit unless the score count matches the number of scorable loans."""
    loans = change.read("loans")
    stored_scores = change.replace("risk_scores", scores, audit)
    report = ScoringReport(
        scores=stored_scores,
        unscorable_loans=change.replace(
            UNSCORABLE, _find_unscorable_loans(loans)
        ).count(),
        tier_counts={
            row.risk_tier: row.total_scores
            for row in tier_distribution(stored_scores).collect()
        },
        tier_check=verify_scores(loans, stored_scores).collect(),
    )
    log.info("%s", report)
    actual = sum(row.total_loans for row in report.tier_check)
    expected = loans.count() - report.unscorable_loans
    if actual != expected:
        raise LoadError(
            f"{expected} complete loans pair with {actual} scores; is every loan_id unique?"
        )
    change.marks[SCORED_MARKER] = True
    return report


def train_and_score(
    book: LoanBook,
    candidates: Mapping[str, FitFunction] | None = None,
    scored_at: datetime | None = None,
) -> tuple[TrainingResult, ScoringReport]:
    """Train the candidate models on the stored loans and overwrite all scores using the best model.

    The best model is not refitted and also scores its own training rows; ``is_test`` in the report's scores
    flags the holdout set. Loans with missing numeric features are quarantined. Each candidate's holdout
    predictions are appended to the book under a new ``run_id``, so the run can be analysed without retraining.
    """
    training = train(book.loans, candidates)
    is_test = col("is_test")
    split_stats = training.rows.agg(
        100 * avg(LABEL), count_if(~is_test), count_if(is_test)
    ).first()
    log.info("default rate %.1f%%; %d training rows and %d test rows", *split_stats)
    scores = build_scores(training.predictions(), scored_at, keep=["is_test"])
    with book.change() as change:
        change.append(
            "holdout_predictions",
            training.held_out.withColumn("run_id", lit(change.version)),
        )
        return training, replace_scores(change, scores, audit=["is_test"])


def rescore(
    book: LoanBook, scorecard: DataFrame, scored_at: datetime | None = None
) -> ScoringReport:
    """Overwrite all scores using an approved scorecard, without training."""
    predictions = apply_scorecard(
        book.loans.filter(LOAN_FEATURES.is_complete()), scorecard
    )
    with book.change() as change:
        return replace_scores(change, build_scores(predictions, scored_at))


def score_unscored(
    book: LoanBook, scorecard: DataFrame, scored_at: datetime | None = None
) -> tuple[DataFrame, int]:
    """Score only the loans with no score row. Return the new scores and the number of loans still unscored."""
    with book.change() as change:
        return add_missing_scores(change, scorecard, scored_at)


def add_missing_scores(
    change: Change, scorecard: DataFrame, scored_at: datetime | None
) -> tuple[DataFrame, int]:
    """Append scores for unscored loans within an existing transaction. See ``score_unscored``."""
    unscored_loans = find_unscored_loans(
        change.read("loans"), change.read("risk_scores")
    )
    staged_loans = scratch.stage(unscored_loans.select("loan_id", *LOAN_FEATURES.names))
    predictions = apply_scorecard(
        staged_loans.filter(LOAN_FEATURES.is_complete()), scorecard
    )
    new_scores = change.append("risk_scores", build_scores(predictions, scored_at))
    unscorable_count = _find_unscorable_loans(staged_loans).count()
    log.info("%d loans stay unscored because they lack a number", unscorable_count)
    return new_scores, unscorable_count
