"""Incremental refresh of a loan book from one batch."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from loanprism.book import LoanBook
from loanprism.operators.profiling import verify_load
from loanprism.operators.score_checks import verify_scores
from loanprism.plans import ingest, merging, scoring
from loanprism.plans.ingest import REFRESH_STAGES_MARKER, LoadError
from loanprism.plans.reporting import publish_checked_views
from loanprism.sources.store import Change

log = logging.getLogger(__name__)

# Audit tables for the latest refresh: the loans it appended, and the source (feed or model) of each score it wrote.
NEW_LOANS_TABLE = "refresh_new_loans"
SCORE_SOURCES_TABLE = "refresh_score_sources"


@dataclass(frozen=True)
class RefreshBatch:
    """Inputs for one refresh. ``name`` is the idempotency key that distinguishes a rerun from a new batch."""

    name: str
    status_updates: DataFrame
    score_feed: DataFrame
    applicants: DataFrame


def refresh_book(
    book: LoanBook,
    batch: RefreshBatch,
    code_book: DataFrame,
    scorecard: DataFrame,
    namespace: str,
    scored_at: datetime | None = None,
) -> None:
    """Merge status updates and scores, append applicants, score unscored loans, and publish the views.

    The merges run first, so records for unknown loans never match a new loan appended under the same id.
    Each stage is committed atomically with its progress marker, so rerunning a batch resumes at the first
    incomplete stage and never appends an applicant twice.
    """

    def merge_outcomes(txn: Change) -> None:
        count_before = txn.read("loans").count()
        if merging.apply_outcomes(txn, batch.status_updates).count() != count_before:
            raise LoadError(
                f"merging the outcomes changed the number of loans from {count_before}"
            )

    def merge_scores(txn: Change) -> None:
        upserted = merging.apply_scores(txn, batch.score_feed).filter(
            col("change") != "kept"
        )
        txn.replace(
            SCORE_SOURCES_TABLE,
            upserted.select("loan_id", lit("feed").alias("score_source")),
        )

    def append_applicants(txn: Change) -> None:
        txn.replace(
            NEW_LOANS_TABLE,
            ingest.add_loans(txn, batch.applicants, code_book).select("loan_id"),
        )

    def score_unscored(txn: Change) -> None:
        new_scores, unscorable_count = scoring.add_missing_scores(
            txn, scorecard, scored_at
        )
        txn.append(
            SCORE_SOURCES_TABLE,
            new_scores.select("loan_id", lit("model").alias("score_source")),
        )
        _verify_score_counts(
            txn.read("loans"), txn.read("risk_scores"), unscorable_count
        )

    _run_pending_stages(
        book,
        batch.name,
        [merge_outcomes, merge_scores, append_applicants, score_unscored],
    )
    publish_checked_views(book, namespace)


def get_refreshed_loans(book: LoanBook) -> DataFrame:
    """Return every loan with its score, the score's source, and whether the latest refresh appended the loan."""
    stored_scores = book.risk_scores.withColumn("was_scored", lit("stored"))
    return (
        book.loans.join(
            book.read(NEW_LOANS_TABLE).withColumn("appended", lit(True)),
            "loan_id",
            "left",
        )
        .join(stored_scores, "loan_id", "left")
        .join(book.read(SCORE_SOURCES_TABLE), "loan_id", "left")
        .select(
            "loan_id",
            isnotnull("appended").alias("is_new"),
            *(
                "loan_amount",
                "purpose",
                "loan_status",
                "default_probability",
                "risk_tier",
                "scored_at",
            ),
            coalesce("score_source", "was_scored", lit("none")).alias("score_source"),
        )
    )


def _run_pending_stages(
    book: LoanBook, batch_name: str, stages: list[Callable[[Change], None]]
) -> None:
    progress = book.marks.get(REFRESH_STAGES_MARKER, {})
    for stage_index in range(progress.get(batch_name, 0), len(stages)):
        with book.change() as txn:
            stages[stage_index](txn)
            txn.marks[REFRESH_STAGES_MARKER] = progress | {batch_name: stage_index + 1}


def _verify_score_counts(
    loans: DataFrame, scores: DataFrame, unscorable_count: int
) -> None:
    load_stats = verify_load(loans).first()
    tier_stats = verify_scores(loans, scores).collect()
    log.info(
        "load check: %s; score check: %s",
        load_stats.asDict(),
        [tier.asDict() for tier in tier_stats],
    )
    scored_count = sum(tier.total_loans for tier in tier_stats)
    if scored_count + unscorable_count != load_stats.total_loans:
        raise LoadError(
            f"{load_stats.total_loans} loans pair with {scored_count} scores, and {unscorable_count} cannot be scored"
        )
