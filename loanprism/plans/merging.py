"""Jobs that incrementally merge scores and status updates into the loan book."""

from pyspark.sql import DataFrame

from loanprism import scratch
from loanprism.book import LoanBook
from loanprism.operators import feeds
from loanprism.sources.store import Change

ORPHAN_SCORES_TABLE = "orphan_scores"
REJECTED_UPDATES_TABLE = "rejected_updates"


def upsert_scores(book: LoanBook, feed: DataFrame) -> DataFrame:
    """Upsert scores, keeping only the latest per loan, and return them with their ``change`` column.

    Scores for unknown loans are quarantined.
    """
    with book.change() as txn:
        return apply_scores(txn, feed)


def apply_scores(txn: Change, feed: DataFrame) -> DataFrame:
    """Upsert scores within an existing transaction. See ``upsert_scores``.

    Scores and loan ids are shuffled once to find both the latest scores and the orphans.
    """
    stored_scores = txn.read("risk_scores")
    scores_by_loan = scratch.stage(
        feeds.aggregate_scores_by_loan(stored_scores, feed, txn.read("loans"))
    )
    txn.replace(
        ORPHAN_SCORES_TABLE, feeds.orphan_scores(stored_scores, feed, scores_by_loan)
    )
    return txn.replace(
        "risk_scores", feeds.get_latest_scores(scores_by_loan), ["change"]
    )


def merge_status_updates(book: LoanBook, updates: DataFrame) -> DataFrame:
    """Apply each loan's latest valid status update, and return every loan's status and audit columns.

    Scores and all other columns are unchanged. Invalid updates and those for unknown loans are quarantined.
    """
    with book.change() as txn:
        return apply_outcomes(txn, updates)


def apply_outcomes(txn: Change, updates: DataFrame) -> DataFrame:
    """Merge status updates within an existing transaction. See ``merge_status_updates``."""
    loans = txn.read("loans")
    txn.replace(REJECTED_UPDATES_TABLE, feeds.rejected_updates(loans, updates))
    merged = txn.replace(
        "loans", feeds.apply_status_updates(loans, updates), feeds.STATUS_AUDIT_COLUMNS
    )
    return merged.select("loan_id", "loan_status", *feeds.STATUS_AUDIT_COLUMNS)
