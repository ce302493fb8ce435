"""Streaming jobs for incoming applicants: ingestion, scoring and daily metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from loanprism.book import LoanBook
from loanprism.functions.risk import risk_tier, round_probability
from loanprism.models.features import applicant_features
from loanprism.models.scorecard import apply_scorecard
from loanprism.operators.decoding import conform_loans, decode
from loanprism.operators.parsing import (
    is_well_formed,
    parse_lines,
    with_rejection_reason,
)
from loanprism.operators.profiling import daily_intake
from loanprism.plans.ingest import STREAMED_MARKER, LoadError
from loanprism.sources.store import Change, TableStore
from loanprism.streaming.sink import append_rows, start_stream

STREAM_QUARANTINE = "rejected_stream_lines"
APPLICANT_SCORES = "applicant_scores"
DAILY_INTAKE = "daily_intake"


def load_lines(
    lines: DataFrame, code_book: DataFrame, book: LoanBook, every: str | None = None
) -> StreamingQuery:
    """Append a loan for each well-formed incoming line and quarantine malformed lines.

    No shuffle is needed. ``member_id`` stays null because a gapless sequence would depend on batch boundaries.
    ``line_id`` is used as the ``loan_id`` and could collide with loans from another source. The stream therefore
    fails without committing if the book contains such loans, either at startup or after a later reload or append.
    """

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        if not change.marks.get(STREAMED_MARKER) and not (
            book.loans.isEmpty() and book.risk_scores.isEmpty()
        ):
            raise LoadError(
                f"{book.root} holds loans or scores from another source; stream into an empty book"
            )
        change.marks[STREAMED_MARKER] = True
        append_rows(
            change,
            "loans",
            conform_loans(decode(parse_lines(batch_df), code_book), col("line_id")),
        )
        append_rows(
            change,
            STREAM_QUARANTINE,
            with_rejection_reason(batch_df.filter(~is_well_formed())),
        )

    return start_stream(lines, book, "load_lines", process_batch, every)


def score_applicants(
    applicants: DataFrame,
    code_book: DataFrame,
    scorecard: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Append each applicant's default probability and risk tier; both are null if a numeric feature is missing."""
    probability = col("probability")
    scores = apply_scorecard(
        applicant_features(applicants, code_book), scorecard
    ).select(
        "applicant_id",
        round_probability(probability).alias("default_probability"),
        when(probability.isNotNull(), risk_tier(probability)).alias("risk_tier"),
    )

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        append_rows(change, APPLICANT_SCORES, batch_df)

    return start_stream(scores, store, APPLICANT_SCORES, process_batch, every)


def track_daily_intake(
    applicants: DataFrame,
    code_book: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the table of daily intake metrics.

    The state holds only one row per day, so no watermark is needed and late data is never dropped.
    """
    df = daily_intake(applicants, code_book)
    return start_stream(
        df,
        store,
        DAILY_INTAKE,
        lambda batch_df, change: change.replace(DAILY_INTAKE, batch_df),
        every,
        "complete",
    )
