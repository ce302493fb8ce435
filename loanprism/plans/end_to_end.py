"""End-to-end pipeline from raw applicant lines to published KPI views."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Row

from loanprism.book import LoanBook
from loanprism.models.training import FitFunction
from loanprism.plans.ingest import LOAD_MARKER, SCORED_MARKER, ingest_lines
from loanprism.plans.reporting import publish_checked_views
from loanprism.plans.scoring import train_and_score


def ingest_score_and_publish(
    book: LoanBook,
    read_lines: Callable[[], DataFrame],
    code_book: DataFrame,
    load_name: str,
    namespace: str,
    candidates: Mapping[str, FitFunction] | None = None,
) -> list[Row]:
    """Ingest, train and score, publish the views, and return each view's validation result.

    Stages share state only through the book, which commits progress markers with its tables. Rerunning with
    the same ``load_name`` resumes at the first incomplete stage, without rereading lines that are already
    loaded. A new name starts a new load.
    """
    if book.marks.get(LOAD_MARKER) != load_name:
        ingest_lines(book, read_lines(), code_book, load_name)
    if not book.marks[SCORED_MARKER]:
        train_and_score(book, candidates)
    return publish_checked_views(book, namespace)
