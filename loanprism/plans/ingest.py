"""Jobs that ingest applicants into the loans table."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loanprism.book import LoanBook
from loanprism.operators.decoding import DECODED_FIELDS, conform_loans, decode
from loanprism.operators.ordering import with_row_number_by_id, fit_block_bucketizer
from loanprism.operators.parsing import (
    get_accepted_lines,
    number_and_validate_lines,
    rejected_lines,
    get_rejected_lines,
)
from loanprism.operators.profiling import (
    missing_counts,
    profile_aggregates,
    verify_load,
)
from loanprism.sources.store import Change, TableStore

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "rejected_lines"

# Progress markers in the loan book: the name of the last full load and whether it has been scored, whether all
# loans came from the stream, and the batches and refreshes applied since that load.
LOAD_MARKER = "load"
SCORED_MARKER = "load_is_scored"
STREAMED_MARKER = "loans_are_streamed"
_APPENDED_MARKER = "appended_batches"
REFRESH_STAGES_MARKER = "refresh_stages"


class LoadError(RuntimeError):
    """Raised when the written data does not reconcile with the input."""


@dataclass(frozen=True)
class LoadReport:
    """The input applicants' profile and validation metrics for the resulting loans."""

    profile: dict[str, Any]
    missing_values: dict[str, int]
    stored: dict[str, Any]
    rejected_lines: int = 0


def _replace_loans(
    txn: Change,
    decoded: DataFrame,
    id_column: str,
    input_count: int,
    rejected_count: int = 0,
) -> LoadReport:
    """Overwrite the loans table from the ``decoded`` applicants and clear the existing scores.

    Profile metrics are observed during the write, so the applicants are parsed and decoded only once.
    """
    metrics = [*profile_aggregates(), missing_counts(DECODED_FIELDS).alias("missing")]
    observation = Observation()
    observed = decoded.select(id_column, "member_id", *DECODED_FIELDS).observe(
        observation, *metrics
    )
    txn.empty("risk_scores")
    load_stats = verify_load(
        txn.replace("loans", conform_loans(observed, col(id_column)))
    ).first()
    if load_stats.total_loans + rejected_count != input_count:
        raise LoadError(
            f"{input_count} records gave {load_stats.total_loans} stored loans and {rejected_count} rejects"
        )

    profile = dict(observation.get)
    # A task retried after executor loss can be double-counted in the observed metrics.
    if profile.get("total_rows") != load_stats.total_loans:
        profile = decoded.agg(*metrics).first().asDict()
    null_counts = profile.pop("missing")
    report = LoadReport(profile, null_counts, load_stats.asDict(), rejected_count)
    log.info("%s", report)
    return report


@contextmanager
def full_load(book: LoanBook, name: str | None) -> Iterator[Change]:
    """Open a transaction for a full reload, resetting the book's load and scoring markers."""
    with book.change() as txn:
        txn.marks |= {LOAD_MARKER: name, SCORED_MARKER: False, STREAMED_MARKER: False}
        txn.marks |= {_APPENDED_MARKER: [], REFRESH_STAGES_MARKER: {}}
        yield txn


def ingest_lines(
    book: LoanBook,
    lines: DataFrame,
    code_book: DataFrame,
    load_name: str | None = None,
    allow_empty: bool = False,
) -> LoadReport:
    """Reload the book from raw applicant lines, quarantining malformed ones.

    A line's id becomes its ``loan_id``, and ``member_id`` numbers the accepted lines in file order. Input with
    no accepted lines raises ``LoadError`` rather than clearing a populated book, unless ``allow_empty`` is set.
    """
    validated = number_and_validate_lines(lines)
    with full_load(book, load_name) as txn:
        input_count = lines.count()
        rejected_count = txn.replace(
            QUARANTINE_TABLE, get_rejected_lines(validated)
        ).count()
        if (
            input_count == rejected_count
            and not allow_empty
            and not book.loans.isEmpty()
        ):
            raise LoadError(
                f"none of the {input_count} lines can be loaded, so the book is left as it is"
            )
        return _replace_loans(
            txn,
            decode(get_accepted_lines(validated), code_book),
            "line_id",
            input_count,
            rejected_count,
        )


def quarantine_lines(store: TableStore, lines: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with the rejected lines and return it."""
    with store.change() as txn:
        return txn.replace(QUARANTINE_TABLE, rejected_lines(lines))


def _decode_in_id_order(applicants: DataFrame, code_book: DataFrame) -> DataFrame:
    bucketed = fit_block_bucketizer(applicants, "applicant_id").transform(
        applicants.drop("submitted_at")
    )
    return decode(
        with_row_number_by_id(bucketed, "member_id", "applicant_id"), code_book
    )


def reload_applicants(
    book: LoanBook,
    applicants: DataFrame,
    code_book: DataFrame,
    load_name: str | None = None,
) -> LoadReport:
    """Reload the book from typed applicant records, whose ids become the loan ids."""
    with full_load(book, load_name) as txn:
        return _replace_loans(
            txn,
            _decode_in_id_order(applicants, code_book),
            "applicant_id",
            applicants.count(),
        )


def append_applicants(
    book: LoanBook,
    applicants: DataFrame,
    code_book: DataFrame,
    batch_name: str | None = None,
) -> DataFrame:
    """Append one loan per applicant, with ids continuing from the current maximum, and return the new loans.

    Passing a ``batch_name`` makes the append idempotent.
    """
    appended_batches = book.marks.get(_APPENDED_MARKER, [])
    if batch_name in appended_batches:
        log.info("batch %s is already in the book", batch_name)
        return book.loans.limit(0)

    with book.change() as txn:
        if batch_name is not None:
            txn.marks[_APPENDED_MARKER] = [*appended_batches, batch_name]
        return add_loans(txn, applicants, code_book)


def add_loans(txn: Change, applicants: DataFrame, code_book: DataFrame) -> DataFrame:
    """Append one loan per applicant within an existing transaction. See ``append_applicants``."""
    count_before, max_id = txn.read("loans").agg(count("*"), F.max("loan_id")).first()
    loans = conform_loans(
        _decode_in_id_order(applicants, code_book), col("member_id") + (max_id or 0)
    )
    appended = txn.append("loans", loans)
    added_count = txn.read("loans").count() - count_before
    input_count = applicants.count()
    if added_count != input_count:
        raise LoadError(
            f"{input_count} applicants grew the loans table by {added_count} rows"
        )
    txn.marks[STREAMED_MARKER] = False
    log.info("appending %d loans to %d", added_count, count_before)
    return appended
