"""Jobs that publish the loan book as catalog views and report datasets."""

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from loanprism import scratch
from loanprism.book import LoanBook
from loanprism.operators import backfill, visuals
from loanprism.operators.kpis import VIEWS, applicant_detail
from loanprism.plans.ingest import LoadError
from loanprism.sources.store import TableStore

log = logging.getLogger(__name__)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _check_view(name: str, view: DataFrame) -> DataFrame:
    is_summary = "total_loans" in view.columns
    return view.agg(
        lit(name).alias("view_name"),
        count("*").alias("row_count"),
        lit(len(view.columns)).alias("column_count"),
        zeroifnull(F.sum("total_loans") if is_summary else count("*")).alias(
            "total_loans"
        ),
        zeroifnull(F.sum("total_defaults" if is_summary else "is_default")).alias(
            "total_defaults"
        ),
    )


def publish_kpi_views(book: LoanBook, namespace: str) -> DataFrame:
    """Publish the five views, read each back by name, and return one validation row per view.

    All five rows must have the same ``total_loans`` and ``total_defaults``.
    """
    book.publish_views(namespace)
    return _union_all(_check_view(name, book.view(name)) for name in VIEWS)


def publish_checked_views(book: LoanBook, namespace: str) -> list[Row]:
    """Run ``publish_kpi_views`` and raise ``LoadError`` if the view totals do not reconcile."""
    checks = publish_kpi_views(book, namespace).collect()
    for check in checks:
        log.info("view check: %s", check.asDict())
    if len({(check.total_loans, check.total_defaults) for check in checks}) != 1:
        raise LoadError(f"the published views disagree: {checks}")
    return checks


def refresh_overview_page(book: LoanBook, report_store: TableStore) -> DataFrame:
    """Rebuild the four overview page datasets from a single join and return their union."""
    totals = scratch.stage(
        visuals.build_overview_aggregates(book.loans, book.risk_scores)
    )
    datasets = {
        "cards": visuals.kpi_cards(totals),
        "tier_share": visuals.tier_share(totals),
        "purpose": visuals.segment_rates(totals, "purpose"),
        "employment_length": visuals.segment_rates(totals, "employment_length"),
    }
    with report_store.change() as txn:
        written = {name: txn.replace(name, df) for name, df in datasets.items()}
    return _union_all(
        df.select(lit(name).alias("visual"), "*") for name, df in written.items()
    )


def refresh_deep_dive_page(book: LoanBook, report_store: TableStore) -> DataFrame:
    """Overwrite the applicant table, slicer values and credit history chart, and return the chart."""
    with report_store.change() as txn:
        detail = txn.replace(
            "applicant_table", applicant_detail(book.loans, book.risk_scores)
        )
        chart = txn.replace(
            "credit_history_chart", visuals.credit_history_chart(detail)
        )
        txn.replace("slicer_values", visuals.slicer_values(chart))
    return chart


def backfill_history(
    book: LoanBook, feed: DataFrame, updates: DataFrame, report_store: TableStore
) -> DataFrame:
    """Overwrite the monthly history of the tier summary and return it."""
    history = backfill.month_end_history(book.loans, book.risk_scores, feed, updates)
    with report_store.change() as txn:
        return txn.replace("month_end_history", history)
