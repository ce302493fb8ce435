"""Portfolio summaries, updated incrementally as scores and loan outcomes arrive.

A new event can move a loan from one group to another, which a streaming aggregation cannot express.
Instead, each batch retracts its loans' previous contributions from the stored totals and adds their new ones.

The loans table is passed as a second stream, so it is loaded into keyed state once and later batches never scan
or shuffle it. Its files must not change for the lifetime of the stream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from loanprism.functions.measures import (
    TOTALS,
    measure_column,
    measure_columns,
    sum_columns,
    with_loan_totals,
)
from loanprism.operators.feeds import (
    is_valid_update,
    score_event,
    status_event,
    filter_timestamped_scores,
)
from loanprism.operators.kpis import RISK_MEASURES
from loanprism.sources.store import Change, TableStore
from loanprism.streaming.loan_state import track_loan_transitions
from loanprism.streaming.sink import start_stream

TIER_SUMMARY = "tier_summary"
PURPOSE_SUMMARY = "purpose_summary"


def _build_signed_deltas(
    df: DataFrame, event: Column, loans: DataFrame, loan_columns: Sequence[str]
) -> DataFrame:
    """For each booked loan in a batch, emit its previous ``event`` with ``sign`` -1 and its latest with ``sign`` 1."""
    transitions = track_loan_transitions(
        df.select("loan_id", event.alias("event")),
        loans.select("loan_id", struct(*loan_columns).alias("loan")),
    )
    deltas = transitions.select(
        stack(lit(2), lit(-1), "before", lit(1), "after").alias("sign", "state")
    )
    return deltas.filter(isnotnull("state.loan")).select(
        "sign", "state.event", "state.loan.*"
    )


def _add_to_totals(
    change: Change, table: str, key: str, total_columns: Sequence[str], df: DataFrame
) -> DataFrame:
    """Add the deltas in ``df`` to the stored totals per ``key``, dropping groups with no remaining loans."""
    df = df.select(key, *total_columns)
    if table in change.tables:
        df = df.unionByName(change.read(table))
    return change.replace(
        table,
        df.groupBy(key).agg(*sum_columns(*total_columns)).filter(col("loan_rows") > 0),
    )


def track_tier_summary(
    feed: DataFrame, loans: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain a summary by risk tier, counting each scored loan once in the tier of its latest score."""

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        sign = col("sign")
        probability = col("default_probability")
        scored_loans = batch_df.filter(isnotnull("event")).select("*", "event.*")
        measure_deltas = with_loan_totals(scored_loans, sign).withColumns(
            {
                "probability_rows": when(probability.isNotNull(), sign),
                "probability_sum": sign * probability,
            }
        )
        totals = _add_to_totals(
            change, "tier_totals", "risk_tier", TOTALS, measure_deltas
        )
        measures = measure_columns("total_loans", "total_exposure", *RISK_MEASURES)
        change.replace(TIER_SUMMARY, totals.groupBy("risk_tier").agg(*measures))

    deltas = _build_signed_deltas(
        filter_timestamped_scores(feed),
        score_event(),
        loans,
        ["loan_amount", "loan_status"],
    )
    return start_stream(deltas, store, TIER_SUMMARY, process_batch, every, "update")


def track_default_by_purpose(
    updates: DataFrame, loans: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain default metrics by purpose, using every loan's latest valid update or else its original status."""

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        sign = col("sign")
        status_df = batch_df.withColumns(
            {
                "loan_status": coalesce("event.loan_status", "loan_status"),
                "updated_loans": when(isnotnull("event"), sign).otherwise(0),
            }
        )
        total_columns = (
            "loan_rows",
            "updated_loans",
            "default_rows",
            "defaulted_amount_sum",
        )
        totals = _add_to_totals(
            change,
            "purpose_totals",
            "purpose",
            total_columns,
            with_loan_totals(status_df, sign),
        )
        summary = totals.groupBy("purpose").agg(
            *measure_columns("total_loans"),
            *sum_columns("updated_loans"),
            *measure_columns("total_defaults"),
            zeroifnull(measure_column("total_defaulted_amount")).alias(
                "total_defaulted_amount"
            ),
            *measure_columns("default_rate_pct"),
        )
        change.replace(PURPOSE_SUMMARY, summary)

    deltas = _build_signed_deltas(
        updates.filter(is_valid_update()),
        status_event(),
        loans,
        ["purpose", "loan_amount", "loan_status"],
    )
    return start_stream(deltas, store, PURPOSE_SUMMARY, process_batch, every, "update")
