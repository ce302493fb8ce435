"""Alerts for loans that move into the High risk tier.

A High score raises an alert when the loan's previous score is Low or Medium. Scores are ordered by event time
with no lateness limit, so a late score can raise, update or retract an alert. The stored ``alerts`` table has
one row per revision, and ``current_alerts`` returns the active alerts.

Each loan's latest score is kept in Spark's keyed state, so a batch without late scores reads no history. Each history
row also stores the previous score, so a batch with late scores only reads history from its earliest score onward.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from loanprism import scratch
from loanprism.functions.risk import HIGH
from loanprism.operators.feeds import score_event, filter_tiered_scores
from loanprism.operators.ordering import with_previous_value
from loanprism.operators.skew import join_one_to_many
from loanprism.sources.store import Change, TableStore
from loanprism.streaming.loan_state import track_loan_transitions
from loanprism.streaming.sink import append_changes, append_rows, start_stream

ALERTS_TABLE = "alerts"
SCORE_HISTORY = "score_history"


def _get_affected_scores(batch_df: DataFrame, store: TableStore) -> DataFrame:
    """Return the existing scores that a batch can affect.

    For each loan, these are the scores at or after its earliest new event time, plus the one preceding them.
    """
    event_time = col("event.scored_at")
    is_new = col("is_new")
    latest_scores = batch_df.filter(~is_new).select("loan_id", "event")
    if SCORE_HISTORY not in store:
        return latest_scores
    time_bounds = batch_df.groupBy("loan_id").agg(
        F.min(when(is_new, event_time)).alias("since"),
        F.max(when(~is_new, event_time)).alias("known_until"),
    )
    late_bounds = scratch.stage(time_bounds.filter(col("since") <= col("known_until")))
    earliest_micros = late_bounds.agg(F.min(unix_micros("since"))).first()[0]
    if earliest_micros is None:
        return latest_scores
    recent_history = store.read(SCORE_HISTORY).filter(
        col("scored_micros") >= earliest_micros
    )
    affected = join_one_to_many(late_bounds, recent_history, "loan_id").filter(
        event_time >= col("since")
    )
    scores = affected.select(
        "loan_id", "since", explode(array("event", "previous")).alias("event")
    ).dropna()
    dedup_key = when(event_time >= col("since"), col("event.score_id"))
    history = (
        scores.groupBy("loan_id", dedup_key)
        .agg(F.max("event").alias("event"))
        .select("loan_id", "event")
    )
    return scratch.stage(history).union(latest_scores)


def _get_changed_score_pairs(scores: DataFrame) -> DataFrame:
    """Pair each score with its ``previous`` score, keeping the pairs in which either is new.

    Duplicates sort together, with any existing copy first. Only the first copy is kept.
    """
    events = scores.select(
        "*",
        "event.scored_at",
        "event.score_id",
        struct("event", "is_new").alias("step"),
    )
    lagged = with_previous_value(
        events, "step", "before", ["loan_id"], ["scored_at", "score_id", "is_new"]
    )
    is_first_copy = ~col("before.event.score_id").eqNullSafe(col("score_id"))
    return lagged.filter(is_first_copy & (col("is_new") | col("before.is_new"))).select(
        "loan_id",
        unix_micros("scored_at").alias("scored_micros"),
        "event",
        col("before.event").alias("previous"),
        "is_new",
    )


def _build_alert_revisions(pairs: DataFrame) -> DataFrame:
    """Build an alert revision for each High score that raises an alert or may have raised one earlier."""
    is_raised = col("previous.risk_tier") != HIGH
    return pairs.filter(
        (col("event.risk_tier") == HIGH) & (is_raised | ~col("is_new"))
    ).select(
        "event.score_id",
        "loan_id",
        "event.scored_at",
        "event.default_probability",
        col("previous.risk_tier").alias("previous_tier"),
        col("previous.default_probability").alias("previous_probability"),
        is_raised.alias("is_raised"),
    )


def _get_active_alerts(alerts: DataFrame) -> DataFrame:
    latest = alerts.groupBy("score_id").agg(
        max_by(struct(alerts.columns), "revision").alias("latest")
    )
    return latest.select("latest.*").filter("is_raised")


def current_alerts(store: TableStore) -> DataFrame:
    """Return the active alerts as of the last batch."""
    return _get_active_alerts(store.read(ALERTS_TABLE)).drop("is_raised", "revision")


def track_high_risk_alerts(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains the alerts table from a score feed."""

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        batch_df = scratch.stage(batch_df)
        scores = batch_df.filter("is_new").unionByName(
            _get_affected_scores(batch_df, store).withColumn("is_new", lit(False))
        )
        pairs = append_rows(
            change,
            SCORE_HISTORY,
            _get_changed_score_pairs(scores).sortWithinPartitions("scored_micros"),
        )
        append_changes(
            change,
            ALERTS_TABLE,
            _build_alert_revisions(pairs).withColumn("revision", lit(change.version)),
            _get_active_alerts,
        )

    new_scores = filter_tiered_scores(feed).select(
        "loan_id", score_event().alias("event")
    )
    previous_scores = (
        track_loan_transitions(new_scores).select("loan_id", "before.event").dropna()
    )
    combined = new_scores.withColumn("is_new", lit(True)).union(
        previous_scores.withColumn("is_new", lit(False))
    )
    return start_stream(combined, store, ALERTS_TABLE, process_batch, every, "update")
