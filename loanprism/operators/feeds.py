"""Process the score feed and status updates, which may contain duplicate, late and out-of-order rows.

The latest row is selected as the max of a struct whose leading fields are the ordering columns. Unlike a
window function, this allows map-side partial aggregation, so a heavily skewed loan is shuffled as
one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from loanprism import scratch
from loanprism.functions.risk import CHARGED_OFF, FULLY_PAID, TIERS
from loanprism.schemas import RISK_SCORES

STATUS_AUDIT_COLUMNS = ("previous_status", "changed_at", "is_changed")

# The limit is a row count because an update takes a few bytes compressed on disk but about 100 when broadcast.
_MAX_BROADCAST_UPDATES = 100_000


def score_event() -> Column:
    """Return a feed row as a struct that sorts by event time, then by arrival order."""
    return struct("scored_at", "score_id", "default_probability", "risk_tier")


def status_event() -> Column:
    """Return a status update as a struct that sorts by event time, then by arrival order."""
    return struct("changed_at", "update_id", "loan_status")


def filter_timestamped_scores(feed: DataFrame) -> DataFrame:
    return feed.filter(isnotnull("scored_at"))


def filter_tiered_scores(feed: DataFrame) -> DataFrame:
    """Return the feed rows that have a timestamp and one of the three valid risk tiers."""
    return filter_timestamped_scores(feed).filter(col("risk_tier").isin(*TIERS))


def is_valid_update() -> Column:
    """Check that an update has a timestamp and a valid status. The result is never null."""
    has_valid_status = coalesce(
        col("loan_status").isin(FULLY_PAID, CHARGED_OFF), lit(False)
    )
    return isnotnull("changed_at") & has_valid_status


def _flag_known_loans(per_loan: DataFrame, loans: DataFrame) -> DataFrame:
    """Add ``is_booked`` to a per-loan aggregate, indicating whether the loan exists in ``loans``.

    A semi or anti join could be pushed below the aggregate, where the data is still skewed. The merge hint is
    needed because Spark underestimates the size of one column of a wide table and would broadcast millions of IDs.
    """
    loan_ids = loans.select("loan_id", lit(True).alias("is_booked")).hint("merge")
    return per_loan.join(loan_ids, "loan_id", "left").fillna(False, "is_booked")


def _filter_orphan_rows(df: DataFrame, flagged_loans: DataFrame) -> DataFrame:
    """Return the rows whose loan is not flagged ``is_booked``. The orphan IDs are usually few enough to broadcast."""
    orphan_ids = scratch.stage(
        flagged_loans.filter(~col("is_booked")).select("loan_id")
    )
    return df.join(orphan_ids, "loan_id", "left_semi").select(df.columns)


def union_scores(scores: DataFrame, feed: DataFrame) -> DataFrame:
    """Union the stored scores with the feed. Stored scores get a null ``score_id``."""
    return feed.unionByName(scores, allowMissingColumns=True)


def aggregate_scores_by_loan(
    scores: DataFrame, feed: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return each scored loan's latest score as ``winner``, with the ``was_stored`` and ``is_booked`` flags.

    Nulls sort first, so a null timestamp counts as oldest, and feed rows take precedence over stored rows on ties.
    """
    per_loan = (
        union_scores(scores, feed)
        .groupBy("loan_id")
        .agg(
            F.max(score_event()).alias("winner"),
            bool_or(isnull("score_id")).alias("was_stored"),
        )
    )
    return _flag_known_loans(per_loan, loans)


def get_latest_scores(scores_by_loan: DataFrame) -> DataFrame:
    """Return the latest score of each known loan with its change type: 'kept', 'updated' or 'inserted'."""
    latest_scores = scores_by_loan.filter("is_booked").select(
        "loan_id", "winner.*", "was_stored"
    )
    change_type = (
        when(isnull("score_id"), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return latest_scores.select(*RISK_SCORES.names, change_type.alias("change"))


def orphan_scores(
    scores: DataFrame, feed: DataFrame, scores_by_loan: DataFrame
) -> DataFrame:
    """Return the distinct stored and feed scores that have no matching loan."""
    return _filter_orphan_rows(union_scores(scores, feed), scores_by_loan).distinct()


def apply_status_updates(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all loans with their latest valid status update applied and ``STATUS_AUDIT_COLUMNS`` appended.

    The latest updates are staged so that their size is known. A small set can be broadcast to avoid shuffling
    the loans. A large set uses a sort-merge join, regardless of its compressed size.
    """
    latest = (
        updates.filter(is_valid_update())
        .groupBy("loan_id")
        .agg(F.max(status_event()).alias("update"))
    )
    staged = scratch.stage(latest)
    if staged.count() > _MAX_BROADCAST_UPDATES:
        staged = staged.hint("merge")
    new_status = coalesce("update.loan_status", "loan_status")
    status_columns = {
        "loan_status": new_status,
        "previous_status": col("loan_status"),
        "changed_at": col("update.changed_at"),
        "is_changed": ~new_status.eqNullSafe(col("loan_status")),
    }
    return (
        loans.join(staged, "loan_id", "left").withColumns(status_columns).drop("update")
    )


def rejected_updates(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the distinct updates that cannot be applied, with the reason: 'invalid' or 'unknown_loan'."""
    invalid = updates.filter(~is_valid_update()).withColumn("reason", lit("invalid"))
    valid = updates.filter(is_valid_update())
    # Deduplicate the IDs first to reduce the shuffle for the join with loans.
    orphans = _filter_orphan_rows(
        valid, _flag_known_loans(valid.select("loan_id").distinct(), loans)
    )
    return invalid.unionByName(
        orphans.withColumn("reason", lit("unknown_loan"))
    ).distinct()
