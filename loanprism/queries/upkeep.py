"""Queries that validate, rescore and update the stored loan book."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from loanprism.models import scorecard
from loanprism.operators import score_checks
from loanprism.plans import merging, refresh, scoring
from loanprism.queries import sql_fragments as sql
from loanprism.queries.intake import APPEND_APPLICANTS_TO_LOANS_SQL
from loanprism.queries.workspace import create_scratch_book, unique_name
from loanprism.sources.tables import read_portfolio, read_table, read_tables

# A fixed timestamp for new scores keeps the rescoring queries deterministic.
RUN_TIME = datetime(2025, 7, 1, tzinfo=UTC)


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored scores per tier and rank the tiers by descending count."""
    return score_checks.tier_distribution(read_table(spark, data_dir, "risk_scores"))


TIER_DISTRIBUTION_SQL = """
    SELECT risk_tier, CAST(row_number() OVER (ORDER BY count(*) DESC, risk_tier) AS INTEGER) AS place,
           count(*) AS total_scores
    FROM risk_scores WHERE risk_tier IS NOT NULL GROUP BY risk_tier
"""


def verify_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tiers by mean predicted probability for comparison with their actual default counts."""
    return score_checks.verify_scores(*read_portfolio(spark, data_dir))


VERIFY_SCORES_SQL = f"""
    WITH tiers AS (
        SELECT risk_tier, count(*) AS total_loans, {sql.MEAN_PROBABILITY} AS avg_default_prob_pct,
               {sql.DEFAULTS} AS actual_defaults
        FROM {sql.SCORED_LOANS} GROUP BY risk_tier)
    SELECT risk_tier,
           CAST(row_number() OVER (ORDER BY avg_default_prob_pct DESC NULLS LAST, risk_tier NULLS LAST) AS INTEGER)
               AS place,
           total_loans, avg_default_prob_pct, actual_defaults
    FROM tiers
"""


def tier_default_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a z-score per tier to test whether actual and expected defaults differ significantly."""
    return score_checks.tier_default_z_scores(*read_portfolio(spark, data_dir))


TIER_DEFAULT_SURPRISE_SQL = f"""
    SELECT risk_tier, count(*) AS total_loans, {sql.DEFAULTS} AS total_defaults, sum(p) AS expected_defaults,
           sum(is_default - p) / nullif(sqrt(sum(p * (1 - p))), 0) AS z_score
    FROM (SELECT *, CAST(default_probability AS DOUBLE) AS p FROM {sql.LATEST_VALID_SCORED_LOANS}) GROUP BY risk_tier
"""


def audit_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unscored loans and orphaned, duplicate or invalid scores that distort the KPI views."""
    return score_checks.audit_scores(*read_portfolio(spark, data_dir))


AUDIT_RISK_SCORES_SQL = """
    WITH problems AS (
        SELECT loan_id, 'orphan' AS problem FROM risk_scores ANTI JOIN loans USING (loan_id)
        UNION ALL
        SELECT loan_id, 'repeated' FROM risk_scores QUALIFY count(*) OVER (PARTITION BY loan_id) > 1
        UNION ALL
        SELECT loan_id, 'bad_probability' FROM risk_scores WHERE (default_probability BETWEEN 0 AND 1) IS NOT TRUE
        UNION ALL
        SELECT loan_id, 'bad_tier' FROM risk_scores WHERE (risk_tier IN ('Low', 'Medium', 'High')) IS NOT TRUE
        UNION ALL
        SELECT loan_id, 'tier_mismatch' FROM risk_scores
        WHERE default_probability BETWEEN 0 AND 1
          AND (risk_tier = 'Low' AND default_probability > 0.25
               OR risk_tier = 'Medium' AND default_probability NOT BETWEEN 0.25 AND 0.5
               OR risk_tier = 'High' AND default_probability < 0.5))
    SELECT loan_id, problem, count(*) AS score_rows FROM problems GROUP BY loan_id, problem
    UNION ALL
    SELECT loan_id, 'unscored', 0 FROM loans ANTI JOIN risk_scores USING (loan_id)
"""


def rescore_with_saved_model(
    spark: SparkSession, data_dir: str, scored_at: datetime = RUN_TIME
) -> DataFrame:
    """Overwrite all scores in a copy of the loan book using the approved scorecard, and return the new scores."""
    book = create_scratch_book(spark, data_dir, "loans", "risk_scores")
    scoring.rescore(book, read_table(spark, data_dir, "saved_model"), scored_at)
    return book.risk_scores


RESCORE_WITH_SAVED_MODEL_SQL = f"""
    SELECT loan_id, {sql.round_probability("p")} AS default_probability, {sql.tier("p")} AS risk_tier,
           TIMESTAMPTZ '2025-07-01 00:00:00+00' AS scored_at
    FROM {sql.scorecard_probabilities("loans")}
"""


def score_unscored_loans(
    spark: SparkSession, data_dir: str, scored_at: datetime = RUN_TIME
) -> DataFrame:
    """Score only the unscored loans, which the KPI views exclude, and return the new scores."""
    book = create_scratch_book(spark, data_dir, "loans", "risk_scores")
    new_scores, _ = scoring.score_unscored(
        book, read_table(spark, data_dir, "saved_model"), scored_at
    )
    return new_scores


SCORE_UNSCORED_LOANS_SQL = f"SELECT * FROM ({RESCORE_WITH_SAVED_MODEL_SQL}) ANTI JOIN risk_scores USING (loan_id)"


def explain_high_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approved scorecard's top three feature contributions for each high-risk loan."""
    return scorecard.explain_scores(
        *read_tables(spark, data_dir, "loans", "saved_model")
    )


EXPLAIN_HIGH_RISK_SCORES_SQL = f"""
    WITH contributions AS (
        SELECT loan_id, feature, term - avg(term) OVER (PARTITION BY feature) AS contribution
        FROM {sql.scorecard_terms("loans")})
    SELECT loan_id,
           CAST(row_number() OVER (PARTITION BY loan_id ORDER BY contribution DESC, feature) AS INTEGER) AS place,
           feature, contribution, p AS probability
    FROM contributions JOIN {sql.scorecard_probabilities("loans")} USING (loan_id)
    WHERE p >= 0.5 QUALIFY place <= 3
"""


def upsert_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the score feed into a copy of the stored scores, and return the latest score per loan."""
    book = create_scratch_book(spark, data_dir, "loans", "risk_scores")
    return merging.upsert_scores(book, read_table(spark, data_dir, "score_feed"))


UPSERT_LATEST_SCORES_SQL = """
    WITH candidates AS (SELECT * FROM score_feed UNION ALL BY NAME SELECT * FROM risk_scores)
    SELECT loan_id, default_probability, risk_tier, scored_at,
           CASE WHEN score_id IS NULL THEN 'kept'
                WHEN loan_id IN (SELECT loan_id FROM risk_scores) THEN 'updated' ELSE 'inserted' END AS change
    FROM candidates SEMI JOIN loans USING (loan_id)
    QUALIFY row_number() OVER (
        PARTITION BY loan_id
        ORDER BY scored_at DESC NULLS LAST, score_id DESC NULLS LAST,
                 default_probability DESC NULLS LAST, risk_tier DESC NULLS LAST) = 1
"""


def merge_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge status updates into a copy of the loans, and return each loan's previous and current status."""
    book = create_scratch_book(spark, data_dir, "loans")
    return merging.merge_status_updates(
        book, read_table(spark, data_dir, "status_updates")
    )


MERGE_STATUS_UPDATES_SQL = f"""
    WITH latest AS (
        SELECT * FROM {sql.VALID_UPDATES}
        QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, update_id DESC) = 1)
    SELECT loan_id, coalesce(latest.loan_status, loans.loan_status) AS loan_status,
           loans.loan_status AS previous_status, changed_at,
           coalesce(latest.loan_status, loans.loan_status) IS DISTINCT FROM loans.loan_status AS is_changed
    FROM loans LEFT JOIN latest USING (loan_id)
"""


def refresh_book_incrementally(
    spark: SparkSession, data_dir: str, scored_at: datetime = RUN_TIME
) -> DataFrame:
    """Apply all status updates, scores and applicants to a copy of the loan book, and return each loan's state."""
    book = create_scratch_book(spark, data_dir, "loans", "risk_scores")
    batch = refresh.RefreshBatch(
        data_dir,
        *read_tables(spark, data_dir, "status_updates", "score_feed", "applicants"),
    )
    code_book, saved_model = read_tables(spark, data_dir, "code_book", "saved_model")
    refresh.refresh_book(book, batch, code_book, saved_model, unique_name(), scored_at)
    return refresh.get_refreshed_loans(book)


REFRESH_BOOK_INCREMENTALLY_SQL = f"""
    WITH book AS (
        SELECT loans.* REPLACE (merged.loan_status AS loan_status), false AS is_new
        FROM loans JOIN ({MERGE_STATUS_UPDATES_SQL}) merged USING (loan_id)
        UNION ALL
        SELECT *, true FROM ({APPEND_APPLICANTS_TO_LOANS_SQL})),
    upserted AS ({UPSERT_LATEST_SCORES_SQL}),
    scores AS (
        SELECT * EXCLUDE (change), CASE WHEN change = 'kept' THEN 'stored' ELSE 'feed' END AS origin FROM upserted
        UNION ALL
        SELECT loan_id, {sql.round_probability("p")}, {sql.tier("p")}, TIMESTAMPTZ '2025-07-01 00:00:00+00', 'model'
        FROM {sql.scorecard_probabilities("book")} ANTI JOIN upserted USING (loan_id))
    SELECT loan_id, is_new, loan_amount, purpose, loan_status, default_probability, risk_tier, scored_at,
           coalesce(origin, 'none') AS score_source
    FROM book LEFT JOIN scores USING (loan_id)
"""
