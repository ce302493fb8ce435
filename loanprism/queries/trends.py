"""Queries for monthly trends in applicants, scores and outcomes."""

from pyspark.sql import DataFrame, SparkSession

from loanprism.models.features import LOAN_FEATURES
from loanprism.operators import cohorts, drift, histories, monitoring
from loanprism.plans import reporting
from loanprism.queries import sql_fragments as sql
from loanprism.queries.workspace import create_scratch_book, create_scratch_store
from loanprism.sources.tables import read_table, read_tables


def monthly_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly risk tier transition matrix by loan count and exposure."""
    return monitoring.tier_migration(
        *read_tables(spark, data_dir, "score_feed", "loans")
    )


MONTHLY_TIER_MIGRATION_SQL = f"""
    WITH month_end AS (
        SELECT loan_id, {sql.date_trunc_utc("month", "scored_at")} AS month, risk_tier FROM {sql.TIERED_FEED}
        QUALIFY row_number() OVER (PARTITION BY loan_id, month ORDER BY scored_at DESC, score_id DESC) = 1)
    SELECT later.month, earlier.risk_tier AS from_tier, later.risk_tier AS to_tier, count(*) AS total_loans,
           {sql.EXPOSURE} AS total_exposure,
           count(*) / sum(count(*)) OVER (PARTITION BY later.month, earlier.risk_tier) AS share
    FROM month_end later JOIN loans USING (loan_id)
    LEFT JOIN month_end earlier ON earlier.loan_id = later.loan_id AND earlier.month + INTERVAL 1 MONTH = later.month
    GROUP BY later.month, earlier.risk_tier, later.risk_tier
"""


def monthly_score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population stability index (PSI) of new versus stored scores, as a retraining signal."""
    return drift.score_stability(
        *read_tables(spark, data_dir, "score_feed", "risk_scores")
    )


MONTHLY_SCORE_STABILITY_SQL = f"""
    WITH month_end AS (
        SELECT {sql.date_trunc_utc("month", "scored_at")} AS month, default_probability AS p, least(floor(10 * p), 9) AS band
        FROM score_feed WHERE scored_at IS NOT NULL AND default_probability BETWEEN 0 AND 1
        QUALIFY row_number() OVER (PARTITION BY loan_id, month ORDER BY scored_at DESC, score_id DESC) = 1),
    baseline AS (
        SELECT least(floor(10 * default_probability), 9) AS band, count(*) AS stored
        FROM risk_scores WHERE default_probability BETWEEN 0 AND 1 GROUP BY band),
    grid AS (
        SELECT month, count(*) AS total_loans, avg(p) AS mean_probability, unnest(range(10)) AS band
        FROM month_end GROUP BY month),
    shares AS (
        SELECT grid.*, (coalesce(fresh, 0) + 5e-1) / (total_loans + 5) AS a,
               (coalesce(stored, 0) + 5e-1) / (SELECT coalesce(sum(stored), 0) + 5 FROM baseline) AS b
        FROM grid LEFT JOIN baseline USING (band)
        LEFT JOIN (SELECT month, band, count(*) AS fresh FROM month_end GROUP BY month, band) USING (month, band))
    SELECT month, total_loans, mean_probability, sum((a - b) * ln(a / b)) AS stability_index
    FROM shares GROUP BY month, total_loans, mean_probability
"""


def applicant_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical feature drift (PSI) between each month's applicants and the loan book used for training."""
    tables = read_tables(spark, data_dir, "applicants", "code_book", "loans")
    return drift.applicant_mix_drift(*tables, LOAN_FEATURES.categorical)


APPLICANT_MIX_DRIFT_SQL = f"""
    WITH arrivals AS (
        SELECT as_loan.*, {sql.date_trunc_utc("month", "submitted_at")} AS month
        FROM {sql.as_loans("applicants", "applicant_id", "NULL")} as_loan JOIN applicants ON applicant_id = loan_id
        WHERE submitted_at IS NOT NULL),
    both_sides AS (
        SELECT feature, month, value, count(*) AS arrived, 0 AS booked
        FROM {sql.unpivot("arrivals", sql.TEXT_FEATURES, "feature", "value")} GROUP BY feature, month, value
        UNION ALL
        SELECT feature, unnest((SELECT list(DISTINCT month) FROM arrivals)), value, 0, count(*)
        FROM {sql.unpivot("loans", sql.TEXT_FEATURES, "feature", "value")} GROUP BY feature, value),
    shares AS (
        SELECT feature, month, sum(arrived) AS applicants,
               (sum(arrived) + 5e-1) / sum(sum(arrived) + 5e-1) OVER (PARTITION BY feature, month) AS a,
               (sum(booked) + 5e-1) / sum(sum(booked) + 5e-1) OVER (PARTITION BY feature, month) AS b
        FROM both_sides GROUP BY feature, month, value)
    SELECT feature, month, CAST(sum(applicants) AS BIGINT) AS total_applicants,
           sum((a - b) * ln(a / b)) AS stability_index
    FROM shares GROUP BY feature, month
"""


def backtest_tiers_at_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual defaults, using each loan's latest score strictly before each outcome."""
    return monitoring.backtest_tiers(
        *read_tables(spark, data_dir, "status_updates", "score_feed")
    )


BACKTEST_TIERS_AT_OUTCOME_SQL = f"""
    WITH scores AS (
        SELECT * FROM {sql.TIERED_FEED}
        QUALIFY row_number() OVER (PARTITION BY loan_id, scored_at ORDER BY score_id DESC) = 1),
    matched AS (
        SELECT risk_tier, {sql.IS_DEFAULT} AS is_default,
               CASE WHEN s.default_probability BETWEEN 0 AND 1 THEN s.default_probability END AS default_probability
        FROM {sql.VALID_UPDATES} u ASOF LEFT JOIN scores s ON u.loan_id = s.loan_id AND u.changed_at > s.scored_at)
    SELECT risk_tier, count(*) AS total_outcomes, {sql.DEFAULTS} AS total_defaults,
           {sql.DEFAULT_RATE} AS default_rate_pct, {sql.MEAN_PROBABILITY} AS avg_default_prob_pct
    FROM matched GROUP BY risk_tier
"""


def tier_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each monitored loan's tier validity intervals (SCD Type 2) for point-in-time reporting."""
    return histories.build_tier_intervals(read_table(spark, data_dir, "score_feed"))


TIER_SPELLS_SQL = f"""
    WITH changes AS (
        SELECT loan_id, score_id,
               lag(risk_tier) OVER (PARTITION BY loan_id ORDER BY scored_at, score_id) AS previous_tier,
               risk_tier, scored_at AS valid_from
        FROM {sql.TIERED_FEED} QUALIFY previous_tier IS DISTINCT FROM risk_tier)
    SELECT *, lead(valid_from) OVER (PARTITION BY loan_id ORDER BY valid_from, score_id) AS valid_to FROM changes
"""


def default_warning_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defaulted loans by their tier before default, binning the High tier by warning lead time in days."""
    return histories.compute_warning_lead_times(
        *read_tables(spark, data_dir, "status_updates", "score_feed")
    )


DEFAULT_WARNING_TIMES_SQL = f"""
    WITH defaults AS (
        SELECT loan_id, min(changed_at) AS defaulted_at
        FROM {sql.VALID_UPDATES} WHERE loan_status = 'Charged Off' GROUP BY loan_id),
    held AS (
        SELECT risk_tier, (epoch_us(defaulted_at) - epoch_us(valid_from)) // 86400000000 AS days
        FROM defaults LEFT JOIN ({TIER_SPELLS_SQL}) spells
          ON spells.loan_id = defaults.loan_id AND valid_from < defaulted_at
         AND (valid_to IS NULL OR valid_to >= defaulted_at))
    SELECT risk_tier,
           CASE WHEN risk_tier = 'High' THEN
               CASE WHEN days >= 90 THEN 90 WHEN days >= 30 THEN 30 WHEN days >= 7 THEN 7 ELSE 0 END
           END AS warned_days,
           count(*) AS defaulted_loans, count(*) / (SELECT count(*) FROM defaults) AS share
    FROM held GROUP BY risk_tier, warned_days
"""


def monthly_outcome_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly outcome reversal rate as a measure of training label reliability."""
    return histories.count_outcome_reversals(
        read_table(spark, data_dir, "status_updates")
    )


MONTHLY_OUTCOME_REVERSALS_SQL = f"""
    WITH steps AS (
        SELECT *, loan_status <> lag(loan_status) OVER (PARTITION BY loan_id ORDER BY changed_at, update_id) AS turned
        FROM {sql.VALID_UPDATES})
    SELECT {sql.date_trunc_utc("month", "changed_at")} AS month, count(*) AS total_updates,
           count(*) FILTER (turned AND loan_status = 'Fully Paid') AS cures,
           count(*) FILTER (turned AND loan_status = 'Charged Off') AS relapses,
           {sql.percent("cures + relapses", "total_updates")} AS reversal_rate_pct
    FROM steps GROUP BY month
"""


def approx_rescored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative distinct counts of loans scored in each tier."""
    return monitoring.estimate_rescored_loans(read_table(spark, data_dir, "score_feed"))


def month_end_portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill tier summary snapshots using the scores and outcomes as of each month end."""
    book = create_scratch_book(spark, data_dir, "loans", "risk_scores")
    score_feed, status_updates = read_tables(
        spark, data_dir, "score_feed", "status_updates"
    )
    return reporting.backfill_history(
        book, score_feed, status_updates, create_scratch_store(spark)
    )


MONTH_END_PORTFOLIO_HISTORY_SQL = f"""
    WITH scores AS (
        SELECT *, {sql.date_trunc_utc("month", "scored_at")} AS since
        FROM (SELECT * FROM score_feed UNION ALL BY NAME SELECT * FROM risk_scores) SEMI JOIN loans USING (loan_id)
        WHERE scored_at IS NOT NULL),
    updates AS (
        SELECT *, {sql.date_trunc_utc("month", "changed_at")} AS since FROM {sql.VALID_UPDATES} SEMI JOIN loans USING (loan_id)),
    months AS (SELECT since AS month FROM scores UNION SELECT since FROM updates),
    held AS (
        SELECT month, loan_id, risk_tier, default_probability FROM months JOIN scores ON since <= month
        QUALIFY row_number() OVER (
            PARTITION BY month, loan_id
            ORDER BY scored_at DESC, score_id DESC NULLS LAST,
                     default_probability DESC NULLS LAST, risk_tier DESC NULLS LAST) = 1),
    reported AS (
        SELECT month, loan_id, loan_status AS outcome FROM months JOIN updates ON since <= month
        QUALIFY row_number() OVER (PARTITION BY month, loan_id ORDER BY changed_at DESC, update_id DESC) = 1),
    standing AS (
        SELECT *, CASE WHEN coalesce(outcome, loan_status) = 'Charged Off' THEN 1 ELSE 0 END AS is_default
        FROM held JOIN loans USING (loan_id) LEFT JOIN reported USING (month, loan_id))
    SELECT month, risk_tier, count(*) AS total_loans, {sql.EXPOSURE} AS total_exposure,
           {sql.DEFAULTS} AS total_defaults, {sql.DEFAULT_RATE} AS default_rate_pct,
           {sql.MEAN_PROBABILITY} AS avg_default_prob_pct
    FROM standing GROUP BY month, risk_tier
"""


def default_curves_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier default curves per monthly cohort of monitored loans, right-censoring open loans."""
    return cohorts.default_curves(
        *read_tables(spark, data_dir, "score_feed", "status_updates")
    )


DEFAULT_CURVES_BY_COHORT_SQL = f"""
    WITH entries AS (
        SELECT * FROM {sql.TIERED_FEED}
        QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY scored_at, score_id DESC) = 1),
    horizon AS (
        SELECT max(scored_at)
        FROM (SELECT scored_at FROM {sql.TIERED_FEED} UNION ALL SELECT changed_at FROM {sql.VALID_UPDATES})),
    followed AS (
        SELECT {sql.date_trunc_utc("month", "scored_at")} AS cohort_month, risk_tier, {sql.IS_DEFAULT} AS is_default,
               CAST((epoch_us(coalesce(changed_at, (FROM horizon))) - epoch_us(scored_at)) // 86400000000 AS INTEGER)
                   AS age_days
        FROM entries e LEFT JOIN {sql.VALID_UPDATES} u ON u.loan_id = e.loan_id AND changed_at > scored_at
        QUALIFY row_number() OVER (PARTITION BY e.loan_id ORDER BY changed_at, update_id DESC) = 1),
    ages AS (
        SELECT cohort_month, risk_tier, age_days,
               CAST(sum(count(*)) OVER (PARTITION BY cohort_month, risk_tier ORDER BY age_days DESC) AS BIGINT)
                   AS loans_at_risk,
               {sql.DEFAULTS} AS total_defaults
        FROM followed GROUP BY cohort_month, risk_tier, age_days)
    SELECT *, 1 - product(1 - total_defaults / loans_at_risk)
                      OVER (PARTITION BY cohort_month, risk_tier ORDER BY age_days) AS cumulative_default_rate
    FROM ages
"""
