"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from loanprism.book import LoanBook
from loanprism.operators.decoding import LOAN_SOURCES
from loanprism.queries import sql_fragments as sql
from loanprism.queries.upkeep import MERGE_STATUS_UPDATES_SQL
from loanprism.queries.workspace import create_scratch_book
from loanprism.schemas import CODED_FIELDS, LOANS
from loanprism.streaming import alerts, intake, summaries
from loanprism.streaming.jobs import STREAMS

FILLED_LOAN_COLUMNS = [
    name
    for name in LOANS.names
    if name in {"loan_id", "term", "loan_status", *LOAN_SOURCES}
]


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, stream_name: str
) -> LoanBook:
    book = create_scratch_book(spark, data_dir)
    STREAMS[stream_name].start(data_dir, book).awaitTermination()
    return book


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest applicant lines into an empty loan book, avoiding a full reload."""
    return _run_stream_to_completion(spark, data_dir, "loans").loans.select(
        FILLED_LOAN_COLUMNS
    )


STREAM_INGEST_LINES_SQL = f"""
    SELECT loan_id, loan_amount, funded_amount, term, installment, grade, sub_grade, employment_length,
           home_ownership, verification_status, loan_status, purpose, open_accounts, total_accounts
    FROM {sql.as_loans(sql.PARSED_LINES, "line_id", "NULL")}
"""


def stream_score_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming applicant a default probability and risk tier using the approved scorecard."""
    return _run_stream_to_completion(spark, data_dir, "applicant-scores").read(
        intake.APPLICANT_SCORES
    )


STREAM_SCORE_APPLICANTS_SQL = f"""
    SELECT applicant_id, {sql.round_probability("p")} AS default_probability,
           CASE WHEN p IS NOT NULL THEN {sql.tier("p")} END AS risk_tier
    FROM applicants
    LEFT JOIN {sql.scorecard_probabilities(sql.as_loans("applicants", "applicant_id", "NULL"))}
           ON loan_id = applicant_id
"""


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily intake metrics, including all late-arriving applicants."""
    return _run_stream_to_completion(spark, data_dir, "daily-intake").read(
        intake.DAILY_INTAKE
    )


STREAM_DAILY_INTAKE_SQL = f"""
    SELECT {sql.date_trunc_utc("day", "submitted_at")} AS day, count(*) AS total_applicants,
           CAST(sum(credit_amount) AS BIGINT) AS total_exposure, min(age) AS min_age, max(age) AS max_age,
           avg(is_default) AS default_rate,
           count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in CODED_FIELDS)}) AS undecodable_applicants
    FROM {sql.decoded("applicants")} GROUP BY day
"""


def stream_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the tier summary as new scores move monitored loans between tiers."""
    return _run_stream_to_completion(spark, data_dir, "tier-summary").read(
        summaries.TIER_SUMMARY
    )


STREAM_TIER_SUMMARY_SQL = f"""
    WITH latest AS (
        SELECT *, {sql.IS_DEFAULT} AS is_default FROM score_feed JOIN loans USING (loan_id) WHERE scored_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY scored_at DESC, score_id DESC) = 1)
    SELECT risk_tier, count(*) AS total_loans, {sql.EXPOSURE} AS total_exposure, {sql.DEFAULTS} AS total_defaults,
           {sql.DEFAULT_RATE} AS default_rate_pct, {sql.MEAN_PROBABILITY} AS avg_default_prob_pct
    FROM latest GROUP BY risk_tier
"""


def stream_default_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update default metrics by loan purpose as outcomes and corrections arrive."""
    return _run_stream_to_completion(spark, data_dir, "purpose-summary").read(
        summaries.PURPOSE_SUMMARY
    )


STREAM_DEFAULT_BY_PURPOSE_SQL = f"""
    WITH merged AS (SELECT loan_id, changed_at, {sql.IS_DEFAULT} AS is_default FROM ({MERGE_STATUS_UPDATES_SQL}))
    SELECT purpose, count(*) AS total_loans, count(changed_at) AS updated_loans, {sql.DEFAULTS} AS total_defaults,
           CAST(coalesce(sum(is_default * loan_amount), 0) AS DECIMAL(22, 2)) AS total_defaulted_amount,
           {sql.DEFAULT_RATE} AS default_rate_pct
    FROM loans JOIN merged USING (loan_id) GROUP BY purpose
"""


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a new score moves a loan from Low or Medium into the High tier."""
    return alerts.current_alerts(_run_stream_to_completion(spark, data_dir, "alerts"))


STREAM_HIGH_RISK_ALERTS_SQL = f"""
    SELECT score_id, loan_id, scored_at, default_probability, lag(risk_tier) OVER history AS previous_tier,
           lag(default_probability) OVER history AS previous_probability
    FROM {sql.TIERED_FEED} WINDOW history AS (PARTITION BY loan_id ORDER BY scored_at, score_id)
    QUALIFY risk_tier = 'High' AND previous_tier IN ('Low', 'Medium')
"""
