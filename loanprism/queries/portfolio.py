"""KPI views and segment comparisons for the scored portfolio."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanprism.models import losses
from loanprism.operators import headlines, kpis, policy, segments
from loanprism.plans import reporting
from loanprism.queries import sql_fragments as sql
from loanprism.queries.workspace import create_scratch_book, unique_name
from loanprism.sources.tables import read_portfolio, read_table

# Published metrics for the 1,000 applicants in the public Statlog credit dataset. Values are strings to preserve
# their published precision.
PUBLISHED_FIGURES = {
    "total_loans": "1000",
    "exposure_millions": "3.27",
    "default_rate": "30",
    "risk_tier=High": "54.8",
    "risk_tier=Low": "13.7",
    "purpose=education": "44",
    "purpose=others": "42",
    "employment_length=< 1 year": "40.7",
    "employment_length=4-7 years": "22.4",
    "high_to_low": "4",
}


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level KPIs of the scored portfolio as a single row."""
    return kpis.portfolio_overview(*read_portfolio(spark, data_dir))


PORTFOLIO_OVERVIEW_SQL = f"""
    SELECT count(*) AS total_loans, {sql.EXPOSURE} AS total_exposure, avg(loan_amount) AS avg_loan_amount,
           {sql.DEFAULTS} AS total_defaults, {sql.DEFAULT_RATE} AS default_rate_pct,
           CAST(sum(CASE WHEN is_default = 1 THEN loan_amount ELSE 0 END) AS DECIMAL(22, 2)) AS total_defaulted_amount,
           100 * avg(default_probability) AS avg_default_probability_pct
    FROM {sql.SCORED_LOANS}
"""


def risk_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan count, exposure and defaults by risk tier."""
    return kpis.risk_tier_summary(*read_portfolio(spark, data_dir))


RISK_TIER_SUMMARY_SQL = f"""
    SELECT risk_tier, count(*) AS total_loans, {sql.EXPOSURE} AS total_exposure, avg(loan_amount) AS avg_loan_amount,
           {sql.DEFAULTS} AS total_defaults, {sql.DEFAULT_RATE} AS default_rate_pct,
           {sql.MEAN_PROBABILITY} AS avg_default_prob_pct
    FROM {sql.SCORED_LOANS} GROUP BY risk_tier
"""


def default_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted default rates by loan purpose."""
    return kpis.default_by_purpose(*read_portfolio(spark, data_dir))


DEFAULT_BY_PURPOSE_SQL = f"""
    SELECT purpose, count(*) AS total_loans, {sql.EXPOSURE} AS total_exposure, {sql.DEFAULTS} AS total_defaults,
           {sql.DEFAULT_RATE} AS default_rate_pct, {sql.MEAN_PROBABILITY} AS avg_default_prob_pct
    FROM {sql.SCORED_LOANS} GROUP BY purpose
"""


def default_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted default rates by employment length."""
    return kpis.default_by_employment(*read_portfolio(spark, data_dir))


DEFAULT_BY_EMPLOYMENT_SQL = f"""
    SELECT employment_length, count(*) AS total_loans, {sql.DEFAULTS} AS total_defaults,
           {sql.DEFAULT_RATE} AS default_rate_pct, {sql.MEAN_PROBABILITY} AS avg_default_prob_pct
    FROM {sql.SCORED_LOANS} GROUP BY employment_length
"""


def applicant_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored loan with its applicant attributes, outcome and score."""
    return kpis.applicant_detail(*read_portfolio(spark, data_dir))


APPLICANT_DETAIL_SQL = f"""
    SELECT loan_id, loan_amount, term, installment, grade AS checking_status, sub_grade AS credit_history,
           employment_length, home_ownership, purpose, open_accounts AS existing_credits, loan_status, is_default,
           default_probability, CAST(100 * default_probability AS DECIMAL(5, 2)) AS default_prob_pct,
           risk_tier, scored_at
    FROM {sql.SCORED_LOANS}
"""


def segment_kpis(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("grade", "home_ownership"),
) -> DataFrame:
    """Compute the standard KPIs for ad hoc segments grouped by ``keys`` (by default, checking status and housing)."""
    metrics = ["total_loans", "total_exposure", *kpis.RISK_MEASURES]
    return kpis.segment_kpis(*read_portfolio(spark, data_dir), keys, metrics)


SEGMENT_KPIS_SQL = f"""
    SELECT grade, home_ownership, count(*) AS total_loans, {sql.EXPOSURE} AS total_exposure,
           {sql.DEFAULTS} AS total_defaults, {sql.DEFAULT_RATE} AS default_rate_pct,
           {sql.MEAN_PROBABILITY} AS avg_default_prob_pct
    FROM {sql.SCORED_LOANS} GROUP BY grade, home_ownership
"""


def publish_kpi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the five KPI views in a catalog namespace and read each back to reconcile their totals."""
    return reporting.publish_kpi_views(
        create_scratch_book(spark, data_dir, "loans", "risk_scores"), unique_name()
    )


PUBLISH_KPI_VIEWS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS view_name, count(*) AS row_count, {column_count} AS column_count,
           CAST(coalesce(sum({loans_expr}), 0) AS BIGINT) AS total_loans,
           CAST(coalesce(sum({defaults_expr}), 0) AS BIGINT) AS total_defaults
    FROM ({view_sql})
    """
    for name, view_sql, column_count, loans_expr, defaults_expr in [
        (
            "vw_portfolio_overview",
            PORTFOLIO_OVERVIEW_SQL,
            7,
            "total_loans",
            "total_defaults",
        ),
        (
            "vw_risk_tier_summary",
            RISK_TIER_SUMMARY_SQL,
            7,
            "total_loans",
            "total_defaults",
        ),
        (
            "vw_default_by_purpose",
            DEFAULT_BY_PURPOSE_SQL,
            6,
            "total_loans",
            "total_defaults",
        ),
        (
            "vw_default_by_employment",
            DEFAULT_BY_EMPLOYMENT_SQL,
            5,
            "total_loans",
            "total_defaults",
        ),
        ("vw_applicant_detail", APPLICANT_DETAIL_SQL, 16, "1", "is_default"),
    ]
)


def rank_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by default rate within each dimension: risk tier, purpose and employment length."""
    return segments.rank_segments(*read_portfolio(spark, data_dir))


RANK_SEGMENTS_SQL = f"""
    WITH pairs AS {sql.SCORED_LOANS},
    rates AS (
        SELECT dimension, segment, count(*) AS total_loans, {sql.DEFAULT_RATE} AS default_rate_pct
        FROM {sql.unpivot("pairs", ("risk_tier", "purpose", "employment_length"), "dimension", "segment")}
        GROUP BY dimension, segment)
    SELECT dimension, segment,
           CAST(row_number() OVER (PARTITION BY dimension ORDER BY default_rate_pct DESC, segment NULLS LAST)
                AS INTEGER) AS place,
           total_loans, default_rate_pct
    FROM rates
"""


def segment_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate ratio between the riskiest and safest segments of each dimension."""
    return segments.segment_contrast(*read_portfolio(spark, data_dir))


SEGMENT_CONTRAST_SQL = f"""
    SELECT dimension, first(segment ORDER BY default_rate_pct DESC, segment) AS riskiest_segment,
           max(default_rate_pct) AS riskiest_rate_pct,
           first(segment ORDER BY default_rate_pct, segment) AS safest_segment,
           min(default_rate_pct) AS safest_rate_pct,
           CAST(max(default_rate_pct) AS DOUBLE) / nullif(min(default_rate_pct), 0) AS rate_ratio
    FROM ({RANK_SEGMENTS_SQL}) WHERE segment IS NOT NULL GROUP BY dimension
"""


def expected_vs_actual_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual default counts and defaulted amounts, rolled up by purpose and risk tier."""
    return segments.expected_vs_actual(*read_portfolio(spark, data_dir))


EXPECTED_VS_ACTUAL_EXPOSURE_SQL = f"""
    SELECT CASE grouping(purpose, risk_tier) WHEN 0 THEN 'cell' WHEN 1 THEN 'purpose' ELSE 'total' END AS level,
           purpose, risk_tier, count(*) AS total_loans, {sql.EXPOSURE} AS total_exposure,
           CAST(sum(default_probability) AS DECIMAL(18, 4)) AS expected_defaults,
           CAST(sum(default_probability * loan_amount) AS DECIMAL(28, 6)) AS expected_defaulted_amount,
           {sql.DEFAULTS} AS actual_defaults,
           CAST(sum(is_default * loan_amount) AS DECIMAL(22, 2)) AS actual_defaulted_amount
    FROM {sql.SCORED_LOANS} WHERE loan_amount IS NOT NULL AND default_probability BETWEEN 0 AND 1
    GROUP BY ROLLUP (purpose, risk_tier) HAVING count(*) > 0
"""


def risk_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative gains (share of defaults captured) and lift by risk decile, where decile 1 is riskiest."""
    return segments.decile_gains(*read_portfolio(spark, data_dir))


RISK_DECILE_GAINS_SQL = f"""
    WITH placed AS (
        SELECT *, 1 + 10 * (rank() OVER (ORDER BY default_probability DESC) - 1) // count(*) OVER () AS decile,
               nullif(sum(is_default) OVER (), 0) AS all_defaults, count(*) OVER () AS all_loans
        FROM {sql.SCORED_LOANS} WHERE default_probability BETWEEN 0 AND 1)
    SELECT CAST(decile AS INTEGER) AS decile, count(*) AS total_loans, {sql.DEFAULTS} AS total_defaults,
           min(default_probability) AS min_probability, max(default_probability) AS max_probability,
           sum(sum(is_default)) OVER (ORDER BY decile) / all_defaults AS captured_share,
           avg(is_default) / (all_defaults / all_loans) AS lift
    FROM placed GROUP BY decile, all_defaults, all_loans
"""


def approval_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved volume and default rate as the probability cutoff increases in steps of 0.05."""
    return policy.approval_curve(*read_portfolio(spark, data_dir))


APPROVAL_CURVE_SQL = f"""
    WITH usable AS {sql.LATEST_VALID_SCORED_LOANS},
    limits AS (SELECT CAST(step * 0.05 AS DECIMAL(5, 4)) AS max_probability FROM range(1, 21) steps(step))
    SELECT max_probability, count(*) AS approved_loans, count(*) / (SELECT count(*) FROM usable) AS approved_share,
           {sql.EXPOSURE} AS approved_exposure, {sql.DEFAULTS} AS approved_defaults,
           CAST(sum(CASE WHEN is_default = 1 THEN loan_amount ELSE 0 END) AS DECIMAL(22, 2))
               AS approved_defaulted_amount,
           {sql.DEFAULT_RATE} AS default_rate_pct
    FROM usable JOIN limits ON default_probability <= max_probability GROUP BY max_probability
    QUALIFY max_probability = min(max_probability) OVER (PARTITION BY count(*))
"""


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure exposure concentration by purpose: largest loan share, effective loan count and Gini coefficient."""
    return policy.exposure_concentration(read_table(spark, data_dir, "loans"))


EXPOSURE_CONCENTRATION_SQL = """
    WITH ranked AS (
        SELECT purpose, CAST(loan_amount AS DOUBLE) AS amount,
               row_number() OVER (PARTITION BY purpose ORDER BY loan_amount) AS place
        FROM loans WHERE loan_amount > 0)
    SELECT purpose, count(*) AS total_loans, max(amount) / sum(amount) AS largest_share,
           pow(sum(amount), 2) / sum(amount * amount) AS effective_loans,
           (2 * sum(place * amount) / sum(amount) - count(*) - 1) / count(*) AS gini
    FROM ranked GROUP BY purpose
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail quantiles of loan amount per tier, to show skew that the mean hides."""
    return segments.amount_quantiles(*read_portfolio(spark, data_dir))


def check_published_figures(
    spark: SparkSession,
    data_dir: str,
    published_metrics: Mapping[str, str] = PUBLISHED_FIGURES,
) -> DataFrame:
    """Recompute the published metrics from the stored tables and flag mismatches."""
    return headlines.check_published_metrics(
        *read_portfolio(spark, data_dir), published_metrics
    )


CHECK_PUBLISHED_FIGURES_SQL = f"""
    WITH pairs AS {sql.SCORED_LOANS},
    rates AS (
        SELECT dimension || '=' || segment AS figure, 100 * sum(is_default) / count(*) AS actual
        FROM {sql.unpivot("pairs", segments.DIMENSIONS, "dimension", "segment")} GROUP BY figure),
    actuals AS (
        SELECT * FROM rates
        UNION ALL SELECT 'total_loans', count(*) FROM pairs
        UNION ALL SELECT 'exposure_millions', sum(loan_amount) / 1e6 FROM pairs
        UNION ALL SELECT 'default_rate', 100 * sum(is_default) / count(*) FROM pairs
        UNION ALL
        SELECT 'high_to_low', max(actual) FILTER (figure = 'risk_tier=High')
                              / nullif(max(actual) FILTER (figure = 'risk_tier=Low'), 0)
        FROM rates)
    SELECT figure, CAST(written AS DOUBLE) AS published, actual,
           round(actual, CAST(length(split_part(written, '.', 2)) AS INTEGER)) IS NOT DISTINCT FROM published
               AS is_match
    FROM (VALUES {", ".join(map(str, PUBLISHED_FIGURES.items()))}) figures(figure, written)
    LEFT JOIN actuals USING (figure)
"""


def portfolio_loss_quantiles(
    spark: SparkSession, data_dir: str, correlation: float = 0.1
) -> DataFrame:
    """Estimate the 90%, 95% and 99% loss quantiles (value at risk) for the portfolio and each risk tier."""
    return losses.loss_quantiles(*read_portfolio(spark, data_dir), correlation)
