"""Queries that measure how applicant attributes are associated with default and with high risk scores."""

from pyspark.sql import DataFrame, SparkSession

from loanprism.models import fairness
from loanprism.operators import attributes
from loanprism.queries import sql_fragments as sql
from loanprism.schemas import CODED_FIELDS
from loanprism.sources.tables import read_table, read_tables


def default_rate_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default rate and exposure per label of every coded attribute, including those not in the loans table."""
    return attributes.default_rate_by_label(
        *read_tables(spark, data_dir, "applicants", "code_book")
    )


DEFAULT_RATE_BY_ATTRIBUTE_SQL = f"""
    WITH labelled AS (SELECT * FROM {sql.decoded("applicants")} WHERE is_default IS NOT NULL)
    SELECT attribute_name, label, count(*) AS total_applicants, {sql.DEFAULTS} AS total_defaults,
           CAST(sum(credit_amount) AS BIGINT) AS total_exposure, {sql.DEFAULT_RATE} AS default_rate_pct
    FROM {sql.unpivot("labelled", CODED_FIELDS, "attribute_name", "label")} GROUP BY attribute_name, label
"""


def weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence (WoE) per label as scorecard input. Positive values indicate higher default risk."""
    return attributes.weight_of_evidence(
        *read_tables(spark, data_dir, "applicants", "code_book")
    )


WEIGHT_OF_EVIDENCE_SQL = f"""
    WITH smoothed AS (
        SELECT *, total_defaults + 5e-1 AS bad, total_applicants - total_defaults + 5e-1 AS good
        FROM ({DEFAULT_RATE_BY_ATTRIBUTE_SQL})),
    shares AS (
        SELECT *, bad / sum(bad) OVER labels AS b, good / sum(good) OVER labels AS g
        FROM smoothed WINDOW labels AS (PARTITION BY attribute_name))
    SELECT attribute_name, label, total_applicants, ln(b / g) AS weight_of_evidence,
           (b - g) * ln(b / g) AS information_value
    FROM shares
"""


def attribute_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information value (IV) of each coded attribute, to guide feature selection."""
    return attributes.information_value(
        *read_tables(spark, data_dir, "applicants", "code_book")
    )


ATTRIBUTE_INFORMATION_VALUE_SQL = f"""
    SELECT attribute_name, CAST(count(*) AS INTEGER) AS label_count, sum(information_value) AS information_value
    FROM ({WEIGHT_OF_EVIDENCE_SQL}) GROUP BY attribute_name
"""


def default_rate_by_numeric_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate by decile of age, credit amount and duration."""
    return attributes.default_rate_by_decile(read_table(spark, data_dir, "applicants"))


DEFAULT_RATE_BY_NUMERIC_DECILE_SQL = f"""
    WITH placed AS (
        SELECT attribute_name, value, default_label - 1 AS is_default,
               CASE WHEN value IS NULL THEN 0
                    ELSE 1 + 10 * (rank() OVER (PARTITION BY attribute_name ORDER BY value NULLS LAST) - 1)
                             // count(value) OVER (PARTITION BY attribute_name) END AS decile
        FROM {sql.unpivot("applicants", ("age", "credit_amount", "duration_months"), "attribute_name", "value")}
        WHERE default_label IN (1, 2))
    SELECT attribute_name, CAST(decile AS INTEGER) AS decile, min(value) AS min_value, max(value) AS max_value,
           count(*) AS total_applicants, {sql.DEFAULTS} AS total_defaults, {sql.DEFAULT_RATE} AS default_rate_pct
    FROM placed GROUP BY attribute_name, decile
"""


def high_risk_by_protected_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the approved scorecard's High tier rates by age, sex and origin, as a fair-lending check."""
    return fairness.high_risk_by_protected_group(
        *read_tables(spark, data_dir, "applicants", "code_book", "saved_model")
    )


HIGH_RISK_BY_PROTECTED_GROUP_SQL = f"""
    WITH scored AS (
        SELECT personal_status, foreign_worker, is_default, CAST(p >= 0.5 AS INTEGER) AS is_high,
               CASE WHEN age BETWEEN 62 AND 120 THEN '62 or older' WHEN age BETWEEN 25 AND 61 THEN '25 to 61'
                    WHEN age BETWEEN 18 AND 24 THEN 'under 25' END AS age
        FROM {sql.decoded("applicants")}
        JOIN {sql.scorecard_probabilities(sql.as_loans("applicants", "applicant_id", "NULL"))}
          ON loan_id = applicant_id)
    SELECT attribute_name, protected_group, count(*) AS total_applicants, CAST(sum(is_high) AS BIGINT) AS rated_high,
           avg(is_high) AS high_rate, avg(is_default) AS default_rate,
           avg(is_high) FILTER (is_default = 0) AS false_alarm_rate,
           avg(is_high) / (SELECT nullif(avg(is_high), 0) FROM scored) AS rate_ratio
    FROM {sql.unpivot("scored", ("personal_status", "age", "foreign_worker"), "attribute_name", "protected_group")}
    GROUP BY attribute_name, protected_group
"""
