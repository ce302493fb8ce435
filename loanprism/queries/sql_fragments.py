"""DuckDB SQL fragments shared by the ``*_SQL`` reference queries."""

from loanprism.schemas import APPLICANT_FIELDS, CODED_FIELDS, INTEGER_FIELDS


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded half away from zero to two decimal places, using integer arithmetic."""
    scaled = f"CAST(10000 * ({numerator}) AS HUGEINT)"
    basis_points = f"sign({scaled}) * ((2 * abs({scaled}) + {denominator}) // nullif(2 * {denominator}, 0))"
    return f"CAST(CAST({basis_points} AS INTEGER) * 0.01 AS DECIMAL(5, 2))"


def date_trunc_utc(period: str, timestamp: str) -> str:
    return (
        f"CAST(date_trunc('{period}', make_timestamp(epoch_us({timestamp}))) AS DATE)"
    )


def is_probability(value: str) -> str:
    """Build a [0, 1] range check that also rejects NaN, which pushdown can miss as Parquet statistics ignore it."""
    return f"({value} BETWEEN 0 AND 1 AND NOT isnan({value}))"


def tier(probability: str) -> str:
    return f"CASE WHEN {probability} < 0.25 THEN 'Low' WHEN {probability} < 0.5 THEN 'Medium' ELSE 'High' END"


def round_probability(probability: str) -> str:
    basis_points = f"CAST(round_even({probability} * 10000, 0) AS INTEGER)"
    return f"CASE WHEN {is_probability(probability)} THEN CAST({basis_points} * 0.0001 AS DECIMAL(5, 4)) END"


def unpivot(
    relation: str,
    columns: tuple[str, ...],
    name_col: str,
    value_col: str,
    id_cols: str = "*",
) -> str:
    """Build SQL that unpivots ``columns`` into ``name_col`` and ``value_col``, retaining ``id_cols``."""
    selects = (
        f"SELECT '{col}' AS {name_col}, {col} AS {value_col}, {id_cols} FROM {relation}"
        for col in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def decoded(relation: str) -> str:
    """Build SQL that maps applicant codes to labels and ``default_label`` to ``is_default``."""
    label_exprs = ", ".join(
        f"(SELECT label FROM code_book WHERE attribute_name = '{name}' AND code = coded.{name}) AS {name}"
        for name in CODED_FIELDS
    )
    return f"""(
        SELECT * EXCLUDE (default_label) REPLACE ({label_exprs}),
               CASE default_label WHEN 1 THEN 0 WHEN 2 THEN 1 END AS is_default
        FROM {relation} coded)"""


def as_loans(relation: str, loan_id: str, member_id: str) -> str:
    """Build SQL that decodes applicant records and conforms them to the loans schema."""
    return f"""(
        SELECT {loan_id} AS loan_id, {member_id} AS member_id,
               CAST(credit_amount AS DECIMAL(12, 2)) AS loan_amount,
               CAST(credit_amount AS DECIMAL(12, 2)) AS funded_amount,
               duration_months || ' months' AS term, CAST(NULL AS DECIMAL(5, 2)) AS interest_rate,
               installment_rate AS installment, checking_status AS grade, credit_history AS sub_grade,
               employment_since AS employment_length, housing AS home_ownership,
               CAST(NULL AS DECIMAL(12, 2)) AS annual_income, foreign_worker AS verification_status,
               CAST(NULL AS DATE) AS issue_date,
               CASE is_default WHEN 0 THEN 'Fully Paid' WHEN 1 THEN 'Charged Off' END AS loan_status, purpose,
               CAST(NULL AS DECIMAL(5, 2)) AS dti, CAST(NULL AS INTEGER) AS delinq_2yrs,
               existing_credits AS open_accounts, existing_credits AS total_accounts,
               CAST(NULL AS DECIMAL(12, 2)) AS revolving_balance, CAST(NULL AS DECIMAL(5, 2)) AS revolving_util
        FROM {decoded(relation)})"""


def scorecard_terms(loans: str) -> str:
    """Build SQL for each feature's log-odds contribution (``term``) per scorable loan under the saved model."""
    from_clause = f"FROM {loans} loan WHERE {IS_COMPLETE}"
    weight_template = "coalesce((SELECT sum(weight) FROM saved_model m WHERE m.feature = '{0}'{1}), 0)"
    terms = {
        name: weight_template.format(name, f" AND m.category = loan.{name}")
        for name in TEXT_FEATURES
    }
    terms |= {
        name: f"{weight_template.format(name, '')} * CAST({name} AS DOUBLE)"
        for name in NUMERIC_FEATURES
    }
    selects = (
        f"SELECT loan_id, '{name}' AS feature, {term} AS term {from_clause}"
        for name, term in terms.items()
    )
    return f"({' UNION ALL '.join(selects)})"


def scorecard_probabilities(loans: str) -> str:
    """Build SQL for each scorable loan's default probability ``p`` under the saved model."""
    intercept = (
        "(SELECT coalesce(sum(weight), 0) FROM saved_model WHERE feature = 'intercept')"
    )
    return f"""(
        SELECT loan_id, 1 / (1 + exp(least(-(sum(term) + {intercept}), 700))) AS p
        FROM {scorecard_terms(loans)} GROUP BY loan_id)"""


TEXT_FEATURES = ("grade", "sub_grade", "employment_length", "home_ownership", "purpose")
NUMERIC_FEATURES = ("installment", "open_accounts", "loan_amount")
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_FEATURES)

IS_DEFAULT = "CASE WHEN loan_status = 'Charged Off' THEN 1 ELSE 0 END"
DEFAULTS = "CAST(sum(is_default) AS BIGINT)"
EXPOSURE = "CAST(sum(loan_amount) AS DECIMAL(22, 2))"
DEFAULT_RATE = percent("sum(is_default)", "count(*)")
MEAN_PROBABILITY = percent("sum(default_probability)", "count(default_probability)")

SCORED_LOANS = f"(SELECT *, {IS_DEFAULT} AS is_default FROM loans JOIN risk_scores USING (loan_id))"

LATEST_VALID_SCORED_LOANS = f"""(
    SELECT * FROM {SCORED_LOANS} WHERE default_probability BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY loan_id
        ORDER BY scored_at DESC NULLS LAST, default_probability DESC, risk_tier DESC NULLS LAST) = 1)"""

TIERED_FEED = """(
    SELECT DISTINCT * FROM score_feed WHERE scored_at IS NOT NULL AND risk_tier IN ('Low', 'Medium', 'High'))"""

VALID_UPDATES = """(
    SELECT DISTINCT * FROM status_updates
    WHERE changed_at IS NOT NULL AND loan_status IN ('Fully Paid', 'Charged Off'))"""

_POSITIONS = {name: position for position, name in enumerate(APPLICANT_FIELDS, start=1)}
_BAD_INTEGER = " ".join(
    f"WHEN NOT regexp_full_match(fields[{_POSITIONS[name]}], '(-?[0-9]{{1,9}})?') THEN '{name}'"
    for name in INTEGER_FIELDS
)
_TYPED_FIELDS = ", ".join(
    f"TRY_CAST(nullif(fields[{position}], '') AS {'INTEGER' if name in INTEGER_FIELDS else 'VARCHAR'}) AS {name}"
    for name, position in _POSITIONS.items()
)

VALIDATED_LINES = f"""(
    SELECT *, CASE WHEN len(fields) = 21 THEN CASE {_BAD_INTEGER} END END AS bad_field,
           CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
                WHEN len(fields) <> 21 THEN 'field_count'
                WHEN bad_field IS NOT NULL THEN 'bad_integer' END AS reason
    FROM (SELECT *, string_split(line_text, ' ') AS fields FROM applicant_lines))"""

PARSED_LINES = f"""(
    SELECT line_id, source_file, line_text, {_TYPED_FIELDS} FROM {VALIDATED_LINES} WHERE reason IS NULL)"""
