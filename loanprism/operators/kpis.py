"""The five KPI views over loans and their scores.

A loan is counted once per score row. Unscored loans and orphan scores are excluded.
Stored values are used as is, strings are compared exactly, and null is treated as its own segment.

Each view is a SQL template with ``{loans}`` and ``{scores}`` placeholders. The functions here bind them to
DataFrames, and the loan book binds them to its stored tables to create catalog views.

Loans and scores are joined with a sort-merge hint. Without it, Spark underestimates the size of a few columns
of a well-compressed table and collects millions of rows on the driver to broadcast them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from loanprism.functions.measures import LOAN_TOTALS, MEASURES, SCORE_TOTALS
from loanprism.functions.risk import IS_DEFAULT_SQL
from loanprism.operators.skew import join_one_to_many
from loanprism.schemas import RISK_SCORES

OVERVIEW_MEASURES = (
    "total_loans",
    "total_exposure",
    "avg_loan_amount",
    "total_defaults",
    "default_rate_pct",
    "total_defaulted_amount",
    "avg_default_probability_pct",
)
RISK_MEASURES = ("total_defaults", "default_rate_pct", "avg_default_prob_pct")


def _select_list(keys: Sequence[str], expressions: dict[str, str]) -> str:
    return ", ".join(
        [
            *keys,
            *(f"{expression} AS {name}" for name, expression in expressions.items()),
        ]
    )


def _join_query(columns: str, loans: str, scores: str) -> str:
    return f"SELECT /*+ MERGE(booked) */ {columns} FROM {loans} AS booked JOIN {scores} USING (loan_id)"


def _totals_query(keys: Sequence[str]) -> str:
    score_keys = ["loan_id", *(key for key in keys if key in RISK_SCORES.names)]
    scores = (
        f"SELECT {_select_list(score_keys, SCORE_TOTALS)} FROM {{scores}} GROUP BY ALL"
    )
    # Compute the flag before the join to avoid shuffling the status string.
    loans = f"SELECT *, {IS_DEFAULT_SQL} AS is_default FROM {{loans}}"
    return _join_query(_select_list(["*"], LOAN_TOTALS), f"({loans})", f"({scores})")


def _summary_query(keys: Sequence[str], measure_names: Sequence[str]) -> str:
    measures = {name: MEASURES[name] for name in measure_names}
    return f"SELECT {_select_list(keys, measures)} FROM ({_totals_query(keys)}) GROUP BY ALL"


_DETAIL_COLUMNS = f"""
    loan_id, loan_amount, term, installment, grade AS checking_status, sub_grade AS credit_history,
    employment_length, home_ownership, purpose, open_accounts AS existing_credits, loan_status,
    {IS_DEFAULT_SQL} AS is_default, default_probability,
    CAST(100 * default_probability AS DECIMAL(5, 2)) AS default_prob_pct, risk_tier, scored_at
"""

# Maps each summary view to its grouping columns and measures.
SUMMARIES = {
    "vw_portfolio_overview": ([], OVERVIEW_MEASURES),
    "vw_risk_tier_summary": (
        ["risk_tier"],
        ["total_loans", "total_exposure", "avg_loan_amount", *RISK_MEASURES],
    ),
    "vw_default_by_purpose": (
        ["purpose"],
        ["total_loans", "total_exposure", *RISK_MEASURES],
    ),
    "vw_default_by_employment": (
        ["employment_length"],
        ["total_loans", *RISK_MEASURES],
    ),
}

VIEWS = {
    **{name: _summary_query(*summary) for name, summary in SUMMARIES.items()},
    "vw_applicant_detail": _join_query(_DETAIL_COLUMNS, "{loans}", "{scores}"),
}


def _run_query(query: str, loans: DataFrame, scores: DataFrame) -> DataFrame:
    return loans.sparkSession.sql(query, loans=loans, scores=scores)


def join_loans_to_scores(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner join loans to scores, returning one row per matching pair.

    Both sides grow together, so this uses a shuffle join, except for hot loans with a large share of the
    scores. For aggregations, use ``compute_scored_totals`` instead.
    """
    return join_one_to_many(loans, scores, "loan_id")


def loans_and_scores(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the rows of ``join_loans_to_scores`` plus unscored loans and orphan scores, padded with nulls.

    Implemented as a right join plus an anti join because a hot key cannot be split in a full outer join.
    """
    all_scores = join_one_to_many(loans, scores, "loan_id", "right")
    return all_scores.unionByName(
        find_unscored_loans(loans, scores), allowMissingColumns=True
    )


def find_unscored_loans(loans: DataFrame, scores: DataFrame) -> DataFrame:
    return loans.hint("merge").join(
        scores.select("loan_id").distinct(), "loan_id", "left_anti"
    )


def compute_scored_totals(
    loans: DataFrame, scores: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return scored loans with the additive totals that the measures need, ready to be grouped by ``keys``.

    Scores are pre-aggregated by loan, and by any score columns in ``keys``, before the shuffle. A loan
    with millions of scores therefore contributes only a few rows to the join.
    """
    return _run_query(_totals_query(keys), loans, scores)


def segment_kpis(
    loans: DataFrame,
    scores: DataFrame,
    keys: Sequence[str],
    measure_names: Sequence[str],
) -> DataFrame:
    """Compute the named measures grouped by ``keys``, which may come from either table."""
    return _run_query(_summary_query(keys, measure_names), loans, scores)


def view(name: str, loans: DataFrame, scores: DataFrame) -> DataFrame:
    return _run_query(VIEWS[name], loans, scores)


def sort_by_risk_desc(df: DataFrame) -> DataFrame:
    """Sort a view by descending default rate (probability for applicant detail), breaking ties by the first column."""
    risk_col = (
        "default_rate_pct"
        if "default_rate_pct" in df.columns
        else "default_probability"
    )
    return df.orderBy(desc_nulls_last(risk_col), asc_nulls_last(df.columns[0]))


def portfolio_overview(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Summarize the scored portfolio in one row. With no scores, the count is 0 and the other measures are null."""
    return view("vw_portfolio_overview", loans, scores)


def risk_tier_summary(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Return loan count, exposure, defaults and predicted probability per stored risk tier."""
    return view("vw_risk_tier_summary", loans, scores)


def default_by_purpose(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Return exposure with actual and predicted default rates per loan purpose."""
    return view("vw_default_by_purpose", loans, scores)


def default_by_employment(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Return actual and predicted default rates by employment length."""
    return view("vw_default_by_employment", loans, scores)


def applicant_detail(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the rows of ``join_loans_to_scores`` with the original applicant attribute names, for drill-down.

    ``vw_applicant_detail`` returns the same rows, but relies on adaptive query execution to handle skew.
    """
    return loans.sparkSession.sql(
        f"SELECT {_DETAIL_COLUMNS} FROM {{pairs}}",
        pairs=join_loans_to_scores(loans, scores),
    )
