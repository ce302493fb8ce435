"""Shared definitions of the portfolio measures.

Every measure is derived from a few additive totals, so rows can be pre-aggregated (per loan, segment
or micro-batch) or retracted and still give exact results. The definitions are SQL strings because
catalog views need them in that form.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from loanprism.functions.ratios import percent_sql
from loanprism.functions.risk import default_flag

# Aggregates over a loan's score rows. A loan is counted once per score row.
SCORE_TOTALS = {
    "loan_rows": "count(*)",
    "probability_rows": "count(default_probability)",
    "probability_sum": "sum(CAST(default_probability AS DECIMAL(8, 4)))",
}

# A loan's contribution to the totals, weighted by `loan_rows`. Requires the `is_default` flag.
LOAN_TOTALS = {
    "amount_rows": "IF(loan_amount IS NULL, 0, loan_rows)",
    "amount_sum": "loan_rows * loan_amount",
    "default_rows": "loan_rows * is_default",
    "defaulted_amount_sum": "IF(is_default = 1, loan_rows * loan_amount, 0)",
}

TOTALS = (*SCORE_TOTALS, *LOAN_TOTALS)

MEASURES = {
    "total_loans": "coalesce(sum(loan_rows), 0)",
    "total_exposure": "IF(sum(amount_rows) > 0, CAST(sum(amount_sum) AS DECIMAL(22, 2)), NULL)",
    "avg_loan_amount": "try_divide(CAST(sum(amount_sum) AS DOUBLE), sum(amount_rows))",
    "total_defaults": "sum(default_rows)",
    "default_rate_pct": percent_sql("sum(default_rows)", "sum(loan_rows)"),
    "total_defaulted_amount": "CAST(sum(defaulted_amount_sum) AS DECIMAL(22, 2))",
    "avg_default_prob_pct": percent_sql(
        "sum(probability_sum)", "sum(probability_rows)"
    ),
    "avg_default_probability_pct": "try_divide(CAST(100 * sum(probability_sum) AS DOUBLE), sum(probability_rows))",
}


def measure_column(name: str) -> Column:
    return expr(MEASURES[name])


def measure_columns(*names: str) -> list[Column]:
    """Return an aliased aggregate for each measure. The input rows must have the totals columns."""
    return [measure_column(name).alias(name) for name in names]


def sum_columns(*names: str) -> list[Column]:
    """Return the sum of each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def with_loan_totals(loans: DataFrame, weight: Column | None = None) -> DataFrame:
    """Add the loan totals columns, scaled by ``weight`` (1 by default, -1 to retract a loan)."""
    loan_rows = (lit(1) if weight is None else weight).cast("long")
    weighted_loans = loans.withColumns(
        {"loan_rows": loan_rows, "is_default": default_flag()}
    )
    return weighted_loans.withColumns(
        {name: expr(sql) for name, sql in LOAN_TOTALS.items()}
    )
