"""Sketch-based queries must match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from loanprism.queries import portfolio, trends
from loanprism.queries import sql_fragments as sql
from tests.support import data_dir, run_sql


@pytest.fixture(params=["large", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return (
        data_dir("sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    statement = f"""
        SELECT risk_tier, list(loan_amount ORDER BY loan_amount) AS amounts
        FROM {sql.SCORED_LOANS} WHERE loan_amount IS NOT NULL GROUP BY risk_tier
    """
    amounts_by_tier = {
        row["risk_tier"]: row["amounts"]
        for row in run_sql(statement, folder).to_pylist()
    }
    result = portfolio.approx_amount_quantiles(spark, folder).collect()
    assert len(result) == 6 * len(amounts_by_tier)
    for tier, amounts in amounts_by_tier.items():
        quantiles = sorted(row[1:] for row in result if row.risk_tier == tier)
        assert [percentile for percentile, *_ in quantiles] == [5, 25, 50, 75, 95, 99]
        assert [amount for *_, amount in quantiles] == sorted(
            amount for *_, amount in quantiles
        )
        for percentile, total_loans, amount in quantiles:
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            rank_tolerance = 0.001 * len(amounts) + 1
            assert total_loans == len(amounts) and min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= len(amounts) * percentile / 100
                <= max_rank + rank_tolerance
            )


def test_distinct_loan_estimates_are_within_five_percent(spark, folder):
    statement = f"""
        SELECT risk_tier, {sql.date_trunc_utc("month", "scored_at")} AS month, list(loan_id) AS loans
        FROM {sql.TIERED_FEED} GROUP BY ALL ORDER BY month
    """
    result = {
        (row.risk_tier, row.month): row
        for row in trends.approx_rescored_loans(spark, folder).collect()
    }
    seen_loan_ids = {"Low": set(), "Medium": set(), "High": set()}
    for exact in run_sql(statement, folder).to_pylist():
        row = result.pop((exact["risk_tier"], exact["month"]))
        seen_loan_ids[row.risk_tier].update(exact["loans"])
        assert row.total_scores == len(exact["loans"])
        assert row.loans_in_month == pytest.approx(
            len(set(exact["loans"])), rel=0.05, abs=2
        )
        assert row.loans_to_date == pytest.approx(
            len(seen_loan_ids[row.risk_tier]), rel=0.05, abs=2
        )
    assert not result
