import pytest

from loanprism.operators import drilldown, kpis
from loanprism.operators.drilldown import Slicers
from loanprism.sources.tables import read_portfolio
from tests.support import rows, table


@pytest.mark.parametrize("orphans", [0, 95, 500])
def test_top_risk_applicants_ignores_orphan_scores(spark, orphans):
    loans = table(spark, "loans", [{"loan_id": loan_id} for loan_id in range(30)])
    scores = [
        {"loan_id": loan_id, "default_probability": 0.9 if loan_id >= 0 else 1}
        for loan_id in range(-orphans, 30)
    ]
    top_applicants = drilldown.top_risk_applicants(
        loans, table(spark, "risk_scores", scores)
    )
    assert rows(top_applicants, "place", "loan_id") == [
        (loan_id + 1, loan_id) for loan_id in range(10)
    ]


def test_unset_slicer_matches_all_rows_and_empty_slicer_matches_none(spark, odd_dir):
    portfolio = read_portfolio(spark, odd_dir)
    assert rows(drilldown.filter_applicants(*portfolio, Slicers())) == rows(
        kpis.applicant_detail(*portfolio)
    )
    assert drilldown.filter_applicants(*portfolio, Slicers(purpose=[])).isEmpty()


def test_chart_totals_match_detail_counts_with_all_three_slicers(spark, odd_dir):
    portfolio = read_portfolio(spark, odd_dir)
    slicers = Slicers(["High", "Low"], ["business", "repairs", "None"], ["own", "rent"])
    chart = drilldown.probability_by_credit_history(*portfolio, slicers)
    detail_counts = (
        drilldown.filter_applicants(*portfolio, slicers)
        .groupBy("credit_history")
        .count()
    )
    assert rows(chart, "credit_history", "total_loans") == rows(detail_counts) != []


def test_views_sort_by_default_rate_descending(spark, odd_dir):
    by_purpose = kpis.sort_by_risk_desc(
        kpis.default_by_purpose(*read_portfolio(spark, odd_dir))
    )
    rates = [row.default_rate_pct for row in by_purpose.collect()]
    assert rates == sorted(rates, reverse=True)
