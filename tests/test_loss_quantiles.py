"""Test estimated loss quantiles against the exact distribution, computed by convolution for integer amounts."""

from statistics import NormalDist

import numpy as np
import pytest

from loanprism.models.losses import loss_quantiles
from loanprism.queries import portfolio
from loanprism.sources.tables import read_portfolio
from tests.support import day, rows, write_tables

# Loan cohorts per tier, as (loan count, default probability, loan amount).
TIERS = {
    "three loans": [(1, 0.3, 7), (1, 0.08, 100), (1, 0.02, 31)],
    "equal loans": [(6_000, 0.2, 5)],
    "a few giants": [(3_000, 0.1, 2), (2_000, 0.4, 3), (3, 0.04, 2_500)],
    "rare defaults": [(2_000, 0.0003, 9)],
    None: [(5, 0, 10), (2, 1, 4)],
}


def compute_exact_loss_cdf(
    cohorts: list[tuple[int, float, int]], correlation: float
) -> np.ndarray:
    """Return the loss CDF, P(loss <= k) for k = 0, 1, 2, ..."""
    normal = NormalDist()
    size = sum(count * amount for count, _, amount in cohorts) + 1
    phase_shifts = {
        amount: np.exp(-2j * np.pi * amount * np.arange(size // 2 + 1) / size)
        for *_, amount in cohorts
    }
    spectrum = 0
    systematic_factors = np.linspace(-5, 5, 501) if correlation else np.zeros(1)
    weights = np.exp(-(systematic_factors**2) / 2)
    for factor, weight in zip(systematic_factors, weights / weights.sum()):
        for count, prob, amount in cohorts:
            if 0 < prob < 1:
                prob = normal.cdf(
                    (normal.inv_cdf(prob) - correlation**0.5 * factor)
                    / (1 - correlation) ** 0.5
                )
            weight = weight * (1 - prob + prob * phase_shifts[amount]) ** count
        spectrum += weight
    return np.fft.irfft(spectrum, size).cumsum()


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    loan_specs = [
        (tier, *loan)
        for tier, cohorts in TIERS.items()
        for count, *loan in cohorts
        for _ in range(count)
    ]
    loans = [
        {"loan_id": loan_id, "loan_amount": amount}
        for loan_id, (*_, amount) in enumerate(loan_specs)
    ]
    scores = [
        {
            "loan_id": loan_id,
            "risk_tier": tier,
            "default_probability": prob,
            "scored_at": day(1),
        }
        for loan_id, (tier, prob, _) in enumerate(loan_specs)
    ]
    # A superseded score, a newer invalid score and a loan with a non-positive amount must all be ignored.
    scores += [
        {"loan_id": 0, "default_probability": prob, "scored_at": day(n)}
        for n, prob in ((0, 0.9), (2, -1))
    ]
    scores.append({"loan_id": -1, "default_probability": 0.5})
    tables = {
        "loans": [*loans, {"loan_id": -1, "loan_amount": 0}],
        "risk_scores": scores,
    }
    return write_tables(tmp_path_factory.mktemp("losses"), tables)


@pytest.mark.parametrize("correlation", [0.1, 0])
def test_loss_quantiles_match_exact_distribution_within_tolerance(
    spark, folder, correlation
):
    result = portfolio.portfolio_loss_quantiles(spark, folder, correlation).collect()
    groups = {("tier", tier): cohorts for tier, cohorts in TIERS.items()} | {
        ("total", None): sum(TIERS.values(), [])
    }
    assert len(result) == 3 * len(groups)
    for group, cohorts in groups.items():
        cdf = compute_exact_loss_cdf(cohorts, correlation)
        for row in (row for row in result if (row.level, row.risk_tier) == group):
            tolerance = (100 - row.percent) / 4
            lower, upper = np.searchsorted(
                cdf, [(row.percent - tolerance) / 100, (row.percent + tolerance) / 100]
            )
            assert lower <= float(row.loss_quantile) <= upper, row
            assert row.total_loans == sum(count for count, *_ in cohorts)
            assert row.total_exposure == sum(
                count * amount for count, _, amount in cohorts
            )
            assert float(row.expected_loss) == pytest.approx(sum(map(np.prod, cohorts)))


def test_loss_quantiles_are_independent_of_partitioning(spark, folder):
    loans, scores = read_portfolio(spark, folder)
    expected, actual = (
        rows(loss_quantiles(loans.repartition(n), scores, scenarios=1_000))
        for n in (1, 5)
    )
    assert expected == actual


def test_empty_portfolio_returns_no_rows(spark, empty_dir):
    assert portfolio.portfolio_loss_quantiles(spark, empty_dir).isEmpty()
