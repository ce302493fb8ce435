"""A synthetic loan book with the same counts as the public Statlog credit data must reproduce its published figures."""

from decimal import Decimal

import pytest

from loanprism.queries import portfolio
from tests.support import rows, write_tables

# (loan count, default count) for selected segments. The remainder of the 1,000 loans get the value "rest".
SEGMENTS = {
    "purpose": {"education": (50, 22), "others": (12, 5)},
    "employment_length": {"< 1 year": (172, 70), "4-7 years": (174, 39)},
    "risk_tier": {"High": (188, 103), "Low": (490, 67)},
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    loans, scores = [], []
    for is_default, count, exposure in (
        (True, 300, 1_181_438),
        (False, 700, 3_271_258 - 1_181_438),
    ):
        values_by_column = {
            column: [
                name
                for name, (total, defaults) in sizes.items()
                for _ in range(defaults if is_default else total - defaults)
            ]
            for column, sizes in SEGMENTS.items()
        }
        for i in range(count):
            loan = {
                column: names[i] if i < len(names) else "rest"
                for column, names in values_by_column.items()
            }
            scores.append({"loan_id": len(loans), "risk_tier": loan.pop("risk_tier")})
            status = "Charged Off" if is_default else "Fully Paid"
            loans.append(
                loan
                | {
                    "loan_id": len(loans),
                    "loan_amount": (exposure + i) // count,
                    "loan_status": status,
                }
            )
    return write_tables(
        tmp_path_factory.mktemp("published"), {"loans": loans, "risk_scores": scores}
    )


def test_views_reproduce_published_figures(spark, folder):
    (overview,) = rows(portfolio.portfolio_overview(spark, folder))
    assert overview[:6] == (
        1_000,
        3_271_258,
        3_271.258,
        300,
        Decimal("30.00"),
        1_181_438,
    )
    by_purpose = dict(
        rows(portfolio.default_by_purpose(spark, folder), "purpose", "default_rate_pct")
    )
    assert (by_purpose["education"], by_purpose["others"]) == (
        Decimal("44.00"),
        Decimal("41.67"),
    )
    by_employment = dict(
        rows(
            portfolio.default_by_employment(spark, folder),
            "employment_length",
            "default_rate_pct",
        )
    )
    assert (by_employment["< 1 year"], by_employment["4-7 years"]) == (
        Decimal("40.70"),
        Decimal("22.41"),
    )


def test_all_published_figures_match(spark, folder):
    assert (
        rows(portfolio.check_published_figures(spark, folder), "is_match")
        == [(True,)] * 10
    )


@pytest.mark.parametrize(
    ("written", "is_match"), [("41.7", True), ("41.6", False), ("42.0", False)]
)
def test_figures_are_compared_at_published_precision(spark, folder, written, is_match):
    result = portfolio.check_published_figures(
        spark, folder, {"purpose=others": written, "purpose=absent": "0"}
    )
    assert rows(result) == [
        ("purpose=absent", 0, None, False),
        ("purpose=others", float(written), 500 / 12, is_match),
    ]
