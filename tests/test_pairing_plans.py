"""Test that loan-score joins broadcast neither table, even when Spark underestimates their size."""

import pytest

from loanprism import scratch
from loanprism.models.classifiers import LOGISTIC, fit_logistic
from loanprism.operators import feeds, kpis
from loanprism.operators.score_checks import verify_scores
from loanprism.plans import scoring
from loanprism.queries import modelling, portfolio, upkeep
from loanprism.sources.tables import read_portfolio
from tests.support import get_final_plan, settings


@pytest.fixture(autouse=True)
def as_if_underestimated(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1 << 30}):
        yield


@pytest.fixture
def tier_checks(monkeypatch) -> list:
    """Capture the predicted-versus-actual default checks that scoring jobs run during a test."""
    checks = []

    def spy_verify_scores(loans, scores):
        checks.append(verify_scores(loans, scores))
        return checks[-1]

    monkeypatch.setattr(scoring, "verify_scores", spy_verify_scores)
    return checks


def assert_sort_merge_join(df):
    plan = get_final_plan(df)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_published_views_avoid_broadcast(spark, odd_dir):
    assert_sort_merge_join(portfolio.publish_kpi_views(spark, odd_dir))


def test_rescoring_verifies_scores_without_broadcast(spark, odd_dir, tier_checks):
    upkeep.rescore_with_saved_model(spark, odd_dir)
    (check,) = tier_checks
    assert_sort_merge_join(check)


@pytest.mark.parametrize("query", [upkeep.verify_scores, upkeep.tier_default_surprise])
def test_score_checks_avoid_broadcast(spark, odd_dir, query):
    assert_sort_merge_join(query(spark, odd_dir))


@pytest.mark.parametrize(
    ("loan_id", "broadcasts"), [("id", 0), ("IF(id % 3 = 0, 7, id)", 1)]
)
def test_loan_score_join_broadcasts_only_hot_keys(spark, loan_id, broadcasts):
    loans, scores = (
        spark.range(3_000).selectExpr(f"{key} AS loan_id") for key in ("id", loan_id)
    )
    plan = get_final_plan(kpis.join_loans_to_scores(loans, scores))
    assert (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) == (
        1,
        broadcasts,
    )


def test_retraining_verifies_scores_without_broadcast(spark, odd_dir, tier_checks):
    modelling.retrain_and_promote_scorecard(spark, odd_dir)
    (check,) = tier_checks
    assert_sort_merge_join(check)


def test_status_updates_for_many_loans_are_not_broadcast(spark):
    loans = spark.range(0, 200_000, 100).selectExpr(
        "id AS loan_id", "'Fully Paid' AS loan_status"
    )
    updates = spark.range(150_000).selectExpr(
        "id AS update_id",
        "id AS loan_id",
        "'Charged Off' AS loan_status",
        "now() AS changed_at",
    )
    updated_loans = feeds.apply_status_updates(loans, updates)
    assert_sort_merge_join(updated_loans)
    assert dict(updated_loans.groupBy("loan_status").count().collect()) == {
        "Charged Off": 1_500,
        "Fully Paid": 500,
    }


def test_decile_gains_avoid_broadcast(spark, odd_dir):
    assert_sort_merge_join(portfolio.risk_decile_gains(spark, odd_dir))


@pytest.mark.parametrize("query", [portfolio.approval_curve])
def test_deduplicated_score_join_avoids_broadcast(spark, odd_dir, query):
    assert_sort_merge_join(query(spark, odd_dir))


def test_loss_quantiles_join_avoids_broadcast(spark, odd_dir, monkeypatch):
    staged, original_stage = [], scratch.stage

    def spy_stage(df):
        staged.append(df)
        return original_stage(df)

    monkeypatch.setattr(scratch, "stage", spy_stage)
    portfolio.portfolio_loss_quantiles(spark, odd_dir)
    assert_sort_merge_join(staged[0])


def test_find_unscored_loans_avoids_broadcast(spark, odd_dir):
    assert_sort_merge_join(kpis.find_unscored_loans(*read_portfolio(spark, odd_dir)))


def test_training_verifies_scores_without_broadcast(filled_book, tier_checks):
    scoring.train_and_score(filled_book, {LOGISTIC: fit_logistic})
    (check,) = tier_checks
    assert_sort_merge_join(check)
