"""Boosting and the model experiments must recover a synthetic labelling rule from small edge-case tables."""

import numpy as np
import pytest

from loanprism.models import experiments
from loanprism.models.classifiers import BoostingSettings
from loanprism.models.training import standard_candidates, train
from loanprism.queries import sql_fragments as sql
from tests import brute_force, odd_tables
from tests.support import rows, table

FAST_BOOSTING_SETTINGS = BoostingSettings(trees=4)


@pytest.fixture(scope="module")
def loans(spark):
    """Return loans that default at the lowest and highest installment rates, a rule no linear model can fit."""
    records = odd_tables.build_tables()["loans"]
    for i, loan in enumerate(records):
        is_default = loan["installment"] in (1, 4)
        loan["loan_status"] = (
            "Charged Off"
            if is_default
            else ["Fully Paid", *odd_tables.EDGE_CASE_STATUSES][i % 6]
        )
    return table(spark, "loans", records)


@pytest.fixture(scope="module")
def complete_ids(loans) -> list[int]:
    return [loan_id for (loan_id,) in rows(loans.where(sql.IS_COMPLETE), "loan_id")]


def test_boosting_is_selected_and_classifies_holdout_loans_correctly(
    loans, complete_ids
):
    training = train(loans, standard_candidates(FAST_BOOSTING_SETTINGS))
    result = training.predictions().toPandas()
    assert sorted(result.loan_id) == complete_ids
    assert (
        training.winner == "boosting"
        and training.aucs["boosting"] == 1
        and training.aucs["logistic"] < 0.7
    )
    assert (result.prediction == result.is_default).all()


def test_cross_validation_recovers_rule_in_every_fold(loans, complete_ids):
    result = experiments.cross_validate(
        loans, boosting=FAST_BOOSTING_SETTINGS
    ).toPandas()
    assert sorted(result.loan_id) == complete_ids
    assert set(result.auc_boosting) == {1}
    for _, fold in result.groupby("fold"):
        auc = brute_force.auc(fold.is_default, fold.probability_logistic)
        assert list(fold.auc_logistic.unique()) == pytest.approx([auc])


def test_tuning_selects_smallest_model_with_best_auc(loans, complete_ids, store):
    result = experiments.tune_boosting(
        loans, store, depths=(1, 2, 3), tree_counts=(1, 3)
    ).toPandas()
    assert result[result.is_best][["depth", "trees", "test_auc"]].values.tolist() == [
        [2, 1, 1]
    ]
    assert set(result.train_rows + result.test_rows) == {len(complete_ids)}

    # Depth-2 trees predict every loan with the same confidence, so training and holdout log loss are equal.
    holdout = (
        store.read("tuning_predictions").where("depth = 2 AND trees = 3").toPandas()
    )
    log_loss = -np.log(
        np.where(holdout.is_default, holdout.probability, 1 - holdout.probability)
    ).mean()
    assert result.set_index(["depth", "trees"]).train_log_loss[2, 3] == pytest.approx(
        log_loss
    )


def test_only_predictive_feature_gets_all_importance(loans):
    top_feature, *other_features = rows(
        experiments.feature_importance(loans, FAST_BOOSTING_SETTINGS),
        "place",
        "feature",
        "importance",
    )
    assert (
        top_feature == (1, "installment", pytest.approx(1)) and len(other_features) == 7
    )


def test_only_wide_feature_set_recovers_duration_rule(spark, code_book):
    records = [
        record
        for seed in range(3)
        for record in odd_tables.build_tables(seed)["applicants"]
    ]
    for i, record in enumerate(records):
        record["applicant_id"] = i
        if record.get("default_label") in (1, 2):
            record["default_label"] = (
                2 if (record.get("duration_months") or 0) > 5 else 1
            )
    result = experiments.compare_feature_sets(
        table(spark, "applicants", records), code_book, FAST_BOOSTING_SETTINGS
    ).first()
    assert result.auc_wide == 1 and result.auc_narrow < 0.7
