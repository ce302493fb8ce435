"""Check logistic regression against an exact reference solution, and boosting by its performance on holdout loans."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, when

from loanprism.models import classifiers, experiments
from loanprism.models.binning import fit_bins
from loanprism.models.classifiers import BoostingSettings, SingleClassError
from loanprism.models.features import LOAN_FEATURES
from loanprism.models.risk_model import RiskModel
from loanprism.models.scorecard import apply_scorecard, fit_scorecard
from loanprism.models.training import prepare_training_data
from loanprism.queries import intake, modelling
from loanprism.queries import sql_fragments as sql
from loanprism.sources.tables import read_table
from tests import brute_force
from tests.support import data_dir, rows, run_sql

FEATURE_NAMES = LOAN_FEATURES.names

# A small ensemble is enough because the experiment logic does not depend on the number of trees.
FAST_BOOSTING_SETTINGS = BoostingSettings(trees=25)


def load_complete_features(folder: str) -> pd.DataFrame:
    return run_sql(
        f"SELECT * FROM ({modelling.ASSEMBLE_FEATURES_SQL}) WHERE is_complete", folder
    ).to_pandas()


def compute_reference_probabilities(
    train: pd.DataFrame, to_score: pd.DataFrame
) -> np.ndarray:
    weights = brute_force.fit_logistic_regression(
        train[FEATURE_NAMES], train.is_default
    )
    return brute_force.predict_logistic_probabilities(to_score[FEATURE_NAMES], weights)


@pytest.fixture(scope="module")
def medium_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def loans(spark, medium_dir):
    return read_table(spark, medium_dir, "loans")


@pytest.fixture(params=["small_dir", "medium_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_logistic_weights_match_exact_solution(spark, folder):
    features = load_complete_features(folder)
    weights = dict(modelling.logistic_coefficients(spark, folder).collect())
    expected_weights = brute_force.fit_logistic_regression(
        features[FEATURE_NAMES], features.is_default
    )
    errors = (
        np.array([weights.pop(name) for name in ["intercept", *FEATURE_NAMES]])
        - expected_weights
    )
    assert (
        np.abs(brute_force.add_intercept(features[FEATURE_NAMES]) * errors).max() < 1e-5
    )
    assert not weights


def test_logistic_model_is_fitted_on_training_rows_only(spark, folder):
    features = load_complete_features(folder)
    result = (
        modelling.fit_logistic(spark, folder)
        .toPandas()
        .merge(features, validate="one_to_one")
    )
    test = result[result.is_test]
    assert (len(result), len(test)) == (len(features), -(-len(features) // 5))
    assert (
        np.abs(
            result.probability
            - compute_reference_probabilities(result[~result.is_test], result)
        ).max()
        < 1e-5
    )
    assert (result.prediction == (result.probability > 0.5)).all()
    assert list(result.test_auc.unique()) == pytest.approx(
        [brute_force.auc(test.is_default, test.probability)]
    )


def test_fitted_scorecard_matches_one_hot_encoded_reference_model(spark, folder):
    complete_loans = run_sql(
        f"SELECT *, {sql.IS_DEFAULT} AS is_default FROM loans WHERE {sql.IS_COMPLETE}",
        folder,
    ).to_pandas()
    one_hot = pd.get_dummies(complete_loans[list(LOAN_FEATURES.categorical)])
    design_matrix = pd.concat(
        [one_hot, complete_loans[list(LOAN_FEATURES.numeric)]], axis=1
    )
    expected = brute_force.predict_logistic_probabilities(
        design_matrix,
        brute_force.fit_logistic_regression(design_matrix, complete_loans.is_default),
    )

    scorecard = modelling.fit_scorecard(spark, folder)
    probability_by_loan = dict(
        rows(
            apply_scorecard(read_table(spark, folder, "loans"), scorecard),
            "loan_id",
            "probability",
        )
    )
    assert scorecard.count() == 1 + design_matrix.shape[1]
    assert (
        np.abs(complete_loans.loan_id.map(probability_by_loan) - expected).max() < 1e-4
    )


def test_rare_category_that_always_defaults_gets_weight_and_high_score(loans):
    is_rare = col("member_id") % 250 == 0
    modified_loans = loans.withColumns(
        {
            "purpose": when(is_rare, "rare").otherwise(col("purpose")),
            "loan_status": when(is_rare, "Charged Off").otherwise(col("loan_status")),
        }
    )
    rare_scores = apply_scorecard(
        modified_loans.where(is_rare), fit_scorecard(modified_loans)
    )
    assert (
        30 <= rare_scores.count() <= 45
        and rare_scores.agg(avg("probability")).first()[0] > 0.85
    )


def test_trees_split_between_nearly_equal_amounts(loans):
    is_default = col("is_default") == 1
    train = prepare_training_data(loans)[1].withColumn(
        "loan_amount", when(is_default, 10_040).otherwise(10_010)
    )
    predictions = classifiers.predict(
        classifiers.fit_boosting(train, settings=BoostingSettings(trees=2)), train
    )
    assert predictions.where((col("probability") > 0.5) != is_default).isEmpty()


def test_standard_boosting_ranks_well_and_is_calibrated(spark, medium_dir):
    features = load_complete_features(medium_dir)
    result = (
        modelling.fit_boosting(spark, medium_dir)
        .toPandas()
        .merge(features, validate="one_to_one")
    )
    train = result[~result.is_test]
    test = result[result.is_test]
    assert len(result) == len(features)
    assert list(result.test_auc.unique()) == pytest.approx(
        [brute_force.auc(test.is_default, test.probability)]
    )
    assert result.test_auc[0] > 0.67
    assert train.probability.mean() == pytest.approx(train.is_default.mean(), abs=0.02)
    assert result.probability.between(0, 1).all()
    assert (result.groupby(FEATURE_NAMES).probability.nunique() == 1).all()


def test_trees_treat_codes_as_ordinal_and_truncated_ensemble_matches_smaller_fit(
    spark, odd_dir
):
    _, train = prepare_training_data(read_table(spark, odd_dir, "loans"))
    large_model, small_model = (
        classifiers.fit_boosting(train, settings=BoostingSettings(trees=num_trees))
        for num_trees in (6, 3)
    )
    ensemble = large_model.stages[-1]
    assert [tree.depth for tree in ensemble.trees] == [4] * 6
    assert " in {" not in ensemble.toDebugString
    truncated_model = classifiers.truncate_ensemble(spark, large_model, 3)
    actual, expected = (
        dict(rows(classifiers.predict(m, train), "loan_id", "probability"))
        for m in (truncated_model, small_model)
    )
    assert actual == pytest.approx(expected)


def test_merged_rows_get_same_predictions_as_original_rows(loans):
    _, train = prepare_training_data(loans)
    model = classifiers.fit_boosting(train, settings=BoostingSettings(trees=3, bins=4))
    merged = classifiers.merge_equivalent_rows(model, train)
    merged_groups, original_groups = (
        classifiers.predict(model, df).groupBy("is_default", "probability")
        for df in (merged, train)
    )
    assert rows(merged_groups.sum("weight")) == rows(original_groups.count())
    assert merged.count() < 0.9 * train.count()


def test_bins_are_equal_frequency_keep_rare_values_and_ignore_partitioning(spark):
    df = spark.range(50_000).selectExpr(
        "exp(id / 4000) - 3 AS amount", "int(id = 7) AS rare", "5 AS constant"
    )
    bucketizer = fit_bins(df, df.columns, 16)
    assert (
        fit_bins(df.repartition(3), df.columns, 16).getSplitsArray()
        == bucketizer.getSplitsArray()
    )
    bin_sizes = {
        name: rows(bucketizer.transform(df).groupBy(f"{name}_bin").count(), "count")
        for name in df.columns
    }
    assert len(bin_sizes["amount"]) == 16 and all(
        size == 3_125 for (size,) in bin_sizes["amount"]
    )
    assert (bin_sizes["rare"], bin_sizes["constant"]) == (
        [(1,), (49_999,)],
        [(50_000,)],
    )


@pytest.mark.parametrize("fit", [classifiers.fit_logistic, classifiers.fit_boosting])
@pytest.mark.parametrize("kept", ["is_default = 0", "is_default = 1", "false"])
def test_training_requires_both_classes(spark, odd_dir, fit, kept):
    with pytest.raises(SingleClassError):
        fit(prepare_training_data(read_table(spark, odd_dir, "loans"))[1].where(kept))


def test_coefficients_are_empty_without_both_classes(spark, empty_dir):
    assert modelling.logistic_coefficients(spark, empty_dir).isEmpty()


def test_new_applicants_are_scored_consistently_with_loans(spark, folder):
    encoders = (
        run_sql(modelling.ENCODE_LABELS_SQL, folder)
        .to_pandas()
        .set_index(["feature", "category"])
        .code
    )
    expected = (
        run_sql(intake.CONFORM_LOANS_SQL, folder)
        .to_pandas()
        .set_index("loan_id")
        .sort_index()
    )
    for name in LOAN_FEATURES.categorical:
        expected[name] = expected[name].fillna("None").map(encoders[name])
    has_missing_numeric = expected[list(LOAN_FEATURES.numeric)].isna().any(axis=1)
    is_scored = expected[FEATURE_NAMES].notna().all(axis=1)

    result = (
        modelling.score_new_applicants(spark, folder)
        .toPandas()
        .set_index("applicant_id")
        .sort_index()
    )
    expected_outcomes = np.select(
        [is_scored, has_missing_numeric], ["scored", "missing_number"], "unseen_label"
    )
    assert list(result.outcome) == list(expected_outcomes)
    assert result[~is_scored][["probability", "risk_tier"]].isna().all(axis=None)
    scored = result[is_scored]
    assert (
        np.abs(
            scored.probability
            - compute_reference_probabilities(
                load_complete_features(folder), expected[is_scored]
            )
        ).max()
        < 1e-4
    )
    expected_tiers = np.select(
        [scored.probability < 0.25, scored.probability < 0.5], ["Low", "Medium"], "High"
    )
    assert list(scored.risk_tier) == list(expected_tiers)


def test_reloaded_boosting_model_scores_identically_and_flags_unseen_labels(
    spark, small_dir, code_book, tmp_path
):
    encoders, train = prepare_training_data(
        read_table(spark, small_dir, "loans").where("NOT purpose <=> 'business'")
    )
    model = RiskModel(
        encoders, classifiers.fit_boosting(train, settings=BoostingSettings(trees=3))
    )
    model.save(str(tmp_path))
    applicants = read_table(spark, small_dir, "applicants")
    scores = RiskModel.load(spark, str(tmp_path)).score_applicants(
        applicants, code_book
    )
    assert rows(scores) == rows(model.score_applicants(applicants, code_book))
    business_scores = scores.join(
        applicants.where("purpose = 'A49'").dropna(), "applicant_id"
    )
    assert set(rows(business_scores, "outcome", "probability")) == {
        ("unseen_label", None)
    }


def test_cross_validation_returns_out_of_fold_predictions(loans, medium_dir):
    features = load_complete_features(medium_dir)
    result = (
        experiments.cross_validate(loans, boosting=FAST_BOOSTING_SETTINGS)
        .toPandas()
        .merge(features, validate="one_to_one")
    )
    assert len(result) == len(features) and set(result.fold) == {0, 1, 2}
    for fold_id, fold in result.groupby("fold"):
        assert (
            np.abs(
                fold.probability_logistic
                - compute_reference_probabilities(result[result.fold != fold_id], fold)
            ).max()
            < 1e-5
        )
        for name in ("logistic", "boosting"):
            auc = brute_force.auc(fold.is_default, fold[f"probability_{name}"])
            assert list(fold[f"auc_{name}"].unique()) == pytest.approx([auc])
    assert result.auc_boosting.min() > 0.67


def test_tuning_evaluates_full_grid_on_same_split(loans, store):
    result = experiments.tune_boosting(loans, store, tree_counts=(5, 10, 25)).toPandas()
    losses = result.pivot(
        index="trees", columns="depth", values="train_log_loss"
    ).to_numpy()
    assert (np.diff(losses, axis=0) < 0).all() and (np.diff(losses, axis=1) < 0).all()
    assert set(zip(result.train_rows, result.test_rows)) == {(7_960, 1_990)}
    assert list(result[result.is_best].test_auc) == [result.test_auc.max()]
    predictions_by_params = (
        store.read("tuning_predictions").toPandas().groupby(["depth", "trees"])
    )
    aucs = {
        params: brute_force.auc(group.is_default, group.probability)
        for params, group in predictions_by_params
    }
    assert dict(result.set_index(["depth", "trees"]).test_auc) == pytest.approx(aucs)


def test_wide_feature_set_improves_auc_without_protected_attributes(
    spark, medium_dir, code_book
):
    assert len(experiments.WIDE_FEATURES.names) == 17
    assert not {"personal_status", "age", "foreign_worker"} & set(
        experiments.WIDE_FEATURES.names
    )
    applicants = read_table(spark, medium_dir, "applicants")
    result = experiments.compare_feature_sets(
        applicants, code_book, FAST_BOOSTING_SETTINGS
    ).toPandas()
    valid_applicants = applicants.where("default_label IN (1, 2)").dropna(
        subset=list(experiments.WIDE_FEATURES.numeric)
    )
    assert sorted(zip(result.applicant_id, result.is_default + 1)) == rows(
        valid_applicants, "applicant_id", "default_label"
    )
    test = result[result.is_test]
    narrow_auc, wide_auc = (
        brute_force.auc(test.is_default, test[f"probability_{name}"])
        for name in ("narrow", "wide")
    )
    assert (result.auc_narrow[0], result.auc_wide[0]) == pytest.approx(
        (narrow_auc, wide_auc)
    )
    assert wide_auc > narrow_auc > 0.65


def test_feature_importance_identifies_predictive_features(loans):
    is_default = (col("installment") >= 3) | (col("home_ownership") == "free")
    modified_loans = loans.withColumn("loan_status", when(is_default, "Charged Off"))
    ranked = rows(
        experiments.feature_importance(modified_loans, BoostingSettings(trees=5)),
        "place",
        "feature",
        "importance",
    )
    assert [feature for _, feature, _ in ranked[:2]] == [
        "installment",
        "home_ownership",
    ]
    assert sorted(feature for _, feature, _ in ranked) == sorted(FEATURE_NAMES)
    assert sum(importance for *_, importance in ranked[:2]) == pytest.approx(1)
