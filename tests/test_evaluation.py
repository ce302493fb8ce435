"""Test ranking metrics against brute-force pairwise implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from loanprism.models import calibration, comparison, evaluation
from loanprism.queries import validation
from tests import brute_force
from tests.support import data_dir, rows, settings, table

CANDIDATE_KEY_COLUMNS = ["run_id", "model_name"]


def usable(folder: str) -> pd.DataFrame:
    predictions = pd.read_parquet(f"{folder}/holdout_predictions.parquet")
    return predictions[
        predictions.probability.between(0, 1) & predictions.is_default.isin([0, 1])
    ]


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_auc_matches_pairwise_concordance(spark, folder):
    candidates = usable(folder).groupby(CANDIDATE_KEY_COLUMNS)
    expected = {
        key: brute_force.auc(group.is_default, group.probability)
        for key, group in candidates
    }
    actual = {
        (row.run_id, row.model_name): row.auc
        for row in validation.roc_auc(spark, folder).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-14)


def test_weighted_auc_matches_auc_of_repeated_rows(spark, odd_dir):
    predictions = spark.read.parquet(f"{odd_dir}/holdout_predictions.parquet").drop(
        "loan_id"
    )
    weighted = (
        predictions.groupBy(predictions.columns)
        .count()
        .withColumnRenamed("count", "weight")
    )
    assert rows(evaluation.roc_auc(weighted)) == rows(evaluation.roc_auc(predictions))


def assert_bounds_enclose(bounds, exact):
    assert [row[:-2] for row in bounds] == [row[:-1] for row in exact]
    for (*_, lower, upper), (*_, auc) in zip(bounds, exact):
        if auc is None:
            assert lower is None and upper is None
        else:
            assert 0 <= lower <= auc <= upper <= min(lower + 0.005, 1)


def test_auc_bounds_contain_exact_auc(spark, folder):
    assert_bounds_enclose(
        rows(validation.approx_roc_auc(spark, folder)),
        rows(validation.roc_auc(spark, folder)),
    )


def test_auc_bounds_stay_tight_with_clusters_ties_and_class_imbalance(spark):
    score_exprs = {
        "spread": "(rand(1) + 0.3 * is_default) / 1.3",
        "clustered": "0.3 + 1e-12 * (rand(2) + 0.3 * is_default)",
        "one big tie": "IF(rand(3) < 0.6, 0.5, rand(4))",
        "many ties": "round(rand(5) * 0.9 + 0.1 * is_default, 3)",
        "separated": "0.5 * is_default + 0.4 * rand(6)",
        "rare defaults": "IF(is_default = 0 OR id < 20, rand(7), NULL)",
    }
    predictions = spark.range(300_000, numPartitions=16).selectExpr(
        "id", "int(id % 4 = 0) AS is_default"
    )
    predictions = predictions.selectExpr(
        "is_default", *[f"{expr} AS `{name}`" for name, expr in score_exprs.items()]
    )
    predictions = predictions.unpivot(
        "is_default", None, "shape", "probability"
    ).checkpoint()
    bounds = evaluation.auc_bounds(predictions, ["shape"])
    exact = evaluation.roc_auc(predictions, ["shape"])
    assert_bounds_enclose(rows(bounds), rows(exact))


def test_select_model_picks_highest_non_null_auc_and_prefers_boosting_on_ties(spark):
    perfect = [(0.9, 1), (0.1, 0)]
    inverted = [(0.1, 1), (0.9, 0)]
    single_class = [(0.5, 0)]
    runs = [
        (perfect, inverted, "logistic"),
        (inverted, perfect, "boosting"),
        (perfect, perfect * 3, "boosting"),
        (inverted, single_class, "logistic"),
        ([], inverted, "boosting"),
        (single_class, single_class, None),
    ]
    records = [
        {
            "run_id": run_id,
            "model_name": name,
            "probability": probability,
            "is_default": label,
        }
        for run_id, run in enumerate(runs)
        for name, predictions in zip(("logistic", "boosting"), run)
        for probability, label in predictions
    ]
    selected = evaluation.select_model(table(spark, "holdout_predictions", records))
    assert rows(selected, "run_id", "selected_model") == [
        (run_id, run[2]) for run_id, run in enumerate(runs)
    ]


def assert_matches_bootstrap(result, predictions: pd.DataFrame, tolerance: float):
    paired = predictions.pivot(
        index=["run_id", "loan_id", "is_default"],
        columns="model_name",
        values="probability",
    )
    paired = paired.reindex(columns=["logistic", "boosting"]).dropna().reset_index()
    results_by_run = {row.run_id: row for row in result.collect()}
    for run_id, run in paired.groupby("run_id"):
        boosting, logistic = (
            brute_force.compute_pairwise_concordance(run.is_default, run[name])
            for name in ("boosting", "logistic")
        )
        if min(boosting.shape) < 10:
            continue
        row = results_by_run.pop(run_id)
        assert row.total_loans == len(run)
        assert row.auc_difference == pytest.approx(
            (boosting - logistic).mean(), abs=1e-14
        )
        bootstrap_std = brute_force.compute_bootstrap_std(boosting - logistic)
        assert row.standard_error == pytest.approx(
            bootstrap_std, rel=tolerance, abs=1e-10
        )
        margin = 1.96 * row.standard_error
        assert (row.interval_low, row.interval_high) == (
            row.auc_difference - margin,
            row.auc_difference + margin,
        )
    assert not results_by_run


def test_auc_difference_standard_error_matches_bootstrap(spark, folder):
    assert_matches_bootstrap(
        validation.auc_difference_interval(spark, folder), usable(folder), tolerance=0.1
    )


def test_standard_error_matches_bootstrap_for_near_identical_and_inverted_models(spark):
    probabilities = np.linspace(0.05, 0.95, 20)
    one_swap = probabilities[[*range(9), 10, 9, *range(11, 20)]]
    records = [
        {
            "run_id": run,
            "loan_id": loan_id,
            "model_name": name,
            "probability": value,
            "is_default": int(loan_id >= 10),
        }
        for run, boosting in enumerate([one_swap, probabilities[::-1], probabilities])
        for name, values in (("logistic", probabilities), ("boosting", boosting))
        for loan_id, value in enumerate(values)
    ]
    result = comparison.auc_difference(table(spark, "holdout_predictions", records))
    assert_matches_bootstrap(result, pd.DataFrame(records), tolerance=0.2)


def test_recalibration_matches_isotonic_regression(spark, folder):
    result = validation.recalibrate_probabilities(spark, folder).toPandas()
    merged = usable(folder).merge(
        result,
        on=["loan_id", *CANDIDATE_KEY_COLUMNS, "probability"],
        validate="one_to_one",
    )
    assert len(merged) == len(result) == len(usable(folder))
    for _, group in merged.groupby(CANDIDATE_KEY_COLUMNS):
        fitted = brute_force.fit_isotonic_regression(
            group.is_default, group.probability
        )
        assert list(group.calibrated_probability) == pytest.approx(
            list(group.probability.map(fitted)), abs=1e-14
        )


@pytest.mark.parametrize(
    "trend", [lambda p: p, lambda p: 1 - p, lambda p: np.where(p < 0.7, p, 0)]
)
def test_isotonic_pools_merge_across_batches_blocks_and_levels(
    spark, monkeypatch, trend
):
    monkeypatch.setattr(calibration, "_FAN_IN", 4)
    rng = np.random.default_rng(3)
    probabilities = rng.random(400)
    labels = (rng.random(400) < trend(probabilities)).astype(int)
    predictions = spark.createDataFrame(
        pa.table({"probability": probabilities, "is_default": labels})
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        result = rows(
            calibration.recalibrate(predictions, groups=[]),
            "probability",
            "calibrated_probability",
        )
    assert len(result) == 400
    assert dict(result) == pytest.approx(
        brute_force.fit_isotonic_regression(labels, probabilities), abs=1e-14
    )


def test_calibrated_probabilities_match_observed_default_rates(spark):
    folder = data_dir("sf0.01")
    merged = usable(folder).merge(
        validation.recalibrate_probabilities(spark, folder).toPandas()
    )
    default_rates = merged.groupby(
        [*CANDIDATE_KEY_COLUMNS, "calibrated_probability"]
    ).is_default.transform("mean")
    assert np.allclose(default_rates, merged.calibrated_probability, rtol=0, atol=1e-14)
    assert (
        merged.sort_values("probability")
        .groupby(CANDIDATE_KEY_COLUMNS)
        .calibrated_probability.is_monotonic_increasing.all()
    )


def test_auc_difference_is_exact_when_models_have_disjoint_tie_groups(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 600)
    group_ids = np.arange(600) % 3
    models = {
        "logistic": np.where(group_ids == 0, 0.0, rng.beta(2 + labels, 3)),
        "boosting": np.where(group_ids == 1, 0.25, rng.beta(2 + 2 * labels, 3)),
    }
    records = [
        {
            "loan_id": loan_id,
            "run_id": 1,
            "model_name": name,
            "probability": probability,
            "is_default": labels[loan_id],
        }
        for name, probabilities in models.items()
        for loan_id, probability in enumerate(probabilities)
    ]
    (result,) = comparison.auc_difference(
        table(spark, "holdout_predictions", records)
    ).collect()
    logistic, boosting = (
        brute_force.compute_pairwise_concordance(labels, probabilities)
        for probabilities in models.values()
    )
    assert result.total_loans == 600
    assert result.auc_difference == pytest.approx(
        (boosting - logistic).mean(), abs=1e-12
    )
    assert result.standard_error == pytest.approx(
        brute_force.compute_bootstrap_std(boosting - logistic), rel=0.01
    )
