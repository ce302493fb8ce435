"""Block-based gradient boosting must produce the same model as MLlib."""

import pickle
import uuid
from unittest import mock

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier

from loanprism.models import block_boosting, classifiers, experiments
from loanprism.models.classifiers import BoostingSettings
from loanprism.models.features import FeatureSet
from loanprism.sources.tables import read_table, read_tables
from tests.support import rows

FEATURES = FeatureSet(categorical=("few", "many", "constant"), numeric=("amount",))


@pytest.fixture
def train(spark):
    """Build training data with some duplicates and more distinct rows than MLlib samples for candidate splits."""
    seed_df = spark.range(20_000).selectExpr("id", "id % 15000 AS draw")
    feature_exprs = (
        "pmod(hash(draw, 1), 5) AS few",
        "pmod(hash(draw, 2), 400) AS many",
        "hash(draw, 3) / 1e9 AS amount",
    )
    return seed_df.selectExpr("*", *feature_exprs, "3 AS constant").selectExpr(
        "id",
        *FEATURES.names,
        "int(few % 2 + many / 200 + amount > hash(draw, 4) / 4e8 + 2) AS is_default",
    )


@pytest.fixture
def as_if_large(monkeypatch):
    """Return a function that forces block boosting instead of MLlib's row-by-row boosting, regardless of data size."""

    def force_block_boosting():
        monkeypatch.setattr(classifiers, "BLOCK_BOOSTING_ROWS", 0)
        # Lower the limits so that a short fit exercises every margin update path.
        monkeypatch.setattr(block_boosting, "_PENDING_TREES", 2)
        monkeypatch.setattr(block_boosting, "_CHAINED_TREES", 6)
        monkeypatch.setattr(
            GBTClassifier,
            "fit",
            mock.Mock(side_effect=AssertionError("fitted row by row")),
        )

    return force_block_boosting


def predict_probabilities(model, df) -> dict[int, float]:
    return dict(rows(classifiers.predict(model, df), "id", "probability"))


@pytest.mark.parametrize(
    "settings",
    [BoostingSettings(trees=23, depth=2), BoostingSettings(trees=3, bins=300)],
)
def test_block_model_matches_mllib_after_save_and_load(
    spark, train, as_if_large, settings, tmp_path
):
    expected = predict_probabilities(
        classifiers.fit_boosting(train, FEATURES, settings), train
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    as_if_large()
    classifiers.fit_boosting(train, FEATURES, settings).save(str(tmp_path / "model"))
    assert predict_probabilities(
        PipelineModel.load(str(tmp_path / "model")), train
    ) == pytest.approx(expected, abs=1e-12)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_tuning_losses_match_mllib(spark, odd_dir, store, as_if_large):
    def compute_losses():
        tuning_results = experiments.tune_boosting(
            read_table(spark, odd_dir, "loans"), store, tree_counts=(1, 3)
        )
        return {
            (row.depth, row.trees): row.train_log_loss
            for row in tuning_results.collect()
        }

    expected = compute_losses()
    as_if_large()
    assert len(expected) == 4 and compute_losses() == pytest.approx(expected, abs=1e-12)


def test_feature_set_comparison_matches_mllib(spark, odd_dir, as_if_large):
    def fit_and_predict():
        tables = read_tables(spark, odd_dir, "applicants", "code_book")
        comparison = experiments.compare_feature_sets(
            *tables, BoostingSettings(trees=3, depth=2)
        ).where("NOT is_test")
        return (
            comparison.orderBy("applicant_id")
            .select("probability_narrow", "probability_wide")
            .toPandas()
            .to_numpy()
        )

    expected = fit_and_predict()
    as_if_large()
    assert len(expected) and fit_and_predict() == pytest.approx(expected, abs=1e-12)


def count_spark_jobs(spark, action) -> int:
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return len(context.statusTracker().getJobIdsForGroup(job_group))


@pytest.mark.parametrize(("depth", "passes"), [(2, 1), (3, 2), (4, 2)])
def test_grows_two_tree_levels_per_pass_and_matches_mllib(
    spark, train, as_if_large, monkeypatch, depth, passes
):
    settings = BoostingSettings(trees=3, depth=depth)
    original_grow = block_boosting._grow
    trees = []
    job_counts = []

    def grow_and_count_jobs(*args):
        job_counts.append(
            count_spark_jobs(spark, lambda: trees.append(original_grow(*args)))
        )
        return trees[-1]

    expected = predict_probabilities(
        classifiers.fit_boosting(train, FEATURES, settings), train
    )
    as_if_large()
    monkeypatch.setattr(block_boosting, "_grow", grow_and_count_jobs)
    model = classifiers.fit_boosting(train, FEATURES, settings)
    assert predict_probabilities(model, train) == pytest.approx(expected, abs=1e-12)
    assert job_counts == [passes] * settings.trees


def test_batch_predictions_match_mllib_transform(
    spark, train, as_if_large, monkeypatch
):
    as_if_large()
    full_model = classifiers.fit_boosting(train, FEATURES, BoostingSettings(trees=5))
    models = full_model, classifiers.truncate_ensemble(spark, full_model, 2)
    # Cover values on the split thresholds, between them and outside the training range.
    unseen_df = train.selectExpr(
        "id",
        "id % 14 / 2 - 1 AS few",
        "id % 900 / 2 AS many",
        "id AS constant",
        "amount",
    )
    expected = [
        {row.id: row.probability[1] for row in model.transform(unseen_df).collect()}
        for model in models
    ]
    monkeypatch.setattr(
        GBTClassificationModel,
        "transform",
        mock.Mock(side_effect=AssertionError("row by row")),
    )
    assert expected[0] != expected[1]
    for model, expected_probabilities in zip(models, expected):
        assert predict_probabilities(model, unseen_df) == pytest.approx(
            expected_probabilities, abs=1e-12
        )


@pytest.fixture
def collected(monkeypatch) -> list[np.ndarray]:
    """Capture the sums that treeReduce returns for each pass over the blocks during a test."""
    sums, original_tree_reduce = [], RDD.treeReduce

    def reduce_and_record(*args):
        sums.append(original_tree_reduce(*args))
        return sums[-1]

    monkeypatch.setattr(RDD, "treeReduce", reduce_and_record)
    return sums


def test_root_weights_are_aggregated_only_for_first_tree(train, as_if_large, collected):
    as_if_large()
    classifiers.fit_boosting(train, FEATURES, BoostingSettings(trees=3, depth=2))
    assert [np.iscomplexobj(sums) for sums in collected] == [True, False, False]


def test_cached_block_residuals_use_numpy_fast_path_dtype():
    block = block_boosting._Block(
        np.zeros((2, 4), np.uint8), np.ones(4, np.int8), np.ones(4), np.zeros(4)
    )
    cached_block = pickle.loads(pickle.dumps(block, 5))
    tree = [block_boosting._Node(4.0, 0.0)]
    ((_, residuals),) = block_boosting._group_rows_by_node(
        [], tree, [0], cached_block, cached_block.bins, with_weights=False
    )
    assert residuals.dtype is np.dtype(np.float64) and residuals.tolist() == [2.0] * 4


def test_largest_node_is_not_reaggregated(train, as_if_large, collected):
    as_if_large()
    model = classifiers.fit_boosting(
        train, FEATURES, BoostingSettings(trees=1, depth=4)
    )
    ((tree, _),), (root_sums, node_sums) = model.stages[-1].ensemble, collected
    weight_fractions = sorted(node.weight / tree[0].weight for node in tree[3:7])
    assert sorted(node_sums.real.sum(axis=1) / root_sums.real.sum()) == pytest.approx(
        weight_fractions[:3], abs=1e-12
    )


def test_unbalanced_tree_matches_mllib(train, as_if_large):
    skewed_df = train.selectExpr(
        "id", *FEATURES.names, "IF(few < 3, 1, is_default) AS is_default"
    )
    settings = BoostingSettings(trees=2, depth=4)
    expected = predict_probabilities(
        classifiers.fit_boosting(skewed_df, FEATURES, settings), skewed_df
    )
    as_if_large()
    model = classifiers.fit_boosting(skewed_df, FEATURES, settings)
    first_tree, _ = model.stages[-1].ensemble[0]
    assert first_tree[1].left < 0
    assert predict_probabilities(model, skewed_df) == pytest.approx(expected, abs=1e-12)
