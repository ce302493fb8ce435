"""Experiments on the standard model: cross-validation, hyperparameter tuning and feature analysis."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    lit,
    row_number,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loanprism import scratch
from loanprism.models.classifiers import (
    BoostingSettings,
    truncate_ensemble,
    fit_boosting,
    fit_concurrently,
    merge_equivalent_rows,
    predict,
)
from loanprism.models.evaluation import roc_auc
from loanprism.models.features import (
    LABEL,
    LOAN_FEATURES,
    PROTECTED_FIELDS,
    FeatureSet,
    encode,
    fit_encoders,
)
from loanprism.models.splitting import stratified_folds, stratified_split
from loanprism.models.training import standard_candidates, prepare_training_data
from loanprism.operators.attributes import filter_known_outcomes
from loanprism.operators.decoding import LOAN_SOURCES, decode_categories
from loanprism.operators.ordering import with_previous_value
from loanprism.schemas import CODED_FIELDS, NUMERIC_ATTRIBUTES
from loanprism.sources.store import TableStore

log = logging.getLogger(__name__)

NARROW_FEATURES = FeatureSet(
    categorical=tuple(LOAN_SOURCES[name] for name in LOAN_FEATURES.categorical),
    numeric=tuple(LOAN_SOURCES[name] for name in LOAN_FEATURES.numeric),
)
WIDE_FEATURES = FeatureSet(
    categorical=tuple(name for name in CODED_FIELDS if name not in PROTECTED_FIELDS),
    numeric=tuple(name for name in NUMERIC_ATTRIBUTES if name not in PROTECTED_FIELDS),
)

_UNSHUFFLED = "none"


def _predict_all_models(
    models: Mapping[str, PipelineModel], df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Score ``df`` and return ``keep_cols`` plus one ``probability_<name>`` column per model."""
    for name, model in models.items():
        df = predict(model, df, f"probability_{name}")
    return df.select(*keep_cols, *[f"probability_{name}" for name in models])


def _unpivot_by_model(
    predictions: DataFrame, model_names: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the output of ``_predict_all_models`` to one row per input row and model."""
    probabilities = [col(f"probability_{name}").alias(name) for name in model_names]
    return predictions.unpivot(
        list(keep_cols), probabilities, "model_name", "probability"
    )


def cross_validate(
    loans: DataFrame,
    num_folds: int = 3,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Return out-of-fold probabilities for every complete loan, along with its fold's AUCs."""
    df = stratified_folds(prepare_training_data(loans)[1], folds=num_folds)
    fold = col("fold")
    candidates = standard_candidates(boosting)
    fits = {
        (index, name): partial(fit, df.filter(fold != index))
        for index in range(num_folds)
        for name, fit in candidates.items()
    }
    models = fit_concurrently(loans.sparkSession, fits)
    fold_predictions = [
        _predict_all_models(
            {name: models[index, name] for name in candidates},
            df.filter(fold == index),
            ["loan_id", LABEL, "fold"],
        )
        for index in range(num_folds)
    ]
    predictions = scratch.stage(reduce(DataFrame.unionByName, fold_predictions))

    auc_df = roc_auc(
        _unpivot_by_model(predictions, list(candidates), ["fold", LABEL]),
        ["model_name", "fold"],
    )
    aucs = {(row.model_name, row.fold): row.auc for row in auc_df.collect()}
    for name in candidates:
        fold_aucs = [aucs.get((name, index)) for index in range(num_folds)]
        mean_auc = None if None in fold_aucs else fmean(fold_aucs)
        log.info("%s: mean ROC-AUC %s over the folds %s", name, mean_auc, fold_aucs)
        predictions = predictions.withColumn(
            f"auc_{name}", lit(fold_aucs)[fold].cast("double")
        )
    return predictions


def tune_boosting(
    loans: DataFrame,
    store: TableStore,
    depths: Sequence[int] = (2, 4),
    tree_counts: Sequence[int] = (50, 100, 200),
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Grid-search depth and tree count, returning training loss and hold-out AUC with the best setting flagged.

    Only the largest ensemble per depth is fitted; smaller ones are obtained by truncating it. The
    hold-out predictions for all settings overwrite the ``tuning_predictions`` table in ``store``.
    """
    spark = loans.sparkSession
    df = stratified_split(prepare_training_data(loans)[1])
    train = df.filter(~col("is_test"))
    test = df.filter("is_test")
    fits = {
        depth: partial(
            fit_boosting,
            train,
            settings=replace(boosting, depth=depth, trees=max(tree_counts)),
        )
        for depth in depths
    }
    full_models = fit_concurrently(spark, fits)
    models = {
        f"{depth}_{size}": truncate_ensemble(spark, full_models[depth], size)
        for depth in depths
        for size in tree_counts
    }
    param_names = ["depth", "trees"]

    def predict_grid(split_df: DataFrame, *keep_cols: str) -> DataFrame:
        param_cols = [
            split("model_name", "_")[index].cast("int").alias(name)
            for index, name in enumerate(param_names)
        ]
        return _unpivot_by_model(
            _predict_all_models(models, split_df, keep_cols), list(models), keep_cols
        ).select(*param_cols, *keep_cols, "probability")

    with store.change() as change:
        test_predictions = change.replace(
            "tuning_predictions", predict_grid(test, "loan_id", LABEL)
        )

    # All depths were fitted on the same bins.
    train_predictions = predict_grid(
        merge_equivalent_rows(full_models[depths[0]], train), "weight", LABEL
    )
    likelihood = when(col(LABEL) == 1, col("probability")).otherwise(
        1 - col("probability")
    )
    log_loss = -F.sum(col("weight") * F.log(likelihood)) / F.sum("weight")
    losses = train_predictions.groupBy(param_names).agg(
        F.sum("weight").alias("train_rows"), log_loss.alias("train_log_loss")
    )
    rank_window = Window.orderBy(desc_nulls_last("auc"), "trees", "depth")
    return losses.join(roc_auc(test_predictions, param_names), param_names).select(
        *param_names,
        "train_rows",
        (col("defaults") + col("non_defaults")).alias("test_rows"),
        "train_log_loss",
        col("auc").alias("test_auc"),
        (row_number().over(rank_window) == 1).alias("is_best"),
    )


def feature_importance(
    loans: DataFrame, boosting: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Rank features by permutation importance, measured as the drop in the boosting model's hold-out AUC.

    ``importance`` is a feature's share of the total drop. MLlib's gain-based importances would be misleading: they
    ignore that the first tree has twenty times the weight of the others, and they reward overfitting.
    """
    feature_names = LOAN_FEATURES.names
    df = stratified_split(prepare_training_data(loans)[1])
    model = fit_boosting(df.filter(~col("is_test")), settings=boosting)

    # Permute by ordering the loans pseudo-randomly and taking the previous row's values.
    test = df.filter("is_test").select(
        LABEL, struct(feature_names).alias("own"), xxhash64("loan_id").alias("draw")
    )
    lagged = with_previous_value(
        test, "own", "borrowed", group_by=[], order_by=["draw"]
    )
    permuted = lagged.withColumn(
        "feature", explode(lit([_UNSHUFFLED, *feature_names]))
    ).withColumns(
        {
            name: coalesce(
                when(col("feature") == name, col("borrowed")[name]), col("own")[name]
            )
            for name in feature_names
        }
    )
    scored = predict(model, merge_equivalent_rows(model, permuted, "feature"))
    predictions = scratch.stage(
        scored.select("feature", LABEL, "probability", "weight")
    )

    global_window = Window.partitionBy()
    baseline_auc = F.max(when(col("feature") == _UNSHUFFLED, col("auc"))).over(
        global_window
    )
    clipped_drop = greatest("auc_drop", lit(0.0))
    return (
        roc_auc(predictions, ["feature"])
        .withColumn("auc_drop", baseline_auc - col("auc"))
        .filter(col("feature") != _UNSHUFFLED)
        .select(
            "feature",
            row_number()
            .over(Window.orderBy(desc("auc_drop"), "feature"))
            .alias("place"),
            try_divide(clipped_drop, F.sum(clipped_drop).over(global_window)).alias(
                "importance"
            ),
            "auc_drop",
        )
    )


def compare_feature_sets(
    applicants: DataFrame,
    code_book: DataFrame,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Compare boosting on the eight standard features and on all non-protected attributes, using the same split."""
    feature_sets = {"narrow": NARROW_FEATURES, "wide": WIDE_FEATURES}
    categorical = WIDE_FEATURES.categorical
    decoded = decode_categories(
        filter_known_outcomes(applicants).filter(WIDE_FEATURES.is_complete()),
        code_book,
        categorical,
    )
    encoded = encode(decoded, fit_encoders(decoded, categorical), categorical).select(
        "applicant_id", LABEL, *WIDE_FEATURES.names
    )
    df = stratified_split(scratch.stage(encoded), "applicant_id")

    train = df.filter(~col("is_test"))
    fits = {
        name: partial(fit_boosting, train, features, boosting)
        for name, features in feature_sets.items()
    }
    models = fit_concurrently(applicants.sparkSession, fits)
    predictions = scratch.stage(
        _predict_all_models(models, df, ["applicant_id", LABEL, "is_test"])
    )

    auc_df = roc_auc(
        _unpivot_by_model(predictions.filter("is_test"), list(models), [LABEL]),
        ["model_name"],
    )
    aucs = {row.model_name: row.auc for row in auc_df.collect()}
    return predictions.withColumns(
        {f"auc_{name}": lit(aucs[name]).cast("double") for name in models}
    )
