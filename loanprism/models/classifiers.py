"""Logistic regression and gradient-boosted tree classifiers, fitted with MLlib.

Both make many passes over their input, so duplicate training rows are first merged into one weighted row.
This leaves the objective unchanged, and the cost of each pass then scales with the number of distinct
rows rather than the number of loans.
"""

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, lit, xxhash64

from loanprism import scratch
from loanprism.functions.risk import from_log_odds
from loanprism.models.binning import fit_bins
from loanprism.models.block_boosting import BlockModel, fit_in_blocks
from loanprism.models.features import INTERCEPT, LABEL, LOAN_FEATURES, FeatureSet
from loanprism.models.splitting import SEED

LOGISTIC = "logistic"
BOOSTING = "boosting"

# Scheduling overhead dominates smaller tasks; larger ones do not cache well.
_MIN_TASK_ROWS = 20_000
_MAX_TASK_ROWS = 1_000_000

# Minimum distinct row count at which array-based boosting outweighs the startup cost of its Python tasks.
BLOCK_BOOSTING_ROWS = 500_000

Key = TypeVar("Key", bound=Hashable)


class SingleClassError(ValueError):
    """Raised when the training data does not contain both defaults and non-defaults."""


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 200
    depth: int = 4
    rate: float = 0.05
    bins: int = 64
    seed: int = SEED


def _assembler(columns: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=columns, outputCol="features")


def _training_set(
    train: DataFrame, columns: list[str], merge_gain: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame of the label, ``columns`` cast to double and a ``weight``, plus the input row count.

    Duplicates are merged only if that shrinks the data by a factor of at least ``merge_gain``, to justify the shuffle.
    """
    # Clear the ML metadata so that trees treat each column as continuous rather than categorical.
    feature_cols = [
        col(name).cast("double").alias(name, metadata={"ml_attr": {}})
        for name in columns
    ]
    numeric_df = train.select(LABEL, *feature_cols)
    row_count, distinct_count, min_label, max_label = numeric_df.agg(
        count("*"),
        approx_count_distinct(xxhash64(*numeric_df.columns)),
        F.min(LABEL),
        F.max(LABEL),
    ).first()
    if min_label == max_label:
        raise SingleClassError(
            "the training rows must hold both defaults and good loans"
        )
    if row_count < merge_gain * distinct_count:
        return numeric_df.withColumn("weight", lit(1)), row_count

    spark = train.sparkSession
    scratch.ensure_checkpoint_folder(spark)
    num_partitions = min(
        math.ceil(distinct_count / _MIN_TASK_ROWS),
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = max(num_partitions, math.ceil(distinct_count / _MAX_TASK_ROWS))
    weighted_df = numeric_df.groupBy(numeric_df.columns).agg(count("*").alias("weight"))
    # MLlib samples candidate splits by row position, so fixed partitioning and order make the fit reproducible.
    sorted_df = weighted_df.repartition(
        num_partitions, *numeric_df.columns
    ).sortWithinPartitions(numeric_df.columns)
    return sorted_df.checkpoint(), row_count


def _logistic_estimator(
    penalty: float, rows: int, max_iterations: int
) -> LogisticRegression:
    # MLlib minimises the mean loss, so the penalty is divided by the number of rows.
    return LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        regParam=penalty / rows,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-12,
    )


def fit_logistic(
    train: DataFrame,
    features: FeatureSet = LOAN_FEATURES,
    penalty: float = 1.0,
    max_iterations: int = 1000,
) -> PipelineModel:
    """Fit a logistic model, minimising total log loss plus ``penalty`` / 2 times the unscaled weights' squared L2 norm."""
    weighted_df, row_count = _training_set(train, features.names, merge_gain=4)
    assembler = _assembler(features.names)
    return PipelineModel(
        [
            assembler,
            _logistic_estimator(penalty, row_count, max_iterations).fit(
                assembler.transform(weighted_df)
            ),
        ]
    )


def fit_one_hot_logistic(
    train: DataFrame,
    cardinalities: Mapping[str, int],
    numeric: Sequence[str],
    penalty: float = 1.0,
    max_iterations: int = 1000,
) -> tuple[float, np.ndarray]:
    """Fit like ``fit_logistic`` with one-hot encoding; ``cardinalities`` gives each categorical column's code count.

    Return the intercept and the coefficients: numeric features first, then each column's codes. A null code
    contributes nothing. The vectors are sparse, so the cost per row is independent of cardinality.
    """
    weighted_df, row_count = _training_set(
        train.fillna(dict(cardinalities)) if cardinalities else train,
        [*numeric, *cardinalities],
        merge_gain=4,
    )
    for name, cardinality in cardinalities.items():
        # Nulls were filled with the last code, which the encoder drops. The metadata avoids a pass to count the codes.
        weighted_df = weighted_df.withMetadata(
            name, {"ml_attr": {"type": "nominal", "num_vals": cardinality + 1}}
        )
        weighted_df = (
            OneHotEncoder(inputCol=name, outputCol=f"{name}_flags")
            .fit(weighted_df)
            .transform(weighted_df)
        )
    vectors = _assembler(
        [*numeric, *(f"{name}_flags" for name in cardinalities)]
    ).transform(weighted_df)
    model = _logistic_estimator(penalty, row_count, max_iterations).fit(vectors)
    return model.intercept, model.coefficients.toArray()


def fit_boosting(
    train: DataFrame,
    features: FeatureSet = LOAN_FEATURES,
    settings: BoostingSettings = BoostingSettings(),
) -> PipelineModel:
    """Fit gradient-boosted trees on log loss, without subsampling.

    MLlib considers every split of a numeric feature with at most ``bins`` distinct values, and otherwise uses
    that many quantiles. Pre-binning by the same rule lets loans in the same bins share a weighted row. Each tree
    level takes one pass, so merging is always worthwhile. If many rows remain, the same trees are fitted in blocks.
    """
    binning = fit_bins(train, features.numeric, settings.bins)
    columns = [*features.categorical, *binning.getOutputCols()]
    weighted_df, _ = _training_set(binning.transform(train), columns, merge_gain=0)
    estimator = GBTClassifier(
        labelCol=LABEL,
        weightCol="weight",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.rate,
        maxBins=settings.bins,
        seed=settings.seed,
    )
    assembler = _assembler(columns)
    vectors = assembler.transform(weighted_df)
    is_large = weighted_df.count() >= BLOCK_BOOSTING_ROWS
    ensemble = (
        fit_in_blocks(estimator, vectors, columns)
        if is_large
        else estimator.fit(vectors)
    )
    return PipelineModel([binning, assembler, ensemble])


def merge_equivalent_rows(
    boosting: PipelineModel, rows: DataFrame, *keep: str
) -> DataFrame:
    """Aggregate rows with the same label, ``keep`` columns and binned features into one row with a ``weight``."""
    binning, assembler, _ = boosting.stages
    representative_values = [F.min(name).alias(name) for name in binning.getInputCols()]
    grouped = binning.transform(rows).groupBy(LABEL, *keep, *assembler.getInputCols())
    return grouped.agg(*representative_values, count("*").alias("weight")).drop(
        *binning.getOutputCols()
    )


def truncate_ensemble(
    spark: SparkSession, boosting: PipelineModel, trees: int
) -> PipelineModel:
    """Return the model truncated to its first ``trees`` trees, without refitting."""
    *feature_stages, ensemble = boosting.stages
    java_model = ensemble._java_obj
    java_class = spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    truncated = GBTClassificationModel(
        java_class(
            ensemble.uid, java_model.trees()[:trees], java_model.treeWeights()[:trees]
        )
    )
    if isinstance(ensemble, BlockModel):
        truncated = BlockModel.of(truncated, ensemble.ensemble[:trees], ensemble.cuts)
    return PipelineModel([*feature_stages, truncated])


def fit_concurrently(
    spark: SparkSession, fits: Mapping[Key, Callable[[], PipelineModel]]
) -> dict[Key, PipelineModel]:
    """Fit independent models concurrently, since a single fit runs many short jobs and leaves executors idle."""
    with ThreadPoolExecutor(len(fits)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(fit))
            for key, fit in fits.items()
        }
        return {key: future.result() for key, future in futures.items()}


def predict(
    model: PipelineModel, frame: DataFrame, name: str = "probability"
) -> DataFrame:
    """Add the probability of default to complete, encoded rows, without a shuffle.

    Logistic models are evaluated as a column expression to avoid building a vector per row. Trees fitted
    in blocks score rows in batches.
    """
    if isinstance(model.stages[-1], LogisticRegressionModel):
        weights = logistic_weights(model)
        intercept = lit(weights.pop(INTERCEPT))
        terms = (
            col(feature).cast("double") * weight for feature, weight in weights.items()
        )
        return frame.withColumn(name, from_log_odds(sum(terms, intercept)))
    if isinstance(model.stages[-1], BlockModel):
        binning, assembler, ensemble = model.stages
        probability = ensemble.probability(assembler.getInputCols())
        return binning.transform(frame).select(*frame.columns, probability.alias(name))
    return model.transform(frame).select(
        *frame.columns, vector_to_array("probability")[1].alias(name)
    )


def logistic_weights(model: PipelineModel) -> dict[str, float]:
    """Return the intercept and each feature's coefficient, in log-odds of default per unscaled unit."""
    assembler, regression = model.stages
    return {
        INTERCEPT: regression.intercept,
        **dict(zip(assembler.getInputCols(), regression.coefficients.tolist())),
    }
