"""Fitting and applying a logistic scorecard, which is a table of (feature, category, weight).

The log-odds of default are the intercept, plus each number times its weight, plus the weight of each
text value. A null or unlisted text value adds nothing.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)

from loanprism.functions.risk import HIGH_RISK_THRESHOLD, default_flag, from_log_odds
from loanprism.models.classifiers import fit_one_hot_logistic
from loanprism.models.features import INTERCEPT, LABEL, LOAN_FEATURES
from loanprism.operators.lookup import translate
from loanprism.operators.ordering import with_row_number
from loanprism.schemas import SAVED_MODEL
from loanprism.sources.literals import literal_table

_TERM_COLUMNS = {name: f"{name}_term" for name in LOAN_FEATURES.names}


def fit_scorecard(loans: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Fit a scorecard on all loans with complete features, with one weight per observed category.

    Unlike the standard logistic model, it does not treat categories as alphabetically ordered ordinals. It minimises
    the summed log loss plus ``l2_penalty`` times half the sum of the squared weights, excluding the intercept. The
    penalty shrinks the weights of rare categories.
    """
    categorical = LOAN_FEATURES.categorical
    numeric = LOAN_FEATURES.numeric
    train_df = loans.filter(LOAN_FEATURES.is_complete()).withColumn(
        LABEL, default_flag()
    )
    categories = (
        train_df.unpivot([], list(categorical), "feature", "category")
        .dropna()
        .distinct()
    )
    encoders = with_row_number(
        categories, "code", ["category"], ["feature"]
    ).withColumn("code", col("code") - 1)
    counts = dict(sorted(encoders.groupBy("feature").count().collect()))
    intercept, weights = fit_one_hot_logistic(
        translate(train_df, encoders, categorical), counts, numeric, l2_penalty
    )

    code_weights = {
        "feature": pa.array(
            np.repeat(list(counts), list(counts.values())).tolist(), pa.string()
        ),
        "code": pa.array(
            [code for count in counts.values() for code in range(count)], pa.int64()
        ),
        "weight": weights[len(numeric) :],
    }
    category_weights = encoders.join(
        loans.sparkSession.createDataFrame(pa.table(code_weights)), ["feature", "code"]
    ).drop("code")
    numeric_weights = [
        (INTERCEPT, None, intercept),
        *((name, None, weight) for name, weight in zip(numeric, weights)),
    ]
    return literal_table(loans.sparkSession, numeric_weights, SAVED_MODEL).unionByName(
        category_weights
    )


def _with_terms(df: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add each feature's log-odds contribution and the resulting ``probability``."""
    numeric_weights = scorecard.filter(
        col("feature").isin(INTERCEPT, *LOAN_FEATURES.numeric)
    )
    weights = dict(numeric_weights.groupBy("feature").sum("weight").collect())
    category_weights = scorecard.filter(isnotnull("category")).select(
        "feature", "category", "weight"
    )
    terms = translate(
        df, category_weights, LOAN_FEATURES.categorical, suffix="_term"
    ).withColumns(
        {
            _TERM_COLUMNS[name]: zeroifnull(_TERM_COLUMNS[name])
            for name in LOAN_FEATURES.categorical
        }
        | {
            _TERM_COLUMNS[name]: col(name).cast("double") * weights.get(name, 0.0)
            for name in LOAN_FEATURES.numeric
        }
    )
    log_odds = sum(map(col, _TERM_COLUMNS.values()), lit(weights.get(INTERCEPT, 0.0)))
    return terms.withColumn("probability", from_log_odds(log_odds))


def apply_scorecard(df: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add the default ``probability``, or null if a numeric feature is missing. Supports streaming DataFrames."""
    return _with_terms(df, scorecard).drop(*_TERM_COLUMNS.values())


def explain_scores(
    loans: DataFrame,
    scorecard: DataFrame,
    min_probability: float = HIGH_RISK_THRESHOLD,
    top_n: int = 3,
) -> DataFrame:
    """For each high-risk loan, return the ``top_n`` features by log-odds contribution relative to the average loan."""
    terms = _with_terms(loans.filter(LOAN_FEATURES.is_complete()), scorecard)
    # Clamp each mean to [min, max] so that the mean of a constant term has no floating-point error.
    means = terms.agg(
        *[
            least(greatest(avg(term), F.min(term)), F.max(term)).alias(name)
            for name, term in _TERM_COLUMNS.items()
        ]
    ).first()
    reasons = [
        struct(
            (lit(means[name]) - col(term)).alias("shortfall"),
            lit(name).alias("feature"),
        )
        for name, term in _TERM_COLUMNS.items()
    ]
    top_reasons = F.slice(sort_array(array(reasons)), 1, top_n)
    return (
        terms.filter(col("probability") >= min_probability)
        .select(
            "loan_id", "probability", posexplode(top_reasons).alias("index", "reason")
        )
        .select(
            "loan_id",
            (col("index") + 1).alias("place"),
            "reason.feature",
            (0 - col("reason.shortfall")).alias("contribution"),
            "probability",
        )
    )
