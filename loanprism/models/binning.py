"""Numeric feature binning for tree models."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from loanprism import scratch
from loanprism.operators.ordering import with_running_totals, fit_block_bucketizer


def fit_bins(df: DataFrame, columns: Sequence[str], max_bins: int) -> Bucketizer:
    """Fit a transformer that adds ``<column>_bin``, with at most ``max_bins`` bins per column.

    A column with at most ``max_bins`` distinct values gets one bin per value, however rare or closely spaced.
    Otherwise the bin edges are exact quantiles, which unlike approximate quantiles do not depend on partitioning.
    """
    unpivoted_df = df.unpivot(
        [],
        [col(name).cast("double").alias(name) for name in columns],
        "feature",
        "value",
    )
    count_exprs = count("*").alias("uses"), lit(1).alias("kinds")
    value_counts_df = scratch.stage(
        unpivoted_df.groupBy("feature", "value").agg(*count_exprs)
    )
    bin_expr = f"IF(kinds_overall <= {max_bins}, kinds_so_far, (uses_so_far - uses) * {max_bins} DIV uses_overall)"
    lower_bounds = (
        with_running_totals(
            fit_block_bucketizer(value_counts_df, "value").transform(value_counts_df),
            ["uses", "kinds"],
            ["feature"],
            "value",
        )
        .groupBy("feature", expr(bin_expr))
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    edges = [
        sorted(row.lowest for row in lower_bounds if row.feature == name)[1:]
        for name in columns
    ]
    return Bucketizer(
        splitsArray=[
            [-math.inf, *(inner_edges or [0.0]), math.inf] for inner_edges in edges
        ],
        inputCols=list(columns),
        outputCols=[f"{name}_bin" for name in columns],
    )
