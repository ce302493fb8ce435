"""Calibration metrics and isotonic recalibration of predicted default probabilities."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, floor, sequence

from loanprism import scratch
from loanprism.functions.risk import probability_band
from loanprism.models.evaluation import (
    CANDIDATE_KEYS,
    count_classes_by_probability,
    filter_valid_predictions,
)
from loanprism.models.features import LABEL
from loanprism.operators.ordering import BLOCK_COL, fit_block_bucketizer
from loanprism.operators.skew import get_block_count

# Number of adjacent blocks that one task merges at each level.
_FAN_IN = 128


def calibration_by_band(
    predictions: DataFrame, groups: Sequence[str] = CANDIDATE_KEYS
) -> DataFrame:
    """Compute the mean probability, observed default rate and Brier score in ten equal-width bands."""
    probability = col("probability")
    return (
        filter_valid_predictions(predictions)
        .groupBy(*groups, probability_band(probability).alias("band"))
        .agg(
            count("*").alias("total_loans"),
            F.sum(LABEL).alias("total_defaults"),
            avg(probability).alias("mean_probability"),
            avg(LABEL).alias("default_rate"),
            avg((probability - col(LABEL)) ** 2).alias("brier_score"),
        )
    )


def _pool_adjacent_violators(pools: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent pools within each key until their default rates are strictly increasing.

    Each task streams its sorted partition, keeping only one batch and the current key's pools in memory.
    """

    # Both helpers are nested so they are pickled by value and executors do not need this package installed.
    def merge_pools(
        table: pa.Table, is_key_start: np.ndarray
    ) -> tuple[pa.Table, np.ndarray]:
        cum_defaults, cum_rows = (
            np.append(0, table[name].to_numpy().cumsum())
            for name in ("defaults", "rows")
        )
        edges = np.arange(len(table) + 1)
        while True:
            rates = np.diff(cum_defaults[edges]) / np.diff(cum_rows[edges])
            keep_edge = (np.diff(rates) > 0) | is_key_start[edges[1:-1]]
            if keep_edge.all():
                break
            edges = edges[np.concatenate([[True], keep_edge, [True]])]
        first = table.take(edges[:-1])
        last = table.take(edges[1:] - 1)
        bounds = {
            name: (last if name in ("high", "high_block") else first)[name]
            for name in table.column_names
        }
        sums = {
            "defaults": np.diff(cum_defaults[edges]),
            "rows": np.diff(cum_rows[edges]),
        }
        return pa.table(bounds | sums, schema=table.schema), is_key_start[edges[:-1]]

    def merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            key_changes = [
                pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in keys
            ]
            merged, is_key_start = merge_pools(
                table, np.append(True, np.any(key_changes, axis=0))
            )
            last_key_start = np.flatnonzero(is_key_start)[-1]
            yield from merged[:last_key_start].to_batches()
            pending = merged[last_key_start:].to_batches()
        yield from pending

    return (
        pools.repartition(*keys)
        .sortWithinPartitions(*keys, "low")
        .mapInArrow(merge_batches, pools.schema)
    )


def _isotonic_pools(
    blocked_counts: DataFrame, groups: Sequence[str], num_blocks: int
) -> DataFrame:
    """Return the probability ranges, ``low`` to ``high``, on which the isotonic fit is constant.

    Pooling adjacent violators is order-independent, so each block is pooled separately and the results
    are merged hierarchically. Pools have distinct rates, so n rows yield at most about n^(2/3) pools,
    and typically n^(1/3).
    """
    pools = blocked_counts.select(
        *groups,
        *[col("probability").alias(name) for name in ("low", "high")],
        *[
            col(BLOCK_COL).cast("int").alias(name)
            for name in ("low_block", "high_block")
        ],
        "defaults",
        (col("defaults") + col("non_defaults")).alias("rows"),
    )
    width = 1
    while True:
        pools = _pool_adjacent_violators(
            pools.withColumn("span", floor(col("low_block") / width)), [*groups, "span"]
        )
        if width >= num_blocks:
            return pools.drop("span")
        width *= _FAN_IN


def recalibrate(
    predictions: DataFrame, groups: Sequence[str] = CANDIDATE_KEYS
) -> DataFrame:
    """Add ``calibrated_probability``, the exact isotonic regression of the label on the probability.

    This is the non-decreasing mapping that minimises squared error, so the ranking is never reversed.
    The range join is keyed by block, so each row is compared only with the few pools overlapping its block.
    """
    valid_df = filter_valid_predictions(predictions)
    bucketizer = fit_block_bucketizer(valid_df, "probability")
    pools = _isotonic_pools(
        bucketizer.transform(count_classes_by_probability(valid_df, groups)),
        groups,
        get_block_count(valid_df.sparkSession),
    )
    calibration_lookup = pools.select(
        *groups,
        explode(sequence("low_block", "high_block")).alias(BLOCK_COL),
        "low",
        "high",
        (col("defaults") / col("rows")).alias("calibrated_probability"),
    )
    return (
        bucketizer.transform(valid_df)
        .join(scratch.stage(calibration_lookup), [*groups, BLOCK_COL])
        .filter(col("probability").between(col("low"), col("high")))
        .select(*predictions.columns, "calibrated_probability")
    )
