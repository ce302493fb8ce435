"""Data skew handling: partition rows evenly so that hot keys do not cause straggler tasks.

Partitioning is chosen from a bounded sample. The sample never affects query results.
"""

from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnull

# Together these cap a sample at about 512 values per shuffle partition, regardless of the row count.
_BLOCKS_PER_PARTITION = 8
_DRAWS_PER_BLOCK = 64

# Up to this row count, a single task is faster than redistributing the data.
ONE_TASK_ROWS = 50_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_block_count(spark: SparkSession) -> int:
    """Return the total block count. Using several blocks per shuffle partition keeps hash partitioning balanced."""
    return _BLOCKS_PER_PARTITION * get_shuffle_partitions(spark)


def sample_values(frame: DataFrame, column: Column, rows: int) -> np.ndarray:
    """Return a sorted sample of non-null values, sized by the block count. ``rows`` is the row count of ``frame``.

    A quantile sketch with block-level accuracy would avoid the count, but collects megabytes from every task.
    """
    fraction = min(
        1.0, _DRAWS_PER_BLOCK * get_block_count(frame.sparkSession) / max(rows, 1)
    )
    return np.sort(
        frame.sample(fraction, seed=0)
        .select(column)
        .toArrow()[0]
        .drop_null()
        .to_numpy()
    )


def get_hot_key_threshold(spark: SparkSession, rows: int) -> float:
    """Return the row count above which a key is hot, given ``rows`` total rows.

    Fewer than four keys per shuffle partition can exceed this threshold.
    """
    return max(2 * rows / get_block_count(spark), ONE_TASK_ROWS)


def find_hot_keys(frame: DataFrame, key: Column) -> list[int]:
    """Return the hot values of an integer ``key``, estimated from a sample."""
    row_count = frame.count()
    if row_count <= ONE_TASK_ROWS:
        return []
    keys, counts = np.unique(sample_values(frame, key, row_count), return_counts=True)
    return keys[
        counts
        > counts.sum()
        * get_hot_key_threshold(frame.sparkSession, row_count)
        / row_count
    ].tolist()


def join_one_to_many(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: Literal["inner", "right"] = "inner",
) -> DataFrame:
    """Join on an integer ``key`` that is unique in ``left`` and may be skewed in ``right``.

    Hot keys avoid a shuffle by broadcasting their matching ``left`` rows, one per key. All other rows use a
    sort-merge join, as both sides can be far larger than their compressed file sizes suggest.
    """
    hot_keys = find_hot_keys(right, col(key))
    if not hot_keys:
        return left.hint("merge").join(right, key, how)
    is_hot = col(key).isin(hot_keys)
    hot_joined = broadcast(left.filter(is_hot)).join(right.filter(is_hot), key, how)
    return (
        left.hint("merge")
        .join(right.filter(~is_hot | isnull(key)), key, how)
        .unionByName(hot_joined)
    )
