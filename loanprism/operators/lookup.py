"""Map the values of multiple columns using a single lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    lit,
    octet_length,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from loanprism import scratch
from loanprism.operators.skew import find_hot_keys

# Map literals are searched linearly, so a join is faster above this size.
INLINE_ENTRIES = 512

# Broadcast size limit for one column's entries. A broadcast stores each key twice, plus pointers and padding.
BROADCAST_BYTES = 10 << 20
_ENTRY_OVERHEAD = 80


def translate(
    frame: DataFrame, entries: DataFrame, columns: Sequence[str], suffix: str = ""
) -> DataFrame:
    """Set ``<column><suffix>`` to the lookup value for each column, or null if there is no match.

    ``entries`` has three columns: column name, key and value. Keys are strings, matched exactly and unique
    per column. A small table is inlined in the query plan to avoid moving data. A larger one is joined
    once per column, using a broadcast join up to ``BROADCAST_BYTES``. ``frame`` may be a streaming DataFrame.
    """
    entries = entries.toDF("column", "key", "value")
    head = entries.take(INLINE_ENTRIES + 1)
    if len(head) <= INLINE_ENTRIES:
        value_type = entries.schema["value"].dataType
        return frame.withColumns(
            {
                name + suffix: _inline_lookup(head, name).cast(value_type)
                for name in columns
            }
        )

    entries = scratch.stage(entries)
    large_columns = _find_large_lookup_columns(entries, columns)
    # Skip skew detection for streams: they cannot be sampled, and the micro-batch size bounds each task's input.
    hot_hashes = {
        name: [] if frame.isStreaming else find_hot_keys(frame, xxhash64(name))
        for name in large_columns
    }
    for name in columns:
        lookup = (
            entries.filter(col("column") == name)
            .select("key", "value")
            .toDF("_key", "_value")
        )
        joined = (
            _sort_merge_lookup(frame, lookup, name, hot_hashes[name])
            if name in large_columns
            else _broadcast_lookup(frame, lookup, name)
        )
        frame = joined.withColumn(name + suffix, col("_value")).drop("_value")
    return frame


def _broadcast_lookup(frame: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    return frame.join(broadcast(lookup), col(name) == col("_key"), "left").drop("_key")


def _sort_merge_lookup(
    frame: DataFrame, lookup: DataFrame, name: str, hot_hashes: list[int]
) -> DataFrame:
    """Resolve hot keys by broadcast, then salt them so they pass through the sort-merge join unmatched, without skew."""
    prefilled = _broadcast_lookup(
        frame, lookup.filter(xxhash64("_key").isin(hot_hashes)), name
    ).withColumnRenamed("_value", "_known")
    salt = when(xxhash64(name).isin(hot_hashes), spark_partition_id()).otherwise(
        xxhash64(name)
    )
    join_condition = (col(name) == col("_key")) & (col("_lane") == xxhash64("_key"))
    joined = prefilled.withColumn("_lane", salt).join(
        lookup.hint("merge"), join_condition, "left"
    )
    return joined.withColumn("_value", coalesce("_known", "_value")).drop(
        "_key", "_known", "_lane"
    )


def _find_large_lookup_columns(entries: DataFrame, columns: Sequence[str]) -> set[str]:
    """Return the columns whose entries are too large to broadcast. Spark's file-size estimate can be far too low."""
    size = (
        2 * octet_length("key")
        + zeroifnull(octet_length(col("value").cast("string")))
        + _ENTRY_OVERHEAD
    )
    sizes = (
        entries.filter(col("column").isin(list(columns)))
        .groupBy("column")
        .agg(F.sum(size).alias("bytes"))
    )
    return {name for name, _ in sizes.filter(col("bytes") > BROADCAST_BYTES).collect()}


def _inline_lookup(entries: Sequence[Row], name: str) -> Column:
    pairs = [
        lit(item)
        for column, key, value in entries
        if column == name
        for item in (key, value)
    ]
    return try_element_at(create_map(pairs), col(name)) if pairs else lit(None)
