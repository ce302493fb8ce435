"""Sort-based exact deduplication in pure Spark SQL.

Rows are range-partitioned by content using sampled bounds. Each range is sorted, spilling if necessary, and adjacent
rows are compared on their full content. Hashes are used only for partitioning, never to decide equality.

A range bound may fall inside a duplicate group, so even a group with a third of all rows is spread across many tasks.
Each range then emits one row for its part of the group, and a second pass over these few rows merges the parts.
"""

import math
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc_nulls_last,
    first,
    get,
    lag,
    lit,
    lower,
    row_number,
    sha2,
    shiftleft,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from loanprism import scratch
from loanprism.llm.corpus import let, null_to_empty, words
from loanprism.llm.joins import Lookup
from loanprism.operators.skew import get_shuffle_partitions

KeepStrategy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_DRAWS_PER_RANGE = 50
_LEADING_BYTES = 16


def unchanged(text: Column) -> Column:
    return text


def ignoring_case_and_spacing(text: Column) -> Column:
    return array_join(words(lower(text)), " ")


def find_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the group's retained id), ``group_size``, ``kept`` and ``text_sha256`` per row.

    Texts of any length are duplicates if they are identical after ``normalise``; null text is treated as empty.
    Exactly one row per group is kept, even among fully identical rows. A null id is kept only if its group has no
    non-null id. Other columns are ignored, and empty input returns an empty result.
    """
    content = normalise(null_to_empty("row.text"))
    groups = _group_duplicates(
        docs.select("doc_id", "text"), content, keep, sha2(content, 256)
    )
    return groups.withColumnRenamed("payload", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns unchanged."""
    groups = _group_duplicates(
        docs, normalise(null_to_empty("row.text")), keep, when(col("leads"), col("row"))
    )
    return groups.filter("kept").select("payload.*")


def _group_duplicates(
    docs: DataFrame, content: Column, keep: KeepStrategy, payload: Column
) -> DataFrame:
    """Group duplicates. ``content`` and ``payload`` are expressions over ``row``, a struct of the input columns."""
    keep_order = {"smallest": asc_nulls_last, "largest": desc_nulls_last}[keep](
        "doc_id"
    )
    runs = scratch.stage(
        _find_sorted_runs(
            docs.select("doc_id", struct("*").alias("row")),
            content,
            keep_order,
            payload,
        )
    )

    group_window = Window.partitionBy("cut_content").orderBy(keep_order, "run")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_runs = runs.filter(col("cut_content").isNotNull()).select(
        "run",
        first("doc_id").over(full_group_window).alias("group_keep_id"),
        F.sum("run_size").over(full_group_window).alias("group_size"),
        (row_number().over(group_window) == 1).alias("leads_group"),
    )
    is_unsplit = col("group_size").isNull()
    return (
        Lookup.of(merged_runs)
        .join(runs, "run", "left")
        .select(
            "doc_id",
            when(is_unsplit, col("run_keep_id"))
            .otherwise(col("group_keep_id"))
            .alias("keep_id"),
            coalesce("group_size", "run_size").alias("group_size"),
            (col("leads") & (is_unsplit | col("leads_group"))).alias("kept"),
            "payload",
        )
    )


def _find_sorted_runs(
    rows: DataFrame, content: Column, keep_order: Column, payload: Column
) -> DataFrame:
    """Find runs of equal content in each range. A run that a range bound may have split emits its content once."""
    bounds = _sample_range_bounds(rows, _sort_key(content))
    with_range = rows.withColumn(
        "range", _range_partition_id(bounds, _sort_key(content))
    )
    range_window = Window.partitionBy("range").orderBy("content", keep_order)
    cumulative_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
    is_on_boundary = _content_key(col("content")).isin(
        sorted({bound.rpartition(" ")[0] for bound in bounds})
    )
    run_window = Window.partitionBy("range", "number")
    return (
        with_range.repartitionById(get_shuffle_partitions(rows.sparkSession), "range")
        .withColumn("content", content)
        .withColumn(
            "leads", ~lag("content").over(range_window).eqNullSafe(col("content"))
        )
        .withColumn("number", count_if("leads").over(cumulative_window))
        .select(
            "doc_id",
            "range",
            "number",
            "leads",
            payload.alias("payload"),
            when(col("leads") & is_on_boundary, col("content")).alias("cut_content"),
        )
        .withColumns(
            {
                "run": shiftleft(col("range").cast("long"), 40) + col("number"),
                "run_keep_id": F.max(when(col("leads"), col("doc_id"))).over(
                    run_window
                ),
                "run_size": count("*").over(run_window),
            }
        )
        .drop("range", "number")
    )


def _content_key(content: Column) -> Column:
    """Build a key from a byte prefix and a hash that separates texts sharing it, keeping range bounds short."""
    return concat_ws(
        " ",
        F.hex(substring(content.cast("binary"), 1, _LEADING_BYTES)),
        F.hex(xxhash64(content)),
    )


def _sort_key(content: Column) -> Column:
    return concat_ws(" ", _content_key(content), F.hex(xxhash64("doc_id")))


def _sample_range_bounds(rows: DataFrame, key: Column) -> list[str]:
    """Return keys that split a bounded-size sample into equal ranges, with at most one range per shuffle partition."""
    num_ranges = get_shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, _DRAWS_PER_RANGE * num_ranges / max(rows.count(), 1))
    sample = sorted(
        row[0] for row in rows.sample(fraction, seed=0).select(key).collect()
    )
    return (
        sorted({sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)})
        if sample
        else []
    )


def _range_partition_id(bounds: list[str], key: Column) -> Column:
    """Count the bounds that are less than or equal to ``key``, using binary search."""
    # A single string is constant-folded into an array, whereas a list would be sent to Spark element by element.
    bounds_array = split(lit(",".join(bounds)), ",")
    steps = lit(
        [1 << bit for bit in reversed(range(math.ceil(math.log2(len(bounds) + 2))))]
    )

    def binary_search(target: Column) -> Column:
        return aggregate(
            steps,
            lit(0),
            lambda acc, step: when(
                get(bounds_array, acc + step - 1) <= target, acc + step
            ).otherwise(acc),
        )

    return let(key, binary_search)
