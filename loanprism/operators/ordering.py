"""Row numbers, running totals and lagged values that scale to groups of any size.

A standard window function sorts an entire group in one task. These helpers split the ordered rows into blocks
of similar size, process the blocks in parallel, and propagate one summary row per block to the later blocks.

Numeric sort keys are bucketed by sample quantiles, which keeps the plan lazy. Other sort keys use
range partitioning, whose result must be staged.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from loanprism import scratch
from loanprism.functions.measures import sum_columns
from loanprism.operators.skew import (
    get_block_count,
    find_hot_keys,
    sample_values,
    get_shuffle_partitions,
)

BLOCK_COL = "_block"
_RANGE_COL = "_range"
_POSITION_COL = "_position"

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_POSITION_MASK = (1 << 33) - 1


def fit_block_bucketizer(df: DataFrame, column: str) -> Bucketizer:
    """Fit a Bucketizer that adds ``BLOCK_COL``, a block index that is non-decreasing in ``column``.

    Equal values share a block, so aggregate ties into one row before processing the blocks.
    """
    sample = sample_values(df, col(column).cast("double"), df.count())
    quantiles = sample[
        :: max(1, math.ceil(len(sample) / get_block_count(df.sparkSession)))
    ][1:]
    # Adding zero normalizes -0.0 to 0.0; the bucket search would otherwise sort it below 0.0.
    edges = sorted({quantile + 0.0 for quantile in quantiles.tolist()} or {0.0})
    return Bucketizer(
        splits=[-math.inf, *edges, math.inf], inputCol=column, outputCol=BLOCK_COL
    )


def with_running_totals(
    bucketed: DataFrame,
    value_cols: Sequence[str],
    group_by: Sequence[str],
    order_by: str,
    descending: bool = False,
) -> DataFrame:
    """Add ``<column>_so_far`` (inclusive running total) and ``<column>_overall`` (total) within each group.

    ``bucketed`` must have the block column from ``fit_block_bucketizer`` on ``order_by``, which must be unique
    within a group. The ``order_by`` and ``group_by`` columns must be non-null.
    """
    direction = desc if descending else asc
    block_keys = [*group_by, BLOCK_COL]
    group_window = Window.partitionBy(*group_by)
    block_window = group_window.orderBy(direction(BLOCK_COL))
    offsets = (
        bucketed.groupBy(block_keys)
        .agg(*sum_columns(*value_cols))
        .select(
            *block_keys,
            *[
                (F.sum(name).over(block_window) - col(name)).alias(f"_{name}_before")
                for name in value_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_overall")
                for name in value_cols
            ],
        )
    )
    row_window = (
        Window.partitionBy(block_keys)
        .orderBy(direction(order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumns(
            {f"{name}_so_far": F.sum(name).over(row_window) for name in value_cols}
        )
        .join(offsets, block_keys)
        .withColumns(
            {
                f"{name}_so_far": col(f"{name}_so_far") + col(f"_{name}_before")
                for name in value_cols
            }
        )
        .drop(BLOCK_COL, *[f"_{name}_before" for name in value_cols])
    )


def _range_partition_and_sort(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort by ``keys``. The result is staged because Spark resamples the bounds on every run."""
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return scratch.stage(
        ordered.withColumns({_RANGE_COL: spark_partition_id(), _POSITION_COL: position})
    )


def _partition_offset(partitioned: DataFrame, value: Column) -> Column:
    """Return the sum of ``value`` over all preceding partitions. Collects one total per partition to the driver."""
    totals = dict(partitioned.groupBy(_RANGE_COL).agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return lit(list(offsets))[col(_RANGE_COL)]


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive, 1-based bigint row number ordered by ``order_by``, which must have no ties.

    If ``group_by`` is given, numbering restarts in each group. The grouping columns must be non-null.
    """
    partitioned = _range_partition_and_sort(df, [*group_by, *order_by])
    row_number = _partition_offset(partitioned, lit(1)) + col(_POSITION_COL) + 1
    numbered = partitioned.select(*df.columns, row_number.alias(output_col))
    if not group_by:
        return numbered
    group_starts = numbered.groupBy(*group_by).agg(F.min(output_col).alias("_first"))
    group_row_number = col(output_col) - col("_first") + 1
    return numbered.join(group_starts, list(group_by)).select(
        *df.columns, group_row_number.alias(output_col)
    )


def with_preceding_sum(
    df: DataFrame, value_col: str, output_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows (exclusive prefix sum). ``order_by`` must have no ties."""
    partitioned = _range_partition_and_sort(df, order_by)
    local_sum = F.sum(value_col).over(
        Window.partitionBy(_RANGE_COL).orderBy(_POSITION_COL)
    ) - col(value_col)
    return partitioned.select(
        *df.columns,
        (_partition_offset(partitioned, col(value_col)) + local_sum).alias(output_col),
    )


def with_row_number_by_id(
    bucketed: DataFrame, output_col: str, id_col: str, leading_cols: Sequence[str] = ()
) -> DataFrame:
    """Like ``with_row_number``, but for large tables ordered by the non-null ``leading_cols`` and then a unique ID.

    ``bucketed`` needs the blocks from ``fit_block_bucketizer`` on the ID. It is counted, shuffled once and never staged.
    """
    block_keys = [*leading_cols, BLOCK_COL]
    offsets = with_preceding_sum(
        bucketed.groupBy(block_keys).count(), "count", "_start", block_keys
    ).drop("count")
    numbered = bucketed.withColumn(
        output_col, F.row_number().over(Window.partitionBy(block_keys).orderBy(id_col))
    )
    return (
        numbered.join(offsets, block_keys)
        .withColumn(output_col, col("_start") + col(output_col))
        .drop(BLOCK_COL, "_start")
    )


def with_previous_value(
    df: DataFrame,
    value_col: str,
    output_col: str,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Add the last non-null ``value_col`` from the group's preceding rows. Tied rows must be exact duplicates.

    This is equivalent to ``lag`` when every row has a value, and to an as-of join on a union where only one side does.
    Non-skewed groups need one shuffle; only hot keys are range-partitioned. ``df`` is scanned
    several times, so it should be stored tables or a cheap view of them.
    """
    if not group_by:
        return _with_previous_across_partitions(
            df, value_col, output_col, group_by, order_by
        )
    previous = last(value_col, ignorenulls=True).over(
        _preceding_rows_window().partitionBy(*group_by).orderBy(*order_by)
    )
    group_hash = F.hash(*group_by)
    hot_hashes = find_hot_keys(df, group_hash)
    if not hot_hashes:
        return df.withColumn(output_col, previous)
    hot_rows = _with_previous_across_partitions(
        df.filter(group_hash.isin(hot_hashes)),
        value_col,
        output_col,
        group_by,
        order_by,
    )
    return (
        df.filter(~group_hash.isin(hot_hashes))
        .withColumn(output_col, previous)
        .unionByName(hot_rows)
    )


def _preceding_rows_window() -> WindowSpec:
    return Window.rowsBetween(Window.unboundedPreceding, -1)


def _with_previous_across_partitions(
    df: DataFrame,
    value_col: str,
    output_col: str,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Add the previous value, seeding each partition with the last non-null one before it. Seeds never cross groups."""
    partitioned = _range_partition_and_sort(df, [*group_by, *order_by])
    last_non_null = max_by(
        struct(*group_by, value_col),
        when(col(value_col).isNotNull(), col(_POSITION_COL)),
    )
    seeds = (
        partitioned.groupBy(_RANGE_COL)
        .agg(last_non_null.alias("last"))
        .select(
            _RANGE_COL,
            last("last", ignorenulls=True)
            .over(_preceding_rows_window().orderBy(_RANGE_COL))
            .alias("seed"),
        )
        .select(_RANGE_COL, "seed.*", lit(-1).alias(_POSITION_COL))
    )
    partition_window = (
        _preceding_rows_window()
        .partitionBy(_RANGE_COL, *group_by)
        .orderBy(_POSITION_COL)
    )
    return (
        partitioned.unionByName(seeds, allowMissingColumns=True)
        .repartitionById(get_shuffle_partitions(df.sparkSession), _RANGE_COL)
        .withColumn(
            output_col, last(value_col, ignorenulls=True).over(partition_window)
        )
        .filter(col(_POSITION_COL) >= 0)
        .drop(_RANGE_COL, _POSITION_COL)
    )
