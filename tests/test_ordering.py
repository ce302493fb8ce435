"""Test that the block-wise ordering helpers match the equivalent window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, row_number

from loanprism.operators import ordering, skew
from tests.support import rows, settings


@pytest.fixture(params=[1, 13])
def events(spark, request):
    """Yield unordered rows, half of them in one group, with a sparse column that is null across entire blocks."""
    with settings(spark, {"spark.sql.shuffle.partitions": request.param}):
        yield spark.range(3_000, numPartitions=5).selectExpr(
            "IF(id % 2 = 0, 20, id % 41) AS group",
            "xxhash64(id) AS key",
            "id % 7 AS amount",
            "IF(id % 499 = 0 OR id % 82 = 1, id, NULL) AS rare",
        )


def test_row_numbers_are_consecutive(events):
    expected = events.withColumn(
        "n", row_number().over(Window.orderBy(desc("group"), "key"))
    )
    assert rows(ordering.with_row_number(events, "n", [desc("group"), "key"])) == rows(
        expected
    )


def test_row_numbers_restart_per_group(events):
    expected = events.withColumn(
        "n", row_number().over(Window.partitionBy("group").orderBy("key"))
    )
    assert rows(ordering.with_row_number(events, "n", ["key"], ["group"])) == rows(
        expected
    )


@pytest.mark.parametrize("first_by", [[], ["group"]])
def test_row_numbers_by_id_continue_across_blocks_and_groups(events, first_by):
    expected = events.withColumn(
        "n", row_number().over(Window.orderBy(*first_by, "key"))
    )
    bucketized = ordering.fit_block_bucketizer(events, "key").transform(events)
    assert rows(
        ordering.with_row_number_by_id(bucketized, "n", "key", first_by),
        *expected.columns,
    ) == rows(expected)


def test_preceding_sum_accumulates_across_blocks(events):
    expected = events.withColumn(
        "before", F.sum("amount").over(Window.orderBy("group", "key")) - col("amount")
    )
    assert rows(
        ordering.with_preceding_sum(events, "amount", "before", ["group", "key"])
    ) == rows(expected)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_accumulate_across_blocks(events, descending):
    window = Window.partitionBy("group").orderBy(desc("key") if descending else "key")
    expected = events.select(
        "key",
        F.sum("amount").over(window).alias("so_far"),
        F.sum("amount").over(Window.partitionBy("group")),
    )
    bucketized = ordering.fit_block_bucketizer(events, "key").transform(events)
    actual = ordering.with_running_totals(
        bucketized, ["amount"], ["group"], "key", descending
    )
    assert rows(actual, "key", "amount_so_far", "amount_overall") == rows(expected)


@pytest.mark.parametrize("value", ["amount", "rare"])
@pytest.mark.parametrize(
    "group_by", [["group"], ["parity"], []], ids=["one hot", "all hot", "no groups"]
)
def test_previous_values_propagate_across_blocks_within_groups(events, value, group_by):
    events = events.withColumn("parity", col("group") % 2)
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = events.withColumn(
        "previous", last(value, ignorenulls=True).over(preceding_window)
    )
    assert rows(
        ordering.with_previous_value(events, value, "previous", group_by, ["key"])
    ) == rows(expected)


def test_block_sizes_stay_balanced_for_clustered_values(spark):
    clustered = spark.range(20_000).selectExpr(
        "IF(id % 10 = 0, id / 20000, 0.3 + id * 1e-13) AS value"
    )
    blocks = (
        ordering.fit_block_bucketizer(clustered, "value")
        .transform(clustered)
        .groupBy(ordering.BLOCK_COL)
        .count()
    )
    assert blocks.agg(F.max("count")).first()[0] < 2 * 20_000 / skew.get_block_count(
        spark
    )
