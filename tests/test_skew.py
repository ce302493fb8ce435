"""Hot keys must be detected, and a skew-aware join must return the same rows as a plain join."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from loanprism.operators import kpis, skew
from loanprism.sources.tables import read_table
from tests.support import rows, settings


@pytest.fixture
def many(spark):
    """Return a skewed DataFrame: key 7 has a third of the rows, key -1 has a sixth, and a few keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN -1 WHEN id % 100 <> 2 THEN id END AS key"
    return spark.range(6_000, numPartitions=6).selectExpr(key_expr, "id % 5 AS value")


def test_only_keys_exceeding_task_row_limit_are_hot(many, monkeypatch):
    assert sorted(skew.find_hot_keys(many, col("key"))) == [-1, 7]
    assert skew.find_hot_keys(many.filter("key > 7"), col("key")) == []
    assert skew.find_hot_keys(many.limit(0), col("key")) == []
    monkeypatch.setattr(skew, "ONE_TASK_ROWS", 1_500)
    assert skew.find_hot_keys(many, col("key")) == [7]


@pytest.mark.parametrize(
    "offset", [0, 2**62], ids=["small keys", "keys that a double cannot hold"]
)
@pytest.mark.parametrize("how", ["inner", "right"])
def test_skew_join_matches_plain_join(spark, many, offset, how):
    many = many.withColumn("key", col("key") + offset)
    lookup = spark.range(5_000).select(
        (col("id") + offset).alias("key"), F.hex("id").alias("name")
    )
    assert rows(skew.join_one_to_many(lookup, many, "key", how)) == rows(
        lookup.join(many, "key", how)
    )


@pytest.mark.parametrize("join", [kpis.applicant_detail, kpis.loans_and_scores])
def test_duplicate_scores_are_spread_across_partitions_without_aqe(
    spark, small_dir, join
):
    scores = spark.range(3_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 1003, 1001 + id % 1000) AS loan_id",
        "0.5 AS default_probability",
        "'High' AS risk_tier",
        "timestamp_seconds(0) AS scored_at",
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        joined = join(read_table(spark, small_dir, "loans"), scores)
        partition_sizes = [
            size
            for (size,) in rows(joined.groupBy(spark_partition_id()).count(), "count")
        ]
    assert joined.filter("loan_id = 1003").count() >= 1_000
    assert max(partition_sizes) < 400
