"""Test that lookup joins match regular joins and never broadcast a table above the size threshold."""

import pytest
from pyspark.sql.functions import spark_partition_id

from loanprism.llm import joins
from loanprism.llm.joins import Lookup
from tests.support import get_final_plan, rows, settings


@pytest.fixture
def many(spark):
    """Return a skewed DataFrame in which a third of the rows have key 7 and a few keys are null."""
    return spark.range(6_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 <> 2 THEN id END AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_matches_regular_join(spark, many, both_join_plans, how):
    lookup_df = spark.range(5_000).selectExpr("id AS key", "hex(id) AS name")
    assert rows(Lookup.of(lookup_df).join(many, "key", how, spread_by="id")) == rows(
        many.join(lookup_df, "key", how)
    )


def test_uses_salted_shuffle_join_above_broadcast_threshold(spark, many, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = Lookup.of(spark.range(6_000).toDF("key")).join(
            many, "key", spread_by="id"
        )
        assert "Broadcast" not in get_final_plan(joined_df)
        partition_counts_df = (
            joined_df.filter("key = 7").groupBy(spark_partition_id()).count()
        )
        assert max(rows(partition_counts_df, "count")) < (2_000 / 3,)
