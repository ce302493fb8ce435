"""Test that physical plans scale to a large, skewed loan book."""

import re

import pytest
from pyspark.sql.functions import concat, lit

from loanprism.models import features
from loanprism.operators import feeds, kpis
from loanprism.plans import ingest, merging, scoring
from loanprism.queries import (
    intake,
    portfolio,
    risk_factors,
    trends,
    upkeep,
    validation,
)
from loanprism.queries.workspace import unique_name
from loanprism.schemas import LOANS
from loanprism.sources.tables import read_table, read_tables
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    reopen_store,
    rows,
    settings,
    work_done,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins and print plans without truncation."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 2_000,
        },
    ):
        yield


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "query",
    [
        intake.parse_applicant_lines,
        intake.decode_applicants,
        validation.tier_and_round_probabilities,
    ],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_final_plan(query(spark, small_dir))
    )


def test_view_prunes_columns_and_shuffles_each_table_once(spark, small_dir):
    plan = get_final_plan(portfolio.default_by_employment(spark, small_dir))
    assert get_scanned_columns(plan) == {
        "loan_id",
        "employment_length",
        "loan_status",
        "default_probability",
    }
    assert plan.count("Exchange hashpartitioning(loan_id") == 2


def test_bucketed_loans_are_not_reshuffled(spark, book, small_dir):
    namespace = unique_name()
    book.adopt(
        loans=f"{small_dir}/loans.parquet",
        risk_scores=f"{small_dir}/risk_scores.parquet",
    )
    book.bucket_loans(8, namespace)
    assert_matches_sql(
        kpis.applicant_detail(book.loans, book.risk_scores),
        portfolio.APPLICANT_DETAIL_SQL,
        small_dir,
    )
    merging.merge_status_updates(book, read_table(spark, small_dir, "status_updates"))
    ingest.append_applicants(
        book, *read_tables(spark, small_dir, "applicants", "code_book")
    )
    scoring.score_unscored(book, read_table(spark, small_dir, "saved_model"))

    # A later job may start with none of the data directories registered in its catalog.
    spark.sql(f"DROP NAMESPACE {namespace} CASCADE")
    book = reopen_store(book)
    book.publish_views(namespace)
    unbucketed_loans = spark.read.schema(LOANS).parquet(*book.tables["loans"].folders)
    for detail in (
        book.view("vw_applicant_detail"),
        kpis.applicant_detail(book.loans, book.risk_scores),
    ):
        assert get_final_plan(detail).count("Exchange") == 1
        assert rows(detail) == rows(
            kpis.applicant_detail(unbucketed_loans, book.risk_scores)
        )


@pytest.mark.parametrize(
    "query",
    [
        intake.file_quality_report,
        portfolio.rank_segments,
        risk_factors.default_rate_by_numeric_decile,
        trends.applicant_mix_drift,
        trends.monthly_tier_migration,
        upkeep.audit_risk_scores,
        upkeep.explain_high_risk_scores,
        validation.auc_difference_interval,
        validation.cheapest_cutoff,
        validation.recalibrate_probabilities,
        validation.roc_auc,
    ],
)
def test_plan_avoids_broadcast_cartesian_product_and_single_partition(
    spark, small_dir, query
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition", get_final_plan(query(spark, small_dir))
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 10 << 20])
def test_score_feed_is_partially_aggregated_before_shuffle(
    spark, small_dir, broadcast_bytes
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        plan = get_final_plan(
            feeds.aggregate_scores_by_loan(
                *read_tables(spark, small_dir, "risk_scores", "score_feed", "loans")
            )
        )
    partial_agg_subplan = plan[
        plan.index("partial_max") : plan.index("score_feed.parquet")
    ]
    assert "Exchange" not in partial_agg_subplan


def test_many_updates_to_few_keys_do_not_shuffle_loans(spark, small_dir):
    updates = spark.range(1_000_000).selectExpr(
        "id AS update_id",
        "1000 + id % 9 AS loan_id",
        "'Charged Off' AS loan_status",
        "now() AS changed_at",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1 << 20}):
        plan = get_final_plan(
            feeds.apply_status_updates(read_table(spark, small_dir, "loans"), updates)
        )
    assert "hashpartitioning" not in plan


def test_encoding_high_cardinality_purpose_does_not_shuffle_loans(spark, small_dir):
    loans = read_table(spark, small_dir, "loans").withColumn(
        "purpose", concat(lit("remark "), "loan_id")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 100_000}):
        encoded = features.assemble_features(loans, features.fit_encoders(loans))
        assert "hashpartitioning" not in get_final_plan(encoded)
    assert rows(encoded, "purpose") == [(code,) for code in range(loans.count())]


def test_detail_view_uses_aqe_skew_join_for_hot_key(spark, small_dir):
    scores = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 1003, id) AS loan_id",
        "CAST(rand(1) AS DECIMAL(5, 4)) AS default_probability",
        "'Low' AS risk_tier",
        "timestamp_seconds(id) AS scored_at",
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, skew_join_conf):
        plan = get_final_plan(
            kpis.view(
                "vw_applicant_detail", read_table(spark, small_dir, "loans"), scores
            )
        )
    assert "skew=true" in plan


def test_ingest_shuffles_lines_once(spark, book, small_dir):
    lines, code_book = read_tables(spark, small_dir, "applicant_lines", "code_book")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 50_000}), work_done(
        spark
    ) as stages:
        ingest.ingest_lines(book, lines, code_book)
    line_count = lines.count()
    assert [
        shuffle_records
        for _, shuffle_records in stages
        if shuffle_records > line_count / 2
    ] == [line_count]


def test_upsert_shuffles_scored_loans_and_loan_ids_once_each(spark, book, small_dir):
    book.adopt(
        loans=f"{small_dir}/loans.parquet",
        risk_scores=f"{small_dir}/risk_scores.parquet",
    )
    feed = read_table(spark, small_dir, "score_feed")
    loan_count = book.loans.count()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 50_000}), work_done(
        spark
    ) as stages:
        merging.upsert_scores(book, feed)
    assert (
        len(
            [
                shuffle_records
                for _, shuffle_records in stages
                if shuffle_records > loan_count / 2
            ]
        )
        == 2
    )
