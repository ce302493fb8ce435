import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from loanprism.models.features import assemble_features, fit_encoders
from loanprism.models.scorecard import apply_scorecard
from loanprism.operators import lookup
from loanprism.queries import intake, modelling, streams, upkeep
from tests.support import assert_matches_sql, get_final_plan, rows


@pytest.mark.parametrize(
    ("entry_count", "is_joined"), [(3, False), (lookup.INLINE_ENTRIES + 1, True)]
)
def test_only_small_lookup_tables_are_inlined(spark, entry_count, is_joined):
    entries = spark.range(entry_count).selectExpr("'a'", "string(id)", "id * 10")
    df = spark.sql("VALUES ('2', '2'), ('x', '1'), (NULL, NULL) AS t(a, b)")
    result = lookup.translate(df, entries, ["a", "b"], suffix="_value")
    assert rows(result) == [
        (None, None, None, None),
        ("2", "2", 20, None),
        ("x", "1", None, None),
    ]
    assert ("Join" in get_final_plan(result)) == is_joined


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (intake.decode_applicants, intake.DECODE_APPLICANTS_SQL),
        (modelling.assemble_features, modelling.ASSEMBLE_FEATURES_SQL),
        (streams.stream_score_applicants, streams.STREAM_SCORE_APPLICANTS_SQL),
    ],
    ids=["code book", "encoders", "scorecard on a stream"],
)
def test_join_lookups_match_reference_sql(
    spark, odd_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(lookup, "INLINE_ENTRIES", 2)
    assert_matches_sql(query(spark, odd_dir), statement, odd_dir)


@pytest.fixture
def remarked_loans(spark):
    """Return synthetic loans, a quarter of which have a long, unique free-text purpose."""
    return spark.range(24_000, numPartitions=8).selectExpr(
        "id AS loan_id",
        "IF(id % 4 = 0, format_string('%s%05d', repeat('see form, ', 100), id), IF(id % 24 = 1, NULL, 'car')) purpose",
        *[
            f"'a' AS {name}"
            for name in ("grade", "sub_grade", "employment_length", "home_ownership")
        ],
        *[f"1 AS {name}" for name in ("installment", "open_accounts", "loan_amount")],
        "'Fully Paid' AS loan_status",
    )


def test_scorecard_with_large_uncompressed_size_is_not_broadcast(spark, remarked_loans):
    text_entries = remarked_loans.filter("loan_id % 4 = 0").select(
        lit("purpose"), "purpose", col("loan_id") / 24_000
    )
    common_entries = spark.sql(
        "VALUES ('purpose', 'car', -2D), ('grade', 'a', 0.5D) AS t(feature, category, weight)"
    )
    scored = apply_scorecard(remarked_loans, common_entries.union(text_entries)).select(
        "loan_id", "probability"
    )
    plan = get_final_plan(scored)
    assert plan.count("SortMergeJoin") == 1 and "SortMergeJoin [purpose" in plan

    weights = [
        loan_id / 24_000 if loan_id % 4 == 0 else 0 if loan_id % 24 == 1 else -2
        for loan_id in range(24_000)
    ]
    expected = {
        loan_id: 1 / (1 + math.exp(-0.5 - weight))
        for loan_id, weight in enumerate(weights)
    }
    assert dict(scored.collect()) == pytest.approx(expected)


def test_large_encoders_avoid_broadcast_and_partition_skew(remarked_loans):
    encoded = assemble_features(remarked_loans, fit_encoders(remarked_loans))
    assert get_final_plan(encoded).count("SortMergeJoin") == 1

    actual = encoded.select("loan_id", "purpose", spark_partition_id()).collect()
    expected = {
        i: 2 + i // 4 if i % 4 == 0 else 0 if i % 24 == 1 else 1 for i in range(24_000)
    }
    assert sorted((loan_id, code) for loan_id, code, _ in actual) == list(
        expected.items()
    )
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 2
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (modelling.assemble_features, modelling.ASSEMBLE_FEATURES_SQL),
        (upkeep.rescore_with_saved_model, upkeep.RESCORE_WITH_SAVED_MODEL_SQL),
        (streams.stream_score_applicants, streams.STREAM_SCORE_APPLICANTS_SQL),
    ],
    ids=["encoders", "scorecard", "code book and scorecard on a stream"],
)
def test_sort_merge_join_lookups_match_reference_sql(
    spark, odd_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(lookup, "INLINE_ENTRIES", 2)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    assert_matches_sql(query(spark, odd_dir), statement, odd_dir)
