from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, lit, rand, row_number, when, xxhash64

from loanprism.models.splitting import (
    hold_out_quotas,
    stratified_folds,
    stratified_split,
)
from loanprism.queries import modelling
from tests.support import get_final_plan, rows


def labelled(spark, goods: int, defaults: int):
    return spark.range(goods + defaults).selectExpr(
        "3 * id - 50 AS loan_id", f"int(id < {defaults}) AS is_default"
    )


@hypothesis_settings(database=None)
@given(st.integers(1, 10**12), st.integers(1, 10**12))
def test_quotas_sum_to_holdout_size_and_preserve_class_ratio(goods, defaults):
    quotas = hold_out_quotas({0: goods, 1: defaults}, Fraction(1, 5))
    holdout_size = -(-(goods + defaults) // 5)
    assert sum(quotas.values()) == holdout_size
    assert abs(
        quotas[1] - Fraction(holdout_size * defaults, goods + defaults)
    ) <= Fraction(1, 2)


@pytest.mark.parametrize(
    ("goods", "defaults", "held_out"),
    [
        (700, 300, (140, 60)),
        (1, 1, (1, 0)),
        (1, 0, (1, 0)),
        (0, 11, (0, 3)),
        (6, 6, (2, 1)),
        (0, 0, (0, 0)),
    ],
)
def test_split_sizes_are_exact(spark, goods, defaults, held_out):
    counts = Counter(
        rows(
            stratified_split(labelled(spark, goods, defaults)), "is_default", "is_test"
        )
    )
    assert (counts[0, True], counts[1, True]) == held_out
    assert counts.total() == goods + defaults


def test_holdout_contains_lowest_hashes_of_each_class(spark):
    split = stratified_split(labelled(spark, 300_001, 100_002))
    rank = row_number().over(
        Window.partitionBy("is_default").orderBy(xxhash64(lit(42), "loan_id"))
    )
    expected = rank <= when(col("is_default") == 0, 60_000).otherwise(20_001)
    assert (
        split.withColumn("expected", expected).filter("is_test != expected").isEmpty()
    )


def test_split_depends_on_seed_but_not_partitioning_or_id_order(spark):
    loans = labelled(spark, 7_000, 3_000)
    holdout = rows(stratified_split(loans).filter("is_test"))
    assert (
        rows(stratified_split(loans.orderBy(rand(1)).repartition(7)).filter("is_test"))
        == holdout
    )
    reseeded_holdout = rows(stratified_split(loans, seed=1).filter("is_test"))
    assert len(reseeded_holdout) == len(holdout) and len(
        set(reseeded_holdout) & set(holdout)
    ) < 0.3 * len(holdout)
    decile_counts = Counter((loan_id + 50) // 3_000 for loan_id, *_ in holdout)
    assert all(150 < count < 250 for count in decile_counts.values())


def test_splitting_loan_book_does_not_shuffle(spark, odd_dir):
    split = modelling.stratified_split(spark, odd_dir)
    assert "Exchange" not in get_final_plan(split)
    assert Counter(rows(split, "is_test")) == {(True,): 80, (False,): 320}


def test_split_rejects_duplicate_ids(spark):
    with pytest.raises(ValueError, match="unique"):
        stratified_split(spark.range(10).selectExpr("1L AS loan_id", "0 AS is_default"))


@pytest.mark.parametrize(("goods", "defaults"), [(10_000, 3_002), (4, 1)])
def test_fold_sizes_differ_by_at_most_one_within_each_class(spark, goods, defaults):
    counts = Counter(
        rows(stratified_folds(labelled(spark, goods, defaults)), "is_default", "fold")
    )
    for label, class_size in enumerate((goods, defaults)):
        fold_sizes = [counts[label, fold] for fold in range(3)]
        assert sum(fold_sizes) == class_size and max(fold_sizes) - min(fold_sizes) <= 1
