import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from loanprism.functions import ratios, risk
from loanprism.sources.code_book import standard_code_book
from tests.support import rows


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    ("probability", "stored", "tier"),
    [
        (0.0, "0.0000", "Low"),
        (0.03125, "0.0312", "Low"),
        (0.24996, "0.2500", "Low"),
        (0.25, "0.2500", "Medium"),
        (0.49996, "0.5000", "Medium"),
        (0.5, "0.5000", "High"),
        (1.0, "1.0000", "High"),
        (-0.1, None, "Low"),
        (1e300, None, "High"),
        (math.nan, None, "High"),
        (None, None, "High"),
    ],
)
def test_risk_tier_uses_unrounded_probability(spark, probability, stored, tier):
    assert evaluate(spark, *risk.score_columns(lit(probability).cast("double"))) == (
        stored and Decimal(stored),
        tier,
    )


def test_probability_rounding_matches_numpy_at_midpoints(spark):
    midpoints = spark.range(10_000).select(((col("id") + 0.5) / 10_000).alias("p"))
    result = midpoints.select(
        "p", risk.round_probability(col("p")).cast("double").alias("stored")
    ).toPandas()
    assert (result.stored == np.round(result.p, 4)).all()


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (1, 32, "3.13"),
        (23, 4_000, "0.58"),
        (-1, 32, "-3.13"),
        (5_750_000_000, 10**12, "0.58"),
        (5_749_999_999, 10**12, "0.57"),
        (0, 0, None),
    ],
)
def test_percentages_round_half_away_from_zero(spark, part, whole, expected):
    assert evaluate(spark, ratios.percent(f"{part}L", f"{whole}L")) == (
        expected and Decimal(expected),
    )


@pytest.mark.parametrize(
    ("part", "expected"),
    [(0, "0.0%"), (1, "0.0%"), (3, "0.2%"), (540, "27.0%"), (2000, "100.0%")],
)
def test_formatted_percentages_round_half_to_even(spark, part, expected):
    assert evaluate(spark, ratios.format_percent(f"{part}L", "2000L")) == (expected,)


def test_fractions_compare_exactly_beyond_double_precision(spark):
    large = 10**25
    lower, higher, one_third, unreduced_third, undefined = evaluate(
        spark,
        ratios.fraction_digits(str(large - 2), str(large - 1)),
        ratios.fraction_digits(str(large - 1), str(large)),
        ratios.fraction_digits("1", "3"),
        ratios.fraction_digits(str(large + 7), str(3 * large + 21)),
        ratios.fraction_digits("id", "id"),
    )
    assert lower < higher
    assert one_third == unreduced_third
    assert undefined is None


def test_standard_code_book_matches_source_table(spark, code_book):
    assert rows(standard_code_book(spark)) == rows(code_book)
