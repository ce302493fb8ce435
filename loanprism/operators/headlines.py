"""Reconcile published metrics against the stored tables."""

import math
from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull
from pyspark.sql.types import StructType

from loanprism.functions.ratios import exact_product
from loanprism.functions.risk import HIGH, LOW
from loanprism.operators.kpis import compute_scored_totals
from loanprism.sources.literals import literal_table


def check_published_metrics(
    loans: DataFrame, scores: DataFrame, published: Mapping[str, str]
) -> DataFrame:
    """Compare each ``published`` metric with its ``actual`` value in the scored portfolio, using a single join.

    Supported metrics are ``total_loans``, ``exposure_millions``, ``default_rate``, ``column=value`` (that segment's
    default rate) and ``high_to_low`` (the ratio of those two tiers' default rates). Values are strings to preserve
    their precision: a metric matches if the exact value, rounded half away from zero to that precision, equals it.
    """
    fractions = [struct(*_metric_fraction(metric)) for metric in published]
    totals = compute_scored_totals(loans, scores, ["risk_tier"]).agg(*fractions).first()
    rows = []
    for (metric, expected), (numerator, denominator) in zip(published.items(), totals):
        if numerator is None or not denominator:
            rows.append((metric, float(expected), None, False))
        else:
            actual = Fraction(numerator) / Fraction(denominator)
            rows.append(
                (
                    metric,
                    float(expected),
                    float(actual),
                    _rounds_to(actual, Decimal(expected)),
                )
            )
    schema = StructType.fromDDL(
        "figure string, published double, actual double, is_match boolean"
    )
    return literal_table(loans.sparkSession, rows, schema)


def _metric_fraction(metric: str) -> tuple[Column, Column]:
    """Return aggregate expressions for the exact numerator and denominator of a metric."""
    if metric == "total_loans":
        return zeroifnull(F.sum("loan_rows")), lit(1)
    if metric == "exposure_millions":
        return F.sum("amount_sum"), lit(1_000_000)
    if metric == "default_rate":
        return _default_rate_fraction(lit(True))
    if metric == "high_to_low":
        (high, high_loans), (low, low_loans) = (
            _default_rate_fraction(col("risk_tier") == tier) for tier in (HIGH, LOW)
        )
        return exact_product(high, low_loans), exact_product(high_loans, low)
    column, separator, value = metric.partition("=")
    if not separator:
        raise ValueError(f"unknown figure {metric}")
    return _default_rate_fraction(col(column) == value)


def _default_rate_fraction(is_in_segment: Column) -> tuple[Column, Column]:
    defaults, loans = (
        F.sum(when(is_in_segment, col(column)))
        for column in ("default_rows", "loan_rows")
    )
    return 100 * defaults, loans


def _rounds_to(actual: Fraction, published: Decimal) -> bool:
    unit = Fraction(10) ** published.as_tuple().exponent
    magnitude = math.floor(abs(actual) / unit + Fraction(1, 2)) * unit
    return (-magnitude if actual < 0 else magnitude) == Fraction(published)
