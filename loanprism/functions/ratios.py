"""Ratios of counts and sums, using decimal arithmetic so that rounding and tie-breaking are exact."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, expr, lit, log


def _unrounded_percent_sql(numerator: str, denominator: str) -> str:
    return f"try_divide(100 * CAST({numerator} AS DECIMAL(22, 4)), {denominator})"


def percent_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half away from zero to two decimals; null when ``denominator`` is 0."""
    return f"CAST({_unrounded_percent_sql(numerator, denominator)} AS DECIMAL(5, 2))"


def percent(numerator: str, denominator: str) -> Column:
    """Return ``percent_sql`` as a column. Both arguments are column names or SQL expressions."""
    return expr(percent_sql(numerator, denominator))


def format_percent(numerator: str, denominator: str) -> Column:
    """Format a ratio as a percentage such as '27.0%', rounded half to even to one decimal."""
    return concat(
        bround(expr(_unrounded_percent_sql(numerator, denominator)), 1).cast("string"),
        lit("%"),
    )


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals, since a bigint product overflows at a few billion rows."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def fraction_digits(numerator: str, denominator: str) -> Column:
    """Return the first 60 decimal places of a fraction in [0, 1] as an array, for use as a sort key.

    Distinct fractions with denominators below 10^26 always differ at this precision, even when they
    round to the same double. The result is null when the denominator is 0.
    """
    remainder, digit_groups = numerator, []
    for _ in range(5):
        shifted = f"CAST({remainder} AS DECIMAL(26, 0)) * 1000000000000"
        digit_groups.append(f"{shifted} DIV {denominator}")
        remainder = f"{shifted} % {denominator}"
    return expr(f"IF({denominator} > 0, array({', '.join(digit_groups)}), NULL)")


def decile(preceding_rows: str, total_rows: str) -> Column:
    """Return the decile (1 to 10) of the row that follows ``preceding_rows`` out of ``total_rows``."""
    return expr(f"CAST(1 + 10 * ({preceding_rows}) DIV ({total_rows}) AS INT)")


def smoothed_share(count: Column, total: Column, num_categories: Column) -> Column:
    """Return a category's share with additive smoothing (0.5 per category), so that it is never 0."""
    return (count + 0.5) / (total + 0.5 * num_categories)


def divergence(share: Column, other_share: Column) -> Column:
    """Return one category's contribution to a population stability index (PSI) or information value (IV)."""
    return (share - other_share) * log(share / other_share)
