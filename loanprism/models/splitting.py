"""Random, label-stratified splits with exact sizes that neither sort nor shuffle the rows.

Each row gets a seeded 64-bit hash of its id; distinct integer ids never collide. The ``k`` lowest
hashes in a class form a uniform sample of exactly ``k`` rows. The cutoff is found from histograms of
the hashes, so membership is a simple comparison that is deterministic across tasks and independent
of partitioning.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from loanprism.models.features import LABEL

SEED = 42
TEST_SHARE = Fraction(1, 5)

# The number of low bits that each pass leaves unresolved. A pass collects at most 4,096 counts per cutoff,
# and a trillion rows need four passes.
_PASS_SHIFTS = (52, 40, 28, 16, 4, 0)

ClassSizes = Mapping[int, int]


@dataclass
class _CutoffSearch:
    """Search state for a class's hash cutoff: rows below ``bound`` are selected, and ``missing`` more are needed."""

    label: int
    missing: int
    bound: int = -(1 << 63)

    def advance(self, histogram: Sequence[tuple[int, int, int]], shift: int) -> None:
        """Advance the bound to the start of the first bucket with more rows than are still needed."""
        for label, bucket, row_count in histogram:
            if label == self.label and bucket << shift >= self.bound:
                if row_count > self.missing:
                    self.bound = bucket << shift
                    return
                self.missing -= row_count
                self.bound = (bucket + 1) << shift


def _count_cutoffs_reached(
    df: DataFrame,
    id_column: str,
    seed: int,
    get_ranks: Callable[[ClassSizes], Sequence[tuple[int, int]]],
) -> Column:
    """For each row, count the (label, k) pairs from ``get_ranks`` whose ``k`` lowest hashes include it."""
    row_hash = xxhash64(lit(seed), col(id_column))

    def collect_histogram(rows: DataFrame, shift: int) -> list[tuple[int, int, int]]:
        return sorted(
            rows.groupBy(LABEL, shiftright(row_hash, shift)).count().collect()
        )

    histogram = collect_histogram(df, _PASS_SHIFTS[0])
    sizes: Counter[int] = Counter()
    for label, _, row_count in histogram:
        sizes[label] += row_count
    cutoffs = [
        _CutoffSearch(label, rank) for label, rank in get_ranks(sizes) if rank > 0
    ]

    unresolved = cutoffs
    for shift, next_shift in zip(_PASS_SHIFTS, (*_PASS_SHIFTS[1:], None)):
        for cutoff in unresolved:
            cutoff.advance(histogram, shift)
        unresolved = [cutoff for cutoff in unresolved if cutoff.missing]
        if not unresolved:
            break
        if next_shift is None:
            raise ValueError(f"{id_column} must be unique")
        boundary_buckets = [cutoff.bound >> shift for cutoff in unresolved]
        histogram = collect_histogram(
            df.filter(shiftright(row_hash, shift).isin(boundary_buckets)), next_shift
        )

    return sum(
        (
            ((col(LABEL) == c.label) & (row_hash <= c.bound - 1)).cast("int")
            for c in cutoffs
        ),
        lit(0),
    )


def hold_out_quotas(sizes: ClassSizes, fraction: Fraction) -> dict[int, int]:
    """Allocate ``fraction`` of all rows, rounded up, to classes by largest remainder; ties go to the lower label."""
    total_rows = sum(sizes.values())
    test_size = math.ceil(fraction * total_rows)
    quotas = {label: test_size * size // total_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(test_size * sizes[label] % total_rows), label)
    )
    for label in by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    id_column: str = "loan_id",
    test_share: Fraction | float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add an ``is_test`` flag for exactly ``test_share`` of the rows (rounded up), preserving class proportions."""
    fraction = Fraction(str(test_share))
    if not 0 < fraction < 1:
        raise ValueError("test_share must lie between 0 and 1")
    cutoff_count = _count_cutoffs_reached(
        df,
        id_column,
        seed,
        lambda sizes: list(hold_out_quotas(sizes, fraction).items()),
    )
    return df.withColumn("is_test", cutoff_count == 1)


def stratified_folds(
    df: DataFrame, id_column: str = "loan_id", folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within each class, fold sizes differ by at most one."""

    def get_fold_boundaries(sizes: ClassSizes) -> list[tuple[int, int]]:
        return [
            (label, size * fold // folds)
            for label, size in sizes.items()
            for fold in range(1, folds)
        ]

    return df.withColumn(
        "fold", _count_cutoffs_reached(df, id_column, seed, get_fold_boundaries)
    )
