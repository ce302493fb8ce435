"""Monte Carlo simulation of portfolio losses with correlated defaults, using the one-factor Gaussian model.

A loan defaults when ``sqrt(r) * M + sqrt(1 - r) * E`` falls below the normal quantile of its default probability, where
``M`` is the systematic factor and ``E`` is the idiosyncratic factor. Defaults are independent conditional on ``M``.

Simulating every loan would cost O(loans * scenarios), so only the largest loans in each tier are sampled individually,
until the standard deviation of their default count reaches ten. This covers all of a small tier, and every loan large
enough to affect the tail of a big one. The rest are pooled by probability, and their loss given ``M`` is approximated
as normal with its exact mean and variance. All loans are included, and apart from one sort the cost does not grow with
portfolio size.
"""

import math
import zlib
from collections.abc import Callable, Sequence
from decimal import Decimal
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    grouping,
    lit,
    map_from_arrays,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from loanprism import scratch
from loanprism.functions.measures import sum_columns
from loanprism.models.splitting import SEED
from loanprism.operators.ordering import with_preceding_sum
from loanprism.operators.segments import with_latest_score
from loanprism.operators.skew import join_one_to_many

LOSS_PERCENTS = (90, 95, 99)

# With this many scenarios, the level of an estimated 99th percentile has a standard error of at most 0.04 points.
SCENARIOS = 1 << 16

_SAMPLING_VARIANCE_THRESHOLD = 100
_VARIANCE_UNITS = 10_000
_TASKS_PER_TIER = 4
_SYSTEMATIC_FACTOR_GRID_SIZE = 129


def loss_quantiles(
    loans: DataFrame,
    scores: DataFrame,
    correlation: float = 0.1,
    percentiles: Sequence[int] = LOSS_PERCENTS,
    scenarios: int = SCENARIOS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the exact expected loss and estimated loss percentiles for the portfolio and each risk tier.

    Each loan with a positive amount is counted once, using its latest valid score. Random samples depend only on
    ``seed`` and the loans, so results are reproducible.
    """
    if not 0 <= correlation < 1:
        raise ValueError("the correlation must be at least 0 and below 1")
    scored_loans = with_latest_score(loans.filter(col("loan_amount") > 0), scores)
    exposures = scratch.stage(
        scored_loans.select(
            "loan_id", "risk_tier", "default_probability", "loan_amount"
        )
    )
    units = scratch.stage(_build_simulation_units(exposures))

    task = pmod(xxhash64("loan_id", "default_probability"), lit(_TASKS_PER_TIER)).alias(
        "task"
    )
    probability = col("default_probability").cast("double")
    simulation_inputs = units.select(
        "risk_tier", task, "loan_id", probability, "cents", "squares"
    )
    losses = simulation_inputs.groupBy("risk_tier", "task").applyInArrow(
        _make_loss_simulator(correlation, scenarios, seed),
        "risk_tier string, scenario long, loss long",
    )
    # Exact totals are carried in one extra row per group, with a null scenario and loss.
    total_cols = ("total_loans", "total_exposure", "expected_loss")
    level = when(grouping("risk_tier") == 1, "total").otherwise("tier").alias("level")
    scenario_totals = (
        losses.unionByName(
            units.select("risk_tier", *total_cols), allowMissingColumns=True
        )
        .groupingSets(
            [["scenario"], ["scenario", "risk_tier"]], "scenario", "risk_tier"
        )
        .agg(level, *sum_columns("loss", *total_cols))
    )
    sorted_losses = sort_array(collect_list("loss"))
    quantiles = array(
        [
            sorted_losses[math.ceil(scenarios * percentile / 100) - 1]
            for percentile in percentiles
        ]
    )
    return (
        scenario_totals.groupBy("level", "risk_tier")
        .agg(
            *sum_columns(*total_cols),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select(
            "level",
            "risk_tier",
            explode("quantiles").alias("percent", "cents"),
            *total_cols,
        )
        .select(
            "level",
            "risk_tier",
            "percent",
            "total_loans",
            col("total_exposure").cast("decimal(22,2)"),
            col("expected_loss").cast("decimal(28,6)"),
            (col("cents") * Decimal("0.01"))
            .cast("decimal(22,2)")
            .alias("loss_quantile"),
        )
    )


def _build_simulation_units(loans: DataFrame) -> DataFrame:
    """Return one row per individually sampled loan and one per (tier, probability) pool, whose ``loan_id`` is null."""
    probability = col("default_probability")
    amount = col("loan_amount")
    variance = ceil(probability * (1 - probability) * _VARIANCE_UNITS).cast("long")
    keyed = loans.withColumns(
        {"variance": variance, "smallness": -amount, "tier_key": xxhash64("risk_tier")}
    )
    ranked = scratch.stage(
        with_preceding_sum(
            keyed, "variance", "before", ["tier_key", "smallness", "loan_id"]
        )
    )
    tier_offsets = ranked.groupBy("tier_key").agg(F.min("before").alias("tier_start"))
    is_sampled = (
        col("before") - col("tier_start")
        < _SAMPLING_VARIANCE_THRESHOLD * _VARIANCE_UNITS
    ) & (col("variance") > 0)
    return (
        join_one_to_many(tier_offsets, ranked, "tier_key")
        .groupBy(
            "risk_tier",
            "default_probability",
            when(is_sampled, col("loan_id")).alias("loan_id"),
        )
        .agg(
            count("*").alias("total_loans"),
            F.sum(amount).alias("total_exposure"),
            F.sum(probability * amount).alias("expected_loss"),
            (100 * F.sum(amount)).cast("double").alias("cents"),
            (10_000 * F.sum(amount * amount).cast("double")).alias("squares"),
        )
    )


def _make_loss_simulator(
    correlation: float, scenarios: int, seed: int
) -> Callable[[pa.Table], pa.Table]:
    """Build an ``applyInArrow`` function that simulates per-scenario losses, in cents, for a group of a tier's units."""
    factor_loading = math.sqrt(correlation)
    residual_std = math.sqrt(1 - correlation)

    def simulate(units: pa.Table) -> pa.Table:
        inv_cdf = NormalDist().inv_cdf
        erfc = np.vectorize(math.erfc)
        # All tasks use the same systematic factor values: one from each of `scenarios` equal-probability strata.
        factor = np.array(
            [inv_cdf((scenario + 0.5) / scenarios) for scenario in range(scenarios)]
        )
        grid = np.linspace(factor[0], factor[-1], _SYSTEMATIC_FACTOR_GRID_SIZE)
        loss = np.zeros(scenarios)
        mean = np.zeros(len(grid))
        variance = np.zeros(len(grid))
        pooled_cents = 0.0
        for unit in units.sort_by(
            [("loan_id", "ascending"), ("default_probability", "ascending")]
        ).to_pylist():
            probability = unit["default_probability"]
            cents = unit["cents"]
            if probability in (0, 1):
                loss += probability * cents
            elif unit["loan_id"] is None:
                conditional_pd = (
                    erfc(
                        (factor_loading * grid - inv_cdf(probability))
                        / residual_std
                        / math.sqrt(2)
                    )
                    / 2
                )
                mean += conditional_pd * cents
                variance += conditional_pd * (1 - conditional_pd) * unit["squares"]
                pooled_cents += cents
            else:
                residual = np.random.default_rng(
                    [seed, 0, unit["loan_id"] % 2**64]
                ).standard_normal(scenarios)
                loss += cents * (
                    factor_loading * factor + residual_std * residual
                    < inv_cdf(probability)
                )

        tier = units["risk_tier"][0]
        task = units["task"][0].as_py()
        tier_seed = zlib.crc32(repr(tier.as_py()).encode())
        noise = np.random.default_rng([seed, 1, task, tier_seed]).standard_normal(
            scenarios
        )
        loss += np.clip(
            np.interp(factor, grid, mean)
            + np.sqrt(np.interp(factor, grid, variance)) * noise,
            0,
            pooled_cents,
        )
        rounded = np.rint(loss).astype(np.int64)
        return pa.table(
            {
                "risk_tier": pa.repeat(tier, scenarios),
                "scenario": np.arange(scenarios),
                "loss": rounded,
            }
        )

    return simulate
