"""Source apportionment of each city's pollution, using positive matrix factorisation of daily pollutant levels.

A city-day's six levels are modelled as a non-negative mixture of four source profiles, fitted by alternating least
squares. Tasks solve each day's source contributions and aggregate small normal equations, from which the driver solves
the profiles. Only days whose measured pollutants make all four sources identifiable are used.
No emissions are measured, so the shares are indicative and not an emissions inventory.
"""

import itertools
import logging
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    ln,
    nvl2,
    struct,
    try_divide,
    when,
)

from airlens.functions.kernels import nonnegative_least_squares
from airlens.jobs.reporting import save_metrics
from airlens.operators.daily import pivot_parameters
from airlens.sources.folders import Folder
from airlens.sources.literals import literal_rows
from airlens.sources.scratch import materialize
from airlens.sources.versioned import save_report
from airlens.standards import CORE_PARAMETERS

log = logging.getLogger(__name__)

# The pollutants each source can emit, with an initial estimate of its share of their typical level. The proportions are
# learned. Unlisted pollutants are constrained to zero, which ties each factor to its named source.
SOURCE_PRIORS = {
    "traffic": {"pm25": 0.3, "pm10": 0.2, "no2": 0.7, "co": 0.7},
    "dust": {"pm25": 0.3, "pm10": 0.6},
    "industry": {"pm25": 0.2, "pm10": 0.1, "no2": 0.2, "so2": 0.9, "co": 0.2},
    "other": {"pm25": 0.2, "pm10": 0.1, "no2": 0.1, "so2": 0.1, "co": 0.1, "o3": 1.0},
}

_PRIOR_MATRIX = np.array(
    [
        [prior.get(name, 0.0) for name in CORE_PARAMETERS]
        for prior in SOURCE_PRIORS.values()
    ]
)

NOT_SEPARABLE = (
    "too few pollutants are measured on the same day to tell the sources apart"
)

# Each update is extrapolated by this fraction of its step, which saves more than half of the passes over the data.
_MOMENTUM = 0.6
# Weak regularisation towards the typical mixture and the current profiles, which keeps the equations non-singular.
_PRIOR_WEIGHT = 1e-4


def _sources_are_identifiable() -> Column:
    """Return whether a day's measured pollutants uniquely determine the source contributions."""
    subsets = map(
        np.array, itertools.product([False, True], repeat=len(CORE_PARAMETERS))
    )
    bits = 1 << np.arange(len(CORE_PARAMETERS))
    full_rank_masks = [
        int(bits @ subset)
        for subset in subsets
        if np.linalg.matrix_rank(_PRIOR_MATRIX * subset) == len(_PRIOR_MATRIX)
    ]
    return sum(
        nvl2(name, lit(int(bit)), lit(0)) for name, bit in zip(CORE_PARAMETERS, bits)
    ).isin(full_rank_masks)


def _make_mixture_solver(
    profiles: np.ndarray,
) -> Callable[[pd.DataFrame], tuple[np.ndarray, ...]]:
    """Build a solver that returns fitted mixtures (day x source) and levels, weights and residuals (day x pollutant).

    Larger levels are more uncertain and get less weight, so spikes do not dominate. Missing levels get zero weight.
    """
    pollutants = list(CORE_PARAMETERS)
    prior_weight = _PRIOR_WEIGHT

    def solve_mixtures(city_days: pd.DataFrame) -> tuple[np.ndarray, ...]:
        measured = city_days[pollutants].to_numpy(dtype=float)
        levels = np.nan_to_num(measured)
        weights = np.nan_to_num((1 + measured) ** -2)
        gram = (weights[:, None] * profiles) @ profiles.T + prior_weight * np.eye(
            len(profiles)
        )
        mixtures = nonnegative_least_squares(
            gram, (weights * levels) @ profiles.T + prior_weight
        )
        return mixtures, levels, weights, np.nan_to_num(measured - mixtures @ profiles)

    return solve_mixtures


def _refit_profiles(
    city_days: DataFrame, profiles: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one pass over all days and return updated profiles and the weighted squared error of the input profiles."""
    solve_mixtures, (num_sources, num_pollutants) = (
        _make_mixture_solver(profiles),
        profiles.shape,
    )

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            mixtures, levels, weights, residuals = solve_mixtures(batch)
            gram = np.einsum("ns,nt,np->stp", mixtures, mixtures, weights)
            moments = mixtures.T @ (weights * levels)
            sums = np.concatenate(
                [gram.ravel(), moments.ravel(), [np.sum(weights * residuals**2)]]
            )
            yield pd.DataFrame({"entry": np.arange(len(sums)), "sum": sums})

    sums = np.zeros((num_sources + 1) * profiles.size + 1)
    for entry, total in (
        city_days.mapInPandas(compute_partial_sums, "entry bigint, sum double")
        .groupBy("entry")
        .sum("sum")
        .collect()
    ):
        sums[entry] = total
    equations = sums[:-1].reshape(num_sources + 1, num_sources, num_pollutants)
    can_emit = _PRIOR_MATRIX > 0
    gram = (equations[:-1] * can_emit * can_emit[:, None]).T + _PRIOR_WEIGHT * np.eye(
        num_sources
    )
    return (
        nonnegative_least_squares(
            gram, (equations[-1] * can_emit + _PRIOR_WEIGHT * profiles).T
        ).T,
        sums[-1],
    )


def fit_source_profiles(
    city_days: DataFrame, max_passes: int = 200, tolerance: float = 1e-3
) -> tuple[np.ndarray, dict]:
    """Return the best profiles found (source x pollutant) and the fit metrics ``error``, ``passes`` and ``converged``.

    The fit converges when a step without momentum gives a relative improvement below ``tolerance``. A warning is
    logged if ``max_passes`` is reached first.
    """
    best_profiles = _PRIOR_MATRIX
    best_error = np.inf
    refitted = _PRIOR_MATRIX
    candidate = _PRIOR_MATRIX
    skip_momentum = True
    converged = False
    passes = 0
    while not converged and passes < max_passes:
        (updated, error), passes = _refit_profiles(city_days, candidate), passes + 1
        stalled = error >= best_error * (1 - tolerance)
        converged = bool(stalled and skip_momentum)
        skip_momentum = stalled
        previous = refitted
        if error < best_error:
            best_profiles = candidate
            best_error = error
            refitted = updated
        candidate = (
            refitted
            if skip_momentum
            else np.maximum(refitted + _MOMENTUM * (refitted - previous), 0.0)
        )
    if not converged:
        log.warning("the source profiles have not converged after %d passes", passes)
    return best_profiles, {
        "error": float(best_error),
        "passes": passes,
        "converged": converged,
    }


def _compute_city_shares(city_days: DataFrame, profiles: np.ndarray) -> DataFrame:
    solve_mixtures = _make_mixture_solver(profiles)
    sources = list(SOURCE_PRIORS)

    def compute_contributions(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            mixtures, levels, _, residuals = solve_mixtures(batch)
            fit_stats = {
                "missed": np.abs(residuals).sum(axis=1),
                "measured": levels.sum(axis=1),
            }
            yield batch[["city"]].assign(**dict(zip(sources, mixtures.T)), **fit_stats)

    columns_ddl = ", ".join(
        f"{name} double" for name in (*sources, "missed", "measured")
    )
    city_totals = (
        city_days.where("separates")
        .mapInPandas(compute_contributions, f"city string, {columns_ddl}")
        .groupBy("city")
        .agg(
            try_divide(F.sum("missed"), F.sum("measured")).alias("unexplained"),
            *(F.sum(source).alias(source) for source in sources),
        )
    )
    coverage = city_days.groupBy("city").agg(
        count("*").alias("days"),
        count_if("separates").alias("fitted_days"),
        sum((count(name) > 0).cast("int") for name in CORE_PARAMETERS).alias(
            "pollutants"
        ),
        count(when(col("separates"), col("pm25"))).alias("particle_days"),
    )
    loadings = {
        "share": profiles.sum(axis=1),
        "pm25_share": profiles[:, CORE_PARAMETERS.index("pm25")],
    }
    amounts = {
        name: [col(s) * float(w) for s, w in zip(sources, weights)]
        for name, weights in loadings.items()
    }
    shares = [
        struct(
            lit(source).alias("source"),
            *(
                try_divide(by_source[index], sum(by_source)).alias(name)
                for name, by_source in amounts.items()
            ),
        )
        for index, source in enumerate(sources)
    ]
    return (
        coverage.join(city_totals, "city", "left")
        .select("city", inline(array(*shares)), *coverage.columns[1:], "unexplained")
        .withColumn("pm25_share", when(col("particle_days") > 0, col("pm25_share")))
        .withColumn("reason", when(col("fitted_days") == 0, NOT_SEPARABLE))
        .drop("particle_days")
    )


def source_apportionment(daily: DataFrame, output: Folder) -> DataFrame:
    """Estimate each source's ``share`` of total pollution and ``pm25_share`` of PM2.5 for every city.

    Each pollutant is normalised by its geometric mean over all cities, so that all six have equal weight.
    ``unexplained`` is the absolute residual as a fraction of a city's levels. Shares are based on ``fitted_days`` out
    of its ``days``. A city with no fitted days, such as one with few ``pollutants``, gets null shares and a ``reason``.
    The learned profiles and fit metrics are saved to ``output``.
    """
    positive = daily.where(col("avg_value") > 0).withColumn(
        "level", col("avg_value").cast("double")
    )
    levels = materialize(
        pivot_parameters(positive, ["city", "date"], "level", CORE_PARAMETERS)
    )
    geometric_means = levels.agg(
        *(exp(avg(ln(name))).alias(name) for name in CORE_PARAMETERS)
    ).first()
    city_days = levels.withColumns(
        {name: col(name) / lit(geometric_means[name]) for name in CORE_PARAMETERS}
    )
    city_days = city_days.withColumn("separates", _sources_are_identifiable())

    profiles, metrics = fit_source_profiles(
        materialize(city_days.where("separates").select(*CORE_PARAMETERS))
    )
    save_metrics(output, "source profiles", **metrics)
    schema = ", ".join(
        ["source string", *(f"{name} double" for name in CORE_PARAMETERS)]
    )
    rows = [
        (source, *profile) for source, profile in zip(SOURCE_PRIORS, profiles.tolist())
    ]
    save_report(literal_rows(output.spark, schema, rows), output)
    return _compute_city_shares(city_days, profiles)
