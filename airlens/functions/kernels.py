"""NumPy kernels for the few per-group steps that Spark's built-in functions cannot express.

Spark does the grouping and bounds the size of each group. This module imports nothing from the package and is
pickled by value, so it does not need to be installed on executors.
"""

import itertools
import sys
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_MATERIALIZED_SLOPES = 1 << 20


def count_inversions(values: np.ndarray) -> int:
    """Count pairs i < j with values[i] > values[j], one rank bit at a time, without materializing the pairs."""
    ranks = np.unique(values, return_inverse=True)[1]
    inversions = 0
    for bit in reversed(range(int(ranks.max()).bit_length())):
        # Ranks with the same higher-order bits are contiguous and still in their original order.
        prefixes = ranks >> (bit + 1)
        bit_values = (ranks >> bit) & 1
        ones_before = np.cumsum(bit_values) - bit_values
        ones_before -= ones_before[np.searchsorted(prefixes, prefixes)]
        inversions += int(ones_before[bit_values == 0].sum())
        ranks = ranks[np.argsort(ranks >> bit, kind="stable")]
    return inversions


def _select_kth_slope(days: np.ndarray, levels: np.ndarray, k: int) -> Fraction:
    """Find the k-th smallest pairwise slope (zero-based) by binary search.

    The number of slopes below t equals the inversion count of levels - t * days. Slopes are fractions whose
    denominators are at most the day span, so an interval of width 1 / (2 span^2) identifies one exactly.
    """
    span = int(days[-1] - days[0])
    scale_factor = 2 * span * span
    days = days.astype(object)
    scaled_levels = levels.astype(object) * scale_factor
    high = (int(np.ptp(levels)) + 1) * scale_factor
    low = -high
    while high - low > 1:
        mid = (low + high) // 2
        if count_inversions(scaled_levels - mid * days) <= k:
            low = mid
        else:
            high = mid
    return Fraction(low, scale_factor).limit_denominator(span)


def theil_sen_slope(
    days: np.ndarray, levels: np.ndarray, listed_slopes: int = MAX_MATERIALIZED_SLOPES
) -> tuple[float, int]:
    """Return the Theil-Sen slope and Mann-Kendall score for integer levels on strictly increasing days.

    Pairwise slopes are materialized if there are at most ``listed_slopes`` of them. Longer series use inversion
    counting, which needs O(n) memory. Both methods are exact.
    """
    pair_count = len(days) * (len(days) - 1) // 2
    if pair_count <= listed_slopes:
        earlier, later = np.triu_indices(len(days), 1)
        slopes = (levels[later] - levels[earlier]) / (days[later] - days[earlier])
        return float(np.median(slopes)), int(np.sign(slopes).sum())
    middle_slopes = [
        _select_kth_slope(days, levels, k)
        for k in {(pair_count - 1) // 2, pair_count // 2}
    ]
    return float(sum(middle_slopes) / len(middle_slopes)), count_inversions(
        -levels
    ) - count_inversions(levels)


def _doubled_medians(sorted_values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    starts = np.cumsum(sizes) - sizes
    return sorted_values[starts + (sizes - 1) // 2] + sorted_values[starts + sizes // 2]


def remove_outliers_by_group(
    values: np.ndarray, sizes: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Iteratively remove values more than ``threshold`` median absolute deviations (MADs) from their group median.

    ``values`` is a concatenation of non-empty integer groups, each sorted in ascending order. Iteration stops when no
    more values are removed. Returns, per group, the count and sum of the remaining values and the number of passes
    that removed outliers.
    """
    counts, totals, passes = (np.zeros(len(sizes), np.int64) for _ in range(3))
    active_groups = np.arange(len(sizes))
    while len(active_groups):
        group_ids = np.repeat(np.arange(len(sizes)), sizes)
        deviations = np.abs(2 * values - _doubled_medians(values, sizes)[group_ids])
        scaled_mads = _doubled_medians(
            deviations[np.lexsort((deviations, group_ids))], sizes
        )
        is_inlier = (2 * deviations <= threshold * scaled_mads[group_ids]) | (
            (sizes < 3) | (scaled_mads == 0)
        )[group_ids]

        new_sizes = np.bincount(group_ids[is_inlier], minlength=len(sizes))
        changed = new_sizes < sizes
        counts[active_groups] = new_sizes
        totals[active_groups] = np.add.reduceat(
            values * is_inlier, np.cumsum(sizes) - sizes
        )
        passes[active_groups] += changed
        values, sizes, active_groups = (
            values[is_inlier & changed[group_ids]],
            new_sizes[changed],
            active_groups[changed],
        )
    return counts, totals, passes


def unpivot_station_weeks(
    weeks: pa.Table, day_columns: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpivot station-week rows into arrays of station IDs, epoch days and values, skipping nulls."""
    cells = np.column_stack([weeks[name].to_numpy() for name in day_columns])
    row, weekday = np.nonzero(~np.isnan(cells))
    week_starts = weeks["week"].cast(pa.int32()).to_numpy()
    return (
        weeks["location_id"].to_numpy()[row],
        week_starts[row] + weekday.astype(np.int32),
        cells[row, weekday],
    )


def _build_presence_matrix(stations: np.ndarray, days: np.ndarray) -> np.ndarray:
    presence = np.zeros((stations.max() + 1, days.max() + 1))
    presence[stations, days] = 1.0
    return presence


def fit_ridge_offsets(
    stations: np.ndarray, days: np.ndarray, values: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the station offsets in value = day level + offset by least squares, with a ridge penalty on the offsets.

    ``stations`` and ``days`` are zero-based indices, with at most one value per pair. The day levels are eliminated,
    so the system has one row per station.
    """
    presence = _build_presence_matrix(stations, days)
    weights = presence / presence.sum(axis=0)
    matrix = np.diag(presence.sum(axis=1) + penalty) - weights @ presence.T
    return np.linalg.solve(
        matrix, np.bincount(stations, values) - weights @ np.bincount(days, values)
    )


def build_normal_equations(
    stations: np.ndarray, days: np.ndarray, values: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build the normal equations for the day levels of the model used by ``fit_ridge_offsets``.

    The offsets are eliminated, so the system has one row per day. Systems for disjoint sets of stations can be summed.
    """
    presence = _build_presence_matrix(stations, days)
    weights = presence / (presence.sum(axis=1, keepdims=True) + penalty)
    matrix = np.diag(presence.sum(axis=0)) - presence.T @ weights
    return matrix, np.bincount(days, values) - weights.T @ np.bincount(stations, values)


def nonnegative_least_squares(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve a batch of low-dimensional problems of the form "minimize x'Gx / 2 - m'x subject to x >= 0" exactly.

    The first axis of both arguments is the batch dimension, and every G must be positive definite. The optimum is the
    unconstrained solution over some subset of the variables, so all subsets are evaluated.
    """
    solutions = np.zeros_like(moments)
    best_gains = np.zeros(len(moments))
    variables = range(moments.shape[1])
    for free in (
        list(subset)
        for size in variables
        for subset in itertools.combinations(variables, size + 1)
    ):
        candidate = np.zeros_like(moments)
        candidate[:, free] = np.linalg.solve(
            gram[:, free][:, :, free], moments[:, free, None]
        )[:, :, 0]
        gain = (candidate * moments).sum(axis=1)
        improved = (gain > best_gains) & (candidate >= 0).all(axis=1)
        solutions[improved], best_gains[improved] = candidate[improved], gain[improved]
    return solutions
