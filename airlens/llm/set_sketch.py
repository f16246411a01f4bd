"""SetSketch (Ertl, 2021): a mergeable and locality-sensitive summary of a set in 16-bit registers.

Each element generates an exponentially distributed sample for every register. A register stores its minimum sample,
truncated to a level on a logarithmic scale. The sketch of a union is therefore the element-wise maximum of the sketches,
and the probability that two sets match in a register is at least their Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np

from airlens.llm.arrays import GOLDEN_RATIO, mix64, parent_indices

REGISTER_TYPE = np.dtype("<u2")

_GRID = np.linspace(0, 1, 17)


@dataclass(frozen=True)
class SetSketch:
    """Sketch parameters: ``bands`` LSH bands of ``band_registers`` registers, logarithm ``base`` and exponential ``rate``.

    With the defaults, the probability that two sets share no band is about 1e-6 at similarity 0.75 and 2e-9 at 0.8.
    """

    bands: int = 51
    band_registers: int = 5
    base: float = 1.001
    rate: float = 20.0

    @property
    def size(self) -> int:
        return self.bands * self.band_registers

    def registers(self, elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute the registers for each set of 64-bit hashes. An empty set yields all zeros.

        Each element generates ascending, exponentially spaced samples, each assigned to a random register, and stops
        once no minimum can be lowered. A large set therefore costs little more than one sample per element.
        """
        set_indices = parent_indices(bounds)
        minima = np.full((len(bounds) - 1, self.size), np.inf)
        last_samples = np.zeros(len(elements))
        num_samples = 0
        while len(elements):
            sample_indices = np.arange(
                num_samples, num_samples + num_samples // 2 + 1, dtype=np.uint64
            )
            bits = mix64(elements + GOLDEN_RATIO * sample_indices[:, None])
            samples = last_samples - np.cumsum(
                np.log1p((bits >> 11) * -(2.0**-53)), axis=0
            )
            register_indices = set_indices * self.size + (
                ((bits & 0xFFFFFF) * self.size) >> 24
            ).view(np.int64)
            np.minimum.at(minima.ravel(), register_indices.ravel(), samples.ravel())
            active = np.flatnonzero(samples[-1] < minima.max(axis=1)[set_indices])
            elements = elements[active]
            set_indices = set_indices[active]
            last_samples = samples[-1][active]
            num_samples = num_samples + len(sample_indices)
        with np.errstate(divide="ignore"):
            levels = np.floor(
                1 - np.log(minima / (self.rate * self.size)) / math.log(self.base)
            )
        return levels.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of the first matching band for each sketch pair. Assumes at least one band matches."""
        return (
            (left == right)
            .reshape(-1, self.bands, self.band_registers)
            .all(axis=2)
            .argmax(axis=1)
        )

    def compare(
        self, left: np.ndarray, right: np.ndarray, left_sizes, right_sizes
    ) -> "Comparison":
        """Compare sketch pairs register by register, given their set sizes. The sets must be non-empty."""
        greater = (left > right).sum(axis=-1)
        smaller = (left < right).sum(axis=-1)
        return Comparison(
            self,
            greater[:, None],
            smaller[:, None],
            (left_sizes / (left_sizes + right_sizes))[:, None],
        )


@dataclass(frozen=True)
class Comparison:
    """Per-pair counts of registers where the left sketch is greater or smaller, and its fraction of the summed set sizes."""

    sketch: SetSketch
    greater: np.ndarray
    smaller: np.ndarray
    share: np.ndarray

    def log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of the greater/smaller/equal counts for each pair's row of Jaccard similarities."""

        def probability_greater(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = np.maximum(
                size_fraction - (1 - size_fraction) * similarity, 1e-12
            )
            return -np.log1p(
                -exclusive_fraction * (1 - 1 / self.sketch.base)
            ) / math.log(self.sketch.base)

        p_greater = probability_greater(self.share)
        p_smaller = probability_greater(1 - self.share)
        equal = self.sketch.size - self.greater - self.smaller
        p_equal = np.maximum(1 - p_greater - p_smaller, 1e-12)
        return (
            self.greater * np.log(p_greater)
            + self.smaller * np.log(p_smaller)
            + equal * np.log(p_equal)
        )

    def estimate(self) -> np.ndarray:
        """Return each pair's maximum-likelihood similarity by grid refinement, relying on a concave log-likelihood."""
        max_similarity = np.minimum(self.share, 1 - self.share) / np.maximum(
            self.share, 1 - self.share
        )
        low = np.zeros_like(max_similarity)
        high = max_similarity
        for _ in range(3):
            grid = low + (high - low) * _GRID
            step = (high - low) * _GRID[1]
            best = np.take_along_axis(
                grid, self.log_likelihood(grid).argmax(axis=1, keepdims=True), axis=1
            )
            low = np.maximum(best - step, 0)
            high = np.minimum(best + step, max_similarity)
        return best[:, 0]

    def may_reach(
        self, threshold: float, false_negative_rate: float = 1e-9
    ) -> np.ndarray:
        """Flag pairs whose similarity may reach ``threshold``, using a likelihood-ratio test at ``false_negative_rate``."""
        estimate = self.estimate()[:, None]
        log_ratio = self.log_likelihood(
            np.maximum(estimate, threshold)
        ) - self.log_likelihood(estimate)
        return log_ratio[:, 0] >= math.log(false_negative_rate)
