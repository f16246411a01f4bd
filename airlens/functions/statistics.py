"""Statistical aggregates that return null for constant input, avoiding errors and floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, log1p, stddev_pop, try_divide, when


def has_variation(column: Column | str) -> Column:
    """Return whether the group has at least two distinct values.

    Compares min and max because the computed variance of a constant column is not reliably zero.
    """
    return F.min(column) < F.max(column)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the per-group Pearson correlation of two non-null columns, or null if either is constant."""
    return when(
        has_variation(x) & has_variation(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def symmetric_relative_error(predicted: Column, actual: Column) -> Column:
    """Return the symmetric relative error in [0, 1]: 0 if both values are zero, null if either is null."""
    predicted = predicted.cast("double")
    actual = actual.cast("double")
    return when(predicted == actual, 0.0).otherwise(
        try_divide(F.abs(predicted - actual), F.abs(predicted) + F.abs(actual))
    )


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the value to [lower, upper], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def log_level(level: Column) -> Column:
    """Apply the variance-stabilizing transform ln(1 + level), treating negative levels as zero."""
    return log1p(when(level < 0, 0.0).otherwise(level.cast("double")))
