"""Null-preserving arithmetic and aggregates: missing values are never coerced to zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KWH_PER_MWH = 1000.0

# Tolerance for floating-point error that leaves a value just below a rounding midpoint.
_ROUNDING_EPSILON = 1e-9


def kwh_to_mwh(kwh: Column) -> Column:
    """Convert energy from kWh to MWh."""
    return kwh / KWH_PER_MWH


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator)


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round half away from zero, so 1.005 rounds to 1.01 despite floating-point error."""
    return F.round(value + F.signum(value) * _ROUNDING_EPSILON, scale)


def null_if_incomplete(required_col: Column | str, aggregate: Column) -> Column:
    """Return the aggregate, or null if `required_col` is null in any row of the group."""
    return F.when(F.count(required_col) == F.count("*"), aggregate)


def sum_if(condition: Column, value: Column) -> Column:
    """Sum `value` where `condition` is true. A false or null condition contributes zero."""
    return F.sum(F.when(condition, value).otherwise(0.0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean as a ratio of sums, or null if the weights sum to zero."""
    return safe_divide(F.sum(weight * value), F.sum(weight))


def is_finite(value: Column) -> Column:
    """Check whether a number is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < float("inf")


def is_close(
    left: Column, right: Column, absolute: float, relative: float = 0.0
) -> Column:
    """Check whether two numbers match within the larger tolerance. Null matches only null."""
    diff = F.abs(left - right)
    tolerance = F.greatest(
        F.lit(absolute), F.greatest(F.abs(left), F.abs(right)) * relative
    )
    return left.eqNullSafe(right) | F.coalesce(
        is_finite(diff) & (diff <= tolerance), F.lit(False)
    )
