"""Expressions for floating-point columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

FIXED_POINT_SCALE = 10**7


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above every number."""
    return F.abs(value) < math.inf


def deterministic_sum(fraction: Column) -> Column:
    """Sum values in [0, 1], truncating each to seven decimals so row order has no effect."""
    return (
        F.zeroifnull(F.sum((fraction * FIXED_POINT_SCALE).cast("bigint")))
        / FIXED_POINT_SCALE
    )
