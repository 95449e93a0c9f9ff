"""Mean and population standard deviation of integers, computed from exact sums.

Count, sum and sum of squares are additive across partitions and batches with no rounding error.
This allows exact threshold checks, such as "z-score above 3" or "coefficient of variation at most
0.25", where floating point could misclassify a value on the boundary.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_DECIMAL_TYPE = "decimal(38,0)"
MOMENT_COLUMNS = ("value_count", "value_sum", "square_sum")

# Beyond this distance from a threshold, the much cheaper floating-point comparison is reliable.
BOUNDARY_TOLERANCE = 1e-3


def moment_sums(value: Column, copies: Column | None = None) -> list[Column]:
    """Build aggregates for the three moment columns, weighting each non-null value by `copies`."""
    decimal_value = value.cast(INTEGER_DECIMAL_TYPE)
    terms = [
        value.isNotNull().cast("int"),
        decimal_value,
        decimal_value * decimal_value,
    ]
    if copies is not None:
        terms = [term * copies for term in terms]
    return [
        F.sum(term).alias(name)
        for term, name in zip(terms, MOMENT_COLUMNS, strict=True)
    ]


@dataclass(frozen=True)
class Moments:
    """Statistics derived from the columns produced by `moment_sums`."""

    count: Column
    total: Column
    squares: Column

    @classmethod
    def of_columns(cls, prefix: str = "") -> "Moments":
        return cls(*(F.col(prefix + name) for name in MOMENT_COLUMNS))

    def mean(self) -> Column:
        return F.try_divide(self.total.cast("double"), self.count)

    def stddev(self) -> Column:
        approx = (
            self.squares.cast("double") * self.count - self.total.cast("double") ** 2
        )
        scaled_variance = F.coalesce(
            self._spread().cast("double"), F.greatest(approx, F.lit(0.0))
        )
        return F.try_divide(F.sqrt(scaled_variance), self.count)

    def is_outlier(self, value: Column, z_score: Column, threshold: float) -> Column:
        """Check if the absolute z-score of `value` exceeds `threshold`, given its approximation."""
        bound = Fraction(str(threshold))
        distance = F.try_subtract(
            F.try_multiply(value.cast(INTEGER_DECIMAL_TYPE), self.count), self.total
        )
        exact = _scaled_square(distance, bound.denominator) > self._spread(
            bound.numerator
        )
        return _exceeds(F.abs(z_score), threshold, exact)

    def varies_more_than(self, approx_cv: Column, threshold: float) -> Column:
        """Check if the coefficient of variation exceeds `threshold`, given its approximation."""
        bound = Fraction(str(threshold))
        exact = self._spread(bound.denominator) > _scaled_square(
            self.total, bound.numerator
        )
        return _exceeds(approx_cv, threshold, exact)

    def _spread(self, factor: int = 1) -> Column:
        """Return (factor * count * stddev) squared, or null on a rare decimal(38,0) overflow."""
        scaled_variance = F.try_multiply(self.squares, self.count) - F.try_multiply(
            self.total, self.total
        )
        return F.try_multiply(scaled_variance, F.lit(factor**2))


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score of `value`, or 0 if the standard deviation is zero or null."""
    return F.when(stddev > 0, (value - mean) / stddev).otherwise(0.0)


def _scaled_square(value: Column, factor: int) -> Column:
    return F.try_multiply(F.try_multiply(value, value), F.lit(factor**2))


def _exceeds(approx: Column, limit: float, exact: Column) -> Column:
    return F.coalesce(
        F.when(F.abs(approx - limit) < BOUNDARY_TOLERANCE, exact), approx > limit
    )
