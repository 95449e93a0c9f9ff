"""Money expressions. Amounts stay decimal from raw tables to marts to keep sums deterministic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def net_amount() -> Column:
    """Return an order's net revenue: total minus discount. Shipping doesn't count as revenue."""
    return F.col("total_amount") - F.col("discount_amount")


def discount_share() -> Column:
    """Return the discount as a fraction of the order total, clamped to [0, 1]."""
    share = ratio(F.col("discount_amount"), F.col("total_amount"))
    return F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of an amount, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def divide_money(amount: Column, count: Column) -> Column:
    """Divide an amount by a count, rounding half away from zero to cents."""
    return F.try_divide(amount.cast(MONEY_TYPE), count).cast(MONEY_TYPE)


def cents(amount_col: str) -> Column:
    """Convert an amount to integer cents."""
    return (F.col(amount_col) * 100).cast("bigint")


def from_cents(amount_cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (amount_cents.cast("decimal(18,0)") / 100).cast(MONEY_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if `denominator` is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
